"""Segment words into SentencePiece pieces with relational operators.

A word's substrings are exploded and joined to the piece table to build the edges of its lattice. The
edges are grouped by word. One higher-order aggregate runs the Viterbi forward pass, keeping the best
incoming edge at each position, and a second backtracks along those edges from the end of the word.

A unigram model selects the highest-scoring path. BPE scores only rank the merges, so for BPE the best
edge is the longest one whose final merge is compatible with the best path to its split point. This
produces the same segmentation as greedy merging.
"""

from __future__ import annotations

import math

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from daybook.functions.sql import literal
from daybook.llm.corpus import store
from daybook.llm.expressions import let
from daybook.llm.piece_model import PIECE_SCHEMA, PieceModel
from daybook.operators.frames import create_local_dataframe, project, summarize
from daybook.session import configured

# Word length is capped because each lattice is a single row and aggregating over it takes quadratic time.
MAX_LATTICE_CHARS = 1_024

# Characters per task, sized so that their edges fit in memory and Spark avoids sort-based aggregation.
CHARS_PER_TASK = 120_000
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(CHARS_PER_TASK)
}

# Both forward passes order edges by ``stop``, longest first. ``best[n]`` is the best edge into position n + 1.
_PATH_SCORE_SQL = "coalesce(get(best, e.start - 1).total, 0) + e.score"
_BEST_BY_SCORE_SQL = f"""aggregate(
    sort_array(edges),
    array_repeat(struct(edges[0] AS edge, 0D AS total), 0),
    (best, e) -> IF(
        get(best, e.stop - 1).total >= {_PATH_SCORE_SQL},
        best,
        concat(slice(best, 1, e.stop - 1), array(struct(e AS edge, {_PATH_SCORE_SQL} AS total)))),
    best -> best.edge)"""

_BEST_BY_MERGES_SQL = """aggregate(
    sort_array(edges),
    array_repeat(edges[0], 0),
    (best, e) -> IF(
        size(best) = e.stop OR get(best, e.middle - 1).node NOT BETWEEN e.first_node AND e.last_node,
        best,
        concat(best, array(e))))"""

_BACKTRACK_SQL = """aggregate(
    reverse(best),
    array(element_at(best, -1)),
    (path, e) -> IF(e.stop = path[0].start, concat(array(e), path), path))"""


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``words`` as a stored table with the piece ``ids`` of each ``word``, which must be unique and non-empty.

    Words are repartitioned up front to avoid shuffling their far more numerous edges. Words longer than
    ``MAX_LATTICE_CHARS`` fall back to SentencePiece's own encoder, which produces the same ids.
    """
    short_words, long_words = (
        words.filter(f"length(word) {op} {MAX_LATTICE_CHARS}") for op in ("<=", ">")
    )
    num_tasks = math.ceil(
        (short_words.selectExpr("sum(length(word))").first()[0] or 0) / CHARS_PER_TASK
    )
    repartitioned = short_words.repartition(
        max(words.sparkSession.sparkContext.defaultParallelism, num_tasks), "word"
    )
    ids_sql = let(
        f"CAST(IF(array_min(ids) < 0, flatten(transform(ids, id -> {_edge_piece_ids(model)})), ids) AS ARRAY<INT>)",
        best=_BEST_BY_MERGES_SQL if model.is_bpe else _BEST_BY_SCORE_SQL,
        ids=f"{_BACKTRACK_SQL}.id",
    )
    lattices = summarize(
        _build_edges(repartitioned, model), words.columns, edges="collect_list(edge)"
    )
    with configured(words.sparkSession, _IN_MEMORY_AGG_CONF):
        return store(
            project(lattices, *words.columns, ids=ids_sql).unionByName(
                _encode_bpe_directly(long_words, model)
            )
        )


def _build_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per word and ``edge``. An out-of-vocabulary character gets a negative id that encodes its bytes."""
    pieces = model.piece_table()
    max_piece_length = max(len(piece) for piece, *_ in pieces)
    stops = project(words, "*", stop="explode(sequence(1, length(word)))")
    starts = project(
        stops,
        "*",
        start=f"explode(sequence(greatest(stop - {max_piece_length}, 0), stop - 1))",
    )
    substrings = project(starts, "*", piece="substring(word, start + 1, stop - start)")
    joined = substrings.join(
        broadcast(create_local_dataframe(words.sparkSession, pieces, PIECE_SCHEMA)),
        "piece",
        "left",
    )
    if model.is_bpe:
        model_fields_sql = (
            "coalesce(node, -1) AS node, start + head AS middle, first_node, last_node"
        )
    else:
        model_fields_sql = f"coalesce(score, {literal(model.unknown_score)}) AS score"
    edge_sql = f"struct(stop, start, coalesce(id, ~bigint(conv(hex(piece), 16, 10))) AS id, {model_fields_sql})"
    return project(
        joined.filter("id IS NOT NULL OR stop - start = 1"),
        *words.columns,
        edge=edge_sql,
    )


def _edge_piece_ids(model: PieceModel) -> str:
    """Return SQL that maps an edge's ``id`` to piece ids. Unknown characters use the unknown piece or byte fallback."""
    if model.first_byte_id is None:
        return f"array(IF(id < 0, {model.unknown_id}, id))"
    shifts_sql = (
        "filter(array(24, 16, 8, 0), bits -> bits = 0 OR shiftright(~id, bits) > 0)"
    )
    return f"IF(id < 0, transform({shifts_sql}, bits -> {model.first_byte_id} + shiftright(~id, bits) % 256), array(id))"


def _encode_bpe_directly(words: DataFrame, model: PieceModel) -> DataFrame:
    model_proto = model.without_normaliser

    @arrow_udf("array<int>")
    def encode_words(word_batch: pa.Array) -> pa.Array:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        return pa.array(
            processor.encode(word_batch.to_pylist(), num_threads=1),
            pa.list_(pa.int32()),
        )

    return words.withColumn("ids", encode_words("word"))
