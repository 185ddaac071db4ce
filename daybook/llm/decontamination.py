"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: A-Z are lower-cased, and any run of
non-alphanumeric ASCII characters becomes a single space. The automaton contains every word n-gram of
every benchmark item, so each document is scanned once within its partition, regardless of the number of
items. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from daybook.functions.sql import quoted
from daybook.llm.corpus import drop_stored_tables, store, unique_column_name
from daybook.llm.vectors import byte_lengths, slice_bounds, to_bytes
from daybook.llm.words import ALPHANUMERIC_TRANSLATION, TokenisedTexts, merge_spans
from daybook.operators.frames import project

WINDOW_WORDS = 10

# Bytes of benchmark text per automaton. Overlapping n-grams make the automaton about 500 times this size.
AUTOMATON_TEXT_BYTES = 1 << 20

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_HITS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``items`` and the matched ``spans`` for each document.

    ``fields`` names the benchmark's text columns, such as question and answer. A non-empty field shorter than
    ``window`` words is treated as a single n-gram. Each span has word indexes and code point offsets into the
    original text, with exclusive ends.

    Null and empty texts have no words, and long texts are never truncated. Duplicate documents each produce
    a row, other columns are ignored, and empty input gives empty output. An empty benchmark matches nothing.
    An item with a null ``item_id`` still matches words but is omitted from ``items``. A benchmark larger than
    ``automaton_text_bytes`` is partitioned across several automata, with one scan each and the same result.
    """
    scanned_df = _scan_documents(
        docs.select("doc_id", "text"),
        "hits",
        benchmark,
        fields,
        window,
        automaton_text_bytes,
    )
    n_hit_sql = "aggregate(hits.spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    return project(
        scanned_df,
        "doc_id",
        "hits.n_words",
        n_hit=n_hit_sql,
        items="hits.items",
        spans="hits.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` finds no match, preserving all columns."""
    hits_column = unique_column_name(docs, "hits")
    scanned_df = _scan_documents(
        docs, hits_column, benchmark, fields, window, automaton_text_bytes
    )
    return scanned_df.where(f"size({hits_column}.spans) = 0").drop(hits_column)


def _scan_documents(
    docs: DataFrame,
    hits_column: str,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    text_bytes: int,
) -> DataFrame:
    """Return ``docs`` with the combined matches of all automata in ``hits_column``."""
    texts_sql = f"explode(array({', '.join(map(quoted, fields))}))"
    items = project(benchmark, item_id="string(item_id)", text=texts_sql).where(
        "text <> ''"
    )
    n_parts = max(
        1,
        math.ceil(
            (items.selectExpr("sum(octet_length(text))").first()[0] or 0) / text_bytes
        ),
    )
    scanned_df = docs.withColumn(
        hits_column, lit(None).cast(from_arrow_type(_HITS_TYPE))
    )
    temp_tables = []
    for part in range(n_parts):
        if part:
            scanned_df = store(scanned_df)
            drop_stored_tables(*temp_tables)
            temp_tables = [scanned_df]
        automaton = _build_automaton(
            items.where(f"pmod(xxhash64(item_id, text), {n_parts}) = {part}").toArrow(),
            window,
        )
        scanned_df = scanned_df.withColumn(
            hits_column,
            _scan_with_automaton(
                docs.sparkSession.sparkContext.broadcast(automaton), hits_column
            ),
        )
    return scanned_df


def _normalise_words(words: TokenisedTexts) -> tuple[str, np.ndarray]:
    """Return all words as one space-delimited, space-padded string (one character per byte), and the space offsets."""
    word_bytes, offsets = to_bytes(words.strings())
    space_offsets = offsets + np.arange(len(offsets))
    is_word_byte = np.ones(space_offsets[-1] + 1, bool)
    is_word_byte[space_offsets] = False
    buffer = np.full(len(is_word_byte), 32, np.uint8)
    buffer[is_word_byte] = word_bytes
    return buffer.tobytes().decode("latin-1"), space_offsets


def _build_automaton(items: pa.Table, window: int) -> ahocorasick.Automaton | None:
    """Build an automaton that maps each space-padded n-gram to its word count and item IDs."""
    words = TokenisedTexts(items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
    normalised, space_offsets = _normalise_words(words)
    item_ids_by_ngram = defaultdict(set)
    for item_id, first_word, n_words in zip(
        items["item_id"].to_pylist(), words.first.tolist(), words.counts.tolist()
    ):
        width = min(window, n_words)
        for start in (
            range(first_word, first_word + n_words - width + 1) if n_words else ()
        ):
            item_ids_by_ngram[
                normalised[space_offsets[start] : space_offsets[start + width] + 1],
                width,
            ].add(item_id)
    if not item_ids_by_ngram:
        return None
    automaton = ahocorasick.Automaton()
    for (pattern, width), ids in item_ids_by_ngram.items():
        automaton.add_word(pattern, (width, frozenset(ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan_with_automaton(automaton: Broadcast, hits_column: str) -> Column:
    """Return a column that merges one automaton's matches with those already in ``hits_column``."""

    @arrow_udf(from_arrow_type(_HITS_TYPE))
    def scan(texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        results = []
        for start, end in slice_bounds(byte_lengths(texts)):
            results.extend(
                _iter_matches(
                    automaton.value,
                    texts[start:end],
                    previous_hits[start:end].to_pylist(),
                )
            )
        return pa.array(results, _HITS_TYPE)

    return scan("text", hits_column)


def _iter_matches(
    automaton: ahocorasick.Automaton | None,
    texts: pa.Array,
    previous_hits: list[dict | None],
) -> Iterator[tuple]:
    words = TokenisedTexts(texts, ALPHANUMERIC_TRANSLATION)
    normalised, space_offsets = _normalise_words(words)
    for index, previous in enumerate(previous_hits):
        doc_offsets = space_offsets[words.first[index] : words.first[index + 1] + 1]
        item_ids = set(previous["items"]) if previous else set()
        spans = (
            [(span["first_word"], span["end_word"]) for span in previous["spans"]]
            if previous
            else []
        )
        if matches := automaton and list(
            automaton.iter(normalised[doc_offsets[0] : doc_offsets[-1] + 1])
        ):
            end_words = np.searchsorted(
                doc_offsets - doc_offsets[0], [end for end, _ in matches]
            ).tolist()
            spans += [
                (end - width, end) for end, (_, (width, _)) in zip(end_words, matches)
            ]
            item_ids.update(*(ids for _, (_, ids) in matches))
        if spans:
            merged = merge_spans(np.array(spans))
            spans = list(
                map(
                    tuple,
                    np.hstack([merged, words.character_spans(index, merged)]).tolist(),
                )
            )
        yield len(doc_offsets) - 1, sorted(item_ids), spans
