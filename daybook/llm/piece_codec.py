"""Encode texts as SentencePiece ids, and decode ids back to text.

Texts are split into words at boundaries that no piece can span, and each distinct word is segmented once.
A size-limited dictionary of the most frequent words is broadcast, so hot keys cannot skew the join. The
remaining words are joined to their documents through a shuffle, in which each text is dictionary-encoded as
an ``outline``: one varint code per word, about a third of the text's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from daybook.functions.sql import quoted
from daybook.llm.corpus import drop_stored_tables, store
from daybook.llm.lattice import segment_words
from daybook.llm.piece_model import PieceModel
from daybook.llm.piece_words import (
    RARE_WORD_CODE,
    PreTokeniser,
    WordDictionary,
    PieceDecoder,
)
from daybook.llm.vectors import (
    byte_lengths,
    digests,
    from_bytes,
    release_memory,
    slice_bounds,
    slice_text_batches,
    to_bytes,
    to_varints,
)
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension

DICTIONARY_BYTES = 32 << 20

# Size of one dictionary entry: the word, its ids, a digest, a code and two offsets.
_ENTRY_BYTES_SQL = "octet_length(word) + 4 * size(ids) + 28"

_OUTLINE_SLICE_BYTES = 1 << 17
_IDS_PER_SLICE = 1 << 17


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    dictionary_bytes: int = DICTIONARY_BYTES,
    verify: bool = False,
) -> DataFrame:
    """Return the columns in ``keep`` and the SentencePiece ``ids`` of each row's ``text``.

    With ``verify``, the ids are also decoded, and ``round_trip`` says whether the result matches the input.
    A null text yields null ids and an empty text an empty array. Each row is encoded independently, regardless
    of text length or null or duplicate ids. Other columns are ignored, and empty input yields empty output.
    At most ``dictionary_bytes`` are broadcast; this limit does not affect the ids.
    """
    keyed_df = project(
        docs,
        "text",
        key="xxhash64(doc_id, text)",
        kept=f"struct({', '.join(map(quoted, keep))})",
    )
    pre_tokeniser = PreTokeniser(model)
    decoder = PieceDecoder(model)
    unknown_id = model.unknown_id
    word_counts_df = store(_count_words(keyed_df, pre_tokeniser))
    segmented_df = segment_words(word_counts_df, model)
    min_frequency = _min_dictionary_frequency(segmented_df, dictionary_bytes)
    dictionary_bc = _broadcast_dictionary(segmented_df.filter(f"n >= {min_frequency}"))
    rare_words_df = _find_rare_words(keyed_df, pre_tokeniser, dictionary_bc).join(
        segmented_df.filter(f"n < {min_frequency}"), "word"
    )
    rare_ids_df = store(
        summarize(
            rare_words_df, ["key"], rare="sort_array(collect_set(struct(nth, ids))).ids"
        )
    )
    drop_stored_tables(word_counts_df, segmented_df)

    def dictionary_encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dictionary = WordDictionary(dictionary_bc.value)
        for batch in slice_text_batches(batches):
            distinct_words, word_indexes, text_offsets = pre_tokeniser.cut(
                texts := batch["text"]
            )
            data, offsets = to_varints(dictionary.codes(distinct_words))
            data, offsets = to_bytes(from_bytes(data, offsets).take(word_indexes))
            outlines = pc.if_else(
                texts.is_null(),
                None,
                from_bytes(data, offsets[text_offsets]).cast(pa.binary()),
            )
            yield batch.drop_columns("text").append_column(
                "outline", outlines
            ).append_column("digest", digests(texts))

    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = WordDictionary(dictionary_bc.value)
        for batch in batches:
            for start, end in slice_bounds(
                byte_lengths(batch["outline"]), _OUTLINE_SLICE_BYTES
            ):
                rows = batch.slice(start, end - start)
                ids = dictionary.ids(
                    rows["outline"], rows["rare"].flatten(), unknown_id
                )
                round_trip = (
                    pc.equal(digests(decoder.texts(ids)), rows["digest"])
                    if verify
                    else pa.nulls(len(rows), "bool")
                )
                yield pa.record_batch(
                    {"kept": rows["kept"], "ids": ids, "round_trip": round_trip}
                )
        release_memory()

    outlines_df = keyed_df.mapInArrow(
        dictionary_encode,
        project(keyed_df, "key", "kept", outline="binary(NULL)", digest="0L").schema,
    )
    schema = project(
        keyed_df, "kept", ids="CAST(NULL AS ARRAY<INT>)", round_trip="boolean(NULL)"
    ).schema
    # Force a sort-merge join: a broadcast join would run both Python steps in one task, doubling the workers per executor.
    encoded_df = join_dimension(
        outlines_df, rare_ids_df.hint("merge"), ["key"]
    ).mapInArrow(assemble_ids, schema)
    return encoded_df.select("kept.*", "ids", *(["round_trip"] if verify else []))


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null array yields a null text. Control pieces decode to an empty string, null or out-of-range ids decode
    to the unknown piece, and invalid UTF-8 becomes U+FFFD. The result is the text as the model normalised it,
    so even without normalisation a literal U+2581 decodes to a space.
    """
    decoder = PieceDecoder(model)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        bounds = slice_bounds(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_SLICE
        )
        return pa.concat_arrays(
            [decoder.texts(id_lists[start:end]) for start, end in bounds]
        )

    return encoded_df.withColumn(
        "text", decode_ids(expr("try_cast(ids AS ARRAY<INT>)"))
    )


def _count_words(docs: DataFrame, pre_tokeniser: PreTokeniser) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            distinct_words, word_indexes, _ = pre_tokeniser.cut(batch["text"])
            yield pa.record_batch(
                {"word": distinct_words, "n": np.bincount(word_indexes)}
            )

    return summarize(
        docs.select("text").mapInArrow(count_partition, "word string, n bigint"),
        ["word"],
        n="sum(n)",
    )


def _broadcast_dictionary(frequent_words_df: DataFrame) -> Broadcast:
    """Pack and broadcast a size-limited set of words. Columns are collected one at a time to limit driver memory."""
    sorted_df = frequent_words_df.orderBy(desc("n"), "word")
    packed_words = WordDictionary.pack_words(sorted_df.select("word").toArrow()["word"])
    release_memory()
    packed_ids = WordDictionary.pack_ids(sorted_df.select("ids").toArrow()["ids"])
    release_memory()
    return frequent_words_df.sparkSession.sparkContext.broadcast(
        (packed_words, *packed_ids)
    )


def _find_rare_words(
    keyed_df: DataFrame, pre_tokeniser: PreTokeniser, dictionary_bc: Broadcast
) -> DataFrame:
    """Return each out-of-dictionary ``word`` with its text's ``key`` and its index ``nth`` among that text's rare words."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dictionary = WordDictionary(dictionary_bc.value)
        for batch in slice_text_batches(batches):
            distinct_words, word_indexes, text_offsets = pre_tokeniser.cut(
                batch["text"]
            )
            rare_positions = np.flatnonzero(
                (dictionary.codes(distinct_words) == RARE_WORD_CODE)[word_indexes]
            )
            text_indexes = np.searchsorted(text_offsets, rare_positions, "right") - 1
            nth = (
                np.arange(len(rare_positions))
                - np.searchsorted(text_indexes, text_indexes)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indexes),
                    "nth": nth,
                    "word": distinct_words.take(word_indexes[rare_positions]),
                }
            )

    return keyed_df.select("key", "text").mapInArrow(
        extract_rare_words, "key bigint, nth int, word string"
    )


def _min_dictionary_frequency(segmented_df: DataFrame, dictionary_bytes: int) -> int:
    """Return the lowest frequency threshold such that all words at or above it fit in the dictionary.

    N tokens have fewer than sqrt(2N) distinct frequencies, which bounds the rows collected to the driver.
    """
    total_bytes = 0
    for count, size in sorted(
        summarize(segmented_df, ["n"], size=f"sum({_ENTRY_BYTES_SQL})").collect(),
        reverse=True,
    ):
        total_bytes += size
        if total_bytes > dictionary_bytes:
            return count + 1
    return 1
