"""Generate n-gram seeds used as join keys to find repeated passages, and merge seed matches into anchors."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.chaining import FLOAT_TOLERANCE
from daybook.llm.vectors import (
    hash_pairs,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from daybook.llm.words import TokenisedTexts

# A text position is packed into a bigint: the word index in the high 32 bits and the byte offset in the low 32.
_BYTE_OFFSET_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class PassageSearch:
    """Search parameters for passages of at least ``min_words`` words, with a ``min_identity`` fraction unedited.

    ``gap_cost`` is the chaining penalty per skipped word, relative to a score of 1 per matched word.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        if (
            self.min_seeds < 1
            or self.seed_words * (1 - self.min_identity) >= 1 - FLOAT_TOLERANCE
        ):
            raise ValueError(
                "seeds must be short enough to fit between the edits of any passage"
            )

    @property
    def min_seeds(self) -> int:
        """The minimum number of seeds a passage shares with its source. Each edit breaks at most ``seed_words`` seeds."""
        return min(
            num_words
            + 1
            - self.seed_words
            * (1 + math.floor(num_words * (1 - self.min_identity) + FLOAT_TOLERANCE))
            for num_words in range(self.min_words, 2 * self.min_words)
        )

    @cached_property
    def min_chain_words(self) -> int:
        """The minimum number of words a chain must span to be aligned: the shortest span of ``min_seeds`` seeds."""
        return self.min_seeds + self.seed_words - 1


class MatchRuns(NamedTuple):
    """Runs of overlapping or adjacent seed matches on one diagonal, whose words are identical in both texts.

    Runs are sorted by ``row`` and ``source_id``. A run's seeds start within the ``length`` words beginning at
    ``word`` and ``source_word``. ``first_byte`` and ``last_byte`` are the byte offsets in the source where its
    first and last seeds start.
    """

    row: np.ndarray
    source_id: np.ndarray
    word: np.ndarray
    source_word: np.ndarray
    length: np.ndarray
    first_byte: np.ndarray
    last_byte: np.ndarray

    @classmethod
    def of(cls, matches: pa.Array, seed_words: int) -> MatchRuns:
        """Build runs from one list of (``source_id``, ``word``, ``origin``) matches per row."""
        source_id, word, source_position = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        row = np.repeat(
            np.arange(len(matches)), matches.value_lengths().fill_null(0).to_numpy()
        )
        order = np.lexsort((word, word - (source_position >> 32), source_id, row))
        row = row[order]
        source_id = source_id[order]
        word = word[order]
        source_position = source_position[order]
        run_starts = find_run_starts(
            row,
            source_id,
            word - (source_position >> 32),
            np.cumsum(np.diff(word, prepend=0) > seed_words),
        )
        run_ends = run_starts + np.diff(run_starts, append=len(word)) - 1
        spans = (
            word[run_starts],
            source_position[run_starts] >> 32,
            word[run_ends] - word[run_starts] + 1,
        )
        return cls(
            row[run_starts],
            source_id[run_starts],
            *spans,
            source_position[run_starts] & _BYTE_OFFSET_MASK,
            source_position[run_ends] & _BYTE_OFFSET_MASK,
        )


def short_seeds(
    batch: pa.RecordBatch, search: PassageSearch, part: int, parts: int
) -> pa.RecordBatch:
    """Return the seeds of ``seed_words`` words in hash partition ``part`` of ``parts``.

    Every n-gram is a seed, since edits may leave only a few intact in a passage. The key includes the occurrence
    number, so a seed's nth occurrence in one text joins to its nth in another, which keeps copies of repetitive
    text collinear. An occurrence far from the previous one may start a second copy of a passage, so it is also
    emitted with the first occurrence's key. That extra row is not ``citable``, so it cannot be a match source.
    """
    tokens = TokenisedTexts(batch["text"])
    hashes, ngram_counts = tokens.windows(search.seed_words)
    in_partition = np.flatnonzero(hashes % parts == part)
    row, word = _to_row_word_indexes(in_partition, ngram_counts)
    occurrence, distance = _count_prior_occurrences(hashes[in_partition], row, word)
    distant_repeats = np.flatnonzero((occurrence > 0) & (distance >= search.min_words))
    seed_indexes = np.concatenate([np.arange(len(in_partition)), distant_repeats])
    is_citable = np.arange(len(seed_indexes)) < len(in_partition)
    return _build_seed_batch(
        batch,
        tokens,
        hash_pairs(
            hashes[in_partition[seed_indexes]], occurrence[seed_indexes] * is_citable
        ),
        row[seed_indexes],
        word[seed_indexes],
        is_citable,
    )


def long_seeds(batch: pa.RecordBatch, search: PassageSearch) -> pa.RecordBatch:
    """Return seeds for the n-grams of ``min_words`` words that the short-seed ``matches`` leave unresolved.

    Such an n-gram can occur in another text only if all its short seeds do. It is known to occur in an earlier
    text if it lies within a single run of matches. Few n-grams remain, so each can be used as a seed.
    """
    tokens = TokenisedTexts(batch["text"])
    hashes, ngram_counts = tokens.windows(search.seed_words)
    ngram_rows = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    row_offsets = lengths_to_offsets(ngram_counts)
    row = np.repeat(np.arange(len(batch)), batch["matches"].value_lengths().to_numpy())
    word = batch["matches"].flatten().field("word").to_numpy()
    matched_indexes = (row_offsets[row] + word)[word < ngram_counts[row]]
    row_scoped_hashes = hash_pairs(hashes, ngram_rows)
    is_shared = pc.is_in(
        row_scoped_hashes, pa.array(row_scoped_hashes[matched_indexes])
    ).to_numpy(zero_copy_only=False)

    last_seed_offset = search.min_words - search.seed_words
    runs = MatchRuns.of(batch["matches"], search.seed_words)
    has_earlier_source = (runs.source_id < batch["doc_id"].to_numpy()[runs.row]) & (
        runs.word + runs.length <= ngram_counts[runs.row]
    )
    is_resolved = np.zeros(len(hashes), bool)
    is_resolved[
        concat_ranges(
            row_offsets[runs.row] + runs.word,
            np.maximum(runs.length - last_seed_offset, 0) * has_earlier_source,
        )
    ] = True

    starts = concat_ranges(
        row_offsets[:-1], np.maximum(ngram_counts - last_seed_offset, 0)
    )
    unshared_cumsum = lengths_to_offsets(~is_shared)
    unresolved_starts = starts[
        (unshared_cumsum[starts] == unshared_cumsum[starts + last_seed_offset + 1])
        & ~is_resolved[starts]
    ]
    seeds = hashes[unresolved_starts + last_seed_offset]
    for offset in range(0, last_seed_offset, search.seed_words):
        seeds = hash_pairs(seeds, hashes[unresolved_starts + offset])
    row, word = _to_row_word_indexes(unresolved_starts, ngram_counts)
    return _build_seed_batch(
        batch,
        tokens,
        seeds,
        row,
        word,
        _count_prior_occurrences(seeds, row, word)[0] == 0,
    )


def _build_seed_batch(
    batch: pa.RecordBatch,
    tokens: TokenisedTexts,
    seeds: np.ndarray,
    row: np.ndarray,
    word: np.ndarray,
    is_citable: np.ndarray,
) -> pa.RecordBatch:
    packed_position = (
        word << 32 | tokens.starts[tokens.first[row] + word] - tokens.text_offsets[row]
    )
    return pa.record_batch(
        {
            "seed": seeds,
            "doc_id": batch["doc_id"].take(row),
            "place": packed_position,
            "citable": is_citable,
        }
    )


def _to_row_word_indexes(
    indexes: np.ndarray, ngram_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row_offsets = lengths_to_offsets(ngram_counts)
    row = np.searchsorted(row_offsets, indexes, "right") - 1
    return row, indexes - row_offsets[row]


def _count_prior_occurrences(
    hashes: np.ndarray, row: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's number of prior occurrences in its text and, if any, the word distance to the previous one."""
    order = np.argsort(hash_pairs(hashes, row), kind="stable")
    run_starts = find_run_starts(hashes[order], row[order])
    occurrence = np.empty_like(order)
    distance = np.empty_like(order)
    occurrence[order] = np.arange(len(order)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(order))
    )
    distance[order] = np.diff(word[order], prepend=0)
    return occurrence, distance
