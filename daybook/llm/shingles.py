"""Task-local operations on word shingle sets: MinHash signatures, sketches and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from daybook.llm.vectors import (
    hash_pairs,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slice_bounds,
)
from daybook.llm.words import TokenisedTexts

SIGNATURE_SIZE = 128
SKETCH_BITS = 4

# Shingles per chunk of the incidence matrix. Chunking bounds its memory use regardless of text length.
_SHINGLES_PER_CHUNK = 4_096

_PAIRS_PER_SLICE = 50_000


def compute_minhash_signatures(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and MinHash signature, with one 32-bit value per permutation."""
    shingles, counts = TokenisedTexts(texts).windows(width)
    signatures = np.zeros((len(counts), SIGNATURE_SIZE), np.int32)
    non_empty = np.flatnonzero(counts)
    permuted = np.empty_like(shingles)
    starts = lengths_to_offsets(counts)[non_empty]
    for position, multiplier in enumerate(hash_pairs(np.arange(SIGNATURE_SIZE), 1) | 1):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[non_empty, position] = (
            np.minimum.reduceat(permuted, starts) >> 8
        ).astype(np.int32)
    return counts, signatures


def pack_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the lowest ``SKETCH_BITS`` bits of each MinHash value into 64-bit words, one bit plane at a time."""
    planes = [np.packbits(signatures >> bit & 1, axis=1) for bit in range(SKETCH_BITS)]
    return np.hstack(planes).view(np.int64)


def unpack_sketches(sketches: np.ndarray) -> np.ndarray:
    """Recover the low bits of each MinHash value from the output of ``pack_sketches``."""
    planes = np.unpackbits(sketches.view(np.uint8), axis=1).reshape(
        len(sketches), SKETCH_BITS, -1
    )
    return sum(planes[:, bit] << bit for bit in range(SKETCH_BITS))


def find_similar_in_buckets(
    sizes: np.ndarray, sketches: np.ndarray, min_agreement: int
) -> Iterator[np.ndarray]:
    """Yield the row pairs within each bucket whose sketches match in at least ``min_agreement`` positions.

    Buckets are consecutive runs of rows with the given ``sizes``. Pairs are yielded in bounded batches,
    each a 2 x N array of left and right row indices.
    """
    rows = np.arange(len(sketches))
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - rows - 1
    halves = np.ascontiguousarray(
        sketches.view(np.uint64).reshape(-1, SKETCH_BITS, SIGNATURE_SIZE // 64).T
    )
    for start, end in slice_bounds(pair_counts, _PAIRS_PER_SLICE):
        left, right = np.repeat(rows[start:end], pair_counts[start:end]), concat_ranges(
            rows[start:end] + 1, pair_counts[start:end]
        )
        mismatches = sum(
            np.bitwise_count(
                np.bitwise_or.reduce(
                    planes.take(left, axis=1) ^ planes.take(right, axis=1)
                )
            )
            for planes in halves
        )
        is_similar = mismatches <= SIGNATURE_SIZE - min_agreement
        yield np.stack([left[is_similar], right[is_similar]])


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every text's distinct shingles in one sorted array, and the text index of each entry."""
    shingles, counts = TokenisedTexts(texts).windows(width)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(shingles, kind="stable")
    order = order[find_run_starts(shingles[order], text_ids[order])]
    return shingles[order], text_ids[order]


def find_majority_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Return the shingles that occur in more than half of the texts."""
    shingles, doc_freqs = np.unique(
        compute_shingle_sets(texts, width)[0], return_counts=True
    )
    return shingles[2 * doc_freqs > len(texts)]


def jaccard_with_pivots(texts: pa.Array, pivots: pa.Array, width: int) -> np.ndarray:
    """Compute the Jaccard similarity between each text and its pivot, a list of distinct shingles."""
    shingles, text_ids = compute_shingle_sets(texts, width)
    pivot_sizes = pivots.value_lengths().fill_null(0).to_numpy()
    pivot_keys = hash_pairs(
        pivots.flatten().to_numpy(), np.repeat(np.arange(len(pivots)), pivot_sizes)
    )
    overlap = np.bincount(
        text_ids[
            np.isin(hash_pairs(shingles, text_ids), pivot_keys, assume_unique=True)
        ],
        minlength=len(texts),
    )
    return overlap / np.maximum(
        np.bincount(text_ids, minlength=len(texts)) + pivot_sizes - overlap, 1
    )


def jaccard_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix. Every text must contain at least one word."""
    shingles, text_ids = compute_shingle_sets(texts, width)
    sizes = np.bincount(text_ids)
    doc_freqs = np.diff(find_run_starts(shingles), append=len(shingles))
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = lengths_to_offsets(doc_freqs)
    overlap = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(doc_freqs), _SHINGLES_PER_CHUNK):
        end = min(start + _SHINGLES_PER_CHUNK, len(doc_freqs))
        entries = slice(offsets[start], offsets[end])
        incidence = np.zeros((len(sizes), end - start), np.float32)
        incidence[text_ids[entries], columns[entries] - start] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, sizes)
    return overlap / (sizes[:, None] + sizes - overlap)


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given edges from ``left`` to ``right``."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent
