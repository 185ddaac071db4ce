"""Collinear chaining of matches between two texts, and word-level alignment along a chain."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

# Split a chain when the gap between two anchors needs this many edits, to preserve new text between duplicates.
MAX_GAP_EDITS = 20

# Stop extending an alignment after this many edits without improvement.
_MAX_EDITS_WITHOUT_MATCH = 5

# Sentinel offset for a diagonal that has not been reached yet. It is still negative after being incremented.
_UNREACHED = -2

# Prevents floating-point error from rejecting a ratio that is exactly at a threshold.
FLOAT_TOLERANCE = 1e-9


class Anchor(NamedTuple):
    """A run of ``length`` seed matches starting at word offsets ``target`` and ``source``, with score ``weight``."""

    target: int
    source: int
    length: int
    weight: int


class Alignment(NamedTuple):
    target_start: int
    target_end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.target_end - self.target_start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix maximum queries over (value, anchor index) entries."""

    def __init__(self, size: int) -> None:
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def up_to(self, index: int) -> tuple[float, int]:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def chains(anchors: Sequence[Anchor], gap_cost: float) -> Iterator[list[int]]:
    """Partition the anchor indexes into collinear chains, yielding the highest-scoring chain first.

    A chain's score is the sum of its anchor weights minus ``gap_cost`` for each word skipped in either text.
    The gap cost separates into one term per anchor, so the best predecessor is a prefix maximum over source
    positions, among the anchors that have already ended in the target. Runs in O(n log n).
    """
    source_ends = sorted({anchor.source + anchor.length for anchor in anchors})
    tree = _MaxFenwickTree(len(source_ends))
    scores = [0.0] * len(anchors)
    predecessors = [-1] * len(anchors)
    start_events = (
        (anchor.target, True, index) for index, anchor in enumerate(anchors)
    )
    end_events = (
        (anchor.target + anchor.length, False, index)
        for index, anchor in enumerate(anchors)
    )
    for position, is_start, index in sorted([*start_events, *end_events]):
        _, source, length, weight = anchors[index]
        if is_start:
            value, best = tree.up_to(bisect_right(source_ends, source))
            gain = value - gap_cost * (position + source)
            scores[index], predecessors[index] = (
                (weight + gain, best) if gain > 0 else (weight, -1)
            )
        else:
            value = scores[index] + gap_cost * (position + source + length)
            tree.offer(bisect_right(source_ends, source + length), (value, index))

    visited = {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_chain_passages(
    target: list[int],
    source: list[int],
    chain: list[Anchor],
    covered: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield a chain's alignments of at least ``min_words``, then search more thoroughly from each uncovered anchor.

    Aligned words are marked in ``covered`` in place. Chains and anchors that are already covered are skipped.
    """
    if covered[chain[0].target : chain[-1].target + chain[-1].weight].all():
        return
    for alignment in align_chain(target, source, chain, min_identity):
        if alignment.target_end - alignment.target_start >= min_words:
            covered[alignment.target_start : alignment.target_end] = True
            yield alignment
    for anchor in chain:
        if not covered[anchor.target : anchor.target + anchor.length].all():
            if alignment := find_best_passage(
                target, source, anchor, min_words, min_identity
            ):
                covered[alignment.target_start : alignment.target_end] = True
                yield alignment


def align_chain(
    target: list[int], source: list[int], chain: Sequence[Anchor], min_identity: float
) -> Iterator[Alignment]:
    """Align the words along a chain, using edit distance between anchors and extending both ends while the texts match.

    A segment below ``min_identity`` is split at the gap with the most edits, and each side is retried separately.
    """
    anchor_edits = [
        _count_mismatches(target[t : t + length], source[s : s + length])
        for t, s, length, _ in chain
    ]
    gap_edits = [
        edit_distance(
            target[a.target + a.length : b.target],
            source[a.source + a.length : b.source],
            MAX_GAP_EDITS,
        )
        for a, b in pairwise(chain)
    ]
    pending = [(0, len(chain) - 1)]
    while pending:
        first, last = pending.pop()
        gaps = gap_edits[first:last]
        if MAX_GAP_EDITS not in gaps:
            head, tail = chain[first], chain[last]
            edits = sum(anchor_edits[first : last + 1]) + sum(gaps)
            core = Alignment(
                head.target,
                tail.target + tail.length,
                head.source,
                tail.source + tail.length,
                edits,
            )
            if (
                extended := _extend_alignment(core, target, source, min_identity)
            ).identity >= min_identity:
                yield extended
                continue
        if gaps:
            split_index = first + gaps.index(max(gaps))
            pending += [(split_index + 1, last), (first, split_index)]


def find_best_passage(
    target: list[int],
    source: list[int],
    anchor: Anchor,
    min_words: int,
    min_identity: float,
) -> Alignment | None:
    """Return the passage through an anchor with the most unedited words, or None. It starts and ends on a match.

    ``align_chain`` only extends while the score improves, which leaves passages near the thresholds too short.
    This tries every split of the edit budget between the two sides, for passages of up to twice ``min_words``.
    """
    t = anchor.target
    s = anchor.source
    radius = math.ceil(2 * min_words / min_identity)
    before = target[max(0, t - radius) : t][::-1], source[max(0, s - radius) : s][::-1]
    after = target[t : t + radius], source[s : s + radius]
    windows = (left[::-1] + right for left, right in zip(before, after))
    if (
        max_length := _max_passage_length(*windows, len(before[0]), min_identity)
    ) < min_words:
        return None
    max_edits = math.ceil(min(max_length / min_identity, radius) * (1 - min_identity))
    forward_endpoints = _find_extension_endpoints(*after, max_edits)
    best, best_score = None, (-math.inf, 0)
    for t_before, s_before, edits_before in _find_extension_endpoints(
        *before, max_edits
    ):
        for t_after, s_after, edits_after in forward_endpoints:
            n_words = t_before + t_after
            edits = edits_before + edits_after
            if (
                n_words >= min_words
                and (score := (n_words - edits, -edits)) > best_score
            ):
                if 1 - edits / max(n_words, s_before + s_after) >= min_identity:
                    best = Alignment(
                        t - t_before, t + t_after, s - s_before, s + s_after, edits
                    )
                    best_score = score
    return best


def edit_distance(left: list[int], right: list[int], limit: int) -> int:
    """Return the Levenshtein distance, capped at ``limit``."""
    return next(
        edits
        for edits, wavefront in enumerate(_iter_wavefronts(left, right))
        if edits == limit or wavefront.get(len(right) - len(left)) == len(left)
    )


def _max_passage_length(
    target: list[int], source: list[int], position: int, min_identity: float
) -> int:
    """Return the length of the longest span around ``position`` that shares enough bigrams with the source.

    This bounds the passage length, because one edit breaks at most two bigrams.
    """
    source_bigrams = set(pairwise(source))
    max_miss_rate = 2 * (1 - min_identity)
    gains = np.fromiter(map(source_bigrams.__contains__, pairwise(target)), float) + (
        max_miss_rate - 1
    )
    backward, forward = (
        np.append(0, side).cumsum()
        for side in (gains[:position][::-1], gains[position:])
    )
    words_after = len(forward) - np.searchsorted(
        np.maximum.accumulate(forward[::-1]),
        -backward - max_miss_rate - FLOAT_TOLERANCE,
    )
    return int((np.arange(len(backward)) + words_after)[words_after > 0].max())


def _find_extension_endpoints(
    left: list[int], right: list[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """Return (left length, right length, edits) for each furthest-reaching extension that ends on a match.

    A single-word match after more than ``_MAX_EDITS_WITHOUT_MATCH`` edits without a new endpoint is ignored as
    coincidental.
    """
    endpoints, edits_at_last_match = {(0, 0): 0}, 0
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(left, right), max_edits + 1)
    ):
        for diagonal, i in wavefront.items():
            j = i + diagonal
            if i and j and left[i - 1] == right[j - 1] and (i, j) not in endpoints:
                if edits - edits_at_last_match <= _MAX_EDITS_WITHOUT_MATCH or (
                    min(i, j) > 1 and left[i - 2] == right[j - 2]
                ):
                    endpoints[i, j], edits_at_last_match = edits, edits
    return [(*endpoint, edits) for endpoint, edits in endpoints.items()]


def _count_mismatches(left: list[int], right: list[int]) -> int:
    return 0 if left == right else sum(a != b for a, b in zip(left, right))


def _extend_alignment(
    core: Alignment, target: list[int], source: list[int], min_identity: float
) -> Alignment:
    t_start, t_end, s_start, s_end, edits = core
    before = _find_best_extension(
        target[max(0, t_start - 2 * s_start) : t_start][::-1],
        source[:s_start][::-1],
        min_identity,
    )
    after = _find_best_extension(
        target[t_end : t_end + 2 * (len(source) - s_end)], source[s_end:], min_identity
    )
    edits += before[2] + after[2]
    return Alignment(
        t_start - before[0],
        t_end + after[0],
        s_start - before[1],
        s_end + after[1],
        edits,
    )


def _find_best_extension(
    left: list[int], right: list[int], min_identity: float
) -> tuple[int, int, int]:
    """Return (left length, right length, edits) of the best-scoring extension, where aligned words must offset each edit."""
    best = (0, 0, 0)
    best_score = -math.inf
    gain_per_word = 1 - min_identity
    max_gain = gain_per_word * min(len(left), len(right))
    for edits, wavefront in enumerate(_iter_wavefronts(left, right)):
        for diagonal, offset in wavefront.items():
            if (
                score := gain_per_word * (offset + diagonal if diagonal < 0 else offset)
                - edits
            ) > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
        if (
            edits - best[2] >= _MAX_EDITS_WITHOUT_MATCH
            or max_gain - (edits + 1) <= best_score
        ):
            break
    return best


def _iter_wavefronts(left: list[int], right: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest offset into ``left`` on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    n_rows, n_cols = len(left), len(right)
    max_offsets = {0: min(n_rows, n_cols)}
    previous = {-1: _UNREACHED, 0: -1, 1: _UNREACHED}
    low = 0
    high = 0
    while True:
        wavefront = {}
        for diagonal, max_offset in max_offsets.items():
            if (offset := previous[diagonal]) < max_offset:
                offset += 1
                if offset < (candidate := previous[diagonal - 1]) <= max_offset:
                    offset = candidate
                if offset <= (candidate := previous[diagonal + 1]) < max_offset:
                    offset = candidate + 1
                while offset < max_offset and left[offset] == right[offset + diagonal]:
                    offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        previous.update(wavefront)
        if wavefront[high] + high < n_cols:
            high += 1
            max_offsets[high], previous[high + 1] = (
                min(n_rows, n_cols - high),
                _UNREACHED,
            )
        if wavefront[low] < n_rows:
            low -= 1
            max_offsets[low], previous[low - 1] = min(n_rows, n_cols - low), _UNREACHED
