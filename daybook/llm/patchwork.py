"""Find composite passages, whose parts all first occurred in earlier quotes below the minimum passage length.

Their seeds match those quotes rather than the document that contains the whole passage. However, that document's
seeds match the same quotes. Each such chain is therefore extracted with its surrounding words as a patch. Patches
are grouped by the source they quote and compared within each group.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybook.llm.chaining import (
    MAX_GAP_EDITS,
    FLOAT_TOLERANCE,
    Anchor,
    chains,
    find_chain_passages,
)
from daybook.llm.seeds import PassageSearch
from daybook.llm.vectors import (
    hash_pairs,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from daybook.llm.words import TokenisedTexts, merge_spans

PATCH_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "doc_id",
            "quoted_id",
            "offset",
            "start",
            "end",
            "stretch_start",
            "stretch_end",
        ),
        pa.int64(),
    )
    | {"words": pa.binary()}
)
SHARED_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "first_word", "end_word", "source_id", "source_word"), pa.int64()
    )
    | {"identity": pa.float64()}
)

# Repetitive text has anchors on every diagonal. Above this count, one edit-distance table is cheaper than trying each.
_FEW_ANCHORS_THRESHOLD = 10


class _Patch(NamedTuple):
    """A document's hashed ``words`` starting at ``offset``, with the relative spans of a chain and its stretch.

    A patch with ``start == end`` is used only as a source, never as a target.
    """

    doc_id: int
    quoted_id: int
    offset: int
    start: int
    end: int
    stretch_start: int
    stretch_end: int
    words: bytes


def build_patches(batch: pa.RecordBatch, search: PassageSearch) -> pa.RecordBatch:
    """Build the patches for a batch of documents from their ``text`` and ``chains``."""
    words = TokenisedTexts(batch["text"])
    margin = math.ceil(search.min_words / search.min_identity)
    patches = []
    hashes_by_doc = np.split(words.hashes(), words.first[1:-1])
    for doc_id, doc_chains, hashes in zip(
        batch["doc_id"].to_pylist(), batch["chains"].to_pylist(), hashes_by_doc
    ):
        for quoted_id, start, end, *stretch in _find_ambiguous_chains(
            doc_chains, search
        ):
            offset = max(0, start - margin)
            positions = (
                max(0, position - offset) for position in (start, end, *stretch)
            )
            patches.append(
                _Patch(
                    doc_id,
                    quoted_id,
                    offset,
                    *positions,
                    hashes[offset : end + margin].tobytes(),
                )._asdict()
            )
    return pa.RecordBatch.from_pylist(patches, PATCH_SCHEMA)


def find_shared_passages(patch_table: pa.Table, search: PassageSearch) -> pa.Table:
    """Find passages shared among one source's patches, aligning each with earlier ones until its chain is covered."""
    patches = sorted({_Patch(**row) for row in patch_table.to_pylist()})
    if patches[0].doc_id == patches[-1].doc_id:
        return SHARED_PASSAGE_SCHEMA.empty_table()
    doc_ids = [patch.doc_id for patch in patches]
    words = [np.frombuffer(patch.words, np.int64) for patch in patches]
    all_seeds = _hash_seeds(np.concatenate(words), search.seed_words)
    seed_overlap = search.seed_words - 1
    seeds = [
        all_seeds[start : max(start, end - seed_overlap)]
        for start, end in pairwise(lengths_to_offsets(list(map(len, words))))
    ]
    order = np.argsort(index_keys := np.concatenate(seeds), kind="stable")
    index_keys, postings = (
        index_keys[order],
        np.repeat(np.arange(len(patches)), list(map(len, seeds)))[order].data,
    )
    passages = []
    for patch, patch_words, patch_seeds in zip(patches, words, seeds):
        if patch.start == patch.end or not (
            num_earlier := bisect_left(doc_ids, patch.doc_id)
        ):
            continue
        query_seeds = np.fromiter(
            set(patch_seeds[patch.stretch_start : patch.stretch_end].tolist()), np.int64
        )
        bounds = zip(
            *(
                index_keys.searchsorted(query_seeds, side).tolist()
                for side in ("left", "right")
            )
        )
        posting_lists = [
            postings[start:end]
            for start, end in bounds
            if postings[start] < num_earlier
        ]
        target = patch_words.tolist()
        covered = np.zeros(len(patch_words), bool)
        chain_coverage = covered[patch.start : patch.end]
        is_chain_covered = False
        for candidate in _candidates(posting_lists, num_earlier):
            if not _may_align(target, source := words[candidate].tolist(), search):
                continue
            anchor_rows = _find_anchors(
                patch_seeds, seeds[candidate], search.seed_words
            )
            if len(anchor_rows) > _FEW_ANCHORS_THRESHOLD:
                if not _may_cover_words(
                    patch_words,
                    words[candidate],
                    patch.start + np.flatnonzero(~chain_coverage),
                    search,
                ):
                    continue
            anchors = list(map(Anchor._make, anchor_rows.tolist()))
            for indexes in chains(anchors, search.gap_cost):
                chain = [anchors[index] for index in indexes]
                if (
                    chain[-1].target + chain[-1].weight - chain[0].target
                    < search.min_chain_words
                ):
                    continue
                for passage in find_chain_passages(
                    target,
                    source,
                    chain,
                    covered,
                    search.min_words,
                    search.min_identity,
                ):
                    span = (
                        patch.offset + passage.target_start,
                        patch.offset + passage.target_end,
                    )
                    source_location = (
                        doc_ids[candidate],
                        patches[candidate].offset + passage.source_start,
                    )
                    passages.append(
                        dict(
                            zip(
                                SHARED_PASSAGE_SCHEMA.names,
                                (
                                    patch.doc_id,
                                    *span,
                                    *source_location,
                                    passage.identity,
                                ),
                            )
                        )
                    )
                    if is_chain_covered := chain_coverage.all():
                        break
                if is_chain_covered:
                    break
            if is_chain_covered:
                break
    return pa.Table.from_pylist(passages, SHARED_PASSAGE_SCHEMA)


def _find_ambiguous_chains(
    doc_chains: list[dict], search: PassageSearch
) -> Iterator[tuple[int, ...]]:
    """Yield the source id, span and stretch span of each chain that may belong to a passage from another source.

    A stretch is a group of chains whose gaps are small enough for an alignment to bridge. It must be at least as long
    as a passage's minimum number of unedited words. A chain that is certain to be a passage rules out the chains it
    contains, and yields a source-only span at each end where its stretch continues.
    """
    spans = np.empty((len(doc_chains), 2), np.int64)
    confirmed = np.empty(len(doc_chains), bool)
    for index, chain in enumerate(doc_chains):
        anchors = np.array(chain["anchors"])
        starts = anchors[:, :2]
        ends = anchors[:, :2] + anchors[:, 3:]
        gaps = starts[1:] - ends[:-1]
        edits = gaps.max(axis=1) - np.minimum(gaps.min(axis=1), 0)
        length = ends[-1, 0] - starts[0, 0]
        within_edit_budget = (
            edits.sum() <= (1 - search.min_identity) * length
            and edits.max(initial=0) < MAX_GAP_EDITS
        )
        spans[index], confirmed[index] = (
            starts[0, 0],
            ends[-1, 0],
        ), length >= search.min_words and within_edit_budget
    stretches = merge_spans(spans + [0, MAX_GAP_EDITS]) - [0, MAX_GAP_EDITS]
    stretches = stretches[np.searchsorted(stretches[:, 0], spans[:, 0], "right") - 1]
    covered = np.zeros(spans.max(), bool)
    padding = search.min_chain_words
    for start, end in spans[confirmed]:
        covered[start:end] = True
    for chain, (start, end), (stretch_start, stretch_end), is_confirmed in zip(
        doc_chains, spans.tolist(), stretches.tolist(), confirmed
    ):
        if is_confirmed:
            patch_spans = [
                (boundary, boundary)
                for boundary in (start, end)
                if stretch_start < boundary < stretch_end
            ]
        elif (
            stretch_end - stretch_start >= search.min_words * search.min_identity
            and not covered[start:end].all()
        ):
            patch_spans = [(start, end)]
        else:
            continue
        for span in patch_spans:
            yield chain[
                "source_id"
            ], *span, stretch_start - padding, stretch_end + padding


def _candidates(posting_lists: list[memoryview], end: int) -> Iterator[int]:
    """Yield the patch indexes below ``end`` whose matching seeds are not a subset of any one earlier patch's seeds.

    Of several patches with the same seeds, only the first is therefore tried. Each seed's posting list must be sorted
    and contain an index of at least ``end`` as a sentinel, which the target patch provides.
    """
    candidate, missing_seed_groups = 0, [posting_lists]
    while missing_seed_groups[0] and candidate < end:
        for group in missing_seed_groups:
            if (
                next_candidate := min(
                    [postings[bisect_left(postings, candidate)] for postings in group]
                )
            ) > candidate:
                candidate = next_candidate
                break
        else:
            yield candidate
            missing_seed_groups.insert(
                0,
                [
                    postings
                    for postings in posting_lists
                    if postings[bisect_left(postings, candidate)] > candidate
                ],
            )
            candidate += 1


def _may_align(target: list[int], source: list[int], search: PassageSearch) -> bool:
    """Check that each text has a passage-length span that starts and ends on shared words and contains enough of them."""
    min_identity = search.min_identity
    for words, other_words, min_length in (
        (target, source, search.min_words),
        (source, target, search.min_words * min_identity),
    ):
        is_shared = bytes(map(set(other_words).__contains__, words))
        if is_shared.count(1) < math.floor(min_length * min_identity):
            return False
        (positions,) = np.frombuffer(is_shared, bool).nonzero()
        surplus = np.arange(len(positions)) - min_identity * positions
        suffix_max = np.append(np.maximum.accumulate(surplus[::-1])[::-1], -np.inf)
        if not (
            suffix_max[
                positions.searchsorted(positions + min_length - 1 - FLOAT_TOLERANCE)
            ]
            - surplus
            >= min_identity - 1 - FLOAT_TOLERANCE
        ).any():
            return False
    return True


def _may_cover_words(
    target: np.ndarray,
    source: np.ndarray,
    uncovered_positions: np.ndarray,
    search: PassageSearch,
) -> bool:
    """Check whether a passage could include any of ``uncovered_positions``. Always true for long texts.

    Such a span starts and ends on a match and stays within the edit budget. Word counts reject most spans, and a
    single-diagonal check accepts most of the rest, so few texts need edit distances computed from every start.
    """
    if max(len(target), len(source)) > 5 * search.min_words:
        return True
    match_matrix = target[:, None] == source
    source_counts = match_matrix.sum(axis=1)
    (shared_positions,) = source_counts.nonzero()
    starts = shared_positions[
        shared_positions
        <= min(uncovered_positions[-1], shared_positions[-1] + 1 - search.min_words)
    ]
    ends = shared_positions[
        shared_positions
        >= max(uncovered_positions[0], shared_positions[0] - 1 + search.min_words)
    ]
    min_ends = np.maximum(
        uncovered_positions[uncovered_positions.searchsorted(starts)],
        starts + search.min_words - 1,
    )
    max_edits = (
        (ends + 1 - starts[:, None]) * (1 / search.min_identity - 1) + FLOAT_TOLERANCE
    ).astype(np.int16)
    max_edits[
        (ends < min_ends[:, None])
        | (_count_surplus_words(target, source_counts, starts)[:, ends] > max_edits)
    ] = -1
    if not (is_feasible := max_edits >= 0).any():
        return False
    row_mask = is_feasible.any(axis=1)
    column_mask = is_feasible.any(axis=0)
    candidate_spans = (
        starts[row_mask],
        ends[column_mask],
        max_edits[row_mask][:, column_mask],
    )
    return _aligns_without_indels(match_matrix, *candidate_spans) or _fits_with_gaps(
        match_matrix, *candidate_spans
    )


def _count_surplus_words(
    target: np.ndarray, source_counts: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Count the word occurrences in excess of ``source_counts``, from each start through each target position."""
    order = np.argsort(target, kind="stable")
    lookback = np.arange(len(order)) - source_counts[order]
    earlier_positions = order[np.maximum(lookback, 0)]
    last_surplus_start = np.empty_like(order)
    last_surplus_start[order] = np.where(
        (lookback >= 0) & (target[earlier_positions] == target[order]),
        earlier_positions,
        -1,
    )
    return (last_surplus_start >= starts[:, None]).cumsum(axis=1, dtype=np.int16)


def _aligns_without_indels(
    match_matrix: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_edits: np.ndarray,
) -> bool:
    """Check whether the shortest feasible span from any start aligns within ``max_edits`` using only substitutions."""
    window = match_matrix[starts[0] : ends[-1] + 1]
    first_feasible = (max_edits >= 0).argmax(axis=1)
    length, width = window.shape
    padded = np.zeros(length * (length + width + 1), bool)
    padded[:-length].reshape(length, -1)[:, length:] = window
    diagonals = padded.reshape(length, -1)
    match_counts = diagonals.cumsum(axis=0, dtype=np.int16)
    first = starts - starts[0]
    last = ends[first_feasible] - starts[0]
    min_matches = last - first - max_edits[np.arange(len(starts)), first_feasible]
    return (
        diagonals[first]
        & diagonals[last]
        & (match_counts[last] - match_counts[first] >= min_matches[:, None])
    ).any()


def _fits_with_gaps(
    match_matrix: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_edits: np.ndarray,
) -> bool:
    """Check whether the edit distance from any start to any end is within ``max_edits``.

    For each source position and start, the dynamic programming table holds the words consumed in both texts minus
    the edits. A match scores two, a substitution one, and a gap zero.
    """
    source_positions = np.arange(match_matrix.shape[1], dtype=np.int16)
    step_scores = match_matrix[:, :, None] + np.int16(1)
    scores = np.full(
        (len(source_positions) + 1, len(starts)), np.iinfo(np.int16).min // 2, np.int16
    )
    start_indexes, end_indexes = (
        {position: index for index, position in enumerate(bounds.tolist())}
        for bounds in (starts, ends)
    )
    for position in range(starts[0], ends[-1] + 1):
        matched_positions = source_positions[match_matrix[position]]
        if position in start_indexes:
            scores[matched_positions, start_indexes[position]] = (
                position + matched_positions
            )
            active_scores = scores[:, : start_indexes[position] + 1]
        if (
            position in end_indexes
            and (
                scores[matched_positions] + max_edits[:, end_indexes[position]]
                >= position + matched_positions[:, None]
            ).any()
        ):
            return True
        np.maximum(
            active_scores[:-1] + step_scores[position],
            active_scores[1:],
            out=active_scores[1:],
        )
        np.maximum.accumulate(active_scores, out=active_scores)
    return False


def _hash_seeds(words: np.ndarray, width: int) -> np.ndarray:
    seeds = words[width - 1 :]
    for shift in range(width - 1):
        seeds = hash_pairs(seeds, words[shift : shift + len(seeds)])
    return seeds


def _find_anchors(target: np.ndarray, source: np.ndarray, width: int) -> np.ndarray:
    """Return one row of ``Anchor`` fields for each run of matching seeds on a diagonal."""
    order = source.argsort()
    left, right = (
        source[order].searchsorted(target, side) for side in ("left", "right")
    )
    target_positions = np.repeat(np.arange(len(target)), right - left)
    # Pack the diagonal into the high 32 bits and the position into the low 32 bits, so a run is consecutive integers.
    packed_matches = np.sort(
        order[concat_ranges(left, right - left)] - target_positions << 32
        | target_positions
    )
    run_starts = find_run_starts(packed_matches - np.arange(len(packed_matches)))
    (diagonals, target_positions), lengths = (
        np.divmod(packed_matches[run_starts], 1 << 32),
        np.append(run_starts[1:], len(packed_matches)) - run_starts,
    )
    return np.array(
        [target_positions, target_positions + diagonals, lengths, lengths + width - 1]
    ).T
