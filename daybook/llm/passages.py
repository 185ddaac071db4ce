"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Each seed (a short word n-gram) is joined only to its first occurrence in the corpus, so a passage shared by
a million documents produces only a million matches. A document's matches with each source are chained, the
source excerpt spanned by each chain is fetched, and the two are aligned word by word.

All of a passage's seeds may have first occurred in even earlier quotes that are below the minimum length. A
second join on passage-length seeds handles these rare cases, so no exact repeat is missed. For edited repeats,
the documents that combine such quotes are compared with each other; see ``patchwork``.

Words are split on ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm.bundles import (
    pack_bundles,
    bundle_schema,
    factorize_keys,
    assign_shards,
    unpack_bundles,
)
from daybook.llm.chaining import MAX_GAP_EDITS, Anchor, chains, find_chain_passages
from daybook.llm.corpus import drop_stored_tables, store, select_texts, exclude_keys
from daybook.llm.patchwork import (
    SHARED_PASSAGE_SCHEMA,
    PATCH_SCHEMA,
    build_patches,
    find_shared_passages,
)
from daybook.llm.seeds import PassageSearch, MatchRuns, long_seeds, short_seeds
from daybook.llm.vectors import (
    hash_pairs,
    lengths_to_offsets,
    find_run_starts,
    slice_bounds,
    slice_text_batches,
)
from daybook.llm.words import TokenisedTexts, merge_spans
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import broadcast_if_small, join_dimension

# Bytes of source text fetched on each side of a chain, so the alignment can extend beyond it.
MARGIN_BYTES = 1_024

_MATCHES_PER_SLICE = 200_000

# Short seeds take more space than their text, so they are shuffled in this many sequential passes.
_SEED_PARTS = 3

# Bytes of text per shard. A task holds the seeds or the matches of one shard in memory.
_SHARD_BYTES = 8 << 20

_MATCHES_SCHEMA = "doc_id bigint, matches array<struct<source_id: bigint, word: bigint, origin: bigint>>"

_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "first_byte": pa.int32(),
        "last_byte": pa.int32(),
    }
    | {"anchors": pa.list_(pa.list_(pa.int32()))}
)
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(
        ("start", "end", "first_word", "end_word", "source_id", "source_word"),
        pa.int64(),
    )
    | {"identity": pa.float64()}
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_words", "n_repeated_words"), pa.int64())
    | {"passages": pa.list_(_PASSAGE_TYPE), "text": pa.string()}
)


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_repeated_words``, ``passages``, and ``text`` with those removed.

    A passage spans code points ``start`` to ``end`` and words ``first_word`` to ``end_word``, ends exclusive.
    It matches document ``source_id`` starting at word ``source_word``, with the given ``identity``. The source
    always has a smaller ``doc_id``, so the first occurrence is kept. Repeats within one text are also kept.

    Null texts stay null, and duplicate rows get the same result. A row whose id is null or shared with a
    different text cannot be ordered, so it is neither modified nor used as a source. Long texts are never
    truncated. Other columns are ignored, and empty input returns an empty result.
    """
    docs_with_ids = select_texts(docs).where("doc_id IS NOT NULL")
    id_conflicts = summarize(
        project(docs_with_ids, "doc_id", text="xxhash64(text)"),
        ["doc_id"],
        is_shared="min(text) < max(text)",
    )
    texts = exclude_keys(
        docs_with_ids, "doc_id", store(id_conflicts.where("is_shared").select("doc_id"))
    )
    num_shards = (
        1
        + (docs_with_ids.selectExpr("sum(octet_length(text))").first()[0] or 0)
        // _SHARD_BYTES
    )
    seed_fns = [
        partial(short_seeds, search=search, part=part, parts=_SEED_PARTS)
        for part in range(_SEED_PARTS)
    ]
    seed_matches = _find_seed_matches(texts, seed_fns, num_shards, with_own=True)
    exact_matches = _find_seed_matches(
        join_dimension(texts, seed_matches, ["doc_id"], "inner"),
        [partial(long_seeds, search=search)],
        num_shards,
    )
    match_chains = store(
        seed_matches.mapInArrow(
            lambda batches: _build_chain_batches(batches, search),
            from_arrow_schema(_CHAIN_SCHEMA),
        )
    )
    drop_stored_tables(seed_matches)
    composite_passages = store(
        _find_composite_passages(match_chains, texts, search, num_shards)
    )
    candidates = store(
        _attach_source_excerpts(match_chains, texts)
        .join(exact_matches, "doc_id", "full")
        .join(composite_passages, "doc_id", "left")
    )
    drop_stored_tables(exact_matches, match_chains, composite_passages)

    targets = project(docs, doc_id="bigint(doc_id)", text="string(text)")
    return join_dimension(targets, candidates, ["doc_id"]).mapInArrow(
        lambda batches: (
            _remove_batch_passages(batch, search)
            for batch in slice_text_batches(batches)
        ),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _find_seed_matches(
    texts: DataFrame, seed_fns: list[Callable], num_shards: int, with_own: bool = False
) -> DataFrame:
    """Return each document's ``matches``: a shared seed's start ``word`` and first occurrence (``source_id``, ``origin``).

    If ``with_own`` is set, the first document containing a shared seed also matches itself. Duplicate rows count once.
    """

    def shard_seeds(
        seed_fn: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for seeds in map(seed_fn, slice_text_batches(batches)):
            fields = {
                name: seeds[name].to_numpy(zero_copy_only=False)
                for name in seeds.column_names
            }
            yield from pack_bundles(
                assign_shards(fields["seed"], num_shards), **fields
            ).to_batches()

    def match_first_occurrences(bundles: pa.Table) -> pa.Table:
        shard = unpack_bundles(bundles)
        unique_seeds, seed_codes = factorize_keys(shard.seed)
        citable_rows = np.flatnonzero(shard.citable)
        first_id = np.full(len(unique_seeds), np.iinfo(np.int64).max)
        first_row = np.empty(len(unique_seeds), np.intp)
        np.minimum.at(first_id, seed_codes[citable_rows], shard.doc_id[citable_rows])
        is_later = first_id[seed_codes] < shard.doc_id
        earliest_rows = citable_rows[~is_later[citable_rows]]
        first_row[seed_codes[earliest_rows]] = earliest_rows
        match_rows = np.flatnonzero(
            np.bincount(seed_codes[is_later], minlength=len(unique_seeds))[seed_codes]
            if with_own
            else is_later
        )
        match_rows = match_rows[
            np.lexsort(
                (
                    shard.seed[match_rows],
                    shard.place[match_rows],
                    shard.doc_id[match_rows],
                )
            )
        ]
        match_rows = match_rows[
            find_run_starts(
                shard.doc_id[match_rows],
                shard.place[match_rows],
                shard.seed[match_rows],
            )
        ]
        doc_ids = shard.doc_id[match_rows]
        source_rows = first_row[seed_codes[match_rows]]
        match_fields = {
            "source_id": shard.doc_id[source_rows],
            "word": shard.place[match_rows] >> 32,
            "origin": shard.place[source_rows],
        }
        return pack_bundles(
            assign_shards(hash_pairs(doc_ids, 0), num_shards),
            doc_id=doc_ids,
            **match_fields,
        )

    def group_by_document(bundles: pa.Table) -> pa.Table:
        shard = unpack_bundles(bundles)
        order = np.argsort(shard.doc_id, kind="stable")
        doc_starts = find_run_starts(shard.doc_id[order])
        match_batch = pa.record_batch(
            {
                name: getattr(shard, name)[order]
                for name in ("source_id", "word", "origin")
            }
        )
        matches = pa.ListArray.from_arrays(
            np.append(doc_starts, len(order)), match_batch.to_struct_array()
        )
        return pa.table({"doc_id": shard.doc_id[order[doc_starts]], "matches": matches})

    seed_parts = (
        texts.mapInArrow(
            partial(shard_seeds, seed_fn), bundle_schema("seed doc_id place citable")
        )
        for seed_fn in seed_fns
    )
    schema = bundle_schema("doc_id source_id word origin")
    match_parts = [
        store(part.groupBy("shard").applyInArrow(match_first_occurrences, schema))
        for part in seed_parts
    ]
    by_document = store(
        union_all(match_parts)
        .groupBy("shard")
        .applyInArrow(group_by_document, _MATCHES_SCHEMA)
    )
    drop_stored_tables(*match_parts)
    return by_document


def _build_chain_batches(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(
            batch["matches"].value_lengths().to_numpy(), _MATCHES_PER_SLICE
        ):
            yield pa.RecordBatch.from_pylist(
                list(_iter_chain_rows(batch.slice(start, end - start), search)),
                _CHAIN_SCHEMA,
            )


def _iter_chain_rows(batch: pa.RecordBatch, search: PassageSearch) -> Iterator[dict]:
    """Yield the chains between each document and each of its sources. A run of consecutive matches is one anchor.

    An alignment cannot bridge diagonals more than ``MAX_GAP_EDITS`` apart, which filters out most spurious matches.
    """
    runs = MatchRuns.of(batch["matches"], search.seed_words)
    doc_ids = batch["doc_id"].to_numpy()[runs.row]
    weights = runs.length + search.seed_words - 1
    anchor_rows = np.column_stack([runs.word, runs.source_word, runs.length, weights])
    diagonal_bands = np.cumsum(
        np.diff(runs.word - runs.source_word, prepend=0) > MAX_GAP_EDITS
    )
    group_starts = find_run_starts(runs.row, runs.source_id, diagonal_bands)
    span_lengths = np.maximum.reduceat(
        runs.word + weights, group_starts
    ) - np.minimum.reduceat(runs.word, group_starts)
    is_candidate = (span_lengths >= search.min_chain_words) & (
        runs.source_id < doc_ids
    )[group_starts]
    for start, end in zip(
        group_starts[is_candidate],
        np.append(group_starts[1:], len(anchor_rows))[is_candidate],
    ):
        anchors = [Anchor(*row) for row in anchor_rows[start:end].tolist()]
        for chain in chains(anchors, search.gap_cost):
            first_anchor = anchors[chain[0]]
            last_anchor = anchors[chain[-1]]
            if (
                last_anchor.target + last_anchor.weight - first_anchor.target
                >= search.min_chain_words
            ):
                yield {
                    "doc_id": doc_ids[start],
                    "source_id": runs.source_id[start],
                    "first_byte": runs.first_byte[start + chain[0]],
                    "last_byte": runs.last_byte[start + chain[-1]],
                    "anchors": [list(anchors[index]) for index in chain],
                }


def _find_composite_passages(
    match_chains: DataFrame, texts: DataFrame, search: PassageSearch, num_shards: int
) -> DataFrame:
    """Return each document's composite passages (``pieced``), whose sources contain the same earlier quotes as it does."""
    by_document = summarize(
        match_chains, ["doc_id"], chains="collect_list(struct(source_id, anchors))"
    )
    patches = join_dimension(texts, by_document, ["doc_id"], "inner").mapInArrow(
        lambda batches: (
            build_patches(batch, search) for batch in slice_text_batches(batches)
        ),
        from_arrow_schema(PATCH_SCHEMA),
    )
    # Repartition explicitly: patches are small but slow to compare, so size-based partitioning gives too few tasks.
    repartitioned = patches.repartition(num_shards, "quoted_id")
    passages = repartitioned.groupBy("quoted_id").applyInArrow(
        lambda group: find_shared_passages(group, search),
        from_arrow_schema(SHARED_PASSAGE_SCHEMA),
    )
    return summarize(
        passages,
        ["doc_id"],
        pieced=f"collect_set(struct({', '.join(SHARED_PASSAGE_SCHEMA.names[1:])}))",
    )


def _attach_source_excerpts(match_chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each document's ``chains``, each with a source ``excerpt`` in which the first anchor starts at byte ``lead``."""
    source_ids = match_chains.select("source_id").distinct()
    sources = project(texts, source_id="doc_id", source="CAST(text AS BINARY)")
    sources = sources.join(
        broadcast_if_small(source_ids, source_ids.count()), "source_id", "left_semi"
    ).distinct()
    with_excerpts = project(
        join_dimension(match_chains, sources, ["source_id"], "inner"),
        "*",
        lead=f"least(first_byte, {MARGIN_BYTES})",
        excerpt=f"substring(source, first_byte - lead + 1, lead + last_byte - first_byte + {MARGIN_BYTES})",
    )
    return summarize(
        with_excerpts,
        ["doc_id"],
        chains="collect_list(struct(source_id, anchors, lead, excerpt))",
    )


def _remove_batch_passages(
    batch: pa.RecordBatch, search: PassageSearch
) -> pa.RecordBatch:
    """Align the chains of a batch of documents and remove the repeated passages from their texts."""
    words = TokenisedTexts(batch["text"])
    source_ids, anchors, lead_bytes, excerpts = batch["chains"].flatten().flatten()
    excerpt_words = TokenisedTexts(excerpts)
    lead_words = (
        np.searchsorted(
            excerpt_words.starts,
            excerpt_words.text_offsets[:-1] + lead_bytes.to_numpy(),
        )
        - excerpt_words.first[:-1]
    )
    source_hashes = np.split(excerpt_words.hashes(), excerpt_words.first[1:-1])
    all_chains = list(
        zip(
            source_ids.to_pylist(),
            anchors.to_pylist(),
            lead_words.tolist(),
            source_hashes,
        )
    )
    chain_offsets = lengths_to_offsets(
        batch["chains"].value_lengths().fill_null(0).to_numpy()
    )
    runs = MatchRuns.of(batch["matches"], search.min_words)
    run_ends = runs.word + runs.length + search.min_words - 1
    exact_repeats = np.column_stack(
        [runs.word, run_ends, runs.source_id, runs.source_word]
    )
    run_offsets = np.searchsorted(runs.row, np.arange(len(batch) + 1))

    hashes = words.hashes()
    texts = batch["text"].to_pylist()
    passages = [[] for _ in texts]
    repeated_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(chain_offsets) + np.diff(run_offsets)):
        target = hashes[words.first[row] : words.first[row + 1]].tolist()
        covered = np.zeros(len(target), bool)
        doc_passages = list(
            _align_document_chains(
                target,
                all_chains[chain_offsets[row] : chain_offsets[row + 1]],
                covered,
                search,
            )
        )
        doc_passages += _find_uncovered_repeats(
            exact_repeats[run_offsets[row] : run_offsets[row + 1]].tolist(), covered
        )
        doc_passages += _filter_adding_coverage(
            batch["pieced"][row].as_py() or [], covered
        )
        if doc_passages := list(_drop_nested_passages(doc_passages)):
            spans = np.array([passage[:2] for passage in doc_passages])
            passages[row] = [
                (*char_span, *passage)
                for char_span, passage in zip(
                    words.character_spans(row, spans).tolist(), doc_passages
                )
            ]
            repeated_counts[row] = covered.sum()
            removed_spans = [
                (0, 0),
                *words.character_spans(row, merge_spans(spans)).tolist(),
                (None, None),
            ]
            texts[row] = "".join(
                texts[row][start:end]
                for (_, start), (end, _) in pairwise(removed_spans)
            )
    return pa.record_batch(
        [batch["doc_id"], words.counts, repeated_counts, passages, texts],
        schema=_RESULT_SCHEMA,
    )


def _align_document_chains(
    target: list[int],
    doc_chains: list[tuple],
    covered: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple]:
    """Yield the passages along one document's chains, longest chain first, skipping chains already ``covered``."""

    def sort_key(chain: tuple) -> tuple:
        source_id, anchors, _, _ = chain
        return anchors[0][0] - anchors[-1][0] - anchors[-1][2], source_id, anchors

    for source_id, anchors, lead_words, source in sorted(doc_chains, key=sort_key):
        excerpt_offset = anchors[0][1] - lead_words
        chain = [
            Anchor(target_start, source_start - excerpt_offset, length, weight)
            for target_start, source_start, length, weight in anchors
        ]
        for passage in find_chain_passages(
            target,
            source.tolist(),
            chain,
            covered,
            search.min_words,
            search.min_identity,
        ):
            yield passage.target_start, passage.target_end, source_id, passage.source_start + excerpt_offset, passage.identity


def _filter_adding_coverage(
    composite_passages: list[dict], covered: np.ndarray
) -> Iterator[tuple]:
    """Yield the passages that cover additional words, longest first, updating ``covered`` in place."""
    passages = (tuple(passage.values()) for passage in composite_passages)
    for start, end, *source in sorted(
        passages, key=lambda passage: (passage[0] - passage[1], passage)
    ):
        if not covered[start:end].all():
            covered[start:end] = True
            yield start, end, *source


def _drop_nested_passages(passages: list[tuple]) -> Iterator[tuple]:
    """Yield the passages in order of position, skipping any that is contained in another."""
    max_end = 0
    for passage in sorted(passages, key=lambda passage: (passage[0], -passage[1])):
        if passage[1] > max_end:
            max_end = passage[1]
            yield passage


def _find_uncovered_repeats(
    exact_repeats: list[list[int]], covered: np.ndarray
) -> Iterator[tuple]:
    """Yield the exact repeats needed to cover words that alignment missed, updating ``covered`` in place."""
    for (start, end, *source), (next_start, next_end, *_) in pairwise(
        [*sorted(exact_repeats), [len(covered)] * 2]
    ):
        if not (
            covered[start : min(end, next_start)].all() and covered[next_end:end].all()
        ):
            covered[start:end] = True
            yield start, end, *source, 1.0
