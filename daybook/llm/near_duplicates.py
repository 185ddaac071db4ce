"""Self-join a corpus on the Jaccard similarity of word shingles.

Identical texts are first deduplicated into one node, so exact duplicates cost no more than one document. The
chosen-path search then generates candidate groups of nodes, and every link is verified on the full shingle sets.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms a single
shingle, and long texts are never truncated. A null text, or one without words, matches nothing.
Empty input returns an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.chosen_path import ChosenPathSearch
from daybook.llm.corpus import (
    TEXT_DIGEST_SQL,
    drop_stored_tables,
    store,
    select_texts,
    exclude_keys,
)
from daybook.llm.shingles import compute_minhash_signatures, pack_sketches
from daybook.llm.tiles import TEXTS_PER_BLOCK, TiledComparison
from daybook.llm.vectors import slice_text_batches
from daybook.operators.frames import project, summarize
from daybook.operators.graph import connected_components
from daybook.operators.joins import broadcast_if_small, join_dimension

SHINGLE_WORDS = 5

# MinHash makes many passes over the shingles, which is fastest when they fit in the CPU cache.
_SIGNATURE_SLICE_BYTES = 256 << 10


def find_similarity_clusters(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = SHINGLE_WORDS,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and number of other similar rows (``n_links``).

    A cluster is a connected component of the similarity graph, identified by its smallest ``doc_id``. Duplicate
    texts and rows are linked like any others. Rows with a null id are clustered but never supply the cluster id.
    Other columns are ignored.
    """
    doc_digests = project(select_texts(docs), "doc_id", digest=TEXT_DIGEST_SQL)
    clustered = join_dimension(
        doc_digests,
        _cluster_texts(
            docs, search, TiledComparison(search.threshold, width, block_texts)
        ),
        ["digest"],
    )
    return project(
        clustered,
        "doc_id",
        class_id="coalesce(class_id, doc_id)",
        n_links="coalesce(n_links, 0)",
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = SHINGLE_WORDS,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster from ``find_similarity_clusters``, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    clusters = _cluster_texts(
        docs, search, TiledComparison(search.threshold, width, block_texts)
    )
    representatives = project(clusters.filter("leads"), "digest", first_id="class_id")
    representative_rows = _select_representative_rows(
        project(docs, "doc_id", row="struct(*)", digest=TEXT_DIGEST_SQL),
        representatives,
    )
    # Group by a hash of the digest so the join can still split the skewed partition of a heavily duplicated text.
    deduplicated = summarize(
        project(representative_rows, "row", key="sha1(digest)"),
        ["key"],
        row="any_value(row)",
    ).select("row.*")
    return exclude_keys(docs, TEXT_DIGEST_SQL, clusters.select("digest")).unionByName(
        deduplicated
    )


def find_similar_pairs(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = SHINGLE_WORDS,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per similar pair of distinct texts: their smallest ids (``left_id``, ``right_id``) and ``jaccard``."""
    signatures = _compute_text_signatures(docs, width)
    groups = search.candidate_groups(signatures)
    pairs = TiledComparison(search.threshold, width, block_texts).pairs(
        _select_candidate_texts(docs, signatures, groups), groups
    )
    drop_stored_tables(signatures)
    ordered_pairs = project(pairs, "jaccard", ids="array_sort(array(one, other))")
    return project(
        ordered_pairs, left_id="ids[0]", right_id="ids[1]", jaccard="jaccard"
    )


def _cluster_texts(
    docs: DataFrame, search: ChosenPathSearch, comparison: TiledComparison
) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``n_links`` for each text with an exact or near duplicate.

    ``leads`` flags the representative of each cluster.
    """
    signatures = _compute_text_signatures(docs, comparison.width)
    groups = search.candidate_groups(signatures)
    candidate_texts = _select_candidate_texts(docs, signatures, groups)
    link_counts = comparison.link_counts(candidate_texts, groups)
    drop_stored_tables(groups, candidate_texts)

    linked_nodes = signatures.join(
        summarize(link_counts, ["node"], links="sum(links)"), "node", "left"
    ).filter("copies > 1 OR links > 0")
    members = project(
        linked_nodes.join(
            connected_components(project(link_counts, a="node", b="root")),
            "node",
            "left",
        ),
        "digest",
        "first_id",
        component="coalesce(component, node)",
        n_links="copies - 1 + coalesce(links, 0)",
    )
    representatives = summarize(
        members, ["component"], leader="min(struct(first_id IS NULL, first_id, digest))"
    )
    joined = join_dimension(members, representatives, ["component"], "inner")
    result = store(
        project(
            joined,
            "digest",
            "n_links",
            class_id="leader.first_id",
            leads="digest = leader.digest",
        )
    )
    drop_stored_tables(signatures, link_counts)
    return result


def _compute_text_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Return one ``node`` per distinct text with words, with its count (``copies``), ``first_id`` and MinHash signature."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SIGNATURE_SLICE_BYTES):
            shingle_counts, minhashes = compute_minhash_signatures(batch["text"], width)
            columns = {
                "shingles": shingle_counts,
                "signature": _to_list_array(minhashes),
                "sketch": _to_list_array(pack_sketches(minhashes)),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": batch["digest"]} | columns
            ).filter(shingle_counts > 0)

    schema = "doc_id bigint, digest binary, shingles bigint, signature array<int>, sketch array<bigint>"
    signatures = project(select_texts(docs), "*", digest=TEXT_DIGEST_SQL).mapInArrow(
        compute_signatures, schema
    )
    signature_aggs = {
        name: f"any_value({name})" for name in ("shingles", "signature", "sketch")
    }
    deduplicated = summarize(
        signatures,
        ["digest"],
        first_id="min(doc_id)",
        copies="count(*)",
        **signature_aggs,
    )
    return store(project(deduplicated, "*", node="monotonically_increasing_id()"))


def _select_candidate_texts(
    docs: DataFrame, signatures: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return each node that is in a candidate group, with its text and the smallest ``anchor`` of its groups."""
    nodes = store(
        summarize(groups, ["node"], anchor="min(anchor)").join(
            signatures.drop("signature", "sketch"), "node"
        )
    )
    texts = store(
        _select_representative_rows(
            project(select_texts(docs), "*", digest=TEXT_DIGEST_SQL), nodes
        )
        .drop("doc_id", "digest")
        .distinct()
    )
    drop_stored_tables(nodes)
    return texts


def _select_representative_rows(df: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the rows matching a ``digest`` and ``first_id`` in ``representatives``, a stored table of fixed-width rows."""
    return df.join(
        broadcast_if_small(representatives, representatives.count()), "digest"
    ).filter("doc_id <=> first_id")


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
