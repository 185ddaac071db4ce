"""Verify candidate groups by exact Jaccard similarity, without materialising the pairs of a large group.

Nodes are grouped by anchor into a ``bunch``, which is hash-partitioned into blocks of bounded size. Each pair
of blocks whose bunches share a candidate group forms a tile, which one task compares in a single matrix
product. Every pair of nodes belongs to exactly one tile, so links can be counted per tile.

A large set of near-duplicates would still need a quadratic number of tiles. However, Jaccard distance is a
metric, so texts within half the allowed distance of a pivot are all similar to each other. A multi-block bunch
therefore uses its majority shingles as a pivot, and links within the resulting core need no tile comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from daybook.llm.corpus import drop_stored_tables, store
from daybook.llm.shingles import (
    jaccard_matrix,
    jaccard_with_pivots,
    label_components,
    find_majority_shingles,
)
from daybook.llm.vectors import slice_text_batches
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension

# Target block size. Long texts are weighted by shingle count, so a block holds fewer texts of over 500 shingles.
TEXTS_PER_BLOCK = 500
_SHINGLES_PER_TEXT = 500


@dataclass(frozen=True)
class TiledComparison:
    """Compares every pair of nodes that share a candidate group.

    ``texts`` has one row per ``node``, with its ``anchor``, ``first_id``, ``copies`` and ``shingles``.
    ``groups`` lists group membership as ``group`` and ``node``.
    """

    threshold: float
    width: int
    block_texts: int = TEXTS_PER_BLOCK

    def link_counts(self, texts: DataFrame, groups: DataFrame) -> DataFrame:
        """Store and return each ``node``'s partial counts of ``links`` to other nodes' copies, with a connected ``root``."""
        threshold, width = self.threshold, self.width

        def count_links(tile: pa.Table) -> pa.Table:
            left, right, _ = _links(tile, threshold, width)
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
                right, copies[left], len(nodes)
            )
            roots = nodes[label_components(len(nodes), left, right)]
            return pa.table(
                {"node": nodes, "root": roots, "links": links.astype(np.int64)}
            )

        assignments = self._bunched(self._with_cores(texts))
        tile_links = _group_by_tile(texts, groups, assignments).applyInArrow(
            count_links, "node bigint, root bigint, links bigint"
        )
        core_links = project(
            assignments.filter("in_core"), "node", "root", links="bunch_copies - copies"
        )
        counts = store(tile_links.unionByName(core_links).filter("links > 0"))
        drop_stored_tables(assignments)
        return counts

    def pairs(self, texts: DataFrame, groups: DataFrame) -> DataFrame:
        """Return each similar pair's ``first_id`` values as ``one`` and ``other``, with their ``jaccard`` similarity."""
        threshold, width = self.threshold, self.width

        def list_pairs(tile: pa.Table) -> pa.Table:
            (left, right, jaccard), ids = (
                _links(tile, threshold, width),
                tile["first_id"],
            )
            return pa.table(
                {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}
            )

        assignments = self._bunched(project(texts, "*", in_core="FALSE"))
        return _group_by_tile(texts, groups, assignments).applyInArrow(
            list_pairs, "one bigint, other bigint, jaccard double"
        )

    @property
    def _blocks(self) -> str:
        return f"ceil(sum(greatest(shingles, {_SHINGLES_PER_TEXT})) / {self.block_texts * _SHINGLES_PER_TEXT})"

    def _with_cores(self, texts: DataFrame) -> DataFrame:
        """Add an ``in_core`` flag to each node. Any pivot gives exact results, so it is computed from just one block."""
        threshold, width = self.threshold, self.width

        def compute_pivot(key: tuple, block: pa.Table) -> pa.Table:
            shingles = find_majority_shingles(block["text"].combine_chunks(), width)
            return pa.table(
                {
                    "anchor": [key[0].as_py()],
                    "pivot": pa.array([shingles], pa.list_(pa.int64())),
                }
            )

        def flag_core_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                with_pivot = batch.filter(batch["pivot"].is_valid())
                without_pivot = batch.filter(batch["pivot"].is_null())
                in_core = (
                    jaccard_with_pivots(with_pivot["text"], with_pivot["pivot"], width)
                    > (1 + threshold) / 2
                )
                yield with_pivot.select(node_columns).append_column("in_core", in_core)
                yield without_pivot.select(node_columns).append_column(
                    "in_core", np.zeros(len(without_pivot), bool)
                )

        large_anchors = summarize(texts, ["anchor"], blocks=self._blocks).filter(
            "blocks > 1"
        )
        first_blocks = join_dimension(
            texts,
            large_anchors,
            ["anchor"],
            "inner",
            where="pmod(xxhash64(node), blocks) = 0",
        )
        by_anchor = first_blocks.select("anchor", "text").groupBy("anchor")
        pivots = store(
            by_anchor.applyInArrow(compute_pivot, "anchor bigint, pivot array<bigint>")
        )
        node_columns = texts.drop("text").columns
        return join_dimension(texts, pivots, ["anchor"]).mapInArrow(
            flag_core_nodes, project(texts, *node_columns, in_core="TRUE").schema
        )

    def _bunched(self, nodes: DataFrame) -> DataFrame:
        """Assign each node to a ``bunch`` and attach that bunch's aggregates. A core forms a separate bunch."""
        keyed_nodes = store(
            project(
                nodes,
                "node",
                "copies",
                "shingles",
                "in_core",
                bunch="IF(in_core, ~anchor, anchor)",
            )
        )
        bunch_stats = summarize(
            keyed_nodes,
            ["bunch"],
            blocks=self._blocks,
            bunch_copies="sum(copies)",
            root="min(node)",
        )
        assignments = store(
            join_dimension(keyed_nodes, bunch_stats, ["bunch"], "inner")
        )
        drop_stored_tables(keyed_nodes)
        return assignments


def _group_by_tile(
    texts: DataFrame, groups: DataFrame, assignments: DataFrame
) -> GroupedData:
    """Group texts by tile, replicating each node for every block of every bunch in its groups, except its own core."""
    members = groups.select("group", "node").join(assignments, "node")
    group_bunches = project(
        members, "group", other="bunch", other_blocks="blocks"
    ).distinct()
    candidates = join_dimension(
        members,
        group_bunches,
        ["group"],
        "inner",
        where="other <> bunch OR NOT in_core",
    )
    routes = project(
        candidates,
        "node",
        "other",
        "other_blocks",
        block="xxhash64(bunch, pmod(xxhash64(node), blocks))",
    )
    replicated = project(
        routes.distinct().join(texts, "node"),
        "*",
        index="explode(sequence(0L, other_blocks - 1))",
    )
    tile_keys = {
        "low": "least(block, xxhash64(other, index))",
        "high": "greatest(block, xxhash64(other, index))",
    }
    return project(
        replicated, "node", "first_id", "copies", "block", "text", **tile_keys
    ).groupBy("low", "high")


def _links(
    tile: pa.Table, threshold: float, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of the similar pairs that belong to this tile."""
    jaccard = jaccard_matrix(tile["text"].combine_chunks(), width)
    block_ids = tile["block"].to_numpy()
    in_tile = (block_ids[:, None] != block_ids) | (tile["low"][0] == tile["high"][0])
    left, right = np.nonzero(np.triu(in_tile & (jaccard >= threshold), 1))
    return left, right, jaccard[left, right]
