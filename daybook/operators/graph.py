"""Exact graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import join_dimension
from daybook.storage.scratch import materialize

# Pointer jumps per iteration. More jumps mean fewer iterations, at the cost of one join each.
_HOPS_PER_STEP = 3

# Arrow batches of edges that one task contracts at a time; two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``link`` from each unique ``node`` to the end of its path, returning ``target``, ``depth`` and ``outcome``.

    The outcome is ROOT if the path ends at a node without a link, DANGLING if it ends at a link to a
    missing node, and CYCLE, with null target and depth, if it never ends.

    Uses pointer jumping: each iteration extends every unresolved path by its target's path. A finite path
    always leads into a shorter one, so once an iteration resolves no paths, the remaining ones are cycles.
    """
    paths = materialize(
        project(
            nodes,
            "node",
            target="coalesce(link, node)",
            depth="IF(link IS NULL, 0L, 1L)",
            outcome="IF(link IS NULL, 'ROOT', NULL)",
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        target_paths = project(
            union_all([paths, *resolved_dfs]),
            target="node",
            ahead="struct(target, depth, outcome)",
        )
        resolved_dfs.append(paths.filter("outcome IS NOT NULL"))
        paths = paths.filter("outcome IS NULL")
        for _ in range(_HOPS_PER_STEP):
            # A resolved path points to a root or a missing node, so further jumps leave it unchanged.
            paths = project(
                join_dimension(paths, target_paths, ["target"]),
                "node",
                target="coalesce(ahead.target, target)",
                depth="depth + coalesce(ahead.depth, 0)",
                outcome="IF(ahead IS NULL, 'DANGLING', ahead.outcome)",
            )
        paths = materialize(paths)
        resolved_count, total_count = paths.selectExpr(
            "count(outcome)", "count(*)"
        ).collect()[0]
        if resolved_count in (0, total_count):
            cycles = project(paths.filter("outcome IS NULL"), "node", outcome="'CYCLE'")
            return union_all(
                [*resolved_dfs, paths.filter("outcome IS NOT NULL"), cycles]
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges between bigint nodes ``a`` and ``b``.

    That smallest node, the ``component``, has no row of its own. This is the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each node's minimum neighbour is
    computed with an aggregation and a join, so a high-degree node's neighbours are never collected in one task.
    """
    oriented_edges = project(
        edges.filter("a <> b"), high="greatest(a, b)", low="least(a, b)"
    )
    while True:
        oriented_edges = materialize(
            _contract_within_partitions(oriented_edges.distinct())
        )
        node_labels = oriented_edges.selectExpr(
            "stack(2, high, low, low, low) AS (node, label)"
        )
        if (
            summarize(node_labels, ["node"], undecided="min(label) < max(label)")
            .filter("undecided")
            .isEmpty()
        ):
            return project(oriented_edges, node="high", component="low").distinct()
        oriented_edges = _small_star(materialize(_large_star(oriented_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node_labels = edges.selectExpr("stack(2, high, low, low, low) AS (node, label)")
    min_labels = project(
        summarize(node_labels, ["node"], least="min(label)"), "least", low="node"
    )
    return project(
        join_dimension(edges, min_labels, ["low"], "inner"), "high", low="least"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_labels = summarize(edges, ["high"], least="min(low)")
    siblings = join_dimension(
        edges, min_labels, ["high"], "inner", where="low <> least"
    )
    return project(min_labels, "high", low="least").unionByName(
        project(siblings, high="low", low="least")
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars before the next shuffle, like a map-side combiner."""
    batches_per_chunk = _BATCHES_PER_CHUNK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            table = pa.Table.from_batches(chunk)
            nodes, endpoints = np.unique(
                np.concatenate([table["high"], table["low"]]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            is_non_root = nodes[parent] != nodes
            yield pa.record_batch(
                {"high": nodes[is_non_root], "low": nodes[parent][is_non_root]}
            )

    return edges.mapInArrow(contract_partition, "high bigint, low bigint")
