"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by the tokens of its MinHash signature. A bucket of sets is split on tokens sampled
for that bucket, so sets stay together as long as they share the sampled tokens. Splitting stops when a bucket
is small enough to compare its sketches pairwise, or when its mean similarity is so high that splitting would
not shrink it. Independent runs are added until the target recall is reached.

Buckets are split with shuffles until they fit in a single task, which then continues the search locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.corpus import drop_stored_tables, store
from daybook.llm.shingles import (
    SIGNATURE_SIZE,
    label_components,
    find_similar_in_buckets,
    unpack_sketches,
)
from daybook.llm.vectors import hash_pairs, lengths_to_offsets, slice_bounds
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import join_dimension

# Shuffle split depths: the one assumed when planning the initial runs, and the limit at which a bucket becomes one group.
PLANNED_DEPTH = 4
MAX_DEPTH = 40

# Maximum additional splits within a task. Beyond this, all sketches in a bucket are compared regardless of its size.
TASK_DEPTH = 6

# A bucket is too dense to be worth splitting once its mean similarity reaches this fraction of the threshold.
_DENSITY = 0.9
_DENSITY_TOKENS = 64

_SETS_PER_SLICE = 20_000


@dataclass(frozen=True)
class ChosenPathSearch:
    """Find each pair with similarity of at least ``threshold``, with probability of at least ``recall``.

    The recall applies to the worst case, a pair exactly at the threshold in the deepest bucket; it is higher for
    other pairs. A task processes buckets of up to ``task_sets`` sets and splits them down to ``bucket_size``.
    """

    threshold: float = 0.8
    recall: float = 0.995
    task_sets: int = 20_000
    bucket_size: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    def candidate_groups(self, sets: DataFrame) -> DataFrame:
        """Return a materialised table of ``group`` and ``node`` in which similar sets share a group, at the target recall.

        ``sets`` must have a unique ``node``, a ``signature`` and a ``sketch``. The ``anchor`` column holds the
        smallest node in each group.
        """
        small_buckets = []
        dense_buckets = []
        temp_tables = []
        completed_runs, depth = 0, PLANNED_DEPTH
        while completed_runs < (required_runs := self.runs_needed(depth + TASK_DEPTH)):
            frontier = project(
                sets,
                "node",
                "signature",
                path=f"explode(sequence({completed_runs}L, {required_runs - 1}L))",
            )
            for level in count(1):
                buckets = store(self._split(frontier))
                temp_tables.append(buckets)
                small_buckets.append(buckets.filter(f"size <= {self.task_sets}"))
                large_buckets = buckets.filter(f"size > {self.task_sets}").select(
                    "path", "node"
                )
                if large_buckets.isEmpty():
                    break
                members = large_buckets.join(sets.select("node", "signature"), "node")
                stop_condition = f"{self._alike()} OR {level} = {MAX_DEPTH}"
                bucket_stats = store(
                    summarize(
                        members, ["path"], alike=stop_condition, anchor="min(node)"
                    )
                )
                temp_tables.append(bucket_stats)
                dense_buckets.append(
                    join_dimension(
                        large_buckets, bucket_stats.filter("alike"), ["path"], "inner"
                    )
                )
                if bucket_stats.filter("NOT alike").isEmpty():
                    break
                frontier = join_dimension(
                    members, bucket_stats.filter("NOT alike"), ["path"], "inner"
                )
            completed_runs = required_runs
            depth = max(depth, level)

        dense_groups = (
            project(buckets, "node", "anchor", group="path")
            for buckets in dense_buckets
        )
        groups = store(
            union_all(
                [self._search_in_tasks(union_all(small_buckets), sets), *dense_groups]
            ).distinct()
        )
        drop_stored_tables(*temp_tables)
        return groups

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed for a pair at the threshold to survive ``depth`` splits, at the target recall.

        The buckets that contain both sets form a branching process. Its survival probability depends on how
        many tokens the two signatures share, so it is averaged over the distribution of that count.
        """
        min_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        n_shared = np.arange(SIGNATURE_SIZE + 1)
        survival_prob = (n_shared >= self.min_agreement).astype(float)
        for _ in range(depth):
            miss_prob = 1 - survival_prob * n_shared / SIGNATURE_SIZE
            survival_prob = 1 - miss_prob**min_draws * (
                1 - extra_draw_prob + extra_draw_prob * miss_prob
            )
        agreement_pmf = self._agreement_odds()
        return next(
            runs
            for runs in count(1)
            if agreement_pmf @ (1 - survival_prob) ** runs <= 1 - self.recall
        )

    @property
    def min_agreement(self) -> int:
        """The minimum number of tokens two sketches must share. This filter uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    def _agreement_odds(self) -> np.ndarray:
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    def _split(self, frontier: DataFrame) -> DataFrame:
        """Branch each ``path`` on an average of 1 / threshold sampled tokens, and drop singleton buckets."""
        min_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        n_draws_sql = f"{int(min_draws)} + int(pmod(xxhash64(path, {self.seed}), 1000000) < {round(extra_draw_prob * 1e6)})"
        token_sql = (
            f"signature[int(pmod(xxhash64(path, draw, {self.seed}), {SIGNATURE_SIZE}))]"
        )
        draws = project(
            frontier,
            "node",
            "signature",
            "path",
            draw=f"explode(sequence(1, {n_draws_sql}))",
        )
        children = project(draws, "node", path=f"xxhash64(path, draw, {token_sql})")
        return join_dimension(
            children,
            summarize(children, ["path"], size="count(*)").filter("size > 1"),
            ["path"],
            "inner",
        )

    def _alike(self) -> str:
        """Return a SQL aggregate that tests whether a bucket is dense, estimating mean similarity from one bit per token."""
        squared_bias_sum = " + ".join(
            f"pow(2 * sum(signature[{i}] & 1) / count(*) - 1, 2)"
            for i in range(_DENSITY_TOKENS)
        )
        return f"{squared_bias_sum} >= {_DENSITY * self.threshold * _DENSITY_TOKENS}D"

    def _search_in_tasks(self, buckets: DataFrame, sets: DataFrame) -> DataFrame:
        search = _LocalBucketSearch(
            self.threshold, self.min_agreement, self.bucket_size
        )
        members = buckets.join(sets.select("node", "sketch"), "node")
        members_by_path = summarize(
            members, ["path"], members="collect_list(struct(node, sketch))"
        )
        return members_by_path.mapInArrow(
            search.groups, "node bigint, group bigint, anchor bigint"
        )


@dataclass(frozen=True)
class _LocalBucketSearch:
    """The local phase of the search, for buckets that fit in a single task."""

    threshold: float
    min_agreement: int
    bucket_size: int

    def groups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one ``group`` per connected component of the similar pairs in each bucket."""
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            paths = batch["path"].to_numpy()
            for start, end in slice_bounds(sizes, _SETS_PER_SLICE):
                nodes, sketches = batch["members"][start:end].flatten().flatten()
                (
                    nodes,
                    sketches,
                ) = nodes.to_numpy(), sketches.flatten().to_numpy().reshape(
                    len(nodes), -1
                )
                roots = np.arange(len(nodes))
                for pairs in self._close_pairs(
                    sizes[start:end], paths[start:end], sketches
                ):
                    roots = label_components(len(nodes), *roots[pairs])[roots]
                # Derive the group ID from its members so that groups found by multiple runs are deduplicated.
                group_ids = np.zeros_like(nodes)
                anchors = nodes.copy()
                np.add.at(group_ids, roots, hash_pairs(nodes, 1))
                np.minimum.at(anchors, roots, nodes)
                groups = pa.record_batch(
                    {"node": nodes, "group": group_ids[roots], "anchor": anchors[roots]}
                )
                yield groups.filter(np.bincount(roots)[roots] > 1)

    def _close_pairs(
        self, sizes: np.ndarray, paths: np.ndarray, sketches: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield row index pairs that connect the similar sets within each bucket of a contiguous slice."""
        is_small = sizes <= self.bucket_size
        offsets = lengths_to_offsets(sizes)
        small_rows = np.flatnonzero(np.repeat(is_small, sizes))
        yield from (
            small_rows[pairs]
            for pairs in find_similar_in_buckets(
                sizes[is_small], sketches[small_rows], self.min_agreement
            )
        )
        for bucket in np.flatnonzero(~is_small):
            bucket_sketches = sketches[offsets[bucket] : offsets[bucket + 1]]
            rng = np.random.default_rng(paths[bucket].view(np.uint64))
            yield from (
                offsets[bucket] + pairs
                for pairs in self._recurse(bucket_sketches, TASK_DEPTH, rng)
            )

    def _recurse(
        self, sketches: np.ndarray, depth: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Recursively split one bucket. Sketches suffice, as sets that share a token also share its sketch bits."""
        if len(sketches) <= self.bucket_size or not depth:
            yield from find_similar_in_buckets(
                np.array([len(sketches)]), sketches, self.min_agreement
            )
            return
        tokens = unpack_sketches(sketches)
        if (
            np.mean((2 * (tokens & 1).mean(axis=0) - 1) ** 2)
            >= _DENSITY * self.threshold
        ):
            yield np.stack(
                [np.zeros(len(sketches), np.int64), np.arange(len(sketches))]
            )
            return
        for position in rng.integers(
            SIGNATURE_SIZE, size=int(1 / self.threshold + rng.random())
        ):
            for token in np.flatnonzero(np.bincount(tokens[:, position]) > 1):
                rows = np.flatnonzero(tokens[:, position] == token)
                yield from (
                    rows[pairs]
                    for pairs in self._recurse(sketches[rows], depth - 1, rng)
                )
