"""Deduplicate records by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ranked by ``order`` descending. Null keys are treated as equal.

    Spark plans this as a top-1 on both sides of the shuffle, so each input task shuffles at most one row
    per key, regardless of skew. Partitioning by the hash first lets both sorts compare a single integer.
    """
    partition_by = ", ".join(keys)
    order_by = ", ".join(f"{column} DESC" for column in order)
    rank = f"row_number() OVER (PARTITION BY xxhash64({partition_by}), {partition_by} ORDER BY {order_by})"
    return (
        rows.selectExpr("*", f"{rank} AS __recency")
        .filter("__recency = 1")
        .drop("__recency")
    )
