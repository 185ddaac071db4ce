"""Running aggregates and row numbers within groups that may be too large for one task.

A window function processes each group in a single task. Here a large group is split into consecutive slices:
each slice is windowed separately, then combined with a carry-over computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.operators.frames import project, summarize
from daybook.storage.scratch import materialize

# Maximum number of rows from one group that a single task should sort.
ROWS_PER_TASK = 200_000

_CARRY_PREFIX = "__carried_"


@dataclass(frozen=True)
class _WindowAggregate:
    name: str
    function: Literal["sum", "max"]
    value: str
    whole_group: bool = False

    def over(
        self, value: str, partition_by: Sequence[str], order: Sequence[str]
    ) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'UNBOUNDED FOLLOWING' if self.whole_group else '1 PRECEDING'}"
        sql = f"{self.function}({value}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order)} {frame})"
        return f"coalesce({sql}, 0)" if self.function == "sum" else sql

    def continued(self, slice_keys: Sequence[str], order: Sequence[str]) -> str:
        """Return SQL that combines the carry-over from other slices with the window over the row's own slice."""
        carry_column = _CARRY_PREFIX + self.name
        slice_expr = self.over(self.value, slice_keys, order)
        if self.whole_group:
            return carry_column
        return (
            f"{carry_column} + {slice_expr}"
            if self.function == "sum"
            else f"greatest({carry_column}, {slice_expr})"
        )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_column: str | None,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add named window aggregates of SQL expressions, partitioned by ``keys``.

    ``sums`` and ``maxima`` cover the rows strictly before each row in ``order``, and ``totals`` sum
    the whole group. ``slice_column`` must be non-decreasing along ``order``; pass None if every
    group is known to fit in one task.
    """
    aggregates = [
        *(_WindowAggregate(name, "sum", value) for name, value in (sums or {}).items()),
        *(
            _WindowAggregate(name, "max", value)
            for name, value in (maxima or {}).items()
        ),
        *(
            _WindowAggregate(name, "sum", value, whole_group=True)
            for name, value in (totals or {}).items()
        ),
    ]
    if slice_column is None:
        return project(
            df,
            "*",
            **{agg.name: agg.over(agg.value, keys, order) for agg in aggregates},
        )

    slice_keys = ["slice_hash", *keys, slice_column]
    sliced_df = project(
        df, "*", slice_hash=f"xxhash64({', '.join(keys)}, {slice_column})"
    )
    carry_df = project(
        summarize(
            sliced_df,
            slice_keys,
            **{agg.name: f"{agg.function}({agg.value})" for agg in aggregates},
        ),
        **{_CARRY_PREFIX + column: column for column in slice_keys},
        **{
            _CARRY_PREFIX + agg.name: agg.over(agg.name, keys, [slice_column])
            for agg in aggregates
        },
    )
    # With the hash as the only join key, the output is already partitioned as the window requires. The
    # slice keys are compared with BETWEEN because Spark would turn an equality into another join key.
    left_key, right_key = (
        f"struct({', '.join(prefix + column for column in slice_keys)})"
        for prefix in ("", _CARRY_PREFIX)
    )
    same_slice = expr(
        f"slice_hash = {_CARRY_PREFIX}slice_hash AND {left_key} BETWEEN {right_key} AND {right_key}"
    )
    aggregate_exprs = {agg.name: agg.continued(slice_keys, order) for agg in aggregates}
    return project(sliced_df.join(carry_df, same_slice), *df.columns, **aggregate_exprs)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Number the rows of each group from 1, sorted ascending by the SQL expressions in ``order``.

    Group sizes are counted first, so ``df`` should be cheap to read twice. If any group exceeds ``task_rows``,
    the groups are range-partitioned into slices. Range boundaries are sampled, so the slices are
    materialized before use to keep them stable across task retries.
    """
    if summarize(df, keys, __rows="count(*)").filter(f"__rows > {task_rows}").isEmpty():
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
        return project(df, "*", **{name: f"bigint(row_number() OVER ({window}))"})
    partitioned_df = df.repartitionByRange(*(expr(sql) for sql in (*keys, *order)))
    sliced_df = materialize(
        project(partitioned_df, "*", __slice="spark_partition_id()")
    )
    counted_df = add_running_aggregates(
        sliced_df, keys, order, "__slice", sums={"__before": "1"}
    )
    return project(counted_df, *df.columns, **{name: "__before + 1"})
