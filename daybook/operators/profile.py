"""Profile the string columns of a table in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.sql import literal, quoted

# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8 percent and takes 16 KB.
SKETCH_BITS = 14


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact row count, null count and maximum length, and its approximate distinct count.

    Each task emits one row of counters and sketches, so the shuffle doesn't grow with the table.
    """

    def profile_expr(name: str) -> str:
        column = quoted(name)
        # HLL sketches ignore empty strings, so hash the values to count those too.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return (
            f"struct({literal(name)} AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
            f"max(length({column})) AS max_length, hll_sketch_estimate({sketch}) AS approx_distinct)"
        )

    return df.selectExpr(f"inline(array({', '.join(map(profile_expr, columns))}))")
