"""Small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or run metadata. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def project(frame: DataFrame, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` columns, followed by named SQL expressions."""
    return frame.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in derived.items())
    )


def summarize(frame: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return frame.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )


def filter_without_pushdown(frame: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Catalyst pushes a plain filter below a projection by inlining the projection's expressions, which
    would parse every value twice. A generator is not pushed down.
    """
    return frame.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS __kept"
    ).drop("__kept")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()
