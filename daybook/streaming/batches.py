"""Read streams of bronze rows and cast their micro-batches to typed columns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE
from daybook.operators.casting import (
    ERRORS_COLUMN,
    FAILED_COLUMN,
    RAW_COLUMN,
    TypedCast,
)
from daybook.operators.days import collect_distinct_days
from daybook.parallel import run_in_parallel
from daybook.period import Period
from daybook.plans.snapshots.build import get_expected_schema
from daybook.plans.snapshots.models import SnapshotModel
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Change, Warehouse


def read_bronze_stream(
    spark: SparkSession,
    source_dir: str,
    model: SnapshotModel,
    period: Period,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the model's bronze schema."""
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in get_expected_schema(model, period.today).items()
    )
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(source_dir)
    )


@dataclass(frozen=True)
class MicroBatch:
    """A processed micro-batch: its ``rows``, the ``days`` they cover, and the ``changes`` its job must commit."""

    rows: DataFrame
    days: list[date]
    changes: list[Change]


def cast_batch(
    warehouse: Warehouse,
    name: str,
    model: SnapshotModel,
    batch_df: DataFrame,
    period: Period,
) -> MicroBatch:
    """Cast a batch and return the valid rows dated within the period, with their source file and line number.

    A stream reads each row only once, so rejected rows are quarantined rather than dropped. Cast failures go to
    ``quarantine.live_<name>``, and rows dated outside the period to ``quarantine.live_<name>_out_of_period``.
    """
    typed_df = materialize(
        TypedCast(batch_df, model.fields(period.today), model.carried).explained()
    )
    valid_df = typed_df.filter(f"NOT {FAILED_COLUMN}").drop(
        FAILED_COLUMN, ERRORS_COLUMN, RAW_COLUMN
    )
    in_period = f"({period.covers(AS_OF_DATE)} AND {period.covers(model.day_column)})"
    invalid_df = typed_df.filter(FAILED_COLUMN).drop(FAILED_COLUMN)
    out_of_period_df = valid_df.filter(f"{in_period} IS NOT TRUE")
    days, *quarantine_changes = run_in_parallel(
        warehouse.spark,
        lambda: collect_distinct_days(valid_df.filter(in_period), model.day_column),
        lambda: warehouse.append(
            f"quarantine.live_{name}", invalid_df.hint("rebalance")
        ),
        lambda: warehouse.append(
            f"quarantine.live_{name}_out_of_period", out_of_period_df.hint("rebalance")
        ),
    )
    return MicroBatch(valid_df.filter(in_period), days, quarantine_changes)


def union_with_stored(
    warehouse: Warehouse, table: str, df: DataFrame, days: list[date] | None = None
) -> DataFrame:
    """Union ``df`` with the table's stored rows for the given days, if an earlier batch has created the table."""
    if table not in warehouse.tables:
        return df
    return warehouse.read(table, days).unionByName(df, allowMissingColumns=True)
