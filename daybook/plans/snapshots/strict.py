"""Strict mode: a single cast error fails the table's entire day instead of quarantining the row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE
from daybook.functions.sql import is_in, literal
from daybook.operators.casting import ERRORS_COLUMN
from daybook.operators.frames import project, summarize, union_all
from daybook.parallel import parallel_map
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshot
from daybook.plans.snapshots.models import DAILY_SNAPSHOT_MODELS, SnapshotModel
from daybook.sources.tables import read_extract
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED_DAYS_TABLE = "ops.failed_days"


def build_strict_snapshot(
    warehouse: Warehouse, model: SnapshotModel, bronze_df: DataFrame, period: Period
) -> DataFrame:
    """Write the days of a daily snapshot that have no cast errors, and return a status for each day with rows.

    A failed day's existing partition is left unchanged, and its report row includes one example invalid value.
    """
    typed_df = Snapshot(model, bronze_df, period).cast.explained()
    daily_stats_df = summarize(
        typed_df.selectExpr(
            AS_OF_DATE, f"posexplode_outer({ERRORS_COLUMN}) AS (at, error)"
        ),
        [AS_OF_DATE],
        rows_read="count_if(coalesce(at, 0) = 0)",
        bad_rows="count_if(at = 0)",
        bad_columns="sort_array(collect_set(error.source_column))",
        example="min(error)",
    )
    validation_df = materialize(daily_stats_df)
    valid_days = set(period.days)
    for day, _, bad_rows, _, example in validation_df.filter("bad_rows > 0").collect():
        column_and_value = example.source_column, example.source_value
        log.error(
            "%s failed for %s: %d unreadable rows, such as %s = %r",
            model.name,
            day,
            bad_rows,
            *column_and_value,
        )
        valid_days.remove(day)

    valid_snapshot = Snapshot(
        model, bronze_df.filter(is_in(AS_OF_DATE, sorted(valid_days))), period
    )
    warehouse.commit(
        warehouse.replace_days(
            model.table,
            valid_snapshot.latest(valid_snapshot.cast.tolerant()),
            AS_OF_DATE,
            valid_days,
        )
    )
    published_counts_df = summarize(
        warehouse.read(model.table, valid_days), [AS_OF_DATE], stored_rows="count(*)"
    )
    return project(
        validation_df.join(published_counts_df, AS_OF_DATE, "left"),
        f"{literal(model.name)} AS model",
        f"{AS_OF_DATE} AS as_of_date",
        "rows_read",
        "bad_rows",
        "bad_columns",
        status="IF(bad_rows > 0, 'FAILED', 'PUBLISHED')",
        rows_published="coalesce(stored_rows, 0)",
        example="example",
    )


def strict_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the eight daily snapshots in strict mode, log the failed days, and return a per-day status report."""
    warehouse = warehouse or Warehouse.in_scratch(spark)

    def build_snapshot(model: SnapshotModel) -> DataFrame:
        return materialize(
            build_strict_snapshot(
                warehouse, model, read_extract(spark, data_dir, model.source), period
            )
        )

    report_df = union_all(parallel_map(spark, build_snapshot, DAILY_SNAPSHOT_MODELS))
    failed_df = project(
        report_df.filter("status = 'FAILED'"), "*", failed_at="current_timestamp()"
    )
    warehouse.commit(warehouse.append(FAILED_DAYS_TABLE, failed_df.coalesce(1)))
    return report_df.drop("example")
