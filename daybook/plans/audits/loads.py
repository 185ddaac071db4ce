"""Audits of the raw loads, run before casting and deduplication mask their data quality issues."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import (
    AS_OF_DATE,
    INGESTED_AT,
    LOAD_KEY_COLUMNS,
    LOAD_ORDER,
    ROW_LINEAGE_COLUMNS,
    exclude_system_columns,
)
from daybook.functions.hashing import value_hash
from daybook.functions.sql import literal
from daybook.operators.casting import ERRORS_COLUMN, TypedCast
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import broadcast_if_small
from daybook.operators.profile import profile_columns
from daybook.parallel import parallel_map
from daybook.period import INITIAL_PERIOD
from daybook.plans.snapshots.models import (
    DAILY_SNAPSHOT_MODELS,
    EXTRACT_MODELS,
    SnapshotModel,
    get_all_fields,
)
from daybook.sources.tables import read_extract
from daybook.storage.dispositions import get_load_columns, add_delivery_order_flags
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Warehouse


def _run_check_on_extracts(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[SnapshotModel, DataFrame], DataFrame],
    models: Sequence[SnapshotModel] = EXTRACT_MODELS,
) -> DataFrame:
    """Run a check on each extract table concurrently and union the results, adding a ``table_name`` column."""

    def run_check(model: SnapshotModel) -> DataFrame:
        result = check(model, read_extract(spark, data_dir, model.source))
        return materialize(
            result.selectExpr(f"{literal(f'bronze_{model.source}')} AS table_name", "*")
        )

    return union_all(parallel_map(spark, run_check, models))


def count_key_violations(
    model: SnapshotModel, bronze: DataFrame, today: date
) -> DataFrame:
    """Count null and duplicate business keys per load. A key that fails to cast counts as null."""
    key_columns = model.key
    typed_df = TypedCast(
        bronze,
        [field for field in model.fields(today) if field.name in key_columns],
        LOAD_KEY_COLUMNS,
    ).tolerant()
    has_key = f"{key_columns[0]} IS NOT NULL"
    return summarize(
        summarize(typed_df, [*LOAD_KEY_COLUMNS, *key_columns], copies="count(*)"),
        LOAD_KEY_COLUMNS,
        row_count="sum(copies)",
        null_key_rows=f"sum(IF({has_key}, 0, copies))",
        repeated_keys=f"count_if({has_key} AND copies > 1)",
        surplus_rows=f"sum(IF({has_key}, copies - 1, 0))",
    )


def audit_business_keys(
    spark: SparkSession, data_dir: str, today: date = INITIAL_PERIOD.today
) -> DataFrame:
    """Check every load of every extract for null and duplicate business keys."""
    return _run_check_on_extracts(
        spark,
        data_dir,
        lambda model, bronze: count_key_violations(model, bronze, today),
    )


def diff_redelivered_days(
    model: SnapshotModel, bronze: DataFrame, today: date
) -> DataFrame:
    """Compare the first and last deliveries of each redelivered day.

    Additional volumes of one delivery do not count as a redelivery. Records are matched by their
    typed key and compared as raw strings.
    """
    first_last_loads = add_delivery_order_flags(
        bronze.select(*get_load_columns(bronze)).distinct()
    ).filter("is_first OR is_last")
    day_window = f"OVER (PARTITION BY {AS_OF_DATE})"
    load_bounds = {
        "first_load": f"min({INGESTED_AT}) {day_window}",
        "last_load": f"max({INGESTED_AT}) {day_window}",
    }
    loads = project(
        first_last_loads,
        AS_OF_DATE,
        *LOAD_KEY_COLUMNS,
        "is_first",
        "is_last",
        **load_bounds,
        resent=f"any(is_first <> is_last) {day_window}",
    )
    redelivered_loads = materialize(loads.filter("resent"))
    redelivered_df = bronze.join(
        broadcast_if_small(redelivered_loads, redelivered_loads.count()),
        [AS_OF_DATE, *LOAD_KEY_COLUMNS],
    )
    hashed_df = project(
        redelivered_df, "*", content=value_hash(exclude_system_columns(bronze.columns))
    )
    key_fields = [field for field in model.fields(today) if field.name in model.key]

    def latest_hash_expr(delivery_flag: str) -> str:
        return f"max(IF({delivery_flag}, struct({', '.join(LOAD_ORDER)}, content), NULL)).content"

    record_hashes = summarize(
        TypedCast(
            hashed_df,
            key_fields,
            [AS_OF_DATE, *load_bounds, *LOAD_ORDER, "is_first", "is_last", "content"],
        ).tolerant(),
        [AS_OF_DATE, *load_bounds, *model.key],
        before=latest_hash_expr("is_first"),
        after=latest_hash_expr("is_last"),
    )
    return summarize(
        record_hashes,
        [AS_OF_DATE, *load_bounds],
        added="count_if(before IS NULL)",
        omitted="count_if(after IS NULL)",
        corrected="count_if(before <> after)",
        unchanged="count_if(before = after)",
    )


def resent_day_differences(
    spark: SparkSession, data_dir: str, today: date = INITIAL_PERIOD.today
) -> DataFrame:
    """Summarize what the vendor changed in redelivered days. Snapshots retain records that a redelivery omits."""
    return _run_check_on_extracts(
        spark,
        data_dir,
        lambda model, bronze: diff_redelivered_days(model, bronze, today),
        DAILY_SNAPSHOT_MODELS,
    )


def find_cast_failures(
    model: SnapshotModel, bronze: DataFrame, today: date
) -> DataFrame:
    """Return one row per value that fails to cast with its column's notation, along with its lineage columns."""
    rejected_df = TypedCast(bronze, get_all_fields(model, today)).rejected()
    errors_df = rejected_df.selectExpr(*ROW_LINEAGE_COLUMNS, f"inline({ERRORS_COLUMN})")
    failures_df = project(
        errors_df,
        *ROW_LINEAGE_COLUMNS,
        column_name="source_column",
        raw_value="source_value",
        reason="reason",
    )
    return failures_df.distinct()


def strict_cast_rejects(
    spark: SparkSession,
    data_dir: str,
    today: date = INITIAL_PERIOD.today,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store and return every value in the loaded extracts that fails to cast, for the vendor to correct."""
    rejects = _run_check_on_extracts(
        spark, data_dir, lambda model, bronze: find_cast_failures(model, bronze, today)
    )
    return (warehouse or Warehouse.in_scratch(spark)).store(
        "quarantine.unreadable_values", rejects
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every vendor column of the loaded extracts to help detect data drift."""
    return _run_check_on_extracts(
        spark,
        data_dir,
        lambda model, bronze: profile_columns(
            bronze, exclude_system_columns(bronze.columns)
        ),
    )
