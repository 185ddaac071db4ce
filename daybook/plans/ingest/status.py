"""Ingestion reports on delivery gaps and bronze schema evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.business_days import BusinessCalendar
from daybook.functions.sql import first_matching_name, literal, literal_list, quoted
from daybook.operators.frames import project, summarize, union_all
from daybook.plans.ingest.ledger import LEDGER, REJECTS
from daybook.plans.ingest.loader import StoredNames, bronze_table
from daybook.sources.specs import SourceSpec, case_by_source
from daybook.storage.warehouse import Warehouse


def get_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return one row per delivery attempted by any run. ``rows_loaded`` is null until a load succeeds."""
    attempts_df = union_all([LEDGER.read(warehouse), REJECTS.read(warehouse)])
    return summarize(
        attempts_df,
        ["source_name", "signature", "file_date"],
        data_as_of_date="coalesce(max_by(data_as_of_date, loaded_at), max(data_as_of_date))",
        rows_loaded="max_by(rows_loaded, loaded_at)",
    )


def count_file_outcomes(outcomes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize(
        outcomes_df,
        keys,
        files_loaded="count(rows_loaded)",
        files_rejected="count_if(rows_loaded IS NULL)",
        rows_loaded="coalesce(sum(rows_loaded), 0)",
    )


def compute_delivery_status(
    outcomes_df: DataFrame, sources: Sequence[str], calendar: BusinessCalendar
) -> DataFrame:
    """Classify each source and day as MISSING, NOT_DUE, FAILED, DUPLICATE or OK.

    Covers every date that has a file, plus the business days between those dates.
    """
    dated_df = outcomes_df.filter("file_date IS NOT NULL")
    date_range_df = project(
        dated_df, file_date="explode(sequence(min(file_date), max(file_date)))"
    )
    days_df = (
        date_range_df.filter(calendar.is_business_day("file_date"))
        .union(dated_df.select("file_date"))
        .distinct()
    )
    source_days_df = days_df.selectExpr(
        f"explode(array({literal_list(sources)})) AS source_name", "file_date"
    )
    counts_df = source_days_df.join(
        count_file_outcomes(dated_df, source_days_df.columns),
        source_days_df.columns,
        "left",
    ).fillna(0)
    files_found_expr = "files_loaded + files_rejected"
    status_conditions = {
        "MISSING": f"{files_found_expr} = 0 AND {calendar.is_business_day('file_date')}",
        "NOT_DUE": f"{files_found_expr} = 0",
        "FAILED": "files_loaded = 0",
        "DUPLICATE": "files_loaded > 1",
    }
    return project(
        counts_df,
        "source_name",
        "file_date",
        f"{files_found_expr} AS files_found",
        "files_loaded",
        "files_rejected",
        "rows_loaded",
        status=first_matching_name(status_conditions, otherwise="OK"),
    )


def _count_non_nulls(
    warehouse: Warehouse, spec: SourceSpec, column_names: Sequence[str]
) -> DataFrame:
    """Count a bronze table's rows and the non-null values of each given column in a single pass."""
    stored_names = StoredNames(warehouse, spec)
    aliases = [f"column_{i}" for i in range(len(column_names))]
    values_df = (
        bronze_table(warehouse, spec)
        .select(*(quoted(stored_names.of(name)) for name in column_names))
        .toDF(*aliases)
    )
    count_structs = ", ".join(
        f"({literal(name)}, count(*), count({alias}))"
        for name, alias in zip(column_names, aliases)
    )
    return project(
        values_df,
        f"inline(array({count_structs})) AS (column_name, total_rows, filled_rows)",
        source_name=literal(spec.name),
    )


def describe_bronze_columns(
    warehouse: Warehouse, specs: Sequence[SourceSpec]
) -> DataFrame:
    """Profile each vendor column of each bronze table: the run that added it, its file count and non-null count."""
    delivered_columns_df = summarize(
        project(LEDGER.read(warehouse), "*", column_name="explode(column_names)"),
        ["source_name", "column_name"],
        added_by_run="min_by(run_id, loaded_at)",
        file_count="count(*)",
    )
    columns_by_source = dict(
        summarize(
            delivered_columns_df,
            ["source_name"],
            table_schema="collect_list(column_name)",
        ).collect()
    )
    non_null_counts = [
        _count_non_nulls(
            warehouse, spec, columns_by_source.get(spec.name, spec.column_names)
        )
        for spec in specs
    ]
    is_declared = case_by_source(
        specs, lambda spec: f"column_name IN ({literal_list(spec.column_names)})"
    )
    return delivered_columns_df.join(
        union_all(non_null_counts), ["source_name", "column_name"]
    ).selectExpr(
        "source_name",
        "column_name",
        f"{is_declared} AS is_declared",
        "added_by_run",
        "file_count",
        "total_rows",
        "filled_rows",
    )
