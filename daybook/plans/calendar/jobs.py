"""The business calendar, the mapping from delivery dates to as-of dates, and audits of both.

Unpartitioned windows are safe here: their input has one row per calendar day, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, SOURCE_FILE
from daybook.functions.business_days import BusinessCalendar, is_weekend
from daybook.functions.sql import first_matching_name, literal, all_matching_names
from daybook.operators.checks import (
    find_missing_values,
    find_orphans,
    find_duplicate_keys,
)
from daybook.operators.frames import project, union_all
from daybook.parallel import run_in_parallel
from daybook.plans.audits.outcomes import Audit, raise_if_blocked, run_audits
from daybook.sources.discovery import file_date
from daybook.sources.holidays import get_market_closures, load_calendar, read_calendar
from daybook.sources.tables import read_extracts, read_table
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Warehouse

MARGIN_DAYS = 60
MAX_LAG_DAYS = 14

BOTH_MARKETS_CLOSED_REASON = "both CAN & USA markets closed (Type=B)"


def build_calendar_days(holidays: DataFrame) -> DataFrame:
    """Return one row per day of the years that the holiday list covers, with its flags and previous business day."""
    closures = get_market_closures(holidays)
    calendar = load_calendar(holidays)
    date_range = "sequence(trunc(min(calendar_date), 'year'), make_date(year(max(calendar_date)), 12, 31))"
    return project(
        project(closures, calendar_date=f"explode({date_range})").join(
            closures, "calendar_date", "left"
        ),
        "calendar_date",
        is_weekend=is_weekend("calendar_date"),
        can_closed="can_closed IS TRUE",
        usa_closed="usa_closed IS TRUE",
        is_business_day=calendar.is_business_day("calendar_date"),
        previous_business_day=calendar.previous_business_day("calendar_date"),
    )


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business-day calendar from the latest version of the holiday list."""
    return build_calendar_days(read_table(spark, data_dir, "bronze_holidays"))


def map_as_of_dates(file_dates: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Map each date in the ``file_date`` range, padded by ``MARGIN_DAYS``, to the as-of date of that day's extract."""

    def closure_reason_expr(date_expr: str) -> str:
        reasons = {
            "weekend": is_weekend(date_expr),
            BOTH_MARKETS_CLOSED_REASON: calendar.is_closed(date_expr),
        }
        return f"array_join({all_matching_names(reasons)}, '; ')"

    date_range = f"sequence(date_sub(min(file_date), {MARGIN_DAYS}), date_add(max(file_date), {MARGIN_DAYS}))"
    date_spine = project(file_dates, snapshot_date=f"explode({date_range})")
    flagged_df = project(
        date_spine, "*", has_extract=calendar.is_business_day("snapshot_date")
    )
    preceding_window = (
        "OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    as_of_df = project(
        flagged_df,
        "*",
        data_as_of_date=f"IF(has_extract, max(IF(has_extract, snapshot_date, NULL)) {preceding_window}, NULL)",
    )
    lag = "datediff(snapshot_date, data_as_of_date)"
    kind_conditions = {
        "no_extract": "NOT has_extract",
        "no_prior": "data_as_of_date IS NULL",
        "normal": f"{lag} = 1",
    }
    skipped_days = (
        "transform(sequence(date_add(data_as_of_date, 1), date_sub(snapshot_date, 1)), "
        f"skipped -> concat(skipped, ' (', {closure_reason_expr('skipped')}, ')'))"
    )
    classified_df = project(
        as_of_df,
        "snapshot_date",
        "data_as_of_date",
        lag_days=lag,
        kind=first_matching_name(kind_conditions, otherwise="delayed"),
        skipped_details=f"IF({lag} > 1, array_join({skipped_days}, ', '), NULL)",
    )
    reason = f"""CASE kind
        WHEN 'no_extract' THEN concat('No extract is cut on this day: ', {closure_reason_expr("snapshot_date")}, '.')
        WHEN 'no_prior' THEN 'The map starts here, so the day that this extract describes is not in it.'
        WHEN 'normal' THEN 'The extract describes the day before.'
        ELSE concat('The extract describes ', data_as_of_date, ', passing over ', skipped_details, '.')
    END"""
    return project(classified_df, "*", reason=reason)


def build_as_of_map_audits(
    as_of_map: DataFrame, file_dates: DataFrame, calendar: BusinessCalendar
) -> list[Audit]:
    """Build the blocking audits that an as-of date map must pass before loads can use it."""
    preceding_window = (
        "OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    has_extract = calendar.is_business_day("snapshot_date")
    windowed_df = project(
        as_of_map,
        "*",
        needs_as_of=f"{has_extract} AND (bool_or({has_extract}) {preceding_window}) IS TRUE",
        latest_as_of=f"max(data_as_of_date) {preceding_window}",
    )
    findings = {
        "dates_unique_and_filled": union_all(
            [
                find_missing_values(as_of_map, ["snapshot_date", "reason"]),
                find_duplicate_keys(as_of_map, ["snapshot_date"]),
            ]
        ),
        "as_of_only_on_extract_days": windowed_df.filter(
            "needs_as_of <> (data_as_of_date IS NOT NULL)"
        ),
        "lag_within_limit": as_of_map.filter(
            f"datediff(snapshot_date, data_as_of_date) NOT BETWEEN 1 AND {MAX_LAG_DAYS}"
        ),
        "as_of_never_goes_back": windowed_df.filter("data_as_of_date < latest_as_of"),
        "file_dates_covered": find_orphans(
            file_dates, as_of_map, {"file_date": "snapshot_date"}
        ),
    }
    return [
        Audit("as_of_date_map", name, df, blocking=True)
        for name, df in findings.items()
    ]


def store_as_of_map(
    warehouse: Warehouse, bronze: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Rebuild the as-of date map from a bronze table's file dates, and commit it only if its audits pass."""
    table_name = "ops.as_of_date_map"
    file_dates = materialize(
        project(bronze.select(SOURCE_FILE).distinct(), file_date=file_date(SOURCE_FILE))
    )
    change = warehouse.rebuild(
        table_name, map_as_of_dates(file_dates, calendar).orderBy("snapshot_date")
    )
    raise_if_blocked(
        run_audits(
            warehouse,
            build_as_of_map_audits(warehouse.preview(change), file_dates, calendar),
        )
    )
    warehouse.commit(change)
    return warehouse.read(table_name)


def as_of_date_map(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Map each possible delivery date to its as-of business day, with the reason for any gap or delay."""
    transactions = read_table(spark, data_dir, "bronze_transactions")
    return store_as_of_map(
        warehouse or Warehouse.in_scratch(spark),
        transactions,
        read_calendar(spark, data_dir),
    )


def find_suspect_as_of_dates(
    tables: Mapping[str, DataFrame], calendar: BusinessCalendar
) -> DataFrame:
    """Validate the recorded as-of dates, returning one row per table, file date, as-of date and failed check."""
    files = union_all(
        project(df, SOURCE_FILE, AS_OF_DATE, table_name=literal(name))
        for name, df in tables.items()
    )
    as_of_dates = project(
        files.distinct(),
        "table_name",
        file_date=file_date(SOURCE_FILE),
        data_as_of_date=AS_OF_DATE,
    )
    preceding_window = "PARTITION BY table_name ORDER BY unix_date(file_date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    windowed_df = project(
        as_of_dates.filter("file_date IS NOT NULL").distinct(),
        "*",
        latest_earlier_stamp=f"max(data_as_of_date) OVER ({preceding_window})",
        has_extract=calendar.is_business_day("file_date"),
    )
    checks = {
        "as_of_missing": "has_extract AND data_as_of_date IS NULL",
        "as_of_on_non_extract_day": "NOT has_extract AND data_as_of_date IS NOT NULL",
        "as_of_not_before_file": "data_as_of_date >= file_date",
        "lag_over_limit": f"datediff(file_date, data_as_of_date) > {MAX_LAG_DAYS}",
        "not_monotonic": "latest_earlier_stamp > data_as_of_date",
        "differs_from_calendar": f"data_as_of_date <> {calendar.previous_business_day('file_date')}",
    }
    return project(
        windowed_df,
        *as_of_dates.columns,
        audit_name=f"explode({all_matching_names(checks)})",
    )


def audit_file_as_of_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the as-of dates of all loaded files against their file names and the business calendar."""
    tables, calendar = run_in_parallel(
        spark,
        lambda: read_extracts(spark, data_dir),
        lambda: read_calendar(spark, data_dir),
    )
    return find_suspect_as_of_dates(
        {f"bronze_{source}": df for source, df in tables.items()}, calendar
    )
