"""Market holiday calendars. The vendor periodically resends the full list, so only the latest file is used."""

from __future__ import annotations

import csv
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from daybook.columns import SOURCE_FILE
from daybook.functions.business_days import BusinessCalendar
from daybook.functions.sql import literal
from daybook.functions.vendor import SHORT_DATE
from daybook.operators.frames import project, summarize
from daybook.sources.landing import Landing
from daybook.sources.specs import SpecError
from daybook.sources.tables import read_table
from daybook.storage.scratch import materialize

log = logging.getLogger(__name__)

# File name pattern and column-to-header mapping for the vendor's holiday files.
HOLIDAY_FILE_PATTERN = r"(?s)^DD_holidays_table_.*\.txt\z"
HOLIDAY_HEADERS = {
    "holiday_date": "Holiday",
    "region_code": "Region Code",
    "type_code": "Type",
}


def read_landing_calendar(landing: Landing) -> BusinessCalendar:
    """Build a calendar from the latest quoted, tab-separated holiday file in the landing area.

    If there is none, log a warning and treat every weekday as a business day so that ingestion can continue.
    """
    holiday_files_df = landing.files().filter(
        f"file_name RLIKE {literal(HOLIDAY_FILE_PATTERN)}"
    )
    latest_file_df = materialize(
        holiday_files_df.orderBy("file_name", "modified_at", ascending=False).limit(1)
    )
    text_expr = r"trim(TRAILING '\r\n' FROM make_valid_utf8(CAST(content AS STRING)))"
    lines_df = materialize(
        project(
            landing.lines(latest_file_df),
            "line_no",
            **{SOURCE_FILE: "file_name"},
            text=text_expr,
        )
    )
    (header,) = lines_df.selectExpr("min_by(text, line_no)").first()
    if not header:
        return build_weekday_calendar()
    headers = next(csv.reader([header], delimiter="\t"))
    if missing := sorted(set(HOLIDAY_HEADERS.values()) - set(headers)):
        raise SpecError(f"the newest holiday file lacks the columns {missing}")
    schema = ", ".join(f"field_{i} string" for i in range(len(headers)))
    parsed_df = project(
        lines_df,
        SOURCE_FILE,
        fields=f"from_csv(text, {literal(schema)}, map('sep', '\\t'))",
    )
    column_exprs = {
        name: f"fields.field_{headers.index(header)}"
        for name, header in HOLIDAY_HEADERS.items()
    }
    return load_calendar(project(parsed_df, SOURCE_FILE, **column_exprs))


def build_weekday_calendar() -> BusinessCalendar:
    """Return the fallback calendar used when no holiday file is available."""
    log.warning(
        "no holiday file: every weekday counts as a business day; reprocess misdated files once it arrives"
    )
    return BusinessCalendar()


def get_market_closures(holidays_df: DataFrame) -> DataFrame:
    """Return one row per ``calendar_date`` on which the Canadian or US market is closed."""
    latest_file = holidays_df.selectExpr(f"max({SOURCE_FILE})").scalar()
    closures_df = holidays_df.filter(expr(SOURCE_FILE) == latest_file).filter(
        "type_code = 'B' AND region_code IN ('CAN', 'USA')"
    )
    dated_df = project(
        closures_df, "region_code", calendar_date=SHORT_DATE.read("holiday_date")
    )
    return summarize(
        dated_df.filter("calendar_date IS NOT NULL"),
        ["calendar_date"],
        can_closed="bool_or(region_code = 'CAN')",
        usa_closed="bool_or(region_code = 'USA')",
    )


def load_calendar(holidays_df: DataFrame) -> BusinessCalendar:
    """Build a calendar from a holiday table. Two-digit years limit the collected dates to one century."""
    both_closed_df = (
        get_market_closures(holidays_df)
        .filter("can_closed AND usa_closed")
        .select("calendar_date")
    )
    return BusinessCalendar(
        tuple(sorted(row.calendar_date for row in both_closed_df.collect()))
    )


def read_calendar(spark: SparkSession, data_dir: str) -> BusinessCalendar:
    return load_calendar(read_table(spark, data_dir, "bronze_holidays"))
