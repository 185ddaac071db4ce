from datetime import date, timedelta

import pytest

from daybook.columns import AS_OF_DATE, SOURCE_FILE
from daybook.functions.business_days import BusinessCalendar
from daybook.functions.sql import literal
from daybook.operators.frames import create_local_dataframe
from daybook.plans.calendar.jobs import build_as_of_map_audits, find_suspect_as_of_dates
from daybook.sources.holidays import read_landing_calendar
from daybook.sources.landing import LandingFolder
from tests.support import FRI, MON, THU, TUE, WED, make_file_bytes, rows


def calendar_with_holidays_before(day, count):
    return BusinessCalendar(
        tuple(day - timedelta(offset) for offset in range(1, count + 1))
    )


def test_day_is_closed_only_if_latest_holiday_file_closes_both_markets(spark, tmp_path):
    header = ["Type", "Holiday", "Region Code"]
    both_markets = [["B", "03/02/26", "CAN"], ["B", "3/2/26", "USA"]]
    non_qualifying = [["B", "03/03/26", "CAN"]] * 2 + [
        ["T", "03/03/26", "USA"],
        ["B", "13/40/26", "USA"],
    ]
    superseded = [["B", "03/04/26", "CAN"], ["B", "03/04/26", "USA"]]
    (tmp_path / "DD_holidays_table_260101.txt").write_bytes(
        make_file_bytes(header, *superseded)
    )
    (tmp_path / "DD_holidays_table_260201.txt").write_bytes(
        make_file_bytes(header, *both_markets, *non_qualifying, end="\r\n")
    )
    assert read_landing_calendar(LandingFolder(spark, str(tmp_path))).closed_days == (
        MON,
    )


@pytest.mark.parametrize(
    ("closed", "expected"),
    [(0, THU), (4, date(2026, 2, 27)), (30, date(2026, 2, 3)), (31, THU)],
)
def test_previous_business_day_lookback_is_limited_to_one_month(
    spark, closed, expected
):
    assert (
        spark.sql(
            f"SELECT {calendar_with_holidays_before(FRI, closed).previous_business_day(literal(FRI))}"
        ).first()[0]
        == expected
    )


def test_each_as_of_map_audit_detects_its_violation(spark):
    invalid_records = [
        (MON, None, "first"),
        (TUE, TUE, "no lag"),
        (WED, MON, None),
        (THU, None, "unset"),
        (MON, None, "again"),
    ]
    as_of_map_df = create_local_dataframe(
        spark,
        invalid_records,
        "snapshot_date date, data_as_of_date date, reason string",
    )
    file_dates_df = create_local_dataframe(
        spark, [(MON,), (FRI,), (None,)], "file_date date"
    )
    audits = build_as_of_map_audits(as_of_map_df, file_dates_df, BusinessCalendar())
    actual = {
        audit.name: rows(audit.findings, audit.findings.columns[0]) for audit in audits
    }
    assert actual == {
        "dates_unique_and_filled": [MON, WED],
        "as_of_only_on_extract_days": [MON, THU],
        "lag_within_limit": [TUE],
        "as_of_never_goes_back": [WED],
        "file_dates_covered": [FRI],
    }


def test_suspect_as_of_dates_are_reported_with_audit_name(spark):
    stale_date = date(2026, 1, 5)
    records = [
        ("x_260303.txt", MON),
        ("x_260304.txt", None),
        ("x_260305.txt", stale_date),
        ("x_260307.txt", FRI),
    ]
    records.append(("undated.txt", MON))
    df = create_local_dataframe(
        spark, records, f"{SOURCE_FILE} string, {AS_OF_DATE} date"
    )
    assert rows(
        find_suspect_as_of_dates({"x": df}, BusinessCalendar()),
        "day(file_date)",
        "audit_name",
    ) == [
        (4, "as_of_missing"),
        (5, "differs_from_calendar"),
        (5, "lag_over_limit"),
        (5, "not_monotonic"),
        (7, "as_of_on_non_extract_day"),
    ]
