"""Tests for building typed daily snapshots. The malformed values are synthetic."""

import pytest

from daybook.columns import AS_OF_DATE
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import CLIENTS, KYC, TRADES, TRANSACTIONS
from tests.support import (
    MON,
    PERIOD,
    TUE,
    timestamp_at,
    bronze,
    rows,
    build_snapshot,
)


def make_financial_record(client_code, income, day=MON, **system_columns):
    return {
        "client_code": client_code,
        "income": income,
        AS_OF_DATE: day,
        **system_columns,
    }


def test_late_arriving_trade_is_assigned_to_its_process_date(spark):
    late_trade = {"process_date": "03/03/26", AS_OF_DATE: None}
    out_of_range_trade = {"process_date": "01/05/26"}
    assert rows(
        build_snapshot(spark, TRADES, late_trade, out_of_range_trade, {}),
        "process_date",
    ) == [TUE]


def test_latest_day_skips_days_without_valid_rows(spark, tmp_path):
    bronze_df = bronze(
        spark,
        KYC,
        make_financial_record("1", "1"),
        make_financial_record("1", "??", TUE),
    )
    bronze_df.write.parquet(f"{tmp_path}/bronze_kyc_information.parquet")
    assert Snapshots(spark, str(tmp_path), PERIOD).latest_day(KYC) == MON
