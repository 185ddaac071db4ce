"""Tests that bulk loads produce the same tables as small loads, with less work. Malformed values are synthetic."""

import pytest

from daybook.columns import AS_OF_DATE, INGESTED_AT
from daybook.plans.snapshots import build
from daybook.plans.snapshots.models import KYC, TRADES, TRANSACTIONS
from daybook.session import BULK_SETTINGS, apply_bulk_settings
from tests.support import TUE, timestamp_at, bronze, entry, rows

LATER_INGESTION = {INGESTED_AT: timestamp_at(1)}
TRADE = {"trade_number": "1", "process_date": "03/02/26"}
RECORDS_BY_MODEL = {
    TRANSACTIONS: [
        entry(1),
        entry(2, account_number="0120001a ", description="newest", **LATER_INGESTION),
        entry(2),
        entry(3),
        entry(3, cost="??", **LATER_INGESTION),
        entry(4, cusip=None),
        entry(4, cusip=None, **{AS_OF_DATE: TUE}),
        entry(5, process_date=None),
        entry(6, process_date="01/05/26"),
        entry(7, process_date="??"),
    ],
    TRADES: [
        TRADE,
        TRADE | {"quantity": "2"},
        TRADE | {"quantity": "??", AS_OF_DATE: None},
        TRADE | {"process_date": "01/05/26"},
        TRADE | {"process_date": "03/03/26"},
    ],
    KYC: [
        {"client_code": "1", "income": "1"},
        {"client_code": "01"},
        {"client_code": "x", AS_OF_DATE: TUE},
    ],
}


def test_bulk_settings_do_not_override_explicit_session_config(spark):
    session, (explicit_key, unset_key) = spark.newSession(), BULK_SETTINGS
    session.conf.set(explicit_key, "3")
    session.conf.unset(unset_key)
    apply_bulk_settings(session)
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "3",
        BULK_SETTINGS[unset_key],
    )
