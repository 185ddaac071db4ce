"""Test that foreign key audits avoid unnecessary shuffles."""

from daybook.plans.audits import foreign_keys
from daybook.plans.snapshots.models import ACCOUNTS, SECURITIES, TRADES
from tests.support import MON, get_executed_plan, rows, build_snapshot


def make_trade_and_parent_snapshots(spark):
    account_pairs = [("A", "B"), ("B", "B"), (None, "A")]
    trades = (
        {
            "trade_number": str(n),
            "process_date": "03/02/26",
            "account_number": account,
            "other_side_account_number": counterparty,
        }
        for n, (account, counterparty) in enumerate(account_pairs)
    )
    records_by_model = {
        TRADES: trades,
        ACCOUNTS: [{"account_number": "A"}, {}],
        SECURITIES: [{"cusip": "B"}],
    }
    return {
        model.source: build_snapshot(spark, model, *records).localCheckpoint()
        for model, records in records_by_model.items()
    }


def test_all_foreign_keys_of_a_model_are_checked_in_one_shuffle(spark):
    orphans_df = foreign_keys.find_snapshot_orphans(
        [TRADES], make_trade_and_parent_snapshots(spark)
    )
    assert (
        get_executed_plan(orphans_df).partition("== Initial Plan")[0].count("Exchange")
        == 1
    )
    assert rows(orphans_df) == [
        (TRADES.name, "account_number", ACCOUNTS.name, MON, "B", 1),
        (TRADES.name, "other_side_account_number", ACCOUNTS.name, MON, "B", 2),
    ]
