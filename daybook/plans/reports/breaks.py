"""Reconciliation breaks: discrepancies between the journal and trades, positions or cash balances.

Each comparison unions and aggregates both sides instead of joining them. Partial aggregation then handles
the skew from the firm's own account, which books a large share of all entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE
from daybook.functions.sql import first_matching_name, literal_list, total
from daybook.operators.days import (
    collect_distinct_days,
    with_nearest_days,
    with_neighbour_days,
)
from daybook.operators.frames import project, summarize, union_all
from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.reconciliation.matching import REVERSAL_CODES
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import (
    ACCOUNTS,
    DETAILED_TRADES,
    POSITIONS,
    TRANSACTIONS,
)

# Position differences up to this many units are not reported.
QUANTITY_TOLERANCE = "0.01"


def find_trade_breaks(trades: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return trade-to-journal mismatches, grouped by date, account, security and ``reference_number``."""
    common_keys = ["process_date", "account_number", "cusip"]
    trade_entries = transactions.filter(
        f"transaction_code IN ({literal_list([*REVERSAL_CODES.values(), *REVERSAL_CODES])})"
    )
    sides = [
        project(trades, *common_keys, "reference_number", "quantity", is_trade="TRUE"),
        project(
            trade_entries,
            *common_keys,
            "quantity",
            reference_number="journal_reference_number",
            is_trade="FALSE",
        ),
    ]
    totals = summarize(
        union_all(sides),
        [*common_keys, "reference_number"],
        trade_rows="count_if(is_trade)",
        journal_rows="count_if(NOT is_trade)",
        trade_quantity=total("IF(is_trade, abs(quantity), NULL)"),
        journal_quantity=total("IF(is_trade, NULL, abs(quantity))"),
    )
    break_conditions = {
        "NO_JOURNAL": "journal_rows = 0",
        "NO_TRADE": "trade_rows = 0",
        "QUANTITY": "trade_quantity <> journal_quantity",
    }
    return project(
        totals, "*", break_type=first_matching_name(break_conditions)
    ).filter("break_type IS NOT NULL")


def trade_journal_match(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Reconcile trades with their journal entries, and report unmatched records and quantity mismatches."""
    return find_trade_breaks(
        *Snapshots(spark, data_dir, period).each(DETAILED_TRADES, TRANSACTIONS)
    )


def find_holding_breaks(
    positions: DataFrame, transactions: DataFrame, days: Sequence[date], period: Period
) -> DataFrame:
    """Return positions whose change between consecutive snapshot ``days`` differs from their journal entries.

    Breaks are reported for dates in the period, so the inputs must go back to the last position snapshot before it.
    """
    position_keys = ["account_number", "cusip"]
    position_quantities = with_neighbour_days(positions, AS_OF_DATE, days).selectExpr(
        *position_keys,
        f"stack(2, {AS_OF_DATE}, current_quantity, NULL, next_day, NULL, current_quantity) "
        "AS (as_of_date, closing, opening)",
    )
    aligned_entries = with_nearest_days(
        transactions, "process_date", period.looking_back.days, days
    )
    # The journal records a purchase as a negative quantity.
    journal_changes = project(
        aligned_entries,
        *position_keys,
        as_of_date="day_on_or_after",
        bought="-quantity",
    )
    roll_forward = summarize(
        union_all([position_quantities, journal_changes]).dropna(
            subset=[*position_keys, "as_of_date"]
        ),
        [*position_keys, "as_of_date"],
        previous_quantity=total("opening", precision=18),
        current_quantity=total("closing", precision=18),
        journal_change=total("bought"),
    )
    return project(
        with_neighbour_days(roll_forward, "as_of_date", days).filter(
            "previous_day IS NOT NULL"
        ),
        *position_keys,
        "as_of_date",
        "previous_day AS previous_date",
        "previous_quantity",
        "current_quantity",
        "journal_change",
        difference="CAST(current_quantity - previous_quantity - journal_change AS DECIMAL(28, 3))",
    ).filter(
        f"abs(difference) > {QUANTITY_TOLERANCE} AND {period.covers('as_of_date')}"
    )


def position_roll_forward_breaks(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Find positions whose change between consecutive snapshots does not reconcile with the journal."""
    snapshots = Snapshots(spark, data_dir, period.looking_back)
    positions, transactions = run_in_parallel(
        spark,
        lambda: snapshots.computed(POSITIONS, [*POSITIONS.grain, "current_quantity"]),
        lambda: snapshots.rows(TRANSACTIONS),
    )
    return find_holding_breaks(
        positions, transactions, collect_distinct_days(positions, AS_OF_DATE), period
    )


def find_cash_breaks(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return cash balances that differ from the account's previous balance plus the entries in between."""
    events = [
        project(
            accounts,
            "account_number",
            as_of_date=AS_OF_DATE,
            balance="trade_date_cash_balance",
        ),
        project(
            transactions,
            "account_number",
            "cash_amount",
            as_of_date="process_date",
            is_entry="TRUE",
        ),
    ]
    daily_totals = summarize(
        union_all(events).filter("account_number IS NOT NULL"),
        ["account_number", "as_of_date"],
        balance="max(balance)",
        entries="count(is_entry)",
        cash=total("cash_amount"),
    )
    window = "OVER (PARTITION BY account_number ORDER BY as_of_date)"
    running_totals = project(
        daily_totals,
        "*",
        entries_so_far=f"sum(entries) {window}",
        cash_so_far=f"CAST(sum(cash) {window} AS DECIMAL(30, 3))",
    )
    balance_changes = project(
        running_totals.filter("balance IS NOT NULL"),
        "account_number",
        "as_of_date",
        previous_date=f"lag(as_of_date) {window}",
        previous_balance=f"lag(balance) {window}",
        current_balance="balance",
        entry_count=f"entries_so_far - lag(entries_so_far) {window}",
        journal_cash=f"CAST(cash_so_far - lag(cash_so_far) {window} AS DECIMAL(28, 3))",
    )
    difference_expr = (
        "CAST(current_balance - previous_balance - journal_cash AS DECIMAL(28, 3))"
    )
    return project(balance_changes, "*", difference=difference_expr).filter(
        "difference <> 0"
    )


def cash_balance_breaks(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Find accounts whose change in cash balance does not reconcile with their journal entries."""
    tables = Snapshots(spark, data_dir, period.looking_back).each(
        ACCOUNTS, TRANSACTIONS
    )
    return find_cash_breaks(*tables).filter(period.covers("as_of_date"))
