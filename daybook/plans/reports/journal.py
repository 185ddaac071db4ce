"""Journal reports: candidate keys, year-to-date activity, cash quantiles and currency conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from daybook.functions import notations, vendor
from daybook.functions.sql import literal, map_codes, total
from daybook.operators.casting import Field, TypedCast
from daybook.operators.frames import (
    create_local_dataframe,
    project,
    summarize,
    union_all,
)
from daybook.operators.history import days_in_force
from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.reconciliation.matching import enrich, with_effective_flag
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import ENTRY_KEY, TRANSACTIONS
from daybook.sources.deliveries import Deliveries
from daybook.sources.landing import LandingTable
from daybook.sources.specs import get_vendor_spec

KEY_CANDIDATES = {
    "reference": ("journal_reference_number",),
    "reference_account_day": (
        "journal_reference_number",
        "account_number",
        "process_date",
    ),
    "reference_account_day_sequencer": (
        "journal_reference_number",
        "account_number",
        "process_date",
        "sequencer",
    ),
    "row_id": ("row_id",),
    "cancel_match_key": ("cancel_match_key",),
}

# A KLL sketch of this size has a rank error below 0.1% and takes about 100 KB.
QUANTILE_SKETCH_SIZE = 4096


def evaluate_key_candidates(transactions: DataFrame) -> DataFrame:
    """Compute uniqueness statistics for each candidate key of the enriched transactions in a single pass."""
    columns = list(
        dict.fromkeys(
            column for candidate in KEY_CANDIDATES.values() for column in candidate
        )
    )
    # grouping_id() has one bit per column, set when the column is not in the grouping set.
    names_by_id = {
        int("".join("01"[c not in key] for c in columns), 2): name
        for name, key in KEY_CANDIDATES.items()
    }
    key_counts = transactions.groupingSets(
        [list(key) for key in KEY_CANDIDATES.values()], *columns
    ).agg(
        expr(f"{map_codes('int(grouping_id())', names_by_id)} AS candidate"),
        expr("count(*) AS size"),
    )
    all_candidates = create_local_dataframe(
        transactions.sparkSession,
        [(name,) for name in KEY_CANDIDATES],
        "candidate string",
    )
    return summarize(
        union_all([key_counts.select("candidate", "size"), all_candidates]),
        ["candidate"],
        total_rows="coalesce(sum(size), 0)",
        distinct_keys="count(size)",
        repeated_keys="count_if(size > 1)",
        largest_group="coalesce(max(size), 0)",
        is_unique="count_if(size > 1) = 0",
    )


def transaction_key_candidates(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Profile candidate keys for journal entries, since the vendor does not document a primary key."""
    return evaluate_key_candidates(
        enrich(Snapshots(spark, data_dir, period).rows(TRANSACTIONS))
    )


def aggregate_ytd_activity(transactions: DataFrame, today: date) -> DataFrame:
    """Aggregate year-to-date activity by account, currency and entry type. Cancelled entries are only counted."""
    not_cancelled = "NOT is_cancelled_effective"
    return summarize(
        transactions.filter(f"process_date >= {literal(date(today.year, 1, 1))}"),
        ["account_number", "currency", "transaction_code"],
        entries=f"count_if({not_cancelled})",
        cancelled_entries="count_if(is_cancelled_effective)",
        cash_in=total(f"IF({not_cancelled} AND cash_amount > 0, cash_amount, NULL)"),
        cash_out=total(f"IF({not_cancelled} AND cash_amount < 0, cash_amount, NULL)"),
        last_process_date=f"max(IF({not_cancelled}, process_date, NULL))",
    )


def ytd_account_activity(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Report each account's year-to-date cash flow by entry type, net of cancellations."""
    transactions = with_effective_flag(
        Snapshots(spark, data_dir, period.looking_back).computed(TRANSACTIONS)
    )
    return aggregate_ytd_activity(transactions, period.today)


def estimate_cash_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of absolute cash amounts by entry type and currency, excluding cancelled and zero amounts.

    The sketch stores amounts as integer thousandths, so each quantile is exactly an observed amount.
    """
    cash_entries = transactions.filter(
        "NOT is_cancelled_effective AND cash_amount <> 0"
    )
    sketches = summarize(
        project(
            cash_entries, "transaction_code", "currency", amount="abs(cash_amount)"
        ),
        ["transaction_code", "currency"],
        entries="count(*)",
        sketch=f"kll_sketch_agg_bigint(bigint(amount * 1000), {QUANTILE_SKETCH_SIZE})",
        largest="max(amount)",
    )
    quantile_exprs = {
        f"p{percentile}": f"CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) * 0.001 AS DECIMAL(18, 3))"
        for percentile in (50, 95, 99)
    }
    return project(
        sketches,
        "transaction_code",
        "currency",
        "entries",
        **quantile_exprs,
        max_amount="largest",
    )


def approx_cash_quantiles(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Estimate median and tail cash amounts by entry type and currency, for use as review thresholds."""
    transactions = with_effective_flag(
        Snapshots(spark, data_dir, period.looking_back).computed(TRANSACTIONS)
    )
    return estimate_cash_quantiles(
        transactions.filter(period.covers(TRANSACTIONS.day_column))
    )


def build_daily_cad_rates(raw_quotes: DataFrame, period: Period) -> DataFrame:
    """Forward-fill the latest valid CAD rate for each currency and date in the period, with no staleness limit."""
    parsers = {
        "date": vendor.SHORT_DATE,
        "time": vendor.TEXT,
        "buy_currency": vendor.CURRENCY,
        "sell_currency": vendor.CURRENCY,
        "exchange_rate": notations.decimal(scale=6),
    }
    quotes = TypedCast(
        raw_quotes,
        [Field(name, parser, on_null="error") for name, parser in parsers.items()],
    ).accepted()
    valid_quotes = quotes.filter(
        "exchange_rate > 0 AND sell_currency = 'CAD' AND buy_currency NOT IN ('CAD', 'UNKNOWN')"
    )
    closing_rates = project(
        summarize(
            valid_quotes,
            ["buy_currency", "date"],
            rate="max(struct(time, exchange_rate)).exchange_rate",
        ),
        "rate",
        currency="buy_currency",
        valid_from="date",
        valid_to="lead(date) OVER (PARTITION BY buy_currency ORDER BY date)",
    )
    daily_rates = days_in_force(closing_rates, period.start, period.end, "process_date")
    return project(
        daily_rates, "currency", "process_date", "rate", rate_date="valid_from"
    )


def convert_to_cad(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert cash amounts to CAD. ``rates`` has one row per currency and date, so it is safe to broadcast."""
    rate_expr = "IF(currency = 'CAD', CAST(1 AS DECIMAL(18, 6)), rate)"
    return project(
        transactions.join(broadcast(rates), ["currency", "process_date"], "left"),
        *ENTRY_KEY,
        "currency",
        "cash_amount",
        rate=rate_expr,
        rate_date="IF(currency = 'CAD', process_date, rate_date)",
        cash_cad=f"CAST(cash_amount * {rate_expr} AS DECIMAL(38, 3))",
    )


def transactions_in_cad(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Convert each entry's cash amount to Canadian dollars at the latest rate as of its process date."""
    spec = get_vendor_spec("exchange_rates")

    def read_quotes() -> DataFrame:
        return Deliveries(LandingTable.in_folder(spark, data_dir).lines(), [spec]).rows(
            spec, spec.column_names
        )

    transactions, raw_quotes = run_in_parallel(
        spark,
        lambda: Snapshots(spark, data_dir, period).rows(TRANSACTIONS),
        read_quotes,
    )
    return convert_to_cad(transactions, build_daily_cad_rates(raw_quotes, period))
