"""Compliance reports: insider trades, trading restriction breaches and outstanding client forms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, DELIVERY_ORDER
from daybook.functions import vendor
from daybook.functions.sql import literal
from daybook.operators.casting import Field, TypedCast
from daybook.operators.days import collect_distinct_days, with_nearest_days
from daybook.operators.dedup import newest
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension
from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import (
    ACCOUNTS,
    CLIENTS,
    DETAILED_TRADES,
    RESTRICTIONS,
    SECURITIES,
    TRADES,
)
from daybook.sources.deliveries import read_delivered_rows
from daybook.sources.specs import get_vendor_spec

_TRADE_COLUMNS = ("trade_number", "process_date", "account_number", "client_code")


def _join_account_client(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``client_code`` as of each trade's process date, dropping trades without one."""
    owners = project(
        accounts.filter("client_code IS NOT NULL"),
        "account_number",
        "client_code",
        process_date=AS_OF_DATE,
    )
    return join_dimension(trades, owners, ["account_number", "process_date"], "inner")


def find_insider_trades(
    trades: DataFrame, accounts: DataFrame, raw_insiders: DataFrame, period: Period
) -> DataFrame:
    """Return trades whose (client, security) pair is on the latest insider list as of the process date."""
    fields = [
        Field("client_code", vendor.INTEGER),
        Field("cusip", vendor.CUSIP),
        Field("relationship_code"),
    ]
    insiders = summarize(
        project(
            TypedCast(raw_insiders, fields, [AS_OF_DATE]).tolerant(),
            "*",
            list_date=AS_OF_DATE,
        ),
        ["client_code", "cusip", "list_date"],
        relationship_codes="sort_array(collect_set(relationship_code))",
    )
    list_dates = collect_distinct_days(raw_insiders, AS_OF_DATE)
    aligned_trades = with_nearest_days(
        _join_account_client(trades, accounts), "process_date", period.days, list_dates
    )
    candidates = project(
        aligned_trades,
        *_TRADE_COLUMNS,
        "cusip",
        "quantity",
        list_date="day_on_or_before",
    )
    return join_dimension(
        candidates, insiders, ["client_code", "cusip", "list_date"], "inner"
    )


def insider_trade_matches(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Flag trades in a security by clients who are listed as its insiders."""
    (insiders,), (trades, accounts) = run_in_parallel(
        spark,
        lambda: read_delivered_rows(spark, data_dir, "insider_records"),
        lambda: Snapshots(spark, data_dir, period).each(TRADES, ACCOUNTS),
    )
    return find_insider_trades(trades, accounts, insiders, period)


def find_restriction_breaches(
    trades: DataFrame,
    accounts: DataFrame,
    securities: DataFrame,
    restrictions: DataFrame,
) -> DataFrame:
    """Return purchases and sales that trigger a warning or error from a restriction active on the process date.

    A restriction applies to one or all of a client's accounts, and to one or all security classes.
    Restrictions are pre-aggregated by this scope, and each trade is joined to at most four matching
    scopes. This avoids join fan-out, however many other restrictions the client has.
    """

    def build_scope_expr(account: str, security_class: str) -> str:
        return f"struct(string({account}) AS account, string({security_class}) AS security_class)"

    join_keys = ["client_code", "process_date", "action", "scope"]
    effects = restrictions.selectExpr(
        "client_code",
        f"{AS_OF_DATE} AS process_date",
        "restriction_code",
        f"{build_scope_expr('account_number', 'security_class_code')} AS scope",
        "stack(2, 'B', buy_effect, 'S', sell_effect) AS (action, effect)",
    )
    restrictions_by_scope = summarize(
        effects.filter("effect IS NOT NULL"),
        join_keys,
        breaches="count(*)",
        forbids="bool_or(effect = 'Error')",
        codes="collect_set(restriction_code)",
    )
    classes = project(
        securities, "cusip", "security_class_code", process_date=AS_OF_DATE
    )
    enriched = join_dimension(
        _join_account_client(trades.filter("action IN ('B', 'S')"), accounts),
        classes,
        ["cusip", "process_date"],
    )
    scopes = ", ".join(
        build_scope_expr(a, c)
        for a in ("account_number", "NULL")
        for c in ("security_class_code", "NULL")
    )
    trade_scopes = project(
        enriched,
        *_TRADE_COLUMNS,
        "action",
        scope=f"explode(array_distinct(array({scopes})))",
    )
    return summarize(
        join_dimension(trade_scopes, restrictions_by_scope, join_keys, "inner"),
        [*_TRADE_COLUMNS, "action"],
        breach_count="sum(breaches)",
        worst_effect="IF(bool_or(forbids), 'Error', 'Warning')",
        restriction_codes="sort_array(array_distinct(flatten(collect_list(codes))))",
    )


def restricted_trade_breaches(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Flag purchases and sales that were made while a client or account restriction applied."""
    tables = Snapshots(spark, data_dir, period).each(
        DETAILED_TRADES, ACCOUNTS, SECURITIES, RESTRICTIONS
    )
    return find_restriction_breaches(*tables)


def find_outstanding_forms(
    raw_documents: DataFrame, clients: DataFrame, today: date
) -> DataFrame:
    """Return forms not yet received in the latest documents snapshot, with the client's adviser as of that date."""
    latest_date = f"date({literal(max(collect_distinct_days(raw_documents, AS_OF_DATE), default=None))})"
    fields = get_vendor_spec("documents").typed_fields(
        today, ["client_code", "code", "date_requested", "date_received"]
    )
    documents = TypedCast(
        raw_documents.filter(f"{AS_OF_DATE} = {latest_date}"), fields, DELIVERY_ORDER
    ).tolerant()
    deduplicated = newest(
        documents.dropna(subset=["client_code", "code"]),
        ["client_code", "code"],
        DELIVERY_ORDER,
    )
    outstanding = project(
        deduplicated.filter("date_received IS NULL"),
        "client_code",
        "code",
        f"{latest_date} AS as_of_date",
        "date_requested",
        days_outstanding=f"datediff({latest_date}, date_requested)",
    )
    advisers = project(
        clients.filter(f"{AS_OF_DATE} = {latest_date}"),
        "client_code",
        "ia_code",
        client_status="status",
    )
    return join_dimension(outstanding, advisers, ["client_code"])


def outstanding_documents(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """List outstanding client forms with their age and the adviser responsible for following up."""
    (documents,), clients = run_in_parallel(
        spark,
        lambda: read_delivered_rows(spark, data_dir, "documents"),
        lambda: Snapshots(spark, data_dir, period.looking_back).rows(CLIENTS),
    )
    return find_outstanding_forms(documents, clients, period.today)
