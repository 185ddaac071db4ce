"""Test reports on small synthetic datasets against hand-calculated results."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from daybook.columns import AS_OF_DATE
from daybook.operators.frames import create_local_dataframe
from daybook.plans.reports.assets import (
    count_positions_by_sign,
    aggregate_fee_group_assets,
    aggregate_household_values,
)
from daybook.plans.reports.breaks import (
    find_cash_breaks,
    find_holding_breaks,
    find_trade_breaks,
)
from daybook.plans.reports.compliance import (
    find_outstanding_forms,
    find_insider_trades,
    find_restriction_breaches,
)
from daybook.plans.reports.journal import build_daily_cad_rates, convert_to_cad
from daybook.plans.snapshots.models import (
    ACCOUNTS,
    CLIENTS,
    DETAILED_TRADES,
    POSITIONS,
    RESTRICTIONS,
    SECURITIES,
    TRANSACTIONS,
)
from tests.support import (
    MON,
    PERIOD,
    THU,
    TUE,
    WED,
    bronze,
    entry,
    landing,
    rows,
    build_snapshot,
)


def test_position_values_are_exact(spark):
    holdings = {
        "C": ("0.707", "0.707", "0.001"),
        "U": ("-0.500", "0.001", "1"),
        "E": ("999999999999999.999", "999999999999.999", "1.001"),
        "Y": ("-12.345", "6.789", "0.010"),
    }
    positions_df = build_snapshot(
        spark,
        POSITIONS,
        *({"cusip": c, "current_quantity": h[0]} for c, h in holdings.items()),
    )
    securities = (
        {"cusip": c, "currency": c, "last_trade_price": h[1], "price_factor": h[2]}
        for c, h in holdings.items()
    )
    empty_owner_dfs = build_snapshot(spark, ACCOUNTS), build_snapshot(spark, CLIENTS)
    values_df = aggregate_household_values(
        positions_df, build_snapshot(spark, SECURITIES, *securities), *empty_owner_dfs
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (Decimal(q) * Decimal(p) * Decimal(f)).quantize(Decimal("0.001"))
            for q, p, f in holdings.values()
        ]
    assert rows(values_df, "market_value") == sorted(expected)


def test_each_applicable_restriction_counts_once(spark):
    base_trade = {"process_date": "03/02/26", "account_number": "1", "action": "B"}
    trades = [
        base_trade | {"trade_number": "1", "cusip": "AAA"},
        base_trade | {"trade_number": "2", "cusip": "UNKNOWN"},
    ]
    base_restriction = {"client_code": "7", "buy_effect_code": "W"}
    restrictions = [
        base_restriction | {"restriction_code": "1"},
        base_restriction | {"restriction_code": "1", "account_number": "1"},
        base_restriction
        | {
            "restriction_code": None,
            "security_class_code": "EQ",
            "buy_effect_code": "E",
        },
        base_restriction
        | {"restriction_code": "2", "account_number": "1", "security_class_code": "EQ"},
        base_restriction | {"restriction_code": "3", "account_number": "2"},
        base_restriction
        | {"restriction_code": "4", "buy_effect_code": None, "sell_effect_code": "E"},
    ]
    breaches_df = find_restriction_breaches(
        build_snapshot(spark, DETAILED_TRADES, *trades),
        build_snapshot(spark, ACCOUNTS, {"account_number": "1", "client_code": "7"}),
        build_snapshot(
            spark, SECURITIES, {"cusip": "AAA", "security_class_code": "EQ"}
        ),
        build_snapshot(spark, RESTRICTIONS, *restrictions),
    )
    assert rows(
        breaches_df, "trade_number", "breach_count", "worst_effect", "restriction_codes"
    ) == [
        (1, 4, "Error", [1, 2]),
        (2, 2, "Warning", [1]),
    ]


def test_cad_conversion_uses_latest_valid_rate_regardless_of_age(spark):
    quotes = [
        ("01/05/26", "09:00", "U", "C", "1.5"),
        ("01/05/26", "16:00", "U", "C", "1.250010"),
        ("03/01/26", "16:00", "U", "C", "0"),
        ("03/01/26", None, "U", "C", "2"),
        ("03/01/26", "16:00", "U", "E", "2"),
        ("03/03/26", "16:00", "E", "C", "2"),
        ("03/01/26", "16:00", "F", "C", "2"),
    ]
    schema = "date string, time string, buy_currency string, sell_currency string, exchange_rate string"
    entries_df = build_snapshot(
        spark, TRANSACTIONS, *(entry(n, currency=code) for n, code in enumerate("CUEF"))
    )
    converted_df = convert_to_cad(
        entries_df,
        build_daily_cad_rates(create_local_dataframe(spark, quotes, schema), PERIOD),
    )
    expected = {"CAD": -50, "USD": Decimal("-62.501"), "EUR": None, "UNKNOWN": None}
    assert dict(rows(converted_df, "currency", "cash_cad")) == expected


def test_decimal_overflow_yields_unpriced_position_or_null_total(spark):
    large_value = "100000000000000"
    base_security = {"last_trade_price": large_value, "price_factor": "6000000"}
    securities = [
        base_security | {"cusip": "FITS", "currency": "C"},
        base_security | {"cusip": "OVER", "price_factor": large_value},
    ]
    positions = [
        {"account_number": a, "cusip": c, "current_quantity": large_value}
        for a in "12"
        for c in ("FITS", "OVER")
    ]
    snapshot_args = (
        (POSITIONS, *positions),
        (SECURITIES, *securities),
        (ACCOUNTS,),
        (CLIENTS,),
    )
    values_df = aggregate_household_values(
        *(build_snapshot(spark, *args) for args in snapshot_args)
    )
    assert rows(values_df, "currency", "unpriced_count", "market_value") == [
        (None, 2, 0),
        ("CAD", 0, None),
    ]


def test_trade_breaks_report_unmatched_records_and_quantity_mismatches(spark):
    def make_trade(number, quantity):
        return entry(
            number,
            trade_number=str(number),
            reference_number=f"J{number}",
            quantity=quantity,
        )

    trades_df = build_snapshot(
        spark,
        DETAILED_TRADES,
        make_trade(1, "5"),
        make_trade(2, "7"),
        make_trade(3, "5"),
    )
    entries_df = build_snapshot(
        spark,
        TRANSACTIONS,
        entry(1),
        entry(2),
        entry(4),
        entry(5, transaction_code="DIV - DIVIDEND"),
    )
    columns = ("reference_number", "trade_quantity", "journal_quantity", "break_type")
    assert rows(find_trade_breaks(trades_df, entries_df), *columns) == [
        ("J2", 7, 5, "QUANTITY"),
        ("J3", 5, 0, "NO_JOURNAL"),
        ("J4", 0, 5, "NO_TRADE"),
    ]


def test_holdings_roll_forward_across_a_missing_day(spark):
    holdings = [
        ("AAA", MON, "10"),
        ("AAA", WED, "15"),
        ("BBB", MON, "3"),
        ("CCC", WED, "6"),
    ]
    positions = (
        entry(0, cusip=cusip, current_quantity=quantity, **{AS_OF_DATE: day})
        for cusip, day, quantity in holdings
    )
    buy_entries = (
        entry(1, cusip=cusip, process_date="03/03/26") for cusip in ("AAA", "CCC")
    )
    snapshot_dfs = build_snapshot(spark, POSITIONS, *positions), build_snapshot(
        spark, TRANSACTIONS, *buy_entries
    )
    breaks_df = find_holding_breaks(*snapshot_dfs, [MON, WED], PERIOD)
    assert rows(breaks_df, "cusip", "previous_date", "as_of_date", "difference") == [
        ("BBB", MON, WED, -3),
        ("CCC", MON, WED, 1),
    ]


def test_cash_breaks_compare_with_previous_non_null_balance(spark):
    balances = {MON: "100CR", TUE: None, WED: "50CR", THU: "10CR"}
    accounts = (
        entry(0, trade_date_cash_balance=balance, **{AS_OF_DATE: day})
        for day, balance in balances.items()
    )
    entries = (
        entry(1, process_date=day) for day in ("03/02/26", "03/03/26", "03/05/26")
    )
    breaks_df = find_cash_breaks(
        build_snapshot(spark, ACCOUNTS, *accounts),
        build_snapshot(spark, TRANSACTIONS, *entries),
    )
    assert rows(breaks_df.drop("account_number")) == [(THU, WED, 50, 10, 1, -50, 10)]


def test_positions_with_same_cost_and_quantity_sign_are_flagged(spark):
    holdings = [("1", "5", "50"), ("2", "5", "20"), ("3", "5-", "30"), ("4", "5", None)]
    positions_df = build_snapshot(
        spark,
        POSITIONS,
        *(
            dict(zip(("cusip", "current_quantity", "cost"), holding))
            for holding in holdings
        ),
    )
    assert rows(
        count_positions_by_sign(positions_df, build_snapshot(spark, SECURITIES)).drop(
            "as_of_date", "security_class_code"
        )
    ) == [
        ("negative", "negative", 1, -30, True),
        ("positive", "missing", 1, 0, False),
        ("positive", "negative", 2, -70, False),
    ]
