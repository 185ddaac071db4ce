"""Asset reports for households and billing groups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, DELIVERY_ORDER
from daybook.functions import vendor
from daybook.functions.sql import first_matching_name, literal, total
from daybook.operators.casting import Field, TypedCast, fields
from daybook.operators.dedup import newest
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension
from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import ACCOUNTS, CLIENTS, POSITIONS, SECURITIES
from daybook.sources.deliveries import read_delivered_rows

_DECIMAL_SPLIT_FACTOR = 10**18


def aggregate_household_values(
    positions_df: DataFrame,
    securities_df: DataFrame,
    accounts_df: DataFrame,
    clients_df: DataFrame,
) -> DataFrame:
    """Aggregate position counts and market value by day, household and currency. Null keys form their own groups.

    Quantity * price * factor exceeds Spark's decimal precision, so digits would be lost before rounding
    to three decimal places. Multiplying the integer and fractional parts separately keeps it exact.
    Values are also summed as high and low parts, so a total is null only if the final result overflows.
    """
    prices_df = project(
        securities_df,
        "cusip",
        AS_OF_DATE,
        "last_trade_price",
        "price_factor",
        currency="currency_code",
    )
    households_df = join_dimension(
        accounts_df.select("account_number", "client_code", AS_OF_DATE),
        clients_df.select("client_code", AS_OF_DATE, "household_id"),
        ["client_code", AS_OF_DATE],
    )
    holdings_df = positions_df.select(
        "account_number", "cusip", AS_OF_DATE, "current_quantity"
    )
    priced_df = project(
        join_dimension(holdings_df, prices_df, ["cusip", AS_OF_DATE]),
        "*",
        gross="current_quantity * last_trade_price",
    )
    integer_part = "CAST(gross - gross % 1 AS DECIMAL(31, 0))"
    fractional_part = "CAST(gross % 1 AS DECIMAL(6, 6))"
    value_expr = f"try_add(try_multiply({integer_part}, price_factor), CAST({fractional_part} * price_factor AS DECIMAL(19, 3)))"
    account_totals_df = summarize(
        project(priced_df, "*", value=value_expr),
        ["account_number", AS_OF_DATE, "currency"],
        positions="count(*)",
        unpriced="count_if(value IS NULL)",
        high=f"sum(CAST(value DIV {_DECIMAL_SPLIT_FACTOR} AS DECIMAL(18, 0)))",
        low=f"sum(CAST(value % {_DECIMAL_SPLIT_FACTOR} AS DECIMAL(21, 3)))",
    )
    high_sum = f"coalesce(sum(high) + sum(low) DIV {_DECIMAL_SPLIT_FACTOR}, 0)"
    low_sum = f"coalesce(sum(low) % {_DECIMAL_SPLIT_FACTOR}, 0)"
    return summarize(
        project(
            join_dimension(
                account_totals_df, households_df, ["account_number", AS_OF_DATE]
            ),
            "*",
            as_of_date=AS_OF_DATE,
        ),
        ["as_of_date", "household_id", "currency"],
        position_count="sum(positions)",
        account_count="count(account_number)",
        unpriced_count="sum(unpriced)",
        market_value=f"try_add(try_cast(try_multiply({high_sum}, {_DECIMAL_SPLIT_FACTOR}) AS DECIMAL(35, 0)), {low_sum})",
    )


def household_holdings_value(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Value all holdings at each day's prices and roll them up to households."""
    return aggregate_household_values(
        *Snapshots(spark, data_dir, period).each(
            POSITIONS, SECURITIES, ACCOUNTS, CLIENTS
        )
    )


def count_positions_by_sign(
    positions_df: DataFrame, securities_df: DataFrame
) -> DataFrame:
    """Count positions by day, security class, quantity sign and cost sign."""

    def sign_label_expr(column: str) -> str:
        sign_conditions = {
            "positive": f"{column} > 0",
            "negative": f"{column} < 0",
            "zero": f"{column} = 0",
        }
        return first_matching_name(sign_conditions, otherwise="missing")

    sign_columns = ["quantity_sign", "cost_sign"]
    signed_df = project(
        positions_df,
        "cusip",
        AS_OF_DATE,
        "cost",
        quantity_sign=sign_label_expr("current_quantity"),
        cost_sign=sign_label_expr("cost"),
    )
    security_totals_df = summarize(
        signed_df,
        ["cusip", AS_OF_DATE, *sign_columns],
        positions="count(*)",
        cost="sum(cost)",
    )
    with_class_df = join_dimension(
        security_totals_df,
        securities_df.select("cusip", AS_OF_DATE, "security_class_code"),
        ["cusip", AS_OF_DATE],
    )
    return summarize(
        with_class_df.withColumnRenamed(AS_OF_DATE, "as_of_date"),
        ["as_of_date", "security_class_code", *sign_columns],
        position_count="sum(positions)",
        total_cost=total("cost"),
        is_doubtful="quantity_sign = cost_sign AND cost_sign IN ('positive', 'negative')",
    )


def position_cost_signs(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Break down positions by sign. Cash paid is negative, so cost and quantity should have opposite signs."""
    return count_positions_by_sign(
        *Snapshots(spark, data_dir, period).each(POSITIONS, SECURITIES)
    )


def aggregate_fee_group_assets(
    raw_groups_df: DataFrame,
    raw_members_df: DataFrame,
    accounts_df: DataFrame,
    as_of_date: date | None,
) -> DataFrame:
    """Return the billing groups on ``as_of_date`` with the count and market value of their active accounts."""
    date_filter = f"{AS_OF_DATE} = {literal(as_of_date)}"

    def cast_and_deduplicate(
        df: DataFrame, key_field: Field, *other_fields: Field
    ) -> DataFrame:
        typed_df = TypedCast(
            df.filter(date_filter), [key_field, *other_fields], DELIVERY_ORDER
        ).tolerant()
        return newest(
            typed_df.dropna(subset=[key_field.name]), [key_field.name], DELIVERY_ORDER
        ).drop(*DELIVERY_ORDER)

    group_id_field = Field("group_id", vendor.INTEGER)
    groups_df = cast_and_deduplicate(
        raw_groups_df,
        group_id_field,
        Field("group_name"),
        *fields(vendor.NUMBER, "rate", "minimum_fee"),
    )
    is_active_field = Field("is_active", vendor.UPPER_TEXT)
    members_df = cast_and_deduplicate(
        raw_members_df,
        Field("account_number", vendor.ACCOUNT),
        group_id_field,
        is_active_field,
    )
    account_values_df = project(
        accounts_df.filter(date_filter),
        "account_number",
        "currency",
        "market_value_amount",
        is_known="TRUE",
    )
    measures = {
        "active_members": "count(*)",
        "unknown_accounts": "count_if(is_known IS NULL)",
        "cad_market_value": total("IF(currency = 'CAD', market_value_amount, NULL)"),
        "usd_market_value": total("IF(currency = 'USD', market_value_amount, NULL)"),
    }
    assets_df = summarize(
        join_dimension(
            members_df.filter("is_active = 'A'"), account_values_df, ["account_number"]
        ),
        ["group_id"],
        **measures,
    )
    return project(
        groups_df.join(assets_df, "group_id", "left"),
        *groups_df.columns,
        **{name: f"coalesce({name}, 0)" for name in measures},
    )


def fee_group_assets(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Sum the market value of each billing group's active accounts on the latest day, as the basis for fees."""
    snapshots = Snapshots(spark, data_dir, period)
    (raw_groups_df, raw_members_df), accounts_df, latest_day = run_in_parallel(
        spark,
        lambda: read_delivered_rows(spark, data_dir, "fee_groups", "accounts_fee_data"),
        lambda: snapshots.rows(ACCOUNTS),
        lambda: snapshots.latest_day(ACCOUNTS),
    )
    return aggregate_fee_group_assets(
        raw_groups_df, raw_members_df, accounts_df, latest_day
    )
