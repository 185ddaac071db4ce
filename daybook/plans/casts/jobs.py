"""Jobs that cast a table row by row, keeping all record versions and never failing on invalid values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import (
    AS_OF_DATE,
    LINE_NUMBER,
    MODIFIED_AT,
    ROW_LINEAGE_COLUMNS,
    SOURCE_FILE,
)
from daybook.functions import notations, vendor
from daybook.operators.casting import ERRORS_COLUMN, Field, TypedCast
from daybook.operators.frames import project, summarize, union_all
from daybook.parallel import parallel_map
from daybook.period import INITIAL_PERIOD
from daybook.sources.deliveries import Deliveries, read_delivered_rows
from daybook.sources.landing import LandingTable
from daybook.sources.specs import get_vendor_spec
from daybook.sources.tables import read_table
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Warehouse

# Strings treated as null, matched case-insensitively after trimming.
NULL_TOKENS = ("", "NULL", "N/A", "NA")


def cast_distinct_rows(
    bronze_df: DataFrame, typed_fields: Sequence[Field]
) -> TypedCast:
    """Build a ``TypedCast`` over the bronze rows, deduplicated so that each loaded line appears once."""
    required_columns = dict.fromkeys(
        [*ROW_LINEAGE_COLUMNS, *(field.source_column for field in typed_fields)]
    )
    return TypedCast(
        bronze_df.select(*required_columns).distinct(),
        typed_fields,
        ROW_LINEAGE_COLUMNS,
    )


def cast_with_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast accounts with a per-column null policy: keep the null, apply a default, or flag the row as rejected."""
    typed_fields = [
        Field("account_number", vendor.ACCOUNT, on_null="error"),
        Field("client_code", vendor.INTEGER, on_null="error"),
        Field(
            "option_approval_level_code", vendor.INTEGER, on_null="default", default=0
        ),
        Field("status", vendor.STATUS),
        Field("is_discretionary", vendor.FLAG),
    ]
    return project(
        cast_distinct_rows(
            read_table(spark, data_dir, "bronze_accounts"), typed_fields
        ).explained(),
        *ROW_LINEAGE_COLUMNS,
        *(field.name for field in typed_fields),
        failed_columns=f"{ERRORS_COLUMN}.source_column",
        is_accepted=f"size({ERRORS_COLUMN}) = 0",
    )


def tolerant_cast_trades(
    spark: SparkSession, data_dir: str, today: date = INITIAL_PERIOD.today
) -> DataFrame:
    """Cast trade fills, amounts and flags to their declared types; unparseable values become null."""
    columns = [
        "trade_number",
        "account_number",
        *(
            f"fill_{measure}_{fill_number}"
            for measure in ("quantity", "price")
            for fill_number in range(1, 6)
        ),
        "gross_amount",
        "commission",
        "net_amount",
        "cancel_number",
        "principal_trade",
        "cancelled",
        "cancel",
    ]
    typed_fields = get_vendor_spec("trades").typed_fields(today, columns)
    typed_df = cast_distinct_rows(
        read_table(spark, data_dir, "bronze_trades"), typed_fields
    ).tolerant()
    return typed_df.select(*ROW_LINEAGE_COLUMNS, *columns)


def cast_with_error_lists(
    spark: SparkSession,
    data_dir: str,
    today: date = INITIAL_PERIOD.today,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Cast positions with a per-row error list, and write valid and invalid rows to separate tables."""
    warehouse = warehouse or Warehouse.in_scratch(spark)
    column_formats = {
        "current_quantity": vendor.MINUS_IS_NEGATIVE,
        "cost": notations.decimal(suffix="CR", negate="unmarked", any_case=True),
        "memo_only": notations.boolean(("TRUE", "YES", "Y"), ("FALSE", "NO", "N")),
        "cost_status": notations.text("upper", max_length=8),
        "cost_status_asof_date": notations.first_matching(
            vendor.LONG_DATE,
            notations.month_day_year(2, latest=date(today.year, 12, 31)),
        ),
    }
    typed_fields = [
        Field(name, notation.with_null_words(NULL_TOKENS))
        for name, notation in column_formats.items()
    ]
    positions_df = project(
        cast_distinct_rows(
            read_table(spark, data_dir, "bronze_positions"), typed_fields
        ).explained(),
        *ROW_LINEAGE_COLUMNS,
        *column_formats,
        errors=f"transform({ERRORS_COLUMN}, e -> struct(e.source_column, e.target_type, e.source_value))",
    )
    table_filters = {
        "typed.positions": "size(errors) = 0",
        "typed.positions_with_errors": "size(errors) > 0",
    }
    typed_df = materialize(positions_df)
    warehouse.commit(
        *parallel_map(
            spark,
            lambda table: warehouse.rebuild(
                table, typed_df.filter(table_filters[table])
            ),
            table_filters,
        )
    )
    return union_all(map(warehouse.read, table_filters))


def tolerant_date_modes(
    spark: SparkSession, data_dir: str, today: date = INITIAL_PERIOD.today
) -> DataFrame:
    """Parse each distinct date string in the documents files under all three two-digit-year modes, for comparison."""
    spec = get_vendor_spec("documents")
    date_columns = ("date_requested", "date_received", "date_approved")
    records_df = Deliveries(
        LandingTable.in_folder(spark, data_dir).lines(), [spec]
    ).rows(spec, date_columns)
    raw_dates_df = project(
        records_df, raw_text=f"explode(array({', '.join(date_columns)}))"
    ).filter("raw_text IS NOT NULL")
    year_modes = {
        "pivot_date": "pivot",
        "past_date": "prefer_past",
        "future_date": "prefer_future",
    }
    return project(
        summarize(raw_dates_df, ["raw_text"], occurrences="count(*)"),
        "*",
        **{
            name: notations.inferred_date(today, mode).read("raw_text")
            for name, mode in year_modes.items()
        },
    )


def fee_accounts_typed_load(
    spark: SparkSession,
    data_dir: str,
    today: date = INITIAL_PERIOD.today,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the delivered billing group members into a typed table, using their declared casts."""
    spec = get_vendor_spec("accounts_fee_data")
    columns = [
        "account_number",
        "fee_account_number",
        "group_id",
        "date_joined",
        "date_left",
        "is_active",
    ]
    active_flag_field = Field(
        "is_active_or_false",
        notations.boolean(["A"], []),
        "is_active",
        "default",
        False,
    )
    lineage_aliases = {
        SOURCE_FILE: "file_name",
        MODIFIED_AT: "modified_at",
        LINE_NUMBER: "first_line",
        AS_OF_DATE: "data_as_of_date",
    }
    (members_df,) = read_delivered_rows(spark, data_dir, spec.name)
    typed_df = TypedCast(
        members_df,
        [*spec.typed_fields(today, columns), active_flag_field],
        list(lineage_aliases),
    ).tolerant()
    output_df = typed_df.withColumnsRenamed(lineage_aliases).select(
        *lineage_aliases.values(), *columns, active_flag_field.name
    )
    return (warehouse or Warehouse.in_scratch(spark)).store(
        f"typed.{spec.name}", output_df, "data_as_of_date"
    )
