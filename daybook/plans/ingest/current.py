"""Current-state tables, built by applying a source's loads in order using its spec's write disposition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, INGESTED_AT, LINE_NUMBER, SOURCE_FILE
from daybook.functions import vendor
from daybook.operators.casting import Field
from daybook.period import INITIAL_PERIOD
from daybook.plans.ingest.loader import bronze_table
from daybook.plans.snapshots.models import MODELS
from daybook.sources.specs import SourceSpec, SpecError, get_vendor_spec
from daybook.sources.tables import read_table
from daybook.storage.dispositions import (
    append_rows,
    merge_by_key,
    get_merged_table,
    replace_by_day,
)
from daybook.storage.warehouse import Change, Warehouse

_LINEAGE_COLUMNS = (SOURCE_FILE, LINE_NUMBER, INGESTED_AT, AS_OF_DATE)

# Key column formats for sources that have no snapshot model.
_KEY_FORMATS = {
    "account_number": vendor.ACCOUNT,
    "cusip": vendor.CUSIP,
    "buy_currency": vendor.UPPER_TEXT,
    "sell_currency": vendor.UPPER_TEXT,
}


def split_into_batches(bronze_df: DataFrame, batch_count: int) -> list[DataFrame]:
    """Split a bronze table into similarly sized batches in ingestion order, keeping each load in one batch."""
    ingested_micros = f"unix_micros({INGESTED_AT})"
    percentiles = ", ".join(f"{i / batch_count}D" for i in range(1, batch_count + 1))
    cutoffs = (
        bronze_df.selectExpr(
            f"approx_percentile({ingested_micros}, array({percentiles}), 100)"
        ).collect()[0][0]
        or [0] * batch_count
    )
    bounds = [f"timestamp_micros({cutoff})" for cutoff in cutoffs[:-1]]
    lower_filters = ["TRUE", *(f"{INGESTED_AT} > {bound}" for bound in bounds)]
    upper_filters = [*(f"{INGESTED_AT} <= {bound}" for bound in bounds), "TRUE"]
    return [
        bronze_df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def _current_table_name(spec: SourceSpec) -> str:
    return f"current.{spec.name}"


def get_key_fields(spec: SourceSpec, today: date) -> list[Field]:
    """Return the business key fields, normalized as in the source's snapshot so that variants of a key merge.

    The first key column is required; the others are nullable.
    """
    model = MODELS.get(spec.name)
    column_formats = _KEY_FORMATS | {
        field.name: field.notation for field in (model.fields(today) if model else ())
    }
    declared_fields = spec.typed_fields(today, spec.business_key)
    first_field, *other_fields = (
        replace(field, notation=column_formats.get(field.name, field.notation))
        for field in declared_fields
    )
    return [replace(first_field, on_null="error", default=None), *other_fields]


def current_table(warehouse: Warehouse, spec: SourceSpec) -> DataFrame:
    """Read the committed rows of a source's current table."""
    if spec.disposition == "merge":
        return get_merged_table(
            warehouse, _current_table_name(spec), spec.business_key
        ).read()
    return warehouse.read(_current_table_name(spec))


def _write_batch(
    warehouse: Warehouse, spec: SourceSpec, batch_df: DataFrame, today: date
) -> list[Change]:
    if spec.disposition == "append":
        return append_rows(warehouse, _current_table_name(spec), batch_df)
    if spec.disposition == "replace":
        return replace_by_day(warehouse, _current_table_name(spec), batch_df)
    if not spec.business_key:
        raise SpecError(f"{spec.name} has no business key to merge by")
    return merge_by_key(
        warehouse,
        _current_table_name(spec),
        batch_df,
        get_key_fields(spec, today),
        f"quarantine.current_{spec.name}",
    )


def apply_loads(
    warehouse: Warehouse, spec: SourceSpec, batches: Sequence[DataFrame], today: date
) -> DataFrame:
    """Apply the batches to the source's current table, one commit per batch, and return the table."""
    for batch_df in batches:
        warehouse.commit(*_write_batch(warehouse, spec, batch_df, today))
    warehouse.tidy(_current_table_name(spec))
    return current_table(warehouse, spec)


def refresh_current(warehouse: Warehouse, spec: SourceSpec, today: date) -> DataFrame:
    """Incrementally apply the bronze rows ingested since the last refresh, and return the current table."""
    table = _current_table_name(spec)
    batch_df = bronze_table(warehouse, spec)
    if (watermark := warehouse.marks.get(table)) is not None:
        batch_df = batch_df.filter(f"{INGESTED_AT} > timestamp_micros({watermark})")
    new_watermark = batch_df.selectExpr(f"unix_micros(max({INGESTED_AT}))").collect()[
        0
    ][0]
    if new_watermark is not None or watermark is None:
        warehouse.commit(
            *_write_batch(warehouse, spec, batch_df, today),
            marks={table: new_watermark},
        )
    return current_table(warehouse, spec)


def load_merge_by_business_key(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_count: int = 3,
) -> DataFrame:
    """Upsert all client loads into a table that holds the latest delivered row for each client."""
    batches = split_into_batches(
        read_table(spark, data_dir, "bronze_clients"), batch_count
    )
    spec = get_vendor_spec("clients")
    clients_df = apply_loads(
        warehouse or Warehouse.in_scratch(spark), spec, batches, INITIAL_PERIOD.today
    )
    output_columns = (
        "client_code",
        "status_code",
        "ia_code",
        "first_name",
        "last_name",
        "residence_code",
        "household_id",
    )
    return clients_df.select(*output_columns, *_LINEAGE_COLUMNS, "first_ingested_at")


def load_replace_by_day(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_count: int = 3,
) -> DataFrame:
    """Apply all security loads, overwriting the stored rows of any day that is redelivered."""
    batches = split_into_batches(
        read_table(spark, data_dir, "bronze_securities"), batch_count
    )
    spec = replace(get_vendor_spec("securities"), disposition="replace")
    securities_df = apply_loads(
        warehouse or Warehouse.in_scratch(spark), spec, batches, INITIAL_PERIOD.today
    )
    return securities_df.select(
        "cusip", "security_name", "status", "last_trade_price", *_LINEAGE_COLUMNS
    )
