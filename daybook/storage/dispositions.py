"""Write dispositions for loading a batch into a stored table: append, merge and replace.

Each writes its changes and leaves the commit to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.columns import (
    AS_OF_DATE,
    INGESTED_AT,
    LOAD_KEY_COLUMNS,
    LOAD_ORDER,
    MODIFIED_AT,
    ROW_LINEAGE_COLUMNS,
    SOURCE_FILE,
)
from daybook.functions.sql import literal, quoted
from daybook.operators.casting import Field, TypedCast
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import broadcast_if_small
from daybook.parallel import run_in_parallel
from daybook.storage.scratch import materialize
from daybook.storage.versions import VersionedTable
from daybook.storage.warehouse import Change, Warehouse

# File names end in a six-digit date, an optional six-digit time, and then the volume number.
_VOLUME_SUFFIX_PATTERN = literal(r"(_\d{6}(?:\d{6})?)\d*\.txt\z")


def append_rows(warehouse: Warehouse, table: str, batch_df: DataFrame) -> list[Change]:
    """Append the batch to the table."""
    return [warehouse.append(table, batch_df, AS_OF_DATE)]


def append_unseen(warehouse: Warehouse, table: str, rows: DataFrame) -> Change:
    """Append bronze rows to a side table, skipping those whose lineage key is already present."""
    if table in warehouse.tables:
        rows = rows.join(
            warehouse.read(table).select(*ROW_LINEAGE_COLUMNS),
            list(ROW_LINEAGE_COLUMNS),
            "left_anti",
        )
    return warehouse.append(table, rows.hint("rebalance"))


def get_merged_table(
    warehouse: Warehouse, table: str, key_columns: Sequence[str]
) -> VersionedTable:
    """Return the table maintained by ``merge_by_key``: each key's latest full row and first ingestion time."""

    def deduplicate(versions_df: DataFrame) -> DataFrame:
        value_columns = [
            quoted(name)
            for name in versions_df.columns
            if name not in (*key_columns, "first_ingested_at")
        ]
        latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(LOAD_ORDER)}))"
        merged_df = summarize(
            versions_df,
            key_columns,
            latest=latest_expr,
            first_ingested_at="min(first_ingested_at)",
        )
        return merged_df.select(*key_columns, "latest.*", "first_ingested_at")

    return VersionedTable(warehouse, table, deduplicate)


def merge_by_key(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    key_fields: Sequence[Field],
    quarantine_table: str,
) -> list[Change]:
    """Upsert the batch into the table returned by ``get_merged_table``.

    Rows whose key fails to cast are written to ``quarantine_table``, once. The latest row per key is kept
    regardless of its batch, so batches may be replayed or applied out of order.
    """
    key_columns = [field.name for field in key_fields]
    cast = TypedCast(
        batch_df,
        key_fields,
        keep=[name for name in batch_df.columns if name not in key_columns],
    )
    versions_df = project(cast.accepted(), "*", first_ingested_at=INGESTED_AT)
    merge_changes, quarantine_change = run_in_parallel(
        warehouse.spark,
        lambda: get_merged_table(warehouse, table, key_columns).add(versions_df),
        lambda: append_unseen(warehouse, quarantine_table, cast.rejected()),
    )
    return [*merge_changes, quarantine_change]


def add_delivery_order_flags(loads_df: DataFrame) -> DataFrame:
    """Add ``is_first`` and ``is_last`` flags that mark the first and last loads of each as-of date.

    A delivery may be split into several volumes, which are loaded at different times and may each be resent.
    A date's last loads are the latest load of each volume of its latest delivery; its first loads are analogous.
    Externally loaded rows have no file modification time, so their deliveries are identified by ingestion time.
    """
    modified_at = MODIFIED_AT if MODIFIED_AT in loads_df.columns else "NULL"
    delivery_name = f"regexp_replace({SOURCE_FILE}, {_VOLUME_SUFFIX_PATTERN}, '$1')"
    with_delivery_df = project(
        loads_df,
        "*",
        delivery=f"IF({modified_at} IS NULL, string(unix_micros({INGESTED_AT})), {delivery_name})",
    )

    def is_boundary_load_expr(agg_func: str) -> str:
        boundary_delivery = f"({agg_func}(struct({INGESTED_AT}, delivery)) OVER (PARTITION BY {AS_OF_DATE})).delivery"
        boundary_ingested_at = f"{agg_func}({INGESTED_AT}) OVER (PARTITION BY {AS_OF_DATE}, delivery, {SOURCE_FILE})"
        return (
            f"delivery = {boundary_delivery} AND {INGESTED_AT} = {boundary_ingested_at}"
        )

    return project(
        with_delivery_df,
        *loads_df.columns,
        is_first=is_boundary_load_expr("min"),
        is_last=is_boundary_load_expr("max"),
    )


def get_load_columns(bronze_df: DataFrame) -> list[str]:
    """Return the bronze table columns that ``add_delivery_order_flags`` needs."""
    return [
        name
        for name in (AS_OF_DATE, *LOAD_KEY_COLUMNS, MODIFIED_AT)
        if name in bronze_df.columns
    ]


def replace_by_day(
    warehouse: Warehouse, table: str, batch_df: DataFrame
) -> list[Change]:
    """Overwrite each date partition with its latest delivery, which may be in the batch, stored, or split across both.

    Only changed partitions are written. Rows with a null date form their own partition.
    """
    rows_df = project(batch_df, "*", __is_new="TRUE")
    if table in warehouse.tables:
        batch_days = {
            day for (day,) in batch_df.select(AS_OF_DATE).distinct().collect()
        }
        rows_df = union_all(
            [rows_df, project(warehouse.read(table, batch_days), "*", __is_new="FALSE")]
        )
    latest_loads_df = add_delivery_order_flags(
        summarize(rows_df, get_load_columns(rows_df), __is_new="bool_or(__is_new)")
    ).filter("is_last")
    changed_loads_df = project(
        latest_loads_df,
        "*",
        changes=f"bool_or(__is_new) OVER (PARTITION BY {AS_OF_DATE})",
    ).filter("changes")
    load_keys_df = materialize(
        project(
            changed_loads_df,
            __winner=f"struct({AS_OF_DATE}, {', '.join(LOAD_KEY_COLUMNS)}, __is_new)",
        )
    )
    load_counts_by_day = dict(
        load_keys_df.groupBy(f"__winner.{AS_OF_DATE}").count().collect()
    )
    join_condition = expr(
        f"struct({AS_OF_DATE}, {', '.join(LOAD_KEY_COLUMNS)}, __is_new) = __winner"
    )
    latest_rows_df = rows_df.join(
        broadcast_if_small(load_keys_df, sum(load_counts_by_day.values())),
        join_condition,
        "left_semi",
    )
    return [
        warehouse.replace_days(
            table, latest_rows_df.drop("__is_new"), AS_OF_DATE, load_counts_by_day
        )
    ]
