"""Storage for SCD Type 2 history tables.

History tables are partitioned by ``valid_to``, so all open versions share one partition. A daily merge
rewrites only that partition and adds one for the versions it closes; it never reads older partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.columns import AS_OF_DATE
from daybook.functions.sql import first_matching_name, is_in, literal
from daybook.operators.frames import project
from daybook.operators.history import versions
from daybook.period import Period
from daybook.plans.snapshots.build import restate_snapshot
from daybook.plans.snapshots.models import SnapshotModel
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Warehouse


def history_table_name(model: SnapshotModel) -> str:
    return f"gold.{model.source}_history"


def get_last_merged_day(warehouse: Warehouse, model: SnapshotModel) -> date | None:
    watermark = warehouse.marks.get(history_table_name(model))
    return date.fromisoformat(watermark) if watermark else None


def rebuild_history(
    warehouse: Warehouse,
    model: SnapshotModel,
    snapshot_df: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Rebuild the history table from the given snapshot ``days``, which must be sorted."""
    table, (key,) = history_table_name(model), model.key
    change = warehouse.rebuild(table, versions(snapshot_df, key, days), "valid_to")
    warehouse.commit(change, marks={table: days[-1].isoformat() if days else None})
    return warehouse.read(table)


def merge_history(
    warehouse: Warehouse,
    model: SnapshotModel,
    snapshot_df: DataFrame,
    days: Sequence[date],
    since: date | None = None,
) -> DataFrame:
    """Merge the snapshot ``days`` after the watermark and return the history. ``days`` must be sorted.

    After a restatement, pass the first restated day as ``since``. The history is then rolled back to its
    state on the preceding snapshot day, and only the versions still open on that day or added later are rewritten.
    """
    table, (key,), watermark = (
        history_table_name(model),
        model.key,
        get_last_merged_day(warehouse, model),
    )
    is_restatement = bool(watermark and since and since <= watermark)
    if is_restatement:
        watermark = max((day for day in days if day < since), default=None)
    new_days = [day for day in days if watermark is None or day > watermark]
    new_rows_df = snapshot_df.filter(is_in(AS_OF_DATE, new_days))
    if watermark is None:
        return rebuild_history(warehouse, model, new_rows_df, new_days)
    if new_days or is_restatement:
        affected_partitions = {
            None,
            *new_days,
            *(day for day in warehouse.days(table) if day > watermark),
        }
        open_versions_df = warehouse.read(table, affected_partitions).filter(
            f"valid_from <= {literal(watermark)}"
        )
        updated_versions_df = versions(
            new_rows_df, key, [watermark, *new_days], open_versions_df
        )
        change = warehouse.replace_days(
            table, updated_versions_df, "valid_to", affected_partitions
        )
        warehouse.commit(
            change, marks={table: max(new_days, default=watermark).isoformat()}
        )
        warehouse.tidy(table)
    return warehouse.read(table)


def restate_history(
    warehouse: Warehouse, model: SnapshotModel, bronze_df: DataFrame, period: Period
) -> DataFrame:
    """Restate a period of the stored snapshot and repair its history, without reading earlier snapshot days.

    Returns the history with a ``repair_action`` for each version: NEW, KEPT or CHANGED.
    """
    version_key = [*model.key, "valid_from"]
    state_expr = "struct(scd_hash, valid_to)"
    before_df = materialize(
        project(
            warehouse.read(history_table_name(model)), *version_key, before=state_expr
        )
    )
    restate_snapshot(warehouse, model, bronze_df, period)
    days = warehouse.days(model.table)
    snapshot_df = warehouse.read(
        model.table, [day for day in days if day >= period.start]
    )
    repaired_df = merge_history(warehouse, model, snapshot_df, days, since=period.start)
    action_expr = first_matching_name(
        {"NEW": "before IS NULL", "KEPT": f"before <=> {state_expr}"},
        otherwise="CHANGED",
    )
    return project(
        repaired_df.join(before_df, version_key, "left"),
        *repaired_df.columns,
        repair_action=action_expr,
    )
