"""Merge-on-read tables that append new record versions, keeping write amplification low for small batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.operators.frames import union_all
from daybook.storage.warehouse import Change, Days, Warehouse

# Appends that a date partition, or an unpartitioned table, accumulates before compaction drops superseded versions.
MAX_APPENDS = 16


@dataclass(frozen=True)
class VersionedTable:
    """A table of record versions. ``settle`` deduplicates any set of them to one row per record, with the same columns."""

    warehouse: Warehouse
    table: str
    settle: Callable[[DataFrame], DataFrame]
    day_column: str | None = None

    def read(self, days: Days | None = None) -> DataFrame:
        """Return the current version of each record."""
        return self.settle(self.warehouse.read(self.table, days))

    def add(self, versions_df: DataFrame) -> list[Change]:
        """Append a batch and compact only the partitions that have reached ``MAX_APPENDS``. The caller commits."""
        warehouse, table = self.warehouse, self.table
        append_change = warehouse.append(
            table, self.settle(versions_df), *filter(None, [self.day_column])
        )
        if table not in warehouse.tables:
            return [append_change]
        days_to_compact = {
            day
            for day, append_count in warehouse.appends(table).items()
            if append_count >= MAX_APPENDS
        }
        if not days_to_compact:
            return [append_change]
        compacted_df = self.settle(
            union_all(
                [
                    warehouse.read(table, days_to_compact),
                    warehouse.preview(append_change, days_to_compact),
                ]
            )
        )
        if self.day_column is None:
            return [warehouse.rebuild(table, compacted_df)]
        return [
            append_change,
            warehouse.replace_days(
                table, compacted_df, self.day_column, days_to_compact
            ),
        ]
