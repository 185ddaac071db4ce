"""Upsert a stream of bronze rows into a typed daily table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.columns import LINE_NUMBER, SOURCE_FILE
from daybook.operators.dedup import newest
from daybook.period import Period
from daybook.plans.snapshots.models import SnapshotModel
from daybook.storage.versions import VersionedTable
from daybook.storage.warehouse import Change, Warehouse
from daybook.streaming.batches import cast_batch
from daybook.streaming.runner import start_stream


@dataclass(frozen=True)
class LiveTable:
    """A snapshot table that accepts out-of-order bronze rows.

    It stores each row's source file and line number, so a stored version can be compared with one that arrives later.
    """

    warehouse: Warehouse
    model: SnapshotModel
    period: Period

    @property
    def table(self) -> str:
        return f"live.{self.model.source}"

    def upsert(self, batch_df: DataFrame) -> list[Change]:
        """Add a batch's valid rows to their day partitions. Reads return the latest version of each record."""
        typed_batch = cast_batch(
            self.warehouse, self.model.source, self.model, batch_df, self.period
        )
        return [
            *typed_batch.changes,
            *_get_versioned_table(self.warehouse, self.model).add(typed_batch.rows),
        ]

    def follow(
        self, stream_df: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start or resume upserting a stream of bronze rows."""
        return start_stream(
            self.warehouse, self.table, stream_df, self.upsert, trigger_seconds
        )

    def read(self) -> DataFrame:
        """Return the committed table in the model's snapshot schema."""
        return live_rows(self.warehouse, self.model)


def live_rows(warehouse: Warehouse, model: SnapshotModel) -> DataFrame:
    """Return the latest version of each record in a model's live table."""
    return _get_versioned_table(warehouse, model).read().drop(SOURCE_FILE, LINE_NUMBER)


def _get_versioned_table(warehouse: Warehouse, model: SnapshotModel) -> VersionedTable:
    deduplicate = partial(newest, keys=model.grain, order=model.order)
    return VersionedTable(
        warehouse, f"live.{model.source}", deduplicate, model.day_column
    )
