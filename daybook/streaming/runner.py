"""Write a stream to a warehouse with exactly-once semantics for each micro-batch.

Corrections can arrive arbitrarily late, so there is no watermark and a state store could never evict
anything. State is kept in warehouse tables instead, where readers can query it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.storage.scratch import scratch_scope
from daybook.storage.warehouse import Change, Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], Sequence[Change]],
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``. Without ``trigger_seconds``, it processes all available data and stops.

    A batch's changes are committed atomically with its batch ID. If the stream stops after that commit but
    before Spark writes its checkpoint, Spark replays the batch, and it is skipped.
    """
    spark = warehouse.spark
    progress_key = f"stream.{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_marker = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if warehouse.marks.get(progress_key) == batch_marker:
            return
        with scratch_scope(spark):
            changes = write_batch(batch_df)
        warehouse.commit(*changes, marks={progress_key: batch_marker})
        warehouse.tidy(*(change.written.name for change in changes))

    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
