"""Ingest vendor files continuously as they arrive.

The stream has one event per new file. Each micro-batch passes its files to the loader, which
reads them in parallel and commits rows, ledger and lineage atomically. The ledger makes loading
idempotent, so duplicate events are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.frames import project
from daybook.plans.ingest.loader import BATCH_FILES, Loader
from daybook.sources.landing import Landing, LandingFolder, file_name_expr
from daybook.storage.warehouse import Change
from daybook.streaming.runner import start_stream

TRIGGER_INTERVAL_SECONDS = 30
RESCAN_INTERVAL_SECONDS = 600


def read_file_arrival_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int = BATCH_FILES
) -> DataFrame:
    """Stream the metadata of new files in a directory, at most ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(landing_dir)
    return project(
        files_df,
        file_name=file_name_expr("_metadata.file_path"),
        modified_at="modificationTime",
        size_bytes="length",
    )


def stream_files(
    loader: Loader,
    landing: Landing,
    arrivals_df: DataFrame,
    trigger_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Load each landing file when its name, modification time and size appear in ``arrivals_df``."""

    def load_batch(batch_df: DataFrame) -> list[Change]:
        loader.run(landing, batch_df.distinct())
        return []

    return start_stream(
        loader.warehouse, "files", arrivals_df, load_batch, trigger_seconds
    )


def watch_folder(
    loader: Loader,
    landing_dir: str,
    trigger_seconds: int = TRIGGER_INTERVAL_SECONDS,
    rescan_seconds: int = RESCAN_INTERVAL_SECONDS,
) -> None:
    """Load files from a directory as they arrive, until the stream is stopped.

    Spark's file source reports each path only once. To detect a file that is redelivered under the same name,
    the whole directory is also compared with the ledger every ``rescan_seconds``.
    """
    spark = loader.warehouse.spark
    landing = LandingFolder(spark, landing_dir)
    query = stream_files(
        loader,
        landing,
        read_file_arrival_stream(spark, landing_dir, loader.batch_files),
        trigger_seconds,
    )
    try:
        while not query.awaitTermination(rescan_seconds):
            loader.run(landing)
    finally:
        query.stop()
