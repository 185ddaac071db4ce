"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Number of date partitions a task writes concurrently before falling back to a sort-based write.
MAX_OPEN_FILES = 32

# Settings that jobs over large tables rely on, even in an externally created session.
BULK_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    # The JVM does not JIT-compile methods above this size, and casting a wide table generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SETTINGS = {
    **BULK_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # JVM upper-casing gives the same results without ICU's startup cost on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A full run compiles more stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value from ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("daybook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_bulk_settings(spark: SparkSession) -> None:
    """Apply any ``BULK_SETTINGS`` that are not already set on the session.

    They are never reverted, because that would fail any write that another thread has planned without a sort.
    """
    for name, value in BULK_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
