"""Intermediate results, stored in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.session import is_local
from daybook.storage.files import FileSystem, allocate_folder

# Spark propagates local properties to a job's child threads, so they share its scratch scope.
_SCOPE_PROPERTY = "daybook.scratch.scope"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a unique folder path in the shared scratch space."""
    root = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_scratch_root(
        spark
    )
    return allocate_folder(root, f"daybook-{label}-")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage like a checkpoint. Storing the result as Parquet also enables column pruning
    in later steps and gives the optimizer accurate size statistics.
    """
    folder = allocate_scratch_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = allocate_scratch_folder(spark, "scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        FileSystem(spark, folder).remove_own(folder)
