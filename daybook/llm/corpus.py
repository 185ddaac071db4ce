"""Helpers for document tables, which have ``doc_id`` and ``text`` columns and may have others."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.operators.frames import project
from daybook.operators.joins import broadcast_if_small
from daybook.session import configured
from daybook.storage.files import FileSystem
from daybook.storage.scratch import allocate_scratch_folder

# 128-bit digest of the text, used as a join key. Null and empty texts have the same digest.
TEXT_DIGEST_SQL = "unhex(md5(coalesce(text, '')))"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid collisions with an operator's columns. Null text becomes empty."""
    return project(docs, doc_id="bigint(doc_id)", text="coalesce(text, '')")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_keys(docs: DataFrame, key_expr: str, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on the SQL expression ``key_expr``.

    ``excluded_keys`` must have a single fixed-width column and be cheap to compute.
    """
    key_column = unique_column_name(docs, "unwanted")
    keys_df = broadcast_if_small(excluded_keys.toDF(key_column), excluded_keys.count())
    return docs.join(keys_df, expr(f"{key_expr} = {key_column}"), "left_anti")


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in shared scratch space and clean up its shuffle files.

    Losing an executor then only affects the current step, and a multi-step job needs local disk for only one step.
    """
    spark = df.sparkSession
    path = allocate_scratch_folder(spark, "corpus")
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    table = spark.read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    return table


def drop_stored_tables(*tables: DataFrame) -> None:
    """Delete tables created by ``store``. They must not be read by any later step."""
    for table in tables:
        path = _table_paths.pop(table)
        FileSystem(table.sparkSession, path).remove_own(path)
