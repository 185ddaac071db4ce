"""Sync SCD Type 2 history tables to a relational database over JDBC.

Spark diffs a history against the database table and writes only the changed rows, in parallel, to a
staging table. A single transaction then applies them, so readers never see a partial update.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.hashing import concat_md5
from daybook.operators.frames import project
from daybook.session import is_local
from daybook.storage.files import FileSystem
from daybook.storage.scratch import materialize, allocate_scratch_folder

JDBC_CONFIG_PREFIX = "spark.daybook.jdbc"
SYNC_REPORT_SCHEMA = "table_name string, inserted long, updated long, deleted long, unchanged long, published_rows long"

# Each row has a fixed-length version id, which any database can index regardless of the key's type,
# and a bucket that Spark uses as the partition column for parallel JDBC reads.
_SYNC_COLUMNS = ("version_id", "sync_bucket")
_NUM_BUCKETS = 1024

_INSERT, _UPDATE, _DELETE = range(3)
_MAX_STAGING_ATTEMPTS = 3


class SyncResult(NamedTuple):
    table_name: str
    inserted: int
    updated: int
    deleted: int
    unchanged: int
    published_rows: int


class Database:
    """A JDBC database client that uses at most ``max_connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = max_connections

    @classmethod
    def named(cls, spark: SparkSession) -> Database:
        """Return the database set in the session config. Credentials also come from the config, not the URL."""
        url, *credentials = (
            spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        )
        if not url:
            raise RuntimeError(
                f"set {JDBC_CONFIG_PREFIX}.url to a database that all executors can reach"
            )
        return cls(
            spark,
            url,
            {
                name: value
                for name, value in zip(("user", "password"), credentials)
                if value
            },
        )

    @classmethod
    def named_or_embedded(cls, spark: SparkSession) -> Database:
        """Like ``named``, but a local session without a JDBC URL falls back to embedded Derby in scratch space."""
        if spark.conf.get(f"{JDBC_CONFIG_PREFIX}.url", None) or not is_local(spark):
            return cls.named(spark)
        scratch_uri = urlsplit(
            FileSystem(spark, allocate_scratch_folder(spark, "database")).root
        )
        on_disk = scratch_uri.scheme == "file"
        log_file = f"{scratch_uri.path}.log" if on_disk else os.devnull
        spark.sparkContext._jvm.System.setProperty("derby.stream.error.file", log_file)
        embedded_db = cls(
            spark,
            f"jdbc:derby:{'' if on_disk else 'memory:'}{scratch_uri.path};create=true",
        )
        with embedded_db._transaction():
            return embedded_db

    def read(self, table: str) -> DataFrame:
        """Read a published history table without the internal sync columns."""
        return self._read(table).drop(*_SYNC_COLUMNS)

    def sync_history(self, table: str, history_df: DataFrame, key: str) -> SyncResult:
        """Sync ``table`` to contain exactly the versions in ``history_df``, creating it if needed."""
        version_id = concat_md5(key, "valid_from")
        bucket = f"pmod(hash({key}), {_NUM_BUCKETS})"
        source_df = project(history_df, "*", version_id=version_id, sync_bucket=bucket)
        if not self._exists(table):
            self._write(source_df.limit(0), table)
            self._execute(
                f'CREATE UNIQUE INDEX {table}_version ON {table} ("version_id")'
            )

        target_df = project(
            self._read(table), "version_id", published="struct(valid_to, scd_hash)"
        )
        change_type_expr = f"""CASE WHEN published IS NULL THEN {_INSERT} WHEN scd_hash IS NULL THEN {_DELETE}
                          WHEN NOT (published <=> struct(valid_to, scd_hash)) THEN {_UPDATE} END"""
        compared_df = project(
            source_df.join(target_df, "version_id", "full"),
            *source_df.columns,
            row_change=change_type_expr,
        )
        changes_df = materialize(compared_df.filter("row_change IS NOT NULL"))
        change_counts = dict(changes_df.groupBy("row_change").count().collect())
        if change_counts:
            self._apply(table, changes_df, sum(change_counts.values()))
        inserted, updated, deleted = (
            change_counts.get(change_type, 0)
            for change_type in (_INSERT, _UPDATE, _DELETE)
        )
        total = self._count(table)
        return SyncResult(
            table, inserted, updated, deleted, total - inserted - updated, total
        )

    def _apply(self, table: str, changes_df: DataFrame, expected_count: int) -> None:
        """Stage and apply the changes. The count check detects duplicates from tasks retried after committing."""
        columns = ", ".join(
            f'"{name}"' for name in changes_df.columns if name != "row_change"
        )
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            stale_ids_query = f'SELECT "version_id" FROM {staging_table} WHERE "row_change" <> {_INSERT}'
            upsert_rows_query = (
                f'SELECT {columns} FROM {staging_table} WHERE "row_change" <> {_DELETE}'
            )
            try:
                self._write(
                    changes_df.repartition(self._connections, "version_id"),
                    staging_table,
                )
                if self._count(staging_table) == expected_count:
                    return self._execute(
                        f'DELETE FROM {table} WHERE "version_id" IN ({stale_ids_query})',
                        f"INSERT INTO {table} ({columns}) {upsert_rows_query}",
                    )
            finally:
                if self._exists(staging_table):
                    self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage the {expected_count} changes to {table} exactly once"
        )

    def _read(self, table: str) -> DataFrame:
        partition_options = {
            "column": "sync_bucket",
            "lowerBound": 0,
            "upperBound": _NUM_BUCKETS,
            "numPartitions": self._connections,
        }
        return self._spark.read.jdbc(
            self._url,
            table,
            properties={"fetchsize": "10000", **self._properties},
            **partition_options,
        )

    def _write(self, df: DataFrame, table: str) -> None:
        options = {
            "batchsize": "10000",
            "createTableColumnTypes": "version_id VARCHAR(32)",
            **self._properties,
        }
        df.write.jdbc(self._url, table, properties=options)

    def _exists(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            return any(
                metadata.getTables(None, schema, name, None).next()
                for name in (table, table.upper())
            )

    def _count(self, table: str) -> int:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self._spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
