"""Compact the small files that daily loads leave in a table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from daybook.operators.frames import create_local_dataframe, summarize
from daybook.storage.files import escape_glob
from daybook.storage.warehouse import SchemaError, Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _get_partition_column(warehouse: Warehouse, table: str) -> str:
    partition_by = warehouse.tables[table].partition_by
    if len(partition_by) != 1:
        raise SchemaError(f"{table} is not partitioned by one day column")
    return partition_by[0]


def count_files_per_day(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the data file count and total bytes of each date partition, without opening any file."""
    partition_column = _get_partition_column(warehouse, table)
    folders = warehouse.tables[table].folders
    base_path = f"{warehouse.root}/{table.replace('.', '/')}"
    if not folders:
        return create_local_dataframe(
            warehouse.spark,
            [],
            f"{partition_column} date, file_count bigint, size_bytes bigint",
        )
    reader = warehouse.spark.read.format("binaryFile").option("basePath", base_path)
    files_df = reader.load([escape_glob(f"{base_path}/{folder}") for folder in folders])
    dated_files_df = files_df.withColumn(
        partition_column, col(partition_column).cast("date")
    )
    return summarize(
        dated_files_df,
        [partition_column],
        file_count="count(*)",
        size_bytes="sum(length)",
    )


def compact_partitions(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite each partition that has more files than its size requires; return file counts before and after.

    The new files replace the old ones in one atomic commit, so an interruption never loses or duplicates rows.
    """
    spark = warehouse.spark
    partition_column = _get_partition_column(warehouse, table)
    stats_before = count_files_per_day(warehouse, table).collect()
    plan, num_tasks = [], 0
    for day, file_count, size_bytes in stats_before:
        if file_count > (target_file_count := math.ceil(size_bytes / target_bytes)):
            plan.append((day, num_tasks, target_file_count))
            num_tasks += target_file_count
    if plan:
        days = {day for day, _, _ in plan}
        stored_df = warehouse.read(table, days, bookkeeping=True)
        # Hashing the file path and row index spreads even exact duplicates, and is deterministic on task retry.
        file_metadata = stored_df.metadataColumn("_metadata")
        hashed_df = stored_df.withColumn(
            "__place", F.hash(file_metadata["file_path"], file_metadata["row_index"])
        )
        plan_df = broadcast(
            create_local_dataframe(
                spark, plan, "__day date, __first_task int, __files int"
            )
        )
        partition_id = expr("__first_task + pmod(__place, __files)")
        repartitioned_df = hashed_df.join(
            plan_df, expr(f"{partition_column} <=> __day")
        ).repartitionById(num_tasks, partition_id)
        output_df = repartitioned_df.drop("__place", *plan_df.columns)
        warehouse.commit(
            warehouse.replace_days(
                table, output_df, partition_column, days, arranged=True
            )
        )
        warehouse.tidy(table)
    counts_before_df = create_local_dataframe(
        spark, [row[:2] for row in stats_before], "__day date, files_before bigint"
    )
    report_df = count_files_per_day(warehouse, table).join(
        broadcast(counts_before_df), expr(f"{partition_column} <=> __day")
    )
    return report_df.selectExpr(
        partition_column, "files_before", "file_count AS files_after"
    )


def compact_unpartitioned(warehouse: Warehouse, table: str) -> None:
    """Compact an unpartitioned table, such as the ledger, which gains a small file with every commit."""
    warehouse.store(table, warehouse.read(table).hint("rebalance"))
    warehouse.tidy(table)
