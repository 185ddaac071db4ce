"""Read tables from a data folder, where each table is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.parallel import parallel_map

# The extracts that have a bronze table in a data folder.
EXTRACT_SOURCES = (
    "clients",
    "accounts",
    "addresses",
    "associated_parties",
    "kyc_information",
    "restrictions",
    "securities",
    "positions",
    "trades",
    "transactions",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the bronze table of a source."""
    return read_table(spark, data_dir, f"bronze_{source}")


def read_extracts(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = EXTRACT_SOURCES
) -> dict[str, DataFrame]:
    """Read the bronze tables of several sources, keyed by source name."""
    return dict(
        zip(
            sources,
            parallel_map(
                spark, lambda source: read_extract(spark, data_dir, source), sources
            ),
        )
    )
