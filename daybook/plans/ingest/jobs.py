"""Jobs that process the deliveries in a data directory's ``landing_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import (
    AS_OF_DATE,
    INGESTED_AT,
    LINE_NUMBER,
    MODIFIED_AT,
    SOURCE_FILE,
)
from daybook.operators.frames import project
from daybook.parallel import run_in_parallel
from daybook.plans.ingest.ledger import IngestRun, ledger_with_lineage
from daybook.plans.ingest.loader import BATCH_FILES, Loader, bronze_table
from daybook.plans.ingest.status import compute_delivery_status, count_file_outcomes
from daybook.sources.deliveries import Deliveries
from daybook.sources.discovery import DELIVERY_KEY, discover_deliveries, file_date
from daybook.sources.holidays import read_calendar
from daybook.sources.landing import LandingTable
from daybook.sources.specs import SourceSpec, get_vendor_spec
from daybook.storage.warehouse import Warehouse

# Sources delivered through the landing table.
LANDING_SOURCES = (
    "transactions",
    "documents",
    "crs_records",
    "insider_records",
    "fee_groups",
    "accounts_fee_data",
    "exchange_rates",
)


def get_landing_specs() -> list[SourceSpec]:
    return [get_vendor_spec(source) for source in LANDING_SOURCES]


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(
        LandingTable.in_folder(spark, data_dir).lines(), get_landing_specs()
    )


def ingest_landing_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Load every new delivery into its bronze table, and return the ledger with its lineage."""
    warehouse = warehouse or Warehouse.in_scratch(spark)
    loader = Loader(
        warehouse, get_landing_specs(), read_calendar(spark, data_dir), batch_files
    )
    loader.run(LandingTable.in_folder(spark, data_dir))
    return ledger_with_lineage(warehouse)


def ingest_source(
    spark: SparkSession, data_dir: str, source: str, warehouse: Warehouse
) -> DataFrame:
    """Load the new deliveries of one source, and return its bronze table."""
    spec = get_vendor_spec(source)
    Loader(warehouse, [spec], read_calendar(spark, data_dir)).run(
        LandingTable.in_folder(spark, data_dir)
    )
    return bronze_table(warehouse, spec)


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the journal files, and return the bronze table's declared columns as raw strings."""
    bronze_df = ingest_source(
        spark, data_dir, "transactions", warehouse or Warehouse.in_scratch(spark)
    )
    declared_columns = get_vendor_spec("transactions").column_names
    return bronze_df.selectExpr(
        SOURCE_FILE,
        f"{MODIFIED_AT} AS modified_at",
        LINE_NUMBER,
        *declared_columns,
        INGESTED_AT,
        AS_OF_DATE,
    )


def discover_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match landing files to sources by file name, and derive each file's signature and as-of date."""
    files_df = LandingTable.in_folder(spark, data_dir).files()
    return discover_deliveries(
        files_df, get_landing_specs(), read_calendar(spark, data_dir)
    ).drop("spec_hash")


def header_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header of each delivery to its target table column."""
    headers_df = _read_deliveries(spark, data_dir).headers
    zipped_headers_expr = (
        "arrays_zip(raw_headers, unique_headers, column_names, declared_names)"
    )
    return project(
        headers_df.selectExpr(
            *DELIVERY_KEY, f"posexplode({zipped_headers_expr}) AS (at, header)"
        ),
        *DELIVERY_KEY,
        header_position="at + 1",
        raw_header="header.raw_headers",
        unique_header="header.unique_headers",
        column_name="header.column_names",
        is_declared="header.declared_names IS NOT NULL",
    )


def stitch_logical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the logical records of all loadable deliveries from their physical lines."""
    return _read_deliveries(spark, data_dir).records()


def ingest_file_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate every delivery without loading it, and store a list of those that would be rejected."""
    warehouse = warehouse or Warehouse.in_scratch(spark)
    return warehouse.store(
        "ops.unloadable_files", _read_deliveries(spark, data_dir).rejects()
    )


def ingest_run_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all deliveries, record the check as a run, and return the delivery status per source and day."""
    run = IngestRun(expected_sources=LANDING_SOURCES)
    files_df, calendar = run_in_parallel(
        spark,
        lambda: _read_deliveries(spark, data_dir).files,
        lambda: read_calendar(spark, data_dir),
    )
    outcomes_df = project(
        files_df,
        "source_name",
        file_date=file_date("file_name"),
        rows_loaded="IF(reason IS NULL, record_count, NULL)",
    )
    source_counts = count_file_outcomes(outcomes_df, ["source_name"]).collect()
    run.found_sources = {row.source_name for row in source_counts}
    run.files_loaded = sum(row.files_loaded for row in source_counts)
    run.files_rejected = sum(row.files_rejected for row in source_counts)
    run.rows_loaded = sum(row.rows_loaded for row in source_counts)
    run.record(warehouse or Warehouse.in_scratch(spark), "CHECKED")
    return compute_delivery_status(outcomes_df, LANDING_SOURCES, calendar)
