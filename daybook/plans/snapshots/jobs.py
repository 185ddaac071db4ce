"""One job per typed daily table.

Each job overwrites the period's partitions in the stored table, quarantines invalid rows with the failing
column and reason, runs a non-blocking foreign key audit, and returns the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.audits.foreign_keys import audit_foreign_keys
from daybook.plans.ingest.jobs import ingest_source
from daybook.plans.snapshots import models
from daybook.plans.snapshots.build import Snapshots, restate_snapshot
from daybook.plans.snapshots.models import MODELS, SnapshotModel
from daybook.sources.tables import read_extract
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Warehouse


def _build_snapshot(
    model: SnapshotModel,
    spark: SparkSession,
    data_dir: str,
    period: Period,
    warehouse: Warehouse | None,
    bronze: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    warehouse = warehouse or Warehouse.in_scratch(spark)
    bronze = bronze or partial(read_extract, spark, data_dir, model.source)
    parent_sources = list(dict.fromkeys(key.parent for key in model.foreign_keys))

    def load_parent_keys(source: str) -> DataFrame:
        return materialize(Snapshots(spark, data_dir, period).keys(MODELS[source]))

    _, *parent_keys = run_in_parallel(
        spark,
        lambda: restate_snapshot(warehouse, model, bronze(), period),
        *(partial(load_parent_keys, source) for source in parent_sources),
    )
    tables = {
        model.source: warehouse.read(model.table, period.days, bookkeeping=True),
        **dict(zip(parent_sources, parent_keys)),
    }
    audit_foreign_keys(warehouse, model, tables, period.days)
    return warehouse.read(model.table)


def clients_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per client and day, with codes decoded to labels."""
    return _build_snapshot(models.CLIENTS, spark, data_dir, period, warehouse)


def accounts_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per account and day, with decoded types and signed balances."""
    return _build_snapshot(models.ACCOUNTS, spark, data_dir, period, warehouse)


def addresses_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per client, account, address number and day."""
    return _build_snapshot(models.ADDRESSES, spark, data_dir, period, warehouse)


def associated_parties_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per client, associated party and day."""
    return _build_snapshot(models.PARTIES, spark, data_dir, period, warehouse)


def kyc_information_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per client and day, with the income and wealth on file."""
    return _build_snapshot(models.KYC, spark, data_dir, period, warehouse)


def restrictions_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per restriction and day, with the activities it warns about or blocks."""
    return _build_snapshot(models.RESTRICTIONS, spark, data_dir, period, warehouse)


def securities_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per security and day, with its prices."""
    return _build_snapshot(models.SECURITIES, spark, data_dir, period, warehouse)


def positions_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per account, security and day, with signed quantities and cost."""
    return _build_snapshot(models.POSITIONS, spark, data_dir, period, warehouse)


def trades_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per trade, partitioned by process date regardless of how late it arrived."""
    return _build_snapshot(models.TRADES, spark, data_dir, period, warehouse)


def transactions_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build one row per journal entry, deduplicating overlapping, late-arriving and redelivered files."""
    return _build_snapshot(models.TRANSACTIONS, spark, data_dir, period, warehouse)


def crs_records_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest pending files into the bronze table, then build one row per tax residence and day."""
    model = models.TAX_RESIDENCES
    warehouse = warehouse or Warehouse.in_scratch(spark)
    load_bronze = partial(ingest_source, spark, data_dir, model.source, warehouse)
    return _build_snapshot(
        model, spark, data_dir, period, warehouse, bronze=load_bronze
    )
