"""Daily close: ingest pending journal files, then rebuild the effective transactions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, MODIFIED_AT
from daybook.functions.business_days import BusinessCalendar
from daybook.functions.sql import total
from daybook.operators.frames import project, summarize
from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.ingest.loader import Loader, bronze_table
from daybook.plans.reconciliation.publish import effective_view, reconcile
from daybook.plans.snapshots.build import restate_snapshot
from daybook.plans.snapshots.models import TRANSACTIONS
from daybook.session import MAX_OPEN_FILES, apply_bulk_settings
from daybook.sources.holidays import read_calendar
from daybook.sources.landing import Landing, LandingTable
from daybook.sources.specs import SourceSpec, get_vendor_spec
from daybook.sources.tables import read_table
from daybook.storage.warehouse import Warehouse

# Only rows ingested from files have a modification time. It distinguishes them from bootstrapped rows
# and breaks deduplication ties in their favour.
_JOURNAL = replace(
    TRANSACTIONS,
    order=(*TRANSACTIONS.order, MODIFIED_AT),
    stamps=(*TRANSACTIONS.stamps, MODIFIED_AT),
)


def bootstrap_bronze(warehouse: Warehouse, spec: SourceSpec, df: DataFrame) -> None:
    """Initialize a source's bronze table from externally loaded rows, unless the table already exists.

    Each task writes the rows it reads. Rows are shuffled only if a task would write to too many date partitions.
    """
    if spec.table in warehouse.tables:
        return
    apply_bulk_settings(warehouse.spark)
    task_dates = project(df, AS_OF_DATE, task="spark_partition_id()").distinct()
    skip_shuffle = (
        summarize(task_dates, ["task"], days="count(*)")
        .filter(f"days >= {MAX_OPEN_FILES}")
        .isEmpty()
    )
    bronze_df = project(df, "*", **{MODIFIED_AT: "timestamp(NULL)"})
    warehouse.commit(
        warehouse.append(spec.table, bronze_df, AS_OF_DATE, arranged=skip_shuffle)
    )


def close_day(
    warehouse: Warehouse, landing: Landing, calendar: BusinessCalendar, period: Period
) -> DataFrame:
    """Run the daily close and aggregate the journal by date, currency and reconciliation status."""
    spec = get_vendor_spec(_JOURNAL.source)
    Loader(warehouse, [spec], calendar, backdate=True).run(landing)
    restate_snapshot(warehouse, _JOURNAL, bronze_table(warehouse, spec), period)
    reconcile(warehouse, period.cutover, audits="skip")
    return summarize(
        effective_view(warehouse),
        ["process_date", "currency", "cancellation_recon_status"],
        entries="count(*)",
        appended_entries=f"count({MODIFIED_AT})",
        cancelled_entries="count_if(is_cancelled_effective)",
        net_cash=total("IF(is_cancelled_effective, NULL, cash_amount)"),
    )


def daily_close_from_files(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Bootstrap bronze from the existing journal rows in ``data_dir``, then run the daily close."""
    warehouse, spec = warehouse or Warehouse.in_scratch(spark), get_vendor_spec(
        _JOURNAL.source
    )
    _, landing, calendar = run_in_parallel(
        spark,
        lambda: bootstrap_bronze(
            warehouse, spec, read_table(spark, data_dir, f"bronze_{spec.name}")
        ),
        lambda: LandingTable.in_folder(spark, data_dir),
        lambda: read_calendar(spark, data_dir),
    )
    return close_day(warehouse, landing, calendar, period)
