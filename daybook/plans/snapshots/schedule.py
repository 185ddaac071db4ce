"""Build snapshots incrementally: resumable batched backfills and the daily transaction load."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE
from daybook.operators.casting import ERRORS_COLUMN, FAILED_COLUMN, RAW_COLUMN
from daybook.operators.frames import (
    create_local_dataframe,
    project,
    summarize,
    union_all,
)
from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshot, Snapshots
from daybook.plans.snapshots.models import TRANSACTIONS, SnapshotModel
from daybook.storage.logs import Log
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Change, Warehouse

BATCH_DAYS = 7
FINISHED_DAYS_LOG = Log(
    "ops.finished_days", "model string, day date, run_id string, finished_at timestamp"
)


def _batch_consecutive_days(
    days: Sequence[date], batch_days: int
) -> Iterator[tuple[date, ...]]:
    """Split sorted days into batches of at most ``batch_days`` consecutive days."""
    for _, consecutive_days in groupby(
        enumerate(days), lambda item: item[1].toordinal() - item[0]
    ):
        yield from batched((day for _, day in consecutive_days), batch_days)


def get_pending_batches(
    warehouse: Warehouse,
    models: Sequence[SnapshotModel],
    period: Period,
    batch_days: int,
) -> dict[str, list[tuple[date, ...]]]:
    """Map each model name to the period's unfinished days, in batches of at most ``batch_days`` consecutive days."""
    finished = set(
        FINISHED_DAYS_LOG.read(warehouse)
        .filter(period.covers("day"))
        .select("model", "day")
        .collect()
    )
    return {
        model.name: list(
            _batch_consecutive_days(
                [day for day in period.days if (model.name, day) not in finished],
                batch_days,
            )
        )
        for model in models
    }


def record_finished_days(
    warehouse: Warehouse,
    run_id: str,
    model_names: Iterable[str],
    days: Sequence[date | None],
) -> Change:
    """Stage log entries marking ``days`` as finished for each model. The caller commits them with the data."""
    run_metadata = {"run_id": run_id, "finished_at": datetime.now(UTC)}
    return FINISHED_DAYS_LOG.append(
        warehouse,
        [
            run_metadata | {"model": model, "day": day}
            for model in model_names
            for day in days
        ],
    )


def backfill(
    warehouse: Warehouse,
    model: SnapshotModel,
    bronze_df: DataFrame,
    period: Period,
    batch_days: int = BATCH_DAYS,
) -> str:
    """Build the days in the period that are not yet marked as finished, and return the run ID.

    Each batch is committed together with its progress log entries, so a backfill can be interrupted at
    any point and resumed.
    """
    run_id = uuid.uuid4().hex
    warehouse.tidy(model.table, model.quarantine, FINISHED_DAYS_LOG.table)
    for days in get_pending_batches(warehouse, [model], period, batch_days)[model.name]:
        changes = Snapshot(model, bronze_df, period.between(days[0], days[-1])).write(
            warehouse
        )
        warehouse.commit(
            *changes, record_finished_days(warehouse, run_id, [model.name], days)
        )
    return run_id


def load_day_by_day(warehouse: Warehouse, snapshot: Snapshot) -> DataFrame:
    """Load records as daily incremental runs would, and return row counts per run date.

    A daily run reads one day's loads and stores only the records dated that same day; the rest go to
    a separate quarantine table. Days are independent, so a single pass handles any number of them.
    ``rows_missed`` counts the records that only a run over the whole period would have loaded.
    """
    model = snapshot.model
    period = snapshot.period
    day_column = snapshot.model.day_column
    table = f"silver.{model.source}_daily"
    quarantine = f"quarantine.{model.source}_daily"
    typed_df = materialize(snapshot.cast.explained())
    valid_df = typed_df.filter(f"NOT {FAILED_COLUMN}").drop(
        FAILED_COLUMN, ERRORS_COLUMN, RAW_COLUMN
    )
    is_same_day = f"({day_column} <=> {AS_OF_DATE})"
    changes = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace_days(
            table,
            snapshot.latest(valid_df.filter(is_same_day)),
            day_column,
            period.days,
        ),
        lambda: warehouse.replace_days(
            f"{quarantine}_off_day",
            valid_df.filter(f"NOT {is_same_day}"),
            AS_OF_DATE,
            period.days,
        ),
        lambda: warehouse.replace_days(
            quarantine, snapshot.sort_out(typed_df).rejected, AS_OF_DATE, period.days
        ),
    )
    warehouse.commit(*changes)

    missed_df = summarize(
        valid_df.filter(period.covers(day_column)),
        model.grain,
        caught=f"bool_or({is_same_day})",
    ).filter("NOT caught")
    event_dfs = [
        project(
            typed_df,
            run_date=AS_OF_DATE,
            event=f"IF({FAILED_COLUMN}, 'quarantined', IF({is_same_day}, 'on_day', 'off_day'))",
        ),
        project(
            warehouse.read(table, period.days), run_date=day_column, event="'stored'"
        ),
        project(missed_df, run_date=day_column, event="'missed'"),
        create_local_dataframe(
            warehouse.spark, [(run_date,) for run_date in period.days], "run_date date"
        ),
    ]
    return summarize(
        union_all(event_dfs),
        ["run_date"],
        rows_read="count_if(event IN ('quarantined', 'on_day', 'off_day'))",
        **{
            f"rows_{event}": f"count_if(event = '{event}')"
            for event in ("quarantined", "off_day", "stored", "missed")
        },
    )


def transactions_daily_increments(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load transactions in daily increments and report row counts, including missed late-arriving records."""
    snapshot = Snapshots(spark, data_dir, period).of(TRANSACTIONS)
    return load_day_by_day(warehouse or Warehouse.in_scratch(spark), snapshot)
