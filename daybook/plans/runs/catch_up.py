"""Incremental daily run: build and audit pending days, then refresh downstream tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.functions.sql import literal
from daybook.operators.frames import project, summarize, union_all
from daybook.parallel import parallel_map, run_in_parallel
from daybook.period import Period
from daybook.plans.audits.foreign_keys import (
    findings_table_name,
    write_foreign_key_audits,
)
from daybook.plans.audits.outcomes import AuditResult
from daybook.plans.reconciliation.publish import reconcile
from daybook.plans.runs.full_run import DERIVED_MODELS, describe_derived, parents_first
from daybook.plans.snapshots.build import Snapshot, validate_bronze_schema
from daybook.plans.snapshots.models import EXTRACT_MODELS, MODELS, SnapshotModel
from daybook.plans.snapshots.schedule import (
    FINISHED_DAYS_LOG,
    record_finished_days,
    get_pending_batches,
)
from daybook.plans.validation.jobs import store_violations
from daybook.storage.warehouse import Warehouse

# Returns a model's bronze table. It may skip loads that are not needed for the given days.
BronzeReader = Callable[[SnapshotModel, Sequence[date]], DataFrame]


class DailyRun(NamedTuple):
    run_id: str
    outcomes: list[AuditResult]


def catch_up(
    warehouse: Warehouse,
    read_bronze: BronzeReader,
    period: Period,
    models: Sequence[SnapshotModel] = EXTRACT_MODELS,
) -> DailyRun:
    """Build each model for the days in the period not yet marked as finished. Audit failures only warn.

    A batch's rows, side tables, audit findings and completion record are committed atomically, so a run is safe to
    interrupt at any point. Finished days are never reread from bronze or rewritten, even for late-arriving rows.
    """
    spark = warehouse.spark
    run_id = uuid.uuid4().hex
    audit_results = []
    pending_batches = get_pending_batches(warehouse, models, period, len(period.days))

    def build_model(model: SnapshotModel) -> None:
        for days in pending_batches[model.name]:
            validate_bronze_schema(
                model, bronze_df := read_bronze(model, days), period.today
            )
            snapshot_write, *side_writes = Snapshot(
                model, bronze_df, period.between(days[0], days[-1])
            ).write(warehouse)
            tables = {
                fk.parent: warehouse.read(MODELS[fk.parent].table, days)
                for fk in model.foreign_keys
            }
            tables[model.source] = warehouse.preview(snapshot_write)
            audit_writes, batch_results = write_foreign_key_audits(
                warehouse, model, tables, days
            )
            warehouse.commit(
                snapshot_write,
                *side_writes,
                *audit_writes,
                record_finished_days(warehouse, run_id, [model.name], days),
            )
            audit_results.extend(batch_results)

    for independent_models in parents_first(models):
        parallel_map(spark, build_model, independent_models)
    reconciliation_results, _ = run_in_parallel(
        spark,
        lambda: reconcile(warehouse, period.cutover, "record"),
        lambda: store_violations(warehouse, period.today),
    )
    warehouse.commit(record_finished_days(warehouse, run_id, DERIVED_MODELS, [None]))
    return DailyRun(run_id, sorted(audit_results) + reconciliation_results)


def describe_days(warehouse: Warehouse, last_run: DailyRun, today: date) -> DataFrame:
    """Return the latest ``run_id``, row count and audit failures per finished snapshot ``day`` and derived ``model``."""

    def build_metrics(model: SnapshotModel) -> list[DataFrame]:
        model_column = {"model": literal(model.name)}
        metrics = [
            project(
                warehouse.read(model.table),
                **model_column,
                day=model.day_column,
                row_count="1L",
            )
        ]
        if model.foreign_keys:
            findings = warehouse.read(findings_table_name(model))
            metrics.append(
                project(
                    findings,
                    **model_column,
                    day="audit_date",
                    audit_failures="orphan_rows",
                )
            )
        return metrics

    stored_models = [
        model for model in MODELS.values() if model.table in warehouse.tables
    ]
    snapshot_metrics = (
        df
        for dfs in parallel_map(warehouse.spark, build_metrics, stored_models)
        for df in dfs
    )
    return summarize(
        union_all(
            [
                FINISHED_DAYS_LOG.read(warehouse),
                describe_derived(warehouse, last_run.outcomes, today),
                *snapshot_metrics,
            ]
        ),
        ["model", "day"],
        run_id="max_by(run_id, finished_at)",
        row_count="coalesce(sum(row_count), 0)",
        audit_failures="coalesce(sum(audit_failures), 0)",
    )
