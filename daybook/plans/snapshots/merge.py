"""Upsert late-arriving entries and rows released from quarantine into a stored snapshot."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, FIRST_RUN_DATE, ORIGIN, ROW_LINEAGE_COLUMNS
from daybook.functions import notations, vendor
from daybook.functions.sql import first_matching_name, is_in, literal
from daybook.operators.casting import ERRORS_COLUMN, FAILED_COLUMN, RAW_COLUMN, Field
from daybook.operators.days import collect_distinct_days
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import split_by_bloom_filter
from daybook.parallel import run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshot, Snapshots
from daybook.plans.snapshots.models import TRANSACTIONS, SnapshotModel
from daybook.sources.tables import read_extract
from daybook.storage.scratch import materialize, scratch_scope
from daybook.storage.versions import MAX_APPENDS
from daybook.storage.warehouse import Change, Warehouse

# Tokens that violate the vendor's file spec but sometimes appear in its files.
NUMERIC_NULL_TOKENS = ("", "NULL", "N/A", "NA")
EXTRA_TRUE_TOKENS = ("1",)


def _find_days_to_rewrite(
    warehouse: Warehouse, model: SnapshotModel, late_df: DataFrame, days: list[date]
) -> set[date]:
    """Return the stored ``days`` that contain a key from ``late_df`` or have reached ``MAX_APPENDS``.

    A hash collision is harmless: it only rewrites a partition that could have been appended to.
    """
    if not days:
        return set()
    key_hash = f"xxhash64({', '.join(model.grain)})"
    stored_hashes = project(
        warehouse.read(model.table, days), model.day_column, key_hash=key_hash
    )
    late_hashes = project(late_df, key_hash=key_hash)
    append_counts = warehouse.appends(model.table)
    matched_df = split_by_bloom_filter(
        stored_hashes, late_hashes, ["key_hash"]
    ).candidates.join(late_hashes.distinct(), "key_hash", "left_semi")
    return {
        *collect_distinct_days(matched_df, model.day_column),
        *(day for day in days if append_counts[day] >= MAX_APPENDS),
    }


def merge_versions(
    warehouse: Warehouse, model: SnapshotModel, versions: DataFrame, run_date: date
) -> Change:
    """Upsert ``versions`` into the affected partitions, keeping each record's latest version, stored or incoming.

    Records are never deleted, and new ones get ``run_date`` as their first run date. Insert-only partitions are
    appended to. In rewritten partitions, stored rows with no incoming match are copied without a shuffle.
    """
    days = collect_distinct_days(versions, model.day_column)
    candidates = project(
        model.with_origin(versions),
        "*",
        **{FIRST_RUN_DATE: literal(run_date)},
        is_new="TRUE",
    )
    columns = candidates.columns[:-1]
    unchanged_dfs = []
    stored_days = (
        sorted({*days} & {*warehouse.days(model.table)})
        if model.table in warehouse.tables
        else []
    )
    late_df = versions.filter(is_in(model.day_column, stored_days))
    if days_to_rewrite := _find_days_to_rewrite(warehouse, model, late_df, stored_days):
        stored_candidates, *unchanged_dfs = split_by_bloom_filter(
            warehouse.read(model.table, days_to_rewrite, bookkeeping=True),
            late_df,
            model.grain,
        )
        candidates = union_all(
            [candidates, project(stored_candidates, "*", is_new="FALSE")]
        )
    order_by = ", ".join(
        name if name in model.stamps else f"{ORIGIN}.{name}" for name in model.order
    )
    # Grouping by the hash first lets the aggregation's sorts resolve most comparisons on a single integer.
    merged_df = summarize(
        project(candidates, "*", key_hash=f"xxhash64({', '.join(model.grain)})"),
        ["key_hash", *model.grain],
        latest=f"max_by(struct({', '.join(columns[:-1])}), struct({order_by}))",
        **{FIRST_RUN_DATE: f"min_by({FIRST_RUN_DATE}, is_new)"},
    )
    output_df = union_all(
        [merged_df.select("latest.*", FIRST_RUN_DATE), *unchanged_dfs]
    )
    change = warehouse.append(model.table, output_df, model.day_column, arranged=True)
    return replace(change, replaces_days=frozenset(days_to_rewrite))


def merge_day(
    warehouse: Warehouse,
    model: SnapshotModel,
    bronze: DataFrame,
    day: date,
    period: Period,
) -> None:
    """Merge the entries delivered for ``day`` into their own date partitions, anywhere in the period.

    Rerunning a day is idempotent and preserves data merged by later runs.
    """
    snapshot = Snapshot(model, bronze.filter(f"{AS_OF_DATE} = {literal(day)}"), period)
    with scratch_scope(warehouse.spark):
        versions, rejected, out_of_period = snapshot.sort_out(
            materialize(snapshot.cast.explained())
        )
        changes = run_in_parallel(
            warehouse.spark,
            lambda: merge_versions(warehouse, model, versions, day),
            lambda: warehouse.replace_days(
                model.quarantine, rejected, AS_OF_DATE, [day]
            ),
            lambda: warehouse.replace_days(
                model.out_of_period, out_of_period, AS_OF_DATE, [day]
            ),
        )
    warehouse.commit(*changes)
    warehouse.tidy(model.table, model.quarantine, model.out_of_period)


def transactions_late_arrival_merge(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the journal in daily increments, including late arrivals, and report which run inserted each entry."""
    warehouse = warehouse or Warehouse.in_scratch(spark)
    bronze = read_extract(spark, data_dir, TRANSACTIONS.source)
    for day in period.days:
        merge_day(warehouse.reopened(), TRANSACTIONS, bronze, day, period)
    journal = warehouse.reopened().read(TRANSACTIONS.table, bookkeeping=True)
    return journal.drop(ORIGIN).withColumnRenamed(FIRST_RUN_DATE, "first_run_date")


def with_relaxed_casts(model: SnapshotModel) -> SnapshotModel:
    """Return a copy of the model that also accepts four-digit years, extra true tokens and numeric null tokens."""

    def relax_field(field: Field) -> Field:
        match field.notation.type_name:
            case "date":
                return replace(
                    field,
                    notation=notations.first_matching(field.notation, vendor.LONG_DATE),
                )
            case "boolean":
                return replace(
                    field,
                    notation=notations.boolean(
                        (*notations.TRUE_WORDS, *EXTRA_TRUE_TOKENS)
                    ),
                )
            case "integer" | "decimal":
                return replace(
                    field, notation=field.notation.with_null_words(NUMERIC_NULL_TOKENS)
                )
        return field

    return replace(
        model,
        fields=lambda today: [relax_field(field) for field in model.fields(today)],
    )


def replay_quarantine(
    warehouse: Warehouse, model: SnapshotModel, period: Period
) -> DataFrame:
    """Reapply the model's casts to the period's quarantined journal rows and release those that now pass.

    Returns one row per previously rejected value, with the cast settings that rejected it, whether it is now
    valid, and its row's outcome. A replay that releases no rows writes no snapshot file.
    """
    quarantined_df = materialize(warehouse.read(model.quarantine, period.days))
    snapshot = Snapshot(
        model,
        quarantined_df.select(f"{RAW_COLUMN}.*", *ROW_LINEAGE_COLUMNS, AS_OF_DATE),
        period,
    )
    cast_results = materialize(snapshot.cast.explained())
    versions, rejected, out_of_period = snapshot.sort_out(cast_results)
    merge_change, *side_table_changes = run_in_parallel(
        warehouse.spark,
        lambda: merge_versions(warehouse, model, versions, period.today),
        lambda: warehouse.replace_days(
            model.quarantine, rejected, AS_OF_DATE, period.days
        ),
        lambda: warehouse.append(model.out_of_period, out_of_period, AS_OF_DATE),
    )
    warehouse.commit(merge_change, *side_table_changes)
    warehouse.tidy(model.table, model.quarantine)

    published_df = warehouse.preview(merge_change).select("*", f"{ORIGIN}.*")
    outcome_rules = {
        "QUARANTINED": FAILED_COLUMN,
        "DROPPED": f"{period.covers(model.day_column)} IS NOT TRUE",
        "PUBLISHED": "is_published",
    }
    row_outcomes = project(
        cast_results.join(
            project(published_df, *ROW_LINEAGE_COLUMNS, is_published="TRUE"),
            list(ROW_LINEAGE_COLUMNS),
            "left",
        ),
        *ROW_LINEAGE_COLUMNS,
        still_bad=f"{ERRORS_COLUMN}.source_column",
        row_outcome=first_matching_name(outcome_rules, otherwise="SUPERSEDED"),
    )
    original_errors = quarantined_df.selectExpr(
        *ROW_LINEAGE_COLUMNS, f"inline({ERRORS_COLUMN})"
    ).distinct()
    return original_errors.join(
        row_outcomes.distinct(), list(ROW_LINEAGE_COLUMNS)
    ).selectExpr(
        *ROW_LINEAGE_COLUMNS,
        "source_column AS column_name",
        "source_value AS raw_value",
        "target_type",
        "settings AS params_json",
        "NOT array_contains(still_bad, source_column) AS is_resolved",
        "row_outcome",
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store the journal, replay its quarantined rows with relaxed casts, and report the outcome of each."""
    warehouse = warehouse or Warehouse.in_scratch(spark)
    Snapshots(spark, data_dir, period).store(warehouse, TRANSACTIONS)
    return replay_quarantine(warehouse, with_relaxed_casts(TRANSACTIONS), period)
