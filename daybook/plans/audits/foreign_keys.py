"""Same-day referential integrity: every referenced key must exist in its parent table on the same date.

The keys of all tables are normalized to one schema, so a single aggregation matches children to parents for
any number of checks. Partial aggregation means that a hot key is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, INGESTED_AT, ORIGIN, ROW_LINEAGE_COLUMNS
from daybook.functions.sql import literal
from daybook.operators.casting import Field, TypedCast
from daybook.operators.checks import find_orphans
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    split_by_bloom_filter,
)
from daybook.parallel import parallel_map, run_in_parallel
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.audits.outcomes import Audit, AuditResult, write_audit_results
from daybook.plans.snapshots.build import Snapshot, Snapshots
from daybook.plans.snapshots.models import (
    CLIENTS,
    EXTRACT_MODELS,
    MODELS,
    PARTIES,
    TAX_RESIDENCES,
    SnapshotModel,
)
from daybook.sources.deliveries import read_delivered_rows
from daybook.sources.specs import ForeignKey, SourceSpec, get_vendor_spec
from daybook.sources.tables import read_extracts
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Change, Warehouse

_PARENT_JOIN_KEY = ["parent_model", "audit_date", "key"]
_KEY_VALUE_EXPR = "array_join(key, ', ') AS key_value"
_FINDING_KEY = (
    "child_model",
    "child_column",
    "parent_model",
    "audit_date",
    "key_value",
)

# The non-date key columns that identify a record in any of the daily tables.
_RECORD_KEY_COLUMNS = (
    "client_code",
    "account_number",
    "cusip",
    "sequence_number",
    "security_class_code",
    "restriction_code",
    "trade_number",
    "journal_reference_number",
    "sequencer",
    "time_sequencer",
)


class _ChildTable(NamedTuple):
    """A child table's name, rows and date column, and the name of the parent that each foreign key references."""

    name: str
    rows: DataFrame
    day: str
    parents: Mapping[ForeignKey, str]


def _string_array_expr(columns: Iterable[str]) -> str:
    return f"array({', '.join(f'string({column})' for column in columns)})"


def _extract_foreign_keys(
    child_name: str,
    df: DataFrame,
    date_column: str,
    parents: Mapping[ForeignKey, str],
    *passthrough_columns: str,
) -> DataFrame:
    """Unpivot a table to one row per foreign key reference, skipping keys with a null in any column."""
    stack_args = ", ".join(
        f"{literal(', '.join(key.columns))}, {literal(parent)}, "
        f"IF({' OR '.join(f'{column} IS NULL' for column in key.columns)}, NULL, {_string_array_expr(key.columns)})"
        for key, parent in parents.items()
    )
    unpivoted_df = project(
        df,
        *passthrough_columns,
        f"stack({len(parents)}, {stack_args}) AS (child_column, parent_model, key)",
        child_model=literal(child_name),
        audit_date=date_column,
    )
    return unpivoted_df.filter("key IS NOT NULL")


def _extract_parent_keys(
    parent_name: str, df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    return project(
        df,
        parent_model=literal(parent_name),
        audit_date=AS_OF_DATE,
        key=_string_array_expr(columns),
    )


def _find_missing_parents(
    children: Sequence[_ChildTable], parent_keys: Iterable[DataFrame]
) -> DataFrame:
    child_columns = dict.fromkeys(
        (child.name, ", ".join(key.columns))
        for child in children
        for key in child.parents
    )
    checks = {
        f"rows_{index}": tuple(map(literal, check))
        for index, check in enumerate(child_columns)
    }
    counts_df = summarize(
        union_all(
            [*(_extract_foreign_keys(*child) for child in children), *parent_keys]
        ).filter("audit_date IS NOT NULL"),
        _PARENT_JOIN_KEY,
        is_known="bool_or(child_model IS NULL)",
        **{
            alias: f"count_if(child_model = {model} AND child_column = {column})"
            for alias, (model, column) in checks.items()
        },
    )
    stack_args = ", ".join(
        f"{model}, {column}, {alias}" for alias, (model, column) in checks.items()
    )
    stack_expr = f"stack({len(checks)}, {stack_args}) AS (child_model, child_column, orphan_rows)"
    missing_df = counts_df.filter("NOT is_known").selectExpr(
        stack_expr, "parent_model", "audit_date", _KEY_VALUE_EXPR
    )
    return missing_df.filter("orphan_rows > 0").select(*_FINDING_KEY, "orphan_rows")


def find_snapshot_orphans(
    children: Sequence[SnapshotModel], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per foreign key, date and value missing from the parent, given snapshots keyed by source."""
    parents = {
        key: MODELS[key.parent] for model in children for key in model.foreign_keys
    }
    return _find_missing_parents(
        [
            _ChildTable(
                child.name,
                tables[child.source],
                child.day_column,
                {key: parents[key].name for key in child.foreign_keys},
            )
            for child in children
        ],
        (
            _extract_parent_keys(parent.name, tables[parent.source], parent.key)
            for parent in dict.fromkeys(parents.values())
        ),
    )


def findings_table_name(model: SnapshotModel) -> str:
    """Return the name of the table of a model's missing parent keys and their orphan row counts, by ``audit_date``."""
    return f"audit.{model.name}__foreign_keys"


def orphan_rows_table_name(model: SnapshotModel) -> str:
    """Return the name of the table of a model's orphan rows, by ``audit_date``, with one row per violated foreign key."""
    return f"audit.{model.name}__foreign_key_rows"


def write_foreign_key_audits(
    warehouse: Warehouse,
    model: SnapshotModel,
    tables: Mapping[str, DataFrame],
    days: Sequence[date],
) -> tuple[list[Change], list[AuditResult]]:
    """Audit a model's foreign keys for ``days`` and return the changes for the caller to commit, with the results.

    ``tables`` holds those days of the model and its parents, keyed by source. The changes overwrite
    those days' findings and orphan rows. These audits warn but never block.
    """
    if not model.foreign_keys:
        return [], []
    findings_change = warehouse.replace_days(
        findings_table_name(model),
        find_snapshot_orphans([model], tables),
        "audit_date",
        days,
    )
    findings = warehouse.preview(findings_change)
    column_stats = summarize(
        findings, ["child_column"], rows="sum(orphan_rows)", values="count(*)"
    ).collect()
    orphan_counts = {stats.child_column: stats.rows for stats in column_stats}
    failure_counts = [
        (
            Audit(
                model.name,
                f"fk_{'_'.join(key.columns)}",
                findings,
                filed_under="foreign_key_rows",
            ),
            orphan_counts.get(", ".join(key.columns), 0),
        )
        for key in model.foreign_keys
    ]

    child_df = tables[model.source]
    parents = {key: MODELS[key.parent].name for key in model.foreign_keys}
    references_df = _extract_foreign_keys(
        model.name, child_df, model.day_column, parents, "*"
    ).selectExpr("* EXCEPT (key)", _KEY_VALUE_EXPR)
    missing_df = findings.drop("orphan_rows")
    missing_count = sum(stats["values"] for stats in column_stats)
    if missing_count > MAX_BROADCAST_ROWS:
        references_df = split_by_bloom_filter(
            references_df, missing_df, missing_df.columns
        ).candidates
    orphans_df = references_df.join(
        broadcast_if_small(missing_df, missing_count), missing_df.columns, "left_semi"
    )
    orphans_change, (results_change, outcomes) = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace_days(
            orphan_rows_table_name(model), orphans_df, "audit_date", days
        ),
        lambda: write_audit_results(warehouse, failure_counts),
    )
    return [findings_change, orphans_change, results_change], outcomes


def audit_foreign_keys(
    warehouse: Warehouse,
    model: SnapshotModel,
    tables: Mapping[str, DataFrame],
    days: Sequence[date],
) -> list[AuditResult]:
    """Run ``write_foreign_key_audits`` and commit its changes."""
    changes, outcomes = write_foreign_key_audits(warehouse, model, tables, days)
    if changes:
        warehouse.commit(*changes)
    return outcomes


def audit_foreign_key_offending_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store the orphan rows of all daily tables, and return their keys and lineage columns."""
    warehouse, snapshots = warehouse or Warehouse.in_scratch(spark), Snapshots(
        spark, data_dir, period
    )

    def materialize_snapshot(model: SnapshotModel) -> tuple[str, DataFrame]:
        snapshot = snapshots.of(model)
        df = (
            snapshot.latest(snapshot.versions)
            if model.foreign_keys
            else snapshots.keys(model)
        )
        return model.source, materialize(df)

    def audit_and_read_orphans(model: SnapshotModel) -> DataFrame:
        audit_foreign_keys(warehouse, model, tables, period.days)
        stored_df = warehouse.read(
            orphan_rows_table_name(model), period.days, bookkeeping=True
        )
        return stored_df.select(*_FINDING_KEY, *model.key, INGESTED_AT, f"{ORIGIN}.*")

    tables = dict(parallel_map(spark, materialize_snapshot, EXTRACT_MODELS))
    orphans_df = union_all(
        parallel_map(
            spark,
            audit_and_read_orphans,
            [model for model in EXTRACT_MODELS if model.foreign_keys],
        )
    )
    return orphans_df.select(*_FINDING_KEY, *_RECORD_KEY_COLUMNS, *ROW_LINEAGE_COLUMNS)


def audit_foreign_keys_same_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find and store the clients, accounts and securities that are referenced by any daily table but missing."""
    snapshots = Snapshots(spark, data_dir, period)
    children = [model for model in EXTRACT_MODELS if model.foreign_keys]
    parent_sources = {key.parent for model in children for key in model.foreign_keys}

    def load_key_columns(model: SnapshotModel) -> DataFrame:
        if model not in children:
            return snapshots.keys(model)
        if model.source not in parent_sources:
            return snapshots.rows(model)
        return snapshots.computed(
            model,
            [
                *model.grain,
                *(name for key in model.foreign_keys for name in key.columns),
            ],
        )

    tables = {
        model.source: df
        for model, df in zip(
            EXTRACT_MODELS, parallel_map(spark, load_key_columns, EXTRACT_MODELS)
        )
    }
    return (warehouse or Warehouse.in_scratch(spark)).store(
        "audit.foreign_keys", find_snapshot_orphans(children, tables)
    )


def audit_crs_composite_key(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Find tax residences whose client, or composite client and party key, doesn't exist on the same date."""
    model = TAX_RESIDENCES
    snapshots = Snapshots(spark, data_dir, period)

    def read_residence_keys() -> DataFrame:
        (delivered_df,) = read_delivered_rows(spark, data_dir, model.source)
        return (
            Snapshot(model, delivered_df, period)
            .versions.select(*model.grain)
            .distinct()
        )

    residences, clients, parties = run_in_parallel(
        spark,
        read_residence_keys,
        lambda: materialize(snapshots.keys(CLIENTS)),
        lambda: materialize(snapshots.keys(PARTIES)),
    )
    parents = {CLIENTS.source: clients, PARTIES.source: parties}
    return union_all(
        find_orphans(
            residences, parents[key.parent], key.mapping | {AS_OF_DATE: AS_OF_DATE}
        ).selectExpr(f"{literal(MODELS[key.parent].name)} AS parent_model", "*")
        for key in model.foreign_keys
    )


def find_declared_key_orphans(
    specs: Sequence[SourceSpec], tables: Mapping[str, DataFrame], today: date
) -> DataFrame:
    """Find violations of the foreign keys declared in source specs, given bronze tables keyed by source.

    Both sides are cast with the notations from the parent's snapshot model or spec. Any delivered parent
    row counts as present, even if another of its columns would cause it to be quarantined.
    """
    children, parent_keys = [], {}
    for spec in specs:
        for key in spec.foreign_keys:
            get_fields = (
                MODELS[key.parent].fields
                if key.parent in MODELS
                else get_vendor_spec(key.parent).typed_fields
            )
            notations = {field.name: field.notation for field in get_fields(today)}
            child_fields = [
                Field(child_column, notations[parent_column])
                for child_column, parent_column in key.mapping.items()
            ]
            child_df = TypedCast(
                tables[spec.name], child_fields, [AS_OF_DATE]
            ).tolerant()
            children.append(
                _ChildTable(spec.name, child_df, AS_OF_DATE, {key: key.parent})
            )
            parent_fields = [
                Field(name, notations[name]) for name in key.mapping.values()
            ]
            parent_df = TypedCast(
                tables[key.parent], parent_fields, [AS_OF_DATE]
            ).tolerant()
            parent_keys[key.parent] = _extract_parent_keys(
                key.parent, parent_df, key.mapping.values()
            )
    return _find_missing_parents(children, parent_keys.values())


def audit_declared_foreign_keys(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Check the declared foreign keys of delivered sources that have no snapshot, and therefore no other audit."""
    child_sources = ("documents", "insider_records", "accounts_fee_data", "fee_groups")
    delivered_tables, extract_tables = run_in_parallel(
        spark,
        lambda: dict(
            zip(child_sources, read_delivered_rows(spark, data_dir, *child_sources))
        ),
        lambda: read_extracts(spark, data_dir, ("clients", "accounts", "securities")),
    )
    tables = {
        source: df.filter(period.covers(AS_OF_DATE))
        for source, df in (delivered_tables | extract_tables).items()
    }
    return find_declared_key_orphans(
        [get_vendor_spec(source) for source in child_sources], tables, period.today
    )
