"""Build snapshots from bronze rows: cast them, quarantine invalid rows and deduplicate to the latest version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, ORIGIN, SYSTEM_COLUMN_TYPES
from daybook.functions.sql import literal
from daybook.operators.casting import (
    ERRORS_COLUMN,
    FAILED_COLUMN,
    RAW_COLUMN,
    TypedCast,
)
from daybook.operators.checks import find_duplicate_keys
from daybook.operators.days import collect_distinct_days
from daybook.operators.dedup import newest
from daybook.operators.frames import cached, filter_without_pushdown, project
from daybook.operators.joins import flag_join_candidates
from daybook.parallel import parallel_map, run_in_parallel
from daybook.period import Period
from daybook.plans.snapshots.models import SnapshotModel, get_all_fields
from daybook.session import apply_bulk_settings
from daybook.sources.tables import read_extract
from daybook.storage.dispositions import append_unseen
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Change, SchemaError, Warehouse

# Up to this many bronze rows, a full cache and shuffle is cheaper than the extra Spark jobs needed to avoid them.
BULK_ROW_THRESHOLD = 200_000

_RECORD_COLUMN = "__record"
_HAS_DUPLICATES_COLUMN = "__rivalled"
_EXCLUDED_COLUMN = "__set_aside"


def get_expected_schema(model: SnapshotModel, today: date) -> dict[str, str]:
    """Return the columns and types required in the model's bronze table."""
    string_columns = dict.fromkeys(
        (field.source_column for field in get_all_fields(model, today)), "string"
    )
    return string_columns | {
        name: SYSTEM_COLUMN_TYPES[name] for name in (*model.order, *model.stamps)
    }


def validate_bronze_schema(
    model: SnapshotModel, bronze: DataFrame, today: date
) -> None:
    actual_types = dict(bronze.dtypes)
    mismatches = [
        f"{name} should be {expected_type}, but is {actual_types.get(name, 'missing')}"
        for name, expected_type in get_expected_schema(model, today).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"bronze table {model.source}: {'; '.join(mismatches)}")


def _period_predicate(model: SnapshotModel, period: Period) -> str:
    """Return the SQL predicate that selects the bronze rows to cast for a period.

    If entries can arrive in any load, only their date is parsed at this stage. Besides the period's entries, the
    predicate then selects the period's loads and loads outside the covered dates, so every load is validated once.
    """
    if not model.reads_all_loads:
        return period.covers(AS_OF_DATE)
    (day_field,) = (
        field for field in model.fields(period.today) if field.name == model.day_column
    )
    covered_period = period.between(
        min(period.cutover, period.start), max(period.today, period.end)
    )
    entry_in_period = f"{day_field.notation.read(day_field.source_column)} BETWEEN {literal(period.start)} AND {literal(period.end)}"
    return f"{period.covers(AS_OF_DATE)} OR {covered_period.covers(AS_OF_DATE)} IS NOT TRUE OR {entry_in_period}"


class ClassifiedRows(NamedTuple):
    """Typed rows split into valid record versions, rejected rows and out-of-period rows."""

    versions: DataFrame
    rejected: DataFrame
    out_of_period: DataFrame


class Snapshot:
    """A lazily evaluated snapshot of a bronze table for one period.

    A row with a cast error is quarantined, or fails the whole run if ``strict`` is set.
    """

    def __init__(
        self,
        model: SnapshotModel,
        bronze: DataFrame,
        period: Period,
        strict: bool = False,
    ) -> None:
        self.model = model
        self.period = period
        self._strict = strict
        self._loaded = bronze.filter(_period_predicate(model, period))
        self.cast = TypedCast(self._loaded, model.fields(period.today), model.carried)

    @cached_property
    def versions(self) -> DataFrame:
        """The period's valid typed rows, before deduplication."""
        valid_df = self.cast.strict() if self._strict else self.cast.accepted()
        if self.model.day_column == AS_OF_DATE:
            return valid_df
        return filter_without_pushdown(
            valid_df, self.period.covers(self.model.day_column)
        )

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version per record and day, with its ``ORIGIN`` column."""
        return self.model.with_origin(
            newest(versions, self.model.grain, self.model.order)
        )

    def rows(self) -> DataFrame:
        return self.latest(self.versions).drop(ORIGIN)

    def sort_out(self, cast_results: DataFrame) -> ClassifiedRows:
        """Classify the rows of ``cast.explained()``, which the caller should already have materialized."""
        valid_df = cast_results.filter(f"NOT {FAILED_COLUMN}").drop(
            FAILED_COLUMN, ERRORS_COLUMN, RAW_COLUMN
        )
        in_period = self.period.covers(self.model.day_column)
        return ClassifiedRows(
            valid_df.filter(in_period),
            cast_results.filter(FAILED_COLUMN).drop(FAILED_COLUMN),
            valid_df.filter(f"{in_period} IS NOT TRUE"),
        )

    def write(self, warehouse: Warehouse) -> list[Change]:
        """Write the period's partitions of the table and its side tables, to be committed together.

        Besides the quarantine, entries have a side table for rows loaded within the period but dated outside it.
        The bronze rows are cast once for all outputs. The main table's change is first in the returned list.
        """
        model, days = self.model, self.period.days
        if self._strict:
            return [
                warehouse.replace_days(
                    model.table,
                    self.latest(self.versions),
                    model.day_column,
                    days,
                    True,
                )
            ]
        if self._loaded.count() > BULK_ROW_THRESHOLD:
            return self._write_in_bulk(warehouse)
        cast_results = self._without_other_periods(self.cast.explained(), FAILED_COLUMN)
        # Pack the few side table rows into one struct column, so that selecting them decodes no other cached column.
        is_valid_in_period = (
            f"NOT {FAILED_COLUMN} AND {self.period.covers(model.day_column)}"
        )
        packed_df = project(
            cast_results,
            "*",
            **{_EXCLUDED_COLUMN: f"IF({is_valid_in_period}, NULL, struct(*))"},
        ).drop(FAILED_COLUMN, ERRORS_COLUMN, RAW_COLUMN)
        with cached(packed_df):
            versions = packed_df.filter(f"{_EXCLUDED_COLUMN} IS NULL").drop(
                _EXCLUDED_COLUMN
            )
            _, rejected, out_of_period = self.sort_out(
                packed_df.filter(f"{_EXCLUDED_COLUMN} IS NOT NULL").select(
                    f"{_EXCLUDED_COLUMN}.*"
                )
            )
            return self._write_fates(
                warehouse, ClassifiedRows(versions, rejected, out_of_period)
            )

    def _write_in_bulk(self, warehouse: Warehouse) -> list[Change]:
        """Cast single-version records and write them directly to their partitions, without a cache, sort or shuffle.

        The same pass stages possible duplicates, invalid rows and out-of-period rows in the null partition.
        """
        apply_bulk_settings(warehouse.spark)
        model = self.model
        day_column = self.model.day_column
        in_period = self.period.covers(day_column)
        typed_df = self._without_other_periods(
            self.cast.recoverable(), f"{RAW_COLUMN} IS NOT NULL"
        )
        is_final = f"{RAW_COLUMN} IS NULL AND {in_period} AND {_HAS_DUPLICATES_COLUMN} IS NOT TRUE"
        routed_df = project(
            model.with_origin(self._with_rivals_flagged(typed_df)),
            f"* EXCEPT ({day_column}, {RAW_COLUMN}, {_HAS_DUPLICATES_COLUMN})",
            **{
                _EXCLUDED_COLUMN: f"IF({is_final}, NULL, struct({day_column}, {RAW_COLUMN}))",
                day_column: f"IF({is_final}, {day_column}, NULL)",
            },
        )
        draft_change = warehouse.append(
            model.table, routed_df, day_column, arranged=True
        )

        staged_df = (
            warehouse.preview(draft_change, [None])
            .drop(day_column)
            .select("*", f"{_EXCLUDED_COLUMN}.*", f"{ORIGIN}.*")
        )
        valid_df = (
            staged_df.filter(f"{RAW_COLUMN} IS NULL")
            .select(*typed_df.columns)
            .drop(RAW_COLUMN)
        )
        raw_value_exprs = {
            source: f"{RAW_COLUMN}[{index}]"
            for index, source in enumerate(self.cast.sources)
        }
        failed_df = project(
            staged_df.filter(f"{RAW_COLUMN} IS NOT NULL"),
            *model.carried,
            **raw_value_exprs,
        )
        rejected = (
            TypedCast(failed_df, model.fields(self.period.today), model.carried)
            .explained()
            .drop(FAILED_COLUMN)
        )
        classified = ClassifiedRows(
            valid_df.filter(in_period),
            rejected,
            valid_df.filter(f"{in_period} IS NOT TRUE"),
        )
        remainder_change, *side_table_changes = self._write_fates(warehouse, classified)
        return [warehouse.complete(draft_change, remainder_change), *side_table_changes]

    def _with_rivals_flagged(self, typed_df: DataFrame) -> DataFrame:
        """Flag all rows whose record comes more than once, and a few others. Only hashes of the keys are shuffled."""
        model = self.model
        key_fields = [
            field
            for field in model.fields(self.period.today)
            if field.name in model.grain
        ]
        hash_column = {_RECORD_COLUMN: f"xxhash64({', '.join(model.grain)})"}
        key_hashes = project(
            TypedCast(self._loaded, key_fields, model.carried).tolerant(), **hash_column
        )
        duplicate_hashes = find_duplicate_keys(key_hashes, [_RECORD_COLUMN])
        return flag_join_candidates(
            project(typed_df, "*", **hash_column),
            duplicate_hashes,
            [_RECORD_COLUMN],
            _HAS_DUPLICATES_COLUMN,
        ).drop(_RECORD_COLUMN)

    def _without_other_periods(
        self, typed_df: DataFrame, failed_predicate: str
    ) -> DataFrame:
        """If entries can arrive in any load, drop valid ones dated in other periods; those periods' runs handle them."""
        if not self.model.reads_all_loads:
            return typed_df
        return filter_without_pushdown(
            typed_df,
            f"{failed_predicate} OR {self.period.covers(self.model.day_column)}",
        )

    def _write_fates(
        self, warehouse: Warehouse, classified: ClassifiedRows
    ) -> list[Change]:
        """Write the main and side tables. The latest versions reuse the deduplication shuffle's partitioning."""
        model = self.model
        replace_days = partial(warehouse.replace_days, days=self.period.days)
        writes = [
            partial(
                replace_days,
                model.table,
                self.latest(classified.versions),
                model.day_column,
                arranged=True,
            )
        ]
        if model.reads_all_loads:
            writes.append(
                partial(append_unseen, warehouse, model.quarantine, classified.rejected)
            )
        else:
            writes.append(
                partial(replace_days, model.quarantine, classified.rejected, AS_OF_DATE)
            )
            if model.day_column != AS_OF_DATE:
                writes.append(
                    partial(
                        replace_days,
                        model.out_of_period,
                        classified.out_of_period,
                        AS_OF_DATE,
                    )
                )
        return run_in_parallel(warehouse.spark, *writes)


def restate_snapshot(
    warehouse: Warehouse, model: SnapshotModel, bronze: DataFrame, period: Period
) -> None:
    """Rebuild the period's partitions. Those with no rows are emptied, and partitions outside it are untouched."""
    table_existed = model.table in warehouse.tables
    changes = Snapshot(model, bronze, period).write(warehouse)
    warehouse.commit(*changes)
    if table_existed:
        warehouse.tidy(*(change.written.name for change in changes))


class Snapshots:
    """Builds snapshots from the bronze tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str, period: Period) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.period = period

    def bronze(self, model: SnapshotModel) -> DataFrame:
        return read_extract(self._spark, self._data_dir, model.source)

    def of(self, model: SnapshotModel) -> Snapshot:
        return Snapshot(model, self.bronze(model), self.period)

    def store(self, warehouse: Warehouse, *models: SnapshotModel) -> None:
        """Overwrite the period's partitions of the given models in the warehouse."""
        parallel_map(
            self._spark,
            lambda model: restate_snapshot(
                warehouse, model, self.bronze(model), self.period
            ),
            models,
        )

    def rows(self, model: SnapshotModel) -> DataFrame:
        return self.of(model).rows()

    def each(self, *models: SnapshotModel) -> list[DataFrame]:
        return parallel_map(self._spark, self.rows, models)

    def computed(
        self, model: SnapshotModel, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Materialize the selected snapshot columns, so a job that reads them repeatedly casts them only once."""
        return materialize(self.rows(model).select(*columns))

    def on_day(self, day: date | None) -> Snapshots:
        """Return the snapshots for a single day, defaulting to the last day of the period."""
        day = day or self.period.end
        return Snapshots(self._spark, self._data_dir, self.period.between(day, day))

    def latest_day(self, model: SnapshotModel) -> date | None:
        """Return the latest day on which a daily extract has a valid row, without casting earlier days."""
        bronze = self.bronze(model)
        for day in reversed(
            collect_distinct_days(
                bronze.filter(self.period.covers(AS_OF_DATE)), AS_OF_DATE
            )
        ):
            if not Snapshot(
                model, bronze, self.period.between(day, day)
            ).versions.isEmpty():
                return day
        return None

    def on_latest_day(
        self, primary_model: SnapshotModel, *other_models: SnapshotModel
    ) -> list[DataFrame]:
        """Return the materialized rows of each model on the latest day of ``primary_model``."""
        latest_snapshots = self.on_day(self.latest_day(primary_model))
        return parallel_map(
            self._spark, latest_snapshots.computed, (primary_model, *other_models)
        )

    def keys(self, model: SnapshotModel) -> DataFrame:
        """Return the record keys present on each day. Any valid version counts, so keys are not deduplicated."""
        return self.of(model).versions.select(*model.grain)
