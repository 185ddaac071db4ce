"""Incrementally maintain cash totals, cancellation statuses and orphaned entries from the journal stream.

Each job keeps a changelog of inserts and retractions. A micro-batch appends to it, applies the same rows to
the result table, and commits both atomically. A correction therefore reverses the contribution of the
entry's previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.columns import AS_OF_DATE
from daybook.functions.sql import total
from daybook.operators.checks import find_orphans
from daybook.operators.days import collect_distinct_days
from daybook.operators.dedup import newest
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import join_dimension, split_by_bloom_filter
from daybook.parallel import run_in_parallel
from daybook.period import Period
from daybook.plans.reconciliation import matching
from daybook.plans.reconciliation.matching import MATCH_KEY
from daybook.plans.snapshots.models import ACCOUNTS
from daybook.storage.scratch import materialize
from daybook.storage.versions import VersionedTable
from daybook.storage.warehouse import Change, Warehouse
from daybook.streaming.batches import MicroBatch, cast_batch, union_with_stored
from daybook.streaming.changelog import get_current_entries, append_to_changelog
from daybook.streaming.runner import start_stream

CASH_TOTALS_TABLE = "live.daily_cash_totals"
CANCELLATION_STATUSES_TABLE = "live.cancellation_statuses"
ORPHANED_ENTRIES_TABLE = "live.orphaned_entries"


def stream_cash_totals(
    warehouse: Warehouse,
    journal_df: DataFrame,
    period: Period,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain entry counts and net cash per day, currency and transaction code in ``CASH_TOTALS_TABLE``."""
    group_columns = ("process_date", "currency", "transaction_code")

    def write_batch(batch_df: DataFrame) -> list[Change]:
        changelog_batch = append_to_changelog(
            warehouse,
            "cash_log",
            batch_df,
            period,
            (*group_columns, "is_cancelled", "cash_amount"),
        )
        deltas_df = project(
            changelog_batch.rows,
            *group_columns,
            entries="weight",
            flagged_entries="IF(is_cancelled, weight, 0)",
            net_cash="weight * cash_amount",
        )
        totals_df = summarize(
            union_with_stored(warehouse, CASH_TOTALS_TABLE, deltas_df),
            group_columns,
            entries="sum(entries)",
            flagged_entries="sum(flagged_entries)",
            net_cash=total("net_cash"),
        ).filter("entries > 0")
        return [
            *changelog_batch.changes,
            warehouse.rebuild(CASH_TOTALS_TABLE, totals_df),
        ]

    return start_stream(
        warehouse, CASH_TOTALS_TABLE, journal_df, write_batch, trigger_seconds
    )


def stream_cancellations(
    warehouse: Warehouse,
    journal_df: DataFrame,
    period: Period,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the status of each match key that has a cancelled entry; read them with ``cancellation_statuses``.

    A key that has ever had a cancelled entry is reclassified whenever it gains or loses an entry. Its entries may
    fall on any day but share a settlement date, so a copy of the changelog is partitioned by that date, and a batch
    reads only the partitions for its own dates. It then appends one new version for each reclassified key.
    """
    settlement_log_table = "live.cancellation_log_by_settlement"
    partition_column = "settlement_date"

    def write_batch(batch_df: DataFrame) -> list[Change]:
        changelog_batch = append_to_changelog(
            warehouse,
            "cancellation_log",
            batch_df,
            period,
            matching.SCOPE_COLUMNS,
            matching.enrich,
        )
        changelog_df = union_with_stored(
            warehouse,
            settlement_log_table,
            changelog_batch.rows,
            [None, *collect_distinct_days(changelog_batch.rows, partition_column)],
        )
        cancelled_keys_df = (
            changelog_df.filter("is_cancelled").select(MATCH_KEY).distinct()
        )
        batch_keys_df, _ = split_by_bloom_filter(
            changelog_batch.rows.select(MATCH_KEY, partition_column),
            cancelled_keys_df,
            [MATCH_KEY],
        )
        affected_keys_df, settlement_log_change = run_in_parallel(
            warehouse.spark,
            lambda: materialize(
                cancelled_keys_df.join(batch_keys_df.distinct(), MATCH_KEY)
            ),
            lambda: warehouse.append(
                settlement_log_table, changelog_batch.rows, partition_column
            ),
        )
        candidates_df, _ = split_by_bloom_filter(
            changelog_df, affected_keys_df, [MATCH_KEY]
        )
        entries_df = materialize(
            get_current_entries(
                join_dimension(
                    candidates_df,
                    affected_keys_df.select(MATCH_KEY),
                    [MATCH_KEY],
                    "inner",
                )
            )
        )
        classified_df = matching.classify_match_keys(
            entries_df, matching.pair_entries(entries_df), period.cutover
        )
        statuses_df = affected_keys_df.join(
            matching.format_key_statuses(classified_df), MATCH_KEY, "left"
        )
        versions_df = project(statuses_df, "*", version=f"{warehouse.version}L")
        return [
            *changelog_batch.changes,
            settlement_log_change,
            *_get_status_table(warehouse).add(versions_df),
        ]

    return start_stream(
        warehouse, CANCELLATION_STATUSES_TABLE, journal_df, write_batch, trigger_seconds
    )


def cancellation_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the current status of each match key that has a cancelled entry."""
    return (
        _get_status_table(warehouse)
        .read()
        .filter("cancelled_rows > 0")
        .drop("settlement_date", "version")
    )


def _get_status_table(warehouse: Warehouse) -> VersionedTable:
    return VersionedTable(
        warehouse,
        CANCELLATION_STATUSES_TABLE,
        lambda df: newest(df, [MATCH_KEY], ["version"]),
        "settlement_date",
    )


def stream_orphans(
    warehouse: Warehouse,
    journal_df: DataFrame,
    accounts_df: DataFrame,
    period: Period,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Track, in ``ORPHANED_ENTRIES_TABLE``, the accounts that have entries on a day but no account row for it yet.

    Account rows are never deleted once they arrive, so totals only need to be stored while they are orphaned.
    """
    join_keys = {"process_date": AS_OF_DATE, "account_number": "account_number"}

    def append_known_accounts(batch_df: DataFrame) -> MicroBatch:
        typed_batch = cast_batch(
            warehouse, "known_accounts", ACCOUNTS, batch_df, period
        )
        keys_df = typed_batch.rows.select(*ACCOUNTS.grain).distinct()
        return MicroBatch(
            keys_df,
            typed_batch.days,
            [
                *typed_batch.changes,
                warehouse.append("live.known_accounts", keys_df, AS_OF_DATE),
            ],
        )

    def write_batch(batch_df: DataFrame) -> list[Change]:
        raw_entries_df, raw_accounts_df = (
            batch_df.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in batch_df.columns
        )
        entry_batch, account_batch = run_in_parallel(
            warehouse.spark,
            lambda: append_to_changelog(
                warehouse, "orphan_log", raw_entries_df, period, ("cash_amount",)
            ),
            lambda: append_known_accounts(raw_accounts_df),
        )
        days = sorted({*entry_batch.days, *account_batch.days})
        deltas_df = project(
            entry_batch.rows,
            *join_keys,
            orphan_entries="weight",
            net_cash="weight * cash_amount",
        )
        candidates_df = summarize(
            union_with_stored(warehouse, ORPHANED_ENTRIES_TABLE, deltas_df, days),
            list(join_keys),
            orphan_entries="sum(orphan_entries)",
            net_cash=total("net_cash"),
        )
        orphans_df = find_orphans(
            candidates_df,
            union_with_stored(
                warehouse, "live.known_accounts", account_batch.rows, days
            ),
            join_keys,
        )
        orphans_change = warehouse.replace_days(
            ORPHANED_ENTRIES_TABLE, orphans_df, "process_date", days
        )
        return [*entry_batch.changes, *account_batch.changes, orphans_change]

    combined_df = union_all(
        [
            project(journal_df, entry="struct(*)"),
            project(accounts_df, account="struct(*)"),
        ]
    )
    return start_stream(
        warehouse, ORPHANED_ENTRIES_TABLE, combined_df, write_batch, trigger_seconds
    )
