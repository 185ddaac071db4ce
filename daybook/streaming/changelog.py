"""Convert duplicate, corrected and late-arriving journal rows into a changelog of inserts and retractions.

An entry's latest version is appended with ``weight`` 1, and the version it supersedes is appended again
with weight -1. Weighted sums over the changelog then equal sums over the current entries. The changelog is
append-only, so a micro-batch's write volume depends on its own size, not on that of the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.columns import LOAD_ORDER
from daybook.operators.frames import project, summarize
from daybook.operators.joins import split_by_bloom_filter
from daybook.period import Period
from daybook.plans.snapshots.models import ENTRY_KEY, TRANSACTIONS
from daybook.storage.warehouse import Warehouse
from daybook.streaming.batches import MicroBatch, cast_batch

_KEY_HASH = f"xxhash64({', '.join(ENTRY_KEY)})"


def append_to_changelog(
    warehouse: Warehouse,
    name: str,
    batch_df: DataFrame,
    period: Period,
    columns: tuple[str, ...],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> MicroBatch:
    """Append a batch's weighted rows to the changelog ``live.<name>`` and return them.

    Each row has the entry key, the load metadata and the given ``columns``, which may include any that ``transform`` adds.
    """
    table = f"live.{name}"
    typed_batch = cast_batch(warehouse, name, TRANSACTIONS, batch_df, period)
    key_columns = ["key_hash", *ENTRY_KEY]
    # Structs compare field by field and the load order comes first, so the maximum is the latest version.
    version_expr = f"struct({', '.join([*LOAD_ORDER, *(column for column in columns if column not in key_columns)])})"
    versions_df = project(
        transform(typed_batch.rows),
        *ENTRY_KEY,
        key_hash=_KEY_HASH,
        version=version_expr,
        is_logged="FALSE",
    )
    if table in warehouse.tables:
        # Hash collisions are harmless: they only select an extra stored entry, which nothing supersedes.
        key_hashes_df = versions_df.select("key_hash")
        candidates_df, _ = split_by_bloom_filter(
            warehouse.read(table, typed_batch.days), key_hashes_df, ["key_hash"]
        )
        existing_df = candidates_df.join(
            key_hashes_df.distinct(), "key_hash", "left_semi"
        )
        versions_df = project(
            existing_df, *key_columns, version=version_expr, is_logged="TRUE"
        ).unionByName(versions_df)

    latest_versions_df = summarize(
        versions_df,
        key_columns,
        logged="max(IF(is_logged, version, NULL))",
        arrived="max(IF(is_logged, NULL, version))",
    )
    changed_df = latest_versions_df.filter("logged IS NULL OR arrived > logged")
    unpivoted_df = changed_df.selectExpr(
        *key_columns, "stack(2, arrived, 1, logged, -1) AS (version, weight)"
    )
    weighted_df = unpivoted_df.filter("version IS NOT NULL").select(
        *key_columns, "version.*", "weight"
    )
    append_change = warehouse.append(table, weighted_df, TRANSACTIONS.day_column)
    return MicroBatch(
        warehouse.preview(append_change),
        typed_batch.days,
        [*typed_batch.changes, append_change],
    )


def get_current_entries(changelog_df: DataFrame) -> DataFrame:
    """Return the entry versions in a changelog that have not been retracted."""
    columns = [column for column in changelog_df.columns if column != "weight"]
    return (
        summarize(changelog_df, columns, weight="sum(weight)")
        .filter("weight > 0")
        .drop("weight")
    )
