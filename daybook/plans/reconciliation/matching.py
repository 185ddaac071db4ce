"""Cancellation matching logic.

The journal does not link a reversal to its original entry, and often flags only one of the two. They
are therefore matched on their amounts, which have equal magnitudes and opposite signs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from daybook.functions.hashing import concat_md5
from daybook.functions.sql import first_matching_name, literal, map_codes
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import join_dimension, split_by_bloom_filter
from daybook.operators.ordered import ROWS_PER_TASK, add_row_numbers
from daybook.storage.scratch import materialize

MATCH_KEY = "cancel_match_key"

# Maps each vendor reversal code to the transaction code it reverses.
REVERSAL_CODES = {"XBY": "BUY", "XSL": "SEL"}

STATUS_NOTES = {
    "PAIRED_OK_PRE_CUTOVER": "Traded before the cutover, yet every cancelled entry has its counterpart.",
    "ORPHAN_PRE_CUTOVER": "Traded before the cutover; the counterpart probably predates the warehouse.",
    "RECONCILED_ALL_CANCELLED": "Every entry is flagged as cancelled, and together they net to zero.",
    "PAIRED_OK": "Every cancelled entry has its counterpart.",
    "PAIRING_INCOMPLETE": "A cancelled entry has no counterpart; someone should look into it.",
}

_AMOUNT_COLUMNS = ("quantity", "cash_amount", "cost")

# Columns required to pair entries and classify match keys.
SCOPE_COLUMNS = (
    MATCH_KEY,
    "row_id",
    "is_cancelled",
    "description",
    "time_sequencer",
    "sequencer",
    *_AMOUNT_COLUMNS,
    "account_number",
    "cusip",
    "settlement_date",
    "trade_date",
)

# Fully cancelled keys need no separate check, because all of their entries are already flagged.
_IS_EFFECTIVELY_CANCELLED = "(is_cancelled OR is_paired) IS TRUE"


def enrich(transactions: DataFrame) -> DataFrame:
    """Add ``cancel_match_key``, which an entry shares with its reversal, and a stable ``row_id``.

    The key excludes the trade and process dates, since a reversal is booked later than its original entry.
    """
    original_code = (
        f"coalesce({map_codes('transaction_code', REVERSAL_CODES)}, transaction_code)"
    )
    abs_amounts = (f"abs({amount})" for amount in _AMOUNT_COLUMNS)
    return project(
        transactions,
        "*",
        cancel_match_key=concat_md5(
            "account_number",
            "cusip",
            "settlement_date",
            "currency",
            *abs_amounts,
            original_code,
        ),
        row_id=concat_md5(
            "process_date",
            "time_sequencer",
            "account_number",
            "cusip",
            "trade_date",
            "settlement_date",
            "currency",
            "transaction_code",
            *_AMOUNT_COLUMNS,
            "journal_reference_number",
            "description",
        ),
    )


def filter_cancellation_candidates(transactions: DataFrame) -> DataFrame:
    """Keep entries that match a cancelled entry on account, security, settlement date and absolute amounts.

    The Bloom filter may pass a few false positives. No dropped entry can appear in ``build_cancellation_scope``,
    so this prefilter avoids building and hashing their match keys.
    """
    abs_amounts = ", ".join(f"abs({amount})" for amount in _AMOUNT_COLUMNS)
    hash_expr = f"xxhash64(concat_ws('|', account_number, cusip), settlement_date, {abs_amounts})"
    hashed_df = project(transactions, "*", __terms=hash_expr)
    return split_by_bloom_filter(
        hashed_df, hashed_df.filter("is_cancelled"), ["__terms"]
    ).candidates.drop("__terms")


def build_cancellation_scope(enriched_df: DataFrame) -> DataFrame:
    """Return all entries whose match key has at least one cancelled entry.

    The result is materialized because it is a small part of the journal and every downstream step reads it.
    """
    cancelled_keys_df = enriched_df.filter("is_cancelled").select(MATCH_KEY).distinct()
    return materialize(
        join_dimension(
            split_by_bloom_filter(
                enriched_df.select(*SCOPE_COLUMNS), cancelled_keys_df, [MATCH_KEY]
            ).candidates,
            cancelled_keys_df,
            [MATCH_KEY],
            "inner",
        )
    )


def pair_entries(scope_df: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Pair the n-th positive entry of each match key with its n-th negative entry, returning two rows per pair.

    Entries flagged as cancelled rank first, so they are paired first. Matching on rank keeps the work
    linear, whereas comparing all entries of a key would be quadratic.
    """
    side_expr = f"int(sign(coalesce({', '.join(f'nullif({amount}, 0)' for amount in _AMOUNT_COLUMNS)})))"
    signed_df = project(
        scope_df,
        MATCH_KEY,
        "time_sequencer",
        "row_id",
        "sequencer",
        side=side_expr,
        unflagged="is_cancelled IS NOT TRUE",
        wording="coalesce(description, '')",
        untimed="time_sequencer IS NULL",
    ).filter("side IS NOT NULL")
    order_by = [
        "unflagged",
        "wording",
        "untimed",
        "time_sequencer",
        "row_id",
        "sequencer",
    ]
    matched_df = summarize(
        add_row_numbers(
            signed_df, [MATCH_KEY, "side"], order_by, "match_rank", task_rows
        ),
        [MATCH_KEY, "match_rank"],
        positive="max(IF(side = 1, row_id, NULL))",
        negative="max(IF(side = -1, row_id, NULL))",
    ).filter("positive IS NOT NULL AND negative IS NOT NULL")
    legs_df = matched_df.selectExpr(
        "*",
        f"{concat_md5(MATCH_KEY, 'positive', 'negative')} AS pair_id",
        "stack(2, 1, positive, -1, negative) AS (side, row_id)",
    )
    return legs_df.select(MATCH_KEY, "side", "match_rank", "row_id", "pair_id")


def _add_paired_flag(entries_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add ``is_paired`` (true or null). Duplicate ``row_id`` values do not cause join fan-out."""
    return join_dimension(
        entries_df,
        project(pairs_df.select("row_id").distinct(), "row_id", is_paired="TRUE"),
        ["row_id"],
    )


def classify_match_keys(
    scope_df: DataFrame, pairs_df: DataFrame, cutover_date: date
) -> DataFrame:
    """Return one row per match key with its counts, status, and details for investigating unpaired entries."""
    totals_df = summarize(
        _add_paired_flag(scope_df, pairs_df),
        [MATCH_KEY],
        total_rows="count(*)",
        cancelled_rows="count_if(is_cancelled)",
        paired_cancelled_rows="count_if(is_cancelled AND is_paired)",
        nets_to_zero=" AND ".join(f"sum({amount}) = 0" for amount in _AMOUNT_COLUMNS),
        first_trade_date="min(trade_date)",
        unpaired_cash="sum(IF(is_cancelled AND is_paired IS NULL, cash_amount, NULL))",
        **{
            column: f"min({column})"
            for column in ("account_number", "cusip", "settlement_date")
        },
    )
    is_in_coverage = f"(first_trade_date >= {literal(cutover_date)})"
    is_fully_paired = "paired_cancelled_rows = cancelled_rows"
    status_conditions = {
        "PAIRED_OK_PRE_CUTOVER": f"NOT {is_in_coverage} AND {is_fully_paired}",
        "ORPHAN_PRE_CUTOVER": f"NOT {is_in_coverage}",
        "RECONCILED_ALL_CANCELLED": "cancelled_rows = total_rows AND nets_to_zero",
        "PAIRED_OK": is_fully_paired,
    }
    status_expr = first_matching_name(status_conditions, otherwise="PAIRING_INCOMPLETE")
    return project(
        totals_df,
        "*",
        is_in_coverage=is_in_coverage,
        cancellation_recon_status=status_expr,
    )


def format_key_statuses(classified_keys_df: DataFrame) -> DataFrame:
    """Select the published columns of ``classify_match_keys`` and add a human-readable status note."""
    return project(
        classified_keys_df,
        MATCH_KEY,
        "total_rows",
        "cancelled_rows",
        "paired_cancelled_rows",
        "is_in_coverage",
        "cancellation_recon_status",
        cancellation_note=map_codes("cancellation_recon_status", STATUS_NOTES),
    )


def build_entry_statuses(
    scope_df: DataFrame, pairs_df: DataFrame, key_statuses_df: DataFrame
) -> DataFrame:
    """Return one row per in-scope ``row_id``, with its ``is_paired`` flag and its match key's status and note."""
    entries_df = _add_paired_flag(
        scope_df.select(MATCH_KEY, "row_id").distinct(), pairs_df
    )
    return join_dimension(
        entries_df,
        key_statuses_df.select(
            MATCH_KEY, "cancellation_recon_status", "cancellation_note"
        ),
        [MATCH_KEY],
    )


def add_cancellation_status(
    enriched_df: DataFrame, entry_statuses_df: DataFrame
) -> DataFrame:
    """Add the match key's status and ``is_cancelled_effective`` (flagged or paired), keeping one row per entry.

    Most entries have no status, so a Bloom filter keeps them out of the join's shuffle.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        enriched_df, entry_statuses_df, [MATCH_KEY]
    )
    with_status_df = union_all(
        [
            join_dimension(candidates_df, entry_statuses_df, [MATCH_KEY, "row_id"]),
            unmatched_df,
        ]
    )
    return project(
        with_status_df,
        "* EXCEPT (is_paired)",
        is_cancelled_effective=_IS_EFFECTIVELY_CANCELLED,
    )


def with_effective_flag(transactions: DataFrame) -> DataFrame:
    """Add only ``is_cancelled_effective``, for reports that do not need reconciliation statuses."""
    enriched_df = enrich(transactions)
    with_paired_flag_df = _add_paired_flag(
        enriched_df,
        materialize(
            pair_entries(build_cancellation_scope(enriched_df)).select("row_id")
        ),
    )
    return project(
        with_paired_flag_df,
        *transactions.columns,
        is_cancelled_effective=_IS_EFFECTIVELY_CANCELLED,
    )
