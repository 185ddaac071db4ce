"""Mark loaded files for reprocessing, so that the next ingest reloads them and replaces their rows."""

from __future__ import annotations

from daybook.functions.business_days import BusinessCalendar
from daybook.functions.sql import literal
from daybook.operators.frames import project
from daybook.plans.ingest.ledger import LEDGER, LEDGER_KEY, REPROCESS_MARKS
from daybook.storage.warehouse import Warehouse


def mark_files_for_reprocessing(
    warehouse: Warehouse, condition: str, reason: str
) -> int:
    """Mark the ledger entries that match a SQL ``condition``, and return how many were marked.

    A mark refers to one specific load of a file, so it expires once the file is reloaded.
    """
    entries_df = LEDGER.read(warehouse).filter(condition)
    marks_df = project(
        entries_df,
        *LEDGER_KEY,
        "loaded_at",
        reason=literal(reason),
        marked_at="current_timestamp()",
    )
    change = warehouse.append(REPROCESS_MARKS.table, marks_df.hint("rebalance"))
    warehouse.commit(change)
    return warehouse.preview(change).count()


def mark_misdated_files(warehouse: Warehouse, calendar: BusinessCalendar) -> int:
    """Mark the files whose stored as-of date differs from the one derived from ``calendar``."""
    date_mismatch = (
        f"NOT (data_as_of_date <=> {calendar.previous_business_day('file_date')})"
    )
    return mark_files_for_reprocessing(warehouse, date_mismatch, "the calendar changed")
