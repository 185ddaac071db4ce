"""Open a warehouse to SQL."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from daybook.plans.ingest.current import current_table
from daybook.plans.reconciliation.publish import effective_view, enriched_view
from daybook.plans.snapshots.models import MODELS
from daybook.plans.validation.jobs import journal_violations_view
from daybook.sources.specs import SourceSpec
from daybook.storage.warehouse import UnavailableError, Warehouse
from daybook.streaming.journal import CANCELLATION_STATUSES_TABLE, cancellation_statuses
from daybook.streaming.upsert import live_rows

log = logging.getLogger(__name__)


def register_views(
    warehouse: Warehouse, today: date, specs: Sequence[SourceSpec]
) -> None:
    """Register each table ``layer.name`` as the view ``layer_name``, and each view that may be read.

    A table that keeps versions shows only its current rows. Audit findings show where their rows came from.
    """
    readers = {
        CANCELLATION_STATUSES_TABLE: cancellation_statuses,
        **{
            f"live.{source}": partial(live_rows, model=model)
            for source, model in MODELS.items()
        },
        **{f"current.{spec.name}": partial(current_table, spec=spec) for spec in specs},
    }
    for table in warehouse.tables:
        plain = partial(
            Warehouse.read, name=table, bookkeeping=table.startswith("audit.")
        )
        warehouse.offer(table.replace(".", "_"), [table], readers.get(table, plain))
    for offer in (
        enriched_view,
        effective_view,
        partial(journal_violations_view, today=today),
    ):
        try:
            offer(warehouse)
        except UnavailableError as unavailable:
            log.warning("a view is not offered: %s", unavailable)
