"""Run audits, store their findings, and log their outcomes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.operators.frames import create_local_dataframe, project
from daybook.parallel import parallel_map
from daybook.storage.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

AUDIT_RESULTS_TABLE = "audit.results"
OUTCOME_SCHEMA = "model string, audit_name string, is_blocking boolean, failing_rows bigint, outcome string"


@dataclass(frozen=True)
class Audit:
    """A query on ``model`` that should return no rows. ``failing_rows`` is the SQL aggregate that counts failures.

    Audits that count different subsets of the same findings share one table, named by ``filed_under``.
    """

    model: str
    name: str
    findings: DataFrame
    blocking: bool = False
    failing_rows: str = "count(*)"
    filed_under: str = ""

    @property
    def table(self) -> str:
        return f"audit.{self.model}__{self.filed_under or self.name}"


class AuditResult(NamedTuple):
    model: str
    audit_name: str
    is_blocking: bool
    failing_rows: int
    outcome: str


class BlockingAuditError(RuntimeError):
    """A blocking audit failed, so its model was not published. ``outcomes`` holds all audit results of the run."""

    def __init__(self, outcomes: Sequence[AuditResult]) -> None:
        failed = (
            f"{o.model}.{o.audit_name} ({o.failing_rows} rows)"
            for o in outcomes
            if o.outcome == "BLOCK"
        )
        super().__init__(f"blocked by {', '.join(failed)}")
        self.outcomes = list(outcomes)


def _evaluate_audit(audit: Audit, failing_rows: int) -> AuditResult:
    status = "PASS" if not failing_rows else "BLOCK" if audit.blocking else "WARN"
    if failing_rows:
        log.warning(
            "%s: %s found %d rows, listed in %s",
            status,
            audit.name,
            failing_rows,
            audit.table,
        )
    return AuditResult(audit.model, audit.name, audit.blocking, failing_rows, status)


def write_audit_results(
    warehouse: Warehouse, failure_counts: Sequence[tuple[Audit, int]]
) -> tuple[Change, list[AuditResult]]:
    """Evaluate audits from their failing row counts, and stage an append of the results to ``audit.results``."""
    outcomes = [
        _evaluate_audit(audit, failing_rows) for audit, failing_rows in failure_counts
    ]
    results_df = project(
        create_local_dataframe(warehouse.spark, outcomes, OUTCOME_SCHEMA),
        "*",
        audited_at="current_timestamp()",
    )
    return warehouse.append(AUDIT_RESULTS_TABLE, results_df.coalesce(1)), outcomes


def run_audits(warehouse: Warehouse, audits: Sequence[Audit]) -> list[AuditResult]:
    """Run all audits, overwriting each one's findings table and appending one row per audit to ``audit.results``."""

    def run_audit(audit: Audit) -> tuple[Change, int]:
        findings_change = warehouse.rebuild(audit.table, audit.findings)
        return (
            findings_change,
            warehouse.preview(findings_change).selectExpr(audit.failing_rows).first()[0]
            or 0,
        )

    changes, counts = zip(*parallel_map(warehouse.spark, run_audit, audits))
    results_change, outcomes = write_audit_results(warehouse, list(zip(audits, counts)))
    warehouse.commit(*changes, results_change)
    return outcomes


def raise_if_blocked(outcomes: Sequence[AuditResult]) -> None:
    if any(outcome.outcome == "BLOCK" for outcome in outcomes):
        raise BlockingAuditError(outcomes)
