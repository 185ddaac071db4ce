"""Run reports against a built warehouse, where tables are already typed and reads are pruned by date."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from daybook.operators.history import change_feed
from daybook.period import Period
from daybook.plans.ingest.loader import bronze_table
from daybook.plans.reconciliation.publish import effective_view, enriched_view
from daybook.plans.reports import assets, breaks, compliance, journal, links
from daybook.plans.scoring.unusual_entries import score_unusual_entries
from daybook.plans.snapshots.build import Snapshot
from daybook.plans.snapshots.models import (
    ACCOUNTS,
    CLIENTS,
    DETAILED_TRADES,
    PARTIES,
    POSITIONS,
    RESTRICTIONS,
    SECURITIES,
    TRADES,
    TRANSACTIONS,
    SnapshotModel,
)
from daybook.sources.specs import get_vendor_spec
from daybook.storage.warehouse import Warehouse


@dataclass(frozen=True)
class PeriodReader:
    """Reads warehouse tables filtered to a period. Reports that compare against earlier dates extend it first."""

    warehouse: Warehouse
    period: Period

    def looking_back(self, model: SnapshotModel | None = None) -> PeriodReader:
        """Extend the period back to the model's previous snapshot date, or to the warehouse's first date if no model."""
        if model is None:
            return replace(self, period=self.period.looking_back)
        prior_days = (
            day for day in self.warehouse.days(model.table) if day < self.period.start
        )
        return replace(
            self,
            period=self.period.between(
                max(prior_days, default=self.period.start), self.period.end
            ),
        )

    def only(self, date_column: str, report: DataFrame) -> DataFrame:
        """Filter a report to the rows dated within the period."""
        return report.filter(self.period.covers(date_column))

    def days(self, model: SnapshotModel) -> list[date]:
        return [
            day
            for day in self.warehouse.days(model.table)
            if self.period.start <= day <= self.period.end
        ]

    def rows(self, *models: SnapshotModel) -> list[DataFrame]:
        return [self.warehouse.read(model.table, self.period.days) for model in models]

    def latest(self, *models: SnapshotModel) -> list[DataFrame]:
        """Read each model's rows for the first model's latest date in the period."""
        return [
            self.warehouse.read(model.table, self.days(models[0])[-1:])
            for model in models
        ]

    def bronze(self, source: str) -> DataFrame:
        return bronze_table(self.warehouse, get_vendor_spec(source))

    def detailed_trades(self) -> DataFrame:
        return Snapshot(DETAILED_TRADES, self.bronze(TRADES.source), self.period).rows()

    def entries(self, view: Callable[[Warehouse], DataFrame]) -> DataFrame:
        return view(self.warehouse).filter(self.period.covers(TRANSACTIONS.day_column))


def _build_account_change_feed(stored: PeriodReader) -> DataFrame:
    lookback = stored.looking_back(ACCOUNTS)
    return stored.only(
        "as_of_date",
        change_feed(
            *lookback.rows(ACCOUNTS), "account_number", lookback.days(ACCOUNTS)
        ),
    )


def _build_holding_breaks(stored: PeriodReader) -> DataFrame:
    lookback = stored.looking_back(POSITIONS)
    return breaks.find_holding_breaks(
        *lookback.rows(POSITIONS, TRANSACTIONS), lookback.days(POSITIONS), stored.period
    )


REPORTS: dict[str, Callable[[PeriodReader], DataFrame]] = {
    "account_change_feed": _build_account_change_feed,
    "approx_cash_quantiles": lambda reader: journal.estimate_cash_quantiles(
        reader.entries(effective_view)
    ),
    "cash_balance_breaks": lambda reader: reader.only(
        "as_of_date",
        breaks.find_cash_breaks(*reader.looking_back().rows(ACCOUNTS, TRANSACTIONS)),
    ),
    "fee_group_assets": lambda reader: assets.aggregate_fee_group_assets(
        reader.bronze("fee_groups"),
        reader.bronze("accounts_fee_data"),
        *reader.latest(ACCOUNTS),
        max(reader.days(ACCOUNTS), default=None),
    ),
    "household_holdings_value": lambda reader: assets.aggregate_household_values(
        *reader.rows(POSITIONS, SECURITIES, ACCOUNTS, CLIENTS)
    ),
    "insider_trade_matches": lambda reader: compliance.find_insider_trades(
        *reader.rows(TRADES, ACCOUNTS), reader.bronze("insider_records"), reader.period
    ),
    "linked_client_groups": lambda reader: links.group_linked_clients(
        *reader.latest(CLIENTS, PARTIES)
    ),
    "outstanding_documents": lambda reader: compliance.find_outstanding_forms(
        reader.bronze("documents"),
        reader.warehouse.read(CLIENTS.table),
        reader.period.today,
    ),
    "position_cost_signs": lambda reader: assets.count_positions_by_sign(
        *reader.rows(POSITIONS, SECURITIES)
    ),
    "position_roll_forward_breaks": _build_holding_breaks,
    "restricted_trade_breaches": lambda reader: compliance.find_restriction_breaches(
        reader.detailed_trades(), *reader.rows(ACCOUNTS, SECURITIES, RESTRICTIONS)
    ),
    "security_underlying_roots": lambda reader: links.resolve_underlying_roots(
        *reader.latest(SECURITIES)
    ),
    "trade_correction_chains": lambda reader: reader.only(
        "process_date",
        links.resolve_correction_chains(reader.looking_back().detailed_trades()),
    ),
    "trade_journal_match": lambda reader: breaks.find_trade_breaks(
        reader.detailed_trades(), *reader.rows(TRANSACTIONS)
    ),
    "transaction_key_candidates": lambda reader: journal.evaluate_key_candidates(
        reader.entries(enriched_view)
    ),
    "transactions_in_cad": lambda reader: journal.convert_to_cad(
        *reader.rows(TRANSACTIONS),
        journal.build_daily_cad_rates(reader.bronze("exchange_rates"), reader.period),
    ),
    "unusual_entry_scores": lambda reader: reader.only(
        "process_date",
        score_unusual_entries(*reader.looking_back().rows(TRANSACTIONS, ACCOUNTS)),
    ),
    "ytd_account_activity": lambda reader: journal.aggregate_ytd_activity(
        reader.looking_back().entries(effective_view), reader.period.today
    ),
}


def store_report(warehouse: Warehouse, name: str, period: Period) -> DataFrame:
    """Rebuild the table ``reports.<name>`` for a period, and return it."""
    return warehouse.store(
        f"reports.{name}", REPORTS[name](PeriodReader(warehouse, period))
    )
