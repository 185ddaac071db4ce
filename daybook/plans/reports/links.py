"""Graph-based reports: underlying securities, trade correction chains and linked clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.sql import map_codes
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.graph import connected_components, resolve_roots
from daybook.operators.joins import join_dimension
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import CLIENTS, DETAILED_TRADES, PARTIES, SECURITIES
from daybook.storage.scratch import materialize

# The vendor's placeholder for an unknown tax number.
PLACEHOLDER_TAX_NUMBER = "000000000"


def resolve_underlying_roots(securities: DataFrame) -> DataFrame:
    """Resolve each security in a single-day snapshot to its root underlying security."""
    roots = resolve_roots(
        project(
            securities.filter("cusip IS NOT NULL"),
            node="cusip",
            link="underlying_cusip",
        )
    )
    return project(
        roots, cusip="node", root_cusip="target", depth="int(depth)", outcome="outcome"
    )


def security_underlying_roots(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Resolve each security in the latest snapshot to its ultimate underlying, flagging cycles and dangling links."""
    return resolve_underlying_roots(
        *Snapshots(spark, data_dir, period).on_latest_day(SECURITIES)
    )


def resolve_correction_chains(trades: DataFrame) -> DataFrame:
    """Resolve each trade with a ``cancel_number`` and ``cancel_date`` to the original trade in its correction chain."""
    nodes = project(
        trades.filter("trade_number IS NOT NULL"),
        node="struct(trade_number AS number, process_date AS day)",
        link="IF(cancel_number IS NULL OR cancel_date IS NULL, NULL, (cancel_number AS number, cancel_date AS day))",
    )
    return project(
        resolve_roots(nodes).filter("NOT (depth <=> 0)"),
        trade_number="node.number",
        process_date="node.day",
        origin_trade_number="target.number",
        origin_process_date="target.day",
        depth="int(depth)",
        outcome=map_codes(
            "outcome", {"ROOT": "COMPLETE", "DANGLING": "BROKEN", "CYCLE": "CYCLE"}
        ),
    )


def trade_correction_chains(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Trace each cancellation or rebooking back to the original trade. Unparseable links are treated as null."""
    trades = Snapshots(spark, data_dir, period.looking_back).rows(DETAILED_TRADES)
    return resolve_correction_chains(trades).filter(period.covers("process_date"))


def group_linked_clients(clients: DataFrame, parties: DataFrame) -> DataFrame:
    """Group a single-day snapshot's clients by shared household or tax number (their own or an active party's).

    Each client is linked to the minimum ``client_code`` with the same identifier instead of to every match,
    so even an identifier shared by a third of all clients adds only one edge per client.
    """
    valid_clients = clients.filter("client_code IS NOT NULL")
    active_parties = parties.filter("status = 'ACTIVE'").select("client_code", "sin")
    matched_parties = join_dimension(
        active_parties, valid_clients.select("client_code"), ["client_code"], "inner"
    )
    persons = valid_clients.select(*active_parties.columns).unionByName(matched_parties)
    persons_with_sin = persons.filter(
        f"trim(sin) NOT IN ('', '{PLACEHOLDER_TAX_NUMBER}')"
    )
    identifiers = union_all(
        [
            project(
                persons_with_sin, "client_code", tie="concat('person ', trim(sin))"
            ),
            project(
                valid_clients.filter("household_id IS NOT NULL"),
                "client_code",
                tie="concat('household ', household_id)",
            ),
        ]
    )
    min_client_codes = summarize(identifiers, ["tie"], b="min(client_code)")
    edges = join_dimension(
        project(identifiers, "tie", a="client_code"), min_client_codes, ["tie"], "inner"
    )
    components = project(connected_components(edges), "component", client_code="node")
    client_groups = materialize(
        project(
            valid_clients.join(components, "client_code", "left"),
            "client_code",
            group_id="coalesce(component, client_code)",
        )
    )
    return join_dimension(
        client_groups,
        summarize(client_groups, ["group_id"], group_size="count(*)"),
        ["group_id"],
        "inner",
    )


def linked_client_groups(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Group clients in the latest snapshot that are linked, directly or transitively, by a household or a person."""
    return group_linked_clients(
        *Snapshots(spark, data_dir, period).on_latest_day(CLIENTS, PARTIES)
    )
