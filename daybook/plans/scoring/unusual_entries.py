"""Compute an anomaly score for each journal entry relative to its account's baseline.

An account's baseline consists of counts and moments of its own entries, excluding the one being scored
(leave-one-out) so that an outlier cannot mask itself. Sparse baselines are smoothed toward the peer group:
accounts of the same type and currency. All statistics are sums, so cost is linear in an account's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE
from daybook.functions.sql import first_matching_name
from daybook.operators.dedup import newest
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import ACCOUNTS, ENTRY_KEY, TRANSACTIONS
from daybook.storage.scratch import materialize

# Weight of the peer group prior, as an equivalent number of the account's own entries.
PEER_WEIGHT = 4
# Variance floor, so that even a constant fee can vary by about 10% without being flagged.
MIN_VARIANCE = 0.01
# Log amounts are modeled as Student's t with this many degrees of freedom, to allow for heavy tails.
DEGREES_OF_FREEDOM = 6
# Surprisal is measured in nats. At 5, a feature value is about 150 times less likely than the typical one.
ANOMALY_THRESHOLD = 5

# Categorical features, each mapped to the fields its probability is conditioned on.
# For example, a reversal is expected to have the opposite sign of its entry type.
FEATURES = {"type": (), "currency": (), "sign": ("type", "flagged")}
_SIZE_GROUP_FIELDS = ("type", "currency")
_MOMENT_COLUMNS = ("sized", "size_sum", "size_squares")


def _window_clause(group_col: str, *fields: str) -> str:
    return f"OVER (PARTITION BY {', '.join([group_col, *(f'kind.{field}' for field in fields)])})"


def _add_group_totals(counts: DataFrame, group_col: str) -> DataFrame:
    """Add the group totals used to score each entry ``kind``. Expects one row per group and ``kind``."""

    def window_sum(measure: str, *fields: str) -> str:
        return f"double(sum({measure}) {_window_clause(group_col, *fields)})"

    return project(
        counts,
        *dict.fromkeys([group_col, "peers", "kind"]),
        **{
            f"{group_col}_same_{feature}": window_sum("entries", *given, feature)
            for feature, given in FEATURES.items()
        },
        **{
            f"{group_col}_any_{feature}": window_sum("entries", *given)
            for feature, given in FEATURES.items()
        },
        **{
            f"{group_col}_{moment}": window_sum(moment, *_SIZE_GROUP_FIELDS)
            for moment in _MOMENT_COLUMNS
        },
    )


def _build_account_baselines(entries: DataFrame) -> DataFrame:
    """Return account-level and peer group statistics for each account and entry ``kind``."""
    account_stats = summarize(
        entries,
        ["account", "peers", "kind"],
        entries="count(*)",
        sized="count(size)",
        size_sum="sum(size)",
        size_squares="sum(size * size)",
    )
    peer_stats = summarize(
        account_stats,
        ["peers", "kind"],
        **{measure: f"sum({measure})" for measure in ("entries", *_MOMENT_COLUMNS)},
    )
    mode_count_exprs = {
        f"peers_most_{feature}": f"max(peers_same_{feature}) {_window_clause('peers', *given)}"
        for feature, given in FEATURES.items()
    }
    peer_baselines = project(
        _add_group_totals(peer_stats, "peers"), "*", **mode_count_exprs
    )
    return join_dimension(
        _add_group_totals(account_stats, "account"), peer_baselines, ["peers", "kind"]
    ).drop("peers")


def _feature_surprisal_expr(feature: str) -> str:
    """Return SQL for the surprisal of the entry's value within its account, relative to the peer group's mode."""
    smoothed_count = f"account_same_{feature} - 1 + {PEER_WEIGHT} * peers_same_{feature} / peers_any_{feature}"
    probability = f"({smoothed_count}) / (account_any_{feature} - 1 + {PEER_WEIGHT})"
    return f"greatest(ln(peers_most_{feature} / peers_any_{feature}) - ln({probability}), 0)"


def _smoothed_moment_expr(moment: str, entry_contribution: str) -> str:
    """Return SQL for the account's leave-one-out mean of a moment, smoothed toward the peer group's mean."""
    smoothed_sum = f"account_{moment} - {entry_contribution} + {PEER_WEIGHT} * try_divide(peers_{moment}, peers_sized)"
    return f"(({smoothed_sum}) / (account_sized - 1 + {PEER_WEIGHT}))"


def score_unusual_entries(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per entry with the surprisal of its amount, type, currency and sign.

    ``score`` is the maximum of the four. For an unusual entry, ``reason`` names the component that produced it.
    """
    peer_groups = project(
        newest(accounts, ["account_number"], [AS_OF_DATE]),
        "account_number",
        peer_group="concat_ws(' ', account_type, currency)",
    )
    entries = materialize(
        project(
            join_dimension(transactions, peer_groups, ["account_number"]),
            *ENTRY_KEY,
            "transaction_code",
            "currency",
            "cash_amount",
            account="coalesce(account_number, '')",
            peers="coalesce(peer_group, 'unknown')",
            kind="(transaction_code AS type, currency, int(sign(cash_amount)) AS sign, is_cancelled AS flagged)",
            # Decimal sums don't depend on the order of addition, which keeps scores deterministic.
            size="CAST(ln(abs(cash_amount)) AS DECIMAL(7, 5))",
        )
    )
    mean = _smoothed_moment_expr("size_sum", "size")
    variance = f"greatest({_smoothed_moment_expr('size_squares', 'size * size')} - pow({mean}, 2), {MIN_VARIANCE})"
    squared_z_score = f"pow(size - {mean}, 2) / {variance}"
    surprisals = project(
        join_dimension(entries, _build_account_baselines(entries), ["account", "kind"]),
        *ENTRY_KEY,
        "transaction_code",
        "currency",
        "cash_amount",
        usual_amount=f"try_cast(exp({mean}) AS DECIMAL(18, 3))",
        amount_surprise=f"coalesce({DEGREES_OF_FREEDOM + 1} / 2 * log1p({squared_z_score} / {DEGREES_OF_FREEDOM}), 0)",
        **{
            f"{feature}_surprise": _feature_surprisal_expr(feature)
            for feature in FEATURES
        },
    )
    components = ("amount", *FEATURES)
    scored = project(
        surprisals,
        "*",
        score=f"greatest({', '.join(f'{component}_surprise' for component in components)})",
    )
    is_unusual = f"score >= {ANOMALY_THRESHOLD}"
    reasons = {
        component: f"{is_unusual} AND score = {component}_surprise"
        for component in components
    }
    return project(
        scored, "*", is_unusual=is_unusual, reason=first_matching_name(reasons)
    )


def unusual_entry_scores(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Score all journal entries against their account baselines to catch errors that rule-based checks miss."""
    tables = Snapshots(spark, data_dir, period.looking_back).each(
        TRANSACTIONS, ACCOUNTS
    )
    return score_unusual_entries(*tables).filter(period.covers(TRANSACTIONS.day_column))
