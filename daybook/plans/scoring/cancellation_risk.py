"""Scorecard model for the probability that a purchase or sale is cancelled.

Each feature of an entry, such as its adviser, adds points to the log-odds of cancellation. The points
come from the feature level's historical cancellation rate, shrunk towards the base rate to account for
sampling noise (empirical Bayes). Training is a single aggregation, and the points are stored as a table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from daybook.functions.sql import literal
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import ENTRY_KEY, TRANSACTIONS
from daybook.storage.scratch import materialize
from daybook.storage.warehouse import Warehouse

SCORECARD_TABLE = "models.cancellation_scorecard"

# Features that are available when an entry is booked.
FEATURES = {
    "adviser": "ia_code",
    "entry_type": "transaction_code",
    "currency": "currency",
    "size": "floor(2 * log10(1 + abs(cash_amount)))",
    "booking_hour": "time_sequencer DIV 3600",
    "backdated": "trade_date < process_date",
}


def _feature_level_expr(feature: str) -> str:
    return f"coalesce(concat('=', CAST({FEATURES[feature]} AS STRING)), 'missing')"


def train_scorecard(warehouse: Warehouse, entries: DataFrame) -> None:
    """Fit the scorecard on entries labelled by ``is_cancelled``, and save it with the base cancellation rate."""
    stack_args = ", ".join(
        f"{literal(feature)}, {_feature_level_expr(feature)}" for feature in FEATURES
    )
    unpivoted = entries.selectExpr(
        "is_cancelled", f"stack({len(FEATURES)}, {stack_args}) AS (trait, level)"
    )
    counts = materialize(
        summarize(
            unpivoted,
            ["trait", "level"],
            n="double(count(*))",
            k="count_if(is_cancelled)",
        )
    )
    base_rate = counts.selectExpr("coalesce(sum(k) / sum(n), 0)").collect()[0][0]
    rate_expr = literal(base_rate)
    variance_expr = literal(base_rate * (1 - base_rate))

    # Estimate each feature's between-level variance: the variation in observed rates beyond sampling noise.
    excess_variation = (
        f"sum(n * pow(k / n - {rate_expr}, 2)) - (count(*) - 1) * {variance_expr}"
    )
    variances = summarize(
        counts,
        ["trait"],
        spread=f"try_divide({excess_variation}, sum(n) - sum(n * n) / sum(n))",
    )
    informative_counts = counts.join(broadcast(variances.filter("spread > 0")), "trait")
    prior_weight = f"greatest({variance_expr} / spread, 1)"
    smoothed_rates = project(
        informative_counts,
        "*",
        shrunk=f"(k + {prior_weight} * {rate_expr}) / (n + {prior_weight})",
    )
    log_odds_ratio = f"CAST(ln(shrunk * (1 - {rate_expr})) - ln((1 - shrunk) * {rate_expr}) AS DECIMAL(9, 6))"
    scorecard = project(
        smoothed_rates, "trait", "level", entries="bigint(n)", points=log_odds_ratio
    )
    warehouse.commit(
        warehouse.rebuild(SCORECARD_TABLE, scorecard),
        marks={SCORECARD_TABLE: base_rate},
    )


def score_entries(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Add a ``risk`` column using the saved scorecard. Feature levels unseen in training add no points."""
    scorecard = warehouse.read(SCORECARD_TABLE)
    rate_expr = literal(float(warehouse.marks[SCORECARD_TABLE]))
    scored = project(
        entries,
        "*",
        **{f"{feature}_level": _feature_level_expr(feature) for feature in FEATURES},
    )
    for feature in FEATURES:
        feature_rows = scorecard.filter(f"trait = {literal(feature)}")
        points_lookup = project(
            feature_rows, **{f"{feature}_level": "level", f"{feature}_points": "points"}
        )
        scored = join_dimension(scored, points_lookup, [f"{feature}_level"])
    weight_expr = f"{rate_expr} * exp({' + '.join(f'coalesce({feature}_points, 0)' for feature in FEATURES)})"
    return project(
        scored,
        *entries.columns,
        risk=f"{weight_expr} / ({weight_expr} + (1 - {rate_expr}))",
    )


def cancellation_risk_scores(
    spark: SparkSession,
    data_dir: str,
    period: Period = INITIAL_PERIOD,
    warehouse: Warehouse | None = None,
    holdout_days: int = 7,
) -> DataFrame:
    """Score the purchases and sales in the period's last ``holdout_days`` days, after training on the earlier ones."""
    warehouse = warehouse or Warehouse.in_scratch(spark)
    transactions = Snapshots(spark, data_dir, period).rows(TRANSACTIONS)
    labelled = materialize(
        transactions.filter(
            "transaction_code IN ('BUY', 'SEL') AND is_cancelled IS NOT NULL"
        )
    )
    is_holdout = f"process_date > {literal(period.end - timedelta(holdout_days))}"
    train_scorecard(warehouse, labelled.filter(f"NOT {is_holdout}"))
    return score_entries(warehouse, labelled.filter(is_holdout)).select(
        *ENTRY_KEY, "is_cancelled", "risk"
    )
