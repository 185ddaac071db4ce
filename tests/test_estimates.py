"""Test approximate aggregates against exact results, and scoring models against holdout data or injected anomalies."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pandas as pd

from daybook.operators.frames import create_local_dataframe
from daybook.operators.profile import profile_columns
from daybook.plans.audits.loads import approx_column_profile
from daybook.plans.reports.journal import estimate_cash_quantiles
from daybook.plans.scoring.cancellation_risk import cancellation_risk_scores
from daybook.plans.scoring.unusual_entries import score_unusual_entries
from daybook.plans.snapshots.build import Snapshots
from daybook.plans.snapshots.models import ACCOUNTS, TRANSACTIONS
from tests.support import PERIOD, rows, connect_duckdb


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[list(labels)].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_profile_has_exact_counts_and_approximate_distinct_counts(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS many",
        "IF(id % 2 = 0, '', NULL) AS blank",
        "string(NULL) AS absent",
        "'😀é' AS wide",
    )
    absent, blank, many, wide = rows(profile_columns(df, df.columns))
    assert (absent[2:], blank[2:], wide[2:]) == (
        (200_000, None, 0),
        (100_000, 0, 1),
        (0, 2, 1),
    )
    assert many[:4] == ("many", 200_000, 0, 6) and abs(many[4] - 200_000) < 10_000


def test_sample_profile_distinct_counts_are_within_five_percent(spark, sample):
    conn = connect_duckdb(sample("sf0.01"))
    for table, column, *counts, approx_distinct in approx_column_profile(
        spark, sample("sf0.01")
    ).collect():
        agg_exprs = "count(*), count(*) - count(v), max(length(v)), count(DISTINCT v)"
        *exact_counts, exact_distinct = conn.execute(
            f'SELECT {agg_exprs} FROM (SELECT "{column}" AS v FROM {table})'
        ).fetchone()
        assert counts == exact_counts and abs(approx_distinct - exact_distinct) <= max(
            2, 0.05 * exact_distinct
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    rng = random.Random(6)
    amounts_by_code = {
        "BUY": [
            Decimal(int(rng.lognormvariate(10, 2)) + 1) / 1000 for _ in range(60_000)
        ],
        "FEE": [Decimal("-9.950")] * 50 + [Decimal(0), None],
        None: [
            Decimal("999999999999999.998"),
            Decimal("-999999999999999.997"),
            Decimal("0.001"),
        ],
    }
    records = [
        (code, "CAD", amount, False)
        for code, amounts in amounts_by_code.items()
        for amount in amounts
    ]
    schema = "transaction_code string, currency string, cash_amount decimal(18,3), is_cancelled_effective boolean"
    actual = estimate_cash_quantiles(
        create_local_dataframe(
            spark, [*records, ("FEE", "CAD", Decimal(99), True)], schema
        )
    ).collect()
    assert len(actual) == len(amounts_by_code)
    for code, _, entry_count, *estimates, max_amount in actual:
        amounts = sorted(abs(amount) for amount in amounts_by_code[code] if amount)
        assert (entry_count, max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low_rank = bisect_left(amounts, estimate)
            high_rank = bisect_right(amounts, estimate)
            assert (
                low_rank < high_rank
                and low_rank <= (quantile + 0.005) * entry_count
                and high_rank >= (quantile - 0.005) * entry_count
            )


def test_cancellation_risk_holdout_auc_is_near_or_above_adviser_baseline(spark, sample):
    scored_pdf = cancellation_risk_scores(spark, sample("sf0.1")).toPandas()
    journal_df = Snapshots(spark, sample("sf0.1"), PERIOD).rows(TRANSACTIONS)
    labelled_df = journal_df.where(
        "transaction_code IN ('BUY', 'SEL') AND is_cancelled IS NOT NULL"
    )
    entries_pdf = labelled_df.selectExpr(
        "ia_code", "is_cancelled", "process_date >= '2026-03-02' AS later"
    ).toPandas()
    train_pdf = entries_pdf[~entries_pdf.later]
    holdout_pdf = entries_pdf[entries_pdf.later]
    baseline = holdout_pdf.ia_code.map(
        train_pdf.groupby("ia_code").is_cancelled.mean()
    ).fillna(train_pdf.is_cancelled.mean())
    assert len(scored_pdf) == len(holdout_pdf) and scored_pdf.risk.between(0, 1).all()
    assert (
        roc_auc(scored_pdf.risk, scored_pdf.is_cancelled)
        > roc_auc(baseline, holdout_pdf.is_cancelled) - 0.01
    )


def test_injected_booking_errors_get_highest_anomaly_scores(spark, sample):
    journal_df, accounts_df = Snapshots(spark, sample("sf0.01"), PERIOD).each(
        TRANSACTIONS, ACCOUNTS
    )
    # Inject synthetic errors: about 1% of entries have their amount multiplied by 1000 or their sign flipped.
    bucket_expr = (
        "IF(cash_amount <> 0, pmod(hash(journal_reference_number, sequencer), 200), 9)"
    )
    corrupted_df = journal_df.selectExpr(
        "* EXCEPT (cash_amount)",
        f"cash_amount * CASE {bucket_expr} WHEN 0 THEN 1000 WHEN 1 THEN -1 ELSE 1 END AS cash_amount",
    )
    scored_pdf = (
        score_unusual_entries(corrupted_df, accounts_df)
        .selectExpr("score", "is_unusual", f"{bucket_expr} AS draw")
        .toPandas()
    )
    assert len(scored_pdf) == journal_df.count() and scored_pdf.score.ge(0).all()
    for error_bucket, min_auc in ((0, 0.95), (1, 0.85)):
        eval_pdf = scored_pdf[(scored_pdf.draw == error_bucket) | (scored_pdf.draw > 1)]
        assert roc_auc(eval_pdf.score, eval_pdf.draw == error_bucket) > min_auc
    assert scored_pdf[scored_pdf.draw > 1].is_unusual.mean() < 0.05
