"""Reconcile loaded rows with the typed table: how many are published, and why the rest are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, LOAD_KEY_COLUMNS
from daybook.functions.sql import first_matching_name
from daybook.operators.casting import FAILED_COLUMN, TypedCast
from daybook.operators.dedup import newest
from daybook.operators.frames import project, summarize
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.snapshots.models import TRANSACTIONS
from daybook.sources.tables import read_extract
from daybook.storage.scratch import materialize


def count_journal_row_outcomes(bronze: DataFrame, period: Period) -> DataFrame:
    """Count each journal load's rows by outcome. The outcome counts sum to ``rows_loaded``."""
    model = TRANSACTIONS
    exclusion_rules = {
        "outside_as_of": f"{period.covers(AS_OF_DATE)} IS NOT TRUE",
        "quarantined": FAILED_COLUMN,
        "outside_process": f"{period.covers(model.day_column)} IS NOT TRUE",
    }
    typed_df = TypedCast(
        bronze, model.fields(period.today), [*model.order, AS_OF_DATE]
    ).flagged()
    classified_df = materialize(
        project(
            typed_df,
            *model.grain,
            *model.order,
            fate=first_matching_name(exclusion_rules, otherwise="eligible"),
        )
    )
    latest_df = newest(
        classified_df.filter("fate = 'eligible'"), model.grain, model.order
    )
    return summarize(
        classified_df.select(*LOAD_KEY_COLUMNS, "fate").unionByName(
            project(latest_df, *LOAD_KEY_COLUMNS, fate="'published'")
        ),
        LOAD_KEY_COLUMNS,
        rows_loaded="count_if(fate <> 'published')",
        **{
            f"rows_{reason}": f"count_if(fate = '{reason}')"
            for reason in exclusion_rules
        },
        rows_published="count_if(fate = 'published')",
        rows_superseded="count_if(fate = 'eligible') - count_if(fate = 'published')",
    )


def bronze_row_lineage(
    spark: SparkSession, data_dir: str, period: Period = INITIAL_PERIOD
) -> DataFrame:
    """Trace each loaded journal file to the typed table."""
    return count_journal_row_outcomes(
        read_extract(spark, data_dir, TRANSACTIONS.source), period
    )
