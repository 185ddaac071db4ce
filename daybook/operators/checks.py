"""Data quality checks for audits. Each returns the violating rows, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.functions.sql import all_matching_names
from daybook.operators.frames import project, summarize
from daybook.operators.history import days_in_force
from daybook.operators.joins import join_dimension


def find_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in ``missing_fields``."""
    null_conditions = {name: f"{name} IS NULL" for name in required}
    return project(
        df.filter(" OR ".join(null_conditions.values())),
        "*",
        missing_fields=all_matching_names(null_conditions),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their row count in ``use_count``."""
    return summarize(df, keys, use_count="count(*)").filter("use_count > 1")


def find_orphans(
    children: DataFrame, parents: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return child rows with no matching parent. ``key_mapping`` maps child columns to parent columns.

    Rows with a null in any foreign key column are skipped. To require a parent on the same day,
    include the date columns in the mapping.
    """
    non_null_df = children.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key_mapping)
    )
    return join_dimension(
        non_null_df,
        project(parents, **key_mapping).distinct(),
        list(key_mapping),
        "left_anti",
    )


def find_orphan_versions(
    children: DataFrame,
    parents: DataFrame,
    key_mapping: Mapping[str, str],
    start: date,
    end: date,
) -> DataFrame:
    """Return each child version once per ``audit_date`` on which it has no effective parent version."""
    return find_orphans(
        days_in_force(children, start, end, "audit_date"),
        days_in_force(parents, start, end, "audit_date"),
        {**key_mapping, "audit_date": "audit_date"},
    )
