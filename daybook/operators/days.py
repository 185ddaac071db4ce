"""Date lookup tables. With one row per calendar day, they are small enough to collect and broadcast."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from daybook.operators.frames import create_local_dataframe


def collect_distinct_days(df: DataFrame, date_column: str) -> list[date]:
    """Collect the distinct non-null dates in a column, in ascending order."""
    return sorted(
        row[0]
        for row in df.select(date_column).distinct().collect()
        if row[0] is not None
    )


def with_neighbour_days(
    df: DataFrame, date_column: str, days: Sequence[date]
) -> DataFrame:
    """Add ``previous_day`` and ``next_day``, the dates adjacent to each row's date in the sorted ``days``."""
    neighbours = zip(days, [None, *days], [*days[1:], None])
    lookup_df = create_local_dataframe(
        df.sparkSession,
        neighbours,
        f"{date_column} date, previous_day date, next_day date",
    )
    return df.join(broadcast(lookup_df), date_column)


def with_nearest_days(
    df: DataFrame, date_column: str, possible_days: Sequence[date], days: Sequence[date]
) -> DataFrame:
    """Add ``day_on_or_before`` and ``day_on_or_after`` from the sorted ``days``, null where there is none.

    ``possible_days`` lists the dates that ``date_column`` can contain.
    """
    padded = [None, *days, None]
    nearest = [
        (d, padded[bisect_right(days, d)], padded[bisect_left(days, d) + 1])
        for d in possible_days
    ]
    lookup_df = create_local_dataframe(
        df.sparkSession,
        nearest,
        f"{date_column} date, day_on_or_before date, day_on_or_after date",
    )
    return df.join(broadcast(lookup_df), date_column, "left")
