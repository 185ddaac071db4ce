"""Date parameters for a run. Jobs never derive them from the system clock, so reruns are deterministic."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from daybook.functions.sql import literal


@dataclass(frozen=True)
class Period:
    """The inclusive date range from ``start`` to ``end`` that a run processes.

    ``today`` is the reference date for resolving two-digit years and detecting future dates. ``cutover`` is
    the first date the warehouse covers, so the reversal of an older entry may have no matching original.
    """

    start: date
    end: date
    today: date
    cutover: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def covers(self, column: str) -> str:
        """Return a SQL predicate that is true when the date in ``column`` falls within the period."""
        return (
            f"({column} >= {literal(self.start)} AND {column} <= {literal(self.end)})"
        )

    def between(self, start: date, end: date) -> Period:
        return replace(self, start=start, end=end)

    @property
    def looking_back(self) -> Period:
        """The period extended back to the cutover date, for results that depend on earlier history."""
        return replace(self, start=min(self.start, self.cutover))


# The warehouse's initial backfill, and the default period for jobs.
INITIAL_PERIOD = Period(
    start=date(2026, 2, 17),
    end=date(2026, 3, 8),
    today=date(2026, 3, 9),
    cutover=date(2026, 2, 17),
)
