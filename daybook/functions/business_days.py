"""Business-day expressions. A business day is a weekday on which at least one of the two markets is open."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from daybook.functions.sql import is_in

LOOKBACK_DAYS = 31


def is_weekend(day: str) -> str:
    return f"(weekday({day}) >= 5)"


@dataclass(frozen=True)
class BusinessCalendar:
    """Builds business-day SQL expressions for any date, given the days on which both markets are closed."""

    closed_days: tuple[date, ...] = ()

    def is_closed(self, day: str) -> str:
        return is_in(day, self.closed_days)

    def is_business_day(self, day: str) -> str:
        return f"(NOT ({is_weekend(day)} OR {self.is_closed(day)}))"

    def previous_business_day(self, day: str) -> str:
        """Return the last business day before ``day``, or the previous day if the lookback window has none."""
        candidates = f"sequence(date_sub({day}, 1), date_sub({day}, {LOOKBACK_DAYS}))"
        latest_business_day = f"get(filter({candidates}, candidate -> {self.is_business_day('candidate')}), 0)"
        return f"coalesce({latest_business_day}, date_sub({day}, 1))"
