"""Text parsers and code mappings for the vendor's extracts."""

from __future__ import annotations

import calendar
from datetime import date

from daybook.functions import notations
from daybook.functions.notations import TextParser

# Mappings from vendor codes to labels.
CURRENCIES = {
    "A": "AUD",
    "C": "CAD",
    "D": "UNKNOWN",
    "E": "EUR",
    "F": "UNKNOWN",
    "U": "USD",
    "Y": "JPY",
}
STATUSES = {"A": "ACTIVE", "C": "CLOSED", "D": "DELETED", "P": "PROSPECTIVE"}
ACCOUNT_TYPES = {
    0: "Cash",
    1: "COD",
    2: "Margin-Long",
    3: "Margin-Short",
    4: "Client-Name",
    9: "Prospect",
}
PORTFOLIO_TYPES = {"M": "Managed", "S": "SMA", "F": "Fee-Based", "O": "Other"}
RECIPIENT_TYPES = {
    0: "Other",
    1: "Individual",
    2: "Joint",
    3: "Corporate",
    4: "Association/Trust",
    5: "Government",
    6: "Charity",
}
EMPLOYEE_TYPES = {
    "N": "Non-Professional",
    "Y": "Employee",
    "P": "Non-Employee Professional",
}
NON_RESIDENT_TAX = {
    0: "Resident",
    1: "Non-Resident",
    2: "Non-Resident Exempt",
    3: "Additional",
    4: "Unknown",
}
RESTRICTION_EFFECTS = {"W": "Warning", "E": "Error"}

TEXT = TextParser("string")
UPPER_TEXT = notations.text("upper")
CUSIP = UPPER_TEXT
ACCOUNT = TextParser(
    "string", lambda raw: f"nullif(upper(trim(replace({raw}, '-'))), '')"
)
FLAG = notations.boolean()
CURRENCY = notations.code_lookup(UPPER_TEXT, CURRENCIES)
STATUS = notations.code_lookup(UPPER_TEXT, STATUSES)

INTEGER = notations.integer()
NUMBER = notations.decimal()
CR_IS_POSITIVE = notations.decimal(suffix="CR", negate="unmarked")
CR_IS_NEGATIVE = notations.decimal(suffix="CR")
LEADING_CR_IS_NEGATIVE = notations.decimal(prefix="CR")
MINUS_IS_POSITIVE = notations.decimal(suffix="-", negate="unmarked")
MINUS_IS_NEGATIVE = notations.decimal(suffix="-")

SHORT_DATE = notations.month_day_year(2)
LONG_DATE = notations.month_day_year(4)


def past_date_parsers(
    today: date, years_ahead: int = 5
) -> tuple[TextParser, TextParser]:
    """Return two-digit-year and four-digit-year parsers for past dates, such as birth dates.

    Dates more than ``years_ahead`` years after ``today`` shift back 100 years.
    """
    cutoff_year = today.year + years_ahead
    cutoff_date = date(
        cutoff_year,
        today.month,
        min(today.day, calendar.monthrange(cutoff_year, today.month)[1]),
    )
    return notations.month_day_year(2, cutoff_date), notations.month_day_year(
        4, cutoff_date
    )
