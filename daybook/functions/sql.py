"""Helpers for building Spark SQL expression strings.

Wide projections use SQL strings because a single ``selectExpr`` needs only a few JVM calls,
whereas the same projection built from ``Column`` objects needs thousands.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

_ESCAPES = str.maketrans(
    {"\\": "\\\\", "'": "\\'", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain spaces or dots."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int() | Decimal():
            return str(value).upper()
        case float():
            return f"{value!r}D"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Escape ${name} to prevent Spark's variable substitution.
            return "'" + value.translate(_ESCAPES).replace("${", "$\\u007b") + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def literal_list(values: Iterable[object]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def is_in(value: str, allowed: Iterable[object]) -> str:
    """Return an ``IN`` predicate for ``value``, or ``FALSE`` if ``allowed`` is empty."""
    literals = literal_list(allowed)
    return f"({value} IN ({literals}))" if literals else "FALSE"


def map_codes(value: str, mapping: Mapping[object, object]) -> str:
    """Look up ``value`` in a small code mapping. Unmapped values return null."""
    entries = literal_list(item for entry in mapping.items() for item in entry)
    return f"try_element_at(map({entries}), {value})"


def all_matching_names(conditions: Mapping[str, str]) -> str:
    """Return an array expression of the names whose condition is true, preserving their order."""
    names = ", ".join(
        f"IF({condition}, {literal(name)}, '')"
        for name, condition in conditions.items()
    )
    return f"array_remove(array({names}), '')"


def first_matching_name(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return a ``CASE`` expression for the first name whose condition is true, defaulting to ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def total(amount: str, precision: int = 28) -> str:
    """Return an aggregate that sums ``amount`` as a decimal with scale 3, or 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL({precision}, 3))"
