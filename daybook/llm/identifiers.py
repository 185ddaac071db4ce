"""Spark SQL expressions that detect email addresses, IP addresses, card numbers and phone numbers in text.

The patterns use possessive quantifiers and never retry from inside a run of characters that failed to match.
They match the same text as the naive patterns, but in linear time and constant stack space for any input length.
"""

from __future__ import annotations

from typing import NamedTuple

from daybook.functions.sql import literal
from daybook.llm.expressions import let, prefix_scan


class Detector(NamedTuple):
    """A regex ``pattern`` with a SQL predicate ``valid`` on ``m.value``. Texts that fail the ``clue`` prefilter are skipped."""

    kind: str
    clue: str
    pattern: str
    valid: str


_DIGITS_SQL = "regexp_replace(m.value, '[^0-9]', '')"

# Luhn checksum: double every second digit from the right and sum all resulting digits. The total must be divisible by 10.
_LUHN_TERMS_SQL = "transform(split(reverse(digits), ''), (d, i) -> IF(i % 2 = 0, int(d), 2 * int(d) - IF(d > '4', 9, 0)))"
_LUHN_CHECK_SQL = (
    f"aggregate({_LUHN_TERMS_SQL}, 0, (total, term) -> total + term) % 10 = 0"
)

DETECTORS = (
    Detector(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "TRUE",
    ),
    Detector(
        "ip",
        "has_digits",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(m.value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, FALSE))",
    ),
    Detector(
        "card",
        "has_digits",
        r"[0-9](?:[ -]?[0-9])++",
        let(
            f"length(digits) BETWEEN 14 AND 19 AND {_LUHN_CHECK_SQL}",
            digits=_DIGITS_SQL,
        ),
    ),
    Detector(
        "phone",
        "contains(text, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
)

# Cheap, null-safe prefilter with no false negatives. Checks for an at sign, four dot-separated numbers or ten digits.
_DIGIT_RUN_PATTERN = r"[0-9](?:(?:\.[0-9]++){3}|(?:[ ().-]*+[0-9]){9})"
IDENTIFIER_PREFILTER_SQL = (
    f"((contains(text, '@') OR text RLIKE {literal(_DIGIT_RUN_PATTERN)}) IS TRUE)"
)


def regex_matches(pattern: str) -> str:
    """Return SQL for the leftmost non-overlapping matches in ``text``, each a ``value`` with code point ``start`` and ``end``."""
    matches_with_offsets = let(
        "transform(found, (own, i) -> struct(ends[i + 1] - length(own) AS start, ends[i + 1] AS end, own AS value))",
        gaps=f"split(text, {literal(pattern)})",
        ends=prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))"
        ),
    )
    return let(
        f"IF(size(found) = 0, array(), {matches_with_offsets})",
        found=f"regexp_extract_all(text, {literal(pattern)}, 0)",
    )


def identifier_spans() -> str:
    """Return SQL for the valid matches of all detectors in ``text``, sorted by ``start`` and then detector ``rank``.

    ``entity`` is the normalised identifier, which is the same regardless of case or formatting.
    """

    def build_detector_sql(rank: int, detector: Detector) -> str:
        entity_sql = (
            _DIGITS_SQL if detector.kind in ("card", "phone") else "lower(m.value)"
        )
        span_sql = f"struct(m.start AS start, {rank} AS rank, m.end AS end, '{detector.kind}' AS kind, {entity_sql} AS entity)"
        valid_matches_sql = (
            f"filter({regex_matches(detector.pattern)}, m -> {detector.valid})"
        )
        return f"IF({detector.clue}, transform({valid_matches_sql}, m -> {span_sql}), array())"

    span_arrays_sql = ", ".join(
        build_detector_sql(rank, detector) for rank, detector in enumerate(DETECTORS)
    )
    return let(
        f"sort_array(concat({span_arrays_sql}))", has_digits="text RLIKE '[0-9]'"
    )
