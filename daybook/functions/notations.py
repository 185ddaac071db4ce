"""Parsers for the vendor's text formats for numbers, dates, flags and codes.

Parsers never raise on bad data. Invalid text parses to null, which the parser can distinguish from a
missing value. ``daybook.operators.casting`` decides how to handle the affected row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Literal

from daybook.functions.sql import literal, literal_list, map_codes

# Accepted true and false values in the vendor's flag columns.
TRUE_WORDS = ("T", "TRUE", "Y", "YES")
FALSE_WORDS = ("F", "FALSE", "N", "NO")

# POSIX convention for two-digit years: 00-68 are 20xx and 69-99 are 19xx.
LAST_POSIX_DAY = date(2068, 12, 31)

# Spark's built-in casts also accept tabs and non-ASCII digits, so validate against these patterns first.
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?0*\d{1,4})?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])"


@dataclass(frozen=True)
class TextParser:
    """Parser for one text format, defined by functions that transform SQL expressions.

    ``parse`` does the expensive work and returns null for invalid text. ``finish`` post-processes the
    parsed value and the raw text, and can reference either repeatedly at no extra cost. ``expects``
    describes valid input, or is None if all input is valid. ``null_words`` are treated as missing values.
    ``settings`` holds the parser's configuration, which is included in error records.
    """

    type_name: str
    parse: Callable[[str], str] = lambda raw: raw
    expects: str | None = None
    finish: Callable[[str, str], str] = lambda parsed, raw: parsed
    null_words: tuple[str, ...] = ()
    settings: Mapping[str, object] = field(default_factory=dict, compare=False)

    def read(self, raw: str) -> str:
        """Return an expression for the typed value of ``raw``, which is null if it is missing or invalid."""
        return self.finish(self.parse(raw), raw)

    def is_bad(self, raw: str, parsed: str) -> str:
        """Return a non-nullable predicate that is true if ``raw`` has a value that failed to parse."""
        if self.expects is None:
            return "FALSE"
        null_word_filter = (
            f" AND {_trim_upper(raw)} NOT IN ({literal_list(self.null_words)})"
            if self.null_words
            else ""
        )
        return f"({parsed} IS NULL AND {raw} IS NOT NULL{null_word_filter})"

    def with_null_words(self, words: Sequence[str]) -> TextParser:
        """Return a parser that also treats ``words`` as missing values, ignoring case and surrounding spaces."""
        if not words:
            return self
        upper_words = tuple(word.upper() for word in words)
        return replace(
            self,
            parse=lambda raw: f"IF({_trim_upper(raw)} IN ({literal_list(upper_words)}), NULL, {self.parse(raw)})",
            null_words=upper_words,
            settings={**self.settings, "null_words": upper_words},
        )


def _trim_upper(raw: str) -> str:
    return f"upper(trim({raw}))"


def text(
    case: Literal["keep", "upper", "lower"] = "keep", max_length: int | None = None
) -> TextParser:
    """Build a parser that trims text and applies ``case``. Text longer than ``max_length`` is invalid."""
    if case not in ("keep", "upper", "lower"):
        raise ValueError(f"unknown case {case!r}")

    def parse(raw: str) -> str:
        value = f"trim({raw})" if case == "keep" else f"{case}(trim({raw}))"
        return (
            value
            if max_length is None
            else f"IF(length({value}) <= {max_length}, {value}, NULL)"
        )

    expects = None if max_length is None else f"at most {max_length} characters"
    return TextParser(
        "string", parse, expects, settings={"case": case, "max_length": max_length}
    )


def decimal(
    *,
    prefix: str = "",
    suffix: str = "",
    negate: Literal["marked", "unmarked", "never"] = "marked",
    any_case: bool = False,
    precision: int = 18,
    scale: int = 3,
) -> TextParser:
    """Build a parser for decimals with optional thousands separators and sign marker, such as ``1,250.00CR``.

    ``negate`` selects which values are negated: those with the marker, those without it, or none.
    """
    if prefix and suffix:
        raise ValueError("a number has one sign mark: a prefix or a suffix")
    if negate not in ("marked", "unmarked", "never"):
        raise ValueError(f"unknown sign rule {negate!r}")
    marker = prefix or suffix
    marker_pattern = f"(?{'i' if any_case else ''}:{re.escape(marker)})? *"
    pattern = rf"^ *{marker_pattern if prefix else ''}({_NUMBER_PATTERN}) *{marker_pattern if suffix else ''}\z"

    def parse(raw: str) -> str:
        digits = f"regexp_extract(replace({raw}, ','), {literal(pattern)}, 1)"
        return f"try_cast({digits} AS DECIMAL({precision}, {scale}))"

    def apply_sign(parsed: str, raw: str) -> str:
        if not marker or negate == "never":
            return parsed
        cleaned = f"trim(replace({raw}, ','))"
        marker_expr = literal(marker)
        if any_case:
            cleaned = f"upper({cleaned})"
            marker_expr = f"upper({marker_expr})"
        has_marker = (
            f"{'startswith' if prefix else 'endswith'}({cleaned}, {marker_expr})"
        )
        return f"IF({has_marker} = {literal(negate == 'marked')}, -{parsed}, {parsed})"

    expects = f"a number of at most {precision - scale} whole digits" + (
        f", marked {marker!r} or not" if marker else ""
    )
    sign_settings = (
        {"prefix": prefix, "suffix": suffix, "negate": negate, "any_case": any_case}
        if marker
        else {}
    )
    return TextParser(
        "decimal",
        parse,
        expects,
        apply_sign,
        settings={"precision": precision, "scale": scale, **sign_settings},
    )


def integer() -> TextParser:
    """Build a parser that accepts any decimal format and rounds to the nearest bigint."""
    decimal_parser = decimal(precision=19, scale=0)

    def parse(raw: str) -> str:
        return f"IF({raw} RLIKE '[^0-9]', try_cast({decimal_parser.parse(raw)} AS BIGINT), try_cast({raw} AS BIGINT))"

    return TextParser("integer", parse, "a whole number", settings={"bits": 64})


def boolean(
    true_words: Sequence[str] = TRUE_WORDS, false_words: Sequence[str] = FALSE_WORDS
) -> TextParser:
    """Build a parser for boolean flags, ignoring case and surrounding spaces.

    If only one word list is non-empty, all other text maps to the opposite value. If both are empty, use Spark's cast.
    """
    true_values = [word.upper() for word in true_words]
    false_values = [word.upper() for word in false_words]
    if overlap := sorted(set(true_values) & set(false_values)):
        raise ValueError(f"{', '.join(overlap)} cannot mean both true and false")
    word_to_bool = dict.fromkeys(true_values, True) | dict.fromkeys(false_values, False)
    make_parser = partial(
        TextParser,
        "boolean",
        settings={"true_words": true_values, "false_words": false_values},
    )
    if not word_to_bool:
        return make_parser(lambda raw: f"try_cast({raw} AS BOOLEAN)", "true or false")
    if true_values and false_values:
        return make_parser(
            lambda raw: map_codes(_trim_upper(raw), word_to_bool),
            f"one of {', '.join(word_to_bool)}",
        )
    return make_parser(
        lambda raw: f"({_trim_upper(raw)} {'IN' if true_values else 'NOT IN'} ({literal_list(word_to_bool)}))"
    )


def code_lookup(code_parser: TextParser, labels: Mapping[object, str]) -> TextParser:
    """Build a parser that maps codes to labels. Unknown codes are invalid."""
    expects = f"one of the codes {', '.join(str(key) for key in labels)}"
    return TextParser(
        "string",
        lambda raw: map_codes(code_parser.read(raw), labels),
        expects,
        settings={"codes": list(labels)},
    )


def delimited_part(
    position: int, part_parser: TextParser | None = None, delimiter: str = "-"
) -> TextParser:
    """The trimmed piece at ``position`` of text like ``BUY - PURCHASE``, read further by ``then``."""
    inner_parser = part_parser or TextParser("string")

    def parse(raw: str) -> str:
        # Unlike split_part, substring_index compiles no regex. Padding makes an out-of-range part empty.
        leading_parts = f"substring_index(concat({raw}, {literal(delimiter * position)}), {literal(delimiter)}, {position})"
        part = f"trim(substring_index({leading_parts}, {literal(delimiter)}, -1))"
        return f"IF(contains({raw}, {literal(delimiter)}), {inner_parser.read(part)}, NULL)"

    settings = {**inner_parser.settings, "delimiter": delimiter}
    return TextParser(
        inner_parser.type_name,
        parse,
        f"a code and a label separated by {delimiter!r}",
        settings=settings,
    )


def month_day_year(
    year_digits: Literal[2, 4], latest: date | None = None
) -> TextParser:
    """Build a parser for dates like ``3/17/26`` or ``3/17/2026``. Dates after ``latest`` shift back 100 years."""
    if year_digits == 2:
        year_pattern, iso_template, latest = (
            r"\d\d",
            "20$3-$1-$2",
            min(latest or LAST_POSIX_DAY, LAST_POSIX_DAY),
        )
    else:
        year_pattern, iso_template = _YEAR_PATTERN, "$3-$1-$2"
    # Any other format matches the second alternative, which leaves the groups empty so the cast returns null.
    pattern = rf"(?s)^(?: *(\d\d?)/(\d\d?)/({year_pattern}) *\z|.*)"
    return TextParser(
        "date",
        lambda raw: f"try_cast(regexp_replace({raw}, {literal(pattern)}, '{iso_template}') AS DATE)",
        f"a date written month/day/year with a year of {year_digits} digits",
        lambda parsed, raw: _adjust_century(parsed, latest),
        settings={"format": f"M/d/{'y' * year_digits}", "latest": latest},
    )


def formatted_date(date_format: str, latest: date | None = None) -> TextParser:
    """Build a parser for a Spark datetime pattern. Dates after ``latest`` shift back 100 years."""
    if "yyy" not in date_format:
        latest = min(latest or LAST_POSIX_DAY, LAST_POSIX_DAY)
    return TextParser(
        "date",
        lambda raw: f"try_to_date(trim({raw}), {literal(date_format)})",
        f"a date written {date_format}",
        lambda parsed, raw: _adjust_century(parsed, latest),
        settings={"format": date_format, "latest": latest},
    )


def _adjust_century(day: str, latest: date | None) -> str:
    return (
        day
        if latest is None
        else f"IF({day} > {literal(latest)}, add_months({day}, -1200), {day})"
    )


def inferred_date(
    today: date,
    years: Literal["pivot", "prefer_past", "prefer_future"] = "prefer_past",
    pivot: int = 25,
) -> TextParser:
    """Build a parser that infers the date format from the digits, trying year-first and then year-last.

    ``years`` selects the 100-year window for two-digit years: ending at ``pivot`` in the current
    century, ending in the current year, or starting in the current year.
    """
    start_years = {
        "pivot": today.year // 100 * 100 + pivot - 99,
        "prefer_past": today.year - 99,
        "prefer_future": today.year,
    }
    if years not in start_years or not 0 <= pivot <= 99:
        raise ValueError(
            f"unknown rule for two-digit years: {years!r} with pivot {pivot}"
        )
    start_year = start_years[years]

    def expand_year(year_pos: int) -> str:
        return f"{start_year} + pmod(int(substr(digits, {year_pos}, 2)) - {start_year}, 100)"

    def try_format(pattern: str, year_expr: str, month_pos: int) -> str:
        iso_date = f"concat({year_expr}, '-', substr(digits, {month_pos}, 2), '-', substr(digits, {month_pos + 2}, 2))"
        return f"IF(digits RLIKE {literal(f'^{pattern}$')}, try_cast({iso_date} AS DATE), NULL)"

    candidates = (
        try_format(_YEAR_PATTERN + _MONTH_DAY_PATTERN, "substr(digits, 1, 4)", 5),
        try_format(_MONTH_DAY_PATTERN + _YEAR_PATTERN, "substr(digits, 5, 4)", 1),
        try_format(r"\d\d" + _MONTH_DAY_PATTERN, expand_year(1), 3),
        try_format(_MONTH_DAY_PATTERN + r"\d\d", expand_year(5), 1),
    )
    unpadded_iso_pattern = literal(rf"^ *{_YEAR_PATTERN}-\d\d?-\d\d? *\z")

    def parse(raw: str) -> str:
        digits = f"regexp_replace({raw}, '[^0-9]', '')"
        date_from_digits = f"transform(array({digits}), digits -> coalesce({', '.join(candidates)}))[0]"
        return f"coalesce({date_from_digits}, IF({raw} RLIKE {unpadded_iso_pattern}, try_cast({raw} AS DATE), NULL))"

    expects = "a date of six or eight digits, or written year-month-day"
    return TextParser(
        "date", parse, expects, settings={"years": years, "first_year": start_year}
    )


def first_matching(*parsers: TextParser) -> TextParser:
    """Build a parser that tries ``parsers`` in order and returns the first non-null result."""
    return TextParser(
        parsers[0].type_name,
        lambda raw: f"coalesce({', '.join(parser.read(raw) for parser in parsers)})",
        ", or ".join(parser.expects or "any text" for parser in parsers),
        settings={"either": [parser.settings for parser in parsers]},
    )
