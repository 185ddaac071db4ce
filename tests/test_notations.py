"""Tests for parsing strings into typed values. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from daybook.functions import notations, vendor
from daybook.functions.sql import literal
from daybook.operators.frames import create_local_dataframe
from tests.support import PERIOD

INVALID = "bad"
PAST_SHORT, PAST_LONG = vendor.past_date_parsers(PERIOD.today)

CASES = {
    "account": (
        vendor.ACCOUNT,
        {" 123-4567-q ": "1234567Q", " - ": None, "": None, "\t1": "\t1"},
    ),
    "cusip": (vendor.CUSIP, {" abc ": "ABC", " ": "", "straße": "STRASSE"}),
    "number": (
        vendor.NUMBER,
        {
            "0.": "0.000",
            ".5": "0.500",
            " -3 ": "-3.000",
            "1e3": "1000.000",
            "1,234.5": "1234.500",
            "+2": "2.000",
        }
        | {
            "1.0005": "1.001",
            "-1.0005": "-1.001",
            "-0.0004": "0.000",
            "999999999999999.999": "999999999999999.999",
        }
        | dict.fromkeys(
            [
                "",
                " ",
                ".",
                "1e15",
                "1 2",
                "\t1",
                "1\n",
                "١٢",
                "$1",
                "1.2.3",
                "NaN",
                "1d",
                "1e99999",
            ],
            INVALID,
        ),
    ),
    "integer": (
        vendor.INTEGER,
        {
            "007": "7",
            " 1,000 ": "1000",
            "12.5": "13",
            "-12.5": "-13",
            "1e3": "1000",
            "0.4996": "0",
        }
        | {"9223372036854775807": "9223372036854775807"}
        | dict.fromkeys(["", "9223372036854775808", "1O1", "٣"], INVALID),
    ),
    "CR is positive": (
        vendor.CR_IS_POSITIVE,
        {
            "1,000.50CR": "1000.500",
            "1,000.50": "-1000.500",
            " 5 CR ": "5.000",
            "-5": "5.000",
            "5cr": INVALID,
            "CR": INVALID,
        },
    ),
    "CR is negative": (
        vendor.CR_IS_NEGATIVE,
        {"5CR": "-5.000", "5": "5.000", "CR5": INVALID, "5CRCR": INVALID},
    ),
    "leading CR": (
        vendor.LEADING_CR_IS_NEGATIVE,
        {"CR5": "-5.000", "5": "5.000", "5CR": INVALID},
    ),
    "minus is positive": (
        vendor.MINUS_IS_POSITIVE,
        {"5-": "5.000", "5": "-5.000", "0.": "0.000"},
    ),
    "minus is negative": (
        vendor.MINUS_IS_NEGATIVE,
        {"5-": "-5.000", "5": "5.000", "-5-": "5.000", "-": INVALID},
    ),
    "leading minus": (notations.decimal(prefix="-"), {"-5": "-5.000", "5": "5.000"}),
    "mark without a sign": (
        notations.decimal(suffix="CR", negate="never", any_case=True),
        {"12.50": "12.500", "12.50CR": "12.500", "12.50cr": "12.500"},
    ),
    "mark that looks like a pattern": (
        notations.decimal(suffix="%."),
        {"5%.": "-5.000", "5%x": INVALID},
    ),
    "flag": (
        vendor.FLAG,
        {
            " yes ": "true",
            "T": "true",
            "n": "false",
            "False": "false",
            "?": INVALID,
            "": INVALID,
        },
    ),
    "only true words": (
        notations.boolean(["a"], []),
        {" A": "true", "anything": "false"},
    ),
    "only false words": (
        notations.boolean([], ["no"]),
        {"NO": "false", "anything": "true"},
    ),
    "no words": (
        notations.boolean([], []),
        {"1": "true", "false": "false", "maybe": INVALID},
    ),
    "currency": (
        vendor.CURRENCY,
        {"c ": "CAD", "F": "UNKNOWN", "Y": "JPY", "CAD": INVALID},
    ),
    "exact code": (
        notations.code_lookup(vendor.TEXT, vendor.RESTRICTION_EFFECTS),
        {"W": "Warning", "w": INVALID, "W ": INVALID},
    ),
    "first piece": (
        notations.delimited_part(1),
        {"MBY - BUY-MANAGED": "MBY", "-": "", "MBY": INVALID},
    ),
    "second piece": (
        notations.delimited_part(2),
        {"MBY - BUY-MANAGED": "BUY", "a-": "", "MBY": INVALID},
    ),
    "short date": (
        vendor.SHORT_DATE,
        {"1/2/68": "2068-01-02", " 01/02/69 ": "1969-01-02", "02/29/00": "2000-02-29"}
        | dict.fromkeys(
            [
                "02/29/26",
                "13/01/26",
                "01/27/2026",
                "2026-01-27",
                "  /  /  ",
                "1/2/26\n",
                "1/2/6",
                "",
            ],
            INVALID,
        ),
    ),
    "long date": (
        vendor.LONG_DATE,
        {
            "12/31/2099": "2099-12-31",
            "1/1/0001": "0001-01-01",
            "1/1/0000": INVALID,
            "1/1/26": INVALID,
        },
    ),
    "past short date": (
        PAST_SHORT,
        {"03/09/31": "2031-03-09", "03/10/31": "1931-03-10", "01/02/75": "1975-01-02"},
    ),
    "past long date": (
        PAST_LONG,
        {"03/09/2031": "2031-03-09", "02/29/2032": "1932-02-29"},
    ),
    "formatted date": (
        notations.formatted_date("dd.MM.yy"),
        {"02.01.69": "1969-01-02", "31.02.26": INVALID},
    ),
    "loose date": (
        notations.inferred_date(PERIOD.today),
        {
            "20260127": "2026-01-27",
            "01/27/2026": "2026-01-27",
            "260131": "2026-01-31",
            "270131": "1927-01-31",
        }
        | {
            "03/02/26": "2003-02-26",
            "12/31/25": "2025-12-31",
            "2026-1-5": "2026-01-05",
            "2026-11-5": "2026-11-05",
        }
        | dict.fromkeys(["00000101", "99999999", "soon", "2026", ""], INVALID),
    ),
    "pivot years": (
        notations.inferred_date(PERIOD.today, "pivot"),
        {"250131": "2025-01-31", "260131": "1926-01-31"},
    ),
    "future years": (
        notations.inferred_date(PERIOD.today, "prefer_future"),
        {"260131": "2026-01-31", "250131": "2125-01-31", "000229": INVALID},
    ),
    "short text": (
        notations.text("lower", max_length=3),
        {" ABC ": "abc", "ABCD": INVALID},
    ),
    "null words": (
        vendor.NUMBER.with_null_words(["", "n/a"]),
        {" N/A ": None, " ": None, "1": "1.000", "NA": INVALID},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_parser_returns_expected_values(spark, case):
    parser, expected = CASES[case]
    raw_df = create_local_dataframe(
        spark, [(text,) for text in [None, *expected]], "raw string"
    )
    is_invalid_expr = parser.is_bad("raw", parser.parse("raw"))
    parsed_df = raw_df.selectExpr(
        "raw", f"IF({is_invalid_expr}, '{INVALID}', string({parser.read('raw')}))"
    )
    assert dict(parsed_df.collect()) == {None: None, **expected}


@pytest.mark.parametrize(
    "build",
    [
        lambda: notations.boolean(["y", "A"], ["a"]),
        lambda: notations.decimal(prefix="-", suffix="CR"),
        lambda: notations.decimal(suffix="CR", negate="sometimes"),
        lambda: notations.inferred_date(PERIOD.today, "nearest"),
        lambda: notations.text("title"),
    ],
)
def test_invalid_parser_options_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_past_date_parser_accepts_leap_day_as_reference_date(spark):
    short_date_parser, _ = vendor.past_date_parsers(date(2028, 2, 29))
    assert spark.sql(f"SELECT {short_date_parser.read(literal('03/01/33'))}").first()[
        0
    ] == date(1933, 3, 1)


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "tab\tand\nbreak",
        "${spark.app.name}",
        "é",
        5,
        True,
        0.25,
        Decimal("1.5"),
        None,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
