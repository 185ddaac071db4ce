"""Tests for casting rows with null and unparseable values. The malformed values are synthetic."""

import pytest
from pyspark.errors import PySparkException

from daybook.functions import vendor
from daybook.functions.notations import code_lookup
from daybook.operators.casting import Field, TypedCast
from daybook.operators.frames import create_local_dataframe
from tests.support import rows

FIELDS = [
    Field("code", vendor.INTEGER, on_null="error"),
    Field("kind", code_lookup(vendor.INTEGER, {1: "one", 2: "two"}), "code"),
    Field("level", vendor.INTEGER, on_null="default", default=0),
]


def cast(spark, *records):
    df = create_local_dataframe(
        spark,
        [(n, *record) for n, record in enumerate(records)],
        "n int, code string, level string",
    )
    return TypedCast(df, FIELDS, keep=["n"])


@pytest.fixture
def mixed(spark):
    return cast(spark, ("1", "3"), ("2", None), (None, "1"), ("9", "x"), ("y", "1"))


def test_every_row_is_either_accepted_or_rejected(mixed):
    assert rows(mixed.accepted()) == [(1, "one", 3, 0), (2, "two", 0, 1)]
    assert rows(mixed.rejected(), "n", "code", "__errors.source_column") == [
        (2, None, ["code"]),
        (3, "9", ["code", "level"]),
        (4, "y", ["code"]),
    ]


def test_default_does_not_replace_unparseable_value(mixed):
    assert rows(mixed.tolerant(), "n", "level") == [
        (0, 3),
        (1, 0),
        (2, 1),
        (3, None),
        (4, 1),
    ]


def test_error_reasons_describe_expected_value(mixed):
    assert rows(mixed.explained(), "n", "__errors.reason") == [
        (0, []),
        (1, []),
        (2, ["expected a value"]),
        (3, ["expected one of the codes 1, 2", "expected a whole number"]),
        (4, ["expected a whole number"]),
    ]


def test_strict_mode_raises_with_invalid_column_and_value(spark):
    assert cast(spark, ("1", None)).strict().count() == 1
    with pytest.raises(
        PySparkException, match='"source_column":"level".*"source_value":"x"'
    ):
        cast(spark, ("1", "x")).strict().count()


@pytest.mark.parametrize(
    "policy", [{"on_null": "skip"}, {"on_null": "default"}, {"default": 1}]
)
def test_invalid_null_policies_are_rejected(policy):
    with pytest.raises(ValueError):
        Field("level", vendor.INTEGER, **policy)


def test_each_value_is_parsed_once(spark):
    df = spark.range(10).selectExpr("string(id) AS amount")
    accepted_df = TypedCast(df, [Field("amount", vendor.CR_IS_POSITIVE)]).accepted()
    assert (
        accepted_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract")
        == 1
    )
