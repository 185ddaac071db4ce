"""Test that operators return complete results and distribute work across tasks under key skew."""

import random
from collections import Counter

from daybook.operators.frames import create_local_dataframe, summarize
from daybook.operators.joins import join_dimension, split_by_bloom_filter
from daybook.operators.ordered import add_row_numbers, add_running_aggregates
from tests.support import get_executed_plan, rows

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def test_dimension_join_uses_skew_join_between_aggregations_on_join_key(
    spark, configure
):
    configure(SMALL_PARTITION_CONF)
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    dimension_df = summarize(
        spark.range(60_000).selectExpr("int(id) AS key"), ["key"], weight="count(*)"
    )
    totals_df = summarize(
        join_dimension(fact_df, dimension_df, ["key"]),
        ["key"],
        weight="sum(weight)",
        text="max(text)",
    )
    assert "skew=true" in get_executed_plan(totals_df)
    assert rows(totals_df, "sum(weight)") == [60_000]


def test_running_aggregates_match_with_and_without_slicing(spark):
    rng = random.Random(5)
    records = [
        (
            rng.choice(["hot"] * 5 + ["cold", None]),
            position,
            rng.choice([None, *range(-5, 9)]),
        )
        for position in range(300)
    ]
    df = create_local_dataframe(
        spark, records, "key string, at int, value int"
    ).selectExpr("*", "at DIV 7 AS part")

    def expected_row(key, position):
        values = [
            (row_position, value)
            for row_key, row_position, value in records
            if row_key == key and value is not None
        ]
        preceding = [value for row_position, value in values if row_position < position]
        return (
            position,
            sum(preceding),
            max(preceding, default=None),
            sum(value for _, value in values),
        )

    for slice_column in (None, "part"):
        result_df = add_running_aggregates(
            df,
            ["key"],
            ["at"],
            slice_column,
            {"so_far": "value"},
            {"peak": "value"},
            {"overall": "value"},
        )
        assert rows(result_df, "at", "so_far", "peak", "overall") == [
            expected_row(key, position) for key, position, _ in records
        ]


def test_sliced_running_aggregates_shuffle_rows_only_once(spark, configure):
    configure(SMALL_PARTITION_CONF)
    df = spark.range(1000).selectExpr(
        "nullif(id % 2, 0) AS key", "id", "id DIV 10 AS part", "string(id) AS payload"
    )
    plan = get_executed_plan(
        add_running_aggregates(df, ["key"], ["id"], "part", sums={"before": "id"})
    ).split("== Initial Plan")[0]
    above_join, _, below_join = plan.partition("Join")
    assert "Exchange" not in above_join
    assert below_join.partition("Range")[0].count("Exchange") == 1


def test_row_numbering_distributes_hot_key_across_tasks(spark, configure):
    configure(SMALL_PARTITION_CONF | {"spark.sql.shuffle.partitions": "32"})
    df = spark.range(20_000).selectExpr(
        "IF(id % 4 = 0, id % 100, -1) AS key", "md5(string(id)) AS text"
    )
    numbered_df = add_row_numbers(df, ["key"], ["text"], "place", task_rows=1000)
    actual = rows(numbered_df, "key", "text", "place", "spark_partition_id()")
    counts_by_key = Counter()
    for key, _, row_number, _ in actual:
        counts_by_key[key] += 1
        assert row_number == counts_by_key[key]
    assert counts_by_key.total() == 20_000
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 5000


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    fact_df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    dimension_df = spark.range(0, 5000, 50).selectExpr("int(nullif(id, 0)) AS key")
    for word_bits, max_candidates in ((1, 5000), (20, 105)):
        candidate_ids, unmatched_ids = (
            rows(df, "id")
            for df in split_by_bloom_filter(fact_df, dimension_df, ["key"], word_bits)
        )
        assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
        assert (
            set(range(0, 5000, 50)) <= set(candidate_ids)
            and len(candidate_ids) <= max_candidates
        )
