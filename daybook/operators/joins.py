"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from daybook.functions.sql import literal
from daybook.operators.frames import project, summarize

MAX_BROADCAST_ROWS = 100_000
RANGE_BUCKET_DAYS = 16

# The Bloom filter has at most 2 ** 20 64-bit words. With ten million keys, the false positive rate is about 5%.
BLOOM_WORD_BITS = 20


class BloomSplit(NamedTuple):
    """Fact rows that may match a dimension, and those that definitely do not."""

    candidates: DataFrame
    others: DataFrame


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def split_by_bloom_filter(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    word_bits: int = BLOOM_WORD_BITS,
) -> BloomSplit:
    """Split facts without shuffling them, so that a selective join only has to shuffle the candidates.

    The dimension's keys are aggregated into a Bloom filter of bounded size, which is broadcast. Every fact with a
    matching key is a candidate, including null keys. False positives increase as the filter fills up, so the
    candidates still need an exact match.
    """
    flagged_df = flag_join_candidates(facts, dimension, keys, "__passes", word_bits)
    return BloomSplit(
        *(
            flagged_df.filter(predicate).drop("__passes")
            for predicate in ("__passes", "__passes IS NOT TRUE")
        )
    )


def flag_join_candidates(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    name: str,
    word_bits: int = BLOOM_WORD_BITS,
) -> DataFrame:
    """Add a column that is true for the candidates of ``split_by_bloom_filter``, and false or null otherwise."""
    fact_types = dict(facts.dtypes)
    hash_expr = (
        f"xxhash64({', '.join(f'CAST({key} AS {fact_types[key]})' for key in keys)})"
    )
    word_index = f"shiftrightunsigned(__sifted, {64 - word_bits})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(__sifted, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    key_masks = project(
        project(dimension, __sifted=hash_expr), __word=word_index, __bits=bit_mask
    )
    bloom_filter = broadcast(summarize(key_masks, ["__word"], __bits="bit_or(__bits)"))
    joined_df = project(facts, "*", __sifted=hash_expr).join(
        bloom_filter, expr(f"{word_index} = __word"), "left"
    )
    return project(joined_df, "*", **{name: f"(({bit_mask}) & ~__bits) = 0"}).drop(
        "__sifted", "__word", "__bits"
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "TRUE",
) -> DataFrame:
    """Join facts to a dimension that has few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the join
    itself and no later step relies on that partitioning. A dimension just aggregated on the same keys
    would prevent this. Adding the keys' hash to the join condition forces a dedicated shuffle for the
    join. A dimension that turns out to be small is still broadcast.
    """
    fact_types = dict(facts.dtypes)
    right_keys = {f"__their_{key}": f"CAST({key} AS {fact_types[key]})" for key in keys}
    left = project(facts, "*", __hash=f"xxhash64({', '.join(keys)})")
    right = project(
        dimension,
        "*",
        **right_keys,
        __their_hash=f"xxhash64({', '.join(right_keys.values())})",
    ).drop(*keys)
    condition = " AND ".join(
        [
            "__hash = __their_hash",
            *(f"{key} = __their_{key}" for key in keys),
            f"({where})",
        ]
    )
    return left.join(right, expr(condition), how).drop(
        "__hash", "__their_hash", *right_keys
    )


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_column: str,
    horizon: date,
) -> DataFrame:
    """Left join each fact to the version of its key with ``valid_from <= date_column < valid_to``.

    Versions are exploded into every ``RANGE_BUCKET_DAYS``-day bucket that they overlap, so a fact is compared
    with the versions in its own bucket rather than its key's full history. Dates after ``horizon`` share the
    last bucket. The horizon does not affect the result, but one near the end of the history is fastest.
    """

    def bucket_expr(date_expr: str) -> str:
        return f"int(unix_date(least({date_expr}, {literal(horizon)})) DIV {RANGE_BUCKET_DAYS})"

    version_buckets = f"explode(sequence({bucket_expr('valid_from')}, {bucket_expr('date_sub(valid_to, 1)')})) AS __span"
    return join_dimension(
        facts.selectExpr("*", f"{bucket_expr(date_column)} AS __span"),
        history.selectExpr("*", version_buckets),
        [*keys, "__span"],
        where=f"valid_from <= {date_column} AND (valid_to IS NULL OR {date_column} < valid_to)",
    ).drop("__span")
