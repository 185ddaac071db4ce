"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) to all words of a corpus by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that
follow it. Each table sends one customer to a shared parent (root) restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. Given a sample of the parent distribution and one auxiliary
variable per restaurant, the table counts of all bigrams are independent. Each sweep therefore alternates two
parallel steps: word shards sample those weights, and bigram shards resample their table counts. Bigrams are
partitioned by the hash of both words, which spreads even the most frequent context across the cluster.

Texts are split on ASCII whitespace, A-Z is lower-cased, and words are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from daybook.llm.bundles import (
    pack_bundles,
    bundle_schema,
    factorize_keys,
    find_key_indexes,
    assign_shards,
    sum_by_group,
    sum_over_bundles,
    unpack_bundles,
)
from daybook.llm.corpus import drop_stored_tables, store
from daybook.llm.seating import TableSampler
from daybook.llm.vectors import hash_pairs, slice_text_batches
from daybook.llm.words import TokenisedTexts
from daybook.operators.frames import union_all

# End-of-text token, also used as the context of a text's first word.
BOUNDARY_TOKEN = 0

# Bytes of text per shard. A task holds one shard's bigrams in memory.
SHARD_BYTES = 6 << 20

_WORD_COUNT_FIELDS = "term tokens lone_opened lone_served"
_REPEATED_PAIR_FIELDS = "repeat_context repeat_word repeat_count"
_USAGE_FIELDS = "asker used opened served"


@dataclass(frozen=True)
class PitmanYorModel:
    """The final table counts of several independent Gibbs chains, stored as DataFrames of bundles.

    ``dishes`` holds bigram statistics, keyed by bigram hash. ``lone`` lists the singleton bigrams, which always
    have one table; every other bigram is a ``dish`` with its ``count`` and number of ``tables``.

    ``words`` holds, for each ``term``, its frequency (``tokens``), the tables in its own restaurant (``opened``),
    the tables serving it in any restaurant, which are its customers in the parent (``served``), and its tables
    in the parent (``root_tables``). Table counts have one value per chain.

    ``hot_shards`` maps each skewed shard, where one bigram is at least as large as an average shard, to the
    ratio between the two, rounded down.
    """

    dishes: DataFrame
    words: DataFrame
    shards: int
    shard_bytes: int
    hot_shards: Mapping[int, int]
    discount: float
    strength: float
    tokens: int
    vocabulary: int
    root_customers: np.ndarray
    root_tables: np.ndarray


def fit_pitman_yor(
    docs: DataFrame,
    discount: float | None = None,
    strength: float = 10.0,
    chains: int = 3,
    sweeps: int = 5,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> PitmanYorModel:
    """Fit the model to the ``text`` column. A null text is treated as empty and adds only an end-of-text token.

    If ``discount`` is None, it is estimated from the counts of counts (Ney, Essen and Kneser, 1994). The result
    is deterministic for the same texts and settings, regardless of partitioning or task retries.
    """
    if (
        strength <= 0
        or chains < 1
        or sweeps < 1
        or not (discount is None or 0 < discount < 1)
    ):
        raise ValueError(
            "the discount must lie in (0, 1), and strength, chains and sweeps be positive"
        )
    num_shards = max(1, math.ceil(total_text_bytes(docs) / shard_bytes))
    bigram_counts_df = store(_count_bigrams(docs, num_shards))
    repeated_df = _records(bigram_counts_df, f"local_term {_REPEATED_PAIR_FIELDS}")
    word_counts_df = store(_count_words(_records(bigram_counts_df, _WORD_COUNT_FIELDS)))
    vocab_size, num_tokens, num_singletons = sum_over_bundles(
        word_counts_df, 3, lambda w: (len(w.term), w.tokens.sum(), w.lone_served.sum())
    ).tolist()
    shard_stats_df = bigram_counts_df.where("peak IS NOT NULL")
    if discount is None:
        discount = (num_singletons + 1) / (
            num_singletons
            + 2 * (shard_stats_df.selectExpr("sum(twice)").first()[0] or 0)
            + 2
        )
    skew_df = shard_stats_df.selectExpr(
        "shard", f"peak DIV {max(1, num_tokens // num_shards)} AS excess"
    ).where("excess > 0")

    gibbs = _GibbsSampler(
        TableSampler(discount), strength, chains, seed, num_shards, vocab_size
    )
    initial_usage_df = repeated_df.groupBy("shard").applyInArrow(
        lambda bundles: gibbs.first_usage(bundles), bundle_schema(_USAGE_FIELDS)
    )
    usage_df = store(initial_usage_df.selectExpr("*", "binary(NULL) AS root_tables"))
    repeated_customers = gibbs.root_totals(usage_df)[0]
    root_tables = np.full(chains, vocab_size)
    for sweep in range(sweeps):
        weights_df = gibbs.draw_weights(
            word_counts_df,
            usage_df,
            num_singletons + repeated_customers,
            root_tables,
            sweep,
        )
        next_usage_df = store(
            gibbs.reseat(
                repeated_df, weights_df, sweep, keep_seating=sweep == sweeps - 1
            )
        )
        drop_stored_tables(usage_df)
        usage_df = next_usage_df
        repeated_customers, root_tables = gibbs.root_totals(usage_df)
    word_stats_df = store(
        gibbs.seat_root(word_counts_df, usage_df, root_tables, sweeps)
    )
    bigram_stats_df = store(
        union_all(
            [
                _records(bigram_counts_df, "lone"),
                _records(usage_df, "dish count tables"),
            ]
        )
    )
    hot_shards = dict(skew_df.collect())
    drop_stored_tables(bigram_counts_df, word_counts_df, usage_df)

    root_totals = sum_over_bundles(
        word_stats_df,
        2 * chains,
        lambda w: np.stack([w.served, w.root_tables])
        .reshape(2, -1, chains)
        .sum(1)
        .flat,
    )
    model_params = (
        num_shards,
        shard_bytes,
        hot_shards,
        discount,
        strength,
        num_tokens,
        vocab_size,
    )
    return PitmanYorModel(
        bigram_stats_df,
        word_stats_df,
        *model_params,
        root_totals[:chains],
        root_totals[chains:],
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, plus one byte per text for its end-of-text token."""
    return docs.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0] or 0


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's token count (including end-of-text), and the context and token of every bigram."""
    words = TokenisedTexts(texts)
    tokens = np.insert(words.hashes(), words.first, BOUNDARY_TOKEN)
    return words.counts + 1, tokens[:-1], tokens[1:]


def _records(bundles_df: DataFrame, fields: str) -> DataFrame:
    """Select ``fields`` from a DataFrame of mixed bundle types, dropping rows in which all of them are null."""
    return bundles_df.select("shard", "layout", *fields.split()).dropna(
        how="all", subset=fields.split()
    )


def _count_bigrams(docs: DataFrame, num_shards: int) -> DataFrame:
    """Count all bigrams. Each shard emits its singletons, repeated bigrams, per-word counts and summary statistics.

    Only repeated bigrams need their table counts sampled. Their words are stored as indexes into the shard's
    sorted ``local_term``.
    """

    def sum_by_bigram(
        context: np.ndarray, word: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        bigram_hashes, groups = factorize_keys(hash_pairs(context, word))
        rows = np.empty(len(bigram_hashes), np.intp)
        rows[groups] = np.arange(len(groups))
        return (
            bigram_hashes,
            context[rows],
            word[rows],
            sum_by_group(groups, count, len(bigram_hashes)),
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, context, word = extract_bigrams(batch["text"])
            bigram_hashes, context, word, count = sum_by_bigram(
                context, word, np.ones_like(word)
            )
            yield from pack_bundles(
                assign_shards(bigram_hashes, num_shards),
                context=context,
                word=word,
                count=count,
            ).to_batches()

    def aggregate_shard(key: tuple, bundles: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        bigram_hashes, context, word, count = sum_by_bigram(
            **vars(unpack_bundles(bundles))
        )
        terms, context, word = factorize_keys(context, word)
        is_singleton = count == 1
        word_counts = [
            sum_by_group(*args, len(terms))
            for args in ((word, count), (context, is_singleton), (word, is_singleton))
        ]
        local_terms, pairs = np.unique(
            terms[np.stack([context[~is_singleton], word[~is_singleton]])],
            return_inverse=True,
        )
        repeated_bigrams = np.vstack([pairs, count[~is_singleton]])[
            :, np.argsort(pairs[0] << 32 | pairs[1])
        ]
        outputs = [
            pack_bundles(shard, lone=bigram_hashes[is_singleton]),
            pack_bundles(shard, local_term=local_terms),
            pack_bundles(
                shard, **dict(zip(_REPEATED_PAIR_FIELDS.split(), repeated_bigrams))
            ),
            pack_bundles(
                assign_shards(terms, num_shards),
                **dict(zip(_WORD_COUNT_FIELDS.split(), [terms, *word_counts])),
            ),
            pa.table(
                {"shard": [shard], "peak": [count.max()], "twice": [(count == 2).sum()]}
            ),
        ]
        return pa.concat_tables(outputs, promote_options="default")

    partial_counts_df = docs.selectExpr("string(text) AS text").mapInArrow(
        count_partition, bundle_schema("context word count")
    )
    schema = f"{bundle_schema(f'lone local_term {_REPEATED_PAIR_FIELDS} {_WORD_COUNT_FIELDS}')}, peak bigint, twice bigint"
    return partial_counts_df.groupBy("shard").applyInArrow(aggregate_shard, schema)


def _count_words(partial_counts_df: DataFrame) -> DataFrame:
    """Sum each ``term``'s ``tokens`` and the singleton bigrams in which it is the context or the following word."""

    def sum_by_term(key: tuple, bundles: pa.Table) -> pa.Table:
        counts = vars(unpack_bundles(bundles))
        terms, groups = factorize_keys(counts.pop("term"))
        totals = {
            name: sum_by_group(groups, values, len(terms))
            for name, values in counts.items()
        }
        return pack_bundles(key[0].as_py(), term=terms, **totals)

    return partial_counts_df.groupBy("shard").applyInArrow(
        sum_by_term, bundle_schema(_WORD_COUNT_FIELDS)
    )


@dataclass(frozen=True)
class _GibbsSampler:
    """The steps of a Gibbs sweep. The state passed between them is the *usage*: each shard's table counts by word.

    The parent is initialised with one table per word. Sampling depends on its previous state only through the
    total table count, so each shard's sum of ``root_tables`` is carried with the usage into the next sweep.

    For determinism, records are sampled in sorted order with a generator seeded by sweep and shard.
    """

    sampler: TableSampler
    strength: float
    chains: int
    seed: int
    shards: int
    vocabulary: int

    def first_usage(self, bundles: pa.Table) -> pa.Table:
        """Return the initial usage, based on the power law that table counts follow on average."""
        bigrams = self._repeated_pairs(bundles)
        tables = np.ceil(bigrams.count**self.sampler.discount).astype(np.int64)
        return self._usage(
            bundles["shard"][0].as_py(), bigrams, np.tile(tables[:, None], self.chains)
        )

    def root_totals(self, usage_df: DataFrame) -> np.ndarray:
        """Return per-chain totals over all shards: the parent's customers from repeated bigrams, and its tables."""

        def sum_by_chain(usage: SimpleNamespace) -> np.ndarray:
            return np.concatenate(
                [
                    values.reshape(-1, self.chains).sum(axis=0)
                    for values in (usage.served, usage.root_tables)
                ]
            )

        return sum_over_bundles(
            _records(usage_df, "served root_tables"), 2 * self.chains, sum_by_chain
        ).reshape(2, -1)

    def draw_weights(
        self,
        word_counts_df: DataFrame,
        usage_df: DataFrame,
        root_customers: np.ndarray,
        root_tables: np.ndarray,
        sweep: int,
    ) -> DataFrame:
        """Sample each word's new-table weight (``restaurant``) and ``parent`` probability for the shards that use it."""
        discount = self.sampler.discount
        new_table_weight = self._new_root_table(root_tables)

        def sample_weights(
            key: tuple, count_bundles: pa.Table, usage_bundles: pa.Table
        ) -> pa.Table:
            rng = self._random(sweep, 0, key)
            usage = unpack_bundles(usage_bundles)
            words, rows = self._seated_words(
                unpack_bundles(count_bundles), usage, new_table_weight, rng
            )
            is_used = np.bincount(rows, minlength=len(words.term)) > 0
            context_weight = discount * rng.gamma(
                self.strength / discount + words.opened[is_used]
            )
            parent_weight = (
                rng.gamma(words.served[is_used] - discount * words.root_tables[is_used])
                + new_table_weight
            )
            weights = {
                "restaurant": context_weight,
                "parent": parent_weight / (self.strength + root_customers),
            }
            rows = (np.cumsum(is_used) - 1)[rows]
            requested_weights = {
                name: values.astype(np.float32).take(rows, axis=0)
                for name, values in weights.items()
            }
            root_bundles = pack_bundles(
                key[0].as_py(), root_tables=words.root_tables.sum(axis=0, keepdims=True)
            )
            return pa.concat_tables(
                [
                    pack_bundles(usage.asker, term=usage.used, **requested_weights),
                    root_bundles,
                ],
                promote_options="default",
            )

        return self._by_word(word_counts_df, usage_df).applyInArrow(
            sample_weights, bundle_schema("term restaurant parent root_tables")
        )

    def reseat(
        self,
        repeated_df: DataFrame,
        weights_df: DataFrame,
        sweep: int,
        keep_seating: bool,
    ) -> DataFrame:
        """Resample the table counts of every repeated bigram and return the new usage.

        With ``keep_seating``, the per-bigram table counts are included as additional rows.
        """

        def sample_tables(
            key: tuple, bigram_bundles: pa.Table, weight_bundles: pa.Table
        ) -> pa.Table:
            shard = key[0].as_py()
            bigrams = self._repeated_pairs(bigram_bundles)
            weights = unpack_bundles(weight_bundles)
            rows = find_key_indexes(weights.term, bigrams.term)
            context_weight = weights.restaurant.reshape(-1, self.chains).take(
                rows[bigrams.context], axis=0
            )
            parent_prob = weights.parent.reshape(-1, self.chains).take(
                rows[bigrams.word], axis=0
            )
            tables = self.sampler.draw(
                bigrams.count, context_weight * parent_prob, self._random(sweep, 1, key)
            )
            output_slice = slice(None if keep_seating else 0)
            bigram_hashes = hash_pairs(
                bigrams.term[bigrams.context[output_slice]],
                bigrams.term[bigrams.word[output_slice]],
            )
            seating_bundles = pack_bundles(
                shard,
                dish=bigram_hashes,
                count=bigrams.count[output_slice],
                tables=tables[output_slice],
            )
            root_bundles = pack_bundles(
                shard, root_tables=weights.root_tables.reshape(-1, self.chains)
            )
            return pa.concat_tables(
                [self._usage(shard, bigrams, tables), seating_bundles, root_bundles],
                promote_options="default",
            )

        cogrouped = repeated_df.groupBy("shard").cogroup(weights_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            sample_tables,
            bundle_schema(f"{_USAGE_FIELDS} dish count tables root_tables"),
        )

    def seat_root(
        self,
        word_counts_df: DataFrame,
        usage_df: DataFrame,
        root_tables: np.ndarray,
        sweep: int,
    ) -> DataFrame:
        """Sample the parent's final table counts and return the model's ``words`` DataFrame."""
        new_table_weight = self._new_root_table(root_tables)

        def sample_root_tables(
            key: tuple, count_bundles: pa.Table, usage_bundles: pa.Table
        ) -> pa.Table:
            words, _ = self._seated_words(
                unpack_bundles(count_bundles),
                unpack_bundles(usage_bundles),
                new_table_weight,
                self._random(sweep, 0, key),
            )
            return pack_bundles(key[0].as_py(), **vars(words))

        return self._by_word(word_counts_df, usage_df).applyInArrow(
            sample_root_tables, bundle_schema("term tokens opened served root_tables")
        )

    def _new_root_table(self, root_tables: np.ndarray) -> np.ndarray:
        """Return the weight of a new table in the parent, given its total table count over all words."""
        return (self.strength + self.sampler.discount * root_tables) / (
            self.vocabulary + 1
        )

    def _seated_words(
        self,
        counts: SimpleNamespace,
        usage: SimpleNamespace,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[SimpleNamespace, np.ndarray]:
        """Return a shard's word statistics with resampled parent table counts, and each usage record's index into them."""
        order = np.argsort(counts.term)
        rows = find_key_indexes(counts.term[order], usage.used)
        context_tables = (
            sum_by_group(rows, usage.opened.reshape(-1, self.chains), len(order))
            + counts.lone_opened[order, None]
        )
        root_customers = (
            sum_by_group(rows, usage.served.reshape(-1, self.chains), len(order))
            + counts.lone_served[order, None]
        )
        root_tables = self.sampler.draw_alike(root_customers, new_table_weight, rng)
        words = {
            "term": counts.term[order],
            "tokens": counts.tokens[order],
            "opened": context_tables,
            "served": root_customers,
        }
        return SimpleNamespace(**words, root_tables=root_tables), rows

    def _usage(
        self, shard: int, bigrams: SimpleNamespace, tables: np.ndarray
    ) -> pa.Table:
        context_tables, root_customers = (
            sum_by_group(groups, tables, len(bigrams.term))
            for groups in (bigrams.context, bigrams.word)
        )
        source_shard = np.full(len(bigrams.term), shard)
        return pack_bundles(
            assign_shards(bigrams.term, self.shards),
            asker=source_shard,
            used=bigrams.term,
            opened=context_tables,
            served=root_customers,
        )

    def _random(self, sweep: int, step: int, key: tuple) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, step, key[0].as_py()])

    @staticmethod
    def _repeated_pairs(bundles: pa.Table) -> SimpleNamespace:
        records = unpack_bundles(bundles)
        order = np.argsort(
            records.repeat_context << 32 | records.repeat_word, kind="stable"
        )
        bigrams = {
            name.removeprefix("repeat_"): getattr(records, name)[order]
            for name in _REPEATED_PAIR_FIELDS.split()
        }
        return SimpleNamespace(
            term=np.sort(records.local_term, kind="stable"), **bigrams
        )

    @staticmethod
    def _by_word(word_counts_df: DataFrame, usage_df: DataFrame) -> PandasCogroupedOps:
        return word_counts_df.groupBy("shard").cogroup(
            _records(usage_df, _USAGE_FIELDS).groupBy("shard")
        )
