import math
import random
import zlib
from collections import Counter, defaultdict
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.jobs import compute_pitman_yor_scores
from daybook.llm.perplexity import score_documents
from daybook.llm.pitman_yor import fit_pitman_yor
from daybook.llm.seating import TableSampler, log_stirling
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_sample_texts,
    split,
)
from tests.support import rows, connect_duckdb


def get_bigrams(text):
    return list(pairwise([None, *split(text), None]))


def generate_markov_texts(seed, count):
    """Generate texts from a 40-word Markov chain in which each word has three likely successors."""
    rng = random.Random(seed)

    def generate_text():
        words = [rng.randrange(40)]
        while rng.random() > 0.05:
            words.append(
                (3 * words[-1] + rng.randrange(3)) % 40
                if rng.random() < 0.8
                else rng.randrange(40)
            )
        return " ".join(f"w{word}" for word in words)

    return [generate_text() for _ in range(count)]


class ReferenceGibbsSampler:
    """Textbook Chinese restaurant franchise Gibbs sampler, which removes and reseats one customer at a time."""

    def __init__(self, discount, strength, vocab_size):
        self.discount = discount
        self.strength = strength
        self.vocabulary = vocab_size
        self.tables = defaultdict(list)
        self.customers = Counter()
        self.opened = Counter()
        self.chance = random.Random(0)

    def new_table(self, context, word):
        parent_prob = (
            1 / (self.vocabulary + 1)
            if context == "root"
            else self.predict("root", word)
        )
        return (self.strength + self.discount * self.opened[context]) * parent_prob

    def predict(self, context, word):
        discounted_count = sum(
            size - self.discount for size in self.tables[context, word]
        )
        return (discounted_count + self.new_table(context, word)) / (
            self.strength + self.customers[context]
        )

    def move(self, context, word, delta):
        tables = self.tables[context, word]
        weights = (
            [*(size - self.discount for size in tables), self.new_table(context, word)]
            if delta > 0
            else tables
        )
        (table_index,) = self.chance.choices(range(len(weights)), weights)
        previous_table_count = len(tables)
        tables[:] = filter(
            None,
            (size + delta * (i == table_index) for i, size in enumerate([*tables, 0])),
        )
        self.customers[context] += delta
        self.opened[context] += len(tables) - previous_table_count
        if len(tables) != previous_table_count and context != "root":
            self.move("root", word, delta)


@pytest.mark.parametrize("customers", [3, 128, 129, 1_500])
@pytest.mark.parametrize("weight", [0.01, 2.0, 60.0, 5_000.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    table_counts = np.arange(customers + 1)
    probs = log_stirling(customers, 0.75)[customers] + table_counts * math.log(weight)
    probs = np.exp(probs - probs.max()) / np.exp(probs - probs.max()).sum()
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    sampler = TableSampler(0.75)
    rng = np.random.default_rng(0)
    customer_counts = np.full(20_000, customers)
    per_row_samples = sampler.draw(
        customer_counts, np.full((len(customer_counts), 1), weight), rng
    )
    for samples in (
        per_row_samples,
        sampler.draw_alike(customer_counts[:, None], np.array([weight]), rng),
    ):
        assert 1 <= samples.min() and samples.max() <= customers
        assert samples.mean() == pytest.approx(mean, rel=0.02, abs=0.25 * std)
        assert samples.std() == pytest.approx(std, rel=0.15, abs=0.02)


def test_predictions_match_reference_gibbs_sampler(spark):
    train_texts = generate_markov_texts(1, 80)
    test_texts = generate_markov_texts(2, 40)
    bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    reference = ReferenceGibbsSampler(0.6, 2.0, len({word for _, word in bigrams}))
    mean_probs = Counter()
    for sweep in range(30):
        for bigram in bigrams:
            for delta in (-1, 1) if sweep else (1,):
                reference.move(*bigram, delta)
        if sweep >= 10:
            mean_probs.update(
                {
                    bigram: reference.predict(*bigram) / 20
                    for text in test_texts
                    for bigram in get_bigrams(text)
                }
            )

    model = fit_pitman_yor(
        make_documents_df(spark, enumerate(train_texts)),
        0.6,
        2.0,
        chains=20,
        shard_bytes=2_000,
    )
    scored_df = score_documents(
        make_documents_df(spark, enumerate(test_texts)), model, 2
    )
    expected = [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in test_texts
    ]
    assert model.shards > 2
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        expected, rel=0.03
    )


def test_root_table_counts_from_all_shards_persist_across_sweeps(spark):
    text = " ".join(
        f"w{a} " + " ".join(f"w{a} w{b}" for b in range(a + 1, 30)) for a in range(30)
    )
    assert len(set(get_bigrams(text))) == len(get_bigrams(text))
    customer_counts = np.tile(
        np.array([*Counter(word for _, word in get_bigrams(text)).values()])[:, None],
        400,
    )
    sampler = TableSampler(0.6)
    rng = np.random.default_rng(1)
    table_counts = np.ones_like(customer_counts)
    for _ in range(6):
        table_counts = sampler.draw_alike(
            customer_counts,
            (2.0 + 0.6 * table_counts.sum(axis=0)) / (len(customer_counts) + 1),
            rng,
        )

    model = fit_pitman_yor(
        make_documents_df(spark, [(1, text)]),
        0.6,
        2.0,
        chains=40,
        sweeps=5,
        shard_bytes=400,
    )
    assert model.shards > 5
    assert model.root_tables.mean() == pytest.approx(
        table_counts.sum(axis=0).mean(), rel=0.05
    )


def test_singleton_bigrams_match_closed_form(spark):
    model = fit_pitman_yor(
        make_documents_df(spark, [(1, "a b")]), discount=0.5, strength=1.0, sweeps=1
    )
    in_vocab_prob = (0.5 + 2.5 / 4) / 4
    oov_prob = 2.5 / 4 / 4
    expected = [
        3 * math.log10((0.5 + 1.5 * in_vocab_prob) / 2),
        math.log10(1.5 * oov_prob / 2 * in_vocab_prob),
    ]
    scored_df = score_documents(make_documents_df(spark, [(1, "A b"), (2, "z")]), model)
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        expected
    )


def test_scores_are_independent_of_partitioning_with_skew_and_edge_case_rows(spark):
    skewed_docs = [
        (10 + n, f"{text} " + "of the " * 30)
        for n, text in enumerate(generate_markov_texts(3, 50))
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *skewed_docs, (99, "ha " * 200_000)], clashing=True
    )

    def fit_and_score(df, passes):
        model = fit_pitman_yor(df, sweeps=1, shard_bytes=150_000)
        return rows(
            score_documents(df, model, passes),
            "doc_id",
            "n_tokens",
            "n_known",
            "round(score, 8)",
        )

    actual = fit_and_score(docs_df.coalesce(1), 1)
    assert actual == fit_and_score(docs_df.repartition(5), 2)
    assert [row[:3] for row in actual[:9]] == [
        (None, 1, 1),
        (None, 6, 6),
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 7, 7),
        (4, 7, 7),
        (5, 3, 3),
        (5, 3, 3),
    ]
    assert (
        actual[-1][:2] == (99, 200_001) and 1 < 10 ** (-actual[-1][3] / 200_001) < 1.01
    )


def test_handles_empty_inputs(spark):
    model = fit_pitman_yor(make_documents_df(spark, []), sweeps=1)
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    assert rows(
        score_documents(make_documents_df(spark, [(1, "a")]), model),
        "n_tokens",
        "n_known",
        "score",
    ) == [(2, 0, 0.0)]


def test_job_matches_unigram_sql_and_beats_baseline_on_held_out_documents(
    spark, sample
):
    doc_ids = list(load_sample_texts(sample("odd")))
    connection = connect_duckdb(sample("odd"))
    connection.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [zlib.crc32(b"%d" % i) % 5 == 1 for i in doc_ids],
            }
        ),
    )
    expected = sorted(
        connection.execute(
            files("daybook.llm").joinpath("unigram_scores.sql").read_text()
        ).fetchall()
    )
    actual = rows(compute_pitman_yor_scores(spark, sample("odd")))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert (
        sum(
            score - baseline
            for _, held_out, *_, baseline, score, _ in actual
            if held_out
        )
        > 0
    )
