import random
import re
from collections import Counter

import pytest

from daybook.llm.jobs import score_document_quality
from daybook.llm.quality import (
    Rule,
    assess_quality,
    drop_low_quality,
    fit_label_model,
    compute_quality_metrics,
)
from daybook.operators.frames import create_local_dataframe
from daybook.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_sample_texts,
    random_sentences,
)
from tests.support import get_executed_plan, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile("[^ \t-\r]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "A\n", "é😀|", "\r\n", "\u00a0", "\v", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    texts += [None, "x " * 100_000, random_sentences(1, 10_000) * 2]
    assert rows(
        compute_quality_metrics(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        *COUNT_COLUMNS,
    ) == [(index, *reference_counts(text)) for index, text in enumerate(texts)]


def test_job_counts_match_reference_implementation(spark, sample):
    expected = sorted(
        (doc_id, *reference_counts(text))
        for doc_id, text in load_sample_texts(sample("odd")).items()
    )
    assert (
        rows(score_document_quality(spark, sample("odd")), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(3)
    accuracies = [0.95, 0.85, 0.7, 0.55]

    def sample_votes():
        true_label = 1 if rng.random() < 0.7 else -1
        return [
            0 if rng.random() < 0.2 else true_label if rng.random() < a else -true_label
            for a in accuracies
        ]

    votes_df = create_local_dataframe(
        spark, (sample_votes() for _ in range(20_000)), "a int, b int, c int, d int"
    )
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    )
    assert [model.prior, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    conflicting_votes_df = create_local_dataframe(
        spark, [(1, 0, -1, -1)], votes_df.schema
    )
    assert conflicting_votes_df.selectExpr(model.probability).first()[0] > 0.9


def test_predictions_agree_with_held_out_labels(spark, sample):
    scored_df = score_document_quality(spark, sample("sf0.01")).join(
        read_table(spark, sample("sf0.01"), "labels"), "doc_id"
    )
    predictions_df = scored_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept) AS share"
    )
    keep_rate_by_label = dict(predictions_df.groupBy("quality").avg("share").collect())
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.15


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    good_rows = [
        (10, random_sentences(1, 5)),
        (10, random_sentences(1, 5)),
        (None, random_sentences(2, 5)),
        (11, random_sentences(3, 5)),
    ]
    # Deliberately low-quality text.
    all_caps_row = (11, random_sentences(4, 5).upper().replace(" ", "!! "))
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *good_rows, all_caps_row], clashing=True
    )
    actual = rows(assess_quality(docs_df), "base_failed", "kept")
    assert actual == [(False, False)] + [(False, True)] * 4 + [(True, False)] * 9
    assert rows(drop_low_quality(docs_df)) == rows(
        make_documents_df(spark, good_rows, clashing=True)
    )


def test_handles_empty_input(spark):
    assert drop_low_quality(make_documents_df(spark, [])).isEmpty()


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark, sample):
    plan = get_executed_plan(
        compute_quality_metrics(read_table(spark, sample("sf0.001"), "documents"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
