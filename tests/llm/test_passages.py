import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import patchwork
from daybook.llm.chaining import Anchor, chains, edit_distance
from daybook.llm.jobs import deduplicate_passages
from daybook.llm.passages import remove_repeated_passages
from daybook.llm.seeds import PassageSearch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_words,
    load_sample_texts,
    split,
)
from tests.support import rows

SHORT_INT_LISTS = st.lists(st.integers(0, 2), max_size=9)


def run_passage_removal(spark, word_lists):
    docs_df = make_documents_df(
        spark, enumerate(" ".join(words) for words in word_lists)
    )
    return sorted(
        remove_repeated_passages(docs_df).collect(), key=lambda row: row.doc_id
    )


def get_passage_spans(row):
    return [
        (passage.first_word, passage.end_word, passage.source_id, passage.source_word)
        for passage in row.passages
    ]


@settings(deadline=None, database=None)
@given(SHORT_INT_LISTS, SHORT_INT_LISTS)
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    assert edit_distance(left, right, 5) == min(row[-1], 5)


@pytest.mark.parametrize("seed", range(5))
def test_best_chain_score_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = rng.choices(range(1, 9), k=80)
    anchors = sorted(
        Anchor(rng.randrange(300), rng.randrange(300), n, n + 5) for n in lengths
    )

    def get_gaps(a, b):
        return b.target - a.target - a.length, b.source - a.source - a.length

    best_scores = []
    for b in anchors:
        gains = (
            score - 0.1 * sum(get_gaps(a, b))
            for a, score in zip(anchors, best_scores)
            if min(get_gaps(a, b)) >= 0
        )
        best_scores.append(b.weight + max([0, *gains]))
    actual = list(chains(anchors, 0.1))
    gaps = [get_gaps(anchors[a], anchors[b]) for a, b in pairwise(actual[0])]
    assert min(map(min, gaps)) >= 0
    assert sum(anchors[i].weight for i in actual[0]) - 0.1 * sum(
        map(sum, gaps)
    ) == pytest.approx(max(best_scores))
    assert sorted(index for chain in actual for index in chain) == list(range(80))


def test_removes_exact_duplicates_at_word_boundaries_and_keeps_first_occurrence(spark):
    passage = random_words(1, 50)
    first, second, too_short, repeated_twice = run_passage_removal(
        spark,
        [
            random_words(2, 400) + passage + ["end"],
            ["née", "😀", *map(str.upper, passage), "after"],
            random_words(3, 30) + passage[:49],
            passage + random_words(4, 80) + passage,
        ],
    )
    assert (get_passage_spans(first), get_passage_spans(too_short)) == ([], [])
    assert (get_passage_spans(second), second.text, second.passages[0].start) == (
        [(2, 52, 0, 400)],
        "née 😀  after",
        6,
    )
    assert (get_passage_spans(repeated_twice), repeated_twice.n_repeated_words) == (
        [(0, 50, 0, 400), (130, 180, 0, 400)],
        100,
    )


def test_aligns_near_duplicates_and_keeps_new_text_between_copies(spark):
    passage = random_words(1, 200)
    insertion = random_words(2, 30)
    edited = replace_words(passage, {20, 45, 150})
    edited = edited[:70] + ["two", "more"] + edited[70:110] + edited[113:]
    scrambled = replace_words(passage, range(0, 200, 3))
    _, near_duplicate, with_insertion, dissimilar = run_passage_removal(
        spark, [passage, edited, passage[:100] + insertion + passage[100:], scrambled]
    )
    assert (get_passage_spans(near_duplicate), near_duplicate.passages[0].identity) == (
        [(0, 199, 0, 0)],
        1 - 8 / 200,
    )
    assert with_insertion.text.split() == insertion
    assert get_passage_spans(dissimilar) == []


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_detects_every_copy_within_edit_distance_threshold(spark):
    # Synthetic passages, deliberately corrupted at regular intervals or by random substitutions, insertions and deletions.
    rng, pairs = random.Random(0), []
    for step in (5, 6, 8, 10):
        for length in (51, 62, 99):
            passage = random_words(len(pairs), length)
            pairs.append(
                (passage, replace_words(passage, range(step - 1, length - 1, step)))
            )
    for _ in range(600):
        copy = list(passage := random_words(len(pairs), rng.randint(50, 100)))
        n_edits = len(passage) * rng.choice((10, 15, 20)) // 100
        for position in sorted(
            rng.sample(range(1, len(passage) - 1), n_edits), reverse=True
        ):
            copy[position : position + 1] = rng.choice(
                [["new"], ["new"], [], ["new", copy[position]]]
            )
        pairs.append((passage, copy))
    pairs = [
        (a, b)
        for a, b in pairs
        if len(b) >= 50 and 5 * reference_edit_distance(a, b) <= max(len(a), len(b))
    ]
    word_lists = [words for pair in pairs for words in pair]
    actual = run_passage_removal(
        spark,
        [
            random_words(f"a{n}", 30) + words + random_words(f"b{n}", 30)
            for n, words in enumerate(word_lists)
        ],
    )
    assert len(pairs) > 500 and not any(row.passages for row in actual[::2])
    assert [
        row.doc_id
        for row in actual[1::2]
        if {p.source_id for p in row.passages} != {row.doc_id - 1}
    ] == []
    assert sum(row.n_repeated_words for row in actual) >= 0.95 * sum(
        len(copy) for _, copy in pairs
    )


def test_handles_frequent_repetitive_and_very_long_passages(spark):
    frequent = random_words(1, 60)
    repetitive = random_words(2, 7) * 40
    long = random_words(3, 150_000)
    frequent_copies = ([f"u{n}", *frequent] for n in range(500))
    actual = run_passage_removal(
        spark,
        [
            repetitive,
            repetitive,
            long,
            replace_words(long, range(50, 149_950, 50)),
            *frequent_copies,
        ],
    )
    assert [row.n_repeated_words for row in actual] == [0, 280, 0, 150_000, 0] + [
        60
    ] * 499


def test_detects_duplicate_when_shorter_fragments_appear_earlier(spark):
    passage = random_words(1, 60)
    actual = run_passage_removal(
        spark, [passage[:40], passage[20:], ["a", *passage], ["b", *passage]]
    )
    assert [get_passage_spans(row) for row in actual] == [[], [], [], [(1, 61, 2, 1)]]


def test_detects_near_duplicate_when_shorter_fragments_appear_earlier(spark):
    # A synthetic passage with one word deliberately corrupted.
    passage = random_words(1, 60)
    actual = run_passage_removal(
        spark, [passage[:40], passage[20:], passage, replace_words(passage, {30})]
    )
    assert [get_passage_spans(row) for row in actual] == [[], [], [], [(0, 60, 2, 0)]]
    assert actual[3].passages[0].identity == 1 - 1 / 60


def test_detects_near_duplicates_when_earlier_documents_share_their_fragments(spark):
    # Synthetic passages, deliberately corrupted. Each decoy contains two of the three fragments.
    a, b, c, other = (random_words(seed, 20) for seed in range(4))
    mostly_quoted = random_words(5, 52)
    earlier_docs = [
        a,
        b,
        c,
        other,
        a + b + other,
        other + b + c,
        mostly_quoted[:48],
        mostly_quoted,
        a + b + c,
    ]
    near_duplicates = [replace_words(a + b + c, {5 + n % 50}, n) for n in range(200)]
    actual = run_passage_removal(
        spark, [*earlier_docs, replace_words(mostly_quoted, {25}), *near_duplicates]
    )
    assert [get_passage_spans(row) for row in actual] == [[]] * 9 + [
        [(0, 52, 7, 0)]
    ] + [[(0, 60, 8, 0)]] * 200


def test_word_is_coverable_iff_an_enclosing_span_is_within_edit_threshold():
    rng = random.Random(3)
    search = PassageSearch(min_words=8, seed_words=2)
    expected = []
    for _ in range(300):
        target, source, word_index = (
            rng.choices(range(3), k=12),
            rng.choices(range(3), k=12),
            rng.randrange(12),
        )
        target_spans = [
            target[start:end]
            for start in range(word_index + 1)
            for end in range(max(start + 8, word_index + 1), 13)
        ]
        source_spans = [
            source[start:end] for start in range(12) for end in range(start + 6, 13)
        ]
        candidate_pairs = (
            (a, b)
            for a in target_spans
            for b in source_spans
            if (a[0], a[-1]) == (b[0], b[-1])
        )
        expected.append(
            any(4 * reference_edit_distance(a, b) <= len(a) for a, b in candidate_pairs)
        )
        assert (
            patchwork._may_cover_words(
                np.array(target), np.array(source), np.array([word_index]), search
            )
            == expected[-1]
        )
    assert 30 < sum(expected) < 270


def test_repeated_word_runs_skip_edit_distance_table(monkeypatch):
    monkeypatch.setattr(
        patchwork, "_fits_with_gaps", lambda *_: pytest.fail("the table was filled")
    )
    target = np.repeat([1, 2], 60)
    word_indices = np.arange(55, 65)
    assert patchwork._may_cover_words(
        target, np.repeat([3, 1, 2], 30), word_indices, PassageSearch()
    )
    assert not patchwork._may_cover_words(
        target, np.repeat([3, 1, 2], 15), word_indices, PassageSearch()
    )


def test_job_covers_all_exact_duplicates_without_false_positives(spark, sample):
    words_by_doc = {
        doc_id: split(text) for doc_id, text in load_sample_texts(sample("odd")).items()
    }
    first_seen = {}
    for doc_id, passages in rows(
        deduplicate_passages(spark, sample("odd")), "doc_id", "passages"
    ):
        words = words_by_doc[doc_id]
        duplicate_starts = [
            i
            for i in range(len(words) - 49)
            if first_seen.setdefault(hash(tuple(words[i : i + 50])), doc_id) != doc_id
        ]
        covered = {i for p in passages for i in range(p.first_word, p.end_word)}
        assert {i + k for i in duplicate_starts for k in range(50)} <= covered
        for p in passages:
            source_words = set(
                words_by_doc[p.source_id][
                    p.source_word : p.source_word + 2 * (p.end_word - p.first_word)
                ]
            )
            assert p.source_id < doc_id and p.identity >= 0.8
            assert sum(
                word in source_words for word in words[p.first_word : p.end_word]
            ) >= 0.8 * (p.end_word - p.first_word)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    passage = " ".join(random_words(1, 60))
    extra_rows = [
        (None, passage),
        (6, passage),
        (6, passage),
        (7, passage),
        (7, passage),
        (8, passage),
        (8, None),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows], clashing=True)
    )
    expected = [*EDGE_CASE_ROWS, *extra_rows[:3], (7, ""), (7, ""), *extra_rows[5:]]
    assert rows(result_df, "doc_id", "text") == rows(make_documents_df(spark, expected))


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
