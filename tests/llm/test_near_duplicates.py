from collections import Counter, defaultdict
from itertools import combinations

import pytest

from daybook.llm import tiles
from daybook.llm.chosen_path import ChosenPathSearch
from daybook.llm.jobs import cluster_near_duplicates
from daybook.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_clusters,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_words,
    load_sample_texts,
    split,
)
from tests.support import rows


def brute_force_similar_pairs(texts):
    tokens = {doc_id: split(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for doc_id, w in tokens.items()
    }
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles):
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    jaccard = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlap_counts.items()
    }
    return {
        pair: similarity for pair, similarity in jaccard.items() if similarity >= 0.8
    }


def brute_force_clusters(texts):
    edges = brute_force_similar_pairs(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return sorted((doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts)


def make_texts_by_id(word_lists):
    return {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}


def test_includes_pairs_at_threshold_and_excludes_pairs_below(spark):
    originals = [random_words(seed, 104) for seed in range(300)]
    texts = make_texts_by_id(
        [
            *originals,
            *(words[: 84 if n < 200 else 83] for n, words in enumerate(originals)),
        ]
    )
    assert rows(find_similar_pairs(make_documents_df(spark, texts.items()))) == [
        (doc_id, doc_id + 300, 0.8) for doc_id in range(200)
    ]


@pytest.mark.parametrize("task_sets", [25, 1_000])
def test_dense_clusters_boilerplate_and_chains_match_brute_force(spark, task_sets):
    base = random_words(1, 150)
    header = random_words(2, 60)
    chain_words = random_words(3, 400)
    dense_cluster = [
        replace_words(base, {seed, (7 * seed) % 150}, seed) for seed in range(90)
    ]
    dense_cluster += [replace_words(base, {3 * seed}, -seed) for seed in range(40)]
    boilerplate = [header + random_words(100 + seed, 25) for seed in range(60)]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts = make_texts_by_id(
        [*dense_cluster, *boilerplate, boilerplate[0][:-2], *chain, *[base] * 30]
    )
    search = ChosenPathSearch(task_sets=task_sets, bucket_size=8)
    assert rows(
        find_similarity_clusters(
            make_documents_df(spark, texts.items()), search, block_texts=16
        )
    ) == brute_force_clusters(texts)


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_links = tiles._links
    monkeypatch.setattr(
        tiles,
        "_links",
        lambda tile, *args: comparison_count.add(len(tile))
        or original_links(tile, *args),
    )
    base = random_words(1, 120)
    texts = make_texts_by_id(
        replace_words(base, {seed % 120}, seed) for seed in range(5_000)
    )
    assert rows(find_similarity_clusters(make_documents_df(spark, texts.items()))) == [
        (doc_id, 0, 4_999) for doc_id in texts
    ]
    assert comparison_count.value == 0


def test_job_matches_brute_force(spark, sample):
    assert rows(cluster_near_duplicates(spark, sample("odd"))) == brute_force_clusters(
        load_sample_texts(sample("odd"))
    )


def test_runs_needed_increases_with_recall_and_depth():
    assert (
        ChosenPathSearch().runs_needed(1)
        < ChosenPathSearch().runs_needed(10)
        < ChosenPathSearch(recall=0.9999).runs_needed(10)
    )
    assert ChosenPathSearch(threshold=1).runs_needed(10) == 1
    with pytest.raises(ValueError):
        ChosenPathSearch(recall=1)


def test_handles_edge_case_rows_long_documents_and_conflicting_columns(spark):
    long_doc_words = random_words(5, 200_000)
    extra_rows = [
        (None, "ONE  id"),
        (7, " ".join(long_doc_words)),
        (8, " ".join(replace_words(long_doc_words, range(0, 200_000, 100)))),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows], clashing=True)
    assert rows(find_similarity_clusters(docs_df)) == [
        (None, None, 0),
        (None, None, 0),
        (None, 5, 1),
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 1),
        (4, 4, 1),
        (5, 5, 0),
        (5, 5, 1),
        (7, 7, 1),
        (8, 7, 1),
    ]
    expected_rows = [*dict.fromkeys(EDGE_CASE_ROWS), extra_rows[1]]
    assert rows(drop_near_duplicates(docs_df)) == rows(
        make_documents_df(spark, expected_rows, clashing=True)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
