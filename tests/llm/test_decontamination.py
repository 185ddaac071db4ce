from importlib.resources import files

import pytest

from daybook.llm.decontamination import drop_contaminated, find_contamination
from daybook.llm.jobs import detect_benchmark_contamination
from daybook.operators.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import assert_matches_sql, rows

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (7, "Which café stands at the end of the old north road?", "The Blue Door"),
    (10, "blue door", None),
    (11, "?!", ""),
    (None, "nameless item", None),
]


@pytest.fixture
def benchmark(spark):
    return create_local_dataframe(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string, answer string"
    )


@pytest.mark.parametrize("automaton_text_bytes", [1_000, 30])
def test_matches_ignore_case_and_punctuation_and_map_to_original_offsets(
    spark, benchmark, automaton_text_bytes
):
    excerpt = "WHICH café--stands at the\nend of the old (north"
    texts = {
        1: f"😀 née: {excerpt} gate",
        2: "The blue DOOR; a nameless item",
        3: "blue doors",
    }
    result_df = find_contamination(
        make_documents_df(spark, texts.items()),
        benchmark,
        ("text", "answer"),
        10,
        automaton_text_bytes,
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "items") == [
        (1, 13, 10, ["7"]),
        (2, 6, 5, ["10", "7"]),
        (3, 2, 0, []),
    ]
    matched_texts = [
        texts[doc_id][span.start : span.end]
        for doc_id, spans in rows(result_df, "doc_id", "spans")
        for span in spans
    ]
    assert matched_texts == [excerpt, "The blue DOOR", "nameless item"]


def test_ngrams_do_not_cross_document_boundaries(spark, benchmark):
    docs_df = make_documents_df(spark, [(1, "a blue"), (2, "door b")]).coalesce(1)
    assert rows(find_contamination(docs_df, benchmark), "n_hit") == [0, 0]


def test_finds_match_at_end_of_long_document(spark, benchmark):
    docs_df = make_documents_df(
        spark, [(1, " ".join([*random_words(1, 500_000), "blue door"]))]
    )
    assert rows(find_contamination(docs_df, benchmark), "n_words", "n_hit") == [
        (500_002, 2)
    ]


def test_preserves_edge_case_rows_and_conflicting_columns(spark, benchmark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (6, "a blue door")], clashing=True
    )
    assert rows(find_contamination(docs_df, benchmark), "n_words") == [
        0,
        0,
        0,
        0,
        2,
        2,
        3,
        5,
        6,
        6,
    ]
    assert rows(drop_contaminated(docs_df, benchmark)) == rows(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    )


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    assert rows(
        find_contamination(
            make_documents_df(spark, [(1, "blue door")]), benchmark.limit(0)
        ),
        "n_hit",
    ) == [0]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, sample, size):
    sql = files("daybook.llm").joinpath("benchmark_contamination.sql").read_text()
    assert_matches_sql(
        detect_benchmark_contamination(spark, sample(size)),
        sql,
        sample(size),
        ["spans"],
    )
