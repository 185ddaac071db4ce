import os
from pathlib import Path

import sentencepiece

import corpus_pipeline
from daybook.llm.jobs import PIECE_MODEL_FILE
from daybook.operators.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, random_sentences
from tests.support import rows

BENCHMARK_QUESTION = random_sentences(0, 2)


def run_pipeline(spark, data_dir, records):
    make_documents_df(spark, records, clashing=True).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = random_sentences(1, 20)
    shared_text = random_sentences(2, 3)
    # The email address and the corrupted text are synthetic.
    retained_docs = {
        10: original,
        14: f"{shared_text} ann@mail.example",
        15: f"{shared_text}\n{random_sentences(3, 9)}",
        None: random_sentences(4, 5),
    }
    dropped_docs = [
        (10, original),
        (11, f"{original}\nThe end."),
        (12, f"{random_sentences(5, 5)}\n{BENCHMARK_QUESTION}"),
        (13, random_sentences(6, 5).replace(" ", "### ")),
    ]
    actual = rows(
        run_pipeline(
            spark, tmp_path, [*EDGE_CASE_ROWS, *retained_docs.items(), *dropped_docs]
        ),
        "doc_id",
        "ids",
        "round_trip",
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    )
    assert [
        (doc_id, tokenizer.decode(token_ids), round_trip)
        for doc_id, token_ids, round_trip in actual
    ] == [
        (None, retained_docs[None], True),
        (10, original, True),
        (14, f"{shared_text} [EMAIL]", True),
        (15, retained_docs[15], True),
    ]
    assert (
        int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))
        == corpus_pipeline.ARROW_BATCH_BYTES
    )


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()
