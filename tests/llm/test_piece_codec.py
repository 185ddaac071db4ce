import os
import random
import struct
from dataclasses import replace
from pathlib import Path

import pytest
import sentencepiece

from daybook.llm.jobs import PIECE_MODEL_FILE, tokenise_documents
from daybook.llm.piece_codec import decode, encode
from daybook.llm.piece_model import NORMAL, PieceModel
from daybook.operators.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, load_sample_texts
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))


def load_reference_tokenizer(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.content)


def write_unigram_model(path, scores):
    """Write a unigram model of the given pieces that has no byte fallback and collapses whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [encode_piece(*entry, 1) for entry in scores.items()]
    path.write_bytes(
        b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    return path


def encode_texts(spark, texts, model, **settings):
    return [
        ids
        for _, ids in rows(
            encode(make_documents_df(spark, enumerate(texts)), model, **settings)
        )
    ]


@pytest.mark.parametrize("dictionary_bytes", [0, 20_000])
def test_encode_matches_sentencepiece_regardless_of_broadcast_size(
    spark, model, dictionary_bytes
):
    rng = random.Random(5)
    alphabets = [
        list(model.vocabulary),
        [*"aeinst   ", "th", "ing"],
        [*" -=*.0\n\r▁é😀\U00010348中", "    "],
    ]
    texts = [
        "".join(rng.choices(pieces, k=rng.randrange(40)))
        for pieces in alphabets
        for _ in range(300)
    ]
    texts += [character * count for character in " a-" for count in range(1, 70)]
    assert encode_texts(
        spark, texts, model, dictionary_bytes=dictionary_bytes
    ) == load_reference_tokenizer(model).encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(6)
    pieces = {
        *"▁ab",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("ab", k=n % 4 + 1))
            for n in range(30)
        ),
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
    model = PieceModel.load(write_unigram_model(tmp_path / "made_up.model", scores))
    texts = ["".join(rng.choices("aaabbb  z", k=rng.randrange(30))) for _ in range(300)]
    actual = encode_texts(spark, texts, model)
    expected = load_reference_tokenizer(model).encode(texts)
    # Segmentations with the same pieces in a different order have equal scores, so floating-point rounding breaks the tie.
    assert [sorted(ids) for ids in actual] == [sorted(ids) for ids in expected]
    assert load_reference_tokenizer(model).decode(actual) == load_reference_tokenizer(
        model
    ).decode(expected)


def test_decode_matches_sentencepiece(spark, model):
    rng = random.Random(7)
    id_lists = [
        [rng.choice([0, 1, 2, 13, rng.randrange(259, 32_000)]) for _ in range(n % 9)]
        for n in range(300)
    ]
    edge_cases = [None, [None, 99_999], [3 + 0xFF]]
    decoded_df = decode(
        create_local_dataframe(
            spark, enumerate([*id_lists, *edge_cases]), "n int, ids array<int>"
        ),
        model,
    )
    expected = [
        *(load_reference_tokenizer(model).decode(ids) for ids in id_lists[:1]),
        *load_reference_tokenizer(model).decode(id_lists[1:]),
    ]
    assert [text for _, text in rows(decoded_df, "n", "text")] == [
        *expected,
        None,
        " ⁇  ⁇ ",
        "\ufffd",
    ]


def test_round_trip_handles_edge_case_rows_long_texts_and_column_name_collisions(
    spark, model
):
    long_rows = [
        (6, "in" * 500 + "." + "in" * 300_000 + " " * 300_000),
        (7, "a very long text. " * 200_000),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *long_rows], clashing=True)
    actual = rows(
        decode(encode(docs_df, model, keep=("doc_id", "key")), model),
        "doc_id",
        "text",
        "key",
        "ids",
    )
    assert [row[:3] for row in actual] == rows(docs_df, "doc_id", "text", "key")
    assert all(
        ids == (None if text is None else load_reference_tokenizer(model).encode(text))
        for _, text, _, ids in actual
    )


def test_verify_flags_failed_round_trip_and_runs_python_steps_in_separate_stages(
    spark, model
):
    verified_df = encode(
        make_documents_df(spark, [(1, "a b"), (2, "a▁b"), (3, None)]),
        model,
        verify=True,
    )
    assert rows(verified_df, "doc_id", "round_trip") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert "SortMergeJoin" in get_executed_plan(
        verified_df
    ) and "Broadcast" not in get_executed_plan(verified_df)


def test_rejects_merges_ranked_before_their_parts(model):
    invalid_model = replace(
        model, pieces=["a", "aa", "aaa"], scores=[-9.0, -2.0, -1.0], kinds=[NORMAL] * 3
    )
    with pytest.raises(ValueError, match="before its own parts"):
        invalid_model.piece_table()


def test_handles_empty_input(spark, model):
    assert decode(encode(make_documents_df(spark, []), model), model).isEmpty()


def test_job_matches_sentencepiece(spark, sample, model):
    texts = load_sample_texts(sample("odd"))
    tokenizer = load_reference_tokenizer(model)
    expected = {
        doc_id: None if text is None else tokenizer.encode(text)
        for doc_id, text in texts.items()
    }
    actual = rows(tokenise_documents(spark, sample("odd")))
    assert actual == [
        (doc_id, len(ids or ()), ids, True) for doc_id, ids in sorted(expected.items())
    ]
