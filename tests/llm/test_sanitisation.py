"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

from daybook.llm.jobs import detect_personal_data
from daybook.llm.sanitisation import SanitisationPolicy, find_personal_data, sanitise
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, load_sample_texts
from tests.support import rows

CARD_NUMBER = "4111 1111 1111 1111"


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(int(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_pii_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def sanitise_texts(spark, texts, policy=SanitisationPolicy()):
    return [
        text
        for _, text in rows(
            sanitise(make_documents_df(spark, enumerate(texts)), policy)
        )
    ]


def test_identifier_spans_match_reference_detectors(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "x@y.z",
        "1.2",
        ".3",
        "255",
        "0256",
        "+1",
        " ",
        "-",
        "(55) ",
        "😀",
        "_",
    ]
    fragments += [CARD_NUMBER, "5550100"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    actual = rows(
        find_personal_data(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "spans",
    )
    identifier_spans = [
        [(s.kind, s.start, s.end) for s in spans if s.kind != "term"]
        for _, spans in actual
    ]
    assert identifier_spans == [reference_pii_spans(text) for text in texts]
    assert {kind for spans in identifier_spans for kind, _, _ in spans} == set(
        REFERENCE_DETECTORS
    )


def test_job_counts_and_digests_match_reference_detectors(spark, sample):
    def expected_summary(text):
        spans = reference_pii_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS),
            hashlib.sha256(serialised.encode()).hexdigest(),
        )

    actual = rows(detect_personal_data(spark, sample("odd")))
    texts = load_sample_texts(sample("odd"))
    assert [row[:-1] for row in actual] == sorted(
        (doc_id, *expected_summary(text)) for doc_id, text in texts.items()
    )
    assert all(bool(row[-1]) == any(row[1:5]) for row in actual)


def test_generalises_or_removes_quasi_identifiers(spark):
    background_texts = [
        f"the quarry and the mill, ann {number % 2}" for number in range(40)
    ]
    texts = [
        "the Quasimodo of Zyzzyva, ann@x.example",
        "Zyzzyva mill: ANN@x.example, quasimodo",
        "of",
        *background_texts,
    ]
    assert sanitise_texts(spark, texts) == [
        "the Qua* of [REMOVED], [EMAIL]",
        "[REMOVED] mill: [EMAIL], qua*",
        "of",
        *background_texts,
    ]


def test_term_removal_respects_disclosure_threshold_and_min_texts(spark):
    texts = [
        "harbour lone 10.0.0.1",
        "harbour 10.0.0.1",
        "harbour a",
        "harbour b",
        *(f"f {n}" for n in range(124)),
    ]
    # "harbour" discloses log(32) / log(64) of the IP address's information; "lone" discloses all of it but occurs in only one text.
    with_min_one, with_min_two = (
        sanitise_texts(spark, texts, policy)[:3]
        for policy in (SanitisationPolicy(0.84), SanitisationPolicy(0.83, min_texts=2))
    )
    assert with_min_one == ["harbour [REMOVED] [IP]", "harbour [IP]", "harbour a"]
    assert with_min_two == ["[REMOVED] lone [IP]", "[REMOVED] [IP]", "harbour a"]


def test_fully_redacts_overlapping_spans(spark):
    texts = ["😀\ufeff 1.2.3.4@mail.example\ufeff.", f"+1 555 010 0100. {CARD_NUMBER}"]
    assert sanitise_texts(spark, texts, SanitisationPolicy(min_texts=2)) == [
        "😀\ufeff [EMAIL]\ufeff.",
        "+1 555 010 0100. [CARD]",
    ]


def test_handles_very_long_texts(spark):
    texts = [
        "a" * 300_000 + " @ " + "7" * 300_000,
        "".join(f"é u{n}@mail.example " for n in range(20_000)),
        "é",
    ]
    assert sanitise_texts(spark, texts) == [texts[0], "é [EMAIL] " * 20_000, "é"]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (None, CARD_NUMBER), (6, CARD_NUMBER), (6, CARD_NUMBER)],
        clashing=True,
    )
    masked_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (None, "[CARD]"), (6, "[CARD]"), (6, "[CARD]")],
        clashing=True,
    )
    dfs_with_length = [
        df.selectExpr("*", "bigint(length(text)) AS n_chars")
        for df in (docs_df, masked_df)
    ]
    assert rows(sanitise(dfs_with_length[0])) == rows(dfs_with_length[1])


def test_handles_empty_input(spark):
    assert sanitise(make_documents_df(spark, [])).isEmpty()
