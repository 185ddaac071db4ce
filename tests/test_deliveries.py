"""Tests for parsing delivered files. The malformed files are synthetic."""

import hashlib
import json
import os
import random
from datetime import date

import pytest

from daybook.columns import AS_OF_DATE
from daybook.functions.business_days import BusinessCalendar
from daybook.operators.frames import create_local_dataframe
from daybook.plans.ingest.fingerprints import (
    compute_content_hashes,
    fingerprint_records,
)
from daybook.sources import records as stitching
from daybook.sources.deliveries import Deliveries
from daybook.sources.discovery import discover_deliveries
from daybook.sources.landing import LandingFolder
from daybook.sources.records import NULL_TOKENS
from tests.support import (
    MON,
    TUE,
    make_file_bytes,
    landing,
    make_notes_spec,
    rows,
    spy_on_row_counts,
)

HEADER = make_file_bytes("ABC")
SEPARATOR = '"\t"'


def parse(spark, files, *specs, **options):
    return Deliveries(
        landing(spark, files).lines(), specs or [make_notes_spec()], **options
    )


def reference_parse(content):
    """Parse a file sequentially and return its records and the line number of the first malformed record, if any."""
    header, *lines = (
        line.rstrip("\r") for line in content.decode("latin-1").split("\n")
    )
    num_columns = len(header.split(SEPARATOR))
    records = []
    pending_lines = {}
    for line_no, line in enumerate(lines, start=2):
        if line:
            pending_lines[line_no] = line
            text = "".join(pending_lines.values())
            parts = text.split(SEPARATOR)
            if len(parts) >= num_columns:
                if (
                    len(parts) > num_columns
                    or parts[0][:1] != '"'
                    or parts[-1][-1:] != '"'
                    or len(text) < 2
                ):
                    break
                fields = [
                    None if field in NULL_TOKENS else field
                    for field in text[1:-1].split(SEPARATOR)
                ]
                records.append(
                    (len(records) + 1, min(pending_lines), len(pending_lines), fields)
                )
                pending_lines = {}
    return records, min(pending_lines, default=None)


def generate_random_file(rng, alphabet):
    """Generate a file of multiline records with occasional corruption.

    Line breaks can occur anywhere before the last field, even within separators.
    """
    num_columns = rng.randint(1, 4)
    content = make_file_bytes("ABCD"[:num_columns])
    for _ in range(rng.randint(0, 6)):
        fields = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 3)))
            for _ in range(num_columns)
        ]
        record = make_file_bytes(fields, end="")
        last_field_offset = len(record) - len(fields[-1]) - 2
        for offset, byte in enumerate(record):
            at_tab = 9 in record[max(offset - 1, 0) : offset + 1]
            if ("\t" in alphabet or not at_tab) and rng.random() < (
                0.3 if offset <= last_field_offset else 0.01
            ):
                content += rng.choice([b"\n", b"\r\n", b"\n\n"])
            content += bytes([byte]) if at_tab or rng.random() > 0.005 else b""
        content += b"\n"
    return content


@pytest.mark.parametrize("slice_lines", [3, 1000])
@pytest.mark.parametrize("alphabet", ['xé"', 'x"\t'])
def test_multiline_parsing_matches_sequential_reference(spark, alphabet, slice_lines):
    rng = random.Random(7)
    files = {f"notes_{i}.txt": generate_random_file(rng, alphabet) for i in range(400)}
    expected = {name: reference_parse(content) for name, content in files.items()}
    assert 20 < sum(bad_line is not None for _, bad_line in expected.values()) < 300

    parsed = parse(
        spark, files, make_notes_spec(columns={"a": "A"}), slice_lines=slice_lines
    )
    assert dict(rows(parsed.files, "file_name", "bad_line")) == {
        name: bad_line for name, (_, bad_line) in expected.items()
    }
    assert rows(parsed.records().drop("source_name", "modified_at")) == sorted(
        (name, *record)
        for name, (records, bad_line) in expected.items()
        if bad_line is None
        for record in records
    )


def test_malformed_files_are_rejected_with_reason(spark):
    malformed_cases = {
        "empty": (b"", "no_header", None, None),
        "blank_first_line": (b"\r\n" + HEADER, "no_header", None, None),
        "unquoted": (b"A\tB\tC\n", "unquoted_header", None, None),
        "lacking": (make_file_bytes("Ax"), "missing_columns", ["b", "c"], None),
        "twice": (make_file_bytes("ABCa"), "repeated_column", None, None),
        "too_many": (HEADER + make_file_bytes("123", "1234"), "bad_record", None, 3),
        "cut_off": (HEADER + b'"1"\t"x', "bad_record", None, 2),
        "break_in_last_field": (
            HEADER + make_file_bytes(["1", "x", "y\nz"], "123"),
            "bad_record",
            None,
            2,
        ),
        "unquoted_body": (HEADER + b"1\t2\t3\n" * 5, "bad_record", None, 2),
    }
    files = {f"notes_{name}.txt": case[0] for name, case in malformed_cases.items()} | {
        "notes_fine.txt": HEADER,
        "x.txt": b"",
    }
    actual = rows(
        parse(spark, files).rejects(),
        "file_name",
        "reason",
        "missing_columns",
        "bad_line",
    )
    assert actual == sorted(
        (f"notes_{name}.txt", *case[1:]) for name, case in malformed_cases.items()
    )


def test_columns_are_mapped_by_header_name(spark):
    spec = make_notes_spec(
        columns={"a": ["A", "Ay"], "b": "X.1", "c": {"header": "C", "required": False}}
    )
    files = {
        "notes_1.txt": make_file_bytes(
            ["A", "X", "X", "C", "X"], ["1", "2", "3", "NA", 'say "é"']
        ),
        "notes_2.txt": make_file_bytes(["X", "X", "Ay"], ["na", "", " 6 "], end="\r\n"),
    }
    columns = ["a", "b", "c", "X", "X.2"]
    assert [row[:5] for row in rows(parse(spark, files, spec).rows(spec, columns))] == [
        (" 6 ", None, None, "na", None),
        ("1", "3", None, "2", 'say "é"'),
    ]


def test_sources_can_use_different_dialects(spark):
    other_spec = make_notes_spec(
        name="other", pattern="other_?.csv", delimiter="|", quote="'", encoding="utf-8"
    )
    files = {
        "notes_1.txt": HEADER + make_file_bytes("1é3"),
        "other_1.csv": "'A'|'B'|'C'\n'4'|'€\n|'|'6'\n".encode(),
    }
    assert rows(
        parse(spark, files, make_notes_spec(), other_spec).records(),
        "source_name",
        "fields",
    ) == [
        ("notes", ["1", "é", "3"]),
        ("other", ["4", "€|", "6"]),
    ]


def test_header_is_the_lowest_numbered_line(spark):
    lines_df = landing(
        spark, {"notes_1.txt": HEADER + make_file_bytes(["1", "2\n2", "3"])}
    ).lines()
    renumbered = Deliveries(
        lines_df.withColumn("line_no", lines_df.line_no * 10), [make_notes_spec()]
    )
    assert rows(renumbered.records(), "first_line", "fields") == [
        (20, ["1", "22", "3"])
    ]


def test_discovery_matches_patterns_and_parses_dates_from_file_names(spark):
    matching_names = [
        "notes_260302.txt",
        "notes_2603031200.txt",
        "notes_690101.txt",
        "notes_260230.txt",
        "notes_x.txt",
    ]
    unmatched_names = [
        "NOTES_260302.txt",
        "notes_260302.txt.tmp",
        "my_notes_260302.txt",
    ]
    files_df = landing(
        spark, dict.fromkeys(matching_names + unmatched_names, HEADER)
    ).files()
    deliveries_df = discover_deliveries(
        files_df,
        [make_notes_spec()],
        BusinessCalendar(closed_days=(date(2026, 2, 27),)),
    )
    assert rows(deliveries_df, "file_name", "file_date", "data_as_of_date") == [
        ("notes_260230.txt", None, None),
        ("notes_260302.txt", MON, date(2026, 2, 26)),
        ("notes_2603031200.txt", TUE, MON),
        ("notes_690101.txt", date(1969, 1, 1), date(1968, 12, 31)),
        ("notes_x.txt", None, None),
    ]


def test_landing_folder_preserves_bytes_across_input_splits(spark, configure, tmp_path):
    rng = random.Random(3)
    long_content = HEADER + b"".join(
        make_file_bytes([str(n), "é" * rng.randint(0, 30), "x"], end="\r\n")
        for n in range(60)
    )
    files = {
        "notes_1.txt": long_content,
        "notes [a+b] 100%.txt": HEADER + b'\n"no"\t"line"\t"end"',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "notes_empty.txt").touch()
    os.mkdir(tmp_path / "notes_folder.txt")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    folder = LandingFolder(spark, str(tmp_path))
    columns = ("file_name", "line_no", "content")
    assert rows(folder.lines(), *columns) == rows(
        landing(spark, files).lines(), *columns
    )
    expected_sizes = {name: len(content) for name, content in files.items()} | {
        "notes_empty.txt": 0
    }
    assert dict(rows(folder.files(), "file_name", "size_bytes")) == expected_sizes


def test_content_hashes_match_sha256_of_raw_bytes(spark):
    files = {
        "empty": b"",
        "lf": b"a\nb\n",
        "crlf": b"a\r\nb\r\n",
        "noise": random.Random(1).randbytes(20_000),
    }
    hashes_df = compute_content_hashes(landing(spark, files).lines(), chunk_lines=4)
    assert rows(hashes_df, "file_name", "size_bytes", "sha256") == sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    )


def test_record_hashes_match_md5_of_python_json(spark):
    texts = [
        None,
        "",
        "plain",
        'q"uote/\\',
        "\b\f\n\r\t",
        "\x00\x1f\x7f",
        "Émile ß €",
        "😀",
        "\\u00E9",
        "\\é\\\\uABCD",
    ]
    records = [(text, "k", day) for text in texts for day in (MON, None)]
    df = create_local_dataframe(
        spark, records, f"b string, B2 string, {AS_OF_DATE} date"
    )

    def expected_hash(text):
        serialized = json.dumps(
            {"b": text, "B2": "k"}, sort_keys=True, separators=(",", ":")
        )
        return hashlib.md5(serialized.encode()).hexdigest()

    assert rows(fingerprint_records(df, "b")) == sorted(
        (expected_hash(text), text, 2, MON, MON) for text in texts
    )


def test_adjacent_line_lookup_is_limited_to_files_with_split_separators(
    spark, monkeypatch
):
    materialized_counts = spy_on_row_counts(monkeypatch, stitching, "materialize")
    files = {
        "notes_1.txt": HEADER + b'"a"\t\n"b"\t"c"\n',
        "notes_2.txt": make_file_bytes("ABC", "def", "ghi"),
    }
    assert rows(parse(spark, files).records(), "fields") == [
        list("abc"),
        list("def"),
        list("ghi"),
    ]
    assert max(materialized_counts) == 2
