"""Content hashes for detecting files and records that the vendor redelivers unchanged."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, exclude_system_columns
from daybook.functions.hashing import portable_json_md5, to_sorted_json
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension
from daybook.sources.landing import FILE_KEY, LandingTable
from daybook.sources.tables import read_extract
from daybook.storage.scratch import materialize

CHUNK_LINES = 1024


def compute_content_hashes(
    lines_df: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Compute the size and SHA-256 of each file.

    SHA-256 must consume a file's bytes in order. Lines are therefore sorted and concatenated into
    chunks in parallel, and only the assembled chunks are streamed through the hash sequentially.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in zip(*batch.columns))
        digests = []
        for (file_name, modified_micros), file_chunks in groupby(
            chunks, lambda chunk: (chunk[0].as_py(), chunk[1].as_py())
        ):
            hasher, size_bytes = hashlib.sha256(), 0
            for *_, content in file_chunks:
                hasher.update(content.as_buffer())
                size_bytes += content.as_buffer().size
            digests.append(
                {
                    "file_name": file_name,
                    "micros": modified_micros,
                    "size_bytes": size_bytes,
                    "sha256": hasher.hexdigest(),
                }
            )
        if digests:
            yield pa.RecordBatch.from_pylist(digests)

    chunk_key = ["file_name", "micros", "chunk_no"]
    keyed_lines_df = project(
        lines_df,
        "*",
        micros="unix_micros(modified_at)",
        chunk_no=f"line_no DIV {chunk_lines}",
    )
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, CAST(content AS STRING) AS bytes))).bytes"
    chunks_df = summarize(
        keyed_lines_df,
        chunk_key,
        content=f"CAST(array_join({sorted_lines_expr}, '') AS BINARY)",
    )
    hashes_df = (
        chunks_df.repartition("file_name", "micros")
        .sortWithinPartitions(*chunk_key)
        .mapInArrow(
            hash_files,
            "file_name string, micros bigint, size_bytes bigint, sha256 string",
        )
    )
    return hashes_df.selectExpr(
        "file_name", "timestamp_micros(micros) AS modified_at", "size_bytes", "sha256"
    )


def file_content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every delivered file and identify the earliest delivery with identical content."""
    hashes_df = materialize(
        compute_content_hashes(LandingTable.in_folder(spark, data_dir).lines())
    )
    first_deliveries_df = summarize(
        hashes_df, ["sha256"], original="min(struct(modified_at, file_name))"
    )
    return project(
        join_dimension(hashes_df, first_deliveries_df, ["sha256"]),
        *FILE_KEY,
        "size_bytes",
        "sha256",
        first_file_name="original.file_name",
        is_repeat="struct(modified_at, file_name) <> original",
    )


def fingerprint_records(bronze_df: DataFrame, label_column: str) -> DataFrame:
    """Return each distinct raw record's hash, ``label_column``, row count, and first and last as-of dates."""
    serialized_df = project(
        bronze_df,
        label_column,
        AS_OF_DATE,
        json=to_sorted_json(exclude_system_columns(bronze_df.columns)),
    )
    return summarize(
        project(
            serialized_df,
            label_column,
            AS_OF_DATE,
            record_hash=portable_json_md5("json"),
        ),
        ["record_hash", label_column],
        row_count="count(*)",
        first_as_of=f"min({AS_OF_DATE})",
        last_as_of=f"max({AS_OF_DATE})",
    )


def record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint raw client records to show which are redelivered unchanged across days."""
    return fingerprint_records(read_extract(spark, data_dir, "clients"), "client_code")
