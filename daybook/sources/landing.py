"""Landing areas for delivered files, stored either as files in a folder or as lines in a table.

A delivery is identified by file name and modification time, so a file resent under the same name is a new delivery.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.frames import create_local_dataframe, project, summarize
from daybook.operators.joins import broadcast_if_small
from daybook.operators.ordered import add_running_aggregates
from daybook.sources.tables import read_table
from daybook.storage.files import FileSystem, escape_glob
from daybook.storage.scratch import materialize

FILE_KEY = ("file_name", "modified_at")
LINES_SCHEMA = "file_name string, modified_at timestamp, line_no bigint, content binary"

# Spark's file readers skip names that start with a dot or an underscore.
IS_HIDDEN = "(left(file_name, 1) IN ('.', '_'))"


def file_name_expr(uri: str) -> str:
    """Return SQL that extracts the file name from a percent-encoded path, preserving literal plus signs."""
    return f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))"


class Landing(Protocol):
    def files(self) -> DataFrame:
        """Return the ``file_name``, ``modified_at`` and ``size_bytes`` of each delivery."""

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return the physical lines of the given files (default: all) in ``LINES_SCHEMA``, including line endings."""


@dataclass(frozen=True)
class LandingTable:
    """A landing area backed by a table with one row per physical line."""

    rows: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> LandingTable:
        return cls(read_table(spark, data_dir, "landing_lines"))

    def files(self) -> DataFrame:
        return summarize(self.rows, FILE_KEY, size_bytes="sum(length(content))")

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        if files_df is None:
            return self.rows
        return self.rows.join(
            broadcast_if_small(files_df.select(*FILE_KEY), files_df.count()),
            list(FILE_KEY),
            "left_semi",
        )


class LandingFolder:
    """A landing area backed by the text files in a single folder (non-recursive)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = FileSystem(spark, folder)

    def files(self) -> DataFrame:
        schema = "file_name string, millis bigint, size_bytes bigint"
        listing_df = create_local_dataframe(self._spark, self._folder.listing(), schema)
        return project(
            listing_df,
            "file_name",
            modified_at="timestamp_millis(millis)",
            size_bytes="size_bytes",
        )

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read the files as numbered lines. Large files are read in splits, and numbering continues across splits."""
        visible_files_df = (self.files() if files_df is None else files_df).filter(
            f"NOT {IS_HIDDEN}"
        )
        file_names = sorted(
            {name for (name,) in visible_files_df.select("file_name").collect()}
        )
        if not file_names:
            return create_local_dataframe(self._spark, [], LINES_SCHEMA)
        text_df = self._spark.read.text(
            [escape_glob(f"{self._folder.root}/{name}") for name in file_names],
            lineSep="\n",
        )
        lines_df = project(
            text_df,
            file_name=file_name_expr("_metadata.file_path"),
            modified_at="_metadata.file_modification_time",
            size_bytes="_metadata.file_size",
            split_start="_metadata.file_block_start",
            position="monotonically_increasing_id()",
            content="CAST(value AS BINARY)",
        )
        with_offsets_df = add_running_aggregates(
            materialize(lines_df),
            FILE_KEY,
            ["position"],
            "split_start",
            sums={"lines_before": "1", "bytes_before": "length(content) + 1"},
        )
        # Restore the line feed that the reader strips. Only a final line whose content reaches EOF had none.
        content_expr = "IF(bytes_before + length(content) < size_bytes, concat(content, X'0A'), content)"
        return materialize(
            project(
                with_offsets_df,
                *FILE_KEY,
                line_no="lines_before + 1",
                content=content_expr,
            )
        )
