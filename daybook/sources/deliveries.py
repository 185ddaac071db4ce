"""Validate delivered files and parse the records of the valid ones into columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import AS_OF_DATE, LINE_NUMBER, MODIFIED_AT, SOURCE_FILE
from daybook.functions.business_days import BusinessCalendar
from daybook.functions.sql import literal, literal_list
from daybook.operators.frames import project, summarize
from daybook.operators.joins import broadcast_if_small
from daybook.operators.ordered import ROWS_PER_TASK
from daybook.parallel import run_in_parallel
from daybook.sources.discovery import DELIVERY_KEY, file_date, match_sources
from daybook.sources.headers import map_headers, split_fields
from daybook.sources.holidays import read_calendar
from daybook.sources.landing import FILE_KEY, LandingTable
from daybook.sources.records import null_if_token, reassemble_records
from daybook.sources.specs import SourceSpec, case_by_source, get_vendor_spec
from daybook.storage.scratch import materialize


class Deliveries:
    """Parses the files in ``lines`` that match one of ``specs``. Each step is computed on first use and cached."""

    def __init__(
        self,
        lines: DataFrame,
        specs: Sequence[SourceSpec],
        slice_lines: int = ROWS_PER_TASK,
    ) -> None:
        self._specs = specs
        self._slice_lines = slice_lines
        # Filter on the prefix before the first wildcard: unlike the full pattern, it supports predicate pushdown.
        prefixes = sorted({re.split(r"[*?]", spec.pattern)[0] for spec in specs})
        self._lines = lines.filter(
            " OR ".join(
                f"startswith(file_name, {literal(prefix)})" for prefix in prefixes
            )
        )
        self._shape = self._measure()

    def _measure(self) -> dict[str, int]:
        """Compute, in a single pass, the four file statistics that determine the read strategy."""
        hex_delimiters = sorted(
            {spec.delimiter.encode(spec.encoding).hex() for spec in self._specs}
        )
        has_boundary_delimiter = " OR ".join(
            f"startswith(content, X'{delimiter}') OR endswith(content, X'{delimiter}') "
            f"OR contains(content, X'{delimiter}0A') OR contains(content, X'{delimiter}0D')"
            for delimiter in hex_delimiters
        )
        file_stats_df = summarize(
            self._lines,
            FILE_KEY,
            first="min(line_no)",
            lines="count(*)",
            cut=f"bool_or({has_boundary_delimiter})",
        )
        summary_df = project(
            file_stats_df,
            file_count="count(*)",
            last_header_line="coalesce(max(first), 0)",
            longest_file="coalesce(max(lines), 0)",
            files_with_cuts="count_if(cut)",
        )
        return summary_df.collect()[0].asDict()

    def _per_file(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self._shape["file_count"])

    @cached_property
    def headers(self) -> DataFrame:
        """One row per delivery with its mapped headers and a ``delivery_id`` surrogate key local to this instance."""
        leading_lines_df = self._lines.filter(
            f"line_no <= {self._shape['last_header_line']}"
        )
        first_lines_df = summarize(
            leading_lines_df,
            FILE_KEY,
            line_no="min(line_no)",
            content="min_by(content, line_no)",
        )
        mapped_df = map_headers(match_sources(first_lines_df, self._specs), self._specs)
        with_id_df = project(
            mapped_df, "*", delivery_id="monotonically_increasing_id()"
        )
        return materialize(with_id_df)

    @cached_property
    def _records(self) -> DataFrame:
        valid_headers_df = self.headers.filter("header_problem IS NULL")
        layouts_df = project(
            valid_headers_df,
            *DELIVERY_KEY,
            "delivery_id",
            "header_line",
            width="size(column_names)",
        )
        data_lines_df = self._lines.join(
            self._per_file(layouts_df), list(FILE_KEY)
        ).filter("line_no > header_line")
        slice_lines = (
            self._slice_lines
            if self._shape["longest_file"] > self._slice_lines
            else None
        )
        return materialize(
            reassemble_records(
                data_lines_df,
                self._specs,
                slice_lines,
                self._shape["files_with_cuts"] > 0,
            )
        )

    @cached_property
    def files(self) -> DataFrame:
        """One row per delivery with its ``record_count`` and, if it cannot be loaded, the rejection ``reason``.

        A single malformed record rejects the whole file, since all later record boundaries may be wrong.
        """
        counts_df = summarize(
            self._records,
            ["delivery_id"],
            records="count(*)",
            bad_line="min(IF(is_bad, first_line, NULL))",
        )
        validation_df = project(
            self.headers.join(self._per_file(counts_df), "delivery_id", "left"),
            *DELIVERY_KEY,
            "delivery_id",
            "column_names",
            "missing_columns",
            "bad_line",
            reason="coalesce(header_problem, IF(bad_line IS NULL, NULL, 'bad_record'))",
            record_count="coalesce(records, 0)",
        )
        return materialize(validation_df)

    def rejects(self) -> DataFrame:
        return self.files.filter("reason IS NOT NULL").select(
            *DELIVERY_KEY, "reason", "missing_columns", "bad_line"
        )

    def records(self) -> DataFrame:
        """Return the records of the valid files, with their fields in file order."""
        valid_files_df = self.files.filter("reason IS NULL").select(
            "delivery_id", *FILE_KEY
        )
        return project(
            self._records.join(self._per_file(valid_files_df), "delivery_id"),
            *DELIVERY_KEY,
            "record_no",
            "first_line",
            "line_count",
            fields=f"transform({case_by_source(self._specs, split_fields)}, field -> {null_if_token('field')})",
        )

    def rows(
        self,
        spec: SourceSpec,
        columns: Sequence[str],
        rename: Callable[[str], str] = str,
        files: DataFrame | None = None,
        **file_exprs: str,
    ) -> DataFrame:
        """Return the records of a source's valid files as string ``columns``, resolved by name in each file.

        Columns missing from a file are null. The source file and line metadata come next, followed by
        ``file_exprs``, which are evaluated once per file. ``files`` may be a subset of ``self.files``
        and may include additional columns for those expressions to use.
        """
        indices_expr = f"transform(array({literal_list(columns)}), name -> int(array_position(column_names, name)) - 1)"
        source_filter = f"source_name = {literal(spec.name)}"
        records_df = self._records.filter(source_filter)
        valid_files_df = (self.files if files is None else files).filter(
            f"{source_filter} AND reason IS NULL"
        )
        layouts_df = project(
            valid_files_df, "delivery_id", *FILE_KEY, places=indices_expr, **file_exprs
        )
        split_df = project(
            records_df.join(self._per_file(layouts_df), "delivery_id"),
            "*",
            fields=split_fields(spec),
        )
        field_exprs = {
            f"field_{i}": f"get(fields, places[{i}])" for i in range(len(columns))
        }
        extracted_df = project(split_df, "*", **field_exprs)
        result_df = extracted_df.selectExpr(
            *map(null_if_token, field_exprs), *FILE_KEY, "first_line", *file_exprs
        )
        return result_df.toDF(
            *map(rename, columns), SOURCE_FILE, MODIFIED_AT, LINE_NUMBER, *file_exprs
        )

    def dated_rows(self, spec: SourceSpec, calendar: BusinessCalendar) -> DataFrame:
        """Return a source's declared columns, plus the as-of business date of each file."""
        as_of_expr = calendar.previous_business_day(
            file_date("file_name", spec.date_regex, spec.date_format)
        )
        return self.rows(spec, spec.column_names, **{AS_OF_DATE: as_of_expr})


def read_delivered_rows(
    spark: SparkSession, data_dir: str, *sources: str
) -> list[DataFrame]:
    """Parse the landing files into one DataFrame per source, without loading them into the warehouse."""
    specs = [get_vendor_spec(source) for source in sources]

    def parse_deliveries() -> Deliveries:
        return Deliveries(LandingTable.in_folder(spark, data_dir).lines(), specs)

    deliveries, calendar = run_in_parallel(
        spark, parse_deliveries, lambda: read_calendar(spark, data_dir)
    )
    return [deliveries.dated_rows(spec, calendar) for spec in specs]
