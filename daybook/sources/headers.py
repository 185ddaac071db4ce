"""Parse the header line of each delivery and map its headers to table columns."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.sql import first_matching_name, literal
from daybook.operators.frames import project
from daybook.sources.discovery import DELIVERY_KEY
from daybook.sources.specs import SourceSpec, case_by_source


def line_text(spec: SourceSpec) -> str:
    """Return SQL that decodes a line's ``content`` to a string and strips the line ending.

    Trimming scans the whole string, so an LF or CRLF that follows a quote is removed by position instead.
    """

    def decode_expr(content: str) -> str:
        is_latin1 = spec.codec == "iso8859-1"
        return (
            f"decode({content}, 'ISO-8859-1')"
            if is_latin1
            else f"make_valid_utf8(CAST({content} AS STRING))"
        )

    def strip_ending_clause(line_ending: str) -> str:
        suffix_hex = (spec.quote + line_ending).encode(spec.encoding).hex()
        stripped_expr = f"substr(content, 1, length(content) - {len(line_ending)})"
        return (
            f"WHEN endswith(content, X'{suffix_hex}') THEN {decode_expr(stripped_expr)}"
        )

    fast_path_clauses = " ".join(map(strip_ending_clause, ("\n", "\r\n")))
    return rf"CASE {fast_path_clauses} ELSE trim(TRAILING '\r\n' FROM {decode_expr('content')}) END"


def split_fields(spec: SourceSpec) -> str:
    """Return SQL that strips the outer quotes from ``text`` and splits it into fields."""
    return f"split(substr(text, 2, length(text) - 2), {literal(re.escape(spec.separator))})"


def is_quoted_expr(spec: SourceSpec) -> str:
    return f"(startswith(text, {literal(spec.quote)}) AND endswith(text, {literal(spec.quote)}))"


def _source_lookup_expr(values_by_source: dict[str, object], value_type: str) -> str:
    """Return SQL that looks up a value by ``source_name``. JSON encoding keeps the map a single literal in the plan."""
    return f"from_json({literal(json.dumps(values_by_source))}, 'MAP<STRING, {value_type}>')[source_name]"


def map_headers(first_lines_df: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Derive each delivery's column names and header errors from the ``line_no`` and ``content`` of its first line.

    Duplicate headers get a numeric suffix: ``Note.1``, ``Note.2`` and so on. A header that is not in the
    spec is used as the column name unchanged. The array columns are null if the line is not quoted.
    """
    header_mappings = {
        spec.name: {h: column.name for column in spec.columns for h in column.headers}
        for spec in specs
    }
    required_columns = {
        spec.name: sorted(column.name for column in spec.columns if column.required)
        for spec in specs
    }
    decoded_df = project(
        first_lines_df,
        *DELIVERY_KEY,
        header_line="line_no",
        text=case_by_source(specs, line_text),
    )
    raw_headers_df = project(
        decoded_df,
        "*",
        raw_headers=case_by_source(
            specs,
            lambda spec: f"IF({is_quoted_expr(spec)}, {split_fields(spec)}, NULL)",
        ),
        known=_source_lookup_expr(header_mappings, "MAP<STRING, STRING>"),
    )
    duplicate_suffix = (
        "nullif(at - size(array_remove(slice(raw_headers, 1, at), header)), 0)"
    )
    unique_headers_df = project(
        raw_headers_df,
        "*",
        unique_headers=f"transform(raw_headers, (header, at) -> concat_ws('.', header, {duplicate_suffix}))",
    )
    declared_df = project(
        unique_headers_df,
        "*",
        declared_names="transform(unique_headers, header -> try_element_at(known, header))",
    )
    mapped_df = project(
        declared_df,
        "*",
        column_names="zip_with(declared_names, unique_headers, (name, header) -> coalesce(name, header))",
        absent=f"array_except({_source_lookup_expr(required_columns, 'ARRAY<STRING>')}, declared_names)",
    )
    error_conditions = {
        "no_header": "text = ''",
        "unquoted_header": "raw_headers IS NULL",
        "missing_columns": "size(absent) > 0",
        "repeated_column": "size(array_distinct(column_names)) < size(column_names)",
    }
    return project(
        mapped_df,
        *DELIVERY_KEY,
        "header_line",
        "raw_headers",
        "unique_headers",
        "declared_names",
        "column_names",
        header_problem=first_matching_name(error_conditions),
        missing_columns="IF(size(absent) > 0, absent, NULL)",
    )
