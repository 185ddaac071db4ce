"""Reassemble records from the physical lines of files whose fields contain unescaped line breaks.

A sequential parser ends a record once it has as many fields as the header. The same record boundaries
can be computed in parallel from a running count of field separators: with ``n`` separators per record,
a line belongs to record number ``preceding separators // n``. Large files are counted in slices of
lines, so that no task has to hold a whole file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from daybook.functions.sql import first_matching_name, literal, literal_list
from daybook.operators.frames import filter_without_pushdown, project, summarize
from daybook.operators.joins import split_by_bloom_filter
from daybook.operators.ordered import add_running_aggregates
from daybook.sources.headers import is_quoted_expr, line_text, split_fields
from daybook.sources.specs import SourceSpec, case_by_source
from daybook.storage.scratch import materialize

# Field values that are read as null. They must match exactly.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FILE_KEY = ("delivery_id",)
_RECORD_KEY = (*_FILE_KEY, "source_name", "width", "record_no")


def null_if_token(field: str) -> str:
    return f"IF({field} IN ({literal_list(NULL_TOKENS)}), NULL, {field})"


def _separator_count_expr(text: str, spec: SourceSpec) -> str:
    separator = literal(spec.separator)
    return f"(octet_length({text}) - octet_length(replace({text}, {separator}))) DIV octet_length({separator})"


def reassemble_records(
    lines: DataFrame,
    specs: Sequence[SourceSpec],
    slice_lines: int | None,
    has_split_separators: bool,
) -> DataFrame:
    """Return one row per record: ``record_no``, ``first_line``, ``line_count``, full ``text`` and ``is_bad``.

    ``lines`` holds the lines after the headers, each with its file's ``delivery_id``, ``source_name`` and
    ``width`` (field count). ``slice_lines`` is None if every file fits in one task. ``has_split_separators``
    may be false if no line starts or ends with a delimiter, as no separator can then span a line break.

    Records after a file's first malformed record are unreliable, since the boundaries are misaligned from there.
    """
    slice_exprs = {"line_slice": f"line_no DIV {slice_lines}"} if slice_lines else {}
    slice_column = "line_slice" if slice_lines else None
    body_df = project(
        lines,
        *_FILE_KEY,
        "source_name",
        "width",
        "line_no",
        text=case_by_source(specs, line_text),
        **slice_exprs,
    )
    body_df = filter_without_pushdown(body_df, "text <> ''")
    if has_split_separators:
        body_df = _with_open_separator(body_df, specs, slice_column)
    text_expr = (
        "concat_ws('', open_separator, text)" if has_split_separators else "text"
    )
    separator_count = case_by_source(specs, partial(_separator_count_expr, text_expr))

    # ``steps`` is a line's separator count. Single-column files have no separators, so each line counts as one.
    steps_df = project(body_df, "*", steps=f"IF(width = 1, 1, {separator_count})")
    steps_per_record = "greatest(width - 1, 1)"
    running_counts_df = add_running_aggregates(
        steps_df,
        _FILE_KEY,
        ["line_no"],
        slice_column,
        sums={"before": "steps"},
        # Pack the previous line's number with a low bit that is set if that line had ``steps = 0``.
        maxima={"previous": "2 * line_no + int(steps = 0)"},
        totals={"in_file": "steps"},
    )
    role_conditions = {
        "whole": f"before % {steps_per_record} = 0 AND steps >= {steps_per_record} AND coalesce(previous, 0) % 2 = 0",
        "piece": f"before DIV {steps_per_record} < in_file DIV {steps_per_record}",
    }
    role_expr = first_matching_name(role_conditions, otherwise="unfinished")
    classified_df = project(
        running_counts_df,
        "*",
        record_no=f"before DIV {steps_per_record} + 1",
        role=role_expr,
    )
    return project(
        _concat_record_lines(classified_df),
        *_FILE_KEY,
        "source_name",
        "record_no",
        "first_line",
        "line_count",
        "text",
        is_bad=f"NOT (steps = {steps_per_record} AND {case_by_source(specs, _is_enclosed_expr)})",
    )


def _concat_record_lines(classified_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record. Nearly all lines are complete records, so only fragments are shuffled.

    The text of an unterminated record is omitted, since it could be the rest of a huge file.
    """
    single_line_df = project(
        classified_df.filter("role = 'whole'"),
        *_RECORD_KEY,
        "steps",
        "text",
        first_line="line_no",
        line_count="1L",
    )
    multiline_df = summarize(
        classified_df.filter("role <> 'whole'"),
        _RECORD_KEY,
        steps="sum(steps)",
        text="array_join(sort_array(collect_list(IF(role = 'piece', struct(line_no, text), NULL))).text, '')",
        first_line="min(line_no)",
        line_count="count(*)",
    )
    return single_line_df.unionByName(multiline_df)


def _is_enclosed_expr(spec: SourceSpec) -> str:
    """Return SQL that checks whether a record is enclosed in quotes that are not part of a separator."""
    valid_start = f"NOT startswith(text, {literal(spec.separator)})"
    valid_end = f"NOT endswith(text, {literal(spec.separator)}) OR size({split_fields(spec)}) = width"
    valid_if_single_column = (
        f"width > 1 OR NOT contains(text, {literal(spec.separator)})"
    )
    return f"({is_quoted_expr(spec)} AND text <> {literal(spec.quote)} AND {valid_start} AND ({valid_end}) AND ({valid_if_single_column}))"


def _select_split_separator_candidates(
    body_df: DataFrame, specs: Sequence[SourceSpec], slice_column: str | None
) -> DataFrame:
    """Select the few lines that start or end with a delimiter, plus all lines that may be adjacent to them.

    Finding adjacent lines requires a sort, so files without such a line are filtered out first.
    """
    delimiter = case_by_source(specs, lambda spec: literal(spec.delimiter))
    flagged_df = project(
        body_df,
        "*",
        is_cut=f"startswith(text, {delimiter}) OR endswith(text, {delimiter})",
    )
    window = f"OVER (PARTITION BY {', '.join(filter(None, [*_FILE_KEY, slice_column]))} ORDER BY line_no)"
    is_candidate = (
        f"is_cut OR lag(is_cut, 1, TRUE) {window} OR lead(is_cut, 1, TRUE) {window}"
    )
    affected_files_df, _ = split_by_bloom_filter(
        flagged_df, flagged_df.filter("is_cut"), _FILE_KEY
    )
    return materialize(
        project(affected_files_df, "*", is_near=is_candidate)
        .filter("is_near")
        .select(*body_df.columns)
    )


def _with_open_separator(
    body_df: DataFrame, specs: Sequence[SourceSpec], slice_column: str | None
) -> DataFrame:
    """Add ``open_separator``: the prefix of a separator that the preceding lines leave incomplete.

    Separators occur in runs of alternating quotes and delimiters (the ``stretch`` column), starting at
    every fourth character from the run's first quote. The offset from that quote therefore gives the
    length of the prefix, however many line breaks the run spans.
    """

    def trailing_run_expr(spec: SourceSpec) -> str:
        quote = re.escape(spec.quote)
        delimiter = re.escape(spec.delimiter)
        pattern = f"^(?:{quote}(?:{delimiter}{quote})*+{delimiter}?|{delimiter}(?:{quote}{delimiter})*+{quote}?)"
        return f"reverse(regexp_extract(reverse(text), {literal(pattern)}, 0))"

    def first_quote_offset_expr(spec: SourceSpec) -> str:
        alternating_pairs = literal_list(
            [spec.quote + spec.delimiter, spec.delimiter + spec.quote]
        )
        continues_run = f"stretch = text AND concat(previous.last_char, left(text, 1)) IN ({alternating_pairs})"
        run_from_quote = f"trim(LEADING {literal(spec.delimiter)} FROM stretch)"
        return f"IF({continues_run}, NULL, position + length(text) - length({run_from_quote}))"

    def separator_prefix_expr(spec: SourceSpec) -> str:
        return (
            f"left({literal(spec.separator)}, int((position - stretch_start) % 4 % 3))"
        )

    offsets_df = add_running_aggregates(
        project(
            _select_split_separator_candidates(body_df, specs, slice_column),
            "*",
            stretch=case_by_source(specs, trailing_run_expr),
        ),
        _FILE_KEY,
        ["line_no"],
        slice_column,
        sums={"position": "length(text)"},
        maxima={"previous": "struct(line_no, right(text, 1) AS last_char)"},
    )
    run_starts_df = add_running_aggregates(
        materialize(offsets_df),
        _FILE_KEY,
        ["line_no"],
        slice_column,
        maxima={"stretch_start": case_by_source(specs, first_quote_offset_expr)},
    )
    join_keys = [*_FILE_KEY, "line_no"]
    return body_df.join(
        materialize(
            project(
                run_starts_df,
                *join_keys,
                open_separator=case_by_source(specs, separator_prefix_expr),
            )
        ),
        join_keys,
        "left",
    )
