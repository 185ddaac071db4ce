"""Match delivered files to sources and derive their dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.business_days import BusinessCalendar
from daybook.functions.notations import formatted_date
from daybook.functions.sql import literal, map_codes, all_matching_names
from daybook.operators.frames import project
from daybook.sources.landing import FILE_KEY
from daybook.sources.specs import SourceSpec, case_by_source

# A file can match several sources, in which case it counts as a separate delivery for each.
DELIVERY_KEY = ("source_name", *FILE_KEY)


def file_date(
    name: str,
    regex: str = SourceSpec.date_regex,
    date_format: str = SourceSpec.date_format,
) -> str:
    """Return SQL that parses the date from a file name, yielding null if it is missing or invalid."""
    if not regex:
        return "CAST(NULL AS DATE)"
    return formatted_date(date_format).read(
        f"regexp_extract({name}, {literal(regex)}, 1)"
    )


def match_sources(files_df: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Return one row per file and ``source_name`` whose pattern matches the full file name."""
    matches_expr = all_matching_names(
        {spec.name: f"file_name RLIKE {literal(spec.name_regex)}" for spec in specs}
    )
    return files_df.selectExpr(f"explode({matches_expr}) AS source_name", "*")


def discover_deliveries(
    files_df: DataFrame, specs: Sequence[SourceSpec], calendar: BusinessCalendar
) -> DataFrame:
    """Return the deliveries in ``files_df`` with their dates and identifiers.

    The vendor generates files overnight, so the as-of date is the business day before the date in the file name.
    ``signature`` and ``spec_hash`` together identify whether a delivery has already been loaded.
    """
    dated_df = project(
        match_sources(files_df, specs),
        *DELIVERY_KEY,
        "size_bytes",
        file_date=case_by_source(
            specs,
            lambda spec: file_date("file_name", spec.date_regex, spec.date_format),
        ),
    )
    return project(
        dated_df,
        "*",
        data_as_of_date=calendar.previous_business_day("file_date"),
        signature="concat_ws('_', file_name, size_bytes, unix_micros(modified_at))",
        spec_hash=map_codes(
            "source_name", {spec.name: spec.fingerprint for spec in specs}
        ),
    )
