"""Build DuckDB reference queries from the ``.sql`` files stored alongside the jobs.

Each file defines one expected result for the opening period as a plain query that shares no code with the job.
It may select from the input tables, from ``declared_headers`` and from other files by name, and may use
the macros defined below, such as ``$num(cost)``.
"""

from __future__ import annotations

import re
from pathlib import Path

from daybook import plans
from daybook.plans.ingest.jobs import get_landing_specs

_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_STRIPPED_SQL = "trim(replace(@, ',', ''), ' ')"
_UPPERCASE_SQL = "upper(trim(@, ' '))"
_DIGITS_SQL = "regexp_replace(@, '[^0-9]', '', 'g')"


def _parse_number_sql(expr: str, data_type: str = "DECIMAL(18, 3)") -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), {_NUMBER_PATTERN}) THEN try_cast({expr} AS {data_type}) END"


def _parse_signed_number_sql(
    has_marker: str, number_expr: str, marker_sign: str, default_sign: str
) -> str:
    return f"CASE WHEN {has_marker} THEN {marker_sign}({_parse_number_sql(number_expr)}) ELSE {default_sign}({_parse_number_sql(_STRIPPED_SQL)}) END"


def _parse_date_sql(expr: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def _lenient_date_sql(pivot_year: int) -> str:
    def century_sql(year: str) -> str:
        return f"CASE WHEN {year} <= '{pivot_year % 100}' THEN '{pivot_year // 100}' ELSE '{pivot_year // 100 - 1}' END"

    def slice_sql(start: int, end: int) -> str:
        return f"{_DIGITS_SQL}[{start}:{end}]"

    def parse_format_sql(num_digits: int, year: str, month_pos: int) -> str:
        iso_date = f"{year} || '-' || {slice_sql(month_pos, month_pos + 1)} || '-' || {slice_sql(month_pos + 2, month_pos + 3)}"
        return f"CASE WHEN length({_DIGITS_SQL}) = {num_digits} AND {year} <> '0000' THEN try_cast({iso_date} AS DATE) END"

    parse_exprs = (
        parse_format_sql(8, slice_sql(1, 4), 5),
        parse_format_sql(8, slice_sql(5, 8), 1),
        parse_format_sql(6, f"{century_sql(slice_sql(1, 2))} || {slice_sql(1, 2)}", 3),
        parse_format_sql(6, f"{century_sql(slice_sql(5, 6))} || {slice_sql(5, 6)}", 1),
        _parse_date_sql("trim(@, ' ')", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    )
    return f"coalesce({', '.join(parse_exprs)})"


_PARSE_SQL_TEMPLATES = {
    "acct": "nullif(upper(trim(replace(@, '-', ''), ' ')), '')",
    "upper": _UPPERCASE_SQL,
    "num": _parse_number_sql(_STRIPPED_SQL),
    "rate": _parse_number_sql(_STRIPPED_SQL, "DECIMAL(18, 6)"),
    "int": _parse_number_sql(_STRIPPED_SQL, "BIGINT"),
    "credit": _parse_signed_number_sql(
        f"{_STRIPPED_SQL} LIKE '%CR'", f"{_STRIPPED_SQL}[:-3]", "+", "-"
    ),
    "debit": _parse_signed_number_sql(
        f"{_STRIPPED_SQL} LIKE '%CR'", f"{_STRIPPED_SQL}[:-3]", "-", "+"
    ),
    "lead": _parse_signed_number_sql(
        f"{_STRIPPED_SQL} LIKE 'CR%'", f"{_STRIPPED_SQL}[3:]", "-", "+"
    ),
    "flip": _parse_signed_number_sql(
        f"{_STRIPPED_SQL} LIKE '%-'", f"{_STRIPPED_SQL}[:-2]", "+", "-"
    ),
    "minus": _parse_signed_number_sql(
        f"{_STRIPPED_SQL} LIKE '%-'", f"{_STRIPPED_SQL}[:-2]", "-", "+"
    ),
    "unsigned": _parse_signed_number_sql(
        f"{_STRIPPED_SQL} ILIKE '%CR'", f"{_STRIPPED_SQL}[:-3]", "+", "+"
    ),
    "mdy": _parse_date_sql("trim(@, ' ')", r"\d\d?/\d\d?/\d\d", "%m/%d/%y"),
    "mdyyyy": _parse_date_sql("trim(@, ' ')", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "loose_pivot": _lenient_date_sql(2025),
    "loose": _lenient_date_sql(2026),
    "loose_future": _lenient_date_sql(2125),
    "bool": f"CASE WHEN {_UPPERCASE_SQL} IN ('T', 'TRUE', 'Y', 'YES') THEN true "
    f"WHEN {_UPPERCASE_SQL} IN ('F', 'FALSE', 'N', 'NO') THEN false END",
    "cur": f"CASE {_UPPERCASE_SQL} WHEN 'A' THEN 'AUD' WHEN 'C' THEN 'CAD' WHEN 'D' THEN 'UNKNOWN' WHEN 'E' THEN 'EUR' "
    "WHEN 'F' THEN 'UNKNOWN' WHEN 'U' THEN 'USD' WHEN 'Y' THEN 'JPY' END",
    "status": f"CASE {_UPPERCASE_SQL} WHEN 'A' THEN 'ACTIVE' WHEN 'C' THEN 'CLOSED' WHEN 'D' THEN 'DELETED' "
    "WHEN 'P' THEN 'PROSPECTIVE' END",
    "code": "trim(string_split(@, '-')[1], ' ')",
    "label": "trim(string_split(@, '-')[2], ' ')",
    "int_code": _parse_number_sql(
        "replace(string_split(@, '-')[1], ',', '')", "BIGINT"
    ),
    "file_date": r"try_strptime(regexp_replace(regexp_extract(@, '_(\d{6})\d*\.txt$', 1), "
    r"'(..)(..)(..)', '\1-\2-\3'), '%y-%m-%d')::DATE",
    "newest": "row_number() OVER (PARTITION BY @ ORDER BY (__ingested_at, __source_file, __line_number) DESC) = 1",
    "last_delivered": "row_number() OVER (PARTITION BY @ ORDER BY (modified_at, file_name, first_line) DESC) = 1",
}
_PARSE_SQL_TEMPLATES |= {
    f"past_{name}": f"({date_sql} - to_years(CASE WHEN {date_sql} > DATE '2031-03-09' THEN 100 ELSE 0 END))::DATE"
    for name, date_sql in _PARSE_SQL_TEMPLATES.items()
    if name.startswith("mdy")
}


def _declared_headers_sql() -> str:
    rows = (
        f"('{spec.name}', '{column.name}', $${header}$$)"
        for spec in get_landing_specs()
        for column in spec.columns
        for header in column.headers
    )
    return f"SELECT * FROM (VALUES {', '.join(rows)}) AS declared(source_name, column_name, header)\n"


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    search_dirs = (Path(plans.__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def build_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Build the query in ``<name>.sql``, with its dependencies as CTEs.

    A file containing ``-- stands in for <table>`` replaces that table in subsequent CTEs.
    """
    sql_files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        raw_sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", raw_sql):
            if dependency == "declared_headers":
                ctes.setdefault(dependency, _declared_headers_sql())
            elif dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\$(\w+)\(([^()]+)\)",
            lambda macro: f"({_PARSE_SQL_TEMPLATES[macro[1]].replace('@', macro[2])})",
            raw_sql,
        )
        for table in re.findall(r"-- stands in for (\w+)", raw_sql):
            ctes[table] = f"SELECT * FROM {cte_name}\n"

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
