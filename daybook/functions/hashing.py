"""SQL expressions for row hashes."""

from __future__ import annotations

from collections.abc import Iterable

from daybook.functions.sql import literal, quoted


def concat_md5(*exprs: str) -> str:
    """Return the MD5 of the values cast to strings and joined with ``|``, using ``<null>`` for nulls."""
    parts = ", ".join(f"coalesce(CAST({expr} AS STRING), '<null>')" for expr in exprs)
    return f"md5(concat_ws('|', {parts}))"


def value_hash(columns: Iterable[str]) -> str:
    """Return the SHA-256 of the columns as JSON, so that strings cannot collide with nulls or separators."""
    return f"sha2(to_json(struct({', '.join(map(quoted, columns))})), 256)"


def to_sorted_json(columns: Iterable[str]) -> str:
    """Serialise the columns as a compact JSON object with sorted keys, including null fields."""
    options = (
        "map('ignoreNullFields', 'false', 'writeNonAsciiCharacterAsCodePoint', 'true')"
    )
    return f"to_json(struct({', '.join(map(quoted, sorted(columns)))}), {options})"


def portable_json_md5(json_expr: str) -> str:
    """Return the MD5 of a ``to_sorted_json`` column, normalised to match Python's ``json`` output.

    This lets other systems reproduce the hash. Spark's output differs in two ways: it uses upper-case hex
    in Unicode escapes and leaves DEL unescaped. Only the rare strings with a Unicode escape are tokenised.
    """
    escape_prefix = literal("\\u")
    token_pattern = literal(r"\\u[0-9A-F]{4}|\\.|[^\\]+")
    normalised_json = (
        f"array_join(transform(regexp_extract_all({json_expr}, {token_pattern}, 0), "
        f"token -> IF(startswith(token, {escape_prefix}), translate(token, 'ABCDEF', 'abcdef'), token)), '')"
    )
    return f"md5(replace(IF(contains({json_expr}, {escape_prefix}), {normalised_json}, {json_expr}), chr(127), concat({escape_prefix}, '007f')))"
