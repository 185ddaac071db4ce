"""Cast string columns to typed columns, with a choice of error handling for malformed rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from daybook.functions.notations import TextParser
from daybook.functions.sql import literal, quoted
from daybook.operators.frames import filter_without_pushdown, project

ERRORS_COLUMN = "__errors"
FAILED_COLUMN = "__failed"
RAW_COLUMN = "__raw"

_PARSES_PER_METHOD = 16
_ERROR_TYPE = "STRUCT<source_column STRING, target_type STRING, source_value STRING, reason STRING, settings STRING>"


@dataclass(frozen=True)
class Field:
    """A typed column parsed from the string column ``source``, which defaults to ``name``.

    ``on_null`` sets the policy for missing values: keep the null, use ``default``, or fail the row.
    The default is never applied to malformed values.
    """

    name: str
    notation: TextParser = TextParser("string")
    source: str | None = None
    on_null: Literal["preserve", "default", "error"] = "preserve"
    default: object = None

    def __post_init__(self) -> None:
        if self.on_null not in ("preserve", "default", "error"):
            raise ValueError(f"{self.name}: unknown null policy {self.on_null!r}")
        if (self.on_null == "default") != (self.default is not None):
            raise ValueError(
                f"{self.name}: the null policy 'default' and a default value go together"
            )

    @property
    def source_column(self) -> str:
        return self.source or self.name

    @property
    def can_fail(self) -> bool:
        return self.notation.expects is not None or self.on_null == "error"


def fields(parser: TextParser, *names: str) -> list[Field]:
    """Create fields that share a parser and keep their source column names."""
    return [Field(name, parser) for name in names]


def _bypass_whole_stage_codegen(parse_exprs: list[str]) -> list[str]:
    """Exclude a wide projection from whole-stage code generation by adding a lambda to its first expression.

    As a single generated method it would be too long for the JVM to compile. Outside whole-stage codegen,
    Spark splits it into short methods, which casts a wide table about a third faster.
    """
    if len(parse_exprs) <= _PARSES_PER_METHOD:
        return parse_exprs
    return [f"transform(array({parse_exprs[0]}), value -> value)[0]", *parse_exprs[1:]]


class TypedCast:
    """Casts ``rows`` according to ``typed_fields``. Each public method is a different error handling mode.

    All modes work row by row without a shuffle and parse each value once. ``keep`` lists passthrough
    columns, which follow the typed columns in the output.
    """

    def __init__(
        self, rows: DataFrame, typed_fields: Sequence[Field], keep: Sequence[str] = ()
    ) -> None:
        self._fields = list(typed_fields)
        self._keep = [quoted(name) for name in keep]
        self.sources = list(
            dict.fromkeys(field.source_column for field in self._fields)
        )
        aliases: dict[str, str] = {}
        self._slot: dict[str, str] = {}
        for field in sorted(self._fields, key=lambda field: not field.can_fail):
            raw = quoted(field.source_column)
            sql = field.notation.parse(raw)
            self._slot[field.name] = (
                raw
                if sql == raw
                else aliases.setdefault(sql, f"__parsed_{len(aliases)}")
            )
        self._parsed = project(
            rows,
            "*",
            **dict(zip(aliases.values(), _bypass_whole_stage_codegen(list(aliases)))),
        )
        self._failed = (
            " OR ".join(self._fails(field) for field in self._fields if field.can_fail)
            or "FALSE"
        )

    def tolerant(self) -> DataFrame:
        """Cast all rows, replacing malformed values with null."""
        return self._typed(self._parsed)

    def flagged(self) -> DataFrame:
        """Cast all rows and add a ``__failed`` flag that is true if any field failed."""
        return self._typed(self._parsed, f"{self._failed} AS {FAILED_COLUMN}")

    def explained(self) -> DataFrame:
        """Like ``flagged``, but also add ``__errors`` and, for failed rows, all source values in ``__raw``.

        Each error holds the source column, target type, source value, reason, and parser settings as JSON.
        """
        sources = ", ".join(map(quoted, self.sources))
        errors = f"IF({FAILED_COLUMN}, {self._errors()}, array())"
        raw = f"IF({FAILED_COLUMN}, struct({sources}), NULL)"
        return self._typed(
            self._parsed,
            f"{self._failed} AS {FAILED_COLUMN}",
            f"{errors} AS {ERRORS_COLUMN}",
            f"{raw} AS {RAW_COLUMN}",
        )

    def recoverable(self) -> DataFrame:
        """Cast all rows and add ``__raw``: an array of the ``sources`` values for failed rows, otherwise null."""
        sources = ", ".join(map(quoted, self.sources))
        return self._typed(
            self._parsed, f"IF({self._failed}, array({sources}), NULL) AS {RAW_COLUMN}"
        )

    def accepted(self) -> DataFrame:
        """Cast and return only the valid rows."""
        return self._typed(
            filter_without_pushdown(self._parsed, f"NOT ({self._failed})")
        )

    def rejected(self) -> DataFrame:
        """Return the failed rows with their original columns and ``__errors``."""
        failed_df = filter_without_pushdown(self._parsed, self._failed).selectExpr(
            "*", f"{self._errors()} AS {ERRORS_COLUMN}"
        )
        return failed_df.drop(
            *{alias for alias in self._slot.values() if alias.startswith("__parsed_")}
        )

    def strict(self) -> DataFrame:
        """Cast all rows, failing the query on the first invalid row and reporting the column and value."""
        message = f"concat('unreadable row: ', to_json({self._errors()}))"
        return self._typed(
            filter_without_pushdown(
                self._parsed, f"IF({self._failed}, raise_error({message}), TRUE)"
            )
        )

    def _typed(self, parsed_df: DataFrame, *extra_exprs: str) -> DataFrame:
        typed_exprs = (
            f"{self._value(field)} AS {quoted(field.name)}" for field in self._fields
        )
        return parsed_df.selectExpr(*typed_exprs, *self._keep, *extra_exprs)

    def _value(self, field: Field) -> str:
        parsed = self._slot[field.name]
        value = field.notation.finish(parsed, quoted(field.source_column))
        if field.on_null != "default":
            return value
        return f"IF({parsed} IS NULL AND NOT {self._is_bad(field)}, {literal(field.default)}, {value})"

    def _is_bad(self, field: Field) -> str:
        return field.notation.is_bad(
            quoted(field.source_column), self._slot[field.name]
        )

    def _fails(self, field: Field) -> str:
        return (
            f"({self._slot[field.name]} IS NULL)"
            if field.on_null == "error"
            else self._is_bad(field)
        )

    def _errors(self) -> str:
        """Build SQL for an array with one error per failed source column, in name order, even if several fields read it."""
        branches: dict[str, list[str]] = {}
        for field in self._fields:
            if field.can_fail:
                expected = literal(f"expected {field.notation.expects}")
                reason = f"IF({self._is_bad(field)}, {expected}, 'expected a value')"
                column, settings = field.source_column, literal(
                    json.dumps(field.notation.settings, default=str)
                )
                error = f"{literal(column)}, '{field.notation.type_name}', {quoted(column)}, {reason}, {settings}"
                branch = f"WHEN {self._fails(field)} THEN CAST(struct({error}) AS {_ERROR_TYPE})"
                branches.setdefault(column, []).append(branch)
        errors = [
            f"CASE {' '.join(branches[column])} END" for column in sorted(branches)
        ]
        return f"array_compact(array({', '.join(errors) or f'CAST(NULL AS {_ERROR_TYPE})'}))"
