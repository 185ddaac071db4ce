"""Source specs: the file pattern, file format and column types of each table.

A spec is a TOML file; the specs for the vendor's sixteen extracts are in ``formats/``. Specs are
validated on load, so that a typo fails a run before it touches any data.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import tomllib
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from daybook.columns import AS_OF_DATE, SYSTEM_COLUMNS
from daybook.functions import notations
from daybook.functions.notations import TextParser
from daybook.functions.sql import literal
from daybook.operators.casting import Field

VENDOR_SPECS_DIR = resources.files(__package__) / "formats"

WRITE_DISPOSITIONS = ("merge", "append", "replace")
STRATEGIES = ("incremental", "snapshot")
ENCODINGS = ("iso8859-1", "utf-8", "ascii")

# Supported options for each column type, with their defaults.
CAST_OPTIONS: Mapping[str, Mapping[str, Any]] = {
    "string": {"case": "keep", "max_length": None},
    "integer": {},
    "decimal": {
        "prefix": "",
        "suffix": "",
        "negate": "marked",
        "precision": 18,
        "scale": 3,
    },
    "boolean": {
        "true_words": notations.TRUE_WORDS,
        "false_words": notations.FALSE_WORDS,
    },
    "date": {"years": "prefer_past", "pivot": 25, "format": None},
}


class SpecError(ValueError):
    """Raised when a source spec is incomplete or inconsistent."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SpecError(message)


def _find_duplicates(values: Iterable[str]) -> list[str]:
    return sorted(value for value, count in Counter(values).items() if count > 1)


def _sort_if_sequence(value: Any) -> Any:
    return sorted(value) if isinstance(value, list | tuple) else value


def _get_non_default_settings(spec: Any, *ignored: str) -> dict[str, Any]:
    return {
        setting.name: _sort_if_sequence(getattr(spec, setting.name))
        for setting in fields(spec)
        if setting.name not in ignored
        and getattr(spec, setting.name) != setting.default
    }


@dataclass(frozen=True)
class ColumnSpec:
    """A table column, its accepted source headers, and its lenient cast.

    A file that lacks a ``required`` column is rejected. A value that is missing, or is one of the
    ``null_words``, is replaced by ``default``; without a default it is an error unless ``nullable``.
    """

    name: str
    headers: tuple[str, ...]
    type: str = "string"
    options: Mapping[str, Any] = field(default_factory=dict)
    required: bool = True
    nullable: bool = True
    default: Any = None
    null_words: tuple[str, ...] = ()
    description: str = ""

    def __post_init__(self) -> None:
        _require(
            re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name),
            f"{self.name!r} is no valid column name",
        )
        _require(
            not self.name.startswith("__"),
            f"{self.name}: names that start with __ are for system columns",
        )
        _require(
            self.headers and all(isinstance(h, str) for h in self.headers),
            f"{self.name} needs a header",
        )
        _require(self.type in CAST_OPTIONS, f"{self.name}: unknown type {self.type!r}")
        unknown_options = sorted(set(self.options) - set(CAST_OPTIONS[self.type]))
        _require(
            not unknown_options, f"{self.name}: unknown settings {unknown_options}"
        )
        try:
            self.typed_field(date.today())
        except ValueError as error:
            raise SpecError(f"{self.name}: {error}") from error

    def typed_field(self, today: date) -> Field:
        on_null = (
            "default"
            if self.default is not None
            else "preserve" if self.nullable else "error"
        )
        return Field(
            self.name,
            self._notation(today).with_null_words(self.null_words),
            None,
            on_null,
            self.default,
        )

    def meaning(self) -> dict[str, Any]:
        defaults = CAST_OPTIONS[self.type]
        options = {
            k: _sort_if_sequence(v)
            for k, v in self.options.items()
            if _sort_if_sequence(v) != _sort_if_sequence(defaults[k])
        }
        return _get_non_default_settings(self, "options", "description") | options

    def _notation(self, today: date) -> TextParser:
        options = {**CAST_OPTIONS[self.type], **self.options}
        match self.type:
            case "integer":
                return notations.integer()
            case "decimal":
                return notations.decimal(any_case=True, **options)
            case "boolean":
                return notations.boolean(**options)
            case "date" if options["format"]:
                return notations.formatted_date(options["format"])
            case "date":
                return notations.inferred_date(
                    today, options["years"], options["pivot"]
                )
        return (
            TextParser("string")
            if options == CAST_OPTIONS["string"]
            else notations.text(**options)
        )


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference a row of ``parent``. The parent columns default to the same names."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        lengths_match = len(self.parent_columns) in (0, len(self.columns))
        _require(
            self.columns and lengths_match,
            f"the key to {self.parent} needs as many columns on each side",
        )

    @property
    def mapping(self) -> dict[str, str]:
        return dict(zip(self.columns, self.parent_columns or self.columns))


@dataclass(frozen=True)
class SourceSpec:
    """A type of source file and its target table.

    In ``pattern``, ``*`` matches any text and ``?`` matches one character. The first group of
    ``date_regex`` extracts the date from the file name. A bronze table keeps every delivery;
    ``disposition`` sets how deliveries are written to the source's current table. ``strategy`` records
    whether each file is a full snapshot or contains only new records.
    """

    name: str
    pattern: str
    columns: tuple[ColumnSpec, ...]
    delimiter: str = "\t"
    quote: str = '"'
    encoding: str = "latin-1"
    date_regex: str = r"_(\d{6})\d*\.txt\z"
    date_format: str = "yyMMdd"
    disposition: str = "merge"
    strategy: str = "incremental"
    business_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = (AS_OF_DATE,)
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __post_init__(self) -> None:
        _require(
            re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name),
            f"{self.name!r} is no valid source name",
        )
        _require(self.columns, "a source needs columns")
        _require(
            len(self.delimiter) == len(self.quote) == 1,
            "delimiter and quote are one character each",
        )
        _require(self.delimiter != self.quote, "delimiter and quote must differ")
        _require(self.codec in ENCODINGS, f"the encoding must be one of {ENCODINGS}")
        _require(
            bool(self.date_regex) == bool(self.date_format),
            "date_regex and date_format go together",
        )
        _require(
            self.disposition in WRITE_DISPOSITIONS,
            f"the disposition must be one of {WRITE_DISPOSITIONS}",
        )
        _require(
            self.strategy in STRATEGIES, f"the strategy must be one of {STRATEGIES}"
        )
        duplicates = _find_duplicates(name.lower() for name in self.column_names)
        duplicates += _find_duplicates(
            header for column in self.columns for header in column.headers
        )
        _require(not duplicates, f"declared more than once: {duplicates}")
        key_columns = {
            *self.business_key,
            *(column for key in self.foreign_keys for column in key.columns),
        }
        undeclared = (key_columns | set(self.partition_by) - set(SYSTEM_COLUMNS)) - set(
            self.column_names
        )
        _require(
            not undeclared, f"undeclared key or partition columns: {sorted(undeclared)}"
        )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def separator(self) -> str:
        """The sequence between two fields. Nothing is escaped, so a lone quote or delimiter is data."""
        return self.quote + self.delimiter + self.quote

    @property
    def codec(self) -> str | None:
        try:
            return codecs.lookup(self.encoding).name
        except LookupError:
            return None

    @property
    def name_regex(self) -> str:
        wildcards = {"*": ".*", "?": "."}
        return (
            "(?s)^"
            + "".join(wildcards.get(char, re.escape(char)) for char in self.pattern)
            + r"\z"
        )

    @property
    def fingerprint(self) -> str:
        """A hash of the normalized spec, ignoring declaration order, descriptions and explicit defaults."""
        normalized_spec = _get_non_default_settings(
            self, "columns", "foreign_keys", "encoding", "partition_by"
        ) | {
            "encoding": self.codec,
            "partition_by": self.partition_by,
            "columns": {column.name: column.meaning() for column in self.columns},
            "foreign_keys": sorted(
                [key.parent, sorted(key.mapping.items())] for key in self.foreign_keys
            ),
        }
        return hashlib.md5(
            json.dumps(normalized_spec, sort_keys=True, default=str).encode()
        ).hexdigest()

    def typed_fields(
        self, today: date, names: Sequence[str] | None = None
    ) -> list[Field]:
        """Return the declared casts for the given columns, or for all columns by default."""
        columns_by_name = {column.name: column for column in self.columns}
        return [
            columns_by_name[name].typed_field(today)
            for name in names or columns_by_name
        ]


def _build_from_settings(spec_class: type, settings: Mapping[str, Any]) -> Any:
    unknown_settings = sorted(
        set(settings) - {setting.name for setting in fields(spec_class)}
    )
    _require(not unknown_settings, f"unknown settings {unknown_settings}")
    try:
        return spec_class(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )
    except TypeError as error:
        raise SpecError(str(error)) from error


def _parse_column_spec(
    name: str, definition: str | list[str] | Mapping[str, Any]
) -> ColumnSpec:
    options = (
        dict(definition) if isinstance(definition, Mapping) else {"header": definition}
    )
    header = options.pop("header", [])
    common_settings = (
        "type",
        "required",
        "nullable",
        "default",
        "null_words",
        "description",
    )
    settings = {
        setting: options.pop(setting)
        for setting in common_settings
        if setting in options
    }
    headers = [header] if isinstance(header, str) else header
    return _build_from_settings(
        ColumnSpec, {"name": name, "headers": headers, "options": options, **settings}
    )


def parse_spec(settings: Mapping[str, Any]) -> SourceSpec:
    """Build a spec from the settings of a TOML file."""
    columns = [
        _parse_column_spec(name, definition)
        for name, definition in settings.get("columns", {}).items()
    ]
    foreign_keys = [
        _build_from_settings(ForeignKey, key)
        for key in settings.get("foreign_keys", [])
    ]
    return _build_from_settings(
        SourceSpec, {**settings, "columns": columns, "foreign_keys": foreign_keys}
    )


def validate_unique_sources(specs: Sequence[SourceSpec]) -> None:
    _require(specs, "there are no source specs")
    duplicates = _find_duplicates(spec.name.lower() for spec in specs)
    _require(not duplicates, f"sources declared more than once: {duplicates}")


def load_specs(folder: str | Traversable) -> tuple[SourceSpec, ...]:
    """Load and validate all specs in a folder."""
    specs = []
    entries = (Path(folder) if isinstance(folder, str) else folder).iterdir()
    for path in sorted(
        (entry for entry in entries if entry.name.endswith(".toml")),
        key=lambda entry: entry.name,
    ):
        try:
            specs.append(parse_spec(tomllib.loads(path.read_text(encoding="utf-8"))))
        except (SpecError, tomllib.TOMLDecodeError) as error:
            raise SpecError(f"{path.name}: {error}") from error
    validate_unique_sources(specs)
    return tuple(specs)


@cache
def vendor_specs() -> tuple[SourceSpec, ...]:
    return load_specs(VENDOR_SPECS_DIR)


def get_vendor_spec(name: str) -> SourceSpec:
    return {spec.name: spec for spec in vendor_specs()}[name]


def case_by_source(
    specs: Sequence[SourceSpec], build_expr: Callable[[SourceSpec], str]
) -> str:
    """Return SQL that selects each row's expression by ``source_name``, so that one pass handles all sources."""
    sources_by_expr: dict[str, list[str]] = {}
    for spec in specs:
        sources_by_expr.setdefault(build_expr(spec), []).append(literal(spec.name))
    if len(sources_by_expr) == 1:
        return next(iter(sources_by_expr))
    branches = (
        f"WHEN source_name IN ({', '.join(names)}) THEN {sql}"
        for sql, names in sources_by_expr.items()
    )
    return f"CASE {' '.join(branches)} END"
