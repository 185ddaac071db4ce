"""Test data builders and assertion helpers. All names, numbers and files are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb

from daybook.columns import AS_OF_DATE, INGESTED_AT, LINE_NUMBER, SOURCE_FILE
from daybook.operators.frames import create_local_dataframe
from daybook.period import INITIAL_PERIOD
from daybook.plans.snapshots.build import Snapshot, get_expected_schema
from daybook.sources.landing import LINES_SCHEMA, LandingTable
from daybook.sources.specs import parse_spec, get_vendor_spec

PERIOD = INITIAL_PERIOD
MON, TUE, WED, THU, FRI = (date(2026, 3, day) for day in range(2, 7))


def timestamp_at(hour):
    return datetime(2026, 3, 7, tzinfo=UTC) + timedelta(hours=hour)


def rows(df, *columns):
    """Collect the rows as a sorted list of tuples, or of scalars if exactly one column is selected."""
    collected = (df.selectExpr(*columns) if columns else df).collect()
    sorted_rows = sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def bronze(spark, model, *records):
    """Build a bronze DataFrame from partial records, defaulting to Monday, one source file and the given line order."""
    columns = get_expected_schema(model, PERIOD.today)
    full_records = (
        {
            SOURCE_FILE: "extract.txt",
            LINE_NUMBER: line_number,
            INGESTED_AT: timestamp_at(0),
            AS_OF_DATE: MON,
            **record,
        }
        for line_number, record in enumerate(records, start=2)
    )
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
    return create_local_dataframe(
        spark,
        ([record.get(name) for name in columns] for record in full_records),
        schema,
    )


def build_snapshot(spark, model, *records):
    return Snapshot(model, bronze(spark, model, *records), PERIOD).rows()


def entry(number, **changes):
    """Build a raw journal entry, by default a purchase of 5 units for 50 dollars on Monday."""
    defaults = {
        "account_number": "012-0001-A",
        "cusip": "AAA",
        "journal_reference_number": f"J{number}",
        "sequencer": "0",
        "time_sequencer": "100",
        "transaction_code": "BUY - PURCHASE",
        "process_date": "03/02/26",
        "trade_date": "03/02/26",
        "settlement_date": "03/03/26",
        "currency": "C",
        "quantity": "5",
        "cash_amount": "50.00",
        "cost": "50",
        "transaction_cancelled": "NO",
    }
    return defaults | changes


def reversal(number, **changes):
    """Build a journal entry that reverses the default ``entry`` purchase and is flagged as cancelled."""
    reversal_fields = {
        "quantity": "5-",
        "cash_amount": "50.00CR",
        "cost": "-50",
        "transaction_cancelled": "YES",
    }
    return entry(number, transaction_code="XBY - REVERSED", **reversal_fields) | changes


def make_notes_spec(**settings):
    """Build a three-column source spec for files matching ``notes_*.txt``."""
    defaults = {
        "name": "notes",
        "pattern": "notes_*.txt",
        "columns": {"a": "A", "b": "B", "c": "C"},
    }
    return parse_spec(defaults | settings)


def make_file_bytes(*records, end="\n"):
    """Serialise records as a quoted, tab-delimited vendor file. The first record is the header."""
    return "".join(
        "\t".join(f'"{field}"' for field in record) + end for record in records
    ).encode("latin-1")


def make_vendor_file(source, file_stamp, *records):
    """Return ``{name: bytes}`` for one file containing the partial records in the source's vendor layout."""
    spec = get_vendor_spec(source)
    lines = [
        [record.get(column.name) or "" for column in spec.columns] for record in records
    ]
    return {
        spec.pattern.replace("*", file_stamp): make_file_bytes(
            [column.headers[0] for column in spec.columns], *lines
        )
    }


def landing(spark, files):
    """Build a landing table from files given as ``{name: bytes}`` or ``{(name, modified_at): bytes}``."""
    records = []
    for key, content in files.items():
        name, modified_at = key if isinstance(key, tuple) else (key, timestamp_at(0))
        *terminated_lines, remainder = content.split(b"\n")
        lines = [line + b"\n" for line in terminated_lines] + (
            [remainder] if remainder or not terminated_lines else []
        )
        records += [
            (name, modified_at, line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]
    return LandingTable(create_local_dataframe(spark, reversed(records), LINES_SCHEMA))


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on_row_counts(monkeypatch, module, function_name):
    """Patch a function in ``module`` and return a list that records its first argument's row count on each call."""
    counts = []
    original = getattr(module, function_name)

    def spy(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return counts


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df, sql, data_dir, ignored_columns=()):
    """Assert that ``df``, without ``ignored_columns``, has the query's columns and rows, including duplicates."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", df.drop(*ignored_columns).toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    assert connection.table("expected").columns == [
        name for name in df.columns if name not in ignored_columns
    ]
    actual, expected = (
        Counter(connection.execute(f"SELECT COLUMNS(*)::TEXT FROM {name}").fetchall())
        for name in ("actual", "expected")
    )
    assert (actual - expected, expected - actual) == (Counter(), Counter())
