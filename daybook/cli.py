"""Load, build, audit and query a warehouse of daily back-office extracts."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from daybook.functions.business_days import BusinessCalendar
from daybook.functions.sql import is_in
from daybook.period import INITIAL_PERIOD, Period
from daybook.plans.audits.outcomes import BlockingAuditError
from daybook.plans.history.store import merge_history
from daybook.plans.ingest.current import refresh_current
from daybook.plans.ingest.loader import BATCH_FILES, Loader, bronze_table
from daybook.plans.ingest.reprocess import (
    mark_files_for_reprocessing,
    mark_misdated_files,
)
from daybook.plans.ingest.status import compute_delivery_status, get_file_outcomes
from daybook.plans.reconciliation.publish import reconcile
from daybook.plans.reports.stored import REPORTS, store_report
from daybook.plans.runs.catalog import register_views
from daybook.plans.runs.catch_up import BronzeReader, catch_up
from daybook.plans.runs.from_files import build_from_files
from daybook.plans.runs.full_run import build_warehouse, gate_report
from daybook.plans.snapshots.merge import (
    merge_day,
    replay_quarantine,
    with_relaxed_casts,
)
from daybook.plans.snapshots.models import (
    ACCOUNTS,
    CLIENTS,
    DAILY_SNAPSHOT_MODELS,
    EXTRACT_MODELS,
    MODELS,
    POSITIONS,
    TRANSACTIONS,
    SnapshotModel,
)
from daybook.plans.snapshots.schedule import BATCH_DAYS, backfill
from daybook.session import build_session
from daybook.sources.holidays import read_landing_calendar
from daybook.sources.landing import LandingFolder
from daybook.sources.specs import (
    VENDOR_SPECS_DIR,
    SpecError,
    load_specs,
    get_vendor_spec,
)
from daybook.sources.tables import read_extract
from daybook.storage.compaction import compact_partitions, compact_unpartitioned
from daybook.storage.database import Database
from daybook.storage.scratch import scratch_scope
from daybook.storage.warehouse import SchemaError, UnavailableError, Warehouse
from daybook.streaming.batches import read_bronze_stream
from daybook.streaming.files import TRIGGER_INTERVAL_SECONDS, watch_folder
from daybook.streaming.journal import (
    stream_cancellations,
    stream_cash_totals,
    stream_orphans,
)
from daybook.streaming.upsert import LiveTable

log = logging.getLogger("daybook")

EXIT_BAD_INPUT = 2
EXIT_BLOCKED = 3

Command = Callable[[Warehouse, argparse.Namespace], None]


def _load_calendar(warehouse: Warehouse, args: argparse.Namespace) -> BusinessCalendar:
    return read_landing_calendar(
        LandingFolder(warehouse.spark, args.holidays or args.landing)
    )


def _build_loader(warehouse: Warehouse, args: argparse.Namespace) -> Loader:
    return Loader(
        warehouse,
        load_specs(args.specs),
        _load_calendar(warehouse, args),
        args.batch_files,
    )


def _build_period(args: argparse.Namespace) -> Period:
    return Period(args.start or args.cutover, args.end, args.today, args.cutover)


def _build_bronze_reader(
    warehouse: Warehouse, args: argparse.Namespace
) -> BronzeReader:
    if args.extracts:
        return lambda model, days: read_extract(
            warehouse.spark, args.extracts, model.source
        )

    def stored(model: SnapshotModel, days: Sequence[date]) -> DataFrame:
        return bronze_table(
            warehouse,
            get_vendor_spec(model.source),
            None if model.reads_all_loads else days,
        )

    return stored


def _select_models(args: argparse.Namespace) -> Sequence[SnapshotModel]:
    return EXTRACT_MODELS if args.extracts else list(MODELS.values())


def _read_bronze_tables(
    warehouse: Warehouse, args: argparse.Namespace
) -> dict[str, DataFrame]:
    return {
        model.source: _build_bronze_reader(warehouse, args)(
            model, _build_period(args).days
        )
        for model in _select_models(args)
    }


def run_ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """load the new files of a landing folder into bronze tables"""
    run = _build_loader(warehouse, args).run(
        LandingFolder(warehouse.spark, args.landing)
    )
    print(
        f"loaded {run.rows_loaded} rows from {run.files_loaded} files; set aside {run.files_rejected} files"
    )


def run_watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """keep loading files as they land, until interrupted"""
    watch_folder(_build_loader(warehouse, args), args.landing, args.every_seconds)


def run_reprocess(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """mark loaded files for the next ingest to load again: those named, and those that the holidays date anew"""
    marked = (
        mark_files_for_reprocessing(
            warehouse, is_in("file_name", args.files), "requested"
        )
        if args.files
        else 0
    )
    if args.holidays:
        marked += mark_misdated_files(warehouse, _load_calendar(warehouse, args))
    print(f"marked {marked} files")


def run_status(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """show the sources and days whose files are missing, failed or duplicated"""
    calendar = _load_calendar(warehouse, args)
    status = compute_delivery_status(
        get_file_outcomes(warehouse),
        [spec.name for spec in load_specs(args.specs)],
        calendar,
    )
    _show_rows(
        status.filter("status NOT IN ('OK', 'NOT_DUE')").orderBy(
            "file_date", "source_name", ascending=False
        ),
        args,
    )


def run_current(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """apply a source's new loads to its current table, by the disposition in its spec"""
    specs = {spec.name: spec for spec in load_specs(args.specs)}
    if args.source not in specs:
        raise SpecError(f"there is no source {args.source!r}")
    refresh_current(warehouse, specs[args.source], args.today)


def run_build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """build and audit the snapshots of a date range, the reconciliation and the validations"""
    enforce = args.audits == "enforce"
    outcomes = build_warehouse(
        warehouse,
        _read_bronze_tables(warehouse, args),
        _build_period(args),
        enforce,
        strict=args.strict,
    )
    _show_rows(gate_report(warehouse.spark, outcomes).drop("model_published"), args)


def run_daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """build and audit the unfinished days of all snapshots, then refresh the reconciliation and the validations"""
    run = catch_up(
        warehouse,
        _build_bronze_reader(warehouse, args),
        _build_period(args),
        _select_models(args),
    )
    _show_rows(gate_report(warehouse.spark, run.outcomes).drop("model_published"), args)


def run_all(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """take a landing folder with all sources and the holiday files to a built and audited warehouse"""
    landing = LandingFolder(warehouse.spark, args.landing)
    _show_rows(
        build_from_files(
            warehouse, landing, load_specs(args.specs), _build_period(args)
        ),
        args,
    )


def run_merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """merge the journal rows delivered for a date range into their own days, however late, and reconcile"""
    period = _build_period(args)
    covered = period.between(period.looking_back.start, max(period.end, period.today))
    for day in period.days:
        merge_day(
            warehouse,
            TRANSACTIONS,
            _build_bronze_reader(warehouse, args)(TRANSACTIONS, [day]),
            day,
            covered,
        )
    reconcile(warehouse, period.cutover, "record")


def run_replay(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """release the quarantined journal rows of a date range that widened casts can read, and reconcile"""
    _show_rows(
        replay_quarantine(
            warehouse, with_relaxed_casts(TRANSACTIONS), _build_period(args)
        ),
        args,
    )
    reconcile(warehouse, args.cutover, "record")


def run_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """build those days of the daily lists that are not yet recorded as finished"""
    bronze = _read_bronze_tables(warehouse, args)
    for model in DAILY_SNAPSHOT_MODELS:
        backfill(
            warehouse, model, bronze[model.source], _build_period(args), args.batch_days
        )


def run_history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """merge new snapshot days into the client and account histories, and publish them"""
    for model in (CLIENTS, ACCOUNTS):
        history = merge_history(
            warehouse,
            model,
            warehouse.read(model.table),
            warehouse.days(model.table),
            args.since,
        )
        if args.publish:
            print(
                Database.named(warehouse.spark).sync_history(
                    f"{model.source}_history", history, model.key[0]
                )
            )


def run_report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """rebuild one report from the stored tables, into reports.<name>"""
    _show_rows(store_report(warehouse, args.name, _build_period(args)), args)


def run_follow(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """keep a live table current from folders that receive bronze rows as Parquet files"""
    period = _build_period(args)
    pace = args.every_seconds

    def feed(model: SnapshotModel) -> DataFrame:
        return read_bronze_stream(
            warehouse.spark, f"{args.feeds}/{model.source}", model, period
        )

    match args.table:
        case "positions":
            query = LiveTable(warehouse, POSITIONS, period).follow(
                feed(POSITIONS), pace
            )
        case "cash-totals":
            query = stream_cash_totals(warehouse, feed(TRANSACTIONS), period, pace)
        case "cancellations":
            query = stream_cancellations(warehouse, feed(TRANSACTIONS), period, pace)
        case _:
            query = stream_orphans(
                warehouse, feed(TRANSACTIONS), feed(ACCOUNTS), period, pace
            )
    query.awaitTermination()


def run_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """merge the small files of a table"""
    if args.table not in warehouse.tables:
        raise UnavailableError(
            f"there is no table {args.table}, only {', '.join(sorted(warehouse.tables))}"
        )
    if warehouse.tables[args.table].partition_by:
        _show_rows(
            compact_partitions(warehouse, args.table).filter(
                "files_after < files_before"
            ),
            args,
        )
    else:
        compact_unpartitioned(warehouse, args.table)


def run_leftovers(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """list the folders that no table uses any more; they can be deleted while no run is writing"""
    for folder in warehouse.leftovers():
        print(folder)


def run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """query the warehouse's tables and views"""
    register_views(warehouse, args.today, load_specs(args.specs))
    try:
        result = warehouse.spark.sql(args.query)
    except AnalysisException as problem:
        raise UnavailableError(problem.getMessage()) from problem
    _show_rows(result, args)


def _show_rows(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.show_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    folder, specs, store, today, extracts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    period, until, unending = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    folder.add_argument("landing", help="folder of delivered files")
    landing = argparse.ArgumentParser(add_help=False, parents=[folder])
    landing.add_argument(
        "--holidays", help="folder of holiday files (default: the landing folder)"
    )
    landing.add_argument(
        "--batch-files",
        type=int,
        default=BATCH_FILES,
        help="files per commit (default: %(default)s)",
    )
    specs.add_argument(
        "--specs",
        default=VENDOR_SPECS_DIR,
        help="folder of source specs (default: the vendor's)",
    )
    store.add_argument("warehouse", help="folder of the warehouse")
    store.add_argument(
        "--show-rows",
        type=int,
        default=100,
        help="rows of a report to print (default: %(default)s)",
    )
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    today.add_argument(
        "--today", default=date.today(), help="the date to take as today", **day
    )
    period.add_argument("--start", required=True, help="first day to build", **day)
    unending.add_argument(
        "--end",
        default=date.max,
        help="set aside the rows of later days (default: none)",
        **day,
    )
    for dates in (until, unending):
        dates.add_argument(
            "--start", help="first day to take (default: the cutover)", **day
        )
    for dates in (period, until):
        dates.add_argument("--end", required=True, help="last day to build", **day)
    for dates in (period, until, unending):
        dates.add_argument(
            "--cutover",
            default=INITIAL_PERIOD.cutover,
            help="first day of the warehouse",
            **day,
        )
    extracts.add_argument(
        "--extracts",
        help="read bronze_<source>.parquet from this folder, not from the warehouse",
    )

    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        command.set_defaults(run=run)
        return command

    add(run_ingest, landing, specs, store)
    add(run_watch, landing, specs, store).add_argument(
        "--every-seconds",
        type=int,
        default=TRIGGER_INTERVAL_SECONDS,
        help="wait between commits (default: %(default)s)",
    )
    reprocess = add(run_reprocess, store)
    reprocess.add_argument("files", nargs="*", help="names of loaded files")
    reprocess.add_argument(
        "--holidays", help="folder of holiday files to check all as-of dates against"
    )
    add(run_status, landing, specs, store)
    add(run_current, store, specs, today).add_argument(
        "source", help="for example clients"
    )
    build = add(run_build, store, period, today, extracts)
    build.add_argument(
        "--audits",
        choices=("enforce", "record"),
        default="enforce",
        help="whether audits may block",
    )
    build.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable value instead of quarantining",
    )
    add(run_daily, store, until, today, extracts)
    add(run_all, folder, specs, store, until, today)
    add(run_merge, store, period, today, extracts)
    add(run_replay, store, until, today)
    add(run_backfill, store, period, today, extracts).add_argument(
        "--batch-days",
        type=int,
        default=BATCH_DAYS,
        help="days per commit (default: %(default)s)",
    )
    history = add(run_history, store)
    history.add_argument(
        "--since", help="merge again from this day on, after it was restated", **day
    )
    history.add_argument(
        "--publish",
        action="store_true",
        help="update the database named by spark.daybook.jdbc.url",
    )
    add(run_report, store, period, today).add_argument(
        "name", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    follow = add(run_follow, store, unending, today)
    follow.add_argument(
        "table", choices=("positions", "cash-totals", "cancellations", "orphans")
    )
    follow.add_argument("feeds", help="folder with one subfolder per source")
    follow.add_argument(
        "--every-seconds",
        type=int,
        help="keep running at this pace (default: catch up and stop)",
    )
    add(run_compact, store).add_argument("table", help="for example bronze.positions")
    add(run_leftovers, store)
    add(run_sql, store, specs, today).add_argument(
        "query", help="Spark SQL; the table silver.x is called silver_x"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start" in args and args.end < (args.start or args.cutover):
        parser.error("--end lies before --start")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.run(Warehouse(spark, args.warehouse), args)
    except (SpecError, SchemaError, UnavailableError, FileNotFoundError) as problem:
        log.error("%s", problem)
        return EXIT_BAD_INPUT
    except BlockingAuditError as blocked:
        _show_rows(gate_report(spark, blocked.outcomes), args)
        log.error("%s", blocked)
        return EXIT_BLOCKED
    return 0
