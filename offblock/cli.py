"""Load departure exports into a flight warehouse, update it incrementally, and run reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offblock.catalog import get_all_queries
from offblock.functions.dates import DEFAULT_CALENDAR, Calendar
from offblock.functions.flights import LATE_MINUTES
from offblock.operators.conforming import conform_types
from offblock.plans import (
    extension,
    fact,
    incremental,
    ingest,
    loading,
    publishing,
    recovery,
    warehouse,
)
from offblock.reports.standard import REPORT_LABELS
from offblock.schemas import CLEAN_FLIGHTS, DIM_CARRIER, FACT
from offblock.session import build_session
from offblock.sources.database import DatabaseTable
from offblock.sources.export_files import stream_lines
from offblock.sources.lookups import (
    manifest_from_file_names,
    read_lookup,
    seed_dimension,
)
from offblock.sources.store import Store
from offblock.sources.tables import read_stored_calendar, read_parquet
from offblock.streaming.ingest import export_ingest_job

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "exports": {"required": True, "help": "folder of raw export files"},
    "store": {"required": True, "help": "folder of the warehouse's tables"},
    "manifest": {
        "help": "CSV or Parquet of file_name and origin_airport (default: from file names)"
    },
    "carriers": {"help": "CSV or Parquet of the carriers"},
    "airports": {"help": "CSV or Parquet of the origins"},
    "starter-dimensions": {
        "action": "store_true",
        "help": "use four built-in carriers or origins if none are given",
    },
    "first-day": {"type": date.fromisoformat, "default": DEFAULT_CALENDAR.first_day},
    "last-day": {"type": date.fromisoformat, "default": DEFAULT_CALENDAR.last_day},
    "year-first-dates": {
        "action": "store_true",
        "help": "also accept dates like 2024-03-01",
    },
    "url": {"required": True, "help": "JDBC URL of the database"},
    "table": {"default": "flights", "help": "table to append to, created if absent"},
    "load-file": {"required": True, "help": "folder of headerless CSV"},
    "multiline": {"action": "store_true", "help": "quoted fields may hold line feeds"},
    "revisions": {"required": True, "help": "Parquet of corrections and withdrawals"},
    "download": {
        "help": "Parquet of staged flights (default: the flights of the last clean command)"
    },
    "until": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the calendar's new last day",
    },
    "carrier": {"help": "a carrier's code"},
    "destination": {"help": "an airport's code"},
    "days": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")},
    "least-delay": {"type": int, "help": "in minutes at departure"},
    "keep-versions": {
        "type": int,
        "default": 1,
        "help": "how many of the latest versions must stay readable",
    },
    "late-minutes": {
        "type": int,
        "default": LATE_MINUTES,
        "help": "the least delay that is late",
    },
    "every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "version": {
        "type": int,
        "help": "an earlier version of the store (default: the latest)",
    },
    "statement": {
        "required": True,
        "help": "a query that names tables, such as fact_flights",
    },
    "name": {"required": True, "help": "as shown by the list command"},
    "data": {"required": True, "help": "a warehouse, or a folder of input tables"},
    "keep-in": {
        "help": "store for the tables of a job or stream (default: a temporary one)"
    },
    "output": {
        "help": "new folder for the result as Parquet (default: print its first rows)"
    },
}


def _load_manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.manifest:
        return read_lookup(spark, "export_manifest", args.manifest)
    return manifest_from_file_names(spark, args.exports)


def _load_dimensions(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    if not (args.carriers and args.airports or args.starter_dimensions):
        raise SystemExit(
            "give --carriers and --airports, or --starter-dimensions to hold back all other flights"
        )
    return [
        read_lookup(spark, name, path) if path else seed_dimension(spark, name)
        for name, path in (("carriers", args.carriers), ("airports", args.airports))
    ]


def _build_calendar(args: Arguments) -> Calendar:
    return Calendar(args.first_day, args.last_day)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def rebuild(spark: SparkSession, args: Arguments) -> None:
    """Build a validated star schema from raw exports."""
    lookups = _load_manifest(spark, args), *_load_dimensions(spark, args)
    print(
        warehouse.rebuild(
            spark,
            args.exports,
            *lookups,
            args.store,
            _build_calendar(args),
            args.year_first_dates,
        )
    )


def clean(spark: SparkSession, args: Arguments) -> None:
    """Clean raw exports and print the ingest report."""
    store = Store(spark, args.store)
    with store.update() as update:
        ingest.clean_exports(
            update, args.exports, _load_manifest(spark, args), args.year_first_dates
        )
    store.read(ingest.INGEST_REPORT).orderBy("file_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def recover(spark: SparkSession, args: Arguments) -> None:
    """Recover rows dropped for having a year-first date and add them to the clean flights."""
    with Store(spark, args.store).update() as update:
        manifest = update.read(ingest.INGEST_REPORT).select(
            "file_name", "origin_airport"
        )
        print("rows recovered:", recovery.recover_dropped_rows(update, manifest))


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the clean flights to a load file and publish a CSV sample."""
    with Store(spark, args.store).update() as update:
        flights = update.read(CLEAN_FLIGHTS)
        print("load file:", loading.write_load_file(update, flights).folder)
        print("sample:", publishing.publish_sample(update, flights))


def append(spark: SparkSession, args: Arguments) -> None:
    """Append the clean flights to a table in a relational database."""
    flights = Store(spark, args.store).read(CLEAN_FLIGHTS)
    print(
        "rows appended:",
        loading.append_to_database(flights, DatabaseTable(args.url, args.table)),
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the staging, fact and dimension tables from a load file."""
    store = Store(spark, args.store)
    dimensions = _load_dimensions(spark, args)
    with store.update() as update:
        warehouse.publish_dimensions(update, *dimensions, _build_calendar(args))
        loading.load_and_reconcile(
            update, args.load_file, *dimensions, _build_calendar(args), args.multiline
        )
    store.read(loading.RECONCILIATION).orderBy("stage_no").show()


def report(spark: SparkSession, args: Arguments) -> None:
    """Publish and print the six standard reports."""
    store = Store(spark, args.store)
    with store.update() as update:
        flights = update.read(FACT)
        carriers = update.read(DIM_CARRIER)
        publishing.publish_reports(
            update, flights, carriers, read_stored_calendar(update), args.late_minutes
        )
    for name in REPORT_LABELS:
        print(name)
        store.read(name).show(_MAX_DISPLAY_ROWS, truncate=False)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge flight revisions (updates, inserts and deletes) into the fact table."""
    revisions = read_parquet(spark, args.revisions, "flight_revisions")
    with Store(spark, args.store).update() as update:
        print(incremental.merge_revisions(update, revisions))


def reload(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the (carrier, origin, month) slices covered by a new download."""
    with Store(spark, args.store).update() as update:
        if args.download:
            staged_flights = read_parquet(spark, args.download, "staged_flights")
        else:
            staged_flights = conform_types(update.read(CLEAN_FLIGHTS))
        incremental.reload_slices(update, staged_flights)
        print("slices reloaded:", update.read(incremental.RELOADED_SLICES).count())


def extend(spark: SparkSession, args: Arguments) -> None:
    """Extend the calendar, publish quarantined flights that are now in range, and refresh the reports."""
    with Store(spark, args.store).update() as update:
        print("flights admitted:", extension.extend_calendar(update, args.until))


def find(spark: SparkSession, args: Arguments) -> None:
    """Look up flights by carrier, destination, date or delay."""
    filters = {
        name: getattr(args, name)
        for name in ("carrier", "destination", "days", "least_delay")
    }
    _write_or_show(
        fact.find_flights(Store(spark, args.store).snapshot(args.version), **filters),
        args,
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Clean the exports that have arrived since the last run."""
    job = export_ingest_job(lambda: _load_manifest(spark, args), args.year_first_dates)
    stream = stream_lines(spark, args.exports)
    store = Store(spark, args.store)
    if args.every:
        job.start(stream, store, args.every).awaitTermination()
    else:
        job.catch_up(stream, store)


def tables(spark: SparkSession, args: Arguments) -> None:
    """Print the storage paths of each table."""
    snapshot = Store(spark, args.store).snapshot(args.version)
    print("version", snapshot.version)
    for name in snapshot.names():
        print(name, *snapshot.paths(name), sep="\n  ")


def unused(spark: SparkSession, args: Arguments) -> None:
    """Print the paths that are referenced only by older versions and can be deleted."""
    for path in Store(spark, args.store).unused_paths(args.keep_versions):
        print(path)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    Store(spark, args.store).snapshot(args.version).create_views()
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against a warehouse or a directory of input tables."""
    queries = get_all_queries()
    if args.name not in queries:
        raise SystemExit(
            f"there is no query {args.name}; the list command shows them all"
        )
    query_fn = queries[args.name]
    if args.keep_in:
        if "output_dir" not in inspect.signature(query_fn).parameters:
            raise SystemExit(
                f"{args.name} stores no tables; use --output to keep its result"
            )
        query_fn = partial(query_fn, output_dir=args.keep_in)
    _write_or_show(query_fn(spark, args.data), args)


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    rebuild: "exports store manifest carriers airports starter-dimensions first-day last-day year-first-dates",
    clean: "exports store manifest year-first-dates",
    recover: "store",
    export: "store",
    append: "store url table",
    load: "load-file store carriers airports starter-dimensions first-day last-day multiline",
    report: "store late-minutes",
    merge: "revisions store",
    reload: "download store",
    extend: "store until",
    find: "store carrier destination days least-delay version output",
    watch: "exports store manifest year-first-dates every",
    tables: "store version",
    unused: "store keep-versions",
    sql: "store statement version output",
    query: "name data keep-in output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("offblock", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    subparsers = parser.add_subparsers(required=True)
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser("list", help="Show the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in get_all_queries().items():
            print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    args.command(build_session(args.master), args)
