"""Query entry points that run each cleaning step and job on a directory of input tables.

Jobs write to the store at `output_dir` and return the stored result. If `output_dir` is omitted, they
use a new store in the session's shared scratch directory, which lasts until the application ends.
"""

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.operators import cleaning
from offblock.operators.exports import parse_export_rows
from offblock.operators.reshape import union_all
from offblock.operators.revisions import revision_history
from offblock.operators.totals import STANDARD_KPIS
from offblock.plans import (
    extension,
    fact,
    incremental,
    ingest,
    publishing,
    recovery,
    warehouse,
)
from offblock.reports import dashboard, standard
from offblock.schemas import (
    CLEAN_FLIGHTS,
    CLUSTERED_FACT,
    DIM_DATE,
    FACT,
    FLIGHT_COLUMNS,
    IDENTIFYING_COLUMNS,
)
from offblock.scratch import materialize
from offblock.sources.csv_files import read_records
from offblock.sources.store import Store, open_store
from offblock.sources.tables import read_calendar, read_star, read_table, read_tables

_RAW_ROW = ["file_name", "row_no"]


def _write_and_read_table(
    spark: SparkSession, output_dir: str | None, name: str, rows: DataFrame
) -> DataFrame:
    store = open_store(spark, output_dir)
    with store.update() as txn:
        txn.replace(name, rows)
    return store.read(name)


def _store_with_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open the store, initializing the fact table from the input flights if it does not exist."""
    store = open_store(spark, output_dir)
    if FACT not in store.snapshot():
        with store.update() as txn:
            fact.overwrite_fact(txn, read_table(spark, data_dir, "flights"))
    return store


def _store_with_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = _store_with_flights(spark, data_dir, output_dir)
    with store.update() as txn:
        incremental.merge_revisions(
            txn, read_table(spark, data_dir, "flight_revisions")
        )
    return store


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all export rows into string columns, regardless of each file's preamble or column order."""
    return parse_export_rows(read_table(spark, data_dir, "export_lines"))


def export_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingest counts for each export in the manifest, plus a total row."""
    lines, manifest = read_tables(spark, data_dir, "export_lines", "export_manifest")
    converted, _ = ingest.convert_exports(lines, ingest.file_statuses(lines, manifest))
    outcomes = converted.select(
        "file_name", "is_cancelled", *cleaning.row_outcome_columns()
    )
    return cleaning.with_total_row(cleaning.ingest_report(outcomes, manifest))


def clean_raw_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw departures: parse dates and numbers, add the origin and cancellation flag, and drop invalid rows."""
    raw, manifest = read_tables(spark, data_dir, "raw_departures", "export_manifest")
    converted = cleaning.convert_rows(cleaning.attach_origin(raw, manifest))
    return cleaning.clean_flights(converted, keep=_RAW_ROW)


def repair_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates, including the year-first dates that standard cleaning rejects."""
    return cleaning.repair_dates(read_table(spark, data_dir, "raw_departures"))


def dropped_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning; return their rejection reasons and identifying columns."""
    raw, manifest = read_tables(spark, data_dir, "raw_departures", "export_manifest")
    converted = cleaning.convert_rows(cleaning.attach_origin(raw, manifest, "left"))
    dropped = cleaning.dropped_rows(converted, keep=_RAW_ROW)
    quarantined = _write_and_read_table(spark, output_dir, ingest.DROPPED_ROWS, dropped)
    return quarantined.select("file_name", "row_no", "reasons", *IDENTIFYING_COLUMNS)


def recover_quarantined_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess quarantined rows, allowing year-first dates and origins from file names; return each row's outcome."""
    raw, manifest = read_tables(spark, data_dir, "raw_departures", "export_manifest")
    store = open_store(spark, output_dir)
    if CLEAN_FLIGHTS not in store.snapshot():
        with store.update() as txn:
            converted = cleaning.convert_rows(
                cleaning.attach_origin(raw, manifest, "left")
            )
            ingest.write_converted(
                txn, converted, CLEAN_FLIGHTS, ingest.DROPPED_ROWS, keep=_RAW_ROW
            )
    with store.update() as txn:
        recovery.recover_dropped_rows(txn, manifest)
    return recovery.recovery_outcomes(store.snapshot())


def build_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the carrier, airport and date dimensions; return the date dimension."""
    store = open_store(spark, output_dir)
    calendar = read_calendar(spark, data_dir)
    with store.update() as txn:
        warehouse.publish_dimensions(
            txn, *read_tables(spark, data_dir, "carriers", "airports"), calendar
        )
    return store.read(DIM_DATE)


def validate_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validation result for each foreign key; return the orphaned key values."""
    store = open_store(spark, output_dir)
    with store.update() as txn:
        warehouse.audit_foreign_keys(txn, *read_star(spark, data_dir))
    return store.read(warehouse.ORPHANS)


def export_carrier_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic sample of up to 250 clean flights per carrier as CSV; return the sampled rows."""
    store = open_store(spark, output_dir)
    with store.update() as txn:
        publishing.publish_sample(txn, read_table(spark, data_dir, "interim_flights"))
    return store.read(publishing.SAMPLE)


def publish_kpi_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six standard reports; return them in long format, with one row per group and metric."""
    store = open_store(spark, output_dir)
    calendar = read_calendar(spark, data_dir)
    with store.update() as txn:
        publishing.publish_reports(
            txn, *read_tables(spark, data_dir, "flights", "carriers"), calendar
        )
    snapshot = store.snapshot()
    return standard.to_long_format(
        {name: snapshot.read(name) for name in standard.REPORT_LABELS}
    )


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of the standard KPIs by carrier, origin, year and season."""
    cube = dashboard.kpi_cube(*read_star(spark, data_dir))
    return _write_and_read_table(spark, output_dir, "kpi_cube", cube)


def write_clustered_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Z-ordered flights for fast lookups; return their date and delay ranges per carrier and destination."""
    store = open_store(spark, output_dir)
    with store.update() as txn:
        publishing.publish_clustered_fact(txn, read_table(spark, data_dir, "flights"))
    return publishing.lookup_extents(store.read(CLUSTERED_FACT))


def merge_flight_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revision feed into the fact table; return the flights with their `revision_id`."""
    merged = _store_with_revisions(spark, data_dir, output_dir).read(FACT)
    return merged.select("flight_id", *FLIGHT_COLUMNS, "revision_id")


def warehouse_flight_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions, then run separate flight lookups by carrier, destination, date and delay.

    The lookups are for the carrier and the destination of the first input flight, for July 2024,
    and for delays of three hours or more.
    """
    snapshot = _store_with_revisions(spark, data_dir, output_dir).snapshot()
    lookups = {
        "date": {"days": (date(2024, 7, 1), date(2024, 7, 31))},
        "delay": {"least_delay": 180},
    }
    sorted_flights = read_table(spark, data_dir, "flights").orderBy("flight_id")
    for carrier, destination in sorted_flights.select(
        "carrier_code", "destination_airport"
    ).take(1):
        lookups |= {
            "carrier": {"carrier": carrier},
            "destination": {"destination": destination},
        }
    return union_all(
        fact.find_flights(snapshot, **filters).select(
            F.lit(name).alias("lookup"), "flight_id", *FLIGHT_COLUMNS
        )
        for name, filters in lookups.items()
    )


def extend_warehouse_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Extend the calendar, building the warehouse if needed; return monthly KPIs and admitted flight counts."""
    store = open_store(spark, output_dir)
    if FACT not in store.snapshot():
        with store.update() as txn:
            extension.publish_star(txn, *read_star(spark, data_dir))
    with store.update() as txn:
        extension.extend_calendar(txn, last_day)
    return extension.monthly_admissions(store.snapshot())


def replace_reloaded_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the slices present in the staged download; return a change summary for every slice."""
    store = _store_with_flights(spark, data_dir, output_dir)
    flights_before = store.read(FACT)
    with store.update() as txn:
        incremental.reload_slices(txn, read_table(spark, data_dir, "staged_flights"))
    snapshot = store.snapshot()
    return incremental.slice_changes(
        flights_before, snapshot.read(FACT), snapshot.read(incremental.RELOADED_SLICES)
    )


def flight_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of revised flights, with a validity interval for each version."""
    history = revision_history(read_table(spark, data_dir, "flight_revisions"))
    return _write_and_read_table(spark, output_dir, "revision_history", history)


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the revision feed to the stored summary by carrier and month, building the summary if needed."""
    flights, revisions = read_tables(spark, data_dir, "flights", "flight_revisions")
    store = open_store(spark, output_dir)
    if incremental.MONTHLY_SUMMARY not in store.snapshot():
        with store.update() as txn:
            incremental.build_summary(txn, flights)
    with store.update() as txn:
        incremental.refresh_summary(txn, flights, revisions)
    return store.read(incremental.MONTHLY_SUMMARY).select(
        *incremental.SUMMARY_KEY, *STANDARD_KPIS
    )
