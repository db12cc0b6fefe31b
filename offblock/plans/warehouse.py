"""Publish dimensions, audit foreign keys, and rebuild the star schema from raw exports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offblock.concurrency import run_concurrently
from offblock.errors import ValidationError
from offblock.functions.dates import DEFAULT_CALENDAR, Calendar
from offblock.operators.cleaning import ingest_totals
from offblock.operators.conforming import conform_types
from offblock.operators.constraints import (
    check_star,
    foreign_key_orphans,
    foreign_key_verdicts,
)
from offblock.operators.dimensions import date_dimension
from offblock.operators.reshape import union_all
from offblock.operators.totals import flight_totals
from offblock.plans.ingest import INGEST_REPORT, clean_exports, convert_folder
from offblock.plans.loading import LoadCounts, publish_fact
from offblock.reports.standard import carrier_comparison
from offblock.schemas import (
    CLEAN_FLIGHTS,
    DIM_AIRPORT,
    DIM_CARRIER,
    DIM_DATE,
    FLIGHT_COLUMNS,
)
from offblock.scratch import materialize
from offblock.sources.export_files import list_files
from offblock.sources.store import Store, Transaction
from offblock.sources.tables import literal_table

log = logging.getLogger(__name__)

ROW_COUNTS = "row_counts"
ORPHANS = "foreign_key_orphans"
VERDICTS = "foreign_key_verdicts"

_DIMENSION_KEYS = {
    DIM_CARRIER: "carrier_code",
    DIM_AIRPORT: "airport_code",
    DIM_DATE: "date_key",
}


def publish_dimensions(
    txn: Transaction,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Overwrite the three dimension tables, raising `ValidationError` on duplicate keys or nulls."""
    dates = date_dimension(txn.spark, calendar)
    txn.replace_all({DIM_CARRIER: carriers, DIM_AIRPORT: airports, DIM_DATE: dates})

    def select_keys(table: str, key: str) -> DataFrame:
        dimension = txn.read(table)
        has_null = F.greatest(*(F.isnull(column) for column in dimension.columns))
        return dimension.select(F.lit(table), F.col(key).cast("string"), has_null).toDF(
            "name", "key", "has_null"
        )

    profiles = (
        union_all(select_keys(table, key) for table, key in _DIMENSION_KEYS.items())
        .groupBy("name")
        .agg(
            F.count("*"),
            F.count_distinct("key"),
            F.count_if("has_null"),
            F.min("key"),
            F.max("key"),
        )
    )
    for (
        table,
        row_count,
        key_count,
        null_row_count,
        min_key,
        max_key,
    ) in profiles.collect():
        if key_count < row_count or null_row_count:
            raise ValidationError(
                f"{table} has {row_count} rows, {key_count} keys and {null_row_count} rows with nulls"
            )
        log.info("%s: %d rows, from %s to %s", table, row_count, min_key, max_key)


def audit_foreign_keys(
    txn: Transaction,
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> dict[str, str]:
    """Write the orphaned foreign key values and return `pass` or `fail` for each constraint."""
    txn.replace(ORPHANS, foreign_key_orphans(flights, carriers, airports, calendar))
    txn.replace(VERDICTS, foreign_key_verdicts(txn.read(ORPHANS)))
    verdicts = {
        row.constraint_name: row.verdict for row in txn.read(VERDICTS).collect()
    }
    log.info("foreign keys: %s", verdicts)
    return verdicts


def rebuild(
    spark: SparkSession,
    input_dir: str,
    manifest: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    output_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    accept_year_first: bool = False,
) -> dict[str, int]:
    """Build a validated star schema from a directory of exports and return row counts by stage.

    The clean flights are committed first, then the fact and dimension tables together, so an
    interrupted run leaves the previous star schema intact. The next run skips cleaning if the
    stored clean flights came from the same files and manifest.
    """
    store = Store(spark, output_dir)
    source_fingerprint = (
        f"{_fingerprint(input_dir, manifest)}, year-first dates: {accept_year_first}"
    )
    if store.snapshot().note(CLEAN_FLIGHTS) != source_fingerprint:
        with store.update() as txn:
            clean_exports(txn, input_dir, manifest, accept_year_first)
            txn.set_note(CLEAN_FLIGHTS, source_fingerprint)

    with store.update() as txn:
        validate = partial(
            check_star, carriers=carriers, airports=airports, calendar=calendar
        )
        _, load_counts, ingest_counts = run_concurrently(
            spark,
            lambda: publish_dimensions(txn, carriers, airports, calendar),
            lambda: publish_fact(txn, conform_types(txn.read(CLEAN_FLIGHTS)), validate),
            lambda: ingest_totals(txn.read(INGEST_REPORT)).first(),
        )
        return _reconcile_row_counts(txn, ingest_counts, load_counts)


def _fingerprint(input_dir: str, manifest: DataFrame) -> str:
    """Return a fingerprint that changes whenever the manifest or a file in the directory changes."""
    files = manifest.join(
        list_files(manifest.sparkSession, input_dir), "file_name", "full"
    )
    file_count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
    ).first()
    return f"{file_count} files in {input_dir}, digest {digest}"


def _reconcile_row_counts(
    txn: Transaction, ingest_counts: Row, load_counts: LoadCounts
) -> dict[str, int]:
    """Check that every raw row was dropped, quarantined or published, and store those counts."""
    load_counts.require_total(
        ingest_counts.raw_rows - ingest_counts.rows_dropped, "warehouse"
    )
    counts = {
        "raw": ingest_counts.raw_rows,
        "dropped": ingest_counts.rows_dropped,
        "clean": ingest_counts.clean_rows,
        "quarantined": load_counts.rejected,
        "published": load_counts.accepted,
    }
    txn.replace(
        ROW_COUNTS,
        literal_table(txn.spark, list(counts.items()), "stage string, row_count long"),
    )
    return counts


def carrier_kpis_from_exports(
    input_dir: str,
    manifest: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> tuple[DataFrame, dict[str, int]]:
    """Compute the same carrier comparison as a rebuild, without persisting flight records.

    Also returns counts of rows that were `used`, `dropped` in cleaning, or `invalid` for the warehouse.
    Both results share one aggregation, so the input is parsed once. Every skipped file is logged.
    """
    converted, _ = convert_folder(input_dir, manifest)
    # observe() forces a whole-stage codegen boundary. Parsing and validation in one generated method
    # would be too large for the JVM to compile, and take twice as long.
    parsed = converted.select("is_clean", *FLIGHT_COLUMNS).observe(
        "parsed", F.count("*")
    )
    validated = check_star(conform_types(parsed), carriers, airports, calendar)
    outcome = (
        F.when(~F.col("is_clean"), "dropped")
        .when(F.col("reasons") != "", "invalid")
        .otherwise("used")
    )
    totals = materialize(
        flight_totals(validated, outcome.alias("outcome"), "carrier_code")
    )
    collected_counts = dict(totals.groupBy("outcome").sum("total_flights").collect())
    outcome_counts = {
        name: collected_counts.get(name, 0) for name in ("used", "dropped", "invalid")
    }
    log.info("rows in %s: %s", input_dir, outcome_counts)
    return (
        carrier_comparison(totals.filter(F.col("outcome") == "used"), carriers),
        outcome_counts,
    )
