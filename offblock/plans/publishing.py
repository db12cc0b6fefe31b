"""Publish tables and files for downstream consumers of the warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import DEFAULT_CALENDAR, Calendar
from offblock.functions.flights import LATE_MINUTES
from offblock.operators.clustering import RANK_BITS, with_z_order
from offblock.operators.sampling import DEFAULT_SEED, capped_sample
from offblock.reports.standard import all_reports, report_totals
from offblock.schemas import CLUSTERED_FACT, FLIGHT_COLUMNS
from offblock.scratch import materialize
from offblock.sources.csv_files import write_csv_with_header
from offblock.sources.store import PARTITION_COLUMN, Transaction

log = logging.getLogger(__name__)

SAMPLE = "carrier_sample"
SAMPLE_CSV = "carrier_sample_csv"
SAMPLE_SIZES = "carrier_sample_sizes"

LOOKUP_COLUMNS = (
    "carrier_code",
    "flight_date",
    "destination_airport",
    "departure_delay_minutes",
)

_CARRIERS_NAMED_IN_LOG = 100


def publish_reports(
    txn: Transaction,
    flights: DataFrame,
    carriers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    late_minutes: int = LATE_MINUTES,
) -> None:
    """Overwrite each standard report table. All are built from a single scan, so they are always consistent."""
    txn.replace_all(
        all_reports(
            materialize(report_totals(flights, calendar, late_minutes)), carriers
        )
    )


def publish_clustered_fact(txn: Transaction, flights: DataFrame) -> None:
    """Overwrite the Z-ordered copy of the flights, which enables data skipping on any lookup column.

    Each file covers a narrow range of every lookup column, so readers can filter on those columns
    directly and skip files using Parquet statistics. `flight_id` spreads equal keys across tasks to
    avoid skew. The copy is dropped whenever the fact table changes, so it is never stale.
    """
    clustered = (
        with_z_order(flights, LOOKUP_COLUMNS, "z_order")
        .repartitionByRange("z_order", "flight_id")
        .withColumn(
            PARTITION_COLUMN,
            F.shiftright("z_order", (RANK_BITS - 1) * len(LOOKUP_COLUMNS)),
        )
        .sortWithinPartitions(PARTITION_COLUMN, "z_order")
        .drop("z_order")
    )
    # Partitioning keeps each file in one top-level Z-order cell; between cells the curve jumps a column's full range.
    txn.replace(CLUSTERED_FACT, clustered)


def publish_sample(
    txn: Transaction, clean_flights: DataFrame, cap: int = 250, seed: int = DEFAULT_SEED
) -> str:
    """Overwrite the sample with up to `cap` flights per carrier; return the directory of its CSV export."""
    txn.replace(
        SAMPLE,
        capped_sample(clean_flights.select(*FLIGHT_COLUMNS), "carrier_code", cap, seed),
    )
    sample = txn.read(SAMPLE)
    txn.replace(
        SAMPLE_SIZES, sample.groupBy("carrier_code").agg(F.count("*").alias("flights"))
    )
    sample_sizes = txn.read(SAMPLE_SIZES).orderBy(F.desc("flights"), "carrier_code")
    log.info(
        "sampled flights per carrier: %s",
        dict(sample_sizes.take(_CARRIERS_NAMED_IN_LOG)),
    )
    return txn.replace_files(
        SAMPLE_CSV, lambda path: write_csv_with_header(sample, path)
    )


def lookup_extents(flights: DataFrame) -> DataFrame:
    """Return the flight count, date range and delay range for each carrier and destination."""
    return flights.groupBy("carrier_code", "destination_airport").agg(
        F.count("*").alias("flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.min("departure_delay_minutes").alias("min_delay"),
        F.max("departure_delay_minutes").alias("max_delay"),
    )
