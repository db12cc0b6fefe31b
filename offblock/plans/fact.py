"""Physical layout, writes and lookups for the fact table.

The table is partitioned by month. Within a month, flights are sorted across files by delay bucket
and destination bucket, then by carrier and destination. Filters on any of these columns can
therefore skip most files and pages using Parquet statistics. Every job that writes flights preserves
this sort order, and updates rewrite only the files containing the affected flights.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag
from offblock.functions.dates import Calendar, month_start, year_month
from offblock.functions.flights import departure_hour
from offblock.operators.joins import fits_broadcast, join_lookup
from offblock.operators.reshape import union_all
from offblock.schemas import APPLIED_REVISIONS, CLUSTERED_FACT, FACT, REJECTED_FLIGHTS
from offblock.sources.store import (
    PARTITION_COLUMN,
    Snapshot,
    Transaction,
    range_partition_and_sort,
    estimate_sort_partitions,
    sortable_scans,
    source_file,
)

# Range bucket boundaries for clustering. Each value is the inclusive lower bound of a bucket.
CLUSTERING_BOUNDARIES = {
    "departure_delay_minutes": (60, 180),
    "destination_airport": ("G", "M", "S"),
}


def find_flights(
    snapshot: Snapshot,
    *,
    carrier: str | None = None,
    destination: str | None = None,
    days: tuple[date, date] | None = None,
    least_delay: int | None = None,
) -> DataFrame:
    """Return flights matching all given filters. `days` is an inclusive range; partitions outside it are pruned."""
    if days is None:
        flights = snapshot.read(FACT)
    else:
        flights = snapshot.read(FACT, Calendar(*days).year_months).filter(
            Calendar(*days).contains()
        )
    for column, code in ("carrier_code", carrier), ("destination_airport", destination):
        if code is not None:
            flights = flights.filter(F.col(column) == code)
    return (
        flights
        if least_delay is None
        else flights.filter(F.col("departure_delay_minutes") >= least_delay)
    )


def apply_fact_layout(flights: DataFrame) -> DataFrame:
    """Add the fact table's derived columns and apply its sort order. Flights must already have IDs."""
    derived_columns = {
        "departure_hour": departure_hour(),
        "flight_month": F.month("flight_date"),
        PARTITION_COLUMN: year_month(),
    }
    return range_partition_and_sort(flights.withColumns(derived_columns), *_order())


def overwrite_fact(txn: Transaction, flights: DataFrame) -> None:
    """Overwrite the fact table. Flights must already have IDs."""
    txn.replace(FACT, apply_fact_layout(flights))
    drop_stale_derived_tables(txn)


def drop_stale_derived_tables(txn: Transaction) -> None:
    """Drop the derived tables that become stale when the fact table is overwritten."""
    txn.unlist(APPLIED_REVISIONS)
    txn.unlist(CLUSTERED_FACT)


def next_flight_id(snapshot: Snapshot) -> int:
    """Return an ID greater than every current or previously used flight ID."""
    tables = (
        snapshot.read(name)
        for name in (FACT, APPLIED_REVISIONS, REJECTED_FLIGHTS)
        if name in snapshot
    )
    ids = union_all(
        table.select("flight_id") for table in tables if "flight_id" in table.columns
    )
    return (ids.agg(F.max("flight_id")).first()[0] or 0) + 1


def find_flights_by_key(
    flights: DataFrame, keys: DataFrame, on: list[str]
) -> DataFrame:
    """Inner join stored flights to materialized `keys`, adding each flight's `source_file`."""
    return _join_with_keys(
        flights.select("*", month_start(), source_file()), keys, on, "inner"
    )


def rewrite_fact_files(
    txn: Transaction, files: Collection[str], delete_keys: DataFrame, inserts: DataFrame
) -> None:
    """Rewrite the given fact files, removing flights that match `delete_keys` and adding `inserts`.

    If the keys can be broadcast, the retained flights are rewritten without a shuffle.
    """
    existing = txn.read_entries(FACT, files)
    retained = _join_with_keys(
        existing.select("*", month_start()),
        delete_keys,
        delete_keys.columns,
        "left_anti",
    ).drop("month_start")
    if fits_broadcast(delete_keys):
        flights = retained.withColumn(PARTITION_COLUMN, year_month()).unionByName(
            apply_fact_layout(inserts), allowMissingColumns=True
        )
        flights = flights.sortWithinPartitions(*_order())
    else:
        flights = apply_fact_layout(
            retained.unionByName(inserts, allowMissingColumns=True)
        )
    with sortable_scans(existing):
        txn.exchange(FACT, files, flights)
    txn.unlist(CLUSTERED_FACT)


def append_flights(txn: Transaction, flights: DataFrame) -> None:
    """Append flights to the fact table as new files. Flights must already have IDs."""
    rewrite_fact_files(txn, [], flights.select("flight_id").limit(0), flights)


def _join_with_keys(
    flights: DataFrame, keys: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join flights to keys. A non-broadcast join sorts the flights, so their size sets the minimum partition count."""
    min_partitions = 0 if fits_broadcast(keys) else estimate_sort_partitions(flights)
    return join_lookup(
        flights, keys, on, how, spread_by=["flight_id"], least_tasks=min_partitions
    )


def _order() -> list[Column | str]:
    buckets = (
        sum(as_flag(F.col(column) >= bound) for bound in bounds)
        for column, bounds in CLUSTERING_BOUNDARIES.items()
    )
    return [
        PARTITION_COLUMN,
        *buckets,
        "carrier_code",
        "destination_airport",
        "origin_airport",
        "flight_id",
    ]
