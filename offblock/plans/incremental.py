"""Incremental table updates whose cost scales with the size of the change, avoiding a full reload."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import month_start, year_month
from offblock.operators.constraints import (
    accepted,
    check_columns,
    rejected,
    split_accepted_rejected,
)
from offblock.operators.joins import broadcast_if_small
from offblock.operators.numbering import add_row_numbers
from offblock.operators.reshape import union_all
from offblock.operators.revisions import check_revisions, is_tombstone
from offblock.operators.totals import KPI_TOTALS, flight_totals, roll_up, with_kpis
from offblock.plans import fact
from offblock.plans.upserts import (
    insert_if_absent,
    id_range_filter,
    upsert_latest_revisions,
)
from offblock.schemas import APPLIED_REVISIONS, FACT, FLIGHT_COLUMNS
from offblock.scratch import materialize
from offblock.sources.store import PARTITION_COLUMN, Transaction

log = logging.getLogger(__name__)

REJECTED_REVISIONS = "rejected_revisions"
REJECTED_DOWNLOAD = "rejected_download"
RELOADED_SLICES = "reloaded_slices"
MONTHLY_SUMMARY = "monthly_summary"
SUMMARIZED_REVISIONS = "summarized_revisions"

SLICE = ["carrier_code", "origin_airport", "month_start"]
SUMMARY_KEY = ("carrier_code", "month_start")


@dataclass(frozen=True)
class MergeCounts:
    """Number of flights inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


def merge_revisions(txn: Transaction, revisions: DataFrame) -> MergeCounts:
    """Merge inserts, updates and deletes from a revision feed into the fact table.

    The latest applied revision is tracked per flight, so the feed can arrive out of order, in
    batches, or more than once. Existing flights are matched on `flight_id` alone, and only files
    containing a match are rewritten. Each upserted flight records its source `revision_id`.
    """
    checked = check_revisions(revisions)
    insert_if_absent(txn, REJECTED_REVISIONS, rejected(checked), "revision_id")
    latest_revisions, _ = upsert_latest_revisions(
        txn, APPLIED_REVISIONS, accepted(checked)
    )

    changes = latest_revisions.select("flight_id", is_tombstone().alias("withdrawn"))
    matched = fact.find_flights_by_key(
        txn.read(FACT).filter(id_range_filter(changes, "flight_id")),
        changes,
        ["flight_id"],
    )
    upserts = latest_revisions.filter(~is_tombstone())
    is_deleted = F.col("withdrawn")
    files, updated_count, deleted_count = matched.agg(
        F.collect_set("source_file"), F.count_if(~is_deleted), F.count_if(is_deleted)
    ).first()

    flights = upserts.select("flight_id", *FLIGHT_COLUMNS, "revision_id")
    fact.rewrite_fact_files(txn, files, changes.select("flight_id"), flights)
    counts = MergeCounts(upserts.count() - updated_count, updated_count, deleted_count)
    log.info("merged revisions into %d files: %s", len(files), counts)
    return counts


def reload_slices(txn: Transaction, staged: DataFrame) -> None:
    """Overwrite each (carrier, origin, month) slice present in the staged download.

    Invalid rows are quarantined and do not trigger an overwrite. New rows get unused IDs and all
    other flights keep theirs. Only files containing a reloaded slice are rewritten.
    """
    valid, invalid = split_accepted_rejected(check_columns(staged))
    staged_slices = valid.select(
        "carrier_code", "origin_airport", month_start()
    ).distinct()
    txn.replace_all({REJECTED_DOWNLOAD: invalid, RELOADED_SLICES: staged_slices})

    slices = txn.read(RELOADED_SLICES)
    matched = fact.find_flights_by_key(
        txn.read(FACT, _collect_months(slices)), slices, SLICE
    )
    files = matched.agg(F.collect_set("source_file")).first()[0]
    fact.rewrite_fact_files(
        txn,
        files,
        slices,
        add_row_numbers(valid, "flight_id", first=fact.next_flight_id(txn)),
    )


def _collect_months(df: DataFrame) -> set[int]:
    return set(df.agg(F.collect_set(year_month("month_start"))).first()[0])


def slice_changes(
    before: DataFrame, after: DataFrame, reloaded_slices: DataFrame
) -> DataFrame:
    """Summarize each fact table slice after a reload, with a status of `replaced`, `added` or `kept`."""
    keys = "carrier_code", "origin_airport", month_start()
    totals_before = before.groupBy(*keys).agg(F.count("*").alias("rows_before"))
    totals_after = after.groupBy(*keys).agg(
        F.count("*").alias("rows_after"),
        F.sum("departure_delay_minutes").alias("delay_minutes"),
    )
    status = (
        F.when(F.isnull("reloaded"), "kept")
        .when(F.isnull("rows_before"), "added")
        .otherwise("replaced")
    )
    return (
        totals_after.join(totals_before, SLICE, "left")
        .join(reloaded_slices.withColumn("reloaded", F.lit(True)), SLICE, "left")
        .select(
            *SLICE,
            status.alias("status"),
            F.zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
            "delay_minutes",
        )
    )


def _summary_totals(flights: DataFrame, sign: int = 1) -> DataFrame:
    totals = flight_totals(flights, "carrier_code", month_start())
    return totals.select(
        *SUMMARY_KEY, *((F.col(column) * sign).alias(column) for column in KPI_TOTALS)
    )


def _as_summary(totals: DataFrame) -> DataFrame:
    return with_kpis(roll_up(totals, *SUMMARY_KEY).filter(F.col("total_flights") > 0))


def _partition_by_month(summary: DataFrame) -> DataFrame:
    return summary.withColumn(PARTITION_COLUMN, year_month("month_start")).repartition(
        PARTITION_COLUMN
    )


def build_summary(txn: Transaction, flights: DataFrame) -> None:
    """Rebuild the summary by carrier and month from flights with no revisions applied."""
    txn.replace(
        MONTHLY_SUMMARY, _partition_by_month(_as_summary(_summary_totals(flights)))
    )
    txn.unlist(SUMMARIZED_REVISIONS)


def refresh_summary(txn: Transaction, flights: DataFrame, revisions: DataFrame) -> None:
    """Incrementally apply a revision feed to the summary built from `flights`.

    Each revised flight's previous values are subtracted and its new values are added, so only the
    affected groups change and only their month partitions are rewritten. Groups with no remaining
    flights are removed.
    """
    latest_revisions, superseded = upsert_latest_revisions(
        txn, SUMMARIZED_REVISIONS, accepted(check_revisions(revisions))
    )
    revised_ids = broadcast_if_small(latest_revisions.select("flight_id"))
    originals = flights.filter(id_range_filter(latest_revisions, "flight_id")).join(
        revised_ids, "flight_id", "left_semi"
    )
    deltas = [
        _summary_totals(originals.join(superseded, "flight_id", "left_anti"), sign=-1),
        _summary_totals(superseded.filter(~is_tombstone()), sign=-1),
        _summary_totals(latest_revisions.filter(~is_tombstone())),
    ]
    deltas = materialize(union_all(deltas))
    join_keys = list(SUMMARY_KEY)
    month_entries = txn.entries(MONTHLY_SUMMARY, _collect_months(deltas))
    existing = txn.read_entries(MONTHLY_SUMMARY, month_entries)
    updated = _as_summary(
        existing.join(deltas, join_keys, "left_semi")
        .select(deltas.columns)
        .union(deltas)
    )
    txn.exchange(
        MONTHLY_SUMMARY,
        month_entries,
        _partition_by_month(
            existing.join(deltas, join_keys, "left_anti").unionByName(updated)
        ),
    )
