"""Sessionize each origin's delayed or cancelled departures into disruption episodes.

At a busy hub an episode may never end, so it is stored as intervals split at midnight. A late-arriving
record adds its own interval, and intervals are merged on read, first within and then across days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import is_disrupted, scheduled_at
from offblock.operators.totals import KPI_INPUTS, flight_totals, sums
from offblock.plans.upserts import append_with_compaction
from offblock.sources.store import Store, Transaction
from offblock.streaming.job import StreamJob

DISRUPTION_INTERVALS = "disruption_stretches"
GAP_MINUTES = 60

_ORIGIN_DAY = ["origin_airport", "flight_date"]


def _merge_intervals(
    intervals: DataFrame, partition_keys: list[str], gap_minutes: int
) -> DataFrame:
    """Merge intervals that overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy(*partition_keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = F.col("first_at") > max_previous_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        intervals.withColumn("after_gap", is_after_gap)
        .withColumn("episode", F.count_if("after_gap").over(window))
        .groupBy(*partition_keys, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sums("flights", "cancelled", "delay_minutes"),
        )
        .drop("episode")
    )


def delay_stretches(gap_minutes: int = GAP_MINUTES) -> StreamJob:
    """Build a streaming job over flights that maintains disruption intervals per origin and day."""

    def merge_daily_intervals(intervals: DataFrame) -> DataFrame:
        return _merge_intervals(intervals, _ORIGIN_DAY, gap_minutes)

    def filter_disrupted(flights: DataFrame) -> DataFrame:
        return flights.filter(is_disrupted()).select(
            *_ORIGIN_DAY, "scheduled_departure_time", *KPI_INPUTS
        )

    def process_batch(transaction: Transaction, disrupted_flights: DataFrame) -> None:
        point_intervals = flight_totals(
            disrupted_flights, *_ORIGIN_DAY, "scheduled_departure_time"
        ).select(
            *_ORIGIN_DAY,
            scheduled_at().alias("first_at"),
            scheduled_at().alias("last_at"),
            F.col("total_flights").alias("flights"),
            "cancelled",
            F.zeroifnull("delay_sum").alias("delay_minutes"),
        )
        append_with_compaction(
            transaction,
            DISRUPTION_INTERVALS,
            merge_daily_intervals(point_intervals),
            merge_daily_intervals,
        )

    return StreamJob(DISRUPTION_INTERVALS, process_batch, filter_disrupted)


def read_episodes(store: Store, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Return all episodes so far, including ongoing ones.

    Merging by day first leaves each origin with at most one interval per `gap_minutes`.
    """
    return _merge_intervals(
        _merge_intervals(store.read(DISRUPTION_INTERVALS), _ORIGIN_DAY, gap_minutes),
        ["origin_airport"],
        gap_minutes,
    )
