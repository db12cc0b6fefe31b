"""Fact table audits for duplicate, inconsistent and missing flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.clocks import MINUTES_PER_DAY, minute_of_day
from offblock.functions.dates import DEFAULT_CALENDAR, Calendar
from offblock.functions.flights import (
    is_cancelled,
    is_late,
    is_on_time,
    is_operated,
    is_inferred_cancellation,
)
from offblock.operators.skew import split_by_hot_keys
from offblock.schemas import CAUSE_COLUMNS, FLIGHT_COLUMNS, NATURAL_KEY


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Find flights whose natural key appears more than once.

    `versions` is 1 for exact duplicates and greater than 1 when the rows have conflicting values.
    """
    cold_key_df, hot_key_df = split_by_hot_keys(flights, NATURAL_KEY)
    # Cold keys gain little from map-side aggregation, so filter out their non-duplicate rows first.
    is_duplicate = F.count("*").over(Window.partitionBy(*NATURAL_KEY)) > 1
    candidates = (
        cold_key_df.withColumn("is_repeated", is_duplicate)
        .filter("is_repeated")
        .drop("is_repeated")
    )
    if hot_key_df is not None:
        candidates = candidates.union(hot_key_df)
    version_counts = candidates.groupBy(*FLIGHT_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("flight_id").alias("first_flight_id"),
        F.max("flight_id").alias("last_flight_id"),
    )
    key_counts = version_counts.groupBy(*NATURAL_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_flight_id").alias("first_flight_id"),
        F.max("last_flight_id").alias("last_flight_id"),
    )
    return key_counts.filter(F.col("copies") > 1)


def _is_clock_mismatch(start_col: str, minutes_col: str, end_col: str) -> Column:
    """Check whether the start time plus the given minutes differs from the end time, modulo 24 hours."""
    difference = (
        minute_of_day(start_col)
        + F.col(minutes_col).cast("long")
        - minute_of_day(end_col)
    )
    return difference % MINUTES_PER_DAY != 0


def count_inconsistencies(flights: DataFrame) -> DataFrame:
    """Count operated flights with inconsistent times, durations or delay causes, per carrier."""
    total_cause_minutes = sum(
        F.zeroifnull(column).cast("long") for column in CAUSE_COLUMNS.values()
    )
    checks = {
        "delay_mismatch": _is_clock_mismatch(
            "scheduled_departure_time",
            "departure_delay_minutes",
            "actual_departure_time",
        ),
        "taxi_mismatch": _is_clock_mismatch(
            "actual_departure_time", "taxi_out_minutes", "wheels_off_time"
        ),
        "causes_on_short_delay": is_on_time() & (total_cause_minutes > 0),
        "late_without_causes": is_late() & (total_cause_minutes == 0),
        "zero_elapsed": F.col("actual_elapsed_minutes") == 0,
    }
    return (
        flights.filter(is_operated())
        .groupBy("carrier_code")
        .agg(
            F.count("*").alias("operated"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )


def audit_cancellation_flags(flights: DataFrame) -> DataFrame:
    """Count flights whose cancellation flag conflicts with their other columns, per carrier.

    `flagged_but_flew` counts cancelled flights with a nonzero elapsed time. `flagged_with_delay`
    counts those that would bias the average delay unless filtered out. `unflagged_lookalikes`
    counts flights that would become cancellations if the flag were recomputed from the stored
    times, because a 24:00 takeoff is stored as 00:00:00.
    """
    cancelled = is_cancelled()
    return flights.groupBy("carrier_code").agg(
        F.count("*").alias("flights"),
        F.count_if(cancelled).alias("flagged"),
        F.count_if(cancelled & (F.col("actual_elapsed_minutes") != 0)).alias(
            "flagged_but_flew"
        ),
        F.count_if(cancelled & (F.col("departure_delay_minutes") != 0)).alias(
            "flagged_with_delay"
        ),
        F.count_if(~cancelled & is_inferred_cancellation()).alias(
            "unflagged_lookalikes"
        ),
    )


def coverage_gaps(
    flights: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find gaps between consecutive flight dates for each carrier and origin."""
    partition_cols = "carrier_code", "origin_airport"
    service_dates = (
        flights.filter(calendar.contains())
        .select(*partition_cols, "flight_date")
        .distinct()
    )
    previous_date = F.lag("flight_date").over(
        Window.partitionBy(*partition_cols).orderBy("flight_date")
    )
    gaps = service_dates.select(
        *partition_cols,
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("flight_date", 1).alias("gap_end"),
        (F.datediff("flight_date", previous_date) - 1).alias("gap_days"),
    )
    return gaps.filter(F.col("gap_days") > 0)
