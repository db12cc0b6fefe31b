"""Actual gate departure and wheels-off times, and taxi queue congestion.

Stored times of day have no date, so timestamps are derived from the schedule and recorded durations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.clocks import SECONDS_PER_DAY, later, second_of_day
from offblock.functions.flights import has_delay, is_operated, scheduled_at
from offblock.operators.reshape import stack_records
from offblock.operators.totals import sums
from offblock.scratch import materialize


def departure_timestamps(flights: DataFrame) -> DataFrame:
    """Return each operated flight's local timestamps and its departure's offset in days from `flight_date`."""
    scheduled_ts = scheduled_at()
    departed_ts = later(scheduled_ts, "departure_delay_minutes", "minute")
    return flights.filter(is_operated()).select(
        "flight_id",
        scheduled_ts.alias("scheduled_at"),
        departed_ts.alias("departed_at"),
        later(departed_ts, "taxi_out_minutes", "minute").alias("wheels_off_at"),
        F.datediff(departed_ts.cast("date"), "flight_date").alias("day_shift"),
    )


def taxi_queue_congestion(flights: DataFrame) -> DataFrame:
    """Return average taxi-out time by origin and number of other aircraft taxiing at pushback.

    Queue length is a running sum of pushback (+1) and take-off (-1) events, which avoids a
    self-join. The sum is partitioned by origin and day, has at most one row per second, and is
    offset by the number of aircraft still taxiing at midnight.
    """
    taxi_minutes = F.col("taxi_out_minutes").cast("long")
    pushback_second = (
        F.unix_date("flight_date").cast("long") * SECONDS_PER_DAY
        + second_of_day("scheduled_departure_time")
        + F.col("departure_delay_minutes").cast("long") * 60
    )
    event_rows = stack_records(
        [
            {
                "second": pushback_second,
                "change": 1,
                "flights": 1,
                "taxi_sum": taxi_minutes,
            },
            {
                "second": pushback_second + taxi_minutes * 60,
                "change": -1,
                "flights": 0,
                "taxi_sum": 0,
            },
        ]
    )
    events = (
        flights.filter(has_delay() & (F.col("taxi_out_minutes") > 0))
        .select("origin_airport", event_rows)
        .withColumn("day", F.floor(F.col("second") / SECONDS_PER_DAY))
    )
    origin_day = ["origin_airport", "day"]
    agg_exprs = sums("change", "flights", "taxi_sum")
    intraday_change = F.sum("change").over(
        Window.partitionBy(*origin_day).orderBy("second")
    )
    second_totals = (
        events.groupBy(*origin_day, "second")
        .agg(*agg_exprs)
        .withColumn("since_midnight", intraday_change)
    )
    queue_totals = materialize(
        second_totals.groupBy(*origin_day, "since_midnight").agg(*agg_exprs)
    )

    end_of_day_length = F.sum("change").over(
        Window.partitionBy("origin_airport").orderBy("day")
    )
    daily_changes = queue_totals.groupBy(*origin_day).agg(*sums("change"))
    offsets = daily_changes.select(
        *origin_day, (end_of_day_length - F.col("change")).alias("at_midnight")
    )
    queue_length = (F.col("at_midnight") + F.col("since_midnight") - 1).alias(
        "queue_length"
    )
    return (
        queue_totals.filter(F.col("flights") > 0)
        .join(offsets, origin_day)
        .groupBy("origin_airport", queue_length)
        .agg(
            *sums("flights"),
            (F.sum("taxi_sum") / F.sum("flights")).alias("avg_taxi_min")
        )
    )
