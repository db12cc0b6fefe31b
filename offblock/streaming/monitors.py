"""Incrementally updated flight KPIs by carrier and day, and by origin and time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.clocks import later
from offblock.functions.flights import departure_hour
from offblock.operators.totals import (
    KPI_INPUTS,
    KPI_TOTALS,
    flight_totals,
    late_flights,
    roll_up,
    with_kpis,
)
from offblock.plans.upserts import append_with_compaction
from offblock.sources.store import Store, Transaction
from offblock.streaming.job import StreamJob

DAILY_TOTALS = "daily_carrier_totals"
WINDOW_TOTALS = "airport_window_totals"

_CARRIER_DAY = "carrier_code", "flight_date"
_ORIGIN_WINDOW = "origin_airport", "window_start"


def daily_carrier_kpis() -> StreamJob:
    """Build a job that maintains flight totals per carrier and day."""

    def process_batch(txn: Transaction, flights: DataFrame) -> None:
        totals = flight_totals(flights, *_CARRIER_DAY).select(
            *_CARRIER_DAY, *KPI_TOTALS
        )
        append_with_compaction(
            txn, DAILY_TOTALS, totals, lambda df: roll_up(df, *_CARRIER_DAY)
        )

    return StreamJob(
        DAILY_TOTALS,
        process_batch,
        lambda flights: flights.select(*_CARRIER_DAY, *KPI_INPUTS),
    )


def read_daily_kpis(store: Store, carriers: DataFrame) -> DataFrame:
    """Return the current daily KPIs for each known carrier. A carrier added later gets its full history."""
    carrier_names = carriers.select("carrier_code", "carrier_name")
    return with_kpis(
        roll_up(store.read(DAILY_TOTALS), *_CARRIER_DAY).join(
            carrier_names, "carrier_code"
        )
    )


def airport_delay_windows(hours: int = 3) -> StreamJob:
    """Build a job that maintains flight totals per origin over windows of length `hours`, sliding hourly.

    Flights are pre-aggregated by hour, so only the hourly totals are exploded into overlapping windows.
    """

    def prepare(flights: DataFrame) -> DataFrame:
        return flights.select(
            "origin_airport", "flight_date", departure_hour(), *KPI_INPUTS
        )

    def process_batch(txn: Transaction, flights: DataFrame) -> None:
        hour = F.col("departure_hour")
        windows = (
            flight_totals(flights, "origin_airport", "flight_date", hour)
            .withColumn("start_hour", F.explode(F.sequence(hour - (hours - 1), hour)))
            .withColumn(
                "window_start", later(F.col("flight_date"), "start_hour", "hour")
            )
            .select(
                *_ORIGIN_WINDOW,
                "total_flights",
                "cancelled",
                "on_time",
                "delay_sum",
                "delay_count",
            )
        )
        append_with_compaction(
            txn, WINDOW_TOTALS, _roll_up_by_window(windows), _roll_up_by_window
        )

    return StreamJob(WINDOW_TOTALS, process_batch, prepare)


def read_delay_windows(store: Store) -> DataFrame:
    """Return current flight, cancellation and late departure counts and average delay per origin and window."""
    return _roll_up_by_window(store.read(WINDOW_TOTALS)).select(
        *_ORIGIN_WINDOW,
        F.col("total_flights").alias("flights"),
        "cancelled",
        late_flights().alias("late"),
        F.try_divide("delay_sum", "delay_count").alias("avg_delay_min"),
    )


def _roll_up_by_window(totals: DataFrame) -> DataFrame:
    return roll_up(totals, *_ORIGIN_WINDOW)
