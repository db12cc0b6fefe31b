"""Additive flight totals and the KPIs derived from them.

Rates and averages are not additive, but their underlying sums and counts are. Reports therefore
pre-aggregate flights to totals, then join, roll up or update that much smaller table. Spark
prunes any totals a report does not use, along with their input columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import (
    LATE_MINUTES,
    is_cancelled,
    is_on_time,
    is_operated,
)
from offblock.functions.ratios import rounded_percent, rounded_ratio
from offblock.schemas import CAUSE_COLUMNS

KPI_INPUTS = ("is_cancelled", "departure_delay_minutes", "taxi_out_minutes")
KPI_TOTALS = (
    "total_flights",
    "cancelled",
    "operated",
    "on_time",
    "delay_sum",
    "delay_count",
    "taxi_sum",
    "taxi_count",
)
STANDARD_KPIS = (
    "total_flights",
    "cancelled",
    "cancel_rate_pct",
    "avg_delay_min",
    "avg_taxi_min",
    "on_time_pct",
)
CAUSE_TOTALS = {cause: f"{cause}_sum" for cause in CAUSE_COLUMNS}


def flight_totals(
    flights: DataFrame, *keys: Column | str, late_minutes: int = LATE_MINUTES
) -> DataFrame:
    """Aggregate flights by `keys` into KPI totals, plus totals for any delay cause columns present.

    Minute totals include operated flights only.
    """
    operated = is_operated()
    delay = F.when(operated, F.col("departure_delay_minutes"))
    taxi = F.when(operated, F.col("taxi_out_minutes"))
    return flights.groupBy(*keys).agg(
        F.count("*").alias("total_flights"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.count_if(operated).alias("operated"),
        F.count_if(is_on_time(late_minutes)).alias("on_time"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("delay_count"),
        F.sum(taxi).alias("taxi_sum"),
        F.count(taxi).alias("taxi_count"),
        *(
            F.sum(F.when(operated, F.col(CAUSE_COLUMNS[cause]))).alias(total_col)
            for cause, total_col in CAUSE_TOTALS.items()
            if CAUSE_COLUMNS[cause] in flights.columns
        ),
    )


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_totals(totals: DataFrame) -> list[Column]:
    """Return sum expressions for the additive columns present in `totals`."""
    additive_cols = {*KPI_TOTALS, *CAUSE_TOTALS.values()}
    return sums(*(column for column in totals.columns if column in additive_cols))


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate totals to a coarser grain."""
    return totals.groupBy(*keys).agg(*sum_totals(totals))


def late_flights() -> Column:
    """Return the number of flights whose recorded delay counts as late."""
    return F.col("delay_count") - F.col("on_time")


def cancel_rate_pct() -> Column:
    """Return cancellations as a percentage of all flights."""
    return rounded_percent("cancelled", "total_flights").alias("cancel_rate_pct")


def avg_delay_min() -> Column:
    """Return the mean recorded departure delay, including early departures."""
    return rounded_ratio("delay_sum", "delay_count").alias("avg_delay_min")


def avg_taxi_min() -> Column:
    """Return the mean recorded taxi-out time."""
    return rounded_ratio("taxi_sum", "taxi_count").alias("avg_taxi_min")


def on_time_pct() -> Column:
    """Return on-time flights as a percentage of all operated flights, including those with a null delay."""
    return rounded_percent("on_time", "operated").alias("on_time_pct")


def _rates_and_averages() -> list[Column]:
    return [cancel_rate_pct(), avg_delay_min(), avg_taxi_min(), on_time_pct()]


def standard_kpis() -> list[Column | str]:
    """Return the six KPI columns used to compare groups of flights, named as in `STANDARD_KPIS`."""
    return ["total_flights", "cancelled", *_rates_and_averages()]


def with_kpis(totals: DataFrame) -> DataFrame:
    """Add the derived KPI columns, keeping the additive totals so the table can be updated incrementally."""
    return totals.select("*", *_rates_and_averages())
