"""Departure delay distribution: percentiles, concentration and outliers.

Delays are whole minutes, so billions of flights have only a few thousand distinct values. Exact
order statistics are computed from a histogram of those values, which avoids a global sort of flights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import has_delay, is_operated
from offblock.functions.ratios import ceil_ratio, percent, truncated_ratio


def _ranked_histogram(
    flights: DataFrame, keys: Sequence[str], sort_order: Column
) -> DataFrame:
    """Build a `delay` histogram with frequency (`count`), cumulative count (`last`) and group size (`total`)."""
    histogram = flights.groupBy(
        *keys, F.col("departure_delay_minutes").alias("delay")
    ).count()
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "last": F.sum("count").over(window.orderBy(sort_order)),
            "total": F.sum("count").over(window),
        }
    )


def delay_percentiles(
    flights: DataFrame,
    group_cols: Sequence[str] = ("origin_airport",),
    percentiles: Sequence[int] = (50, 75, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of departure delay for each group."""
    histogram = _ranked_histogram(
        flights.filter(has_delay()), group_cols, F.asc("delay")
    )

    def build_percentile_expr(p: int) -> Column:
        reaches_percentile = F.col("last") * 100 >= F.col("total") * p
        return F.min(F.when(reaches_percentile, F.col("delay"))).alias(f"p{p}")

    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("flights"),
        *map(build_percentile_expr, percentiles),
        F.max("delay").alias("max_delay"),
    )


def delay_concentration(flights: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Split delayed flights into equal-sized buckets, longest first, with the cumulative share of delay minutes."""
    delayed = flights.filter(is_operated() & (F.col("departure_delay_minutes") > 0))
    last_rank = F.col("last")
    total = F.col("total")
    bucket = F.col("bucket")
    offset = last_rank - F.col("count")

    def get_bucket(rank: Column) -> Column:
        return ceil_ratio(rank * num_buckets, total).cast("int")

    def get_bucket_end(bucket_num: Column) -> Column:
        return truncated_ratio(bucket_num * total, F.lit(num_buckets))

    # Flights with the same delay occupy a range of ranks, which may span several buckets.
    bucket_overlaps = (
        _ranked_histogram(delayed, [], F.desc("delay"))
        .withColumn(
            "bucket",
            F.explode(F.sequence(get_bucket(offset + 1), get_bucket(last_rank))),
        )
        .withColumn(
            "flights",
            F.least(last_rank, get_bucket_end(bucket))
            - F.greatest(offset, get_bucket_end(bucket - 1)),
        )
        .filter(F.col("flights") > 0)
    )
    bucket_totals = bucket_overlaps.groupBy("bucket").agg(
        F.sum("flights").alias("flights"),
        F.sum(F.col("flights") * F.col("delay")).alias("delay_minutes"),
        F.min("delay").alias("min_delay"),
    )
    minutes = F.sum("delay_minutes")
    cumulative_pct = percent(
        minutes.over(Window.orderBy("bucket")), minutes.over(Window.partitionBy())
    )
    return bucket_totals.withColumn("cumulative_pct", cumulative_pct)


def worst_delayed_flights(flights: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` flights by descending departure delay, breaking ties by lowest flight ID."""
    sort_order = F.desc("departure_delay_minutes"), F.asc("flight_id")
    most_delayed = flights.filter(has_delay()).orderBy(*sort_order).limit(top_n)
    return most_delayed.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("delay_rank"),
        "flight_id",
        "carrier_code",
        "flight_date",
        "flight_number",
        "origin_airport",
        "destination_airport",
        "scheduled_departure_time",
        "actual_departure_time",
        "departure_delay_minutes",
    ).orderBy("delay_rank")
