"""Approximate distinct counts and heavy hitters using fixed-size sketches that merge across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import is_late, is_operated
from offblock.operators.totals import sums

# 2**14 registers give a standard error of 0.8 percent and use at most 16 kB.
_REGISTER_BITS = 14

# The error of a frequent-items sketch is at most _FREQUENCY_ERROR * n / (number of items tracked).
_FREQUENCY_ERROR = 3.5
_ROUTE_SHARDS = 8


def aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count operated flights with a tail number and build an HLL sketch of tail numbers, per origin and year."""
    operated_flights = flights.filter(is_operated() & F.isnotnull("tail_number"))
    # The sketch ignores empty strings, so hash first to count them like any other tail number.
    tail_sketch = F.hll_sketch_agg(F.xxhash64("tail_number"), _REGISTER_BITS)
    return operated_flights.groupBy(
        "origin_airport", F.year("flight_date").alias("year_num")
    ).agg(F.count("*").alias("flights"), tail_sketch.alias("tails"))


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per origin, for each year and for `ALL`, using only the sketches.

    Sketches from separate loads can be combined; an aircraft that appears in several is counted once.
    """
    period = F.explode(F.array(F.col("year_num").cast("string"), F.lit("ALL")))
    aircraft_count = F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("aircraft")
    grouped = sketches.withColumn("period", period).groupBy("origin_airport", "period")
    return grouped.agg(*sums("flights"), aircraft_count)


def find_heavy_delay_routes(
    flights: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return every route with at least `min_share` of all late departures.

    No route with a share below `min_share - 2 * error` is returned. Counts are off by at most
    `error` times the total number of late departures. Routes are sharded across several sketches
    so that no single task has to merge all partial sketches.
    """
    threshold = min_share - error
    if threshold <= error:
        raise ValueError("min_share must be more than twice the error")
    max_routes = int(1 / (threshold - error)) + 1
    items_tracked = int(_FREQUENCY_ERROR / error) + 1

    # Sketches take scalar values. Prefix the origin's length so the key splits correctly whatever it contains.
    route_key = F.concat_ws(
        ":",
        F.length("origin_airport"),
        F.concat("origin_airport", "destination_airport"),
    )
    top_k = F.call_function(
        "approx_top_k",
        "route",
        F.lit(max_routes),
        F.lit(max(items_tracked, max_routes)),
    )
    shards = (
        flights.filter(is_late())
        .select(route_key.alias("route"))
        .groupBy(F.pmod(F.hash("route"), F.lit(_ROUTE_SHARDS)))
        .agg(top_k.alias("top"), F.count("*").alias("late"))
    )
    heavy_hitters = (
        shards.withColumn("total_late", F.sum("late").over(Window.partitionBy()))
        .select("total_late", F.inline("top"))
        .filter(F.col("count") >= F.col("total_late") * threshold)
    )
    origin_length, airport_codes = (
        F.get(F.split("item", ":", 2), index) for index in (0, 1)
    )
    return heavy_hitters.select(
        F.left(airport_codes, origin_length.cast("int")).alias("origin_airport"),
        F.substr(airport_codes, origin_length.cast("int") + 1).alias(
            "destination_airport"
        ),
        F.col("count").alias("late_flights"),
        "total_late",
    )
