"""Airport, route and carrier comparisons, with sensitivity and confounding checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.dates import month_start
from offblock.functions.flights import (
    departure_hour,
    has_delay,
    is_on_time,
    is_operated,
)
from offblock.functions.ratios import rounded_percent, rounded_ratio
from offblock.operators.dimensions import filter_known_codes
from offblock.operators.reshape import stack_records
from offblock.operators.totals import (
    avg_delay_min,
    avg_taxi_min,
    flight_totals,
    on_time_pct,
    roll_up,
    standard_kpis,
    sum_totals,
    sums,
)
from offblock.scratch import materialize


def airport_comparison(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the standard KPIs for each origin in the airport dimension."""
    totals = flight_totals(flights, F.col("origin_airport").alias("airport_code"))
    return totals.join(airports, "airport_code").select(
        *airports.columns, *standard_kpis()
    )


def route_performance(flights: DataFrame) -> DataFrame:
    """Compute the standard KPIs and carrier count for each directed route."""
    route_keys = "origin_airport", "destination_airport"
    carrier_totals = flight_totals(flights, *route_keys, "carrier_code")
    route_totals = carrier_totals.groupBy(*route_keys).agg(
        F.count("*").alias("carriers"), *sum_totals(carrier_totals)
    )
    return route_totals.select(*route_keys, "carriers", *standard_kpis())


def methodology_comparison(flights: DataFrame) -> DataFrame:
    """Compare per-carrier and overall KPIs with naive versions that count cancellations as on time."""
    carrier_totals = flight_totals(flights, "carrier_code")
    overall_totals = roll_up(carrier_totals).withColumn("scope", F.lit("all"))
    totals = carrier_totals.withColumn("scope", F.lit("carrier")).unionByName(
        overall_totals, allowMissingColumns=True
    )
    cancelled = F.col("cancelled")
    naive_averages = [
        rounded_ratio(
            F.zeroifnull(f"{name}_sum"), F.col(f"{name}_count") + cancelled
        ).alias(f"naive_avg_{name}_min")
        for name in ("delay", "taxi")
    ]
    return totals.select(
        "scope",
        "carrier_code",
        F.zeroifnull("total_flights").alias("total_flights"),
        F.zeroifnull(cancelled).alias("cancelled"),
        avg_delay_min(),
        avg_taxi_min(),
        on_time_pct(),
        *naive_averages,
        rounded_percent(F.col("on_time") + cancelled, "total_flights").alias(
            "naive_on_time_pct"
        ),
    )


def on_time_definitions(flights: DataFrame) -> DataFrame:
    """Compute overall and ranked per-carrier on-time rates for operated flights under three definitions.

    The definitions are `standard`, `not_late` (delay <= 0) and `non_negative` (a legacy rule
    that accepted any delay >= 0). A flight with a null delay meets none of them.
    `reclassified` and `gap_points` compare each definition with the standard one.
    """
    delay = F.col("departure_delay_minutes")
    definitions = {
        "standard": is_on_time(),
        "non_negative": delay >= 0,
        "not_late": delay <= 0,
    }
    agg_exprs = {"flights": F.count("*")}
    for name, condition in definitions.items():
        agg_exprs |= {
            name: F.count_if(condition),
            f"{name}_differs": F.count_if(condition != is_on_time()),
        }
    grouped = flights.filter(is_operated()).groupBy(
        F.lit("carrier").alias("scope"), "carrier_code"
    )
    carrier_counts = materialize(
        grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    overall_counts = carrier_counts.agg(
        F.lit("all").alias("scope"), *sums(*agg_exprs)
    ).fillna(0)
    unpivoted = carrier_counts.unionByName(
        overall_counts, allowMissingColumns=True
    ).select(
        "*",
        stack_records(
            {
                "definition": n,
                "on_time": F.col(n),
                "reclassified": F.col(f"{n}_differs"),
            }
            for n in definitions
        ),
    )
    rate = rounded_percent("on_time", "flights")
    rank = F.rank().over(Window.partitionBy("scope", "definition").orderBy(rate.desc()))
    return unpivoted.select(
        "scope",
        "carrier_code",
        "definition",
        "flights",
        "on_time",
        "reclassified",
        rate.alias("on_time_pct"),
        rounded_percent(F.col("on_time") - F.col("standard"), "flights").alias(
            "gap_points"
        ),
        F.when(F.col("scope") == "carrier", rank).alias("carrier_rank"),
    )


def confounding_check(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Classify each carrier-origin pair by whether the carrier and airport effects are separable."""
    pairs = flights.groupBy("carrier_code", "origin_airport").agg(
        F.count("*").alias("flights")
    )
    pairs_with_counts = filter_known_codes(pairs, carriers, airports).select(
        *pairs.columns,
        F.count("*").over(Window.partitionBy("carrier_code")).alias("carrier_origins"),
        F.count("*")
        .over(Window.partitionBy("origin_airport"))
        .alias("origin_carriers"),
    )
    is_single_origin = F.col("carrier_origins") == 1
    is_single_carrier = F.col("origin_carriers") == 1
    verdict = (
        F.when(is_single_origin & is_single_carrier, "inseparable")
        .when(is_single_origin, "single_origin")
        .when(is_single_carrier, "single_carrier")
        .otherwise("separable")
    )
    return pairs_with_counts.withColumn("verdict", verdict)


def carrier_versus_airport_peers(flights: DataFrame) -> DataFrame:
    """Compare each carrier's average delay with its peers' in the same (origin, month, hour) slots.

    Peer totals are the slot totals minus the carrier's own, which avoids a self-join on flights.
    Slots are weighted by the carrier's flight count; slots without peers are excluded from the averages.
    """
    carrier_totals = flight_totals(
        flights.filter(has_delay()),
        "origin_airport",
        month_start(),
        departure_hour(),
        "carrier_code",
    )
    slot_window = Window.partitionBy("origin_airport", "month_start", "departure_hour")
    count = F.col("delay_count")
    minutes = F.col("delay_sum")
    peer_delay = F.try_divide(
        F.sum(minutes).over(slot_window) - minutes,
        F.sum(count).over(slot_window) - count,
    )
    has_peers = F.isnotnull("peer_delay")
    matched_count = F.sum(F.when(has_peers, count))
    return (
        carrier_totals.withColumn("peer_delay", peer_delay)
        .groupBy("carrier_code", "origin_airport")
        .agg(
            F.sum(count).alias("flights"),
            F.zeroifnull(matched_count).alias("matched_flights"),
            F.try_divide(F.sum(F.when(has_peers, minutes)), matched_count).alias(
                "own_avg_delay"
            ),
            F.try_divide(F.sum(F.col("peer_delay") * count), matched_count).alias(
                "peer_avg_delay"
            ),
        )
    )
