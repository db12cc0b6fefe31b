"""Reliability reports beyond the on-time departure rate: cancellations, arrivals and KPI restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import (
    LATE_MINUTES,
    arrival_delay,
    is_late,
    is_on_time,
    is_operated,
)
from offblock.functions.ratios import rounded_percent, rounded_ratio
from offblock.operators.constraints import accepted
from offblock.operators.joins import broadcast_if_small
from offblock.operators.revisions import check_revisions, is_tombstone, latest_revisions
from offblock.operators.totals import (
    STANDARD_KPIS,
    flight_totals,
    late_flights,
    on_time_pct,
    roll_up,
    standard_kpis,
)
from offblock.scratch import materialize


def cancel_or_delay(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank known carriers by on-time rate with and without cancellations counted against them.

    Cancelling flights that would run late inflates a carrier's on-time rate. `dependable_pct` is
    on-time flights as a share of all scheduled flights, and `cancelled_share_pct` is cancellations
    as a share of late or cancelled flights.
    """
    totals = flight_totals(flights, "carrier_code").join(carriers, "carrier_code")
    rates = totals.select(
        "carrier_code",
        "total_flights",
        rounded_percent("cancelled", F.col("cancelled") + late_flights()).alias(
            "cancelled_share_pct"
        ),
        on_time_pct(),
        rounded_percent("on_time", "total_flights").alias("dependable_pct"),
    )
    return rates.withColumns(
        {
            f"{rate}_rank": F.rank().over(Window.orderBy(F.desc(f"{rate}_pct")))
            for rate in ("on_time", "dependable")
        }
    )


def arrival_punctuality(flights: DataFrame) -> DataFrame:
    """Compute departure and arrival on-time rates per carrier, for operated flights with a known arrival delay.

    `recovered` counts flights that departed late but arrived on time; `slipped` counts the reverse.
    Minutes made up en route indicate how much padding the carrier's schedule has.
    """
    arrived_on_time = arrival_delay() < LATE_MINUTES
    minutes_made_up = F.col("departure_delay_minutes") - arrival_delay()
    arrival_count = F.count("*")
    arrived_flights = flights.filter(is_operated() & arrival_delay().isNotNull())
    return arrived_flights.groupBy("carrier_code").agg(
        arrival_count.alias("flights"),
        rounded_percent(F.count_if(is_on_time()), arrival_count).alias(
            "left_on_time_pct"
        ),
        rounded_percent(F.count_if(arrived_on_time), arrival_count).alias(
            "arrived_on_time_pct"
        ),
        F.count_if(is_late() & arrived_on_time).alias("recovered"),
        F.count_if(is_on_time() & ~arrived_on_time).alias("slipped"),
        rounded_ratio(F.sum(minutes_made_up), arrival_count).alias("avg_made_up_min"),
    )


def kpi_restatement(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return published and restated values for each carrier KPI that merging the revisions would change.

    No merge is run: one scan aggregates revised flights separately from unrevised ones, which count in both states.
    """
    latest = materialize(latest_revisions(accepted(check_revisions(revisions))))
    revised_ids = broadcast_if_small(
        latest.select("flight_id", F.array(F.lit("published")).alias("states"))
    )
    states = F.coalesce("states", F.lit(["published", "restated"])).alias("states")
    existing_totals = flight_totals(
        flights.join(revised_ids, "flight_id", "left"), "carrier_code", states
    )
    revision_totals = flight_totals(
        latest.filter(~is_tombstone()),
        "carrier_code",
        F.lit(["restated"]).alias("states"),
    )
    totals = roll_up(
        existing_totals.unionByName(revision_totals).withColumn(
            "state", F.explode("states")
        ),
        "carrier_code",
        "state",
    )

    kpis = totals.select("carrier_code", "state", *standard_kpis())
    unpivoted = kpis.unpivot(
        ["carrier_code", "state"], list(STANDARD_KPIS), "measure", "value"
    )
    comparison = (
        unpivoted.groupBy("carrier_code", "measure")
        .pivot("state", ["published", "restated"])
        .max("value")
    )
    return comparison.filter(~F.equal_null("published", "restated"))
