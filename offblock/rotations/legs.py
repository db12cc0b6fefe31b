"""Daily leg sequences for each aircraft, and delay propagation between consecutive legs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.functions.clocks import minute_of_day
from offblock.functions.columns import as_flag
from offblock.functions.flights import arrival_delay, is_late, is_operated
from offblock.functions.ratios import percent
from offblock.operators.skew import split_by_hot_keys
from offblock.operators.totals import flight_totals

AIRCRAFT_DAY = ("tail_number", "flight_date")
_DEPARTURE_SLOT_KEY = (*AIRCRAFT_DAY, "scheduled_departure_time")


def aircraft_day_window() -> WindowSpec:
    return Window.partitionBy(*AIRCRAFT_DAY).orderBy("scheduled_departure_time")


def aircraft_legs(flights: DataFrame) -> DataFrame:
    """Return operated flights with a tail number, deduplicated to the lowest `flight_id` per departure slot.

    Flights are shuffled once, by aircraft and day, and downstream windows reuse that partitioning.
    To limit skew, only hot keys are pre-aggregated to one leg per scheduled departure time.
    """
    legs, hot_legs = split_by_hot_keys(
        flights.filter(is_operated() & F.isnotnull("tail_number")), AIRCRAFT_DAY
    )
    if hot_legs is not None:
        agg_exprs = [
            F.min_by(c, "flight_id").alias(c)
            for c in flights.columns
            if c not in _DEPARTURE_SLOT_KEY
        ]
        legs = legs.unionByName(hot_legs.groupBy(*_DEPARTURE_SLOT_KEY).agg(*agg_exprs))
    slot_time = F.col("scheduled_departure_time")
    is_duplicate = (
        F.lag(slot_time)
        .over(aircraft_day_window().orderBy(slot_time, "flight_id"))
        .eqNullSafe(slot_time)
    )
    return (
        legs.withColumn("is_copy", is_duplicate).filter("NOT is_copy").drop("is_copy")
    )


def turnarounds(legs: DataFrame) -> DataFrame:
    """Return legs departing from the previous leg's destination, with planned ground time and inbound delay."""
    departure_minute = minute_of_day("scheduled_departure_time").cast("long")
    arrival_minute = departure_minute + F.col("scheduled_elapsed_minutes")

    def get_previous(column: Column | str) -> Column:
        return F.lag(column).over(aircraft_day_window())

    leg_pairs = legs.select(
        "flight_id",
        get_previous("flight_id").alias("previous_flight_id"),
        "carrier_code",
        "tail_number",
        "origin_airport",
        (departure_minute - get_previous(arrival_minute)).alias(
            "planned_ground_minutes"
        ),
        get_previous(arrival_delay()).alias("inbound_delay_minutes"),
        "departure_delay_minutes",
        get_previous("destination_airport").alias("landed_at"),
    )
    return leg_pairs.filter(F.col("landed_at") == F.col("origin_airport")).drop(
        "landed_at"
    )


def delay_by_leg_number(legs: DataFrame) -> DataFrame:
    """Return on-time performance by carrier and leg number within the aircraft's daily rotation."""
    numbered_legs = legs.withColumn(
        "leg_number", F.row_number().over(aircraft_day_window())
    )
    return flight_totals(numbered_legs, "carrier_code", "leg_number").select(
        "carrier_code",
        "leg_number",
        F.col("total_flights").alias("legs"),
        F.try_divide("delay_sum", "delay_count").alias("avg_delay_min"),
        percent("on_time", "total_flights").alias("on_time_pct"),
        F.zeroifnull("late_aircraft_sum").alias("late_aircraft_minutes"),
    )


def cascade_chains(legs: DataFrame) -> DataFrame:
    """Return runs of two or more consecutive late legs, with their start airport and total and knock-on delay."""
    late_flag = as_flag(is_late())
    # Gaps and islands: consecutive late legs share the same running count of non-late legs.
    run_id = F.sum(1 - late_flag).over(aircraft_day_window())
    order_col = "scheduled_departure_time"
    delay_col = "departure_delay_minutes"
    chains = (
        legs.withColumn("run", run_id)
        .filter(late_flag == 1)
        .groupBy(*AIRCRAFT_DAY, "run")
        .agg(
            F.min_by("flight_id", order_col).alias("first_flight_id"),
            F.max_by("flight_id", order_col).alias("last_flight_id"),
            F.min_by("origin_airport", order_col).alias("start_airport"),
            F.count("*").alias("legs"),
            F.sum(delay_col).alias("delay_minutes"),
            (F.sum(delay_col) - F.min_by(delay_col, order_col)).alias(
                "knock_on_minutes"
            ),
        )
    )
    return chains.filter(F.col("legs") >= 2).select(
        "first_flight_id",
        "last_flight_id",
        *AIRCRAFT_DAY,
        "start_airport",
        "legs",
        "delay_minutes",
        "knock_on_minutes",
    )


def delay_carryover(turnaround_legs: DataFrame, min_turnarounds: int = 30) -> DataFrame:
    """Fit a least squares regression of departure delay on inbound delay (clipped at zero) for each carrier."""
    samples = turnaround_legs.dropna(
        subset=["inbound_delay_minutes", "departure_delay_minutes"]
    ).select(
        "carrier_code",
        F.greatest("inbound_delay_minutes", F.lit(0)).alias("x"),
        F.col("departure_delay_minutes").alias("y"),
    )
    can_fit = (F.count("*") >= min_turnarounds) & (F.min("x") < F.max("x"))
    return samples.groupBy("carrier_code").agg(
        F.count("*").alias("turnarounds"),
        F.when(can_fit, F.regr_slope("y", "x")).alias("slope"),
        F.when(can_fit, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(can_fit & (F.min("y") < F.max("y")), F.regr_r2("y", "x")).alias(
            "r_squared"
        ),
    )
