"""Average delay by carrier, origin, month and hour, each controlling for the other three factors.

Delay is modelled as the overall mean plus one effect per factor, and fitted by backfitting: each
factor in turn is set to the mean of its partial residuals. The other factors contribute to that mean
only through level co-occurrence counts, so the flights are scanned once and every update is a
weighted sum over the co-occurrence table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import departure_hour, has_delay
from offblock.functions.text import pad_two_digits
from offblock.operators.propagation import links, propagate
from offblock.operators.reshape import stack_records
from offblock.operators.totals import flight_totals, roll_up
from offblock.scratch import materialize

# Listed in the order each backfitting iteration updates them.
FACTORS = ("origin", "carrier", "month", "hour")


def _is_self_pair() -> Column:
    """Match rows that pair a level with itself, which hold that level's overall totals."""
    return F.col("other") == F.col("node")


def _compute_level_cooccurrence(flights: DataFrame) -> DataFrame:
    """Return each level (`node`) with its own statistics and its co-occurrence `delay_count` per `other` level."""
    totals = flight_totals(
        flights.filter(has_delay()),
        F.col("origin_airport").alias("origin"),
        F.col("carrier_code").alias("carrier"),
        F.month("flight_date").alias("month"),
        departure_hour().alias("hour"),
    ).withColumns(
        {factor: pad_two_digits(F.col(factor)) for factor in ("month", "hour")}
    )
    nodes = {factor: F.concat(F.lit(f"{factor}="), factor) for factor in FACTORS}
    level_pairs = stack_records(
        {"factor": factor, "level": F.col(factor), "node": node, "other": other}
        for factor, node in nodes.items()
        for other in nodes.values()
    )
    exploded = totals.select("delay_sum", "delay_count", level_pairs)
    delay_count, delay_sum = (
        F.max(F.when(_is_self_pair(), F.col(column))).over(Window.partitionBy("node"))
        for column in ("delay_count", "delay_sum")
    )
    cooccurrence = roll_up(exploded, "factor", "level", "node", "other")
    return cooccurrence.withColumns(
        {"flights": delay_count, "raw_avg_delay": delay_sum / delay_count}
    )


def _build_refit_links(
    cooccurrence: DataFrame, factor: str, overall_mean: float
) -> DataFrame:
    """Build propagation links that refit `factor` from the other factors and leave those unchanged."""
    is_refitted = F.col("factor") == factor
    is_self_pair = _is_self_pair()
    overlap = F.col("delay_count") / F.col("flights")
    return links(
        cooccurrence.filter(is_refitted | is_self_pair),
        "other",
        "node",
        weight=F.when(~is_refitted, 1.0).when(is_self_pair, 0.0).otherwise(-overlap),
        constant=F.when(
            is_refitted & is_self_pair, F.col("raw_avg_delay") - overall_mean
        ).otherwise(0.0),
    )


def compute_adjusted_delays(flights: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each level's flight count, raw average delay and adjusted average delay after backfitting."""
    cooccurrence = materialize(_compute_level_cooccurrence(flights))
    levels = cooccurrence.filter(_is_self_pair())
    overall_mean = levels.agg(
        F.zeroifnull(F.sum("delay_sum") / F.sum("delay_count"))
    ).first()[0]
    refit_links = [
        _build_refit_links(cooccurrence, factor, overall_mean) for factor in FACTORS
    ]
    effects = propagate(levels.withColumn("value", F.lit(0.0)), refit_links, iterations)
    adjusted_delay = (F.col("value") + overall_mean).alias("adjusted_avg_delay")
    return levels.join(effects, "node").select(
        "factor", "level", "flights", "raw_avg_delay", adjusted_delay
    )
