"""Sampling and estimation queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from offblock.estimates import samples, sketches
from offblock.operators import sampling
from offblock.reports.distribution import delay_percentiles
from offblock.sources.store import open_store
from offblock.sources.tables import read_table


def proportional_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 1,000 flights that preserves carrier proportions."""
    flights = read_table(spark, data_dir, "flights")
    return sampling.proportional_sample(flights, "carrier_code", "flight_id", 1000)


def sampled_on_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's on-time rate from a 10 percent sample, with a margin of error."""
    return samples.estimate_on_time_rate(read_table(spark, data_dir, "flights"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 delay per carrier and origin.

    Results are exact: this uses a histogram of whole minutes, which is smaller and faster than a quantile sketch.
    """
    flights = read_table(spark, data_dir, "flights")
    return delay_percentiles(
        flights, ["carrier_code", "origin_airport"], [50, 90, 99]
    ).drop("max_delay")


def approx_heavy_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes with the most late departures, using approximate counts."""
    return sketches.find_heavy_delay_routes(read_table(spark, data_dir, "flights"))


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store HyperLogLog sketches per origin and year, and use them to estimate distinct aircraft counts."""
    store = open_store(spark, output_dir)
    with store.update() as update:
        flights = read_table(spark, data_dir, "flights")
        update.replace("aircraft_sketches", sketches.aircraft_sketches(flights))
    return sketches.estimate_distinct_aircraft(store.read("aircraft_sketches"))
