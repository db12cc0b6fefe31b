"""Query entry points that run each delay propagation analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from offblock.rotations import ground, legs, network, root_causes
from offblock.sources.tables import read_table


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.aircraft_legs(read_table(spark, data_dir, "flights"))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each flight with its aircraft's previous leg, adding planned ground time and inbound delay."""
    return legs.turnarounds(_legs(spark, data_dir))


def delay_by_leg_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics by carrier and leg number within the aircraft's daily rotation."""
    return legs.delay_by_leg_number(_legs(spark, data_dir))


def delay_cascade_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive late legs flown by the same aircraft."""
    return legs.cascade_chains(_legs(spark, data_dir))


def fit_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's departure delay per minute of inbound delay."""
    return legs.delay_carryover(legs.turnarounds(_legs(spark, data_dir)))


def late_aircraft_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each carrier's late-aircraft delay minutes to their root causes."""
    return root_causes.late_aircraft_root_causes(_legs(spark, data_dir))


def departure_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full local timestamps for each departure, including the day offset missing from stored times."""
    return ground.departure_timestamps(read_table(spark, data_dir, "flights"))


def taxi_queue_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average taxi-out time by origin and number of aircraft already taxiing."""
    return ground.taxi_queue_congestion(read_table(spark, data_dir, "flights"))


def delay_spreading_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by the delay they propagate into the network."""
    return network.delay_spreading_airports(read_table(spark, data_dir, "flights"))
