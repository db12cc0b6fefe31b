"""Query entry points that run each model on a directory of input tables.

The prediction queries train on flights before 2025 and score all later flights. Their models, scores
and quality metrics are written to the store at `output_dir`, or to a scratch store if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.models import effects, forecast, route_types
from offblock.models.backtest import backtest
from offblock.models.schedule import CANCELLATION, LATE_DEPARTURE, TAXI_OUT
from offblock.sources.store import open_store
from offblock.sources.tables import read_table


def predict_late_departure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each holdout flight's probability of departing 15 or more minutes late."""
    return backtest(
        open_store(spark, output_dir),
        read_table(spark, data_dir, "flights"),
        LATE_DEPARTURE,
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each holdout flight's cancellation probability."""
    return backtest(
        open_store(spark, output_dir),
        read_table(spark, data_dir, "flights"),
        CANCELLATION,
    )


def predict_taxi_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each holdout flight's taxi-out time."""
    return backtest(
        open_store(spark, output_dir), read_table(spark, data_dir, "flights"), TAXI_OUT
    )


def forecast_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's forecast and actual average delay from March 2025 to February 2026."""
    return forecast.forecast_monthly_delay(read_table(spark, data_dir, "flights"))


def cluster_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes with at least 20 flights into five clusters, numbered from least to most delayed."""
    return route_types.cluster_routes(
        route_types.build_route_profiles(read_table(spark, data_dir, "flights"))
    )


def carrier_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delay by carrier, origin, month and hour, each controlling for the other three."""
    return effects.compute_adjusted_delays(read_table(spark, data_dir, "flights"))
