"""Cluster routes by delay, taxi-out time and share of late departures."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import has_delay
from offblock.operators.sampling import DEFAULT_SEED
from offblock.operators.totals import flight_totals, late_flights
from offblock.scratch import materialize

ROUTE_KEY = ("origin_airport", "destination_airport")
PROFILE_FEATURES = ("avg_delay_min", "avg_taxi_min", "late_share")

_ROUTES_PER_TASK = 50_000
_SCALE_DECIMALS = 9


def build_route_profiles(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Compute features for routes with at least `min_flights` flights that have a known delay and taxi-out time."""
    totals = flight_totals(
        flights.filter(has_delay() & F.isnotnull("taxi_out_minutes")), *ROUTE_KEY
    )
    flight_count = F.col("total_flights")
    return totals.filter(flight_count >= min_flights).select(
        *ROUTE_KEY,
        flight_count.alias("flights"),
        (F.col("delay_sum") / flight_count).alias("avg_delay_min"),
        (F.col("taxi_sum") / flight_count).alias("avg_taxi_min"),
        (late_flights() / flight_count).alias("late_share"),
    )


def cluster_routes(
    profiles: DataFrame, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means on the standardised profiles and add a `cluster` column, numbered by ascending delay."""
    profiles = materialize(profiles)
    stats = (
        F.struct(
            F.round(F.avg(c), _SCALE_DECIMALS),
            F.round(F.stddev_pop(c), _SCALE_DECIMALS),
        )
        for c in PROFILE_FEATURES
    )
    num_routes, *moments = profiles.agg(F.count("*"), *stats).first()
    if num_routes < 2:
        return profiles.withColumn("cluster", F.lit(0))

    scaled = (
        (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(PROFILE_FEATURES, moments, strict=True)
    )
    features = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the routes.
    partitioned = features.repartition(
        num_routes // _ROUTES_PER_TASK + 2, *ROUTE_KEY
    ).sortWithinPartitions(*ROUTE_KEY)
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(partitioned)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features).select(
        *profiles.columns, F.get(ranks, "prediction").alias("cluster")
    )
