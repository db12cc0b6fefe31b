"""Score airports by the delay they propagate into the network, directly and through other airports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import is_late
from offblock.operators.propagation import links, propagate
from offblock.operators.reshape import stack_records, union_all
from offblock.operators.totals import sums
from offblock.scratch import materialize


def _node_id(airport_col: str) -> Column:
    """Build an airport's node ID, prefixed to avoid colliding with the pool node."""
    return F.concat(F.lit("airport="), airport_col)


def _late_routes(flights: DataFrame) -> DataFrame:
    origin = F.col("origin_airport")
    destination = F.col("destination_airport")
    late_flights = flights.filter(is_late() & (origin != destination))
    return late_flights.groupBy(origin, destination).agg(
        F.sum("departure_delay_minutes").alias("minutes")
    )


def _airport_totals(routes: DataFrame) -> DataFrame:
    minutes = F.col("minutes")
    endpoints = stack_records(
        [
            {
                "airport_code": F.col("origin_airport"),
                "outbound": minutes,
                "inbound": 0,
            },
            {
                "airport_code": F.col("destination_airport"),
                "outbound": 0,
                "inbound": minutes,
            },
        ]
    )
    return (
        routes.select(endpoints)
        .groupBy("airport_code")
        .agg(*sums("outbound", "inbound"))
    )


def delay_spreading_airports(
    flights: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the reversed route graph, weighting edges by the delay minutes of late flights.

    Each airport distributes its score to the origins of its late inbound flights. An airport with
    none is a dangling node and distributes its score uniformly to all airports. A pool node holds
    the total dangling score, so this needs one edge per airport instead of one per pair.
    """
    routes = materialize(_late_routes(flights))
    airports = _airport_totals(routes)
    uniform_weight = F.lit(1 / max(airports.count(), 1))
    pool_node = F.lit("pool")
    airport_node = _node_id("airport_code")
    minutes = F.col("minutes")

    # Any score sent to a dangling node is also added to the pool node.
    is_dangling = (F.col("inbound") == 0).cast("int")
    target_nodes = airports.select(
        "airport_code",
        stack_records(
            [
                {"node": airport_node, "counts": 1},
                {"node": pool_node, "counts": is_dangling},
            ]
        ),
    )
    initial_scores = target_nodes.groupBy("node").agg(
        (F.sum("counts") * uniform_weight).alias("value")
    )

    inbound_share = minutes / F.sum(minutes).over(
        Window.partitionBy("destination_airport")
    )
    reversed_edges = routes.select(
        _node_id("destination_airport"), "origin_airport", inbound_share
    )
    pool_edges = airports.select(pool_node, "airport_code", uniform_weight)
    airport_edges = reversed_edges.union(pool_edges).toDF(
        "giver", "airport_code", "share"
    )
    node_edges = airport_edges.join(
        target_nodes.filter(F.col("counts") == 1), "airport_code"
    )
    transitions = union_all(
        [
            links(node_edges, "giver", "node", weight=F.col("share") * damping),
            links(
                initial_scores, "node", "node", constant=F.col("value") * (1 - damping)
            ),
        ]
    )

    scores = propagate(initial_scores, [materialize(transitions)], iterations)
    return airports.join(scores, airport_node == F.col("node")).select(
        "airport_code",
        F.col("outbound").alias("outbound_delay_minutes"),
        F.col("value").alias("score"),
    )
