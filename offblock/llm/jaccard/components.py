"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.support.rows import spread_join
from offblock.scratch import materialize, pinned_step


@pinned_step
def roots(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `links` must contain distinct edges from `low` to `high`. Each iteration reconnects nodes to
    smaller ones without increasing the edge count, so even long chains converge in few iterations.
    No single task receives all the edges of a node.
    """
    links = links.select("low", "high")
    while True:
        adjacency = links.toDF("node", "other").union(links.select("high", "low"))
        nodes = adjacency.groupBy("node").agg(
            F.min(F.least("node", "other")).alias("lowest"),
            F.count("*").alias("degree"),
        )
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        large_star = spread_join(
            links.toDF("node", "high"), nodes.drop("degree"), ["node"], by="high"
        )
        links = _apply_small_star(
            materialize(large_star.select(F.col("lowest").alias("low"), "high"))
        )


def _apply_small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = spread_join(links, min_neighbours, ["high"], by="low")
    return materialize(
        joined.select(F.col("lowest").alias("low"), new_high.alias("high")).distinct()
    )
