"""Iterative weighted message passing over a graph, used for ranking and effect estimation."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import fits_broadcast
from offblock.scratch import cached, materialize

_STEPS_PER_CHECKPOINT = 5


def links(
    df: DataFrame,
    source: str,
    target: str,
    weight: Column | float = 0.0,
    constant: Column | float = 0.0,
) -> DataFrame:
    """Build one edge per row. Each contributes `constant` plus `weight` times the source value to its target."""
    edges = df.select(source, target, F.lit(weight), F.lit(constant))
    return edges.toDF("source", "target", "weight", "constant")


def propagate(
    values: DataFrame, edge_tables: Sequence[DataFrame], times: int
) -> DataFrame:
    """Propagate `(node, value)` rows through each edge table from `links` in order, for `times` iterations.

    A node's new value is the sum of its incoming edges' contributions; nodes with none are dropped. Edges
    are partitioned once and cached. Values are joined to them, by broadcast if small enough, and are
    checkpointed periodically to limit plan size and recomputation after an executor failure.
    """
    values = materialize(values.select(F.col("node").alias("source"), "value"))
    use_broadcast = fits_broadcast(values)
    num_partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new_value = F.sum(F.col("constant") + F.col("weight") * F.col("value"))
    with ExitStack() as stack:
        partition_key = "target" if use_broadcast else "source"
        steps = [
            stack.enter_context(
                cached(edges.repartition(num_partitions, partition_key))
            )
            for edges in edge_tables
        ]
        for remaining_steps, edges in zip(
            reversed(range(len(steps) * times)), steps * times, strict=True
        ):
            joined = edges.join(
                F.broadcast(values) if use_broadcast else values, "source"
            )
            values = joined.groupBy("target").agg(new_value).toDF("source", "value")
            if remaining_steps % _STEPS_PER_CHECKPOINT == 0:
                values = materialize(values)
    return values.withColumnRenamed("source", "node")
