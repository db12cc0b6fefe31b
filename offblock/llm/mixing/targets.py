"""Compute the target word count for each source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in pattern])[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return one row per `source`, with its `source_no`, `documents`, `source_size` and `target`.

    A budget of `share` of all words is allocated by weight. Each source is capped at `max_epochs`
    times its size, and any shortfall is redistributed among the others by weight. The unpartitioned
    windows here only process one row per source.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weight_rows = weights.select(
        F.col("source").alias("weighted"), F.col("weight").cast("double")
    )
    source_weights = weight_rows.groupBy("weighted").agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = totals.join(
        source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
    ).withColumns(
        {
            "weight": weight,
            "cap": F.when(
                weight > 0, F.col("source_size") * float(max_epochs)
            ).otherwise(0.0),
        }
    )
    # Water-filling: sources reach their caps in this order. Assuming only the preceding sources are capped
    # gives a candidate rate (words per unit of weight) for the rest. The largest candidate is the true rate.
    cap_order = Window.orderBy(F.try_divide("cap", "weight"), "source")
    preceding_window = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(
        share
    ) - F.zeroifnull(F.sum("cap").over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    rates = sources.withColumn("rate", F.try_divide(remaining_words, remaining_weight))
    return rates.select(
        "source",
        F.row_number().over(cap_order).alias("source_no"),
        "documents",
        "source_size",
        F.least("cap", F.max("rate").over(full_window) * F.col("weight")).alias(
            "target"
        ),
    )
