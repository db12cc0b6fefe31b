"""Evaluation metrics for classification and regression models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PROBABILITY_DECIMALS = 5


def probability_quality(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with the flight count, the observed and predicted positive rates, and ROC AUC.

    Probabilities that round to the same five decimals are treated as ties, which bounds the sort size.
    """
    bins = scored.groupBy(F.round(prediction, _PROBABILITY_DECIMALS).alias("band")).agg(
        F.count_if(F.col(label) == 1).alias("hits"),
        F.count_if(F.col(label) == 0).alias("misses"),
        F.sum(prediction).alias("expected"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("band")) - F.col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    return bins.withColumn("ordered_pairs", F.col("hits") * negatives_below).agg(
        F.zeroifnull(positives + negatives).alias("flights"),
        F.try_divide(positives, positives + negatives).alias("observed_share"),
        F.try_divide(F.sum("expected"), positives + negatives).alias("predicted_share"),
        F.try_divide(
            F.sum("ordered_pairs"), positives.cast("double") * negatives
        ).alias("area_under_roc"),
    )


def amount_quality(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with the flight count, mean error, MAE, RMSE and the label's standard deviation.

    The standard deviation serves as a baseline: it is the RMSE of the best constant prediction.
    """
    error = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count("*").alias("flights"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        F.stddev_pop(label).alias("standard_deviation"),
    )
