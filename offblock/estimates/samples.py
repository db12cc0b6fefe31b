"""Metrics estimated from a random sample, with margins of error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import is_on_time, is_operated
from offblock.functions.ratios import ceil_ratio, percent
from offblock.operators.sampling import DEFAULT_SEED, stratified_sample

# Worst-case margin of error (p = 0.5) at 95 percent confidence: 1.96 * 50 percentage points.
_MAX_MARGIN_OF_ERROR = 98


def estimate_on_time_rate(
    flights: DataFrame, sample_one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each carrier's on-time rate by sampling 1 / `sample_one_in` of its operated flights."""
    sample = stratified_sample(
        flights.filter(is_operated()),
        "carrier_code",
        "flight_id",
        lambda operated_count, _: ceil_ratio(operated_count, F.lit(sample_one_in)),
        seed,
    )
    sample_size = F.count("*")
    return sample.groupBy("carrier_code", F.col("group_rows").alias("operated")).agg(
        sample_size.alias("sample_size"),
        percent(F.count_if(is_on_time()), sample_size).alias("on_time_pct"),
        (_MAX_MARGIN_OF_ERROR / F.sqrt(sample_size)).alias("margin_pct"),
    )
