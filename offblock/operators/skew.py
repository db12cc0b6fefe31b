"""Detect data skew by finding hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.scratch import materialize

# The hot key threshold equals about 20 sampled rows. Keys at twice the threshold are almost never missed.
HOT_ROWS = 2000
_ONE_IN = 100

# Maximum number of hot keys returned. Any key beyond the limit has under 1 / MOST_HOT_KEYS of the rows.
MOST_HOT_KEYS = 20_000


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the top `MOST_HOT_KEYS` keys with at least `HOT_ROWS` rows, and their `estimated_rows`.

    Counts are estimated from a sample. Use them only to distribute work; they must never affect results.
    """
    sample = df.select(*keys).sample(1 / _ONE_IN, seed=0)
    key_counts = sample.groupBy(*keys).agg(
        (F.count("*") * _ONE_IN).alias("estimated_rows")
    )
    return materialize(
        key_counts.filter(F.col("estimated_rows") >= HOT_ROWS)
        .orderBy(F.desc("estimated_rows"))
        .limit(MOST_HOT_KEYS)
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed and skewed rows without shuffling it. The latter is None if no key is hot."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.isEmpty():
        return df, None
    non_skewed, skewed = (
        df.join(F.broadcast(hot_keys), list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    return non_skewed.select(df.columns), skewed.select(df.columns)
