"""Broadcast and salted joins between a large table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from offblock.operators.skew import find_hot_keys

BROADCAST_BYTES = 128 * 2**20
ROWS_PER_SALT = 500_000

# Per-row and per-field overhead in a join's hash table, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 48, 8

# Worst-case ratio of in-memory size to file size. Files that fit even at this ratio skip the sizing job.
_WORST_EXPANSION = 1024


def _text_bytes(field: StructField) -> Column | int:
    if isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return 0


def fits_broadcast(lookup: DataFrame) -> bool:
    """Measure a stored or materialized lookup table and return whether it is small enough to broadcast."""
    if (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        * _WORST_EXPANSION
        <= BROADCAST_BYTES
    ):
        return True
    row_bytes = F.lit(_ROW_BYTES) + sum(
        _FIELD_BYTES + _text_bytes(field) for field in lookup.schema
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized lookup table if it is within the size threshold."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    least_tasks: int = 0,
) -> DataFrame:
    """Join `df` to a stored or materialized lookup table on keys that may be heavily skewed.

    A small lookup table is broadcast to avoid shuffling `df`. Larger ones fall back to
    `salted_join`. `how` must be an inner or left join type.
    """
    if fits_broadcast(lookup):
        joined = df.join(F.broadcast(lookup), list(on), how)
    else:
        joined = salted_join(df, lookup, list(on), how, spread_by, least_tasks)
    left_cols = df.columns
    return joined.select(
        *left_cols, *(column for column in joined.columns if column not in left_cols)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    spread_by: Sequence[str],
    least_tasks: int = 0,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys in proportion to their row counts.

    Only lookup rows for hot keys are replicated. The salt is a hash of the `spread_by` columns, so it is
    deterministic across task retries. Uses `least_tasks` partitions if the session has fewer shuffle partitions.
    """
    required_salts = F.ceil(F.col("estimated_rows") / ROWS_PER_SALT)
    hot_keys = F.broadcast(
        find_hot_keys(df, on)
        .filter(required_salts > 1)
        .select(*on, required_salts.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted, replicated = salted.drop("_salts"), replicated.drop("_salts")
    if least_tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        salted, replicated = (
            side.repartition(least_tasks, *on, "_salt") for side in (salted, replicated)
        )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
