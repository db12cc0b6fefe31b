"""Helpers for assigning unique keys to documents and joining results back to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import broadcast_if_small
from offblock.scratch import materialize


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Return each document's unique `key`, `doc_id`, non-null `text` and original columns as a `row` struct.

    The key is `doc_id` unless any id is null or duplicated. In that case surrogate keys are
    generated and materialized so that they stay stable across task retries.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    df = docs.select("doc_id", text, F.struct("*").alias("row"))
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return df.withColumn("key", F.col("doc_id").cast("long"))
    return materialize(df.withColumn("key", F.monotonically_increasing_id()))


def unpack_rows(df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Flatten the `row` struct and append `added_cols`, which replace any fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *added_cols)


def join_results(keyed_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join `results_df` to the output of `with_unique_key` and return the original and result columns."""
    return unpack_rows(
        keyed_df.select("key", "row").join(results_df, "key"),
        results_df.drop("key").columns,
    )


def drop_by_key(keyed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the output of `with_unique_key` with the materialized `excluded_df` and return the original columns."""
    return keyed_df.join(
        broadcast_if_small(excluded_df.select("key")), "key", "left_anti"
    ).select("row.*")


def spread_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    by: str
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table of any size, salting the join keys to handle skew.

    Each row is salted by its `by` column, and lookup rows are replicated only for the salts that occur
    with their key. This spreads a hot key across all tasks without requiring a broadcast.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    )
    return salted_df.join(salted_lookup_df, [*on, "_salt"], how).drop("_salt")
