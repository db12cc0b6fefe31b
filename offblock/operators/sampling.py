"""Random sampling with an exact sample size per group.

Selection is based on a hash of the seed and the row, so samples are deterministic regardless of
input order, partitioning or task retries. No group is ever fully sorted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.ratios import ceil_ratio
from offblock.operators.joins import join_lookup
from offblock.scratch import materialize

DEFAULT_SEED = 42

# Row hashes are counted in 2**_BIN_BITS bins, and only the bins that determine the sample are ranked.
_BIN_BITS = 14


def _add_sampling_columns(df: DataFrame, by: str, row_hash: Column) -> DataFrame:
    """Add `_ticket` (the row hash), `_bin` and `_group` (a struct, so null groups also match in joins)."""
    return df.withColumns(
        {
            "_group": F.struct(by),
            "_ticket": row_hash,
            "_bin": F.shiftright(row_hash, 64 - _BIN_BITS),
        }
    )


def _bin_offsets(hashed: DataFrame) -> DataFrame:
    """Return each bin's row `count`, offset within its group (`_before`) and group size (`group_rows`)."""
    group_window = Window.partitionBy("_group")
    offset = F.sum("count").over(group_window.orderBy("_bin")) - F.col("count")
    bins = hashed.groupBy("_group", "_bin").count()
    return bins.withColumns(
        {"_before": offset, "group_rows": F.sum("count").over(group_window)}
    )


def _random_positions(count: Column, size: Column, *seed: Column) -> Column:
    """Sample `count` distinct integers uniformly from `[0, size)` using Floyd's algorithm."""

    def append_position(acc: Column, upper_bound: Column) -> Column:
        position = F.pmod(F.xxhash64(*seed, upper_bound), upper_bound + 1)
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, position), upper_bound).otherwise(position),
        )

    return F.aggregate(
        F.sequence(size - count, size - 1),
        F.array().cast("array<long>"),
        append_position,
    )


def capped_sample(
    df: DataFrame, by: str, cap: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `cap` rows per group, or the whole group if smaller. Rows need no key and may be duplicates.

    Ordering by row hash gives each row a fixed position in its group, with duplicates adjacent.
    Random positions are sampled and mapped to bins using a histogram, and only the rows in those
    bins are shuffled. Sampling the positions is quadratic in `cap`, so this suits small samples.
    """
    if cap < 1:
        raise ValueError(f"cannot draw {cap} rows")
    columns, bin_keys = df.columns, ["_group", "_bin"]
    hashed = _add_sampling_columns(df, by, F.xxhash64(F.lit(seed), *columns))
    bins = _bin_offsets(hashed)
    size = F.col("group_rows")
    positions = _random_positions(
        F.least(size, F.lit(cap)), size, F.lit(seed), F.col("_group")
    )
    sampled_positions = bins.filter(F.col("_before") == 0).select(
        "_group", F.explode(positions).alias("_position")
    )
    sampled_positions = materialize(
        _resolve_positions(sampled_positions, bins, ["_group"]).select(
            *bin_keys, "_position"
        )
    )

    candidates = join_lookup(
        hashed, sampled_positions, bin_keys, "left_semi", spread_by=["_ticket"]
    )
    offset = F.sum("count").over(
        Window.partitionBy(*bin_keys).orderBy(*columns)
    ) - F.col("count")
    value_counts = (
        candidates.groupBy(*bin_keys, *columns).count().withColumn("_before", offset)
    )
    return _resolve_positions(sampled_positions, value_counts, bin_keys).select(
        *columns
    )


def _resolve_positions(
    positions: DataFrame, runs: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Map each sampled `_position` to the run of rows that contains it and its offset within that run."""
    run_starts = runs.select(
        *partition_cols,
        F.col("_before").alias("_position"),
        F.struct(*runs.columns).alias("_run"),
    )
    is_sampled = F.isnull("_run")
    last_run = F.last("_run", ignorenulls=True).over(
        Window.partitionBy(*partition_cols).orderBy("_position", is_sampled)
    )
    matched = (
        run_starts.unionByName(positions, allowMissingColumns=True)
        .withColumn("_hit", last_run)
        .filter(is_sampled)
    )
    return matched.select(
        "_hit.*", (F.col("_position") - F.col("_hit._before")).alias("_position")
    )


def stratified_sample(
    df: DataFrame,
    by: str,
    key: str,
    quota: Callable[[Column, Column], Column],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `quota(group_rows, total_rows)` rows per group, adding a `group_rows` column.

    Each row's unique `key` is hashed, and the rows with the lowest hashes are selected. A histogram of
    the hashes identifies the boundary bin where each group reaches its quota. Rows in lower bins are
    selected without a shuffle; only rows in the boundary bin are shuffled and ranked.
    """
    hashed = _add_sampling_columns(df, by, F.xxhash64(F.lit(seed), key))
    remaining_quota = F.col("_needed")
    target_size = quota(F.col("group_rows"), df.agg(F.count("*")).scalar())
    bins = _bin_offsets(hashed).withColumn(
        "_needed", F.least(target_size, "group_rows") - F.col("_before")
    )
    boundaries = bins.filter(
        remaining_quota.between(1, F.col("count"))
    ).withColumnRenamed("_bin", "_boundary")
    joined = join_lookup(
        hashed,
        materialize(boundaries.drop("count", "_before")),
        ["_group"],
        spread_by=[key],
    )
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_ticket", key))
    boundary_sample = (
        joined.filter("_bin = _boundary")
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= remaining_quota)
    )
    return (
        joined.filter("_bin < _boundary")
        .union(boundary_sample.drop("_rank"))
        .select(*df.columns, "group_rows")
    )


def proportional_sample(
    df: DataFrame, by: str, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about `size` rows in proportion to group size. Quotas round up, so every group is represented."""
    sample = stratified_sample(
        df,
        by,
        key,
        lambda group_rows, total: ceil_ratio(group_rows * size, total),
        seed,
    )
    return sample.drop("group_rows")
