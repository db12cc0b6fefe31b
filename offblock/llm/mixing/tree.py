"""Assign each source's quota of blocks to shards using a binary tree of hypergeometric draws.

Each node represents a range of shards and holds their block count per source. It assigns half of
its blocks, sampled without replacement, to the first half of its shards and the rest to the second.
The shards are therefore composed as if all blocks had been shuffled globally, their sizes differ
by at most one block, and every quota is met exactly. All randomness comes from hashing the seed
and the position in the tree, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repartition the nodes each time their count grows by a factor of 64.
_LEVELS_PER_STAGE = 6

# A prime above any quota, so that multiplying by it permutes the block numbers modulo the quota.
_STRIDE = 2**61 - 1


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return the `shard` for each `block` of each source, given the number of `blocks` per `source_no`."""
    quota = F.struct(
        "source_no",
        F.col("blocks").alias("quota"),
        F.lit(0).cast("long").alias("first"),
        "blocks",
    )
    nodes = quotas.filter("blocks > 0").agg(
        F.sort_array(F.collect_list(quota)).alias("shares")
    )
    nodes = nodes.select(
        F.lit(0).alias("shard"), F.lit(n_shards).alias("shards"), "shares"
    )
    left_counts = _sample_first_half(seed)
    children = F.inline(_children())
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = _repartition_nodes(nodes)
        nodes = (
            nodes.withColumn("drawn", left_counts).select(children).filter("shards > 0")
        )
    leaves = _repartition_nodes(nodes).select("shard", F.inline("shares"))
    # Shards hold disjoint ranges of `turn` indices, which a permutation maps to disjoint sets of blocks.
    indices = leaves.withColumn(
        "turn", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    )
    block = F.pmod(
        F.col("turn").cast("decimal(18)") * _STRIDE
        + F.xxhash64(F.lit(seed), "source_no"),
        "quota",
    )
    return indices.select("source_no", block.cast("long").alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement, deterministically for a given seed.

    Uses single-pass weighted reservoir sampling over the possible outcomes. Outcomes so far from
    the mean that their probability is negligible at double precision are skipped.
    """
    mean = draws * (successes / population)
    max_deviation = (
        9 * F.sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 12
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(weight: Column, total_weight: Column, selected: Column) -> Column:
        return F.struct(
            weight.alias("odds"), total_weight.alias("seen"), selected.alias("pick")
        )

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        total_weight = acc["seen"] + acc["odds"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / 2**53
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        selected = F.when(uniform * total_weight < acc["odds"], outcome).otherwise(
            acc["pick"]
        )
        return make_state(acc["odds"] * pmf_ratio, total_weight, selected)

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(1.0), F.lit(0.0), lower_bound),
        update_reservoir,
    )["pick"]


def _repartition_nodes(nodes: DataFrame) -> DataFrame:
    """Repartition with an explicit count: nodes are small but expensive, so they must not be coalesced by size."""
    return nodes.repartition(
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
    )


def _sample_first_half(seed: int) -> Column:
    """Sample the left child's block counts (multivariate hypergeometric), source by source from the remaining blocks."""

    def make_state(
        remaining_blocks: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            remaining_blocks.alias("undecided"),
            remaining_draws.alias("wanted"),
            counts.alias("drawn"),
        )

    def sample_source(acc: Column, share: Column) -> Column:
        def update_state(count: Column) -> Column:
            remaining_blocks = acc["undecided"] - share["blocks"]
            return make_state(
                remaining_blocks,
                acc["wanted"] - count,
                F.array_append(acc["drawn"], count),
            )

        draw_seed = F.xxhash64(F.lit(seed), "shard", "shards", share["source_no"])
        # Pass the count through an array so it is evaluated once despite being used twice.
        count = sample_hypergeometric(
            acc["undecided"], share["blocks"], acc["wanted"], draw_seed
        )
        return F.transform(F.array(count), update_state)[0]

    zero = F.lit(0).cast("long")
    total_blocks = F.aggregate("shares", zero, lambda acc, share: acc + share["blocks"])
    n_draws = F.call_function(
        "div", total_blocks * F.shiftright("shards", 1), F.col("shards")
    )
    return F.aggregate(
        "shares",
        make_state(total_blocks, n_draws, F.array().cast("array<long>")),
        sample_source,
    )["drawn"]


def _children() -> Column:
    def get_left_share(share: Column, left_count: Column) -> Column:
        return share.withField("blocks", left_count)

    def get_right_share(share: Column, left_count: Column) -> Column:
        return share.withField("first", share["first"] + left_count).withField(
            "blocks", share["blocks"] - left_count
        )

    def make_child(first_shard: Column, n_shards: Column, shares: Column) -> Column:
        non_empty = F.filter(shares, lambda share: share["blocks"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            n_shards.alias("shards"),
            non_empty.alias("shares"),
        )

    n_left_shards = F.shiftright("shards", 1)
    return F.array(
        make_child(
            F.col("shard"), n_left_shards, F.zip_with("shares", "drawn", get_left_share)
        ),
        make_child(
            F.col("shard") + n_left_shards,
            F.col("shards") - n_left_shards,
            F.zip_with("shares", "drawn", get_right_share),
        ),
    )
