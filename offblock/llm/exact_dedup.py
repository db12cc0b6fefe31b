"""Exact deduplication by assigning integer IDs to blocks of text.

Texts are split into fixed-size blocks, which are sorted and ranked so that two blocks get the same
ID (the `name` column) if and only if they are equal. Adjacent IDs are then paired and the pairs are
assigned IDs the same way, level by level, until one ID remains per text. Two texts are identical if
and only if they end with the same ID at the same level. Hashes only choose a value's sort bucket, so
collisions cannot cause false matches. The texts are shuffled once, and each later level is half the
size of the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.support.rows import (
    join_results,
    with_unique_key,
    spread_join,
    drop_by_key,
)
from offblock.scratch import materialize, pinned_step

BLOCK_BYTES = 2048

# Number of sort buckets, chosen to keep each bucket at a few megabytes for a 100 TB corpus.
BUCKETS = 2**24

# To avoid skew, values seen this often in a sample get an ID up front, so their rows need not go to one task.
SAMPLE_ONE_IN, FREQUENT_SAMPLED = 64, 4
# Values beyond this limit account for too small a share of the rows to cause skew.
MOST_FREQUENT = 8192


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Flag exact duplicates by adding `keep_id`, `group_size` and `kept` columns.

    Byte-identical documents form a group, and the one with the largest `doc_id` is kept. Null and
    empty texts form one group. A null ID ranks lowest, and exactly one row is kept in a tie. Empty
    input produces an empty result; existing columns with the same names are replaced.
    """
    rows = with_unique_key(docs)
    return join_results(rows, _resolve_duplicates(rows, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that `mark_exact_duplicates` keeps, with their columns unchanged."""
    rows = with_unique_key(docs)
    return drop_by_key(
        rows, _resolve_duplicates(rows, block_bytes).filter(~F.col("kept"))
    )


@pinned_step
def _resolve_duplicates(rows: DataFrame, block_bytes: int) -> DataFrame:
    members = materialize(
        _assign_content_ids(rows, block_bytes).join(rows.select("key", "doc_id"), "key")
    )
    groups = members.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "key")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return spread_join(members, groups, ["level", "name"], by="key").select(
        "key",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper.key")).alias("kept"),
    )


def _assign_content_ids(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each text to a single root node and return that node's `level` and `name`."""
    levels = [_assign_node_names(_split_into_blocks(rows, block_bytes))]
    max_position = levels[0].agg(F.max("last_position")).first()[0] or 0
    for _ in range(max_position.bit_length()):
        levels.append(
            _assign_node_names(_pairs(levels[-1].filter("last_position > 0")))
        )
    root_nodes = (
        nodes.filter("last_position = 0").select(
            "key", F.lit(level).alias("level"), "name"
        )
        for level, nodes in enumerate(levels)
    )
    return reduce(DataFrame.union, root_nodes)


def _split_into_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into one node per block. An empty text produces one empty block."""
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    last_position = F.floor(
        F.greatest(F.length("bytes") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    texts = rows.select("key", F.col("text").cast("binary").alias("bytes"))
    exploded = texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_position))
    )
    block = F.substring("bytes", F.col("position") * block_bytes + 1, block_bytes)
    return exploded.select(
        "key", "position", last_position.alias("last_position"), block.alias("value")
    )


def _pairs(nodes: DataFrame) -> DataFrame:
    """Merge each pair of adjacent nodes into a parent node. An odd trailing node is paired with null."""

    def get_child_id(parity: int) -> Column:
        return F.max(F.when(F.col("position") % 2 == parity, F.col("name")))

    parent_positions = (
        F.shiftright(column, 1).alias(column)
        for column in ("position", "last_position")
    )
    pair = F.struct(get_child_id(0).alias("left"), get_child_id(1).alias("right"))
    return nodes.groupBy("key", *parent_positions).agg(pair.alias("value"))


def _assign_node_names(nodes: DataFrame) -> DataFrame:
    """Replace each node's `value` with an ID (`name`) derived from its bucket and its dense rank in that bucket."""
    is_frequent = F.col("frequent_name").isNotNull()
    # Frequent values already have an ID, so distribute their nodes evenly and null out the value.
    bucket_hash = F.when(is_frequent, F.xxhash64("key", "position")).otherwise(
        F.xxhash64("value")
    )
    bucketed = nodes.join(
        F.broadcast(_name_frequent_values(nodes)), "value", "left"
    ).withColumns(
        {
            "bucket": F.pmod(bucket_hash, F.lit(BUCKETS)),
            "value": F.when(~is_frequent, F.col("value")),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    node_id = F.coalesce("frequent_name", rank * BUCKETS + F.col("bucket"))
    return materialize(
        bucketed.select("key", "position", "last_position", node_id.alias("name"))
    )


def _name_frequent_values(nodes: DataFrame) -> DataFrame:
    """Assign negative IDs to at most `MOST_FREQUENT` values. The choice of values never affects the result."""
    sampled = nodes.filter(
        F.pmod(F.xxhash64("position", "key"), F.lit(SAMPLE_ONE_IN)) == 0
    )
    value_counts = (
        sampled.groupBy("value").count().filter(F.col("count") >= FREQUENT_SAMPLED)
    )
    frequent = value_counts.orderBy(F.desc("count"), "value").limit(MOST_FREQUENT)
    ranked = frequent.agg(F.sort_array(F.collect_list("value")).alias("values")).select(
        F.posexplode("values")
    )
    return ranked.select(
        F.col("col").alias("value"), (-1 - F.col("pos")).alias("frequent_name")
    )
