"""Sample documents until each source reaches its target word count.

A source's documents are concatenated in random order, over multiple epochs if needed, up to its
target. That word sequence is split into blocks, and each document goes to the shard of the block
it starts in. Only ids and sizes are shuffled until the full documents are requested.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.mixing.targets import compute_source_targets
from offblock.llm.mixing.tree import assign_blocks_to_shards
from offblock.llm.support.rows import with_unique_key, unpack_rows
from offblock.operators.joins import join_lookup
from offblock.scratch import materialize, pinned_step

BLOCK_WORDS = 2048
SHARD_WORDS = 2**24
MIN_SHARDS = 64

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class Mix:
    """A sampling plan: which documents are sampled, how many times, and their shard positions."""

    _rows: DataFrame
    _sizes: DataFrame
    _draws: DataFrame

    def report(self) -> DataFrame:
        """Return one row per input document, with its `size` and its source's `source_size` and `target`.

        `taken` is the number of words sampled and `copies` the number of times the document is sampled.
        `shard` and `position` locate its first occurrence, and are null if it is not sampled.
        """
        draw_stats = self._draws.groupBy("key").agg(
            F.sum("words").alias("taken"),
            F.count("*").alias("copies"),
            F.min(F.struct("shard", "position")).alias("first"),
        )
        counts = (F.zeroifnull(name).alias(name) for name in ("taken", "copies"))
        sizes = self._sizes.join(draw_stats, "key", "left")
        return sizes.select(
            "doc_id", "size", "source_size", "target", *counts, "first.*"
        )

    def documents(self, with_places: bool = False) -> DataFrame:
        """Return one input row per draw, partitioned by `shard` and sorted by `position` within each shard.

        Both columns are included in the output if `with_places` is set.
        """
        truncated = F.array_join(
            F.slice(F.split("row.text", _WORD_END), 1, F.col("words").cast("int")), ""
        )
        text = F.when(F.col("words") < F.col("size"), truncated).otherwise(
            F.col("row.text")
        )
        sampled = self._rows.select("key", "row").join(self._draws, "key")
        mixed = sampled.select(
            F.col("row").withField("text", text).alias("row"), "shard", "position"
        )
        sorted_rows = mixed.repartition("shard").sortWithinPartitions(
            "shard", "position"
        )
        return unpack_rows(sorted_rows, ["shard", "position"] if with_places else [])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    cut_last: bool = False,
    shards: int | None = None,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Sample `share` of the corpus's words, allocated to each `source` in proportion to its `weight`.

    No source is sampled for more than `max_epochs` epochs. Documents stay whole, so a source can miss
    its target by up to half a document; with `cut_last`, its last sampled text is truncated to meet
    the target exactly. By default there is one shard per `SHARD_WORDS` words. If document ids are
    unique, the same seed gives the same mix regardless of partitioning.

    A null source is treated like any other. Documents without words (including null texts) and
    sources without a positive weight are never sampled. Duplicate rows are separate documents, and
    multiple weights for a source are summed. Empty input gives an empty mix, and extra columns are
    preserved.
    """
    if (
        share < 0
        or max_epochs < 0
        or block_words < 1
        or (shards is not None and shards < 1)
    ):
        raise ValueError(
            "share and max_epochs may not be negative, and shards and block_words must be positive"
        )
    rows = with_unique_key(docs)
    sizes = _sizes(rows, weights, share, max_epochs)
    if shards is None:
        shards = max(
            MIN_SHARDS,
            int((sizes.agg(F.sum("size")).first()[0] or 0) * share / SHARD_WORDS),
        )
    return Mix(rows, sizes, _draws(sizes, cut_last, shards, block_words, seed))


@pinned_step
def _sizes(
    rows: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return each document's word count, joined with its source's totals and target."""
    word_count = F.regexp_count("text", F.lit(_WORD)).cast("long")
    sizes = materialize(
        rows.select("key", "doc_id", "row.source", word_count.alias("size"))
    )
    targets = materialize(compute_source_targets(sizes, weights, share, max_epochs))
    # Wrap the join key in a struct to make the join null-safe.
    sizes, targets = (
        df.withColumn("source", F.struct("source")) for df in (sizes, targets)
    )
    return join_lookup(sizes, targets, ["source"], spread_by=["key"]).drop("source")


@pinned_step
def _draws(
    sizes: DataFrame, cut_last: bool, shards: int, block_words: int, seed: int
) -> DataFrame:
    """Return one row per sampled copy of a document, with the number of `words` used, its `shard` and `position`."""
    sizes = sizes.filter("size > 0").withColumn(
        "wanted", F.round("target").cast("long")
    )
    starts = F.sequence("offset", F.col("wanted") - 1, "source_size")
    draws = (
        _with_word_offsets(sizes, seed)
        .filter("offset < wanted")
        .withColumn("start", F.explode(starts))
    )
    draws = draws.withColumn("words", F.least("size", F.col("wanted") - F.col("start")))
    if not cut_last:
        draws = draws.filter("2 * words >= size").withColumn("words", F.col("size"))
    quotas = sizes.groupBy("source_no").agg(
        F.ceil(F.max("wanted") / block_words).alias("blocks")
    )
    with_blocks = draws.withColumn("block", F.floor(F.col("start") / block_words))
    with_shards = with_blocks.join(
        assign_blocks_to_shards(quotas, shards, seed).hint("merge"),
        ["source_no", "block"],
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_no", "start"), "source_no", "start"
    )
    return with_shards.select(
        "key",
        "size",
        "words",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )


def _with_word_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's starting word `offset` in a random ordering of its source.

    The prefix sum over a source of n documents is split into sqrt(n) segments of about sqrt(n)
    documents each, so no single task processes the whole source.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    n_segments = F.ceil(F.sqrt("documents"))
    segmented = sizes.withColumn(
        "segment", F.pmod(F.xxhash64(F.lit(seed), "key"), n_segments)
    )
    totals = segmented.groupBy("source_no", "segment").agg(F.sum("size").alias("size"))
    base_offset = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("segment")
    ) - F.col("size")
    segment_offsets = totals.select("source_no", "segment", base_offset.alias("base"))
    local_offset = F.sum("size").over(
        Window.partitionBy("source_no", "segment").orderBy(sort_key, "key")
    ) - F.col("size")
    return segmented.join(segment_offsets, ["source_no", "segment"]).withColumn(
        "offset", F.col("base") + local_offset
    )
