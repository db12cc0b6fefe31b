"""SimHash fingerprinting (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Each shingle's hash adds a positive or negative weight to each of 128 bits, so similar texts get
fingerprints with a small Hamming distance. To find them, the bits are split into blocks whose
distance limits sum to more than the search radius. Any pair within the radius is then below the
limit in at least one block. Each block has hash tables keyed on subsets of its bits, chosen so that
one subset excludes all the differing bits (Pagh, 2016). The pair shares a bucket in that table.

The hash tables are hundreds of times larger than the fingerprints. The fingerprints are therefore
split into partitions of bounded size, and each task builds the tables for two partitions locally.
Table entries are shuffled only if that would need too many partitions. Both strategies find the
same pairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.support.rows import spread_join, unpack_rows
from offblock.llm.support.tasks import (
    Columns,
    map_partitions,
    map_texts,
    iter_equal_runs,
    rebatch_by_group,
)
from offblock.llm.support.tiles import replicate_to_tiles
from offblock.llm.support.words import mix, shingles, split_words
from offblock.operators.joins import join_lookup
from offblock.scratch import materialize, pinned_step

BITS = 128
SHINGLE_WORDS = 5
# The Hamming distance is 19 +/- 4 for texts that share 80% of their shingles, and 64 +/- 6 for unrelated texts.
RADIUS = 27

# Large hash buckets are split into blocks of about this many fingerprints for comparison.
BLOCK_FINGERPRINTS = 1024
_SAMPLED_PER_BLOCK = 32
# An extra hash table is worth its cost if it saves this many false-positive comparisons per fingerprint.
CHANCE_FINGERPRINTS = 16
# Number of random draws used to pick the most selective masks for a block. Every draw finds the same pairs.
_DRAWS = 64
# Maximum number of hash tables on disk at a time.
TABLES_AT_ONCE = 64

# Approximate maximum fingerprints per partition. A partition is shuffled once for each one it is paired with.
PART_FINGERPRINTS = 2**19
MOST_PARTS = 32
# Within a task, small hash tables are searched in batches of up to this many entries.
_ENTRIES_AT_ONCE = 2**16

# Maps each byte value to a +1 or -1 contribution for each of its eight bits.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1

# Near-duplicate pairs within a batch: left row indices, right row indices and Hamming distances.
type _Found = tuple[np.ndarray, np.ndarray, np.ndarray]
type _Report = Callable[[pa.RecordBatch, Iterator[_Found]], Iterator[Columns]]


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and a SimHash `fingerprint` of each row's full text, as 32 hex digits.

    A shingle's weight grows by one each time its count doubles. ASCII letters are case-insensitive.
    Null texts and texts without words get all zeros, and tied bits are zero. Duplicate rows get the same
    fingerprint, empty input gives empty output, and a `fingerprint` column in `keep` is overwritten.
    """
    return map_texts(
        docs,
        lambda texts: [_simhash_texts(texts, shingle_words)],
        "fingerprint string",
        keep,
    )


def likeness(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    distances = (
        F.bit_count(a.bitwiseXOR(b))
        for a, b in zip(_split_fingerprint(one), _split_fingerprint(other), strict=True)
    )
    return 1 - sum(distances) / BITS


def find_near_pairs(fingerprinted: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return each pair of distinct fingerprints within `radius` once, as `fingerprint`, `other` and `distance`.

    Documents with identical fingerprints are not expanded into pairs, and null fingerprints are ignored.
    """

    def emit_pairs(
        entries: pa.RecordBatch, pairs: Iterator[_Found]
    ) -> Iterator[Columns]:
        return (
            (_to_hex(entries.take(left)), _to_hex(entries.take(right)), dists)
            for left, right, dists in pairs
        )

    return _search_near_pairs(
        _copies(fingerprinted),
        radius,
        emit_pairs,
        "fingerprint string, other string, distance int",
    )


@pinned_step
def count_near(fingerprinted: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add `n_near`, the number of other rows with a fingerprint within `radius`, or null for a null fingerprint.

    Neighbours are counted inside the task that finds them, so large clusters are never emitted as pairs.
    """

    def emit_counts(
        entries: pa.RecordBatch, pairs: Iterator[_Found]
    ) -> Iterator[Columns]:
        counts = entries["count"].to_numpy()
        near_counts = np.zeros(len(entries), np.int64)
        for left, right, _ in pairs:
            np.add.at(near_counts, left, counts[right])
            np.add.at(near_counts, right, counts[left])
        yield _to_hex(entries.filter(near_counts > 0)), near_counts[near_counts > 0]

    key = F.monotonically_increasing_id().alias("key")
    keyed_df = materialize(
        fingerprinted.select("fingerprint", F.struct("*").alias("row"), key)
    )
    counts_df = _copies(keyed_df)
    near_df = counts_df.union(
        _search_near_pairs(
            counts_df, radius, emit_counts, "fingerprint string, count long"
        )
    )
    totals_df = near_df.groupBy("fingerprint").agg((F.sum("count") - 1).alias("n_near"))
    return unpack_rows(
        spread_join(keyed_df, totals_df, ["fingerprint"], "left", by="key"), ["n_near"]
    )


def _copies(fingerprinted: DataFrame) -> DataFrame:
    return materialize(
        fingerprinted.select("fingerprint").dropna().groupBy("fingerprint").count()
    )


def _search_near_pairs(
    counts_df: DataFrame, radius: int, emit: _Report, schema: str
) -> DataFrame:
    """Index each fingerprint in every hash table and call `emit` on each batch of entries and its matching pairs."""
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"the radius must be at least 0 and below {BITS // 2}")
    halves_df = counts_df.select(*_split_fingerprint("fingerprint"), "count")
    count = counts_df.count()
    if count > MOST_PARTS * PART_FINGERPRINTS:
        return _search_shuffled_tables(
            halves_df, _build_table_masks(count, radius), radius, emit, schema
        )
    min_parts = (
        math.isqrt(2 * counts_df.sparkSession.sparkContext.defaultParallelism) + 1
    )
    n_parts = min(max(-(-count // PART_FINGERPRINTS), min_parts), MOST_PARTS)
    return _search_tiles(
        halves_df,
        n_parts,
        _build_table_masks(2 * count // n_parts, radius),
        radius,
        emit,
        schema,
    )


def _search_tiles(
    df: DataFrame,
    n_parts: int,
    masks: np.ndarray,
    radius: int,
    emit: _Report,
    schema: str,
) -> DataFrame:
    """Co-locate each pair of partitions in a tile and search it with hash tables built in task memory."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile"):
            for start, stop in iter_equal_runs(batch["tile"].to_numpy()):
                yield from emit(
                    batch[start:stop],
                    _find_pairs_in_tile(batch[start:stop], masks, radius),
                )

    part_id = F.pmod(F.xxhash64("high", "low"), F.lit(n_parts))
    partner_id = F.col("partner")
    min_id = F.least(part_id, partner_id)
    max_id = F.greatest(part_id, partner_id)
    tiles_df = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
    ).select(
        *df.columns,
        (max_id * (max_id + 1) / 2 + min_id).cast("int").alias("tile"),
        F.signum(part_id - partner_id).cast("byte").alias("side"),
    )
    partitioned_df = tiles_df.repartitionById(
        math.comb(n_parts + 1, 2), "tile"
    ).sortWithinPartitions("tile")
    return materialize(map_partitions(partitioned_df, search_partition, schema))


def _find_pairs_in_tile(
    tile: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[_Found]:
    """Build a tile's hash tables in batches and compare the entries that share a bucket."""
    tile = tile.select(["high", "low", "side"])
    high, low = (tile[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    for table_ids in map(
        np.array, batched(range(len(masks)), max(_ENTRIES_AT_ONCE // len(tile), 1))
    ):
        masked_bits = (high & masks[table_ids, :1]).ravel(), (
            low & masks[table_ids, 1:]
        ).ravel()
        # Pack the table index, the hash of the masked bits and the row index into one integer for fast sorting.
        hashes = (mix(*masked_bits) >> 40).view(np.int64).reshape(len(table_ids), -1)
        sorted_keys = np.sort(
            np.arange(len(table_ids))[:, None] << 47
            | hashes << 23
            | np.arange(len(tile))
        ).ravel()
        same_bucket = np.diff(sorted_keys >> 23) == 0
        sorted_keys = sorted_keys[
            np.append(same_bucket, False) | np.append(False, same_bucket)
        ]
        row_indices = sorted_keys & (2**23 - 1)
        entries = tile.take(row_indices).append_column(
            "bucket", pa.array(sorted_keys >> 23)
        )
        entries = entries.append_column("table", pa.array(table_ids[sorted_keys >> 47]))
        for left, right, distances in _find_pairs_in_buckets(entries, masks, radius):
            yield row_indices[left], row_indices[right], distances


def _search_shuffled_tables(
    df: DataFrame, masks: np.ndarray, radius: int, emit: _Report, schema: str
) -> DataFrame:
    """Search the hash tables in batches, shuffling their entries by bucket."""
    mask_halves = zip(("high", "low"), masks.view(np.int64).T, strict=True)
    masked_bits = [
        F.col(name).bitwiseAND(F.lit(half)[F.col("table")])
        for name, half in mask_halves
    ]
    # Each row explodes into many entries, so input file size is a poor guide to the number of tasks.
    df = df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "high", "low"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "bucket"):
            yield from emit(batch, _find_pairs_in_buckets(batch, masks, radius))

    @pinned_step
    def search_tables(input_df: DataFrame, table_ids: Sequence[int]) -> DataFrame:
        exploded_df = input_df.withColumn(
            "table", F.explode(F.sequence(F.lit(table_ids[0]), F.lit(table_ids[-1])))
        )
        entries = exploded_df.withColumn("bucket", F.xxhash64("table", *masked_bits))
        joined_df = join_lookup(
            entries,
            _find_skewed_buckets(entries),
            ["bucket"],
            "left",
            spread_by=["high", "low"],
        )
        n_blocks = F.coalesce("blocks", F.lit(1))
        tiles_df = replicate_to_tiles(
            joined_df, "bucket", F.pmod(F.xxhash64("high", "low"), n_blocks), n_blocks
        ).drop("blocks")
        return map_partitions(
            tiles_df.repartition("bucket").sortWithinPartitions("bucket"),
            search_partition,
            schema,
        )

    return reduce(
        DataFrame.union,
        (search_tables(df, ids) for ids in batched(range(len(masks)), TABLES_AT_ONCE)),
    )


def _simhash_texts(texts: pa.Array, shingle_words: int) -> list[str]:
    term_counts = [
        np.unique(hashes, return_counts=True)
        for hashes in shingles(split_words(texts), shingle_words)
    ]
    terms, counts = map(np.concatenate, zip(*term_counts, strict=True))
    # Integer-valued weights sum exactly, regardless of order.
    weights = 1 + np.floor(np.log2(counts))
    bins = 256 * np.repeat(
        np.arange(len(texts)), [len(doc_terms) for doc_terms, _ in term_counts]
    )
    term_bytes = np.column_stack([terms, mix(terms)]).astype("<u8").view(np.uint8)
    bit_sums = (
        np.bincount(bins + byte, weights, 256 * len(texts)).reshape(-1, 256) @ _VOTES
        for byte in term_bytes.T
    )
    return [
        bits.tobytes().hex()
        for bits in np.packbits(np.hstack(list(bit_sums)) > 0, axis=1)
    ]


def _split_fingerprint(fingerprint: Column | str) -> list[Column]:
    starts = {"high": 1, "low": 17}
    return [
        F.conv(F.substring(fingerprint, pos, 16), 16, -10).cast("long").alias(name)
        for name, pos in starts.items()
    ]


def _build_table_masks(n_fingerprints: int, radius: int) -> np.ndarray:
    """Return each hash table's key bitmask as high and low halves. More fingerprints need more key bits."""

    def split_bits(n_blocks: int) -> list[tuple[range, int]]:
        bounds = pairwise(
            (radius + 1) * block // n_blocks for block in range(n_blocks + 1)
        )
        return [
            (range(BITS * a // (radius + 1), BITS * b // (radius + 1)), b - a)
            for a, b in bounds
        ]

    def estimate_cost(bits: range, limit: int) -> float:
        n_tables = 2**limit - 1
        n_key_bits = len(bits) * 2 ** (limit - 1) / n_tables
        return n_tables * (CHANCE_FINGERPRINTS + n_fingerprints / 2 ** (n_key_bits + 1))

    best_split = min(
        map(split_bits, range(1, radius + 2)),
        key=lambda blocks: sum(estimate_cost(*b) for b in blocks),
    )
    return np.concatenate([_build_block_masks(*block) for block in best_split])


def _build_block_masks(bits: range, limit: int) -> np.ndarray:
    """Build masks over `bits` such that any set of fewer than `limit` bits is disjoint from at least one mask.

    Bits and tables are labelled with binary vectors of length `limit`, and a table's mask selects the bits that are
    not orthogonal to it. Fewer than `limit` vectors cannot span the space, so some table is orthogonal to them all.
    """
    table_labels = np.arange(1, 2**limit)
    rng = np.random.default_rng(0)
    bit_labels = (
        np.resize(rng.permutation(table_labels), len(bits)) for _ in range(_DRAWS)
    )
    candidates = (
        np.bitwise_count(table_labels[:, None] & labels) % 2 for labels in bit_labels
    )
    mask_bits = np.zeros((len(table_labels), BITS), np.uint8)
    mask_bits[:, bits] = min(
        candidates, key=lambda candidate: np.sum(0.5 ** candidate.sum(axis=1))
    )
    return np.packbits(mask_bits, axis=1).view(">u8").astype(np.uint64)


@pinned_step
def _find_skewed_buckets(entries: DataFrame) -> DataFrame:
    """Estimate the block count for each skewed bucket. A sample is enough, as any count finds the same pairs."""
    sample_interval = max(BLOCK_FINGERPRINTS // _SAMPLED_PER_BLOCK, 1)
    sample_df = entries.filter(
        F.pmod(F.xxhash64("low", "high"), F.lit(sample_interval)) == 0
    )
    n_blocks = F.ceil(F.count("*") * sample_interval / BLOCK_FINGERPRINTS).alias(
        "blocks"
    )
    return sample_df.groupBy("bucket").agg(n_blocks).filter("blocks > 1")


def _to_hex(entries: pa.RecordBatch) -> list[str]:
    halves = np.column_stack([entries["high"].to_numpy(), entries["low"].to_numpy()])
    return [fingerprint.tobytes().hex() for fingerprint in halves.astype(">i8")]


def _find_pairs_in_buckets(
    entries: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[_Found]:
    """Yield pairs within `radius` by comparing entries in the same bucket at increasing offsets."""
    buckets, table_ids, sides = (
        entries[name].to_numpy() for name in ("bucket", "table", "side")
    )
    high, low = (entries[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    indices, offset = np.arange(len(entries)), 0
    while len(indices):
        offset += 1
        indices = indices[indices + offset < len(entries)]
        indices = indices[buckets[indices] == buckets[indices + offset]]
        # Skip pairs on the same side of a tile; they are compared in their own diagonal tile.
        left = indices[sides[indices] + sides[indices + offset] == 0]
        xor_high = high[left] ^ high[left + offset]
        xor_low = low[left] ^ low[left + offset]
        distances = np.bitwise_count(xor_high) + np.bitwise_count(xor_low)
        matches = np.flatnonzero(distances <= radius)
        # Deduplicate pairs by emitting each only from the first table in which it collides.
        matches = matches[
            _find_first_matching_tables(xor_high[matches], xor_low[matches], masks)
            == table_ids[left[matches]]
        ]
        yield left[matches], left[matches] + offset, distances[matches].astype(np.int32)


def _find_first_matching_tables(
    xor_high: np.ndarray, xor_low: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Return the first table whose mask excludes each pair's differing bits. Frequently colliding pairs exit early."""
    table_ids = np.full(len(xor_high), -1)
    pending = np.arange(len(xor_high))
    start = 0
    while len(pending) and start < len(masks):
        mask_high, mask_low = masks[start : 2 * start + 4].T[:, :, None]
        collides = (xor_high[pending] & mask_high | xor_low[pending] & mask_low) == 0
        matched = collides.any(axis=0)
        table_ids[pending[matched]] = start + collides.argmax(axis=0)[matched]
        pending = pending[~matched]
        start = start + len(mask_high)
    return table_ids
