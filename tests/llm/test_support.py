"""Test the tokenization, bundling, batching and join utilities shared by the corpus operators."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offblock.llm.support.bundles import bundle, bundle_by_shard, unbundle
from offblock.llm.support.rows import spread_join
from offblock.llm.support.tasks import rebatch_by_group
from offblock.llm.support.words import split_words
from tests.comparing import collect_sorted
from tests.llm.corpus import tokenize
from tests.planning import NO_PARTITION_COALESCING, get_max_partition_fraction

longs = st.integers(-(2**63), 2**63 - 1)
GRID_POINTS = list(product(range(40), repeat=2))


@settings(deadline=None)
@given(
    st.lists(
        st.text("aBé \t\n\v\f\r\x1c\N{NO-BREAK SPACE}", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_splits_words_on_ascii_whitespace_and_document_boundaries(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    actual_hashes = [
        words.hashes[start:stop].tolist() for start, stop in pairwise(words.offsets)
    ]
    assert actual_hashes == [
        [split_words(pa.array([word])).hashes[0] for word in tokenize(text)]
        for text in texts
    ]


def test_word_hash_depends_on_length_and_every_byte():
    words = {
        f"{fill * prefix_len}{char}{fill * suffix_len}"
        for fill in "a\0"
        for char in "abcé\0"
        for prefix_len, suffix_len in GRID_POINTS
    }
    hashes = split_words(pa.array(sorted(words))).hashes
    assert len(set(hashes.tolist())) == len(words)
    assert np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).mean(
        axis=0
    ) == pytest.approx([0.5] * 64, abs=0.02)


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 7, 70_000]), longs, longs)))
def test_bundle_round_trip_preserves_records_and_order_within_shards(records):
    shards, payloads = bundle(*np.array(records, np.int64).reshape(-1, 3).T.copy())
    unpacked = (unbundle([{"bundle": payload}]).T for payload in payloads)
    actual = [
        (shard, *row)
        for shard, rows in zip(shards, unpacked, strict=True)
        for row in rows
    ]
    assert actual == sorted(records, key=lambda record: record[0])


def test_bundling_coalesces_slices_with_one_record_per_shard(spark):
    num_shards, rows_per_shard = 2000, 100

    def generate_slices(batches):
        for batch in batches:
            yield from (
                (ids % num_shards, ids)
                for ids in batch["id"].to_numpy().reshape(-1, num_shards)
            )

    bundle_rows = (
        bundle_by_shard(
            spark.range(num_shards * rows_per_shard, numPartitions=2),
            generate_slices,
            num_shards,
        )
        .toArrow()
        .to_pylist()
    )
    actual = sorted(
        (record_id, row["shard"])
        for row in bundle_rows
        for record_id in unbundle([row])[0].tolist()
    )
    assert actual == [
        (record_id, record_id % num_shards)
        for record_id in range(num_shards * rows_per_shard)
    ]
    assert len(bundle_rows) <= 2 * num_shards


@settings(deadline=None)
@given(st.lists(st.integers(-2, 2)), st.integers(1, 4))
def test_no_group_is_split_between_batches(groups, batch_size):
    batches = pa.table({"group": pa.array(sorted(groups), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [
        batch["group"].to_pylist() for batch in rebatch_by_group(batches, "group")
    ]
    assert sum(rebatched, []) == sorted(groups)
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))


def test_join_distributes_skewed_key_across_partitions(spark, configure):
    configure(
        {
            **NO_PARTITION_COALESCING,
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") % 4 > 0, 0).otherwise(F.nullif("id", F.lit(8)))
    )
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    joined_df = spread_join(skewed_df, lookup_df, ["key"], "left", by="id")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert get_max_partition_fraction(joined_df) < 0.3
