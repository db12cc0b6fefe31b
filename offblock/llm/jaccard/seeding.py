"""Build the join's initial regions by prefix filtering, with one region per pivot document.

Unrelated texts share almost no shingles, so nearly every document is at distance 1 from any sampled
pivot, and an initial split on a few pivots would separate nothing. Instead, every neighbourhood needs
a pivot, with an inverted index to find the pivots relevant to each document.

A shingle's pivot is the first document that contains it. With all shingles sorted from rare to common,
the rarest shingle two similar documents share precedes all their other shared shingles in both. A
document is therefore assigned only to the pivots of its prefix: the shingles with enough others after
them to reach the threshold. Similar documents always share a region, and most others get no region.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.jaccard.space import Similarity
from offblock.llm.support import bundles
from offblock.llm.support.rows import spread_join
from offblock.llm.support.tasks import Columns, map_partitions, map_slices, slices
from offblock.llm.support.words import mix, build_shingle_sets
from offblock.scratch import materialize, pinned_step

# A shingle seen this often in the document sample is ranked by its sampled count and never shuffled to a single shard.
SAMPLE_ONE_IN, COMMON_SAMPLED = 64, 8
# It must also account for one in this many sampled shingles, which bounds the number of common shingles.
MOST_COMMON = 2**22

# Within a shard, a shingle's id is 32 bits of its hash. Colliding shingles share a rank and a pivot,
# which can add an extra comparison but cannot drop an edge. Ids of common shingles start after this range.
_FIRST_COMMON = 2**32


@pinned_step
def first_regions(
    rows: DataFrame, sizes: DataFrame, all_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return `region`, `key` and `n_shingles` for documents in `sizes`, keeping regions with at least two members."""
    shared_counts = _count_shared_shingles(
        rows.select("key", "text"), all_shingles, similarity.words
    )
    frequency_window = Window.partitionBy("key").orderBy(
        F.desc("holders"), F.desc("region")
    )
    ranked = shared_counts.join(sizes, "key").withColumn(
        "from_here_on", F.sum("shingles").over(frequency_window)
    )
    candidates = ranked.where(
        100 * F.col("from_here_on") >= similarity.percent * F.col("n_shingles")
    )
    members = materialize(candidates.select("region", "key", "n_shingles").distinct())
    multi_member_regions = (
        members.groupBy("region").count().where("count > 1").select("region")
    )
    return spread_join(members, multi_member_regions, ["region"], by="key")


def _build_postings(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and the matching text keys as parallel arrays."""
    sets = build_shingle_sets(batch["text"], width)
    return np.concatenate(sets).view(np.int64), np.repeat(
        batch["key"].to_numpy(), list(map(len, sets))
    )


def _broadcast_common_shingles(texts: DataFrame, width: int) -> Broadcast:
    """Broadcast up to `MOST_COMMON` shingles with their estimated document frequency (`holders`) and `pivot`."""
    sample = texts.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLE_ONE_IN)) == 0)
    postings = materialize(
        map_slices(
            sample,
            lambda batch: _build_postings(batch, width),
            "shingle long, key long",
        )
    )
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("sampled"), F.min("key").alias("pivot")
    )
    common = counts.where(
        F.col("sampled") >= max(COMMON_SAMPLED, postings.count() / MOST_COMMON)
    )
    table = common.select(
        "shingle", (F.col("sampled") * SAMPLE_ONE_IN).alias("holders"), "pivot"
    ).toArrow()
    return texts.sparkSession.sparkContext.broadcast(
        table.to_pandas().set_index("shingle")
    )


def _count_shared_shingles(
    texts: DataFrame, all_shingles: int, width: int
) -> DataFrame:
    """Count each text's `shingles` by pivot and document frequency (`holders`), for frequencies above one."""
    common = _broadcast_common_shingles(texts, width)
    n_shards = bundles.required_shard_count(all_shingles)

    def route_postings(batch: pa.RecordBatch) -> bundles.Records:
        shingles, keys = _build_postings(batch, width)
        shingle_ids = shingles % _FIRST_COMMON
        shard_keys = shingles >> 32
        common_indices = common.value.index.get_indexer(shingles)
        is_common = common_indices >= 0
        shingle_ids[is_common] = _FIRST_COMMON + common_indices[is_common]
        shard_keys[is_common] = mix(keys[is_common]) >> 1
        return shard_keys % n_shards, shingle_ids, keys

    def count_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in bundles.group_by_shard(batches):
            shingle_ids, keys = bundles.unbundle(shard)
            codes, shingle_ids = pd.factorize(shingle_ids)
            doc_freqs = np.bincount(codes)
            pivots = np.full(len(shingle_ids), keys.max())
            np.minimum.at(pivots, codes, keys)
            is_common = shingle_ids >= _FIRST_COMMON
            doc_freqs[is_common], pivots[is_common] = common.value.to_numpy()[
                shingle_ids[is_common] - _FIRST_COMMON
            ].T
            is_shared = ((doc_freqs > 1) | is_common)[codes]
            codes = codes[is_shared]
            postings = pa.table(
                {
                    "key": keys[is_shared],
                    "holders": doc_freqs[codes],
                    "region": pivots[codes],
                }
            )
            counts = postings.group_by(
                postings.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield [column.to_numpy() for column in counts.columns]

    posting_bundles = bundles.bundle_by_shard(
        texts, lambda batches: map(route_postings, slices(batches)), n_shards
    )
    partitioned = posting_bundles.repartition("shard").sortWithinPartitions("shard")
    return map_partitions(
        partitioned,
        count_postings,
        "key long, holders long, region long, shingles long",
    )
