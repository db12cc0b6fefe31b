"""Self-join each region of the metric space, first splitting those too large for one task.

A large region is partitioned into Voronoi cells around pivots sampled from its members, and members
near a boundary are replicated across it. Each cell then becomes a new region. Only regions that pivots
cannot split, such as a single cluster of near duplicates, fall back to a tiled join.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.jaccard.space import (
    NUM_PIVOTS,
    Points,
    Similarity,
    join_points,
    assign_voronoi_cells,
)
from offblock.llm.support.tasks import (
    Columns,
    map_partitions,
    iter_equal_runs,
    slices,
    rebatch_by_group,
)
from offblock.llm.support.tiles import replicate_to_tiles
from offblock.llm.support.words import build_shingle_sets
from offblock.operators.joins import join_lookup
from offblock.scratch import materialize, pinned_step

# Size limits for a leaf region, which one task joins at a time.
LEAF_DOCUMENTS, LEAF_SHINGLES = 512, 2**21

# Maximum fraction of a region's pairs that may remain after a split. This also bounds the split depth.
_PAIRS_LEFT = 0.75

_MEMBER = ["region", "key", "weight", "text"]


@pinned_step
def join_regions(
    members: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return the similarity edges within each `region`, as keys `low` and `high` with their `jaccard`.

    With `spanning`, return only enough edges to preserve the connected components, with `jaccard` set to NaN.
    """
    # Weights are fractions of a leaf's capacity. The cap lets a leaf hold several texts regardless of length.
    weight = F.least(
        F.greatest(F.col("n_shingles") / LEAF_SHINGLES, F.lit(1 / LEAF_DOCUMENTS)),
        F.lit(1 / 4),
    )
    members = materialize(members.withColumn("weight", weight).select(_MEMBER))
    leaves, anchor_edges = [], []
    while not (large_regions := _find_large_regions(members)).isEmpty():
        members = join_lookup(
            members, large_regions, ["region"], "left", spread_by=["key"]
        )
        leaves.append(members.filter("slices IS NULL"))
        assignments = materialize(
            _assign_cells(members.filter("slices IS NOT NULL"), similarity, spanning)
        )
        anchor_edges.append(
            assignments.filter("anchor <> key").select(
                "key", "anchor", F.lit(float("nan"))
            )
        )
        assignments = join_lookup(
            assignments,
            materialize(_plan_region_splits(assignments)),
            ["region"],
            spread_by=["key"],
        )
        leaves.append(_tiles(assignments.filter("NOT splits")))
        cells = assignments.filter("splits").withColumn("cell", F.explode("cells"))
        members = cells.withColumn("region", F.xxhash64("region", "cell")).select(
            _MEMBER
        )
    leaves = reduce(
        DataFrame.union,
        (leaf.select("region", "key", "text") for leaf in [*leaves, members]),
    )
    edges = reduce(
        DataFrame.union, anchor_edges, _find_leaf_edges(leaves, similarity, spanning)
    )
    endpoints = F.least("one", "other").alias("low"), F.greatest("one", "other").alias(
        "high"
    )
    return edges.select(*endpoints, "jaccard").filter("low < high").distinct()


def _find_large_regions(members: DataFrame) -> DataFrame:
    n_slices = F.ceil(F.sum("weight")).alias("slices")
    return materialize(members.groupBy("region").agg(n_slices).filter("slices > 1"))


def _map_groups(
    df: DataFrame,
    group: str,
    width: int,
    func: Callable[[pa.RecordBatch, Points], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group's rows, sorted by key, and their shingle sets."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(slices(batches), group):
            sets = build_shingle_sets(batch["text"], width)
            for start, stop in iter_equal_runs(batch[group].to_numpy()):
                yield func(batch[start:stop], Points(sets[start:stop]))

    return map_partitions(
        df.repartition(group).sortWithinPartitions(group, "key"),
        process_partition,
        schema,
    )


def _find_leaf_edges(
    members: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    def join_leaf(leaf: pa.RecordBatch, points: Points) -> Columns:
        left, right, jaccard = map(
            np.concatenate, zip(*join_points(points, similarity, spanning), strict=True)
        )
        keys = leaf["key"].to_numpy()
        return keys[left], keys[right], jaccard

    return _map_groups(
        members,
        "region",
        similarity.words,
        join_leaf,
        "one long, other long, jaccard double",
    )


def _assign_cells(
    members: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Assign members to Voronoi `cells` by distance to their region's pivots, one slice at a time.

    With `spanning`, a member's `anchor` is the highest-degree pivot, provided the member is similar to
    that pivot or to a pivot adjacent to it. Anchored members need not be compared with each other.
    """
    sample_window = Window.partitionBy("region").orderBy(
        F.xxhash64("region", "key"), "key"
    )
    pivots = members.withColumn("turn", F.row_number().over(sample_window)).filter(
        F.col("turn") <= NUM_PIVOTS
    )
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    rows = pivots.select(
        *_MEMBER, slice_ids.alias("slice"), F.lit(True).alias("is_pivot")
    ).union(members.select(*_MEMBER, F.pmod(F.xxhash64("key"), "slices"), F.lit(False)))

    def assign_batch(batch: pa.RecordBatch, points: Points) -> Columns:
        is_pivot = batch["is_pivot"].to_numpy(zero_copy_only=False)
        intersection_sizes, union_sizes = points.overlaps(
            np.arange(len(batch)), np.flatnonzero(is_pivot)
        )
        distances = 1 - intersection_sizes / union_sizes
        is_similar = similarity.links(intersection_sizes, union_sizes)
        cells = assign_voronoi_cells(
            distances[~is_pivot], distances[is_pivot], similarity.radius
        )
        anchor_index = is_similar[is_pivot].sum(axis=0).argmax()
        is_anchored = (
            is_similar[~is_pivot][:, is_similar[is_pivot][anchor_index]].any(axis=1)
            & spanning
        )
        anchors = pa.array(
            np.full(len(cells), batch["key"].to_numpy()[is_pivot][anchor_index]),
            mask=~is_anchored,
        )
        return (
            *batch.select(_MEMBER).filter(~is_pivot).columns,
            [np.flatnonzero(mask).tolist() for mask in cells],
            anchors,
        )

    schema = "region long, key long, weight double, text string, cells array<int>, anchor long"
    sliced = rows.withColumn("slice", F.xxhash64("region", "slice"))
    return _map_groups(sliced, "slice", similarity.words, assign_batch, schema)


def _plan_region_splits(assignments: DataFrame) -> DataFrame:
    """Decide whether each region `splits`, and count its unanchored and anchored half-leaf blocks for tiling."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(2 * F.sum(F.when(condition, F.col("weight")).otherwise(0.0)))

    is_anchored = F.col("anchor").isNotNull()
    regions = assignments.groupBy("region").agg(
        F.count("*").alias("size"),
        count_blocks(~is_anchored).alias("loose_blocks"),
        count_blocks(is_anchored).alias("anchored_blocks"),
    )
    cell_sizes = (
        assignments.select("region", F.explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .count()
    )
    pair_counts = cell_sizes.groupBy("region").agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    should_split = F.col("pairs") <= _PAIRS_LEFT * F.pow("size", 2)
    return regions.join(pair_counts, "region").select(
        "region", should_split.alias("splits"), "loose_blocks", "anchored_blocks"
    )


def _tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles that pair unanchored members with all others, and anchored members only with unanchored ones."""
    n_unanchored = F.col("loose_blocks")
    n_anchored = F.col("anchored_blocks")
    key_hash = F.xxhash64("key")
    is_unanchored = F.col("anchor").isNull()
    block = F.when(is_unanchored, F.pmod(key_hash, n_unanchored)).otherwise(
        n_unanchored + F.pmod(key_hash, n_anchored)
    )
    return replicate_to_tiles(
        assignments.filter(n_unanchored > 0),
        "region",
        block,
        F.when(is_unanchored, n_unanchored + n_anchored).otherwise(n_unanchored),
    )
