"""Distribute the pairwise comparisons of a group that is too large for one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(
    df: DataFrame, group_col: str, block_id: Column, n_partners: Column
) -> DataFrame:
    """Replicate rows into tiles that hold one or two blocks of a group, replacing `group_col` with the tile id.

    Each row belongs to block `block_id` and is paired with blocks 0 to `n_partners - 1`. Its `side`
    in a tile is -1 or 1, or 0 in a diagonal tile, where a block is paired with itself.
    """
    paired_df = df.withColumn("_block", block_id).withColumn(
        "_partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_id = F.xxhash64(
        group_col, F.least("_block", "_partner"), F.greatest("_block", "_partner")
    )
    side = F.signum(F.col("_block") - F.col("_partner")).cast("byte")
    return paired_df.withColumns({group_col: tile_id, "side": side}).drop(
        "_block", "_partner"
    )
