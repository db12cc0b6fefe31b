"""Z-order clustering, so Parquet min/max statistics allow data skipping on several columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag

# Each column is split into 2**RANK_BITS quantile ranges with roughly equal row counts.
RANK_BITS = 5
_NUM_RANGES = 2**RANK_BITS
_SAMPLE_ROWS = 64 * _NUM_RANGES


def _compute_range_boundaries(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Return a sorted array of quantile boundaries for each column, estimated from a sample."""
    sample = df.select(*columns).sample(
        min(1.0, _SAMPLE_ROWS / max(df.count(), 1)), seed=0
    )
    sorted_samples = sample.agg(
        *(F.sort_array(F.collect_list(column)).alias(column) for column in columns)
    )
    return {
        column: F.lit(
            [
                values[len(values) * i // _NUM_RANGES]
                for i in range(1, _NUM_RANGES)
                if values
            ]
        )
        for column, values in sorted_samples.first().asDict().items()
    }


def with_z_order(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Add a Z-order sort key that co-locates rows with similar values in all the given columns.

    A lexicographic sort would only help filters on the first column. The key instead interleaves
    the bits of each column's quantile rank, so every column has equal weight in the ordering,
    regardless of type or skew. Its top `len(columns)` bits split each column at its median.
    """
    boundaries = _compute_range_boundaries(df, columns)
    rank_cols = {column: f"_{column}_rank" for column in columns}

    def refine_rank(column: str, step: int) -> Column:
        rank = F.col(rank_cols[column])
        return (
            rank
            + as_flag(F.col(column) >= F.get(boundaries[column], rank + (step - 1)))
            * step
        )

    # Binary search the boundaries, resolving one bit of every rank per iteration. Nulls rank lowest.
    ranked = df.withColumns(dict.fromkeys(rank_cols.values(), F.lit(0)))
    for bit in reversed(range(RANK_BITS)):
        ranked = ranked.withColumns(
            {rank: refine_rank(column, 2**bit) for column, rank in rank_cols.items()}
        )
    return ranked.withColumn(
        output_col, _interleave_bits(list(rank_cols.values()))
    ).drop(*rank_cols.values())


def _interleave_bits(rank_cols: Sequence[str]) -> Column:
    """Interleave the ranks: their top bits identify a grid cell, and their lower bits follow.

    File boundaries split the column interleaved last at half the granularity, so the column order
    rotates between cells. The rotation is not determined by any single column's top bit.
    """
    stride, low_bits = len(rank_cols), RANK_BITS - 1
    cell = sum(
        F.shiftleft(F.shiftright(rank, low_bits), offset)
        for offset, rank in enumerate(rank_cols)
    )
    spread_bits = F.lit(
        [
            sum((rank >> bit & 1) << bit * stride for bit in range(low_bits))
            for rank in range(_NUM_RANGES)
        ]
    )
    rotations = [cell_id + cell_id // stride for cell_id in range(2**stride)]
    index_in_cell = sum(
        F.get(spread_bits, rank)
        * F.get(
            F.lit([2 ** ((offset + rotation) % stride) for rotation in rotations]), cell
        )
        for offset, rank in enumerate(rank_cols)
    )
    return F.shiftleft(cell, low_bits * stride) + index_in_cell
