"""Dense surrogate keys without a global sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.scratch import materialize


def add_row_numbers(
    materialized: DataFrame, output_col: str, first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at `first`, to a materialized, unfiltered table.

    A row's number is its index in its file plus the row count of all preceding files. Indexes
    come from file metadata, so numbering is deterministic across task retries and duplicate
    rows need no special handling. Only the per-file counts are sorted.
    """
    indexed = materialized.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_position"),
    )
    is_complete = F.count("*") == F.max("_position") + 1
    filtered_error = F.raise_error(
        "rows must be pinned after they are filtered, not before"
    )
    file_counts = indexed.groupBy("_file").agg(
        F.when(is_complete, F.count("*")).otherwise(filtered_error).alias("rows")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_file")) - F.col("rows")
    file_offsets = materialize(
        file_counts.select("_file", (preceding_rows + first).alias("_start"))
    )
    with_offsets = join_lookup(
        indexed, file_offsets, ["_file"], spread_by=["_position"]
    )
    return with_offsets.select(
        (F.col("_start") + F.col("_position")).alias(output_col), *materialized.columns
    )


def is_contiguous_from_one(column: str) -> Column:
    """Return an aggregate that checks, without a shuffle, that a column runs from 1 to the row count.

    It checks the min, max, sum and sum of squares, which are unlikely to all match for an invalid sequence.
    """
    value = F.col(column).cast("decimal(18)")
    row_count = F.count("*").cast("decimal(18)")
    in_range = (F.min(column) == 1) & (F.max(column) == row_count)
    total = F.sum(value)
    sum_of_squares = F.sum(value * value)
    sums_match = (2 * total == row_count * (row_count + 1)) & (
        3 * sum_of_squares == total * (2 * row_count + 1)
    )
    return F.coalesce(in_range & sums_match, row_count == 0)
