"""Process flight revisions, which can arrive late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag, concat_true_condition_names
from offblock.schemas import REQUIRED_COLUMNS
from offblock.scratch import materialize

REVISION_ORDER = ("revised_at", "revision_id")


def is_tombstone() -> Column:
    return F.col("is_deleted") == 1


def check_revisions(revisions: DataFrame) -> DataFrame:
    """Add a `reasons` column listing required columns that are null. Tombstones are exempt."""
    missing = concat_true_condition_names(
        {f"{column}:not_null": F.isnull(column) for column in REQUIRED_COLUMNS}
    )
    return revisions.withColumn(
        "reasons", F.when(is_tombstone(), "").otherwise(missing)
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per flight. Partial aggregation keeps the shuffle small for hot keys."""
    row = F.struct(*revisions.drop("flight_id").columns)
    latest = revisions.groupBy("flight_id").agg(
        F.max_by(row, F.struct(*REVISION_ORDER)).alias("row")
    )
    return latest.select("flight_id", "row.*")


def revision_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of flights, with version number, validity interval and delay change.

    Versions are range-partitioned evenly and windows are evaluated within each partition, so even
    a heavily skewed flight is spread across tasks. For flights that span partitions, boundary
    values from the other partitions are joined in to complete the window results.
    """
    delay_col = "departure_delay_minutes"
    versions = revisions.select(
        "flight_id", *REVISION_ORDER, "is_deleted", delay_col
    ).distinct()
    range_partitioned = versions.repartitionByRange("flight_id", *REVISION_ORDER)
    with_partition_id = materialize(
        range_partitioned.withColumn("slice", F.spark_partition_id())
    )

    partition_stats = with_partition_id.groupBy("flight_id", "slice").agg(
        F.count("*").alias("versions"),
        F.min("revised_at").alias("first_at"),
        F.max_by(delay_col, F.struct(*REVISION_ORDER)).alias("last_delay"),
    )
    flight_window = Window.partitionBy("flight_id").orderBy("slice")
    boundaries = partition_stats.select(
        "flight_id",
        "slice",
        (F.sum("versions").over(flight_window) - F.col("versions")).alias(
            "versions_before"
        ),
        F.lag("last_delay").over(flight_window).alias("delay_before"),
        F.lead("first_at").over(flight_window).alias("next_at"),
    ).filter((F.col("versions_before") > 0) | F.isnotnull("next_at"))

    local_window = Window.partitionBy("flight_id", "slice").orderBy(*REVISION_ORDER)
    position = F.row_number().over(local_window)
    previous_delay = F.when(position == 1, F.col("delay_before")).otherwise(
        F.lag(delay_col).over(local_window)
    )
    valid_to = F.coalesce(F.lead("revised_at").over(local_window), "next_at")
    # Only a partition's first and last flights can span partitions, so each has at most two boundary rows.
    return with_partition_id.join(
        F.broadcast(boundaries), ["flight_id", "slice"], "left"
    ).select(
        "revision_id",
        "flight_id",
        (F.zeroifnull("versions_before") + position).cast("int").alias("version_no"),
        F.col("revised_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        as_flag(valid_to.isNull() & ~is_tombstone()).alias("is_current"),
        "is_deleted",
        delay_col,
        (F.col(delay_col).cast("long") - previous_delay).alias("delay_change"),
    )
