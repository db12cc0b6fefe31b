"""Data profiling for flight tables: null counts, value frequencies, time values and date coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.clocks import ClockPolicy, normalize_clock, raw_hour
from offblock.functions.dates import DEFAULT_CALENDAR, Calendar
from offblock.functions.ratios import rounded_percent
from offblock.operators.reshape import stack_records
from offblock.schemas import TIME_COLUMNS


def _count_values(
    df: DataFrame, columns: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Count occurrences of each non-null value per column in one pass. The columns must share a type."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", value_col).dropna()
    return unpivoted_df.groupBy("column_name", value_col).agg(
        F.count("*").alias(count_col)
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and percentage per column, to expose silent data loss in a load."""
    counts = df.agg(
        F.count("*").alias("total_rows"), *(F.count(c).alias(c) for c in df.columns)
    )
    total = F.col("total_rows")
    nulls = stack_records(
        {"column_name": c, "total_rows": total, "null_rows": total - F.col(c)}
        for c in df.columns
    )
    return counts.select(nulls).withColumn(
        "null_pct", rounded_percent("null_rows", total)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of string columns and rank them by frequency. Ties share a rank.

    The ranking window only processes distinct counts, of which there are at most sqrt(2n) for n rows.
    """
    counts = _count_values(df, columns, "value", "row_count")
    tie_counts = counts.groupBy("column_name", "row_count").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("column_name").orderBy(F.desc("row_count"))
    )
    ranks = tie_counts.withColumn(
        "frequency_rank", (cumulative_count - F.col("count") + 1).cast("int")
    )
    ranked_df = counts.join(ranks, ["column_name", "row_count"]).select(
        *counts.columns, "frequency_rank"
    )
    return ranked_df.orderBy("column_name", "frequency_rank", "value")


def profile_date_coverage(
    df: DataFrame,
    dataset: str,
    date_col: str = "flight_date",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return a one-row summary of the date range, rows outside the calendar and missing calendar days."""
    in_calendar = calendar.contains(date_col)
    return (
        df.groupBy(date_col)
        .count()
        .agg(
            F.lit(dataset).alias("dataset"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count(date_col).alias("distinct_days"),
            F.zeroifnull(F.sum(F.when(~in_calendar, F.col("count")))).alias(
                "rows_outside"
            ),
            (calendar.day_count - F.count_if(in_calendar)).alias("days_missing"),
        )
    )


def profile_clock_ranges(clean_df: DataFrame) -> DataFrame:
    """Count raw values with an out-of-range (>= 24) or non-numeric hour in each time column."""
    hours_df = clean_df.withColumns(
        {f"{column}_hour": raw_hour(column) for column in TIME_COLUMNS}
    )
    column_stats = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("present"),
            F.count_if(F.col(f"{column}_hour") >= 24).alias("out_of_range"),
            (F.count(column) - F.count(f"{column}_hour")).alias("unreadable"),
        )
        for column in TIME_COLUMNS
    )
    return hours_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def get_past_midnight_examples(clean_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent raw values with hour 24, 25 or 26 in each time column."""
    counts = _count_values(clean_df, TIME_COLUMNS, "raw_value", "occurrences")
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("occurrences"), "raw_value"
    )
    rank = F.row_number().over(rank_window).alias("example_rank")
    return (
        counts.filter(F.col("raw_value").rlike(r"\A2[456]:"))
        .select("column_name", rank, "raw_value", "occurrences")
        .filter(F.col("example_rank") <= top_n)
    )


def compare_clock_policies(clean_df: DataFrame) -> DataFrame:
    """Normalize each distinct raw time value under every `ClockPolicy` for comparison."""
    policies = {
        "padded": ClockPolicy.PAD,
        "wrapped": ClockPolicy.WRAP,
        "strict": ClockPolicy.STRICT,
    }
    return _count_values(
        clean_df, TIME_COLUMNS, "raw_value", "occurrences"
    ).withColumns(
        {
            name: normalize_clock("raw_value", policy)
            for name, policy in policies.items()
        }
    )


def preview_rows(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Select and sort by `columns`, returning the first `limit` rows for inspection."""
    return df.select(*columns).orderBy(*columns).limit(limit)
