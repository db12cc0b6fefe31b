"""Raw row audits that count values silently nulled by type conversion and measure the impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.clocks import is_parseable_clock, raw_hour
from offblock.functions.dates import month_start
from offblock.functions.flights import is_cancelled, is_on_time, is_operated
from offblock.functions.parsing import date_shape, month_first_date, whole_number
from offblock.functions.ratios import rounded_percent
from offblock.operators.cleaning import convert_rows, failed_to_convert, raw_text
from offblock.operators.reshape import stack_records
from offblock.schemas import TIME_COLUMNS, NUMERIC_COLUMNS


def _has_dashed_date() -> Column:
    return raw_text("flight_date").contains("-")


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Report each date format's row range per file and count the dates a slash-only parser would lose."""
    classified_df = raw_df.withColumn("date_format", date_shape(F.col("flight_date")))
    format_stats = classified_df.groupBy("file_name", "date_format").agg(
        F.count("*").alias("row_count"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"),
        F.count(month_first_date("flight_date")).alias("recovered"),
    )
    lost_count = F.when(F.col("date_format") == "slash", 0).otherwise(
        F.col("recovered")
    )
    return format_stats.withColumn("lost_if_slash_only", lost_count)


def count_conversion_failures(raw_df: DataFrame) -> DataFrame:
    """Count missing values, successful conversions and failed conversions per file and typed column."""
    conversion_checks = {
        "flight_date": F.isnotnull("flight_date"),
        **{
            column: whole_number(F.col(column)).isNotNull()
            for column in NUMERIC_COLUMNS
        },
        **{column: is_parseable_clock(column) for column in TIME_COLUMNS},
    }
    file_stats = (
        convert_rows(raw_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count(raw_text(column)).alias(f"{column}_present")
                for column in conversion_checks
            ),
            *(
                F.count_if(is_valid).alias(column)
                for column, is_valid in conversion_checks.items()
            ),
        )
    )
    column_stats = stack_records(
        {
            "column_name": column,
            "present": F.col(f"{column}_present"),
            "converted": F.col(column),
        }
        for column in conversion_checks
    )
    present_count = F.col("present")
    return file_stats.select("file_name", "rows", column_stats).select(
        "file_name",
        "column_name",
        (F.col("rows") - present_count).alias("missing"),
        "converted",
        (present_count - F.col("converted")).alias("failed"),
    )


def measure_date_loss_impact(converted_df: DataFrame) -> DataFrame:
    """Compare monthly KPIs for clean, operated flights with and without rows that have dashed dates."""
    has_slash_date = ~_has_dashed_date()
    monthly_counts = (
        converted_df.filter(F.col("is_clean") & is_operated())
        .groupBy(month_start())
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_on_time()).alias("on_time"),
            F.count_if(has_slash_date).alias("slash_flights"),
            F.count_if(has_slash_date & is_on_time()).alias("slash_on_time"),
        )
    )
    return monthly_counts.select(
        "month_start",
        "flights",
        rounded_percent("on_time", "flights").alias("on_time_pct"),
        "slash_flights",
        rounded_percent("slash_on_time", "slash_flights").alias("slash_on_time_pct"),
        rounded_percent(F.col("flights") - F.col("slash_flights"), "flights").alias(
            "lost_pct"
        ),
    )


def summarize_data_quality(converted_df: DataFrame) -> DataFrame:
    """Return the count and percentage of rows affected by each known data quality issue."""
    is_clean = F.col("is_clean")
    max_hour = F.greatest(*(raw_hour(column) for column in TIME_COLUMNS))
    issues = {
        "date_failed": failed_to_convert("flight_date"),
        "row_dropped": ~is_clean,
        "date_recovered": is_clean & _has_dashed_date(),
        "origin_restored": is_clean,
        "cancellation_flagged": is_clean & is_cancelled(),
        "clock_out_of_range": is_clean & (max_hour >= 24),
    }
    counts = converted_df.agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(issue) for issue, condition in issues.items()),
    )
    unpivoted_df = counts.select(
        "rows", stack_records({"issue": i, "rows_affected": F.col(i)} for i in issues)
    )
    affected_pct = rounded_percent("rows_affected", "rows").alias("affected_pct")
    return unpivoted_df.select("issue", "rows_affected", affected_pct)
