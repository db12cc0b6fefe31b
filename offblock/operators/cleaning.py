"""Convert raw export rows into clean flight records and report on the rows that are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag, concat_true_condition_names
from offblock.functions.flights import is_inferred_cancellation
from offblock.functions.parsing import decimal_number, month_first_date, year_first_date
from offblock.operators.joins import join_lookup
from offblock.operators.totals import sums
from offblock.schemas import (
    EXPORT_COLUMNS,
    FLIGHT_COLUMNS,
    IDENTIFYING_COLUMNS,
    NUMERIC_COLUMNS,
)
from offblock.scratch import materialize

CONVERTED_COLUMNS = ("flight_date", *NUMERIC_COLUMNS)
INGEST_COUNTERS = (
    "raw_rows",
    "date_parse_failures",
    "rows_dropped",
    "clean_rows",
    "cancellations",
)


def extract_origin_from_name(file_name: Column | str = "file_name") -> Column:
    """The airport that a name like `mia_2024.csv` starts with, or null."""
    return F.upper(F.regexp_substr(file_name, F.lit(r"\A[A-Za-z]{3}(?=_)")))


def attach_origin(raw: DataFrame, manifest: DataFrame, how: str = "inner") -> DataFrame:
    """Add `origin_airport` from the manifest, since exports lack it. A left join keeps rows from unlisted files."""
    return join_lookup(raw, manifest, ["file_name"], how, spread_by=["row_no"])


def convert_rows(raw: DataFrame, accept_year_first: bool = False) -> DataFrame:
    """Parse the date and numeric columns, and add `is_cancelled` and `is_clean`.

    The original strings are preserved in the `raw` struct. Time-of-day columns are not normalised,
    because a real 24:00 take-off wrapped to 00:00 could be mistaken for a cancellation.
    """
    flight_date = month_first_date("flight_date")
    if accept_year_first:
        flight_date = F.coalesce(flight_date, year_first_date("flight_date"))
    typed = raw.withColumns(
        {
            "raw": F.struct(*CONVERTED_COLUMNS),
            "flight_date": flight_date,
            **{column: decimal_number(F.col(column)) for column in NUMERIC_COLUMNS},
        }
    )
    has_complete_key = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in IDENTIFYING_COLUMNS)
    )
    return typed.withColumns(
        {
            "is_cancelled": as_flag(is_inferred_cancellation()),
            "is_clean": has_complete_key,
        }
    )


def raw_text(column: str) -> Column:
    """Return the original string value of an export column in a converted row."""
    return F.col(f"raw.{column}" if column in CONVERTED_COLUMNS else column)


def failed_to_convert(column: str) -> Column:
    """Match converted rows where a non-null raw value became null during conversion."""
    return raw_text(column).isNotNull() & F.isnull(column)


def clean_flights(converted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter converted rows to valid flights and select the `keep` columns and the flight columns."""
    return converted.filter("is_clean").select(*keep, *FLIGHT_COLUMNS)


def drop_reasons() -> Column:
    """Return all reasons for dropping a converted row as a comma-separated string."""
    return concat_true_condition_names(
        {
            "unlisted_file": F.isnull("origin_airport"),
            "missing_carrier": F.isnull("carrier_code"),
            "missing_date": raw_text("flight_date").isNull(),
            "bad_date": failed_to_convert("flight_date"),
            "missing_flight_number": raw_text("flight_number").isNull(),
            "bad_flight_number": failed_to_convert("flight_number"),
            "missing_destination": F.isnull("destination_airport"),
        }
    )


def is_dropped() -> Column:
    """Match converted rows that are not valid flights or whose file has no known origin airport."""
    return ~F.col("is_clean") | F.isnull("origin_airport")


def dropped_row_columns(keep: Sequence[str]) -> list[Column | str]:
    """Return the columns stored for a dropped row: the `keep` columns, `reasons` and all raw fields."""
    return [
        *keep,
        drop_reasons().alias("reasons"),
        *(raw_text(column).alias(column) for column in EXPORT_COLUMNS),
    ]


def dropped_rows(converted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the rows dropped during cleaning."""
    return converted.filter(is_dropped()).select(*dropped_row_columns(keep))


def row_outcome_columns() -> list[Column | str]:
    """Return the columns an ingest report needs from a converted row, besides `file_name` and `is_cancelled`."""
    return ["is_clean", failed_to_convert("flight_date").alias("has_bad_date")]


def ingest_report(outcomes: DataFrame, files: DataFrame) -> DataFrame:
    """Add per-file counters aggregated from `row_outcome_columns` to `files`. Files with no rows get zeros.

    Date parse failures are counted before rows are dropped, and cancellations after.
    """
    is_clean = F.col("is_clean")
    counters = outcomes.groupBy("file_name").agg(
        F.count("*").alias("raw_rows"),
        F.count_if("has_bad_date").alias("date_parse_failures"),
        F.count_if(~is_clean).alias("rows_dropped"),
        F.count_if(is_clean).alias("clean_rows"),
        F.count_if(is_clean & (F.col("is_cancelled") == 1)).alias("cancellations"),
    )
    return files.join(counters, "file_name", "left").fillna(0, INGEST_COUNTERS)


def ingest_totals(report: DataFrame) -> DataFrame:
    """Return one row with each ingest report counter summed over all files."""
    return report.agg(*sums(*INGEST_COUNTERS)).fillna(0)


def with_total_row(report: DataFrame) -> DataFrame:
    """Append a totals row with the file name `TOTAL` to an ingest report."""
    report = materialize(report)
    total_row = ingest_totals(report).withColumn("file_name", F.lit("TOTAL"))
    return report.unionByName(total_row, allowMissingColumns=True)


def repair_dates(raw: DataFrame) -> DataFrame:
    """Return each raw date with its parsed value and parse status, accepting month-first and year-first formats."""
    parsed = raw.select(
        "file_name",
        "row_no",
        F.col("flight_date").alias("raw_date"),
        month_first_date("flight_date").alias("month_first"),
        year_first_date("flight_date").alias("year_first"),
    )
    status = (
        F.when(F.isnotnull("month_first"), "month_first")
        .when(F.isnotnull("year_first"), "year_first")
        .when(F.isnull("raw_date"), "missing")
        .otherwise("failed")
    )
    flight_date = F.coalesce("month_first", "year_first").alias("flight_date")
    return parsed.select(
        "file_name", "row_no", "raw_date", flight_date, status.alias("status")
    )
