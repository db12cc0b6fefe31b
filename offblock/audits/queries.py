"""Query entry points that run each audit against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from offblock.audits import fact, files, profiles, raw_rows
from offblock.operators.cleaning import attach_origin, convert_rows
from offblock.operators.constraints import (
    check_star,
    audit_primary_key,
    rejection_summary,
    count_rule_violations,
)
from offblock.operators.dimensions import date_dimension
from offblock.operators.reshape import union_all
from offblock.schemas import TIME_COLUMNS, NATURAL_KEY
from offblock.sources.tables import read_calendar, read_table, read_tables

_TABLE_KEYS = {
    "flights": ("flight_id",),
    "carriers": ("carrier_code",),
    "airports": ("airport_code",),
    "staged_flights": NATURAL_KEY,
}


def _read_manifest_listed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df, manifest = read_tables(spark, data_dir, "raw_departures", "export_manifest")
    return convert_rows(attach_origin(raw_df, manifest))


def locate_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each export's header line, which follows a variable-length preamble."""
    return files.locate_headers(read_table(spark, data_dir, "export_lines"))


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export's header with the expected columns."""
    return files.detect_header_drift(read_table(spark, data_dir, "export_lines"))


def origin_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file's origin from the manifest, falling back to the file name, and flag conflicts."""
    return files.reconcile_origins(
        *read_tables(spark, data_dir, "raw_departures", "export_manifest")
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date format drift in each file."""
    return raw_rows.profile_date_formats(read_table(spark, data_dir, "raw_departures"))


def conversion_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that type conversion would turn into nulls, per file and column."""
    return raw_rows.count_conversion_failures(
        read_table(spark, data_dir, "raw_departures")
    )


def date_loss_kpi_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how monthly KPIs change if ingestion accepts only one date format."""
    return raw_rows.measure_date_loss_impact(
        _read_manifest_listed_rows(spark, data_dir)
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows affected by each known data quality issue."""
    return raw_rows.summarize_data_quality(_read_manifest_listed_rows(spark, data_dir))


def clock_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw time value under the pad, wrap and strict policies."""
    return profiles.compare_clock_policies(
        read_table(spark, data_dir, "interim_flights")
    )


def clock_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw time values whose hour is invalid for a time type."""
    return profiles.profile_clock_ranges(read_table(spark, data_dir, "interim_flights"))


def clock_range_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent past-midnight values in each time column."""
    return profiles.get_past_midnight_examples(
        read_table(spark, data_dir, "interim_flights")
    )


def flight_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean flights per carrier and per origin, most frequent first."""
    clean_df = read_table(spark, data_dir, "interim_flights")
    return profiles.value_counts(clean_df, ["carrier_code", "origin_airport"])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the staging table."""
    return profiles.profile_nulls(read_table(spark, data_dir, "staged_flights"))


def column_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each column constraint of the fact table."""
    return count_rule_violations(read_table(spark, data_dir, "staged_flights"))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the warehouse primary keys and the staging natural key are unique and non-null."""
    return union_all(
        audit_primary_key(read_table(spark, data_dir, name), name, key)
        for name, key in _TABLE_KEYS.items()
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date coverage of the clean, staging and fact tables with the date dimension."""
    stage_profiles = [
        profiles.profile_date_coverage(read_table(spark, data_dir, name), name)
        for name in ("interim_flights", "staged_flights", "flights")
    ]
    date_dim = date_dimension(spark, read_calendar(spark, data_dir))
    return union_all(
        [
            *stage_profiles,
            profiles.profile_date_coverage(date_dim, "calendar", "date_key"),
        ]
    )


def repeated_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and conflicting duplicate flights."""
    return fact.find_duplicate_flights(read_table(spark, data_dir, "flights"))


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with inconsistent times, durations or delay causes, per carrier."""
    return fact.count_inconsistencies(read_table(spark, data_dir, "flights"))


def cancellation_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights whose cancellation flag conflicts with their recorded times, per carrier."""
    return fact.audit_cancellation_flags(read_table(spark, data_dir, "flights"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps per carrier and origin, which may indicate missing exports."""
    return fact.coverage_gaps(
        read_table(spark, data_dir, "flights"), read_calendar(spark, data_dir)
    )
