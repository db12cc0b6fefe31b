"""File-level export audits for manifest coverage, file names and headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag, concat_true_condition_names
from offblock.operators.cleaning import extract_origin_from_name
from offblock.operators.exports import find_headers, header_positions
from offblock.operators.joins import join_lookup
from offblock.schemas import EXPORT_HEADERS
from offblock.scratch import materialize


def locate_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number (if any), total line count and line count after the header."""
    headers = materialize(find_headers(lines).drop("headings"))
    joined_df = join_lookup(lines, headers, ["file_name"], spread_by=["line_no"])
    data_line_count = F.count_if(F.col("line_no") > F.col("header_line"))
    return joined_df.groupBy("file_name", "header_line").agg(
        F.count("*").alias("line_count"),
        F.when(F.isnotnull("header_line"), data_line_count).alias("lines_after"),
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Detect missing, extra and reordered columns in each file's header."""
    positions = header_positions()
    missing_cols = concat_true_condition_names(
        {column: position == 0 for column, position in positions.items()}, "|"
    )
    extra_headings = F.filter(
        "headings", lambda heading: ~heading.isin(*EXPORT_HEADERS.values())
    )
    matched_positions = F.array_remove(F.array(*positions.values()), 0)
    return (
        find_headers(lines)
        .dropna(subset="header_line")
        .select(
            "file_name",
            F.array_size("headings").alias("heading_count"),
            missing_cols.alias("missing_columns"),
            F.array_join(extra_headings, "|").alias("extra_headings"),
            as_flag(matched_positions != F.sort_array(matched_positions)).alias(
                "is_reordered"
            ),
        )
    )


def audit_manifest_coverage(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile landed files with the manifest, marking each as `arrived`, `missing` or `unlisted`."""
    status = (
        F.when(F.isnull("size_bytes"), "missing")
        .when(F.isnull("origin_airport"), "unlisted")
        .otherwise("arrived")
    )
    joined_df = manifest.join(files, "file_name", "full")
    return joined_df.select(
        "file_name", status.alias("status"), "origin_airport", "size_bytes"
    )


def reconcile_origins(raw_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile the origin in each file name with the manifest, which takes precedence on conflict."""
    files = raw_df.groupBy("file_name").count().join(manifest, "file_name", "left")
    name_origin = extract_origin_from_name()
    manifest_origin = F.col("origin_airport")
    return files.select(
        "file_name",
        name_origin.alias("name_origin"),
        manifest_origin.alias("manifest_origin"),
        F.coalesce(manifest_origin, name_origin).alias("origin_airport"),
        as_flag(name_origin != manifest_origin).alias("is_conflict"),
        F.col("count").alias("raw_rows"),
    )
