"""Ingest export files into clean flights, recording the outcome of every file and row."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from offblock.operators import cleaning
from offblock.operators.exports import parse_export_rows, find_headers
from offblock.operators.totals import sums
from offblock.schemas import CLEAN_FLIGHTS, FLIGHT_COLUMNS
from offblock.scratch import materialize
from offblock.sources.export_files import has_readable_name, list_file_names, read_lines
from offblock.sources.store import SET_ASIDE, Transaction

log = logging.getLogger(__name__)

DROPPED_ROWS = "dropped_rows"
INGEST_REPORT = "ingest_report"


def file_statuses(
    lines: DataFrame, manifest: DataFrame, file_names: DataFrame | None = None
) -> DataFrame:
    """Return the origin, header and `status` of every file that has landed or is in the manifest.

    Landed files are taken from `file_names` if given, otherwise from `lines`. Only files with status
    `read` produce rows; the other statuses are `unlisted`, `absent`, `unreadable_name` and `no_header`.
    """
    headers = find_headers(lines)
    landed = (
        headers if file_names is None else file_names.join(headers, "file_name", "left")
    ).withColumn("landed", F.lit(True))
    status = (
        F.when(F.isnull("origin_airport"), "unlisted")
        .when(F.isnull("landed"), "absent")
        .when(F.isnotnull("header_line"), "read")
        .when(has_readable_name(F.col("file_name")), "no_header")
        .otherwise("unreadable_name")
    )
    return (
        manifest.join(landed, "file_name", "full")
        .withColumn("status", status)
        .drop("landed")
    )


def convert_exports(
    lines: DataFrame, files: DataFrame, accept_year_first: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse and convert the rows of `files` (from `file_statuses`); return them and each file's origin and status."""
    files = materialize(files)
    raw_rows = parse_export_rows(
        lines, files.filter(F.col("status") == "read").drop("status")
    )
    return cleaning.convert_rows(raw_rows, accept_year_first), files.select(
        "file_name", "origin_airport", "status"
    )


def convert_folder(
    folder: str, manifest: DataFrame, accept_year_first: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Run `convert_exports` on a folder, reading only files in the manifest and logging skipped files."""
    file_names = list_file_names(manifest.sparkSession, folder)
    # Safe to collect: the result is no larger than the directory listing above.
    unlisted = [
        file.file_name
        for file in file_names.join(manifest, "file_name", "left_anti").collect()
    ]
    lines = read_lines(manifest.sparkSession, folder, skipping=unlisted)
    converted, files = convert_exports(
        lines, file_statuses(lines, manifest, file_names), accept_year_first
    )
    warn_of_skipped_files(files)
    return converted, files


def write_converted(
    txn: Transaction,
    converted: DataFrame,
    clean_table: str,
    dropped_table: str,
    keep: Sequence[str] = (),
    append: bool = False,
) -> DataFrame:
    """Write each converted row to either `clean_table` or `dropped_table`; return their `row_outcome_columns`."""
    lineage_columns = converted.drop(*FLIGHT_COLUMNS, "raw", "is_clean").columns
    dropped_row = F.when(
        cleaning.is_dropped(), F.struct(*cleaning.dropped_row_columns(lineage_columns))
    )
    # observe() breaks up whole-stage codegen. A single generated method would be too large for the JVM to compile.
    parsed = converted.observe("parsed", F.count("*"))
    output_columns = dict.fromkeys([*FLIGHT_COLUMNS, "file_name", *keep])
    rows = parsed.select(
        *output_columns, *cleaning.row_outcome_columns(), dropped_row.alias(SET_ASIDE)
    )
    return txn.replace_split(
        clean_table, [*keep, *FLIGHT_COLUMNS], dropped_table, rows, append
    )


def clean_exports(
    txn: Transaction, folder: str, manifest: DataFrame, accept_year_first: bool = False
) -> dict[str, int]:
    """Overwrite the clean flights table from a folder of exports; return the ingest counter totals.

    Also writes the dropped rows with their rejection reasons, and an ingest report with the status
    and counters of every file that has landed or is in the manifest.
    """
    converted, files = convert_folder(folder, manifest, accept_year_first)
    outcomes = write_converted(txn, converted, CLEAN_FLIGHTS, DROPPED_ROWS)
    observation = Observation()
    report = cleaning.ingest_report(outcomes, files)
    txn.replace(
        INGEST_REPORT, report.observe(observation, *sums(*cleaning.INGEST_COUNTERS))
    )
    totals = {counter: total or 0 for counter, total in observation.get.items()}
    log.info("cleaned %s: %s", folder, totals)
    return totals


def warn_of_skipped_files(files: DataFrame) -> None:
    """Log a warning for each skipped file, followed by the total count."""
    skipped_count = 0
    for file in files.filter(F.col("status") != "read").toLocalIterator():
        log.warning("skipped %s: %s", file.file_name, file.status)
        skipped_count += 1
    if skipped_count:
        log.warning("files skipped in all: %d", skipped_count)
