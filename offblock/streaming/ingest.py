"""Streaming ingestion of export files and data quality monitoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag
from offblock.operators.cleaning import convert_rows, failed_to_convert, ingest_report
from offblock.operators.totals import sums
from offblock.plans.ingest import (
    convert_exports,
    file_statuses,
    write_converted,
    warn_of_skipped_files,
)
from offblock.plans.upserts import append_with_compaction
from offblock.sources.export_files import number_lines
from offblock.sources.store import Store, Transaction
from offblock.streaming.job import StreamJob

LANDED_FLIGHTS = "landed_flights"
LANDED_FILES = "landed_files"
LANDED_DROPPED_ROWS = "landed_dropped_rows"
QUALITY_COUNTERS = "quality_counters"


def export_ingest_job(
    read_manifest: Callable[[], DataFrame], accept_year_first: bool = False
) -> StreamJob:
    """Build a job that reads `export_files.stream_lines` and appends clean flights with their source file name.

    Each file's status, counters and dropped rows are committed in the same transaction as its flights.
    Files must arrive atomically, for example by a rename into the landing directory, and must
    already be listed in the manifest, which is reloaded for every micro-batch.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        lines = number_lines(batch, even_out=True)
        landed_files = file_statuses(lines, read_manifest()).filter(
            F.col("status") != "absent"
        )
        converted, files = convert_exports(lines, landed_files, accept_year_first)
        outcomes = write_converted(
            txn,
            converted,
            LANDED_FLIGHTS,
            LANDED_DROPPED_ROWS,
            ["file_name"],
            append=True,
        )
        append_with_compaction(
            txn,
            LANDED_FILES,
            ingest_report(outcomes, files),
            lambda df: df.hint("rebalance"),
        )
        warn_of_skipped_files(files)

    return StreamJob(LANDED_FLIGHTS, process_batch)


def quality_counters() -> StreamJob:
    """Build a job that counts raw rows, date parse failures and unusable rows per file."""

    def prepare(raw: DataFrame) -> DataFrame:
        return convert_rows(raw).select(
            "file_name",
            F.lit(1).alias("raw_rows"),
            as_flag(failed_to_convert("flight_date")).alias("date_parse_failures"),
            as_flag(~F.col("is_clean")).alias("unusable_rows"),
        )

    def process_batch(txn: Transaction, counters: DataFrame) -> None:
        append_with_compaction(
            txn, QUALITY_COUNTERS, _sum_by_file(counters), _sum_by_file
        )

    return StreamJob(QUALITY_COUNTERS, process_batch, prepare)


def read_quality_alerts(store: Store, max_failed_pct: float = 1) -> DataFrame:
    """Return running counters per file, flagging date parse failure rates above `max_failed_pct`.

    An alert can clear as more of the file's rows arrive.
    """
    exceeds_threshold = (
        F.col("date_parse_failures") * 100 > F.col("raw_rows") * max_failed_pct
    )
    return _sum_by_file(store.read(QUALITY_COUNTERS)).withColumn(
        "is_alert", as_flag(exceeds_threshold)
    )


def _sum_by_file(counters: DataFrame) -> DataFrame:
    return counters.groupBy("file_name").agg(
        *sums("raw_rows", "date_parse_failures", "unusable_rows")
    )
