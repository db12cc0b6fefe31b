"""Recover rows quarantined because of a year-first date or a file missing from the manifest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators import cleaning
from offblock.operators.joins import join_lookup
from offblock.plans.ingest import DROPPED_ROWS
from offblock.schemas import CLEAN_FLIGHTS, EXPORT_COLUMNS, FLIGHT_COLUMNS
from offblock.scratch import materialize_split
from offblock.sources.store import Snapshot, Transaction

RECOVERED_ROWS = "recovered_rows"


def recover_dropped_rows(txn: Transaction, manifest: DataFrame) -> int:
    """Reprocess quarantined rows and move the valid ones to the clean flights table; return the recovered count.

    Year-first dates are accepted, and files missing from the manifest take their origin from the
    file name. Rows that still fail stay quarantined with their raw fields and remaining reasons.
    Both tables are committed atomically and the source files are not reread, so a retry cannot
    lose or duplicate rows.
    """
    raw = txn.read(DROPPED_ROWS).drop("reasons")
    lineage_columns = raw.drop(*EXPORT_COLUMNS).columns
    joined = join_lookup(
        raw, manifest, ["file_name"], "left", spread_by=lineage_columns
    )
    with_origin = joined.withColumn(
        "origin_airport",
        F.coalesce("origin_airport", cleaning.extract_origin_from_name()),
    )
    quarantined, recovered = materialize_split(
        cleaning.convert_rows(with_origin, accept_year_first=True),
        cleaning.is_dropped(),
    )
    txn.replace(DROPPED_ROWS, cleaning.dropped_rows(quarantined, lineage_columns))
    txn.append(CLEAN_FLIGHTS, recovered.select(txn.read(CLEAN_FLIGHTS).columns))
    txn.append(RECOVERED_ROWS, recovered.select(lineage_columns))
    return recovered.count()


def recovery_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each reprocessed row as `recovered` (with flight columns) or `held` (with rejection reasons).

    The clean flights table must include the source file and row number columns.
    """
    keys = snapshot.read(RECOVERED_ROWS)
    flights = snapshot.read(CLEAN_FLIGHTS).join(keys, keys.columns, "left_semi")
    recovered = flights.withColumn("outcome", F.lit("recovered"))
    quarantined = snapshot.read(DROPPED_ROWS).select(
        *keys.columns, F.lit("held").alias("outcome"), "reasons"
    )
    return quarantined.unionByName(recovered, allowMissingColumns=True).select(
        *quarantined.columns, *FLIGHT_COLUMNS
    )
