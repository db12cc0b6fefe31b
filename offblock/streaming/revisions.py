"""Streaming jobs for a revision feed with out-of-order and duplicate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.revisions import is_tombstone
from offblock.operators.totals import sums
from offblock.plans.upserts import (
    append_with_compaction,
    insert_if_absent,
    upsert_latest_revisions,
)
from offblock.sources.store import Store, Transaction
from offblock.streaming.job import StreamJob

LATEST_REVISIONS = "latest_revisions"
SEEN_REVISIONS = "seen_revisions"
REVISION_LATENESS = "revision_lateness"

# Inclusive upper bound of each bucket, in days from flight to revision; longer lags go in `later`.
LAG_BUCKETS = {"within_day": 1, "within_week": 7, "within_month": 30}

_LATENESS_KEY = "revised_date", "lag_band"


def latest_state_job() -> StreamJob:
    """Build a job that upserts the latest revision of each flight, including tombstones."""
    return StreamJob(
        LATEST_REVISIONS,
        lambda txn, batch: upsert_latest_revisions(txn, LATEST_REVISIONS, batch),
    )


def _lag_bucket(lag_days: Column) -> Column:
    bucket = F.when(lag_days.isNull(), "unknown")
    for name, max_days in LAG_BUCKETS.items():
        bucket = bucket.when(lag_days <= max_days, name)
    return bucket.otherwise("later")


def lateness_job() -> StreamJob:
    """Build a job that deduplicates revisions and counts them by revision date and lag bucket."""

    def prepare(revisions: DataFrame) -> DataFrame:
        revised_date = F.col("revised_at").cast("date")
        bucket = _lag_bucket(F.datediff(revised_date, "flight_date"))
        return revisions.select(
            "revision_id",
            revised_date.alias("revised_date"),
            bucket.alias("lag_band"),
            "is_deleted",
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        counts = (
            insert_if_absent(txn, SEEN_REVISIONS, batch, "revision_id")
            .groupBy(*_LATENESS_KEY)
            .agg(
                F.count("*").alias("revisions"),
                F.count_if(is_tombstone()).alias("withdrawals"),
            )
        )
        append_with_compaction(txn, REVISION_LATENESS, counts, _sum_lateness_counts)

    return StreamJob(REVISION_LATENESS, process_batch, prepare)


def read_lateness(store: Store) -> DataFrame:
    """Return running revision and withdrawal counts by revision date and lag bucket."""
    return _sum_lateness_counts(store.read(REVISION_LATENESS))


def _sum_lateness_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_LATENESS_KEY).agg(*sums("revisions", "withdrawals"))
