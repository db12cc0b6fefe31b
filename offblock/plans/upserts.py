"""Incremental table writes whose cost scales with the size of the change, not the table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import broadcast_if_small
from offblock.operators.revisions import REVISION_ORDER, latest_revisions
from offblock.scratch import materialize
from offblock.sources.store import Transaction, range_partition_and_sort, source_file

# Compaction fan-in: the number of table entries merged into one at each tier.
PIECES_PER_MERGE = 16

# Caps write amplification: one revision makes `upsert_latest_revisions` rewrite at most two files of this size.
REVISIONS_PER_FILE = 100_000


def id_range_filter(df: DataFrame, key: str) -> Column:
    """Build a min/max predicate on the keys in `df`, so Parquet can skip files outside that range."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key)


def append_with_compaction(
    txn: Transaction,
    table: str,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append rows to a table as a new entry, with periodic tiered compaction.

    The append leaves existing data untouched. When a tier fills up, its entries are compacted with `merge_fn`.
    After n batches the table has O(log n) entries, and each row has been rewritten O(log n) times.
    """
    batch_count = (txn.note(table) or 0) + 1
    txn.append(table, df)
    tier_writes = batch_count
    while tier_writes % PIECES_PER_MERGE == 0:
        latest_entries = txn.entries(table)[-PIECES_PER_MERGE:]
        txn.exchange(
            table, latest_entries, merge_fn(txn.read_entries(table, latest_entries))
        )
        tier_writes //= PIECES_PER_MERGE
    txn.set_note(table, batch_count)


def insert_if_absent(
    txn: Transaction, table: str, df: DataFrame, key: str
) -> DataFrame:
    """Drop duplicate rows, insert those whose key is not in the table, and return the inserted rows."""
    new_rows = materialize(df.distinct())
    if table in txn:
        existing = txn.read(table).filter(id_range_filter(new_rows, key))
        new_rows = materialize(
            new_rows.join(existing, key, "left_anti").select(*df.columns)
        )
    append_with_compaction(
        txn,
        table,
        new_rows,
        lambda entries_df: range_partition_and_sort(entries_df, key),
    )
    return new_rows


def upsert_latest_revisions(
    txn: Transaction, table: str, revisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest revision of each flight and return the upserted and superseded rows.

    Tombstones are stored like any other revision, so an older correction cannot restore a deleted flight. Only
    files containing a superseded revision are rewritten, plus the newest file to avoid accumulating small files.
    """
    latest = materialize(latest_revisions(revisions))
    if table not in txn:
        txn.exchange(
            table, [], range_partition_and_sort(latest, "flight_id"), REVISIONS_PER_FILE
        )
        return latest, latest.limit(0)

    version = F.struct(*REVISION_ORDER)
    existing = txn.read(table).filter(id_range_filter(latest, "flight_id"))
    joined = latest.join(
        existing.select("flight_id", version.alias("stored"), source_file()),
        "flight_id",
        "left",
    )
    upserts = materialize(
        joined.filter(F.isnull("stored") | (version > F.col("stored"))).drop("stored")
    )
    target_files = {
        *upserts.agg(F.collect_set("source_file")).first()[0],
        *txn.entries(table)[-1:],
    }
    upserts = upserts.drop("source_file")
    target_rows = txn.read_entries(table, target_files)
    upsert_ids = broadcast_if_small(upserts.select("flight_id"))
    merged = target_rows.join(upsert_ids, "flight_id", "left_anti").unionByName(upserts)
    txn.exchange(
        table,
        target_files,
        range_partition_and_sort(merged, "flight_id"),
        REVISIONS_PER_FILE,
    )
    return upserts, target_rows.join(upsert_ids, "flight_id", "left_semi")
