"""Test that revisions and reloads apply each change once and leave unrelated data untouched."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from offblock.operators.totals import STANDARD_KPIS
from offblock.plans import fact, incremental, publishing, sql, upserts
from offblock.plans.incremental import MergeCounts
from offblock.schemas import APPLIED_REVISIONS, CLUSTERED_FACT, FACT, FLIGHT_COLUMNS
from offblock.sources.tables import read_tables
from tests.building import correction, flight, flights_df, frame, tombstone
from tests.comparing import assert_matches_sql, collect_sorted
from tests.planning import count_rows_in_new_files
from tests.settings import configured

JANUARY, FEBRUARY, MARCH, APRIL = (date(2023, month, 5) for month in (1, 2, 3, 4))


@pytest.fixture
def three_months(spark, store):
    """Return a store with flights 1, 2 and 3 in January, February and March, respectively."""
    flights = flights_df(
        spark, [flight(flight_date=day) for day in (JANUARY, FEBRUARY, MARCH)]
    )
    with store.update() as update:
        fact.overwrite_fact(update, flights)
    return store


def merge(store, *revisions: dict) -> MergeCounts:
    with store.update() as update:
        return incremental.merge_revisions(
            update, frame(store.spark, "flight_revisions", list(revisions))
        )


def reload(store, *flights: dict) -> None:
    with store.update() as update:
        incremental.reload_slices(
            update, frame(store.spark, "staged_flights", list(flights))
        )


def test_merge_rewrites_only_affected_month_partitions(three_months):
    store = three_months
    january_paths = three_months.snapshot().paths(FACT, [202301])
    revisions = [
        correction(1, 2, day=1, flight_date=APRIL, scheduled_departure_time="21:00:00"),
        tombstone(2, 3, day=1),
        correction(3, 9, day=1, flight_date=APRIL),
        tombstone(4, 77, day=1),
        correction(5, 1, day=1, carrier_code=None),
    ]
    assert merge(store, *revisions) == MergeCounts(inserted=1, updated=1, deleted=1)
    assert merge(store, *revisions) == MergeCounts(inserted=0, updated=0, deleted=0)
    assert collect_sorted(
        store.read(FACT), "flight_id", "flight_month", "departure_hour", "revision_id"
    ) == [
        (1, 1, 8, None),
        (2, 4, 21, 1),
        (9, 4, 8, 3),
    ]
    assert store.snapshot().paths(FACT, [202301, 202302, 202303]) == january_paths
    rejected_df = store.read(incremental.REJECTED_REVISIONS)
    assert collect_sorted(rejected_df, "revision_id", "reasons") == [
        (5, "carrier_code:not_null")
    ]


def test_only_newer_correction_reinserts_deleted_flight(three_months):
    assert merge(three_months, tombstone(1, 2, day=10)).deleted == 1
    assert merge(three_months, correction(2, 2, day=9)).inserted == 0
    assert merge(three_months, correction(3, 2, day=10)).inserted == 1


def test_correction_with_malformed_time_is_merged_with_null_hour(three_months):
    assert (
        merge(
            three_months, correction(1, 2, day=1, scheduled_departure_time="8:05")
        ).updated
        == 1
    )
    assert collect_sorted(three_months.read(FACT), "flight_id", "departure_hour") == [
        (1, 8),
        (2, None),
        (3, 8),
    ]


def test_interrupted_merge_can_be_retried(spark, three_months):
    revisions = frame(spark, "flight_revisions", [tombstone(1, 2, day=1)])
    with pytest.raises(InterruptedError), three_months.update() as update:
        incremental.merge_revisions(update, revisions)
        raise InterruptedError
    assert three_months.read(FACT).count() == 3
    assert merge(three_months, tombstone(1, 2, day=1)).deleted == 1


def test_handles_out_of_order_and_replayed_revision_batches(spark, awkward_dir, store):
    flights, revisions = read_tables(spark, awkward_dir, "flights", "flight_revisions")
    with store.update() as update:
        fact.overwrite_fact(update, flights)
        incremental.build_summary(update, flights)
    for batch_id in 2, 0, 1, 0:
        batch_df = revisions.filter(F.col("revision_id") % 3 == batch_id)
        with store.update() as update:
            incremental.merge_revisions(update, batch_df)
            incremental.refresh_summary(update, flights, batch_df)
    merged_df = store.read(FACT).select("flight_id", *FLIGHT_COLUMNS, "revision_id")
    assert_matches_sql(merged_df, sql.MERGE_FLIGHT_REVISIONS, awkward_dir)
    summary_df = store.read(incremental.MONTHLY_SUMMARY).select(
        *incremental.SUMMARY_KEY, *STANDARD_KPIS
    )
    assert_matches_sql(summary_df, sql.REFRESH_MONTHLY_SUMMARY, awkward_dir)


def test_reload_preserves_other_flights_and_never_reuses_ids(three_months):
    store = three_months
    merge(store, tombstone(1, 3, day=1))
    january_paths = store.snapshot().paths(FACT, [202301])
    staged_flights = [
        flight(flight_date=FEBRUARY, carrier_code="X1", flight_number=7),
        flight(flight_date=JANUARY, is_cancelled=2),
    ]
    reload(store, *staged_flights)
    assert collect_sorted(store.read(FACT), "flight_id", "flight_number") == [
        (1, 100),
        (2, 100),
        (4, 7),
    ]
    reload(
        store, *staged_flights, flight(flight_date=date(2023, 2, 28), flight_number=8)
    )
    assert collect_sorted(store.read(FACT), "flight_number") == [(7,), (8,), (100,)]
    assert collect_sorted(store.read(FACT), "flight_id") == [(1,), (5,), (6,)]
    assert store.snapshot().paths(FACT, [202301]) == january_paths
    assert collect_sorted(store.read(incremental.REJECTED_DOWNLOAD), "reasons") == [
        ("is_cancelled:zero_or_one",)
    ]


@pytest.fixture
def ten_files(spark, store):
    """Return a store with one month of flights, split into one ten-row file per carrier (C0 to C9)."""
    flights = flights_df(
        spark, [flight(carrier_code=f"C{n // 10}") for n in range(100)]
    )
    with configured(
        spark, {"spark.sql.files.maxRecordsPerFile": "10"}
    ), store.update() as update:
        fact.overwrite_fact(update, flights)
    return store


def test_single_delete_rewrites_one_file(ten_files):
    merge(ten_files, tombstone(1, 42, day=1))
    assert (count_rows_in_new_files(ten_files, FACT), ten_files.read(FACT).count()) == (
        9,
        99,
    )


def test_slice_reload_rewrites_only_affected_files(ten_files):
    reload(
        ten_files,
        flight(carrier_code="C3"),
        flight(carrier_code="C4", origin_airport="QCC"),
    )
    assert (count_rows_in_new_files(ten_files, FACT), ten_files.read(FACT).count()) == (
        2,
        92,
    )


def test_single_revision_rewrites_small_subset_of_applied_revisions(
    ten_files, monkeypatch
):
    monkeypatch.setattr(upserts, "REVISIONS_PER_FILE", 10)
    merge(ten_files, *(correction(n, n, day=1) for n in range(1, 93)))
    merge(ten_files, correction(100, 15, day=2))
    assert (
        count_rows_in_new_files(ten_files, APPLIED_REVISIONS),
        ten_files.read(APPLIED_REVISIONS).count(),
    ) == (12, 92)


def test_single_delete_rewrites_one_month_of_summary(spark, store):
    days = [JANUARY, FEBRUARY, MARCH] * 2
    flights = flights_df(
        spark,
        [flight(flight_date=day, carrier_code=code) for day in days for code in "QX"],
    )
    with store.update() as update:
        incremental.build_summary(update, flights)
    with store.update() as update:
        incremental.refresh_summary(
            update, flights, frame(spark, "flight_revisions", [tombstone(1, 3, day=1)])
        )
    assert count_rows_in_new_files(store, incremental.MONTHLY_SUMMARY) == 2
    assert (
        collect_sorted(store.read(incremental.MONTHLY_SUMMARY), "total_flights")
        == [(1,)] + [(2,)] * 5
    )


def test_clustered_fact_is_dropped_when_flights_change(three_months):
    with three_months.update() as update:
        publishing.publish_clustered_fact(update, update.read(FACT))
    merge(three_months, tombstone(1, 2, day=1))
    assert CLUSTERED_FACT not in three_months.snapshot()
