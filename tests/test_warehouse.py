"""Tests for lookups, calendar extension and named queries on a persisted warehouse."""

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offblock.catalog import get_all_queries
from offblock.functions.dates import Calendar
from offblock.plans import extension, fact, incremental, publishing, queries, sql
from offblock.reports.standard import REPORT_LABELS
from offblock.schemas import (
    CLEAN_FLIGHTS,
    DIM_CARRIER,
    DIM_DATE,
    FACT,
    REJECTED_FLIGHTS,
)
from offblock.sources.tables import read_table, read_tables
from tests.building import dimension_dfs, flight, flights_df, frame, tombstone
from tests.comparing import assert_matches_sql, collect_sorted
from tests.planning import (
    NO_PARTITION_COALESCING,
    get_query_plan,
    count_rows_in_new_files,
)


def build_warehouse(store, calendar: Calendar, flights: list[dict]) -> None:
    with store.update() as update:
        extension.publish_star(
            update,
            flights_df(store.spark, flights),
            *dimension_dfs(store.spark),
            calendar,
        )
        publishing.publish_reports(
            update, update.read(FACT), update.read(DIM_CARRIER), calendar
        )


def extend(store, end_date: date) -> int:
    with store.update() as update:
        return extension.extend_calendar(update, end_date)


def test_named_queries_use_warehouse_calendar(spark, store):
    flight_dates = [date(year, 6, 1) for year in range(2024, 2029)]
    build_warehouse(
        store,
        Calendar(date(2024, 1, 1), date(2028, 6, 30)),
        [flight(flight_date=day) for day in flight_dates],
    )

    def run_query(name: str):
        return get_all_queries()[name](spark, store.root)

    for name in REPORT_LABELS:
        assert collect_sorted(run_query(name)) == collect_sorted(store.read(name))
    years = collect_sorted(run_query("annual_kpis"), "year_num", "is_partial_year")
    assert years == [(day.year, day.year == 2028) for day in flight_dates]
    assert collect_sorted(
        run_query("kpi_cube").where("slice_id = 15"), "total_flights"
    ) == [(5,)]
    expected_counts = {
        "dashboard_star_view": 5,
        "coverage_gaps": 4,
        "validate_foreign_keys": 0,
        "build_dimensions": 1643,
    }
    assert {
        name: run_query(name).count() for name in expected_counts
    } == expected_counts


def test_extend_calendar_backfills_only_flights_rejected_for_their_date(spark, store):
    november = date(2023, 11, 30)
    december = date(2023, 12, 31)
    still_rejected = [
        flight(flight_date=december, carrier_code="??"),
        flight(flight_date=date(2024, 1, 1)),
    ]
    flights = [
        flight(flight_date=november),
        flight(flight_date=december, departure_delay_minutes=20),
        *still_rejected,
    ]
    build_warehouse(
        store,
        Calendar(date(2023, 1, 1), november),
        [*flights, flight(flight_date=december)],
    )
    with store.update() as update:
        incremental.merge_revisions(
            update, frame(spark, "flight_revisions", [tombstone(1, 5, day=1)])
        )

    assert extend(store, december) == count_rows_in_new_files(store, FACT) == 1
    assert collect_sorted(store.read(FACT), "flight_id", "revision_id") == [
        (1, None),
        (2, None),
    ]
    assert collect_sorted(store.read(REJECTED_FLIGHTS), "flight_id", "reasons") == [
        (3, "fk_flights_carrier"),
        (4, "fk_flights_date"),
        (5, "superseded"),
    ]
    assert collect_sorted(store.read(DIM_DATE), "is_partial_year") == [(0,)] * 365
    assert collect_sorted(store.read("monthly_trend"), "month_num") == [(11,), (12,)]
    assert collect_sorted(extension.monthly_admissions(store.snapshot()))[-3:] == [
        (date(2023, 10, 1), 0, 0, 0, 0, None, None),
        (date(2023, 11, 1), 0, 1, 0, 0, 0.0, 100.0),
        (date(2023, 12, 1), 0, 1, 1, 2, 20.0, 0.0),
    ]

    previous_snapshot = store.snapshot()
    assert extend(store, december) == 0
    assert all(
        store.snapshot().entries(name) == previous_snapshot.entries(name)
        for name in previous_snapshot.names()
    )
    with pytest.raises(ValueError, match="already runs until"):
        extend(store, november)


def test_lookups_prune_partitions_and_skip_files_after_merge(
    spark, medium_dir, store, configure
):
    remapped_date = F.make_date(
        F.lit(2024),
        6 + F.month("flight_date") % 2,
        F.least(F.day("flight_date"), F.lit(30)),
    )
    tables = read_tables(spark, medium_dir, "flights", "flight_revisions")
    base_df, revisions_df = (
        df.withColumn("flight_date", remapped_date) for df in tables
    )
    configure({**NO_PARTITION_COALESCING, "spark.sql.files.maxRecordsPerFile": "150"})
    with store.update() as update:
        fact.overwrite_fact(update, base_df)
        incremental.merge_revisions(update, revisions_df.where("revision_id % 20 = 0"))
    snapshot = store.snapshot()

    july_df = fact.find_flights(snapshot, days=(date(2024, 7, 1), date(2024, 7, 31)))
    assert {path.split("/")[-2] for path in july_df.inputFiles()} == {"part=202407"}
    file_dfs = [
        pq.ParquetFile(urlparse(url).path).read().to_pandas()
        for url in snapshot.read(FACT).inputFiles()
    ]
    first_flight = base_df.orderBy("flight_id").first()
    for filter_name, column, lower, upper in [
        (
            "carrier",
            "carrier_code",
            first_flight.carrier_code,
            first_flight.carrier_code,
        ),
        (
            "destination",
            "destination_airport",
            first_flight.destination_airport,
            first_flight.destination_airport,
        ),
        ("least_delay", "departure_delay_minutes", 180, 2**31),
    ]:
        assert f"({column},{lower})" in get_query_plan(
            fact.find_flights(snapshot, **{filter_name: lower}), "formatted"
        )
        rows_scanned = sum(
            len(pdf)
            for pdf in file_dfs
            if pdf[column].min() <= upper and pdf[column].max() >= lower
        )
        assert rows_scanned < 0.4 * sum(map(len, file_dfs)), filter_name


def test_rerunning_recovery_keeps_each_raw_row_in_exactly_one_table(
    spark, awkward_dir, store
):
    for _ in range(2):
        outcomes_df = queries.recover_quarantined_rows(spark, awkward_dir, store.root)
    assert_matches_sql(outcomes_df, sql.RECOVER_QUARANTINED_ROWS, awkward_dir)
    keys_per_table = [
        collect_sorted(store.read(name), "file_name", "row_no")
        for name in (CLEAN_FLIGHTS, "dropped_rows")
    ]
    assert sorted(sum(keys_per_table, [])) == collect_sorted(
        read_table(spark, awkward_dir, "raw_departures"), "file_name", "row_no"
    )
