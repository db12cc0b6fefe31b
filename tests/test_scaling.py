"""Tests that query plans scale to large inputs and that hot keys do not cause task skew."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offblock.audits.fact import find_duplicate_flights
from offblock.catalog import get_all_queries
from offblock.operators import joins
from offblock.operators.clustering import with_z_order
from offblock.operators.joins import fits_broadcast, join_lookup
from offblock.operators.propagation import links, propagate
from offblock.operators.revisions import revision_history
from offblock.operators.skew import find_hot_keys, split_by_hot_keys
from offblock.plans import fact, incremental, publishing
from offblock.rotations.legs import AIRCRAFT_DAY, aircraft_legs, turnarounds
from offblock.schemas import FACT
from offblock.scratch import materialize
from offblock.sources.export_files import read_lines
from offblock.sources.store import range_partition_and_sort, sortable_scans
from offblock.sources.tables import read_table, stream_table
from offblock.streaming import monitors
from tests.building import flight, flights_df, frame, tombstone, write_files
from tests.comparing import collect_sorted
from tests.planning import (
    NO_PARTITION_COALESCING,
    get_max_partition_fraction,
    get_query_plan,
    capture_write_plans,
    get_shuffle_input_operators,
)


@pytest.mark.parametrize(
    ("name", "columns", "filters"),
    [
        ("headline_kpis", "departure_delay_minutes taxi_out_minutes", []),
        (
            "carrier_comparison",
            "carrier_code departure_delay_minutes taxi_out_minutes",
            [],
        ),
        (
            "seasonal_pattern",
            "flight_date departure_delay_minutes",
            ["is_cancelled,0", "flight_date,2026-02-28"],
        ),
        (
            "monthly_trend",
            "flight_date departure_delay_minutes",
            ["is_cancelled,0", "flight_date,2022-01-01"],
        ),
        (
            "hourly_pattern",
            "scheduled_departure_time departure_delay_minutes",
            ["is_cancelled,0"],
        ),
        (
            "delay_percentiles",
            "origin_airport departure_delay_minutes",
            ["is_cancelled,0"],
        ),
        (
            "rolling_airport_punctuality",
            "flight_date origin_airport departure_delay_minutes",
            ["is_cancelled,0"],
        ),
    ],
)
def test_reports_use_column_pruning_pushdown_and_partial_aggregation(
    spark, small_dir, name, columns, filters
):
    report = get_all_queries()[name](spark, small_dir)
    (scan,) = re.findall(
        r"/flights.parquet\]\n(.*?ReadSchema: \S+)",
        get_query_plan(report, "formatted"),
        re.DOTALL,
    )
    assert re.findall(r"[<,](\w+):", scan) == [*columns.split(), "is_cancelled"]
    assert all(predicate in scan for predicate in filters)
    assert get_shuffle_input_operators(report)[-1] == "HashAggregate"


def test_streaming_scan_prunes_unused_columns(spark, small_dir, store):
    query = monitors.airport_delay_windows().start(
        stream_table(spark, small_dir, "flights"), store, "1 second"
    )
    try:
        query.processAllAvailable()
        with redirect_stdout(io.StringIO()) as explain_output:
            query.explain()
    finally:
        query.stop()
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", explain_output.getvalue())
    assert (
        "origin_airport" in columns
        and "tail_number" not in columns
        and "weather" not in columns
    )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {f"f{i}.csv": "line\n" for i in range(1000)}
    )
    lines = read_lines(spark, landing_dir)
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 2
    assert lines.count() == 1000


def test_merge_does_not_shuffle_unchanged_flights(spark, store, monkeypatch):
    plans = capture_write_plans(monkeypatch, "simple")
    with store.update() as update:
        fact.overwrite_fact(update, flights_df(spark, [flight(), flight()]))
        incremental.merge_revisions(
            update, frame(spark, "flight_revisions", [tombstone(1, 2, day=1)])
        )
    unchanged_plan = re.split(r"\n +\+- ", plans[-1].partition("Union")[2])[0]
    assert "LeftAnti" in unchanged_plan and "- Exchange" not in unchanged_plan


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_rows_per_sort_task_are_bounded(spark, store, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("offblock.sources.store.ROWS_PER_SORT", 50, raising=False)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    count = 250 * max(spark.sparkContext.defaultParallelism, 8)

    def get_max_rows_per_task() -> int:
        # All flights are in the same month, so each task writes one file.
        return (
            store.read(FACT)
            .groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    with store.update() as update:
        fact.overwrite_fact(update, materialize(flights_df(spark, [flight()] * count)))
    assert get_max_rows_per_task() <= 100
    tombstones = [tombstone(n, n, day=1) for n in range(1, count, 25)]
    with store.update() as update:
        incremental.merge_revisions(
            update, frame(spark, "flight_revisions", tombstones)
        )
    assert get_max_rows_per_task() <= 100
    assert collect_sorted(store.read(FACT), "flight_id") == [
        (n,) for n in range(1, count + 1) if n % 25 != 1
    ]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_sortable_scans_spreads_dense_files_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("offblock.sources.store.ROWS_PER_SORT", 1000)
    spark.range(4000, numPartitions=4).write.parquet(str(tmp_path), mode="append")
    spark.range(100, numPartitions=1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path), mode="append"
    )
    df = spark.read.parquet(str(tmp_path))
    original_conf = spark.conf.getAll
    with sortable_scans(df):
        assert round(get_max_partition_fraction(df) * 4100) == 1000
    assert spark.conf.getAll == original_conf


def test_compressible_rows_are_not_coalesced_into_one_sort_partition(
    spark, monkeypatch, configure
):
    monkeypatch.setattr("offblock.sources.store.ROWS_PER_SORT", 100)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    configure({"spark.sql.shuffle.partitions": str(2 * num_tasks)})
    assert (
        get_max_partition_fraction(
            range_partition_and_sort(spark.range(100 * num_tasks), F.desc("id"))
        )
        <= 1 / num_tasks
    )


def test_key_lookup_bounds_partition_size_without_broadcast(
    spark, store, monkeypatch, nothing_fits_in_memory
):
    with store.update() as update:
        fact.overwrite_fact(update, materialize(flights_df(spark, [flight()] * 2000)))
    monkeypatch.setattr("offblock.sources.store.ROWS_PER_SORT", 100)
    matched_df = fact.find_flights_by_key(
        store.read(FACT), spark.range(1, 2001).toDF("flight_id"), ["flight_id"]
    ).select("flight_id")
    assert collect_sorted(matched_df) == [(n,) for n in range(1, 2001)]
    assert get_max_partition_fraction(matched_df) < 0.1


def test_fits_broadcast_measures_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert fits_broadcast(spark.range(100)) and fits_broadcast(spark.range(0))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(1).withColumn("text", F.repeat(F.lit("x"), 10_000))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_reduces_skew_and_matches_plain_join(
    spark, configure, nothing_fits_in_memory, how
):
    configure(NO_PARTITION_COALESCING)
    # Two hot keys each account for 40% of the rows; only one of them is in the lookup.
    id_col = F.col("id")
    join_key = (
        F.when(id_col % 5 < 2, -1)
        .when(id_col % 5 < 4, -2)
        .otherwise(F.nullifzero(id_col % 101))
    )
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(-1, 50).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how), *joined_df.columns
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_find_hot_keys_returns_only_frequent_keys(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("key")
    )
    assert collect_sorted(find_hot_keys(df, ["key"])) == [
        (None, pytest.approx(20_000, rel=0.25))
    ]


@pytest.mark.parametrize("copies", [3, 10_000])
def test_only_hot_keys_are_aggregated_before_shuffle(spark, copies):
    second_leg = flight(origin_airport="QBB", scheduled_departure_time="10:00:00")
    other_aircraft_legs = [
        leg | {"tail_number": "T2", "flight_number": 2}
        for leg in (flight(), second_leg)
    ]
    flights = materialize(
        flights_df(spark, [*other_aircraft_legs, flight(), *[second_leg] * copies])
    )
    regular_df, hot_df = split_by_hot_keys(flights, AIRCRAFT_DAY)
    assert (regular_df.count(), hot_df and hot_df.count()) == (
        (6, None) if copies == 3 else (2, 10_001)
    )
    turnarounds_df = turnarounds(aircraft_legs(flights))
    assert get_shuffle_input_operators(turnarounds_df) == (
        ["Project"] if copies == 3 else ["Union", "SortAggregate"]
    )
    assert collect_sorted(turnarounds_df, "flight_id", "previous_flight_id") == [
        (2, 1),
        (4, 3),
    ]
    assert collect_sorted(find_duplicate_flights(flights), "copies", "versions") == [
        (copies, 1)
    ]


def test_taxi_queue_congestion_scans_flights_once(spark, small_dir, monkeypatch):
    plans = capture_write_plans(monkeypatch, "formatted")
    plans.append(
        get_query_plan(
            get_all_queries()["taxi_queue_congestion"](spark, small_dir), "formatted"
        )
    )
    assert "".join(plans).count("/flights.parquet]") == 1


def test_sampling_ranks_only_rows_in_boundary_bin(spark, small_dir):
    plan = get_query_plan(
        get_all_queries()["sampled_on_time_estimate"](spark, small_dir)
    )
    accepted_plan, boundary_plan = plan.partition("Union")[2].split(
        "Window [row_number()"
    )
    assert "- Exchange" not in accepted_plan
    shuffle_input_plan = boundary_plan.partition("- Exchange")[2]
    assert re.search(r"Join \[.*_bin#.*\], \[.*_boundary#", shuffle_input_plan)


def test_propagate_keeps_edges_partitioned_across_iterations(spark, monkeypatch):
    ring_df = spark.range(1000).selectExpr(
        "id AS node", "(id + 1) % 1000 AS next", "DOUBLE(id) AS value"
    )
    plans = capture_write_plans(monkeypatch)
    result_df = propagate(
        ring_df, [links(ring_df, "node", "next", weight=1.0)], times=2
    )
    assert collect_sorted(result_df) == [
        (node, (node - 2) % 1000) for node in range(1000)
    ]
    assert "hashpartitioning(target" in plans[-1] and "Coalesce" not in plans[-1]
    assert len(result_df.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_revision_history_distributes_single_flight_across_partitions(spark, configure):
    configure(NO_PARTITION_COALESCING)
    revisions = spark.range(8000).selectExpr(
        "id AS revision_id",
        "7L AS flight_id",
        "TIMESTAMP_NTZ '2023-06-01' AS revised_at",
        "0 AS is_deleted",
        "INT(id * 3) AS departure_delay_minutes",
    )
    history = revision_history(revisions)
    expected = [(n, n + 1, 3 if n else None, int(n == 7999)) for n in range(8000)]
    assert (
        collect_sorted(
            history, "revision_id", "version_no", "delay_change", "is_current"
        )
        == expected
    )
    assert get_max_partition_fraction(history) < 0.6


def test_clustering_enables_data_skipping_on_each_lookup_column(
    spark, medium_dir, store, configure
):
    configure({**NO_PARTITION_COALESCING, "spark.sql.shuffle.partitions": "128"})
    with store.update() as update:
        publishing.publish_clustered_fact(
            update, read_table(spark, medium_dir, "flights")
        )
    assert collect_sorted(store.read(publishing.CLUSTERED_FACT)) == collect_sorted(
        read_table(spark, medium_dir, "flights")
    )

    files = [
        pq.read_table(file, partitioning=None).to_pandas()
        for file in Path(store.root).rglob("*.parquet")
    ]
    lookup_row = (
        store.read(publishing.CLUSTERED_FACT)
        .where(F.col("flight_date") == date(2023, 5, 10))
        .dropna()
        .first()
    )
    for column in publishing.LOOKUP_COLUMNS:
        counts_and_values = ((len(file), file[column].dropna()) for file in files)
        rows_scanned = sum(
            count
            for count, values in counts_and_values
            if len(values) and values.min() <= lookup_row[column] <= values.max()
        )
        assert rows_scanned < 0.5 * sum(map(len, files)), column


def test_z_order_balances_data_skipping_across_columns(spark):
    digits = {
        column: F.shiftright("id", 4 * index) % 16
        for index, column in enumerate("abcd")
    }
    grid_df = spark.range(16**4, numPartitions=4).withColumns(digits)
    sorted_pdf = (
        with_z_order(grid_df, list(digits), "key")
        .toArrow()
        .to_pandas()
        .sort_values(["key", "id"])
    )
    files = sorted_pdf.reset_index().groupby(lambda position: position // 512)
    for column in digits:
        min_values, max_values = files[column].min(), files[column].max()
        assert (
            max(
                ((min_values <= value) & (value <= max_values)).mean()
                for value in range(16)
            )
            < 0.5
        ), column
