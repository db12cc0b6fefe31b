"""Test sample sizes, sampling uniformity and sketch error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offblock.estimates import queries, sketches
from offblock.operators import sampling
from offblock.operators.sampling import (
    capped_sample,
    proportional_sample,
    stratified_sample,
)
from offblock.plans import publishing
from offblock.plans.queries import export_carrier_sample
from offblock.sources.csv_files import read_csv_with_header
from offblock.sources.tables import read_table
from tests.comparing import collect_sorted, run_sql


def query_values_by_key(sql: str, data_dir: str) -> dict[tuple, object]:
    """Run a query and return its last column, keyed by a tuple of the other columns."""
    return {row[:-1]: row[-1] for row in run_sql(sql, data_dir)[1]}


def test_carrier_sample_is_capped_at_250_rows_per_carrier(spark, data_dir, store):
    clean_rows = collect_sorted(read_table(spark, data_dir, "interim_flights"))
    sample = collect_sorted(export_carrier_sample(spark, data_dir, store.root))
    expected_sizes = {
        carrier: min(count, 250)
        for carrier, count in Counter(row[0] for row in clean_rows).items()
    }
    assert (
        Counter(row[0] for row in sample)
        == expected_sizes
        == dict(store.read(publishing.SAMPLE_SIZES).collect())
    )
    assert Counter(sample) <= Counter(clean_rows)


def test_exported_csv_matches_sample(spark, medium_dir, store):
    sample_df = export_carrier_sample(spark, medium_dir, store.root)
    (csv_dir,) = store.snapshot().paths(publishing.SAMPLE_CSV)
    assert collect_sorted(
        read_csv_with_header(spark, csv_dir, sample_df.schema)
    ) == collect_sorted(sample_df)


def test_proportional_sample_fills_every_quota(spark, data_dir):
    flights = collect_sorted(read_table(spark, data_dir, "flights"))
    sample = collect_sorted(queries.proportional_sample(spark, data_dir))
    carrier_counts = Counter(row[1] for row in flights)
    quotas = {
        carrier: min(-(-1000 * count // len(flights)), count)
        for carrier, count in carrier_counts.items()
    }
    assert Counter(row[1] for row in sample) == quotas
    assert Counter(sample) <= Counter(flights)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: capped_sample(df.drop("flight_id"), "carrier_code", 20, seed),
        lambda df, seed: proportional_sample(
            df, "carrier_code", "flight_id", 200, seed
        ),
    ],
)
def test_samples_depend_on_seed_but_not_order_or_partitioning(spark, awkward_dir, draw):
    flights = read_table(spark, awkward_dir, "flights")
    sample = collect_sorted(draw(flights, 42))
    assert (
        collect_sorted(draw(flights.orderBy(F.desc("flight_id")).repartition(7), 42))
        == sample
    )
    assert collect_sorted(draw(flights, 43)) != sample


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    # Each of the 200 groups has 100 identical rows, 50 duplicate pairs and 100 unique rows.
    position = F.col("id") % 300
    value = (
        F.when(position < 100, 0)
        .when(position < 200, position - position % 2)
        .otherwise(position)
    )
    df = spark.range(60_000).select(
        F.floor(F.col("id") / 300).alias("group"), value.alias("value")
    )
    sample_counts = Counter(collect_sorted(capped_sample(df, "group", 30)))
    category_counts = Counter(value // 100 for _, value in sample_counts.elements())
    assert category_counts == pytest.approx({0: 2000, 1: 2000, 2: 2000}, abs=140)
    complete_pair_count = sum(
        count == 2 for (_, value), count in sample_counts.items() if value // 100 == 1
    )
    assert complete_pair_count == pytest.approx(
        200 * 50 * (30 / 300) * (29 / 299), abs=37
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(
    spark, monkeypatch, nothing_fits_in_memory
):
    monkeypatch.setattr(sampling, "_BIN_BITS", 3)
    df = spark.range(3000).withColumn("group", F.nullifzero(F.col("id") % 3))
    sample_df = stratified_sample(
        df, "group", "id", lambda stratum_size, total: F.lit(333), seed=5
    )
    sorted_by_hash = df.orderBy(F.xxhash64(F.lit(5), "id")).collect()
    expected = [
        [row.id for row in sorted_by_hash if row.group == group][:333]
        for group in (None, 1, 2)
    ]
    assert sorted(row.id for row in sample_df.collect()) == sorted(sum(expected, []))


def test_sampled_on_time_rate_is_within_error_bounds(spark, data_dir):
    exact = query_values_by_key(
        """SELECT carrier_code, count(*), 100 * count(*) FILTER (departure_delay_minutes < 15) / count(*)
        FROM flights WHERE is_cancelled = 0 GROUP BY 1""",
        data_dir,
    )
    for row in queries.sampled_on_time_estimate(spark, data_dir).collect():
        assert row.sample_size == math.ceil(row.operated / 10)
        assert row.margin_pct == pytest.approx(98 / math.sqrt(row.sample_size))
        assert (
            abs(row.on_time_pct - exact.pop((row.carrier_code, row.operated)))
            <= 2.5 * row.margin_pct
        )
    assert not exact


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    exact = query_values_by_key(
        """SELECT carrier_code, origin_airport, list_sort(list(departure_delay_minutes))
        FROM flights WHERE is_cancelled = 0 AND departure_delay_minutes IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    for row in queries.approx_delay_percentiles(spark, data_dir).collect():
        delays = exact.pop(row[:2])
        assert row.flights == len(delays) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in (0.5, row.p50), (0.9, row.p90), (0.99, row.p99):
            ranks = range(
                bisect_left(delays, estimate) + 1, bisect_right(delays, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(delays)) for rank in ranks)
                <= 0.005 * len(delays) + 1
            )
    assert not exact


def test_approx_distinct_aircraft_is_within_error_bounds(spark, data_dir):
    exact = query_values_by_key(
        """SELECT origin_airport, period, count(*), count(DISTINCT tail_number)
        FROM (SELECT *, unnest([year(flight_date)::TEXT, 'ALL']) AS period FROM flights)
        WHERE is_cancelled = 0 AND tail_number IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    estimated = {
        row[:3]: row.aircraft
        for row in queries.approx_distinct_aircraft(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_sketches_from_separate_loads_are_mergeable(spark, medium_dir):
    flights = read_table(spark, medium_dir, "flights")
    first_df, second_df = (
        sketches.aircraft_sketches(flights.filter(F.col("flight_id") % 2 == n))
        for n in (0, 1)
    )
    merged_df = sketches.estimate_distinct_aircraft(first_df.union(second_df))
    assert collect_sorted(merged_df) == collect_sorted(
        queries.approx_distinct_aircraft(spark, medium_dir)
    )


def assert_heavy_routes(heavy_hitters: list, exact: dict[tuple, int]) -> None:
    total = sum(exact.values())
    assert {route for route, count in exact.items() if count >= 0.002 * total} <= {
        row[:2] for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_late == total and exact[row[:2]] >= 0.001 * total
        assert abs(row.late_flights - exact[row[:2]]) <= 0.0005 * total


def test_finds_heavy_hitter_routes(spark, data_dir):
    exact = query_values_by_key(
        """SELECT origin_airport, destination_airport, count(*)
        FROM flights WHERE is_cancelled = 0 AND departure_delay_minutes >= 15 GROUP BY 1, 2""",
        data_dir,
    )
    assert_heavy_routes(
        queries.approx_heavy_delay_routes(spark, data_dir).collect(), exact
    )


def test_finds_heavy_hitter_routes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    route = F.when(row_id % 3 == 0, -F.floor(F.sqrt(row_id / 20))).otherwise(row_id)
    flights = spark.range(400_000, numPartitions=4).select(
        F.lit("QAA").alias("origin_airport"),
        route.cast("string").alias("destination_airport"),
        F.lit(20).alias("departure_delay_minutes"),
        F.lit(0).alias("is_cancelled"),
    )
    route_counts = (
        flights.groupBy("origin_airport", "destination_airport").count().collect()
    )
    heavy_hitters = sketches.find_heavy_delay_routes(flights).collect()
    assert len(heavy_hitters) > 50
    assert_heavy_routes(heavy_hitters, {row[:2]: row[2] for row in route_counts})
