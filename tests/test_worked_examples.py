"""Check queries against hand-calculated results for small edge-case datasets."""

from datetime import date, timedelta

import pytest

from offblock.catalog import get_all_queries
from tests.building import (
    AIRPORTS,
    CARRIERS,
    correction,
    flight,
    with_ids,
    tombstone,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted

FLIGHT_DATE = flight()["flight_date"]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, flights: list[dict] = (), **tables: list[dict]):
        data_dir = write_tables(
            tmp_path,
            flights=with_ids(flights),
            carriers=CARRIERS,
            airports=AIRPORTS,
            **tables,
        )
        return get_all_queries()[name](spark, data_dir)

    return run_query


def late(minutes: int | None, scheduled_time: str = "08:00", **overrides) -> dict:
    return flight(
        departure_delay_minutes=minutes,
        scheduled_departure_time=f"{scheduled_time}:00",
        **overrides,
    )


def cancelled(**overrides) -> dict:
    return flight(is_cancelled=1, **overrides)


def test_taxi_queue_orders_takeoff_before_simultaneous_pushback(run):
    flights = [
        late(0, "08:00"),
        late(10, "08:00", taxi_out_minutes=20),
        late(0, "09:00", taxi_out_minutes=4),
        late(0, "09:00", taxi_out_minutes=8),
        late(0, "23:50", taxi_out_minutes=30),
        late(0, "00:10", flight_date=FLIGHT_DATE + timedelta(1), taxi_out_minutes=3),
        late(None, "09:00"),
    ]
    assert collect_sorted(run("taxi_queue_congestion", flights)) == [
        ("QAA", 0, 3, 20.0),
        ("QAA", 1, 3, 5.0),
    ]


def test_disruption_day_is_flagged_at_exactly_twice_the_28_day_baseline(run):
    def make_baseline_flights(origin: str, days_before: int) -> list[dict]:
        overrides = {
            "origin_airport": origin,
            "flight_date": FLIGHT_DATE - timedelta(days_before),
        }
        return [late(15, **overrides)] * 5 + [late(14, **overrides)] * 15

    def make_current_flights(origin: str, num_undisrupted: int) -> list[dict]:
        disrupted = [
            late(20, nas_delay_minutes=20),
            late(20, weather_delay_minutes=20),
            cancelled(carrier_delay_minutes=99),
        ]
        return [
            row | {"origin_airport": origin}
            for row in disrupted + [late(None)] * num_undisrupted
        ]

    cases = [("QAA", 28, 3), ("QBB", 28, 4), ("QCC", 29, 3)]
    flights = [
        row
        for origin, days_before, num_undisrupted in cases
        for row in make_baseline_flights(origin, days_before)
        + make_current_flights(origin, num_undisrupted)
    ]
    assert collect_sorted(run("disruption_days", flights)) == [
        ("QAA", FLIGHT_DATE, 6, 3, 20, 5, "weather")
    ]


def test_tied_delays_can_fall_in_different_buckets(run):
    concentration_df = run(
        "delay_concentration",
        [late(60), late(20), late(20), late(0), late(None), cancelled()],
    )
    assert collect_sorted(concentration_df) == [
        (34, 1, 60, 60, 60.0),
        (67, 1, 20, 20, 80.0),
        (100, 1, 20, 20, 100.0),
    ]


def test_chronic_delay_streak_resets_on_empty_or_exactly_half_late_month(run):
    late_counts = {date(2022, 12, 1): 6} | {
        date(2023, month, 1): n for month, n in {1: 10, 3: 6, 4: 5, 5: 7}.items()
    }
    flights = [
        late(15 * (n < count), flight_date=month)
        for month, count in late_counts.items()
        for n in range(10)
    ]
    chronic_df = run(
        "chronically_late_flights",
        flights + [cancelled(flight_date=date(2023, 6, 1))] * 9,
    )
    assert [
        (month.month, streak)
        for month, streak in collect_sorted(chronic_df, "month_start", "months_running")
    ] == [
        (12, 1),
        (1, 2),
        (3, 1),
        (5, 1),
    ]


def test_peer_delays_are_weighted_by_carrier_schedule(run):
    carrier_flights = [
        late(10, "08:00"),
        late(20, "08:59"),
        late(30, "09:00"),
        late(99, "10:00"),
    ]
    peer_flights = [
        late(0, "08:30", carrier_code="X1"),
        *[late(30, "09:30", carrier_code="X1")] * 3,
    ]
    unmatched_flight = late(
        5, carrier_code="Z1", flight_date=FLIGHT_DATE.replace(year=2024)
    )
    assert collect_sorted(
        run(
            "carrier_versus_airport_peers",
            [*carrier_flights, *peer_flights, unmatched_flight],
        )
    ) == [
        ("Q1", "QAA", 4, 3, 20.0, 10.0),
        ("X1", "QAA", 4, 4, 22.5, 26.25),
        ("Z1", "QAA", 1, 0, None, None),
    ]


def test_cascade_skips_duplicates_and_cancellations_and_ends_at_null_delay(run):
    flights = [
        late(15, "06:00", origin_airport="QCC"),
        late(0, "06:00"),
        cancelled(scheduled_departure_time="07:00:00"),
        late(40, "08:00"),
        late(None, "09:00"),
        late(50, "10:00"),
        late(50, "00:10", flight_date=FLIGHT_DATE + timedelta(1)),
    ]
    assert collect_sorted(run("delay_cascade_chains", flights)) == [
        (1, 4, "T1", FLIGHT_DATE, "QCC", 2, 55, 40)
    ]


def test_carryover_requires_30_turnarounds_and_treats_early_arrivals_as_on_time(run):
    def make_turnaround(carrier: str, inbound_delay: int) -> list[dict]:
        aircraft = {"carrier_code": carrier, "tail_number": f"{carrier}{inbound_delay}"}
        return [
            late(inbound_delay, **aircraft),
            late(
                3 + 2 * max(inbound_delay, 0), "12:00", origin_airport="QBB", **aircraft
            ),
        ]

    flights = [
        leg
        for carrier, count in [("Q1", 30), ("X1", 29)]
        for n in range(count)
        for leg in make_turnaround(carrier, n - 5)
    ]
    fit_results = run("fit_delay_carryover", flights).collect()
    assert_same_rows(
        fit_results, [("Q1", 30, 2.0, 3.0, 1.0), ("X1", 29, None, None, None)]
    )


def test_kpi_extremes_break_ties_by_label_and_omit_ratio_unless_best_is_positive(run):
    flights = [
        late(0, "07:00", flight_date=date(2023, 1, 1), carrier_code="Z1"),
        late(30, "09:00", flight_date=date(2023, 7, 1), carrier_code="Z1"),
        late(30, "21:00", flight_date=date(2023, 8, 1), carrier_code="X1"),
    ]
    assert collect_sorted(run("kpi_extremes", flights)) == [
        ("carrier", "Zephyr Link", 15.0, "Xylo Jet", 30.0, 15.0, 2.0),
        ("hour", "07", 0.0, "09", 30.0, 30.0, None),
        ("month", "January", 0.0, "August", 30.0, 30.0, None),
        ("season", "Winter", 0.0, "Summer", 30.0, 30.0, None),
    ]


def test_kpi_cube_aggregates_each_level_from_flight_rows(run):
    excluded_flights = [
        late(99, carrier_code="q1"),
        late(99, flight_date=date(2026, 3, 1)),
    ]
    cube_df = run(
        "kpi_cube",
        [
            late(1),
            late(1),
            late(None),
            cancelled(),
            late(30, carrier_code="X1"),
            *excluded_flights,
        ],
    )
    assert cube_df.count() == 8 * 2 + 8
    assert collect_sorted(cube_df.filter("slice_id IN (7, 15)")) == [
        (7, "Q1", None, None, None, 4, 1, 25.0, 1.0, 10.0, 66.67),
        (7, "X1", None, None, None, 1, 0, 0.0, 30.0, 10.0, 0.0),
        (15, None, None, None, None, 5, 1, 20.0, 10.67, 10.0, 50.0),
    ]


def test_coverage_gaps_are_bounded_by_flight_dates_within_calendar(run):
    flight_dates = [
        date(2021, 12, 1),
        date(2024, 2, 27),
        date(2024, 2, 27),
        date(2024, 3, 2),
        date(2024, 3, 3),
    ]
    gaps_df = run(
        "coverage_gaps",
        [
            *(flight(flight_date=day) for day in flight_dates),
            cancelled(flight_date=date(2024, 2, 28)),
        ],
    )
    assert collect_sorted(gaps_df) == [
        ("Q1", "QAA", date(2024, 2, 29), date(2024, 3, 1), 2)
    ]


def test_dashboard_uses_display_names_and_labels_partial_year(run):
    partial_year_flight = flight(flight_date=date(2026, 1, 5), carrier_code="Q2")
    flights = [
        late(20, weather_delay_minutes=15, nas_delay_minutes=5),
        partial_year_flight,
    ]
    measures = collect_sorted(run("dashboard_page_measures", flights))
    overview_labels = {
        row[4]
        for row in measures
        if row[0] == "executive_overview" and row[1] != "month_start"
    }
    assert overview_labels == {
        "ALL",
        "2023",
        "2026 (partial)",
        "Quill Air (Q1)",
        "Quill Air (Q2)",
        "Quarry Field (QAA)",
    }
    assert (
        "carrier_detail",
        "cause",
        "Q1",
        "Quill Air",
        "weather",
        "share_pct",
        75.0,
    ) in measures
    assert (
        "delay_analysis",
        "weekday",
        None,
        None,
        "Wednesday",
        "avg_delay_min",
        20.0,
    ) in measures


def test_worst_delays_are_sorted_with_ties_broken_by_flight_id(run):
    worst_df = run(
        "worst_delayed_flights",
        [cancelled(departure_delay_minutes=999), *(late(n // 2) for n in range(120))],
    )
    expected_ids = [
        flight_id
        for first_id in range(120, 20, -2)
        for flight_id in (first_id, first_id + 1)
    ]
    assert [row[:2] for row in worst_df.collect()] == list(
        enumerate(expected_ids, start=1)
    )


def test_cancelling_late_flights_improves_only_on_time_rank(run):
    operated_flights = [late(minutes, carrier_code="X1") for minutes in (0, 0, 0, 30)]
    ranked_df = run("cancel_or_delay", [flight(), cancelled(), *operated_flights])
    assert collect_sorted(ranked_df) == [
        ("Q1", 2, 100.0, 100.0, 50.0, 1, 2),
        ("X1", 4, 0.0, 75.0, 75.0, 2, 1),
    ]


def test_arrival_punctuality_counts_delays_recovered_and_incurred_en_route(run):
    delays_and_durations = [(20, 54), (14, 61), (15, 60), (0, 0)]
    flights = [
        late(minutes, actual_elapsed_minutes=elapsed)
        for minutes, elapsed in delays_and_durations
    ]
    assert collect_sorted(run("arrival_punctuality", flights)) == [
        ("Q1", 3, 33.33, 33.33, 1, 1, 1.67)
    ]


def test_restatement_reports_only_changed_kpis(run):
    noop_correction = correction(3, 3, day=1, carrier_code="X1")
    revisions = [
        correction(2, 1, day=2, departure_delay_minutes=20),
        tombstone(1, 1, day=1),
        noop_correction,
    ]
    restated_df = run(
        "kpi_restatement",
        [flight(), flight(), flight(carrier_code="X1")],
        flight_revisions=revisions,
    )
    assert collect_sorted(restated_df) == [
        ("Q1", "avg_delay_min", 0.0, 10.0),
        ("Q1", "on_time_pct", 100.0, 50.0),
    ]


def test_audit_counts_cancellation_flags_inconsistent_with_flight_times(run):
    no_takeoff = {"actual_elapsed_minutes": 0, "wheels_off_time": "00:00:00"}
    flights = [
        cancelled(**no_takeoff),
        cancelled(),
        cancelled(departure_delay_minutes=5),
        flight(**no_takeoff),
        flight(),
    ]
    assert collect_sorted(run("cancellation_flag_audit", flights)) == [
        ("Q1", 5, 3, 2, 1, 1)
    ]
