"""Test iterative algorithms with no SQL equivalent against plain Python reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby
from statistics import fmean

import pytest

from offblock.models.queries import carrier_airport_effects
from offblock.rotations.legs import aircraft_legs
from offblock.rotations.queries import (
    delay_spreading_airports,
    late_aircraft_root_causes,
)
from offblock.rotations.root_causes import OWN_CAUSES
from offblock.rotations.root_causes import late_aircraft_root_causes as trace
from tests.building import flight, flights_df, read_rows, with_ids, write_tables
from tests.comparing import assert_same_rows
from tests.planning import get_query_plan


def operated(data_dir: str) -> list[dict]:
    return [row for row in read_rows(data_dir, "flights") if row["is_cancelled"] == 0]


def assert_root_causes_match_reference(spark, data_dir: str) -> None:
    legs_by_slot = {}
    for row in sorted(operated(data_dir), key=lambda row: row["flight_id"]):
        if row["tail_number"] is not None:
            legs_by_slot.setdefault(
                (
                    row["tail_number"],
                    row["flight_date"],
                    row["scheduled_departure_time"],
                ),
                row,
            )
    expected = Counter()
    for _, day_slots in groupby(sorted(legs_by_slot), key=lambda slot: slot[:2]):
        minutes_by_cause, previous_destination = Counter(), None
        for leg in map(legs_by_slot.get, day_slots):
            late_minutes = max(leg["late_aircraft_delay_minutes"] or 0, 0)
            inherited = {"unknown": float(late_minutes)}
            if (
                previous_destination == leg["origin_airport"]
                and minutes_by_cause.total() > 0
            ):
                inherited = {
                    cause: late_minutes * minutes / minutes_by_cause.total()
                    for cause, minutes in minutes_by_cause.items()
                }
            expected.update(
                {(leg["carrier_code"], cause): m for cause, m in inherited.items()}
            )
            minutes_by_cause = Counter(
                {
                    cause: max(leg[f"{cause}_delay_minutes"] or 0, 0)
                    for cause in OWN_CAUSES
                }
            )
            minutes_by_cause.update(inherited)
            previous_destination = leg["destination_airport"]
    actual = late_aircraft_root_causes(spark, data_dir).collect()
    assert_same_rows(
        actual, [(*key, minutes) for key, minutes in expected.items() if minutes > 0]
    )


def test_root_causes_match_reference(spark, data_dir):
    assert_root_causes_match_reference(spark, data_dir)


def test_long_leg_chain_is_traced_without_collect_list(spark, tmp_path):
    legs = [
        flight(
            scheduled_departure_time=f"{n // 3600:02d}:{n // 60 % 60:02d}:{n % 60:02d}",
            carrier_code=f"C{n % 7}",
            destination_airport="QAA",
            late_aircraft_delay_minutes=1 + n % 50,
            **{f"{OWN_CAUSES[n % 3]}_delay_minutes": n % 11 * 9},
        )
        for n in range(20_000)
    ]
    data_dir = write_tables(tmp_path, flights=with_ids(legs))
    assert "collect_list" not in get_query_plan(
        late_aircraft_root_causes(spark, data_dir)
    )
    assert_root_causes_match_reference(spark, data_dir)


def test_root_causes_propagate_through_full_day_of_legs(spark):
    departure_times = [
        f"{minute // 60:02d}:{minute % 60:02d}:00" for minute in range(1440)
    ]
    legs = [
        flight(scheduled_departure_time=time, destination_airport="QAA")
        for time in departure_times
    ]
    legs[0] |= {"weather_delay_minutes": 30, "nas_delay_minutes": 10}
    for leg in legs[1:]:
        leg["late_aircraft_delay_minutes"] = 4
    actual = trace(aircraft_legs(flights_df(spark, legs))).collect()
    assert_same_rows(actual, [("Q1", "weather", 3.0 * 1439), ("Q1", "nas", 1439.0)])


def assert_scores_match_reference(spark, data_dir: str) -> None:
    route_delays = Counter()
    inbound = Counter()
    outbound = Counter()
    for row in operated(data_dir):
        origin = row["origin_airport"]
        destination = row["destination_airport"]
        delay = row["departure_delay_minutes"]
        if origin != destination and delay is not None and delay >= 15:
            route_delays[origin, destination] += delay
            inbound[destination] += delay
            outbound[origin] += delay
    airports = {*inbound, *outbound}
    scores = {airport: 1 / len(airports) for airport in airports}
    for _ in range(20):
        dangling_mass = sum(
            score for airport, score in scores.items() if not inbound[airport]
        )
        contributions = {airport: dangling_mass / len(airports) for airport in airports}
        for (origin, destination), minutes in route_delays.items():
            contributions[origin] += (
                scores[destination] * minutes / inbound[destination]
            )
        scores = {
            airport: 0.15 / len(airports) + 0.85 * contributions[airport]
            for airport in airports
        }
    actual = delay_spreading_airports(spark, data_dir).collect()
    assert_same_rows(
        actual, [(airport, outbound[airport], scores[airport]) for airport in airports]
    )
    assert sum(row.score for row in actual) == pytest.approx(1 if airports else 0)


def test_airport_scores_match_reference_pagerank(spark, data_dir):
    assert_scores_match_reference(spark, data_dir)


def test_airport_scores_match_reference_without_broadcast_joins(
    spark, awkward_dir, nothing_fits_in_memory
):
    assert_scores_match_reference(spark, awkward_dir)


def test_scores_of_multiple_dangling_nodes_are_redistributed(spark, tmp_path):
    flights = [
        flight(
            origin_airport=origin,
            destination_airport=destination,
            departure_delay_minutes=15 + n,
        )
        for n, (origin, destination) in enumerate(["AD", "BD", "CE", "DE", "EF", "ED"])
    ]
    assert_scores_match_reference(
        spark, write_tables(tmp_path, flights=with_ids(flights))
    )


def test_adjusted_delays_match_row_level_backfitting(spark, data_dir):
    rows = [
        row for row in operated(data_dir) if row["departure_delay_minutes"] is not None
    ]
    delays = [row["departure_delay_minutes"] for row in rows]
    indexes_by_level = defaultdict(list)
    for factor, get_level in {
        "origin": lambda row: row["origin_airport"],
        "carrier": lambda row: row["carrier_code"],
        "month": lambda row: f"{row['flight_date'].month:02d}",
        "hour": lambda row: row["scheduled_departure_time"][:2],
    }.items():
        for index, row in enumerate(rows):
            indexes_by_level[factor, get_level(row)].append(index)
    mean = fmean(delays or [0])
    residuals = [delay - mean for delay in delays]
    effects = Counter()
    for _ in range(10):
        for level, indexes in indexes_by_level.items():
            delta = fmean(residuals[index] for index in indexes)
            effects[level] += delta
            for index in indexes:
                residuals[index] -= delta
    expected = [
        (
            *level,
            len(indexes),
            fmean(delays[index] for index in indexes),
            mean + effects[level],
        )
        for level, indexes in indexes_by_level.items()
    ]
    assert_same_rows(carrier_airport_effects(spark, data_dir).collect(), expected)
