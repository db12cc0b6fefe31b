"""Reference DuckDB SQL for each rotation query over the input tables. Used by the tests."""

from offblock.operators.sql import DELAY, SCHEDULED_AT, count_if

_LEGS = f"""(
    SELECT *, {SCHEDULED_AT} AS scheduled_at,
        row_number() OVER (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure_time)
            AS leg_number
    FROM flights
    WHERE flight_id IN (
        SELECT min(flight_id) FROM flights WHERE is_cancelled = 0 AND tail_number IS NOT NULL
        GROUP BY tail_number, flight_date, scheduled_departure_time))"""

AIRCRAFT_TURNAROUNDS = f"""
SELECT leg.flight_id, inbound.flight_id AS previous_flight_id, leg.carrier_code, leg.tail_number,
    leg.origin_airport,
    date_diff('minute', inbound.scheduled_at, leg.scheduled_at) - inbound.scheduled_elapsed_minutes
        AS planned_ground_minutes,
    inbound.{DELAY}::BIGINT + nullif(inbound.actual_elapsed_minutes, 0)
        - inbound.scheduled_elapsed_minutes AS inbound_delay_minutes,
    leg.{DELAY}
FROM {_LEGS} AS leg JOIN {_LEGS} AS inbound USING (tail_number, flight_date)
WHERE inbound.leg_number = leg.leg_number - 1 AND inbound.destination_airport = leg.origin_airport"""

DELAY_BY_LEG_NUMBER = f"""
SELECT carrier_code, leg_number::INT AS leg_number, count(*) AS legs, avg({DELAY}) AS avg_delay_min,
    100 * {count_if(f"{DELAY} < 15")} / count(*) AS on_time_pct,
    coalesce(sum(late_aircraft_delay_minutes), 0)::BIGINT AS late_aircraft_minutes
FROM {_LEGS} GROUP BY ALL"""

DELAY_CASCADE_CHAINS = f"""
SELECT first(flight_id ORDER BY leg_number) AS first_flight_id,
    last(flight_id ORDER BY leg_number) AS last_flight_id, tail_number, flight_date,
    first(origin_airport ORDER BY leg_number) AS start_airport, count(*) AS legs,
    sum({DELAY})::BIGINT AS delay_minutes,
    list_sum(list({DELAY} ORDER BY leg_number)[2:])::BIGINT AS knock_on_minutes
FROM (
    SELECT *,
        leg_number - row_number() OVER (PARTITION BY tail_number, flight_date ORDER BY leg_number)
            AS run
    FROM {_LEGS} WHERE {DELAY} >= 15)
GROUP BY tail_number, flight_date, run HAVING legs >= 2"""

FIT_DELAY_CARRYOVER = f"""
SELECT carrier_code, count(*) AS turnarounds,
    if(turnarounds >= 30 AND min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    if(slope IS NOT NULL AND min(y) < max(y), corr(x, y) ** 2, NULL) AS r_squared
FROM (
    SELECT carrier_code, greatest(inbound_delay_minutes, 0) AS x, {DELAY} AS y
    FROM ({AIRCRAFT_TURNAROUNDS}) WHERE inbound_delay_minutes IS NOT NULL AND {DELAY} IS NOT NULL)
GROUP BY carrier_code"""

DEPARTURE_TIMESTAMPS = f"""
SELECT flight_id, {SCHEDULED_AT} AS scheduled_at, scheduled_at + to_minutes({DELAY}) AS departed_at,
    departed_at + to_minutes(taxi_out_minutes) AS wheels_off_at,
    (departed_at::DATE - flight_date)::INT AS day_shift
FROM flights WHERE is_cancelled = 0"""

TAXI_QUEUE_CONGESTION = f"""
WITH taxiing AS (
    SELECT origin_airport, departed_at, wheels_off_at, taxi_out_minutes, count(*) AS aircraft
    FROM flights JOIN ({DEPARTURE_TIMESTAMPS}) USING (flight_id)
    WHERE wheels_off_at > departed_at GROUP BY ALL)
SELECT origin_airport, queue_length, sum(aircraft)::BIGINT AS flights,
    sum(aircraft * taxi_out_minutes) / sum(aircraft) AS avg_taxi_min
FROM (
    SELECT own.*, sum(other.aircraft)::BIGINT - 1 AS queue_length
    FROM taxiing AS own JOIN taxiing AS other ON other.origin_airport = own.origin_airport
        AND other.departed_at <= own.departed_at AND other.wheels_off_at > own.departed_at
    GROUP BY ALL)
GROUP BY ALL"""
