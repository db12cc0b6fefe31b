"""DuckDB reference queries that compute each stream's final result from the input tables. Used by the tests."""

from offblock.operators.sql import (
    DELAY,
    DISRUPTED,
    FLIGHT_COLUMN_LIST,
    KPIS,
    SCHEDULED_AT,
    count_if,
    month_first,
    number,
)

STREAM_INGEST_QUALITY_ALERTS = f"""
SELECT file_name, count(*) AS raw_rows, count(flight_date) - count(parsed) AS date_parse_failures,
    count(*) FILTER (carrier_code IS NULL OR parsed IS NULL OR destination_airport IS NULL
        OR {number("flight_number")} IS NULL) AS unusable_rows,
    (100 * date_parse_failures > raw_rows)::INT AS is_alert
FROM (SELECT *, {month_first("flight_date")} AS parsed FROM raw_departures) GROUP BY file_name"""

STREAM_DAILY_CARRIER_KPIS = f"""
SELECT carrier_code, flight_date, carrier_name, {KPIS}
FROM flights JOIN carriers USING (carrier_code) GROUP BY ALL"""

STREAM_AIRPORT_DELAY_WINDOWS = f"""
SELECT origin_airport, date_trunc('hour', {SCHEDULED_AT}) - to_hours(back) AS window_start,
    count(*) AS flights, {count_if("is_cancelled = 1")} AS cancelled,
    {count_if(f"is_cancelled = 0 AND {DELAY} >= 15")} AS late,
    avg({DELAY}) FILTER (is_cancelled = 0) AS avg_delay_min
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM flights) GROUP BY ALL"""

STREAM_DELAY_EPISODES = f"""
SELECT origin_airport, min(moment) AS first_at, max(moment) AS last_at, count(*) AS flights,
    {count_if("is_cancelled = 1")} AS cancelled,
    sum(if(is_cancelled = 0, {DELAY}, 0))::BIGINT AS delay_minutes
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTES)
        OVER (PARTITION BY origin_airport ORDER BY moment) AS episode
    FROM (
        SELECT *, {SCHEDULED_AT} AS moment,
            moment - lag(moment) OVER (PARTITION BY origin_airport ORDER BY moment) AS pause
        FROM flights WHERE {DISRUPTED}))
GROUP BY origin_airport, episode"""

STREAM_LATEST_REVISIONS = f"""
SELECT flight_id, revision_id, revised_at, is_deleted, {FLIGHT_COLUMN_LIST} FROM flight_revisions
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY revised_at DESC, revision_id DESC) = 1"""

STREAM_REVISION_LATENESS = f"""
SELECT revised_at::DATE AS revised_date,
    CASE WHEN days <= 1 THEN 'within_day' WHEN days <= 7 THEN 'within_week'
        WHEN days <= 30 THEN 'within_month' WHEN days > 30 THEN 'later'
        ELSE 'unknown' END AS lag_band,
    count(*) AS revisions, {count_if("is_deleted = 1")} AS withdrawals
FROM (SELECT DISTINCT *, revised_at::DATE - flight_date AS days FROM flight_revisions) GROUP BY ALL"""
