"""Reference DuckDB SQL for each report over the input tables. Used by the tests."""

from offblock.operators.sql import (
    AVG_DELAY,
    AVG_TAXI,
    CANCEL_PCT,
    DATE_DIMENSION,
    DELAY,
    DISRUPTED,
    FLIGHT_COLUMN_LIST,
    HOUR,
    IN_CALENDAR,
    HAS_VALID_FOREIGN_KEYS,
    HAS_KNOWN_CODES,
    KPIS,
    MONTH_START,
    ON_TIME_PCT,
    REVISED_FLIGHTS,
    SEASON,
    count_if,
    rounded_ratio,
    rounded_avg,
    rounded_pct,
)
from offblock.schemas import CAUSE_COLUMNS

_OPERATED = "(SELECT * FROM flights WHERE is_cancelled = 0)"
_CAUSE_MINUTES = " UNION ALL ".join(
    f"""SELECT *, '{cause}' AS cause, {ordinal} AS place,
        if(is_cancelled = 0, coalesce({column}, 0), 0) AS cause_minutes
    FROM flights""" for ordinal, (cause, column) in enumerate(CAUSE_COLUMNS.items())
)

HEADLINE_KPIS = f"""
SELECT count(*) AS total_flights, sum(is_cancelled)::BIGINT AS cancelled_flights,
    {CANCEL_PCT} AS cancellation_rate_pct,
    trunc(avg({DELAY}) FILTER (is_cancelled = 0))::INT AS avg_departure_delay_min,
    trunc(avg(taxi_out_minutes) FILTER (is_cancelled = 0))::INT AS avg_taxi_out_min,
    {ON_TIME_PCT} AS on_time_pct
FROM flights"""

CARRIER_COMPARISON = f"""
SELECT carrier_name, carrier_type, {KPIS}
FROM flights JOIN carriers USING (carrier_code) GROUP BY ALL"""

SEASONAL_PATTERN = f"""
SELECT {SEASON} AS season, count(*) AS flights, {AVG_DELAY} AS avg_delay_min,
    {ON_TIME_PCT} AS on_time_pct
FROM {_OPERATED} WHERE {IN_CALENDAR} GROUP BY ALL"""

MONTHLY_TREND = f"""
SELECT month(flight_date)::TINYINT AS month_num, monthname(flight_date) AS month_name,
    count(*) AS flights, {AVG_DELAY} AS avg_delay_min
FROM {_OPERATED} WHERE {IN_CALENDAR} GROUP BY ALL"""

HOURLY_PATTERN = f"""
SELECT {HOUR} AS departure_hour, count(*) AS flights, {AVG_DELAY} AS avg_delay_min
FROM {_OPERATED} GROUP BY ALL"""

DELAY_CAUSE_TOTALS = f"""
SELECT sum(carrier_delay_minutes)::BIGINT AS carrier_delay_total,
    sum(late_aircraft_delay_minutes)::BIGINT AS late_aircraft_total,
    sum(nas_delay_minutes)::BIGINT AS nas_delay_total,
    sum(weather_delay_minutes)::BIGINT AS weather_delay_total,
    sum(security_delay_minutes)::BIGINT AS security_delay_total
FROM {_OPERATED}"""

KPI_EXTREMES = f"""
WITH averages(dimension, label, delay) AS (
    SELECT 'carrier', carrier_name, avg_delay_min FROM ({CARRIER_COMPARISON})
    UNION ALL SELECT 'season', season, avg_delay_min FROM ({SEASONAL_PATTERN})
    UNION ALL SELECT 'month', month_name, avg_delay_min FROM ({MONTHLY_TREND})
    UNION ALL SELECT 'hour', printf('%02d', departure_hour), avg_delay_min FROM ({HOURLY_PATTERN}))
SELECT dimension,
    first(label ORDER BY delay, label) AS best_label, min(delay) AS best_delay_min,
    first(label ORDER BY delay DESC, label) AS worst_label, max(delay) AS worst_delay_min,
    round(100 * (max(delay) - min(delay))) / 100 AS gap_min,
    if(min(delay) > 0, {rounded_ratio("100 * max(delay)", "100 * min(delay)")}, NULL) AS ratio
FROM averages WHERE delay IS NOT NULL GROUP BY dimension"""

DELAY_CAUSE_SHARES = f"""
WITH causes AS (
    SELECT cause, coalesce(sum(cause_minutes), 0) AS minutes
    FROM unnest({list(CAUSE_COLUMNS)}) AS listed(cause) LEFT JOIN ({_CAUSE_MINUTES}) USING (cause)
    GROUP BY cause)
SELECT cause, minutes::BIGINT AS minutes,
    {rounded_pct("minutes", "(SELECT sum(minutes) FROM causes)")} AS share_pct
FROM (
    SELECT * FROM causes
    UNION ALL SELECT 'carrier_and_late_aircraft', sum(minutes)
    FROM causes WHERE cause IN ('carrier', 'late_aircraft'))"""

CAUSE_MIX_BY_HOUR = f"""
SELECT *, 100 * minutes / nullif(sum(minutes) OVER (PARTITION BY season, departure_hour), 0)
    AS share_pct
FROM (
    SELECT {SEASON} AS season, {HOUR} AS departure_hour, cause,
        sum(cause_minutes)::BIGINT AS minutes, {count_if("cause_minutes > 0")} AS flights_affected
    FROM ({_CAUSE_MINUTES}) WHERE is_cancelled = 0 AND {IN_CALENDAR} GROUP BY ALL)"""

AIRPORT_COMPARISON = f"""
SELECT airport_code, airport_name, city, state, airport_role, {KPIS}
FROM flights JOIN airports ON origin_airport = airport_code GROUP BY ALL"""

ROUTE_PERFORMANCE = f"""
SELECT origin_airport, destination_airport, count(DISTINCT carrier_code) AS carriers, {KPIS}
FROM flights GROUP BY ALL"""

METHODOLOGY_COMPARISON = f"""
SELECT if(grouping(carrier_code) = 1, 'all', 'carrier') AS scope, carrier_code,
    count(*) AS total_flights, {count_if("is_cancelled = 1")} AS cancelled,
    {AVG_DELAY} AS avg_delay_min, {AVG_TAXI} AS avg_taxi_min, {ON_TIME_PCT} AS on_time_pct,
    {rounded_avg(f"if(is_cancelled = 1, 0, {DELAY})")} AS naive_avg_delay_min,
    {rounded_avg("if(is_cancelled = 1, 0, taxi_out_minutes)")} AS naive_avg_taxi_min,
    {rounded_pct(count_if(f"is_cancelled = 1 OR {DELAY} < 15"), "count(*)")} AS naive_on_time_pct
FROM flights GROUP BY ROLLUP (carrier_code)"""

CONFOUNDING_CHECK = f"""
SELECT *,
    count(*) OVER (PARTITION BY carrier_code) AS carrier_origins,
    count(*) OVER (PARTITION BY origin_airport) AS origin_carriers,
    CASE WHEN carrier_origins = 1 AND origin_carriers = 1 THEN 'inseparable'
        WHEN carrier_origins = 1 THEN 'single_origin'
        WHEN origin_carriers = 1 THEN 'single_carrier'
        ELSE 'separable' END AS verdict
FROM (
    SELECT carrier_code, origin_airport, count(*) AS flights
    FROM flights WHERE {HAS_KNOWN_CODES} GROUP BY ALL)"""

CARRIER_VERSUS_AIRPORT_PEERS = f"""
WITH used AS (
    SELECT *, {MONTH_START} AS month_start, {HOUR} AS departure_hour
    FROM {_OPERATED} WHERE {DELAY} IS NOT NULL)
SELECT carrier_code, origin_airport, count(*) AS flights, count(peer_delay) AS matched_flights,
    avg({DELAY}) FILTER (peer_delay IS NOT NULL) AS own_avg_delay, avg(peer_delay) AS peer_avg_delay
FROM (
    SELECT *, (
        SELECT avg({DELAY}) FROM used AS peer
        WHERE peer.carrier_code <> own.carrier_code AND peer.origin_airport = own.origin_airport
            AND peer.month_start = own.month_start AND peer.departure_hour = own.departure_hour
    ) AS peer_delay
    FROM used AS own)
GROUP BY ALL"""

CANCEL_OR_DELAY = f"""
SELECT carrier_code, count(*) AS total_flights,
    {rounded_pct(count_if("is_cancelled = 1"), count_if(DISRUPTED))} AS cancelled_share_pct,
    {ON_TIME_PCT} AS on_time_pct,
    {rounded_pct(count_if(f"is_cancelled = 0 AND {DELAY} < 15"), "count(*)")} AS dependable_pct,
    (rank() OVER (ORDER BY on_time_pct DESC NULLS LAST))::INT AS on_time_rank,
    (rank() OVER (ORDER BY dependable_pct DESC))::INT AS dependable_rank
FROM flights JOIN carriers USING (carrier_code) GROUP BY carrier_code"""

ARRIVAL_PUNCTUALITY = f"""
SELECT carrier_code, count(*) AS flights, {ON_TIME_PCT} AS left_on_time_pct,
    {rounded_pct(count_if(f"{DELAY} - made_up < 15"), "count(*)")} AS arrived_on_time_pct,
    {count_if(f"{DELAY} >= 15 AND {DELAY} - made_up < 15")} AS recovered,
    {count_if(f"{DELAY} < 15 AND {DELAY} - made_up >= 15")} AS slipped,
    {rounded_avg("made_up")} AS avg_made_up_min
FROM (SELECT *, scheduled_elapsed_minutes::BIGINT - actual_elapsed_minutes AS made_up FROM {_OPERATED})
WHERE {DELAY} IS NOT NULL AND actual_elapsed_minutes <> 0 GROUP BY ALL"""

_FIGURES = {
    version: f"""(SELECT carrier_code, {KPIS} FROM {relation} GROUP BY ALL)
        UNPIVOT INCLUDE NULLS ({version} FOR measure IN (COLUMNS(* EXCLUDE (carrier_code))))"""
    for version, relation in {
        "published": "flights",
        "restated": REVISED_FLIGHTS,
    }.items()
}
KPI_RESTATEMENT = f"""
SELECT carrier_code, measure, published, restated
FROM (FROM {_FIGURES["published"]}) FULL JOIN (FROM {_FIGURES["restated"]}) USING (carrier_code, measure)
WHERE published IS DISTINCT FROM restated"""

ANNUAL_KPIS = f"""
SELECT year_num, is_partial_year, {KPIS}
FROM flights JOIN {DATE_DIMENSION} ON flight_date = date_key GROUP BY ALL"""

LIKE_FOR_LIKE_YEARS = f"""
WITH years AS (
    SELECT carrier_code, year(flight_date)::INT AS year_num, count(*) AS flights,
        {AVG_DELAY} AS avg_delay_min, {ON_TIME_PCT} AS on_time_pct
    FROM {_OPERATED} WHERE {IN_CALENDAR} AND month(flight_date) <= 2 GROUP BY ALL)
SELECT this.*, earlier.flights AS prior_flights, earlier.avg_delay_min AS prior_avg_delay_min,
    earlier.on_time_pct AS prior_on_time_pct
FROM years AS this LEFT JOIN years AS earlier
    ON earlier.carrier_code = this.carrier_code AND earlier.year_num = this.year_num - 1"""

CARRIER_MONTHLY_SCORECARD = f"""
WITH months AS (
    SELECT carrier_code, {MONTH_START} AS month_start, count(*) AS flights,
        {ON_TIME_PCT} AS on_time_pct
    FROM {_OPERATED} JOIN carriers USING (carrier_code) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY on_time_pct DESC)::INT AS month_rank,
    (SELECT on_time_pct FROM months WHERE carrier_code = this.carrier_code
        AND month_start = this.month_start - INTERVAL 1 MONTH) AS prior_month_pct,
    (SELECT on_time_pct FROM months WHERE carrier_code = this.carrier_code
        AND month_start = this.month_start - INTERVAL 1 YEAR) AS prior_year_pct
FROM months AS this"""

ROLLING_AIRPORT_PUNCTUALITY = f"""
SELECT DISTINCT origin_airport, flight_date,
    count(*) OVER (PARTITION BY origin_airport, flight_date) AS flights,
    count(*) OVER recent AS flights_28d,
    100 * {count_if(f"{DELAY} < 15")} OVER recent / count(*) OVER recent AS on_time_pct_28d,
    sum({DELAY}) OVER recent / count({DELAY}) OVER recent AS avg_delay_28d
FROM {_OPERATED}
WINDOW recent AS (PARTITION BY origin_airport ORDER BY flight_date RANGE INTERVAL 27 DAYS PRECEDING)
"""

CHRONICALLY_LATE_FLIGHTS = f"""
WITH RECURSIVE chronic AS (
    SELECT carrier_code, flight_number, origin_airport, destination_airport,
        {MONTH_START} AS month_start, count(*) AS flights, {count_if(DISRUPTED)} AS disrupted
    FROM flights GROUP BY ALL HAVING count(*) >= 10 AND 2 * disrupted > count(*)),
runs AS (
    SELECT *, 1 AS running FROM chronic
    UNION ALL SELECT chronic.*, running + 1
    FROM runs JOIN chronic USING (carrier_code, flight_number, origin_airport, destination_airport)
    WHERE chronic.month_start = runs.month_start + INTERVAL 1 MONTH)
SELECT * EXCLUDE (running), max(running) AS months_running FROM runs GROUP BY ALL"""

DISRUPTION_DAYS = f"""
WITH days AS (
    SELECT origin_airport, flight_date, count(*) AS flights, {count_if(DISRUPTED)} AS disrupted
    FROM flights GROUP BY ALL),
compared AS (
    SELECT this.*, sum(earlier.flights)::BIGINT AS baseline_flights,
        sum(earlier.disrupted)::BIGINT AS baseline_disrupted
    FROM days AS this JOIN days AS earlier ON earlier.origin_airport = this.origin_airport
        AND earlier.flight_date BETWEEN this.flight_date - 28 AND this.flight_date - 1
    GROUP BY ALL),
main_causes AS (
    SELECT origin_airport, flight_date, first(cause ORDER BY minutes DESC, place) AS main_cause
    FROM (
        SELECT origin_airport, flight_date, cause, place, sum(cause_minutes) AS minutes
        FROM ({_CAUSE_MINUTES}) GROUP BY ALL)
    WHERE minutes > 0 GROUP BY ALL)
SELECT * FROM compared LEFT JOIN main_causes USING (origin_airport, flight_date)
WHERE disrupted >= 3 AND baseline_flights >= 20
    AND disrupted * baseline_flights >= 2 * baseline_disrupted * flights"""

_PERCENTILES = ", ".join(
    f"delays[({p} * len(delays) + 99) // 100] AS p{p}" for p in (50, 75, 90, 99)
)
DELAY_PERCENTILES = f"""
SELECT origin_airport, len(delays) AS flights, {_PERCENTILES}, delays[-1] AS max_delay
FROM (
    SELECT origin_airport, list({DELAY} ORDER BY {DELAY}) AS delays
    FROM {_OPERATED} WHERE {DELAY} IS NOT NULL GROUP BY ALL)"""

DELAY_CONCENTRATION = f"""
SELECT ((100 * place + total - 1) // total)::INT AS bucket, count(*) AS flights,
    sum(delay)::BIGINT AS delay_minutes, min(delay) AS min_delay,
    100 * sum(sum(delay)) OVER (ORDER BY bucket) / sum(sum(delay)) OVER () AS cumulative_pct
FROM (
    SELECT {DELAY} AS delay, row_number() OVER (ORDER BY {DELAY} DESC) AS place,
        count(*) OVER () AS total
    FROM {_OPERATED} WHERE {DELAY} > 0)
GROUP BY bucket"""

WORST_DELAYED_FLIGHTS = f"""
SELECT row_number() OVER (ORDER BY {DELAY} DESC, flight_id)::INT AS delay_rank, flight_id,
    carrier_code, flight_date, flight_number, origin_airport, destination_airport,
    scheduled_departure_time, actual_departure_time, {DELAY}
FROM {_OPERATED} WHERE {DELAY} IS NOT NULL QUALIFY delay_rank <= 100"""

DASHBOARD_STAR_VIEW = f"""
SELECT flight_id, {FLIGHT_COLUMN_LIST}, carrier_name, carrier_type, airports.* EXCLUDE (airport_code),
    days.* EXCLUDE (date_key), {HOUR} AS departure_hour,
    coalesce(is_cancelled = 0 AND {DELAY} < 15, false)::INT AS is_on_time
FROM flights JOIN carriers USING (carrier_code)
JOIN airports ON origin_airport = airport_code
JOIN {DATE_DIMENSION} AS days ON flight_date = date_key"""

_CHART_LABELS = {
    "total": "'ALL'",
    "carrier": "carrier_name || ' (' || carrier_code || ')'",
    "origin": "airport_name || ' (' || origin_airport || ')'",
    "year": "replace(year(flight_date)::TEXT, '2026', '2026 (partial)')",
    "month_start": f"{MONTH_START}::TEXT",
    "season": SEASON,
    "month": "monthname(flight_date)",
    "weekday": "dayname(flight_date)",
    "hour": "scheduled_departure_time[1:2]",
}
_PAGES = [
    ("executive_overview", "NULL::TEXT", "total year month_start carrier origin"),
    ("delay_analysis", "NULL::TEXT", "total season month weekday hour"),
    ("carrier_detail", "carrier_code", "total year month origin hour"),
]
_KPI_CHARTS = " UNION ALL ".join(
    f"""SELECT '{page}' AS page, '{visual}' AS visual, {carrier} AS carrier,
        {_CHART_LABELS[visual]} AS label, {KPIS}
    FROM flights JOIN carriers USING (carrier_code) JOIN airports ON origin_airport = airport_code
    WHERE {IN_CALENDAR} GROUP BY 1, 2, 3, 4"""
    for page, carrier, visuals in _PAGES
    for visual in visuals.split()
)
_CAUSE_CHARTS = " UNION ALL ".join(
    f"""SELECT '{page}' AS page, 'cause' AS visual, {carrier} AS carrier, cause AS label,
        sum(cause_minutes)::BIGINT AS minutes
    FROM ({_CAUSE_MINUTES}) WHERE {HAS_VALID_FOREIGN_KEYS} GROUP BY 1, 2, 3, 4"""
    for page, carrier, _ in _PAGES[1:]
)
_CAUSE_SHARE = rounded_pct("minutes", "sum(minutes) OVER (PARTITION BY page, carrier)")
DASHBOARD_PAGE_MEASURES = " UNION ALL ".join(
    f"""SELECT page, visual, carrier AS carrier_code,
        (SELECT carrier_name FROM carriers c WHERE c.carrier_code = carrier) AS carrier_name, label, measure, value
    FROM ({charts}) UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(* EXCLUDE (page, visual, carrier, label))))"""
    for charts in (
        _KPI_CHARTS,
        f"SELECT *, {_CAUSE_SHARE} AS share_pct FROM ({_CAUSE_CHARTS})",
    )
)

_JUDGED = f"""(
    SELECT carrier_code, {DELAY} < 15 AS is_standard, unnest(['standard', 'non_negative', 'not_late']) AS definition,
        unnest([{DELAY} < 15, {DELAY} >= 0, {DELAY} <= 0]) AS is_met
    FROM {_OPERATED})"""
ON_TIME_DEFINITION_COMPARISON = f"""
SELECT *, if(scope = 'carrier', rank() OVER (PARTITION BY scope, definition ORDER BY on_time_pct DESC), NULL)::INT
    AS carrier_rank
FROM (
    SELECT if(grouping(carrier_code) = 1, 'all', 'carrier') AS scope, carrier_code, definition,
        count(carrier_code) AS flights, {count_if("is_met")} AS on_time,
        {count_if("is_met <> is_standard")} AS reclassified,
        {rounded_pct(count_if("is_met"), "count(carrier_code)")} AS on_time_pct,
        {rounded_pct(f"{count_if('is_met')} - {count_if('is_standard')}", "count(carrier_code)")} AS gap_points
    FROM (SELECT unnest(['standard', 'non_negative', 'not_late']) AS definition) LEFT JOIN {_JUDGED} USING (definition)
    GROUP BY definition, ROLLUP (carrier_code))
WHERE scope = 'all' OR flights > 0"""
