"""DuckDB reference queries that compute each job's expected output from the input tables. Used by the tests."""

from offblock.operators.sql import (
    AVG_DELAY,
    DATE_DIMENSION,
    DELAY,
    EXPORT_ROWS,
    FLIGHT_COLUMN_LIST,
    HOUR,
    IN_CALENDAR,
    HAS_VALID_FOREIGN_KEYS,
    IS_VALID,
    HAS_KNOWN_CODES,
    KPIS,
    MONTH_START,
    ON_TIME_PCT,
    REVISED_FLIGHTS,
    SEASON,
    conform_to_staging,
    converted,
    count_if,
    month_first,
    number,
    year_first,
)
from offblock.reports import sql as reports
from offblock.schemas import TIME_COLUMNS, FLIGHT_COLUMNS, NUMERIC_COLUMNS

READ_EXPORT_ROWS = f"SELECT * FROM {EXPORT_ROWS}"

EXPORT_INGEST_REPORT = f"""
SELECT coalesce(file_name, 'TOTAL') AS file_name, origin_airport, count(line_no) AS raw_rows,
    {count_if("raw_date IS NOT NULL AND flight_date IS NULL")} AS date_parse_failures,
    {count_if("NOT is_clean")} AS rows_dropped, {count_if("is_clean")} AS clean_rows,
    {count_if("is_clean AND is_cancelled = 1")} AS cancellations
FROM export_manifest LEFT JOIN {converted(EXPORT_ROWS)} USING (file_name, origin_airport)
GROUP BY GROUPING SETS ((file_name, origin_airport), ())"""

CLEAN_RAW_DEPARTURES = f"""
SELECT file_name, row_no, {FLIGHT_COLUMN_LIST} FROM {converted("raw_departures")} WHERE is_clean"""

REPAIR_MIXED_DATES = f"""
SELECT file_name, row_no, flight_date AS raw_date, coalesce(month_first, year_first) AS flight_date,
    CASE WHEN raw_date IS NULL THEN 'missing'
        WHEN month_first IS NOT NULL THEN 'month_first'
        WHEN year_first IS NOT NULL THEN 'year_first'
        ELSE 'failed' END AS status
FROM (
    SELECT *, {month_first("flight_date")} AS month_first, {year_first("flight_date")} AS year_first
    FROM raw_departures)"""

DROPPED_ROW_QUARANTINE = f"""
SELECT file_name, row_no,
    concat_ws(',',
        if(file_name NOT IN (SELECT file_name FROM export_manifest), 'unlisted_file', NULL),
        if(carrier_code IS NULL, 'missing_carrier', NULL),
        CASE WHEN flight_date IS NULL THEN 'missing_date'
            WHEN {month_first("flight_date")} IS NULL THEN 'bad_date' END,
        CASE WHEN flight_number IS NULL THEN 'missing_flight_number'
            WHEN {number("flight_number")} IS NULL THEN 'bad_flight_number' END,
        if(destination_airport IS NULL, 'missing_destination', NULL)) AS reasons,
    carrier_code, flight_date, flight_number, destination_airport
FROM raw_departures ANTI JOIN ({CLEAN_RAW_DEPARTURES}) USING (file_name, row_no)"""

_FIELD_TEXTS = ", ".join(f"coalesce({column}::TEXT, '')" for column in FLIGHT_COLUMNS)
EXPORT_LOAD_FILE = rf"""
SELECT array_to_string(list_transform([{_FIELD_TEXTS}],
    lambda f: if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', f)), ',')
    AS line_text
FROM {conform_to_staging("interim_flights", "wrap")}"""

# ID assignment order is not guaranteed, so IDs are excluded.
PUBLISHED_FLIGHTS_WITHOUT_IDS = f"""
SELECT {FLIGHT_COLUMN_LIST}, {HOUR} AS departure_hour, month(flight_date)::INT AS flight_month
FROM staged_flights WHERE {IS_VALID}"""

BUILD_DIMENSIONS = f"SELECT * FROM {DATE_DIMENSION}"

VALIDATE_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT 'fk_flights_{name}' AS constraint_name, {column}::TEXT AS missing_value,
        count(*) AS orphan_rows, min(flight_id) AS first_flight_id
    FROM flights WHERE NOT {condition} GROUP BY {column}"""
    for name, column, condition in [
        (
            "carrier",
            "carrier_code",
            "carrier_code IN (SELECT carrier_code FROM carriers)",
        ),
        (
            "origin",
            "origin_airport",
            "origin_airport IN (SELECT airport_code FROM airports)",
        ),
        ("date", "flight_date", IN_CALENDAR),
    ]
)

APPEND_FLIGHTS_TO_DATABASE = f"""
SELECT carrier_code, count(*) AS loaded_rows, {count_if("is_cancelled = 1")} AS cancelled,
    min(flight_date) AS first_date, max(flight_date) AS last_date,
    sum({DELAY})::BIGINT AS delay_minutes,
    {" + ".join(count_if(f"{column} IS NULL") for column in TIME_COLUMNS)} AS null_clocks
FROM {conform_to_staging("interim_flights", "strict")} GROUP BY ALL"""

PUBLISH_KPI_REPORTS = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, group_label, metric, value::DOUBLE AS value
    FROM (SELECT {label} AS group_label, COLUMNS('flights|cancel|_min$|_pct$|_total$') FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (group_label))))"""
    for report, query, label in [
        ("headline_kpis", reports.HEADLINE_KPIS, "'ALL'"),
        (
            "carrier_comparison",
            reports.CARRIER_COMPARISON,
            "carrier_name || '|' || carrier_type",
        ),
        ("seasonal_pattern", reports.SEASONAL_PATTERN, "season"),
        ("monthly_trend", reports.MONTHLY_TREND, "month_name"),
        ("hourly_pattern", reports.HOURLY_PATTERN, "departure_hour::TEXT"),
        ("delay_cause_totals", reports.DELAY_CAUSE_TOTALS, "'ALL'"),
    ]
)

KPI_CUBE = f"""
SELECT grouping(carrier_code, origin_airport, year_num, season)::INT AS slice_id,
    carrier_code, origin_airport, year_num, season, {KPIS}
FROM (SELECT *, year(flight_date)::INT AS year_num, {SEASON} AS season FROM flights WHERE {HAS_VALID_FOREIGN_KEYS})
GROUP BY CUBE (carrier_code, origin_airport, year_num, season) HAVING total_flights > 0"""

WRITE_CLUSTERED_FACT = f"""
SELECT carrier_code, destination_airport, count(*) AS flights, min(flight_date) AS first_date,
    max(flight_date) AS last_date, min({DELAY}) AS min_delay, max({DELAY}) AS max_delay
FROM flights GROUP BY ALL"""

MERGE_FLIGHT_REVISIONS = f"SELECT * FROM {REVISED_FLIGHTS}"

REPLACE_RELOADED_MONTHS = f"""
SELECT carrier_code, origin_airport, {MONTH_START} AS month_start,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'replaced' ELSE 'kept' END
        AS status,
    {count_if("NOT is_new")} AS rows_before,
    if(status = 'kept', count(*), {count_if("is_new")}) AS rows_after,
    if(status = 'kept', sum({DELAY}), sum({DELAY}) FILTER (is_new))::BIGINT AS delay_minutes
FROM (
    SELECT {FLIGHT_COLUMN_LIST}, false AS is_new FROM flights
    UNION ALL SELECT {FLIGHT_COLUMN_LIST}, true FROM staged_flights WHERE {IS_VALID})
GROUP BY carrier_code, origin_airport, month_start"""

FLIGHT_REVISION_HISTORY = f"""
SELECT revision_id, flight_id, (row_number() OVER versions)::INT AS version_no,
    revised_at AS valid_from, lead(revised_at) OVER versions AS valid_to,
    (valid_to IS NULL AND is_deleted <> 1)::INT AS is_current, is_deleted, {DELAY},
    {DELAY}::BIGINT - lag({DELAY}) OVER versions AS delay_change
FROM (SELECT DISTINCT * FROM flight_revisions)
WINDOW versions AS (PARTITION BY flight_id ORDER BY revised_at, revision_id)"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT carrier_code, {MONTH_START} AS month_start, {KPIS}
FROM {REVISED_FLIGHTS} GROUP BY ALL"""

WAREHOUSE_FLIGHT_LOOKUPS = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup, flight_id, {FLIGHT_COLUMN_LIST} FROM {REVISED_FLIGHTS} WHERE {condition}"
    for name, condition in {
        "carrier": "carrier_code = (SELECT arg_min(carrier_code, flight_id) FROM flights)",
        "destination": "destination_airport = (SELECT arg_min(destination_airport, flight_id) FROM flights)",
        "date": "flight_date BETWEEN '2024-07-01' AND '2024-07-31'",
        "delay": f"{DELAY} >= 180",
    }.items()
)

EXTEND_WAREHOUSE_CALENDAR = f"""
SELECT month_start, (year(month_start) = 2026)::INT AS is_partial_year, coalesce(published, 0) AS total_flights,
    if(month_start > '2026-02-28', total_flights, 0) AS admitted,
    (SELECT count(*) FROM flights WHERE {MONTH_START} = month_start) - total_flights AS still_held,
    avg_delay_min, on_time_pct
FROM (SELECT (DATE '2022-01-01' + to_months(range::INT))::DATE AS month_start FROM range(51))
LEFT JOIN (
    SELECT {MONTH_START} AS month_start, count(*) AS published, {AVG_DELAY} AS avg_delay_min,
        {ON_TIME_PCT} AS on_time_pct
    FROM flights WHERE {HAS_KNOWN_CODES} GROUP BY 1) USING (month_start)"""

RECOVER_QUARANTINED_ROWS = f"""
WITH retried AS (
    SELECT raw.* REPLACE (
            coalesce({month_first("flight_date")}, {year_first("flight_date")}) AS flight_date,
            {", ".join(f"{number(column)} AS {column}" for column in NUMERIC_COLUMNS)}),
        coalesce(origin_airport, upper(nullif(regexp_extract(file_name, '^([A-Za-z]{{3}})_', 1), '')))
            AS origin_airport,
        string_split(reasons, ',') AS earlier
    FROM raw_departures raw
    JOIN (SELECT file_name, row_no, reasons FROM ({DROPPED_ROW_QUARANTINE})) USING (file_name, row_no)
    LEFT JOIN export_manifest USING (file_name)),
judged AS (
    SELECT *, coalesce(actual_elapsed_minutes = 0 AND wheels_off_time LIKE '00:00%', false)::INT AS is_cancelled,
        nullif(array_to_string([reason FOR reason IN earlier IF CASE reason WHEN 'bad_date' THEN flight_date IS NULL
            WHEN 'unlisted_file' THEN origin_airport IS NULL ELSE true END], ','), '') AS reasons
    FROM retried)
SELECT file_name, row_no, if(reasons IS NULL, 'recovered', 'held') AS outcome, reasons,
    {", ".join(f"if(reasons IS NULL, {column}, NULL) AS {column}" for column in FLIGHT_COLUMNS)}
FROM judged"""
