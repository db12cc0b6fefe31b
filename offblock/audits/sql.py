"""DuckDB reference queries that the tests run on the input tables to verify each audit."""

from offblock.operators.sql import (
    DATE_DIMENSION,
    DELAY,
    FLIGHT_COLUMN_LIST,
    HEADERS,
    IN_CALENDAR,
    MONTH_START,
    ON_TIME_PCT,
    parse_time,
    conform_to_staging,
    converted,
    count_if,
    try_cast_int,
    month_first,
    number,
    rounded_pct,
    trimmed,
    valid_clock,
)
from offblock.schemas import (
    CAUSE_COLUMNS,
    TIME_COLUMNS,
    EXPORT_HEADERS,
    FLIGHT_COLUMNS,
    MAX_LENGTHS,
    NATURAL_KEY,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
)


def _raw_hour(text: str) -> str:
    return number(f"split_part({text}, ':', 1)")


def _minute_of_day(text: str) -> str:
    return f"(hour({text}::TIME) * 60 + minute({text}::TIME))"


LOCATE_EXPORT_HEADERS = f"""
SELECT file_name, header_line, count(*) AS line_count,
    sum((line_no > header_line)::INT)::BIGINT AS lines_after
FROM export_lines LEFT JOIN {HEADERS} USING (file_name) GROUP BY ALL"""

EXPORT_HEADER_DRIFT = f"""
SELECT file_name, len(headings)::INT AS heading_count,
    coalesce(array_to_string(list_filter(
        {list(EXPORT_HEADERS)}, lambda c, i: NOT list_contains(headings, expected[i])), '|'), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(
        headings, lambda h: NOT list_contains(expected, h)), '|'), '') AS extra_headings,
    (list_filter(headings, lambda h, i: list_contains(expected, h) AND list_position(headings, h) = i)
        <> list_filter(expected, lambda h: list_contains(headings, h)))::INT AS is_reordered
FROM (SELECT *, {list(EXPORT_HEADERS.values())} AS expected FROM {HEADERS})"""

ORIGIN_FROM_FILE_NAME = """
SELECT file_name, name_origin, manifest_origin,
    coalesce(manifest_origin, name_origin) AS origin_airport,
    coalesce(manifest_origin <> name_origin, false)::INT AS is_conflict, count(*) AS raw_rows
FROM (
    SELECT file_name, origin_airport AS manifest_origin,
        if(regexp_matches(file_name, '^[A-Za-z]{3}_'), upper(file_name[1:3]), NULL) AS name_origin
    FROM raw_departures LEFT JOIN export_manifest USING (file_name))
GROUP BY ALL"""

DATE_FORMAT_AUDIT = rf"""
SELECT file_name,
    CASE WHEN shape IS NULL THEN 'missing'
        WHEN regexp_full_match(shape, '00?/00?/0000') THEN 'slash'
        WHEN regexp_full_match(shape, '00?-00?-0000') THEN 'dash'
        WHEN regexp_full_match(shape, '00?[/-]00?[/-]0000') THEN 'mixed'
        WHEN shape = '0000-00-00' THEN 'iso'
        ELSE 'other' END AS date_format,
    count(*) AS row_count, min(row_no) AS first_row, max(row_no) AS last_row,
    count(parsed) AS recovered, count(parsed) FILTER (shape LIKE '%-%') AS lost_if_slash_only
FROM (
    SELECT *, {month_first("flight_date")} AS parsed,
        regexp_replace({trimmed("flight_date")}, '\d', '0', 'g') AS shape
    FROM raw_departures)
GROUP BY ALL"""

_CONVERSIONS = {
    "flight_date": month_first("flight_date"),
    **{column: try_cast_int(number(column)) for column in NUMERIC_COLUMNS},
    **{column: parse_time(column, "pad") for column in TIME_COLUMNS},
}
CONVERSION_FAILURE_AUDIT = " UNION ALL ".join(
    f"""SELECT file_name, '{column}' AS column_name, count(*) - count({column}) AS missing,
        count({cast_expr}) AS converted, count({column}) - count({cast_expr}) AS failed
    FROM raw_departures GROUP BY file_name"""
    for column, cast_expr in _CONVERSIONS.items()
)

_SLASHED = count_if("raw_date NOT LIKE '%-%'")
DATE_LOSS_KPI_IMPACT = f"""
SELECT {MONTH_START} AS month_start, count(*) AS flights, {ON_TIME_PCT} AS on_time_pct,
    {_SLASHED} AS slash_flights,
    {rounded_pct(count_if(f"raw_date NOT LIKE '%-%' AND {DELAY} < 15"), _SLASHED)}
        AS slash_on_time_pct,
    {rounded_pct(f"count(*) - {_SLASHED}", "count(*)")} AS lost_pct
FROM {converted("raw_departures")} WHERE is_clean AND is_cancelled = 0 GROUP BY ALL"""

_PAST_MIDNIGHT = " OR ".join(f"{_raw_hour(column)} >= 24" for column in TIME_COLUMNS)
_ISSUES = {
    "date_failed": "raw_date IS NOT NULL AND flight_date IS NULL",
    "row_dropped": "NOT is_clean",
    "date_recovered": "is_clean AND raw_date LIKE '%-%'",
    "origin_restored": "is_clean",
    "cancellation_flagged": "is_clean AND is_cancelled = 1",
    "clock_out_of_range": f"is_clean AND ({_PAST_MIDNIGHT})",
}
DATA_QUALITY_SUMMARY = f"WITH listed AS {converted('raw_departures')}" + " UNION ALL ".join(
    f"""SELECT '{issue}' AS issue, {count_if(condition)} AS rows_affected,
        {rounded_pct(count_if(condition), "count(*)")} AS affected_pct
    FROM listed""" for issue, condition in _ISSUES.items()
)

_CLOCK_VALUES = f"""(
    SELECT column_name, raw_value, count(*) AS occurrences
    FROM interim_flights UNPIVOT (raw_value FOR column_name IN ({", ".join(TIME_COLUMNS)}))
    GROUP BY ALL)"""

CLOCK_POLICY_COMPARISON = f"""
SELECT *, {parse_time("raw_value", "pad")} AS padded, {parse_time("raw_value", "wrap")} AS wrapped,
    {parse_time("raw_value", "strict")} AS strict
FROM {_CLOCK_VALUES}"""

CLOCK_RANGE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS present,
        {count_if(f"{_raw_hour(column)} >= 24")} AS out_of_range,
        {count_if(f"{column} IS NOT NULL AND {_raw_hour(column)} IS NULL")} AS unreadable
    FROM interim_flights""" for column in TIME_COLUMNS
)

CLOCK_RANGE_EXAMPLES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, raw_value)::INT
        AS example_rank,
    raw_value, occurrences
FROM {_CLOCK_VALUES} WHERE raw_value[1:3] IN ('24:', '25:', '26:') QUALIFY example_rank <= 5"""

FLIGHT_VALUE_COUNTS = """
SELECT column_name, value, count(*) AS row_count,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC)::INT AS frequency_rank
FROM interim_flights UNPIVOT (value FOR column_name IN (carrier_code, origin_airport))
GROUP BY column_name, value"""

PREVIEW_LOAD_ROWS = f"""
SELECT flight_date, carrier_code, flight_number, origin_airport, {", ".join(TIME_COLUMNS)}
FROM {conform_to_staging("interim_flights", "wrap")} ORDER BY ALL NULLS FIRST LIMIT 20"""

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
        {count_if(f"{column} IS NULL")} AS null_rows,
        {rounded_pct("null_rows", "total_rows")} AS null_pct
    FROM staged_flights""" for column in FLIGHT_COLUMNS
)

_RULES = [
    *((column, "not_null", f"{column} IS NULL") for column in REQUIRED_COLUMNS),
    *(
        (column, "max_length", f"length({column}) > {max_length}")
        for column, max_length in MAX_LENGTHS.items()
    ),
    *((column, "valid_clock", f"NOT {valid_clock(column)}") for column in TIME_COLUMNS),
    ("is_cancelled", "zero_or_one", "is_cancelled NOT IN (0, 1)"),
]
COLUMN_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations
    FROM staged_flights WHERE {violation_expr}"""
    for column, rule, violation_expr in _RULES
)

_REJECTIONS = {
    f"{column}:{rule}": violation_expr for column, rule, violation_expr in _RULES
} | {
    "fk_flights_carrier": "carrier_code NOT IN (SELECT carrier_code FROM carriers)",
    "fk_flights_origin": "origin_airport NOT IN (SELECT airport_code FROM airports)",
    "fk_flights_date": f"NOT {IN_CALENDAR}",
}
_REASONS = ", ".join(
    f"if({violation_expr}, '{reason}', NULL)"
    for reason, violation_expr in _REJECTIONS.items()
)
LOAD_DRY_RUN = f"""
SELECT reason, count(*) AS rejected_rows, {count_if("len(reasons) = 1")} AS sole_reason_rows
FROM (
    SELECT reasons, unnest(reasons) AS reason
    FROM (SELECT list_distinct([{_REASONS}]) AS reasons FROM {conform_to_staging("interim_flights", "wrap")}))
GROUP BY reason"""

_KEYS = {
    "flights": ["flight_id"],
    "carriers": ["carrier_code"],
    "airports": ["airport_code"],
    "staged_flights": NATURAL_KEY,
}
PRIMARY_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
        {count_if("nth IS NULL")} AS null_key_rows, {count_if("nth = 1")} AS distinct_keys,
        {count_if("nth = 2")} AS repeated_keys, {count_if("nth > 1")} AS surplus_rows,
        (null_key_rows + repeated_keys = 0)::INT AS is_valid
    FROM (
        SELECT CASE WHEN {" AND ".join(f"{column} IS NOT NULL" for column in key)}
            THEN row_number() OVER (PARTITION BY {", ".join(key)}) END AS nth
        FROM {table})""" for table, key in _KEYS.items()
)

DATE_COVERAGE = (
    f"WITH calendar AS (SELECT date_key AS flight_date FROM {DATE_DIMENSION})"
    + " UNION ALL ".join(
        f"""SELECT '{table}' AS dataset, count(*) AS row_count, min(flight_date) AS first_date,
        max(flight_date) AS last_date, count(DISTINCT flight_date) AS distinct_days,
        {count_if(f"NOT {IN_CALENDAR}")} AS rows_outside,
        (SELECT count(*) FROM (FROM calendar EXCEPT SELECT flight_date FROM {table})) AS days_missing
    FROM {table}"""
        for table in ("interim_flights", "staged_flights", "flights", "calendar")
    )
)

REPEATED_FLIGHT_AUDIT = f"""
SELECT {", ".join(NATURAL_KEY)}, count(*) AS copies, count(DISTINCT row({FLIGHT_COLUMN_LIST})) AS versions,
    min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id
FROM flights GROUP BY ALL HAVING copies > 1"""

FLIGHT_CONSISTENCY_AUDIT = f"""
SELECT carrier_code, count(*) AS operated,
    {count_if(f"(scheduled + {DELAY} - actual) % 1440 <> 0")} AS delay_mismatch,
    {count_if("(actual + taxi_out_minutes - wheels_off) % 1440 <> 0")} AS taxi_mismatch,
    {count_if(f"{DELAY} < 15 AND causes > 0")} AS causes_on_short_delay,
    {count_if(f"{DELAY} >= 15 AND causes = 0")} AS late_without_causes,
    {count_if("actual_elapsed_minutes = 0")} AS zero_elapsed
FROM (
    SELECT *, {_minute_of_day("scheduled_departure_time")} AS scheduled,
        {_minute_of_day("actual_departure_time")} AS actual, {_minute_of_day("wheels_off_time")} AS wheels_off,
        list_sum([0, {", ".join(CAUSE_COLUMNS.values())}]) AS causes
    FROM flights WHERE is_cancelled = 0)
GROUP BY ALL"""

CANCELLATION_FLAG_AUDIT = f"""
SELECT carrier_code, count(*) AS flights, {count_if("is_cancelled = 1")} AS flagged,
    {count_if("is_cancelled = 1 AND actual_elapsed_minutes <> 0")} AS flagged_but_flew,
    {count_if(f"is_cancelled = 1 AND {DELAY} <> 0")} AS flagged_with_delay,
    {count_if("is_cancelled = 0 AND actual_elapsed_minutes = 0 AND wheels_off_time < '00:01:00'")}
        AS unflagged_lookalikes
FROM flights GROUP BY ALL"""

COVERAGE_GAPS = f"""
SELECT carrier_code, origin_airport, flight_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - flight_date - 1)::INT AS gap_days
FROM (
    SELECT *, lead(flight_date) OVER (PARTITION BY carrier_code, origin_airport ORDER BY flight_date)
        AS next_date
    FROM flights WHERE {IN_CALENDAR})
WHERE gap_days > 0"""
