"""The shared definitions, restated in plain DuckDB SQL.

Each package's `sql` module builds on these to state what its queries return, in the most direct
way rather than the most scalable one. The tests compare the two; no job runs this SQL.
"""

from offblock.schemas import (
    TIME_COLUMNS,
    EXPORT_HEADERS,
    FLIGHT_COLUMNS,
    IDENTIFYING_COLUMNS,
    MAX_LENGTHS,
    NULL_MARKERS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
)

FLIGHT_COLUMN_LIST = ", ".join(FLIGHT_COLUMNS)
DELAY = "departure_delay_minutes"
HOUR = "scheduled_departure_time[1:2]::INT"
MONTH_START = "date_trunc('month', flight_date)::DATE"
SCHEDULED_AT = "(flight_date + scheduled_departure_time::TIME)"
IN_CALENDAR = "flight_date BETWEEN DATE '2022-01-01' AND DATE '2026-02-28'"
HAS_KNOWN_CODES = """carrier_code IN (SELECT carrier_code FROM carriers)
    AND origin_airport IN (SELECT airport_code FROM airports)"""
HAS_VALID_FOREIGN_KEYS = f"{HAS_KNOWN_CODES} AND {IN_CALENDAR}"
SEASON = "['Winter', 'Spring', 'Summer', 'Autumn'][month(flight_date) % 12 // 3 + 1]"
DISRUPTED = f"(is_cancelled = 1 OR {DELAY} >= 15)"
HAS_REQUIRED = " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """A quotient of integers to two decimals, halves away from zero."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    return f"(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100)"


def rounded_pct(part: str, whole: str) -> str:
    return rounded_ratio(f"100 * ({part})", whole)


def rounded_avg(value: str) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})")


AVG_DELAY = rounded_avg(f"if(is_cancelled = 0, {DELAY}, NULL)")
AVG_TAXI = rounded_avg("if(is_cancelled = 0, taxi_out_minutes, NULL)")
ON_TIME_PCT = rounded_pct(
    count_if(f"is_cancelled = 0 AND {DELAY} < 15"), count_if("is_cancelled = 0")
)
CANCEL_PCT = rounded_pct(count_if("is_cancelled = 1"), "count(*)")
KPIS = f"""count(*) AS total_flights, {count_if("is_cancelled = 1")} AS cancelled,
    {CANCEL_PCT} AS cancel_rate_pct, {AVG_DELAY} AS avg_delay_min,
    {AVG_TAXI} AS avg_taxi_min, {ON_TIME_PCT} AS on_time_pct"""


def trimmed(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _parse_date(text: str, pattern: str, order: str) -> str:
    slashed = f"replace({trimmed(text)}, '-', '/')"
    return f"""CASE WHEN regexp_full_match({slashed}, '{pattern}') AND {slashed} NOT LIKE '%0000%'
        THEN try_strptime({slashed}, '{order}')::DATE END"""


def month_first(text: str) -> str:
    return _parse_date(text, r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")


def year_first(text: str) -> str:
    return _parse_date(text, r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d")


def number(text: str) -> str:
    value = f"try_cast({trimmed(text)} AS DOUBLE)"
    return rf"""CASE WHEN isfinite({value})
        AND regexp_full_match({trimmed(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN {value} END"""


def try_cast_int(value: str) -> str:
    return f"CASE WHEN {value} = floor({value}) THEN try_cast({value} AS INT) END"


def parse_time(text: str, policy: str) -> str:
    h, m, s = (
        f"coalesce(try_cast(split_part({trimmed(text)}, ':', {n}) AS INT), 0)"
        for n in (1, 2, 3)
    )
    in_range = f"{h} < 24 AND {m} < 60 AND {s} < 60" if policy == "strict" else "true"
    return rf"""CASE WHEN regexp_full_match({trimmed(text)}, '\d\d?:\d\d?(:\d\d?)?') AND {in_range}
        THEN printf('%02d:%02d:%02d', {h} % {24 if policy == "wrap" else 100}, {m}, {s}) END"""


def valid_clock(text: str) -> str:
    return f"regexp_full_match({text}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"


def split_csv_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def converted(raw: str) -> str:
    """The rows of listed files with origin, types, `raw_date`, `is_cancelled` and `is_clean`."""
    numbers = ", ".join(f"{number(column)} AS {column}" for column in NUMERIC_COLUMNS)
    return f"""(
    SELECT *,
        coalesce(actual_elapsed_minutes = 0 AND wheels_off_time LIKE '00:00%', false)::INT
            AS is_cancelled,
        {" AND ".join(f"{column} IS NOT NULL" for column in IDENTIFYING_COLUMNS)} AS is_clean
    FROM (
        SELECT * REPLACE ({month_first("flight_date")} AS flight_date, {numbers}),
            flight_date AS raw_date
        FROM {raw} JOIN export_manifest USING (file_name)))"""


def conform_to_staging(clean: str, policy: str) -> str:
    clocks = ", ".join(
        f"{parse_time(column, policy)} AS {column}" for column in TIME_COLUMNS
    )
    numbers = ", ".join(
        f"{try_cast_int(column)} AS {column}" for column in NUMERIC_COLUMNS
    )
    return f"(SELECT * REPLACE ({clocks}, {numbers}) FROM {clean})"


WITHIN_COLUMN_LIMITS = " AND ".join(
    [
        f"coalesce(length({column}) <= {width}, true)"
        for column, width in MAX_LENGTHS.items()
    ]
    + [f"coalesce({valid_clock(column)}, true)" for column in TIME_COLUMNS]
)
IS_VALID = f"{HAS_REQUIRED} AND is_cancelled IN (0, 1) AND {WITHIN_COLUMN_LIMITS}"

STRIPPED_LINES = r"""(
    SELECT file_name, line_no, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS line
    FROM export_lines)"""

HEADERS = f"""(
    SELECT file_name, min(line_no) AS header_line, {split_csv_fields("arg_min(line, line_no)")} AS headings
    FROM {STRIPPED_LINES}
    WHERE regexp_matches(line, '^"?Carrier Code|Carrier Code,Date')
    GROUP BY file_name)"""

_FIELDS_BY_HEADER = ", ".join(
    f"fields[list_position(headings, '{heading}')] AS {column}"
    for column, heading in EXPORT_HEADERS.items()
)
EXPORT_ROWS = rf"""(
    SELECT file_name, line_no, {_FIELDS_BY_HEADER}
    FROM (
        SELECT *, CASE WHEN len(split) <= len(headings)
            THEN list_transform(split, lambda f: if(f IN {NULL_MARKERS}, NULL, f)) END AS fields
        FROM (SELECT *, {split_csv_fields("line")} AS split FROM {STRIPPED_LINES})
        JOIN {HEADERS} USING (file_name)
        WHERE line_no > header_line AND NOT regexp_full_match(line, '[ \t]*')))"""

DATE_DIMENSION = f"""(
    SELECT flight_date AS date_key, year(flight_date)::INT AS year_num,
        quarter(flight_date)::TINYINT AS quarter_num, month(flight_date)::TINYINT AS month_num,
        monthname(flight_date) AS month_name, day(flight_date)::TINYINT AS day_of_month,
        isodow(flight_date)::TINYINT AS day_of_week, dayname(flight_date) AS day_name,
        (isodow(flight_date) > 5)::INT AS is_weekend, {SEASON} AS season,
        (year(flight_date) = 2026)::INT AS is_partial_year
    FROM (SELECT DATE '2022-01-01' + range::INT AS flight_date FROM range(1520)))"""

REVISED_FLIGHTS = f"""(
    WITH winners AS (
        SELECT * FROM flight_revisions WHERE is_deleted = 1 OR ({HAS_REQUIRED})
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY revised_at DESC, revision_id DESC) = 1)
    SELECT flight_id, {FLIGHT_COLUMN_LIST}, revision_id FROM winners WHERE is_deleted <> 1
    UNION ALL SELECT flight_id, {FLIGHT_COLUMN_LIST}, NULL FROM flights ANTI JOIN winners USING (flight_id))"""
