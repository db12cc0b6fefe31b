"""Generate input tables by sampling from pools of edge-case values.

All data is synthetic, and the malformed text is intentional. The pools are small, so duplicates,
ties and collisions are frequent, and sampling is skewed towards the first value in each pool.
"""

import math
import random
from datetime import date, datetime, timedelta

from offblock.schemas import (
    CAUSE_COLUMNS,
    TIME_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_HEADERS,
    FLIGHT_COLUMNS,
    NULL_MARKERS,
    NUMERIC_COLUMNS,
)
from tests.building import AIRPORTS, CARRIERS, HEADER, flight

INT_MAX = 2**31 - 1
BOM = "\N{BYTE ORDER MARK}"

CARRIER_CODES = ["Q1", "Q2", "Q3", "X1", "q1", "Q1 ", "ZZ", "", "é✈", "𝒬𝒬", "a=b"]
ORIGINS = ["QAA", "QBB", "QCC", "qaa", "XXX", "", "1:Q", "pool"]
DESTINATIONS = ["QBB", "QAA", "QCC", "FAR", "QAA ", ""]
TAIL_NUMBERS = ["T1", "T2", "t1", "", None, "T,3", 'T"4"', " T5 ", "ELEVENCHARS"]
DAYS = [
    *(date(2024, 3, 10) + timedelta(days) for days in range(-12, 3)),
    date(2023, 11, 5),
    date(2023, 2, 28),
    date(2023, 3, 1),
    date(2022, 7, 4),
    date(2022, 1, 1),
    date(2026, 2, 28),
    date(2021, 12, 31),
    date(2026, 3, 1),
    date(1969, 12, 31),
]
TIMES = [
    "08:00:00",
    "00:00:00",
    "01:30:00",
    "02:30:00",
    "09:00:00",
    "09:00:30",
    "10:00:31",
    "23:59:59",
]
DELAYS = [20, 0, -1, -30, 14, 15, 16, 45, 600, 1500, 4000, None]

RAW_DATES = [
    *(
        "03/10/2024",
        "03-10-2024",
        "3/1-2023",
        " 1/1/2022\t",
        "\v02/29/2024\f",
        "02/29/2023",
    ),
    *(
        "2024-03-10",
        "2024/3/1",
        "13/01/2024",
        "1/1/24",
        "01/01/0000",
        "01/01/0001",
        "12/31/9999",
    ),
    *(
        "10/10/1582",
        "02/29/1500",
        "0000-01-01",
        "03/10/2024 00:00",
        "001/1/2024",
        "０1/01/2024",
    ),
    *("03/01/2026", "\N{NO-BREAK SPACE}1/1/2022", "", " ", None),
]
RAW_NUMBERS = [
    *(
        "12",
        "0",
        "0",
        "-0",
        "0.0",
        "0102",
        "12.0",
        "17.5",
        "+8",
        "-5",
        "1e2",
        "1E-1",
        "5.",
        ".5",
    ),
    *(
        " 7\t",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e999",
        "-1e999",
        "3d",
        "1f",
        "NaN",
        "inf",
    ),
    *("Infinity", "0x10", "1,204", "1_000", "４２", "-", ".", "e5", "1 2", "", None),
]
RAW_TIMES = [
    *(
        "08:05",
        "00:00",
        "00:00",
        "00:00:00",
        "00:005",
        " 00:00",
        "0:00",
        "8:5",
        "8:5:7",
        "24:00",
    ),
    *(
        "24:00:00",
        "24:18",
        "25:10:00",
        "26:01",
        "24:59",
        "25:00",
        "99:99:99",
        "10:75",
        "10:10:60",
    ),
    *(
        "\t23:59 ",
        " 24:30",
        "0805",
        "9.40",
        "1e2:00",
        "-1:00",
        "123:00",
        "1:2:3:4",
        "8:",
        ":",
        "NaT",
    ),
    *("１:00", "", None),
]
CLEAN_NUMBERS = [
    12.0,
    0.0,
    -0.0,
    -5.0,
    17.5,
    1e7,
    2.0**31 - 1,
    2.0**31,
    -(2.0**31),
    math.inf,
    None,
]
LOAD_FIELDS = [
    *(
        "",
        '""',
        "NA",
        " ",
        "007",
        "+5",
        "-5",
        "12.0",
        " 5",
        "2147483648",
        "1e2",
        "01",
        "2",
        "1",
        "0",
    ),
    *(
        "24:00:00",
        "8:00:00",
        "23:59:59",
        '"08:00:00"',
        "2023-02-30",
        "2023-5-1",
        "0000-01-01",
    ),
    *('"a,b"', '"a""b"', "QQQQ", "𝒬𝒬"),
]


class _RandomDataGenerator(random.Random):
    def pick(self, pool: list, usual: float = 0.35):
        """Return the pool's first value with probability `usual`; otherwise sample uniformly."""
        return pool[0] if self.random() < usual else self.choice(pool)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def flight(self, usual: float = 0.35) -> dict:
        return flight(
            carrier_code=self.pick(CARRIER_CODES, usual),
            flight_date=self.choice(DAYS),
            flight_number=self.pick([1, 2, 3]),
            tail_number=self.pick(TAIL_NUMBERS, usual),
            origin_airport=self.pick(ORIGINS, usual),
            destination_airport=self.choice(
                DESTINATIONS[:2] if self.random() < 0.7 else DESTINATIONS
            ),
            scheduled_elapsed_minutes=self.pick([60, 0, 500]),
            actual_elapsed_minutes=self.pick([70, 55, 0, None]),
            departure_delay_minutes=self.pick(DELAYS, 0.1),
            taxi_out_minutes=self.pick([10, 60, 90, 0, -3, 3000, None]),
            is_cancelled=int(self.random() < 0.1),
            **{column: self.choice(TIMES) for column in TIME_COLUMNS},
            **{
                column: self.pick([0, 7, 7, 30, -4, None])
                for column in CAUSE_COLUMNS.values()
            },
        )

    def raw_row(self) -> dict:
        return {
            "carrier_code": self.pick([*CARRIER_CODES, None], 0.7),
            "flight_date": self.pick(RAW_DATES, 0.5),
            "tail_number": self.pick(TAIL_NUMBERS),
            "destination_airport": self.pick([*DESTINATIONS, None], 0.7),
            **{column: self.pick(RAW_NUMBERS) for column in NUMERIC_COLUMNS},
            **{column: self.pick(RAW_TIMES) for column in TIME_COLUMNS},
        }


def _generate_flights(rng: _RandomDataGenerator) -> list[dict]:
    rows = rng.with_copies([rng.flight() for _ in range(1500)])
    rows += [
        flight(
            carrier_code="Z1",
            origin_airport="QDD",
            is_cancelled=1,
            departure_delay_minutes=90,
        )
    ]
    rows += [
        flight(
            carrier_code="N0",
            tail_number="N0",
            departure_delay_minutes=None,
            taxi_out_minutes=None,
        )
    ]
    max_values = dict.fromkeys(NUMERIC_COLUMNS, INT_MAX)
    rows += [
        flight(
            carrier_code="BG",
            tail_number="BG",
            origin_airport="QBB",
            scheduled_departure_time=time,
            **max_values,
        )
        for time in TIMES[:3]
    ]
    # A service with streaks of consecutive late months, one of which spans a year boundary.
    months = [(2022, 11), (2022, 12), (2023, 1), (2023, 3), (2023, 4)]
    rows += [
        flight(
            flight_date=date(year, month, day),
            tail_number=None,
            departure_delay_minutes=15 * (day > 4),
        )
        for year, month in months
        for day in range(1, 11)
    ]
    # An origin with no disruptions until a day on which all its flights are cancelled.
    rows += [
        flight(
            origin_airport="CLM",
            flight_date=date(2025, 1, day),
            is_cancelled=int(day == 9),
        )
        for day in range(1, 10)
        for _ in range(3)
    ]
    ids = rng.sample([*range(-5, len(rows)), *range(2**40, 2**40 + 50)], len(rows))
    return [
        {**row, "flight_id": flight_id}
        for row, flight_id in zip(rows, ids, strict=True)
    ]


def _generate_revisions(rng: _RandomDataGenerator, flights: list[dict]) -> list[dict]:
    singleton_ids = [row["flight_id"] for row in flights if row["carrier_code"] == "N0"]
    ids = [row["flight_id"] for row in flights[:80]] + [2**50, 2**50 + 1, 2**50 + 2]
    rows = []
    for revision_id in range(400):
        row = rng.flight()
        revised_at = datetime.combine(
            row["flight_date"], datetime.min.time()
        ) + timedelta(
            days=rng.choice([-1, 0, 1, 2, 7, 8, 30, 31]),
            minutes=rng.choice([0, 150, 1439]),
        )
        is_deleted = rng.random() < 0.25
        if is_deleted or rng.random() < 0.3:
            row |= dict.fromkeys(
                FLIGHT_COLUMNS if is_deleted else [rng.choice(FLIGHT_COLUMNS)]
            )
        metadata = {
            "revision_id": revision_id,
            "revised_at": revised_at,
            "is_deleted": int(is_deleted),
        }
        rows.append({**row, **metadata, "flight_id": rng.pick(ids)})
    tombstone = {
        "revision_id": 2**45,
        "flight_id": singleton_ids[0],
        "revised_at": datetime(2024, 1, 1),
        "is_deleted": 1,
    }
    return rng.with_copies([*rows, tombstone])


def _generate_export_files(rng: _RandomDataGenerator) -> dict[str, list[str]]:
    def format_field(value: str | None) -> str:
        value = rng.choice(NULL_MARKERS) if value is None else value
        if "," in value or '"' in value or rng.random() < 0.03:
            return '"' + value.replace('"', '""') + '"'
        return value

    def make_lines(columns: list[str], count: int) -> list[str]:
        rows = (
            [format_field(row.get(c, "extra")) for c in columns]
            for row in (rng.raw_row() for _ in range(count))
        )
        return [
            ",".join(rng.pick([row, row[:5], row[:1], [*row, ""], [" \t"], []], 0.8))
            for row in rows
        ]

    standard_cols = list(EXPORT_COLUMNS)
    reversed_cols = ["carrier_code", *EXPORT_COLUMNS[:0:-1]]
    drifted_cols = [
        "Record",
        "carrier_code",
        "flight_date",
        "",
        *standard_cols[4:],
        "flight_number",
        "flight_date",
    ]
    headers = {**EXPORT_HEADERS, "Record": "Record", "": ""}
    return {
        "qaa_q1.csv": [
            "Sorted by Carrier Code",
            "",
            "x" * 70_000,
            HEADER,
            *make_lines(standard_cols, 500),
            HEADER,
            "End",
        ],
        "QBB x1 [2] (copy).csv": [
            f"{line}\r" for line in (BOM + HEADER, *make_lines(standard_cols, 60))
        ],
        "qcc+50%25 #é{a,b}.csv": [
            ",".join(f'"{headers[c]}"' for c in reversed_cols),
            *make_lines(reversed_cols, 60),
        ],
        "xxx_q1.csv": [
            " Carrier Code",
            ",".join(headers[c] for c in drifted_cols),
            *make_lines(drifted_cols, 60),
        ],
        "qaa_false_start.csv": [
            "Carrier Codes used",
            HEADER,
            *make_lines(standard_cols, 5),
        ],
        "qaa_header_only.csv": [HEADER],
        "qaa_no_header.csv": ["carrier code,date", *make_lines(standard_cols, 5)],
        "qaa_blank.csv": [""],
        "unlisted.csv": [HEADER, *make_lines(standard_cols, 10)],
    }


def _generate_staged_row(rng: _RandomDataGenerator) -> dict:
    faults = [
        {},
        {rng.choice(FLIGHT_COLUMNS): None},
        {rng.choice(TIME_COLUMNS): rng.choice([*RAW_TIMES, "08:00:00\n"])},
        {"is_cancelled": 2},
        {"flight_date": date(2030, 1, 1)},
    ]
    return rng.flight(usual=0.7) | rng.pick(faults)


def _generate_interim_row(rng: _RandomDataGenerator) -> dict:
    return rng.flight() | {
        **{column: rng.pick(CLEAN_NUMBERS) for column in NUMERIC_COLUMNS},
        **{column: rng.pick([*RAW_TIMES, "08:05\n"], 0.1) for column in TIME_COLUMNS},
        "flight_number": rng.pick([1.0, 1.5, 1e12]),
        "tail_number": rng.pick(
            [*TAIL_NUMBERS, "two\nlines", "cr\r", "both\r\n", "#1", "back\\slash"]
        ),
    }


def _generate_load_line(rng: _RandomDataGenerator) -> str:
    row = rng.flight(usual=0.8) | {"tail_number": "T1"}
    fields = [
        "" if row[column] is None else str(row[column]) for column in FLIGHT_COLUMNS
    ]
    fields[rng.randrange(len(fields))] = rng.pick(LOAD_FIELDS)
    return ",".join(
        rng.pick(
            [fields, fields[:-1], [*fields, ""], [], FLIGHT_COLUMNS, [""] * 19], 0.9
        )
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    flights = _generate_flights(rng)
    files = _generate_export_files(rng)
    origins = {
        name: name[:3].upper()
        for name in [*files, "qdd_absent.csv"]
        if name != "unlisted.csv"
    }
    origins["qaa_false_start.csv"] = "QCC"
    return {
        "carriers": CARRIERS,
        "airports": AIRPORTS,
        "flights": flights,
        "flight_revisions": _generate_revisions(rng, flights),
        "export_manifest": [
            {"file_name": name, "origin_airport": code}
            for name, code in origins.items()
        ],
        "export_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in reversed(list(enumerate(lines)))
        ],
        "raw_departures": [
            {
                "file_name": rng.pick([*files, "qzz_q1.csv"]),
                "row_no": row_no,
                **rng.raw_row(),
            }
            for row_no in range(1, 1500)
        ],
        "interim_flights": rng.with_copies(
            [_generate_interim_row(rng) for _ in range(700)]
        ),
        "load_lines": [
            {"line_id": line_id, "line_text": _generate_load_line(rng)}
            for line_id in range(1500)
        ],
        "staged_flights": rng.with_copies(
            [*(_generate_staged_row(rng) for _ in range(150)), {}]
        ),
    }
