"""Builders for small test inputs. All airlines, airports and flights are fictional."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.schemas import (
    CAUSE_COLUMNS,
    EXPORT_HEADERS,
    FLIGHT_COLUMNS,
    TABLE_SCHEMAS,
)

HEADER = ",".join(EXPORT_HEADERS.values())

CARRIERS = [
    {"carrier_code": code, "carrier_name": name, "carrier_type": carrier_type}
    for code, name, carrier_type in [
        ("Q1", "Quill Air", "Major"),
        ("Q2", "Quill Air", "Major"),
        ("Q3", "Quill Air", "Regional"),
        ("X1", "Xylo Jet", "Low-Cost"),
        ("Z1", "Zephyr Link", "Regional"),
        ("Z2", "Zero Flights", "Regional"),
    ]
]
AIRPORTS = [
    {
        "airport_code": code,
        "airport_name": name,
        "city": city,
        "state": "QS",
        "airport_role": role,
    }
    for code, name, city, role in [
        ("QAA", "Quarry Field", "Quarry", "Hub"),
        ("QBB", "O'Quinn, Côte Nord", "Quarry", "Regional"),
        ("QCC", "Quay Strip", "Quay", "Regional"),
        ("QDD", "Quiet Meadow", "Quiet", "Regional"),
    ]
]


def flight(**overrides) -> dict:
    """Build an on-time flight record, overriding or adding the given columns."""
    return {
        "carrier_code": "Q1",
        "flight_date": date(2023, 5, 10),
        "flight_number": 100,
        "tail_number": "T1",
        "origin_airport": "QAA",
        "destination_airport": "QBB",
        "scheduled_departure_time": "08:00:00",
        "actual_departure_time": "08:00:00",
        "scheduled_elapsed_minutes": 60,
        "actual_elapsed_minutes": 60,
        "departure_delay_minutes": 0,
        "wheels_off_time": "08:10:00",
        "taxi_out_minutes": 10,
        **dict.fromkeys(CAUSE_COLUMNS.values(), 0),
        "is_cancelled": 0,
        **overrides,
    }


def with_ids(flights: list[dict]) -> list[dict]:
    return [
        {"flight_id": flight_id, **row}
        for flight_id, row in enumerate(flights, start=1)
    ]


def correction(revision_id: int, flight_id: int, day: int, **overrides) -> dict:
    """Build a revision record dated the given day of June 2023."""
    metadata = {
        "revision_id": revision_id,
        "revised_at": datetime(2023, 6, day),
        "is_deleted": 0,
    }
    return flight(**{"flight_id": flight_id, **metadata, **overrides})


def tombstone(revision_id: int, flight_id: int, day: int) -> dict:
    return correction(
        revision_id, flight_id, day, is_deleted=1, **dict.fromkeys(FLIGHT_COLUMNS)
    )


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def flights_df(spark: SparkSession, flights: list[dict]) -> DataFrame:
    """Create a flights DataFrame with sequential IDs starting at 1."""
    return frame(spark, "flights", with_ids(flights))


def manifest_df(spark: SparkSession, origins: dict[str, str]) -> DataFrame:
    rows = [
        {"file_name": name, "origin_airport": origin}
        for name, origin in origins.items()
    ]
    return frame(spark, "export_manifest", rows)


def dimension_dfs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return frame(spark, "carriers", CARRIERS), frame(spark, "airports", AIRPORTS)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_export_texts(data_dir: str) -> dict[str, str]:
    """Reconstruct the contents of each file in `export_lines`, keyed by file name."""
    contents: dict[str, str] = {}
    for line in sorted(
        read_rows(data_dir, "export_lines"), key=lambda line: line["line_no"]
    ):
        contents[line["file_name"]] = (
            contents.get(line["file_name"], "") + line["line_text"] + "\n"
        )
    return contents


def write_files(directory: Path, contents: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)
