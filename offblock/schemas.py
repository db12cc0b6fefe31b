"""Table schemas for each stage of a load: column names, order and types."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The flight columns in load order. Load file fields map to them by position.
FLIGHT_COLUMNS = (
    "carrier_code",
    "flight_date",
    "flight_number",
    "tail_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_time",
    "actual_departure_time",
    "scheduled_elapsed_minutes",
    "actual_elapsed_minutes",
    "departure_delay_minutes",
    "wheels_off_time",
    "taxi_out_minutes",
    "carrier_delay_minutes",
    "weather_delay_minutes",
    "nas_delay_minutes",
    "security_delay_minutes",
    "late_aircraft_delay_minutes",
    "is_cancelled",
)

# The header of each column in a departure export. Exports have no origin or cancellation flag.
EXPORT_HEADERS = {
    "carrier_code": "Carrier Code",
    "flight_date": "Date (MM/DD/YYYY)",
    "flight_number": "Flight Number",
    "tail_number": "Tail Number",
    "destination_airport": "Destination Airport",
    "scheduled_departure_time": "Scheduled departure time",
    "actual_departure_time": "Actual departure time",
    "scheduled_elapsed_minutes": "Scheduled elapsed time (Minutes)",
    "actual_elapsed_minutes": "Actual elapsed time (Minutes)",
    "departure_delay_minutes": "Departure delay (Minutes)",
    "wheels_off_time": "Wheels-off time",
    "taxi_out_minutes": "Taxi-Out time (Minutes)",
    "carrier_delay_minutes": "Delay Carrier (Minutes)",
    "weather_delay_minutes": "Delay Weather (Minutes)",
    "nas_delay_minutes": "Delay National Aviation System (Minutes)",
    "security_delay_minutes": "Delay Security (Minutes)",
    "late_aircraft_delay_minutes": "Delay Late Aircraft Arrival (Minutes)",
}
EXPORT_COLUMNS = tuple(EXPORT_HEADERS)

# Field values treated as null in an export.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = {cause: f"{cause}_delay_minutes" for cause in CAUSES}
TIME_COLUMNS = ("scheduled_departure_time", "actual_departure_time", "wheels_off_time")
NUMERIC_COLUMNS = (
    "flight_number",
    *(c for c in FLIGHT_COLUMNS if c.endswith("_minutes")),
)

# Required to identify a flight. Cleaning drops raw rows that are missing any of them.
IDENTIFYING_COLUMNS = (
    "carrier_code",
    "flight_date",
    "flight_number",
    "destination_airport",
)

# Identifies a flight outside the warehouse. Sources contain duplicates, so it cannot be a primary key.
NATURAL_KEY = ("carrier_code", "flight_date", "flight_number", "origin_airport")

# The fact table's not-null columns and maximum string lengths.
REQUIRED_COLUMNS = (
    "carrier_code",
    "flight_date",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_time",
    "scheduled_elapsed_minutes",
    "is_cancelled",
)
MAX_LENGTHS = {
    "carrier_code": 2,
    "tail_number": 10,
    "origin_airport": 3,
    "destination_airport": 3,
}


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _string_types(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


def _flight_types(numeric_type: DataType) -> dict[str, DataType]:
    return {
        **_string_types(*FLIGHT_COLUMNS),
        **dict.fromkeys(NUMERIC_COLUMNS, numeric_type),
        "flight_date": DateType(),
        "is_cancelled": IntegerType(),
    }


# Input tables are always read with these explicit schemas, without schema inference.
TABLE_SCHEMAS = {
    "export_manifest": _build_schema(**_string_types("file_name", "origin_airport")),
    "export_lines": _build_schema(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "raw_departures": _build_schema(
        file_name=StringType(), row_no=LongType(), **_string_types(*EXPORT_COLUMNS)
    ),
    "interim_flights": _build_schema(**_flight_types(DoubleType())),
    "load_lines": _build_schema(line_id=LongType(), line_text=StringType()),
    "staged_flights": _build_schema(**_flight_types(IntegerType())),
    "flights": _build_schema(flight_id=LongType(), **_flight_types(IntegerType())),
    "flight_revisions": _build_schema(
        revision_id=LongType(),
        flight_id=LongType(),
        revised_at=TimestampNTZType(),
        is_deleted=IntegerType(),
        **_flight_types(IntegerType()),
    ),
    "carriers": _build_schema(
        **_string_types("carrier_code", "carrier_name", "carrier_type")
    ),
    "airports": _build_schema(
        **_string_types("airport_code", "airport_name", "city", "state", "airport_role")
    ),
}

# The main warehouse tables, and the mapping from input tables to their warehouse equivalents.
CLEAN_FLIGHTS = "clean_flights"
STAGING = "staged_flights"
FACT = "fact_flights"
DIM_CARRIER = "dim_carrier"
DIM_AIRPORT = "dim_airport"
DIM_DATE = "dim_date"
REJECTED_FLIGHTS = "rejected_flights"
APPLIED_REVISIONS = "applied_revisions"
CLUSTERED_FACT = "clustered_flights"
WAREHOUSE_TABLES = {
    "interim_flights": CLEAN_FLIGHTS,
    "staged_flights": STAGING,
    "flights": FACT,
    "carriers": DIM_CARRIER,
    "airports": DIM_AIRPORT,
}
