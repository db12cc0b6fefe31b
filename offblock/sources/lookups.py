"""Manually maintained lookup tables for a load: carriers, airports and the export file manifest."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.cleaning import extract_origin_from_name
from offblock.schemas import TABLE_SCHEMAS
from offblock.sources.csv_files import read_csv_with_header
from offblock.sources.export_files import list_file_names
from offblock.sources.tables import literal_table, read_parquet

# Optional seed data for a warehouse's carrier and airport dimensions.
SEED_ROWS = {
    "carriers": [
        ("AA", "American Airlines", "Major"),
        ("B6", "JetBlue Airways", "Low-Cost"),
        ("OH", "PSA Airlines", "Regional"),
        ("WN", "Southwest Airlines", "Low-Cost"),
    ],
    "airports": [
        ("ATL", "Hartsfield-Jackson Atlanta Intl", "Atlanta", "GA", "Hub"),
        ("JFK", "John F. Kennedy International", "New York", "NY", "Hub"),
        ("LEX", "Blue Grass Airport", "Lexington", "KY", "Regional"),
        ("MIA", "Miami International Airport", "Miami", "FL", "Hub"),
    ],
}


def read_lookup(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read `carriers`, `airports` or `export_manifest` from a CSV file with a header, or from Parquet."""
    if path.endswith(".csv"):
        return read_csv_with_header(spark, path, TABLE_SCHEMAS[name])
    return read_parquet(spark, path, name)


def seed_dimension(spark: SparkSession, name: str) -> DataFrame:
    """Return the built-in seed data for `carriers` or `airports`."""
    return literal_table(spark, SEED_ROWS[name], TABLE_SCHEMAS[name])


def manifest_from_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of the files in a folder that are named after their origin, like `mia_2024.csv`.

    Cleaning reports any other file as `unlisted`.
    """
    return (
        list_file_names(spark, folder)
        .select("file_name", extract_origin_from_name().alias("origin_airport"))
        .dropna()
    )
