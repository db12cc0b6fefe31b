"""The date dimension and the star schema joins from flights to all three dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import as_flag
from offblock.functions.dates import DEFAULT_CALENDAR, Calendar, day_attributes
from offblock.functions.flights import departure_hour, is_on_time
from offblock.operators.joins import join_lookup
from offblock.schemas import FLIGHT_COLUMNS


def date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    days = spark.range(calendar.day_count, numPartitions=1).select(
        day.alias("date_key")
    )
    return days.withColumns(day_attributes(F.col("date_key"), calendar))


def as_origin_dimension(airports: DataFrame) -> DataFrame:
    """Rename the airport dimension's key to match the `origin_airport` join key on flights."""
    return airports.withColumnRenamed("airport_code", "origin_airport")


def filter_known_codes(
    totals: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Keep the aggregated rows whose carrier and origin both exist in their dimensions."""
    # Use inner joins: Spark would push a semi join below the aggregate and apply it to every flight.
    matched = totals.join(carriers, "carrier_code").join(
        as_origin_dimension(airports), "origin_airport"
    )
    return matched.select(*totals.columns)


def star_view(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Join flights to the carrier, origin and date dimensions, dropping unmatched flights."""
    origins = as_origin_dimension(airports)
    dates = date_dimension(flights.sparkSession, calendar).withColumnRenamed(
        "date_key", "flight_date"
    )
    enriched = flights.filter(calendar.contains()).select("flight_id", *FLIGHT_COLUMNS)
    for key, dimension in {
        "carrier_code": carriers,
        "origin_airport": origins,
        "flight_date": dates,
    }.items():
        enriched = join_lookup(enriched, dimension, [key], spread_by=["flight_id"])
    return enriched.select(
        "*", departure_hour(), as_flag(is_on_time()).alias("is_on_time")
    )
