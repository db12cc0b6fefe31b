"""Query entry points that run each report against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.flights import departure_hour, is_operated
from offblock.operators.dimensions import star_view
from offblock.operators.totals import flight_totals
from offblock.reports import (
    causes,
    comparisons,
    dashboard,
    distribution,
    reliability,
    standard,
    trends,
)
from offblock.sources.tables import read_calendar, read_star, read_table, read_tables


def _monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights")
    calendar = read_calendar(spark, data_dir)
    return flight_totals(
        flights.filter(is_operated() & calendar.contains()),
        standard.month_num(calendar),
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight and cancellation counts, whole-minute average delay and taxi-out, and on-time rate."""
    return standard.headline_kpis(flight_totals(read_table(spark, data_dir, "flights")))


def carrier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers on volume, cancellations, delay, taxi-out and on-time rate."""
    flights, carriers = read_tables(spark, data_dir, "flights", "carriers")
    return standard.carrier_comparison(flight_totals(flights, "carrier_code"), carriers)


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay and on-time rate by season."""
    return standard.seasonal_pattern(_monthly_totals(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delay by month of year."""
    return standard.monthly_trend(_monthly_totals(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight volume and delay by scheduled departure hour."""
    operated = read_table(spark, data_dir, "flights").filter(is_operated())
    return standard.hourly_pattern(flight_totals(operated, departure_hour()))


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay minutes attributed to each of the five causes."""
    operated = read_table(spark, data_dir, "flights").filter(is_operated())
    return standard.delay_cause_totals(flight_totals(operated))


def kpi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst carrier, season, month and hour, and the gap between each pair."""
    flights, carriers = read_tables(spark, data_dir, "flights", "carriers")
    totals = standard.report_totals(
        flights.filter(is_operated()), read_calendar(spark, data_dir)
    )
    return standard.kpi_extremes(totals, carriers)


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cause's share of attributed minutes, plus the combined carrier and late-aircraft share."""
    operated = read_table(spark, data_dir, "flights").filter(is_operated())
    return causes.cause_shares(flight_totals(operated))


def cause_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delay causes by season and scheduled departure hour."""
    return causes.cause_mix_by_hour(
        read_table(spark, data_dir, "flights"), read_calendar(spark, data_dir)
    )


def airport_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare origin airports on volume, cancellations, delay, taxi-out and on-time rate."""
    return comparisons.airport_comparison(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare routes on volume, cancellations, delay, taxi-out and on-time rate."""
    return comparisons.route_performance(read_table(spark, data_dir, "flights"))


def methodology_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how counting cancellations as on time biases each carrier's KPIs."""
    return comparisons.methodology_comparison(read_table(spark, data_dir, "flights"))


def on_time_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-time rates and carrier rankings across on-time definitions."""
    return comparisons.on_time_definitions(read_table(spark, data_dir, "flights"))


def confounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag carrier-origin pairs where the carrier and airport effects are confounded."""
    tables = read_tables(spark, data_dir, "flights", "carriers", "airports")
    return comparisons.confounding_check(*tables)


def carrier_versus_airport_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delay with that of its peers at the same origin, month and hour."""
    return comparisons.carrier_versus_airport_peers(
        read_table(spark, data_dir, "flights")
    )


def cancel_or_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time rate with and without cancellations counted against them."""
    return reliability.cancel_or_delay(
        *read_tables(spark, data_dir, "flights", "carriers")
    )


def arrival_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much departure delay each carrier recovers before arrival."""
    return reliability.arrival_punctuality(read_table(spark, data_dir, "flights"))


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published and restated values for the carrier KPIs that the revision feed would change."""
    return reliability.kpi_restatement(
        *read_tables(spark, data_dir, "flights", "flight_revisions")
    )


def annual_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard KPIs by year, with partial years labelled."""
    return trends.annual_kpis(
        read_table(spark, data_dir, "flights"), read_calendar(spark, data_dir)
    )


def like_for_like_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the partial final year with the same months of earlier years."""
    return trends.like_for_like_years(
        read_table(spark, data_dir, "flights"), read_calendar(spark, data_dir)
    )


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time rate for each month."""
    return trends.carrier_monthly_scorecard(
        *read_tables(spark, data_dir, "flights", "carriers")
    )


def rolling_airport_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's on-time rate and average delay over a trailing 28-day window."""
    return trends.rolling_airport_punctuality(read_table(spark, data_dir, "flights"))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled services that are mostly late or cancelled, with streak lengths in months."""
    return trends.chronically_late_flights(read_table(spark, data_dir, "flights"))


def disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an origin performed twice as badly as its prior four-week baseline, with the cause."""
    return trends.disruption_days(read_table(spark, data_dir, "flights"))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of departure delay by origin."""
    return distribution.delay_percentiles(read_table(spark, data_dir, "flights"))


def delay_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of delay minutes by percentile of delayed flights, longest first."""
    return distribution.delay_concentration(read_table(spark, data_dir, "flights"))


def worst_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 flights with the longest departure delays."""
    return distribution.worst_delayed_flights(read_table(spark, data_dir, "flights"))


def dashboard_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights denormalized with their carrier, origin and date attributes."""
    return star_view(*read_star(spark, data_dir))


def dashboard_page_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures for the overview, delay analysis and carrier detail pages in long format."""
    return dashboard.page_measures(*read_star(spark, data_dir))
