"""The six standard reports.

Each report takes pre-aggregated totals (see `operators.totals`) at its own grain or finer. A report
run alone uses totals at its own grain, while `report_totals` serves all six from a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import DEFAULT_CALENDAR, Calendar, month_name, season
from offblock.functions.flights import LATE_MINUTES, departure_hour
from offblock.functions.ratios import (
    ratio_in_hundredths,
    rounded_ratio,
    truncated_ratio,
)
from offblock.functions.text import pad_two_digits
from offblock.operators.reshape import stack_records, union_all
from offblock.operators.totals import (
    avg_delay_min,
    cancel_rate_pct,
    flight_totals,
    on_time_pct,
    roll_up,
    standard_kpis,
)

# Label columns for each report, followed by sort-only columns. Neither are treated as measures.
REPORT_LABELS = {
    "headline_kpis": (),
    "carrier_comparison": ("carrier_name", "carrier_type"),
    "seasonal_pattern": ("season",),
    "monthly_trend": ("month_name",),
    "hourly_pattern": ("departure_hour",),
    "delay_cause_totals": (),
}
_SORT_COLUMNS = ("month_num",)


def month_num(calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Return the flight's month number, or null if its date is outside the calendar."""
    return (
        F.when(calendar.contains(), F.month("flight_date"))
        .cast("tinyint")
        .alias("month_num")
    )


def report_totals(
    flights: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    late_minutes: int = LATE_MINUTES,
) -> DataFrame:
    """Aggregate flights by carrier, month of year and hour, a grain that supports every standard report."""
    group_keys = "carrier_code", month_num(calendar), departure_hour()
    return flight_totals(flights, *group_keys, late_minutes=late_minutes)


def _operated_by(totals: DataFrame, key_name: str, group_key: Column) -> DataFrame:
    """Roll up totals by non-null key, keeping groups with operated flights and adding that count as `flights`."""
    group_totals = roll_up(
        totals.filter(group_key.isNotNull()), group_key.alias(key_name)
    )
    return group_totals.filter(F.col("operated") > 0).withColumn(
        "flights", F.col("operated")
    )


def headline_kpis(totals: DataFrame, decimal_averages: bool = False) -> DataFrame:
    """Return one row of network-wide KPIs. Averages are truncated to whole minutes unless `decimal_averages` is set."""

    def average(sum_col: str, count_col: str) -> Column:
        if decimal_averages:
            return rounded_ratio(sum_col, count_col)
        return truncated_ratio(sum_col, count_col).cast("int")

    network_totals = roll_up(totals.filter(F.col("total_flights") > 0))
    return network_totals.select(
        F.zeroifnull("total_flights").alias("total_flights"),
        F.col("cancelled").alias("cancelled_flights"),
        cancel_rate_pct().alias("cancellation_rate_pct"),
        average("delay_sum", "delay_count").alias("avg_departure_delay_min"),
        average("taxi_sum", "taxi_count").alias("avg_taxi_out_min"),
        on_time_pct(),
    )


def carrier_comparison(totals: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return KPIs for known carriers, busiest first. Codes with the same name and type are grouped together."""
    carrier_totals = roll_up(
        totals.join(carriers, "carrier_code"), "carrier_name", "carrier_type"
    )
    report = carrier_totals.select("carrier_name", "carrier_type", *standard_kpis())
    return report.orderBy(F.desc("total_flights"), "carrier_name", "carrier_type")


def seasonal_pattern(totals: DataFrame) -> DataFrame:
    """Summarize operated flights by season across all years, sorted by descending average delay."""
    seasonal_totals = _operated_by(totals, "season", season(F.col("month_num")))
    report = seasonal_totals.select("season", "flights", avg_delay_min(), on_time_pct())
    return report.orderBy(F.desc("avg_delay_min"), "season")


def monthly_trend(totals: DataFrame) -> DataFrame:
    """Summarize operated flights by month of year across all years."""
    monthly_totals = _operated_by(totals, "month_num", F.col("month_num"))
    month_label = month_name("month_num").alias("month_name")
    return monthly_totals.select(
        "month_num", month_label, "flights", avg_delay_min()
    ).orderBy("month_num")


def hourly_pattern(totals: DataFrame) -> DataFrame:
    """Summarize operated flights by scheduled departure hour."""
    hourly_totals = _operated_by(totals, "departure_hour", F.col("departure_hour"))
    return hourly_totals.select("departure_hour", "flights", avg_delay_min()).orderBy(
        "departure_hour"
    )


def delay_cause_totals(totals: DataFrame) -> DataFrame:
    """Return one row with the total delay minutes attributed to each cause."""
    return roll_up(totals).select(
        F.col("carrier_sum").alias("carrier_delay_total"),
        F.col("late_aircraft_sum").alias("late_aircraft_total"),
        F.col("nas_sum").alias("nas_delay_total"),
        F.col("weather_sum").alias("weather_delay_total"),
        F.col("security_sum").alias("security_delay_total"),
    )


def all_reports(totals: DataFrame, carriers: DataFrame) -> dict[str, DataFrame]:
    """Build all six reports, keyed by name, from materialized `report_totals`."""
    return {
        "headline_kpis": headline_kpis(totals),
        "carrier_comparison": carrier_comparison(totals, carriers),
        "seasonal_pattern": seasonal_pattern(totals),
        "monthly_trend": monthly_trend(totals),
        "hourly_pattern": hourly_pattern(totals),
        "delay_cause_totals": delay_cause_totals(totals),
    }


def to_long_format(reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot standard reports into one table of `report`, `group_label`, `metric` and `value`."""

    def melt(name: str, report: DataFrame) -> DataFrame:
        label_cols = REPORT_LABELS[name]
        label = F.concat_ws("|", *label_cols) if label_cols else F.lit("ALL")
        measures = [
            column
            for column in report.columns
            if column not in label_cols + _SORT_COLUMNS
        ]
        metric_rows = stack_records(
            {"metric": m, "value": F.col(m).cast("double")} for m in measures
        )
        return report.select(
            F.lit(name).alias("report"), label.alias("group_label"), metric_rows
        )

    return union_all(melt(name, report) for name, report in reports.items())


def kpi_extremes(totals: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the best and worst carrier, season, month and hour by rounded average delay."""
    month = F.col("month_num")
    dimensions = {
        "carrier": (F.col("carrier_name"), F.col("carrier_type")),
        "season": (season(month), ""),
        "month": (month_name(month), ""),
        "hour": (pad_two_digits(F.col("departure_hour")), ""),
    }
    labelled_totals = totals.join(carriers, "carrier_code", "left").select(
        "delay_sum",
        "delay_count",
        stack_records(
            {"dimension": d, "label": label, "kind": kind}
            for d, (label, kind) in dimensions.items()
        ),
    )
    avg_delays = (
        roll_up(labelled_totals, "dimension", "label", "kind")
        .select(
            "dimension",
            "label",
            ratio_in_hundredths("delay_sum", "delay_count").alias("delay"),
        )
        .dropna()
    )
    extremes = avg_delays.groupBy("dimension").agg(
        F.min_by("label", F.struct("delay", "label")).alias("best_label"),
        F.min_by("label", F.struct(F.negative("delay"), "label")).alias("worst_label"),
        F.min("delay").alias("best"),
        F.max("delay").alias("worst"),
    )
    min_delay = F.col("best")
    max_delay = F.col("worst")
    return extremes.select(
        "dimension",
        "best_label",
        (min_delay / 100).alias("best_delay_min"),
        "worst_label",
        (max_delay / 100).alias("worst_delay_min"),
        ((max_delay - min_delay) / 100).alias("gap_min"),
        F.when(min_delay > 0, rounded_ratio(max_delay, min_delay)).alias("ratio"),
    )
