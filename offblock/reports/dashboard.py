"""Pre-aggregated dashboard metrics for flights that match all three dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    month_name,
    month_start,
    season,
    weekday_name,
)
from offblock.functions.flights import departure_hour
from offblock.functions.text import pad_two_digits
from offblock.operators.dimensions import as_origin_dimension, filter_known_codes
from offblock.operators.reshape import stack_records, union_all
from offblock.operators.totals import flight_totals, roll_up, standard_kpis, sum_totals
from offblock.reports.causes import cause_shares
from offblock.scratch import materialize

CUBE_DIMENSIONS = ("carrier_code", "origin_airport", "year_num", "season")

# The charts on each page. The carrier page repeats its charts for every carrier.
PAGES = {
    "executive_overview": ("total", "year", "month_start", "carrier", "origin"),
    "delay_analysis": ("total", "season", "month", "weekday", "hour"),
    "carrier_detail": ("total", "year", "month", "origin", "hour"),
}
_PAGES_WITH_CAUSES = ("delay_analysis", "carrier_detail")


def kpi_cube(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute the standard KPIs for every grouping set of the cube dimensions.

    `slice_id` is the grouping ID, with one bit set per rolled-up dimension. Flights are pre-aggregated
    to the finest grain, so the cube's 16x row expansion applies only to those totals.
    """
    base_totals = flight_totals(
        flights.filter(calendar.contains()),
        "carrier_code",
        "origin_airport",
        F.year("flight_date").alias("year_num"),
        season(F.month("flight_date")).alias("season"),
    )
    cube_totals = (
        filter_known_codes(base_totals, carriers, airports)
        .cube(*CUBE_DIMENSIONS)
        .agg(F.grouping_id().cast("int").alias("slice_id"), *sum_totals(base_totals))
    )
    return cube_totals.select("slice_id", *CUBE_DIMENSIONS, *standard_kpis())


def page_measures(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute the measures for all three pages in one scan, with one row per data point and measure.

    Each row has a `page` and `visual`, the `carrier_code` and `carrier_name` filter (carrier page
    only), the `label` of its bar or point, a `measure` and its `value`. The `cause` charts report
    minutes and shares; the others report the standard KPIs. Carriers and origins are labelled by
    name and code. Years that the calendar does not fully cover are labelled as partial.
    """
    base_totals = flight_totals(
        flights.filter(calendar.contains()),
        "carrier_code",
        "origin_airport",
        month_start(),
        F.weekday("flight_date").alias("weekday"),
        departure_hour(),
    )
    year = F.year("month_start")
    month = F.month("month_start")
    labels = {
        "total": F.lit("ALL"),
        "carrier": F.format_string("%s (%s)", "carrier_name", "carrier_code"),
        "origin": F.format_string("%s (%s)", "airport_name", "origin_airport"),
        "year": F.concat_ws(
            " ",
            year.cast("string"),
            F.when(calendar.is_partial_year(year) == 1, "(partial)"),
        ),
        "month_start": F.col("month_start").cast("string"),
        "season": season(month),
        "month": month_name(month),
        "weekday": weekday_name(F.col("weekday") + 1),
        "hour": pad_two_digits(F.col("departure_hour")),
    }
    all_carriers = F.lit(None).cast("string")
    points = stack_records(
        {
            "page": page,
            "visual": visual,
            "carrier": (
                F.col("carrier_code") if page == "carrier_detail" else all_carriers
            ),
            "label": labels[visual],
        }
        for page, visuals in PAGES.items()
        for visual in visuals
    )
    exploded = (
        base_totals.join(carriers, "carrier_code")
        .join(as_origin_dimension(airports), "origin_airport")
        .select("*", points)
    )
    point_keys = "page", "visual", "carrier_code", "label"
    totals = materialize(
        roll_up(
            exploded, "page", "visual", F.col("carrier").alias("carrier_code"), "label"
        )
    )

    page_totals = totals.filter(
        (F.col("visual") == "total") & F.col("page").isin(*_PAGES_WITH_CAUSES)
    )
    causes = (
        cause_shares(page_totals, "page", "carrier_code", with_combined=False)
        .withColumnRenamed("cause", "label")
        .withColumn("visual", F.lit("cause"))
    )
    kpis = totals.select(*point_keys, *standard_kpis())
    measures = union_all(
        df.unpivot(point_keys, None, "measure", "value") for df in (kpis, causes)
    )
    with_carrier_names = measures.join(carriers, "carrier_code", "left")
    return with_carrier_names.select(
        "page", "visual", "carrier_code", "carrier_name", "label", "measure", "value"
    )
