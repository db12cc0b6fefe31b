"""On-time performance trends.

Flights are pre-aggregated to daily, monthly or yearly totals before any window is applied, so each
window has one row per period for an airport or carrier, regardless of flight volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    month_index,
    month_start,
)
from offblock.functions.flights import is_disrupted, is_operated
from offblock.functions.ratios import percent
from offblock.operators.totals import (
    CAUSE_TOTALS,
    avg_delay_min,
    flight_totals,
    late_flights,
    on_time_pct,
    standard_kpis,
)


def _year_num() -> Column:
    return F.year("flight_date").alias("year_num")


def _lag_by_period(column: str, window: WindowSpec, offset: int) -> Column:
    """Return the value exactly `offset` periods earlier. Unlike `lag`, return null if that period has no row."""
    return F.max(column).over(window.rangeBetween(-offset, -offset))


def _origin_date_window() -> WindowSpec:
    return Window.partitionBy("origin_airport").orderBy(F.unix_date("flight_date"))


def annual_kpis(
    flights: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    exclude_partial: bool = False,
) -> DataFrame:
    """Return the standard KPIs per year. Partial years are flagged, or dropped if `exclude_partial` is set."""
    is_partial = calendar.is_partial_year(F.col("year_num"))
    yearly_totals = flight_totals(flights.filter(calendar.contains()), _year_num())
    if exclude_partial:
        yearly_totals = yearly_totals.filter(is_partial == 0)
    return yearly_totals.select(
        "year_num", is_partial.alias("is_partial_year"), *standard_kpis()
    )


def like_for_like_years(
    flights: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare carrier KPIs year over year, using only the months covered by the calendar's final year."""
    is_comparable_month = F.month("flight_date") <= calendar.last_day.month
    comparable_flights = flights.filter(
        is_operated() & calendar.contains() & is_comparable_month
    )
    yearly_kpis = flight_totals(comparable_flights, "carrier_code", _year_num()).select(
        "carrier_code",
        "year_num",
        F.col("operated").alias("flights"),
        avg_delay_min(),
        on_time_pct(),
    )
    carrier_window = Window.partitionBy("carrier_code").orderBy("year_num")
    measures = "flights", "avg_delay_min", "on_time_pct"
    return yearly_kpis.withColumns(
        {f"prior_{name}": _lag_by_period(name, carrier_window, 1) for name in measures}
    )


def carrier_monthly_scorecard(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank known carriers by monthly on-time rate and add their rates from one month and one year earlier."""
    monthly_kpis = (
        flight_totals(flights.filter(is_operated()), "carrier_code", month_start())
        .join(carriers, "carrier_code")
        .select(
            "carrier_code",
            "month_start",
            F.col("operated").alias("flights"),
            on_time_pct(),
        )
    )
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("on_time_pct"))
    carrier_window = Window.partitionBy("carrier_code").orderBy(
        month_index("month_start")
    )
    return monthly_kpis.withColumns(
        {
            "month_rank": F.rank().over(rank_window),
            "prior_month_pct": _lag_by_period("on_time_pct", carrier_window, 1),
            "prior_year_pct": _lag_by_period("on_time_pct", carrier_window, 12),
        }
    )


def rolling_airport_punctuality(flights: DataFrame, window_days: int = 28) -> DataFrame:
    """Return each origin's rolling on-time rate and average delay over `window_days`, including the current day."""
    daily_totals = flight_totals(
        flights.filter(is_operated()), "origin_airport", "flight_date"
    )
    window = _origin_date_window().rangeBetween(1 - window_days, 0)
    operated, on_time, delay_sum, delay_count = (
        F.sum(column).over(window)
        for column in ("operated", "on_time", "delay_sum", "delay_count")
    )
    return daily_totals.select(
        "origin_airport",
        "flight_date",
        F.col("operated").alias("flights"),
        operated.alias(f"flights_{window_days}d"),
        percent(on_time, operated).alias(f"on_time_pct_{window_days}d"),
        F.try_divide(delay_sum, delay_count).alias(f"avg_delay_{window_days}d"),
    )


def chronically_late_flights(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Return the months in which more than half of a scheduled service's flights were late or cancelled."""
    service_key = (
        "carrier_code",
        "flight_number",
        "origin_airport",
        "destination_airport",
    )
    monthly_counts = flights.groupBy(*service_key, month_start()).agg(
        F.count("*").alias("flights"), F.count_if(is_disrupted()).alias("disrupted")
    )
    flight_count = F.col("flights")
    chronic_months = monthly_counts.filter(
        (flight_count >= min_flights) & (F.col("disrupted") * 2 > flight_count)
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_num = F.row_number().over(
        Window.partitionBy(*service_key).orderBy("month_start")
    )
    run_window = Window.partitionBy(*service_key, "run").orderBy("month_start")
    return (
        chronic_months.withColumn("run", month_index("month_start") - row_num)
        .withColumn("months_running", F.row_number().over(run_window))
        .drop("run")
    )


def disruption_days(
    flights: DataFrame,
    baseline_days: int = 28,
    min_disrupted: int = 3,
    min_baseline_flights: int = 20,
    multiplier: int = 2,
) -> DataFrame:
    """Return the days on which an origin's disruption rate was at least `multiplier` times its trailing baseline."""
    max_minutes = F.greatest(F.lit(1), *CAUSE_TOTALS.values())
    top_causes = (
        F.when(F.col(column) == max_minutes, cause)
        for cause, column in CAUSE_TOTALS.items()
    )
    daily_totals = flight_totals(flights, "origin_airport", "flight_date").select(
        "origin_airport",
        "flight_date",
        F.col("total_flights").alias("flights"),
        (F.col("cancelled") + late_flights()).alias("disrupted"),
        F.coalesce(*top_causes).alias("main_cause"),
    )
    baseline_window = _origin_date_window().rangeBetween(-baseline_days, -1)
    with_baseline = daily_totals.select(
        *daily_totals.drop("main_cause").columns,
        F.sum("flights").over(baseline_window).alias("baseline_flights"),
        F.sum("disrupted").over(baseline_window).alias("baseline_disrupted"),
        "main_cause",
    )
    # Cross-multiply to compare rates exactly. Use decimals because the products could overflow 64 bits.
    disrupted, baseline_disrupted = (
        F.col(name).cast("decimal(18,0)")
        for name in ("disrupted", "baseline_disrupted")
    )
    return with_baseline.filter(
        (disrupted >= min_disrupted)
        & (F.col("baseline_flights") >= min_baseline_flights)
        & (
            disrupted * F.col("baseline_flights")
            >= baseline_disrupted * F.col("flights") * multiplier
        )
    )
