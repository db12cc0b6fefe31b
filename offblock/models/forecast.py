"""Forecast monthly average delay as a carrier effect plus a network-wide seasonal baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import month_start
from offblock.functions.flights import has_delay
from offblock.operators.totals import flight_totals, roll_up
from offblock.scratch import materialize

DEFAULT_FIRST_MONTH = date(2025, 3, 1)


def _as_decimal(minutes: Column) -> Column:
    """Cast to decimal so that sums are order-independent and forecasts are reproducible."""
    return minutes.cast("decimal(28,6)")


def forecast_monthly_delay(
    flights: DataFrame,
    first_month: date = DEFAULT_FIRST_MONTH,
    horizon_months: int = 12,
    prior_flights: int = 200,
) -> DataFrame:
    """Forecast each carrier's delay for `horizon_months` from `first_month`, with actuals where available.

    Only flights before `first_month` are used for training. A forecast is the network mean, plus a
    month-of-year effect, plus the carrier's deviation from the seasonal baseline of the months it
    operated in. Both effects are shrunk toward zero with a pseudo-count of `prior_flights` average
    flights, which keeps small samples from producing extreme forecasts.
    """
    if first_month.day != 1:
        raise ValueError(f"{first_month} is not the first day of a month")
    totals = flight_totals(flights.filter(has_delay()), "carrier_code", month_start())
    totals = materialize(
        totals.select("carrier_code", "month_start", "delay_sum", "delay_count")
    )
    month_num = F.month("month_start").alias("month_num")
    history = totals.filter(F.col("month_start") < first_month).select("*", month_num)
    delay_sum = F.col("delay_sum")
    delay_count = F.col("delay_count")

    network_mean = history.agg(F.sum(delay_sum) / F.sum(delay_count)).scalar()
    smoothed_mean = (delay_sum + prior_flights * network_mean) / (
        delay_count + prior_flights
    )
    seasonal_baselines = roll_up(history, "month_num").select(
        "month_num", smoothed_mean.alias("usual")
    )
    residual_sum = F.sum(_as_decimal(delay_sum - delay_count * F.col("usual"))).cast(
        "double"
    )
    carrier_effects = (
        history.join(seasonal_baselines, "month_num")
        .groupBy("carrier_code")
        .agg((residual_sum / (F.sum(delay_count) + prior_flights)).alias("level"))
    )

    month_offset = F.explode(F.sequence(F.lit(0), F.lit(horizon_months - 1)))
    return (
        carrier_effects.withColumn("ahead", month_offset)
        .withColumn("month_start", F.add_months(F.lit(first_month), "ahead"))
        .select("*", month_num)
        .join(seasonal_baselines, "month_num", "left")
        .join(totals, ["carrier_code", "month_start"], "left")
        .select(
            "carrier_code",
            "month_start",
            F.zeroifnull(delay_count).alias("flights"),
            (delay_sum / delay_count).alias("actual_delay_min"),
            (F.coalesce("usual", network_mean) + F.col("level")).alias(
                "forecast_delay_min"
            ),
        )
    )
