"""Delay attribution by cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import DEFAULT_CALENDAR, Calendar, season
from offblock.functions.flights import departure_hour, is_operated
from offblock.functions.ratios import percent, rounded_percent
from offblock.operators.reshape import stack_records
from offblock.operators.totals import CAUSE_TOTALS
from offblock.schemas import CAUSE_COLUMNS


def _minutes() -> dict[str, Column]:
    return {cause: F.zeroifnull(column) for cause, column in CAUSE_TOTALS.items()}


def cause_shares(
    totals: DataFrame, *keys: str, with_combined: bool = True
) -> DataFrame:
    """Unpivot each row of totals into delay minutes per cause and their share of the five-cause total.

    `with_combined` adds a row for airline-caused delay: carrier plus late-aircraft minutes.
    """
    cause_minutes = _minutes()
    total_minutes = sum(cause_minutes.values()).alias("attributed")
    if with_combined:
        cause_minutes["carrier_and_late_aircraft"] = (
            cause_minutes["carrier"] + cause_minutes["late_aircraft"]
        )
    causes = totals.select(
        *keys,
        total_minutes,
        stack_records(
            {"cause": cause, "minutes": m} for cause, m in cause_minutes.items()
        ),
    )
    share = rounded_percent("minutes", "attributed").alias("share_pct")
    return causes.select(*keys, "cause", "minutes", share)


def cause_mix_by_hour(
    flights: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each cause's delay minutes, affected flights and share, by season and scheduled hour."""
    hourly_totals = (
        flights.filter(is_operated() & calendar.contains())
        .groupBy(season(F.month("flight_date")).alias("season"), departure_hour())
        .agg(
            *(
                F.sum(column).alias(CAUSE_TOTALS[cause])
                for cause, column in CAUSE_COLUMNS.items()
            ),
            *(
                F.count_if(F.col(column) > 0).alias(cause)
                for cause, column in CAUSE_COLUMNS.items()
            ),
        )
    )
    cause_minutes = _minutes()
    total_minutes = sum(cause_minutes.values())
    causes = stack_records(
        {
            "cause": cause,
            "minutes": minutes,
            "flights_affected": F.col(cause),
            "share_pct": percent(minutes, total_minutes),
        }
        for cause, minutes in cause_minutes.items()
    )
    return hourly_totals.select("season", "departure_hour", causes)
