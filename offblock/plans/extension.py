"""Extend the warehouse calendar to a later end date without a full rebuild."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import Calendar, month_start
from offblock.operators.constraints import (
    FOREIGN_KEYS,
    check_foreign_keys,
    split_accepted_rejected,
)
from offblock.operators.dimensions import date_dimension
from offblock.operators.numbering import add_row_numbers
from offblock.operators.totals import avg_delay_min, flight_totals, on_time_pct
from offblock.plans import fact
from offblock.plans.publishing import publish_reports
from offblock.plans.warehouse import publish_dimensions
from offblock.schemas import (
    APPLIED_REVISIONS,
    DIM_AIRPORT,
    DIM_CARRIER,
    DIM_DATE,
    FACT,
    REJECTED_FLIGHTS,
)
from offblock.sources.store import Snapshot, Transaction
from offblock.sources.tables import read_stored_calendar

log = logging.getLogger(__name__)

ADMITTED_FLIGHTS = "admitted_flights"


def publish_star(
    txn: Transaction,
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    calendar: Calendar,
) -> None:
    """Overwrite the dimension and fact tables, quarantining foreign key violations. Flight IDs are preserved."""
    publish_dimensions(txn, carriers, airports, calendar)
    valid, quarantined = split_accepted_rejected(
        _check_against_dimensions(
            txn, flights.withColumn("reasons", F.lit("")), calendar
        )
    )
    fact.overwrite_fact(txn, valid)
    txn.replace(REJECTED_FLIGHTS, quarantined)


def extend_calendar(txn: Transaction, last_day: date) -> int:
    """Extend the date dimension, publish quarantined flights that are now valid, and refresh the standard reports.

    Admitted flights keep their IDs, or get unused ones if they had none. They are appended as new
    files, so existing fact rows are not rewritten. Returns the number of flights admitted. This is
    a no-op if the calendar already ends on `last_day`.
    """
    current_calendar = read_stored_calendar(txn)
    if last_day < current_calendar.last_day:
        raise ValueError(
            f"the calendar already runs until {current_calendar.last_day}; only a rebuild can shorten it"
        )
    if last_day == current_calendar.last_day:
        return 0
    calendar = Calendar(current_calendar.first_day, last_day)
    admitted, quarantined = split_accepted_rejected(
        _check_against_dimensions(txn, _without_key_reasons(txn), calendar)
    )
    if "flight_id" not in admitted.columns:
        admitted = add_row_numbers(
            admitted, "flight_id", first=fact.next_flight_id(txn)
        )
    fact.append_flights(txn, admitted)
    dim_date = date_dimension(txn.spark, calendar)
    admitted_keys = admitted.select("flight_id", "flight_date")
    txn.replace_all(
        {
            DIM_DATE: dim_date,
            REJECTED_FLIGHTS: quarantined,
            ADMITTED_FLIGHTS: admitted_keys,
        }
    )
    publish_reports(txn, txn.read(FACT), txn.read(DIM_CARRIER), calendar)
    admitted_count = txn.read(ADMITTED_FLIGHTS).count()
    log.info("calendar extended to %s: %d flights admitted", last_day, admitted_count)
    return admitted_count


def monthly_admissions(snapshot: Snapshot) -> DataFrame:
    """Return monthly KPIs with counts of flights admitted by the last extension and flights still quarantined."""
    months = (
        snapshot.read(DIM_DATE)
        .select(month_start("date_key"), "is_partial_year")
        .distinct()
    )
    months = months.join(
        flight_totals(snapshot.read(FACT), month_start()), "month_start", "left"
    )
    for table, count_column in (ADMITTED_FLIGHTS, "admitted"), (
        REJECTED_FLIGHTS,
        "still_held",
    ):
        monthly_counts = (
            snapshot.read(table)
            .groupBy(month_start())
            .agg(F.count("*").alias(count_column))
        )
        months = months.join(monthly_counts, "month_start", "left")
    counts = (
        F.zeroifnull(column).alias(column)
        for column in ("total_flights", "admitted", "still_held")
    )
    return months.select(
        "month_start", "is_partial_year", *counts, avg_delay_min(), on_time_pct()
    )


def _check_against_dimensions(
    snapshot: Snapshot, flights: DataFrame, calendar: Calendar
) -> DataFrame:
    return check_foreign_keys(
        flights, snapshot.read(DIM_CARRIER), snapshot.read(DIM_AIRPORT), calendar
    )


def _without_key_reasons(snapshot: Snapshot) -> DataFrame:
    """Return quarantined flights with foreign key rejection reasons cleared and revised flights marked `superseded`."""
    quarantined = snapshot.read(REJECTED_FLIGHTS)
    reasons = F.array_join(
        F.array_except(F.split("reasons", ","), F.lit(list(FOREIGN_KEYS))), ","
    )
    if "flight_id" not in quarantined.columns or APPLIED_REVISIONS not in snapshot:
        return quarantined.withColumn("reasons", reasons)
    revised = snapshot.read(APPLIED_REVISIONS).select(
        "flight_id", F.lit("superseded").alias("overtaken")
    )
    joined = quarantined.join(revised, "flight_id", "left")
    return joined.withColumn("reasons", F.coalesce("overtaken", reasons)).drop(
        "overtaken"
    )
