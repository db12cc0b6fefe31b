"""Definitions of operated, on-time, late and disrupted flights, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.clocks import clock_hour, later, second_of_day

# Minimum departure delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def is_cancelled() -> Column:
    return F.col("is_cancelled") == 1


def is_inferred_cancellation() -> Column:
    """Infer a cancellation from zero elapsed time and wheels-off at 00:00, since exports have no flag."""
    return (F.col("actual_elapsed_minutes") == 0) & F.col("wheels_off_time").startswith(
        "00:00"
    )


def is_operated() -> Column:
    return F.col("is_cancelled") == 0


def has_delay() -> Column:
    """Check whether the flight operated and has a non-null departure delay."""
    return is_operated() & F.isnotnull("departure_delay_minutes")


def is_on_time(late_minutes: int = LATE_MINUTES) -> Column:
    """Check whether the flight operated and was not late.

    Returns null for an operated flight with no recorded delay, so it is neither on time nor late.
    """
    return is_operated() & (F.col("departure_delay_minutes") < late_minutes)


def is_late(late_minutes: int = LATE_MINUTES) -> Column:
    """Check whether the flight operated and departed at least `late_minutes` behind schedule."""
    return is_operated() & (F.col("departure_delay_minutes") >= late_minutes)


def is_disrupted() -> Column:
    """Check whether the flight was cancelled or late."""
    return is_cancelled() | is_late()


def arrival_delay() -> Column:
    """Return the arrival delay in minutes, or null for a diverted flight (elapsed time of 0)."""
    scheduled_minutes = F.col("scheduled_elapsed_minutes")
    actual_minutes = F.nullifzero("actual_elapsed_minutes")
    return (
        F.col("departure_delay_minutes").cast("long")
        + actual_minutes
        - scheduled_minutes
    )


def departure_hour() -> Column:
    """Return the scheduled (not actual) departure hour."""
    return clock_hour("scheduled_departure_time").alias("departure_hour")


def scheduled_at() -> Column:
    """Return the scheduled departure as a `timestamp_ntz`, independent of the session time zone."""
    return later(
        F.col("flight_date"), second_of_day("scheduled_departure_time"), "second"
    )
