"""Expressions for local clock times, stored as `HH:MM:SS` strings.

Exports write times after midnight as `24:18` or `25:10`, which no time type accepts.
`ClockPolicy` controls how these values are handled.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.columns import as_column
from offblock.functions.parsing import decimal_number
from offblock.functions.text import is_full_match, trim_whitespace, pad_two_digits

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400

_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_PARSEABLE_CLOCK = r"\s*+\d\d?+:\d\d?+(?::\d\d?+)?+\s*+"
_TIME_OF_DAY = r"\s*+(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?\s*+"


class ClockPolicy(StrEnum):
    """How to handle a clock time that is parseable but out of range."""

    WRAP = "wrap"  # 24:18 becomes 00:18:00; the date does not roll over
    PAD = "pad"  # 24:18 becomes 24:18:00
    STRICT = "strict"  # 24:18 and 10:75 become null


def normalize_clock(
    raw: Column | str, policy: ClockPolicy = ClockPolicy.WRAP
) -> Column:
    """Normalize `H:M` or `H:M:S` to `HH:MM:SS` according to `policy`; any other string becomes null."""
    normalized = F.regexp_replace(trim_whitespace(raw), r"\b\d\b", "0$0")
    if policy == ClockPolicy.WRAP:
        hour = F.substring_index(raw, ":", 1).try_cast("int") % 24
        normalized = F.overlay(normalized, pad_two_digits(hour), 1)
    # Fast path: nearly all values are already well formed, and checking for them first is three times as fast.
    is_well_formed = is_full_match(raw, rf"{_HOUR_AND_MINUTE}(?::[0-5]\d)?")
    is_parseable = is_full_match(
        raw, _TIME_OF_DAY if policy == ClockPolicy.STRICT else _PARSEABLE_CLOCK
    )
    return F.rpad(
        F.when(is_well_formed, as_column(raw)).when(is_parseable, normalized), 8, ":00"
    )


def is_parseable_clock(raw: Column | str) -> Column:
    """Check whether the string matches `H:M` or `H:M:S`, without validating ranges."""
    return is_full_match(raw, _PARSEABLE_CLOCK)


def is_valid_clock(clock: Column | str) -> Column:
    """Check whether the string is exactly `HH:MM:SS`, from 00:00:00 to 23:59:59."""
    return is_full_match(clock, rf"{_HOUR_AND_MINUTE}:[0-5]\d")


def raw_hour(raw: Column | str) -> Column:
    """Return the number before the first colon of a raw time string, or null if there is none."""
    return decimal_number(F.substring_index(raw, ":", 1))


def later(timestamp: Column, amount: Column | str, unit: str) -> Column:
    """Add `amount` seconds, minutes or hours to a wall-clock timestamp. Dates are treated as midnight."""
    return timestamp.cast("timestamp_ntz") + F.expr(f"INTERVAL 1 {unit}") * as_column(
        amount
    )


def clock_hour(clock: Column | str) -> Column:
    """Extract the hour from a valid clock time."""
    return F.substring(clock, 1, 2).try_cast("int")


def minute_of_day(clock: Column | str) -> Column:
    """Convert a valid clock time to whole minutes since midnight."""
    return clock_hour(clock) * 60 + F.substring(clock, 4, 2).cast("int")


def second_of_day(clock: Column | str) -> Column:
    """Convert a valid clock time to seconds since midnight."""
    return minute_of_day(clock) * 60 + F.substring(clock, 7, 2).cast("int")
