"""Ratios of integer totals, rounded exactly once.

Rounding a floating-point or decimal average causes double rounding errors near the midpoint:
100/20001 would round to 0.01. These functions use integer arithmetic until the last step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.columns import as_column


def _as_wide_decimal(column: Column | str) -> Column:
    return as_column(column).cast("decimal(24,0)")


def truncated_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio truncated toward zero, or null if the denominator is 0."""
    return F.call_function("div", numerator, F.nullifzero(denominator))


def ceil_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two positive integers, rounding up."""
    return truncated_ratio(numerator + denominator - 1, denominator)


def ratio_in_hundredths(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio in integer hundredths, rounded half away from zero, or null if the denominator is 0."""
    half_hundredths = truncated_ratio(
        _as_wide_decimal(numerator) * 200, _as_wide_decimal(denominator)
    )
    return F.round(_as_wide_decimal(half_hundredths) / 2).cast("long")


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded to two decimal places."""
    return ratio_in_hundredths(numerator, denominator) / 100


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimal places."""
    return rounded_ratio(_as_wide_decimal(part) * 100, whole)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), whole)
