"""Parse export strings into dates and numbers. Unparseable values become null.

Every cast is guarded by a regex because Spark's casts accept values that are invalid in an export:
`3d` and `NaN` as numbers, `2024` and `2024-01-05 junk` as dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.text import is_full_match, trim_whitespace

_YEAR = r"(?!0000)\d{4}"
_MONTH_FIRST = rf"\s*(\d\d?)[/-](\d\d?)[/-]({_YEAR})\s*"
_YEAR_FIRST = rf"\s*({_YEAR})[/-](\d\d?)[/-](\d\d?)\s*"
_DECIMAL = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"

# Date formats found in exports. Only the first three are month-first.
_DATE_SHAPES = {
    "slash": r"\d\d?/\d\d?/\d{4}",
    "dash": r"\d\d?-\d\d?-\d{4}",
    "mixed": r"\d\d?[/-]\d\d?[/-]\d{4}",
    "iso": r"\d{4}-\d\d-\d\d",
}


def _parse_date_by_pattern(
    text: Column | str, pattern: str, iso_replacement: str
) -> Column:
    # A cast, unlike `to_date` with a format, does not depend on the session's parser policy.
    return F.when(
        is_full_match(text, pattern), F.regexp_replace(text, pattern, iso_replacement)
    ).try_cast("date")


def month_first_date(text: Column | str) -> Column:
    """Parse a month/day/year date with slash or dash separators and a four-digit year."""
    return _parse_date_by_pattern(text, _MONTH_FIRST, "$3-$1-$2")


def year_first_date(text: Column | str) -> Column:
    """Parse a year/month/day date with slash or dash separators."""
    return _parse_date_by_pattern(text, _YEAR_FIRST, "$1-$2-$3")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format."""
    return F.when(is_full_match(text, rf"{_YEAR}-\d\d-\d\d"), text).try_cast("date")


def date_shape(text: Column) -> Column:
    """Classify the format as `slash`, `dash`, `mixed`, `iso`, `missing` or `other`, without validating the date."""
    format_label = F.when(text.isNull(), "missing")
    for name, pattern in _DATE_SHAPES.items():
        format_label = format_label.when(
            is_full_match(trim_whitespace(text), pattern), name
        )
    return format_label.otherwise("other")


def decimal_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent."""
    number = F.when(is_full_match(text, _DECIMAL), text).try_cast("double")
    # Strings like 1e999 overflow to infinity, the only case in which this sum is NaN.
    return F.nanvl(number + number * 0, F.lit(None))


def plain_integer(text: Column) -> Column:
    """Parse a 32-bit integer consisting only of digits and an optional sign."""
    return F.when(is_full_match(text, r"[+-]?+\d++"), text).try_cast("int")


def whole_number(number: Column) -> Column:
    """Cast a double to a 32-bit integer; NaN, fractional and out-of-range values become null."""
    return F.when(number == F.rint(number), number).try_cast("int")
