"""The reporting calendar and date dimension attributes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the warehouse."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"calendar ends on {self.last_day}, before {self.first_day}"
            )

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def year_months(self) -> range:
        """The range of YYYYMM values from the calendar's first month to its last, inclusive."""
        first, last = (
            day.year * 100 + day.month for day in (self.first_day, self.last_day)
        )
        return range(first, last + 1)

    def contains(self, date_col: str = "flight_date") -> Column:
        """Return a range filter that is equivalent to joining the date dimension but is pushed down to the scan."""
        return F.col(date_col).between(self.first_day, self.last_day)

    def is_partial_year(self, year: Column) -> Column:
        """Return 1 if the calendar does not cover the full year, otherwise 0."""
        first, last = self.first_day, self.last_day
        first_full_year = (
            first.year if (first.month, first.day) == (1, 1) else first.year + 1
        )
        last_full_year = (
            last.year if (last.month, last.day) == (12, 31) else last.year - 1
        )
        return (~year.between(first_full_year, last_full_year)).cast("int")


DEFAULT_CALENDAR = Calendar(date(2022, 1, 1), date(2026, 2, 28))


def season(month: Column) -> Column:
    """Return the northern hemisphere meteorological season for a month number."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month <= 5, "Spring")
        .when(month <= 8, "Summer")
        .when(month <= 11, "Autumn")
    )


def month_name(month: Column | str) -> Column:
    """Return the full English name for a month number."""
    return F.elt(month, *map(F.lit, MONTH_NAMES))


def weekday_name(weekday: Column) -> Column:
    """Return the full English name for an ISO weekday number (Monday = 1)."""
    return F.elt(weekday, *map(F.lit, WEEKDAY_NAMES))


def month_start(date_col: Column | str = "flight_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month").alias("month_start")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def year_month(date_col: Column | str = "flight_date") -> Column:
    """Return the month as a YYYYMM integer, the partition key for large tables."""
    return F.year(date_col) * 100 + F.month(date_col)


def day_attributes(date_col: Column, calendar: Calendar) -> dict[str, Column]:
    """Return the attribute columns of the date dimension. Weeks start on Monday."""
    month = F.month(date_col)
    weekday = F.weekday(date_col) + 1
    return {
        "year_num": F.year(date_col),
        "quarter_num": F.quarter(date_col).cast("tinyint"),
        "month_num": month.cast("tinyint"),
        "month_name": month_name(month),
        "day_of_month": F.dayofmonth(date_col).cast("tinyint"),
        "day_of_week": weekday.cast("tinyint"),
        "day_name": weekday_name(weekday),
        "is_weekend": (weekday >= 6).cast("int"),
        "season": season(month),
        "is_partial_year": calendar.is_partial_year(F.year(date_col)),
    }
