"""Test column expressions against hand-computed values and Python reference implementations."""

import csv
import math
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offblock.functions.clocks import (
    ClockPolicy,
    is_valid_clock,
    normalize_clock,
    raw_hour,
)
from offblock.functions.dates import Calendar
from offblock.functions.parsing import (
    date_shape,
    decimal_number,
    month_first_date,
    plain_integer,
    whole_number,
    year_first_date,
)
from offblock.functions.ratios import rounded_percent, rounded_ratio, truncated_ratio
from offblock.functions.text import quote_field, split_fields
from offblock.operators.dimensions import date_dimension

batch_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, *columns: list) -> list:
    """Apply a column function to the input columns and return its result for each row."""
    df = spark.createDataFrame(
        pa.table({f"c{n}": values for n, values in enumerate(columns)})
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_expected_outputs(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases)), strict=True)) == cases
    )


def test_month_first_dates(spark):
    invalid = [
        "2022-01-15",
        "02/30/2023",
        "13/01/2023",
        "1/5/22",
        "1/5/2022 0:00",
        "１/5/2022",
    ]
    cases = {
        "01/15/2022": date(2022, 1, 15),
        "01-16-2022": date(2022, 1, 16),
        "\t7/4-2023\n": date(2023, 7, 4),
        "02/29/2024": date(2024, 2, 29),
        **dict.fromkeys([*invalid, "01/01/0000", "02/29/1500", "", None]),
    }
    assert_expected_outputs(spark, month_first_date, cases)


def test_year_first_dates(spark):
    cases = {
        "2022-01-15": date(2022, 1, 15),
        "2022/1/5 ": date(2022, 1, 5),
        "2022-15-01": None,
    }
    assert_expected_outputs(
        spark, year_first_date, {**cases, "01/15/2022": None, "2022": None}
    )


def test_date_format_detection_ignores_date_validity(spark):
    cases = {
        "99/99/2022": "slash",
        " 1-5-2022": "dash",
        "1-5/2022": "mixed",
        "2022-13-01": "iso",
    }
    assert_expected_outputs(
        spark, date_shape, {**cases, "2022-1-5": "other", "": "other", None: "missing"}
    )


def test_decimal_numbers(spark):
    invalid = [
        "3d",
        "12F",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "0x1p3",
        "４２",
        "-",
        "",
        None,
    ]
    cases = {"0102": 102.0, " +8\t": 8.0, "-17.5": -17.5, "1e2": 100.0, ".5": 0.5}
    assert_expected_outputs(spark, decimal_number, {**cases, **dict.fromkeys(invalid)})


def test_integer_parsing_accepts_only_int32_values(spark):
    invalid_numbers = dict.fromkeys([17.5, 2.0**31, math.inf, math.nan, None])
    assert_expected_outputs(
        spark, whole_number, {12.0: 12, -(2.0**31): -(2**31), **invalid_numbers}
    )
    invalid_strings = dict.fromkeys(["12.0", " 5", "5\n", "2147483648"])
    assert_expected_outputs(
        spark,
        plain_integer,
        {"007": 7, "+5": 5, "-2147483648": -(2**31), **invalid_strings},
    )


@pytest.mark.parametrize(
    ("policy", "past_midnight", "impossible"),
    [
        (ClockPolicy.WRAP, "00:18:00", "10:75:00"),
        (ClockPolicy.PAD, "24:18:00", "10:75:00"),
        (ClockPolicy.STRICT, None, None),
    ],
)
def test_time_normalization_policies(spark, policy, past_midnight, impossible):
    cases = {
        " 8:5 ": "08:05:00",
        "23:59:7": "23:59:07",
        "24:18": past_midnight,
        "10:75": impossible,
    }
    unparseable = dict.fromkeys(["0805", "NaT", "1:2:3:4", "123:00", "8:", "", None])
    assert_expected_outputs(
        spark, lambda raw: normalize_clock(raw, policy), {**cases, **unparseable}
    )


def test_time_validation_and_raw_hour_extraction(spark):
    invalid = dict.fromkeys(
        ["24:00:00", "8:00:00", "08:00", "08:60:00", "08:00:00\n"], False
    )
    assert_expected_outputs(
        spark,
        is_valid_clock,
        {"00:00:00": True, "23:59:59": True, None: None, **invalid},
    )
    assert_expected_outputs(
        spark, raw_hour, {"25:10:00": 25.0, "0805": 805.0, "9.40": 9.4, "late": None}
    )


def test_ratios_round_once_with_ties_away_from_zero(spark):
    numerators = [1, -1, 100, -1, 1, None]
    denominators = [8, 8, 20001, 1000, 0, 3]
    ratios = evaluate(spark, rounded_ratio, numerators, denominators)
    assert list(map(str, ratios)) == ["0.13", "-0.13", "0.0", "0.0", "None", "None"]
    assert evaluate(spark, truncated_ratio, [19, -19, 1], [10, 10, 0]) == [1, -1, None]
    assert evaluate(spark, rounded_percent, [2**61], [2**62]) == [50.0]


@batch_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 4000)), min_size=100
    )
)
def test_ratios_match_exact_fractions(spark, pairs):
    def reference_ratio(numerator: int, denominator: int) -> float:
        hundredths = math.floor(
            Fraction(100 * abs(numerator), denominator) + Fraction(1, 2)
        )
        return math.copysign(hundredths, numerator) / 100

    assert evaluate(spark, rounded_ratio, *zip(*pairs, strict=True)) == [
        reference_ratio(*p) for p in pairs
    ]


@batch_settings
@given(
    st.lists(
        st.lists(st.text(' ,"\\$1aé', max_size=4), min_size=2, max_size=5), min_size=50
    )
)
def test_quoted_fields_round_trip(spark, records):
    def to_csv_line(fields):
        return F.array_join(F.transform(fields, quote_field), ",")

    lines = evaluate(spark, to_csv_line, records)
    assert list(csv.reader(lines)) == records
    assert evaluate(spark, split_fields, lines) == records


def test_split_fields_preserves_very_long_quoted_field(spark):
    field = 'a,"b' * 100_000
    line = ',"' + field.replace('"', '""') + '",'
    assert evaluate(spark, split_fields, [line]) == [["", field, ""]]


@pytest.mark.parametrize(
    ("first", "last", "partial"),
    [
        (date(2023, 1, 1), date(2024, 12, 31), set()),
        (date(2022, 1, 2), date(2024, 12, 30), {2022, 2024}),
        (date(2024, 2, 29), date(2024, 2, 29), {2024}),
    ],
)
def test_date_dimension_flags_partial_years(spark, first, last, partial):
    days = date_dimension(spark, Calendar(first, last)).collect()
    assert len({day.date_key for day in days}) == len(days) == (last - first).days + 1
    assert {day.year_num for day in days if day.is_partial_year} == partial


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError, match="before"):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))
