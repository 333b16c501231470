from __future__ import annotations

import datetime
import itertools
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from flightloom.functions import clock, dates
from flightloom.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from flightloom.functions.numbers import (
    correlation,
    parse_double,
    parse_integer,
    percent_of,
)
from flightloom.functions.regression import fit_linear_regression
from tests.builders import make_df


def apply(spark, function, column_types: str, rows: list[tuple]) -> list:
    """Evaluate a column function over rows of arguments and return the results in order."""
    df = make_df(
        spark,
        ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(column_types.split())
        ),
        rows,
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def test_assemble_date_matches_python_datetime(spark):
    def expected_date(parts):
        try:
            return datetime.date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, -4, 0, 1, 1900, 2000, 2015, 2016, 9999, 10000]
    cases = list(
        itertools.product(years, [None, *range(14)], [None, 0, 1, 28, 29, 30, 31, 32])
    )
    assert apply(spark, dates.assemble_date, "int int int", cases) == [
        expected_date(case) for case in cases
    ]


def test_iso_weeks_around_new_year(spark):
    days = [
        datetime.date(year, 12, 27) + datetime.timedelta(n)
        for year in range(2014, 2021)
        for n in range(10)
    ]

    def to_iso_calendar(date):
        return array(
            dates.iso_year(date), dates.iso_week(date), dates.iso_weekday(date)
        )

    assert apply(spark, to_iso_calendar, "date", [(day,) for day in days]) == [
        list(day.isocalendar()) for day in days
    ]


def test_month_and_day_names_are_null_when_out_of_range(spark):
    assert apply(spark, dates.month_name, "int", [(-1,), (0,), (12,), (13,)]) == [
        None,
        None,
        "December",
        None,
    ]
    assert apply(spark, dates.day_name, "int", [(1,), (7,), (8,), (None,)]) == [
        "Monday",
        "Sunday",
        None,
        None,
    ]


def test_quarters_and_weekends(spark):
    assert apply(spark, dates.quarter_of, "int", [(1,), (3,), (4,), (12,)]) == [
        1,
        1,
        2,
        4,
    ]
    assert apply(spark, dates.is_weekend, "int", [(5,), (6,), (7,), (1,)]) == [
        False,
        True,
        True,
        False,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime.datetime(year, 12, 31, 23, 59, 59, 999999, datetime.UTC)
        for year in (1969, 2015)
    ]
    assert apply(spark, dates.utc_date, "timestamp", [(ts,) for ts in timestamps]) == [
        ts.date() for ts in timestamps
    ]


def test_clock_times(spark):
    cases = {
        0: 0,
        59: 59,
        60: None,
        530.5: None,
        2359: 1439,
        2400: 1440,
        2401: None,
        -100: None,
        1e300: None,
    }
    assert apply(
        spark, clock.minute_of_day, "double", [(hhmm,) for hhmm in cases]
    ) == list(cases.values())
    assert apply(spark, clock.hour_of_day, "int", [(2400,), (2359,), (970,)]) == [
        0,
        23,
        None,
    ]
    assert apply(
        spark, clock.gap_within_day, "double", [(-1439,), (2885,), (720,)]
    ) == [1, 5, 720]


def test_great_circle_miles(spark):
    cases = [
        (12.3, 45.6, 12.3, 45.6),
        (0, 0, 0, 90),
        (40, -100, -40, 80),
        (None, 0, 0, 0),
    ]
    same_point, quarter_circle, antipodes, null_coordinate = apply(
        spark, great_circle_miles, "double " * 4, cases
    )
    assert (same_point, null_coordinate) == (0, None)
    assert [quarter_circle * 2, antipodes] == pytest.approx(
        [math.pi * EARTH_RADIUS_MILES] * 2
    )


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {" -1.5 ": -1.5, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01, "1e-999": 0.0}
    invalid = [
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1e999",
        "Infinity",
        "nan",
        "1d",
        "0x1p3",
        "1 2",
        "\t1",
        "1\n",
        "٣",
    ]
    assert apply(spark, parse_double, "string", [(t,) for t in [*valid, *invalid]]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_is_exact(spark):
    cases = {
        "0540": 540,
        " -4.00 ": -4,
        "1.5e1": 15,
        "1200e-2": 12,
        "0e999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "4.0000000000000000000001": None,
        "1e-999999999": None,
        "1e999999999": None,
        "four": None,
    }
    parsed = apply(
        spark,
        lambda text: parse_integer(text, "bigint"),
        "string",
        [(text,) for text in cases],
    )
    assert parsed == list(cases.values())
    assert apply(
        spark, lambda text: parse_integer(text, "int"), "string", [("2147483648",)]
    ) == [None]


def test_percent_of_rounds_half_to_even(spark):
    cases = [(1, 800), (3, 800), (203, 20000), (1, 3), (1, 10**7), (10**12, 3 * 10**12)]
    expected = [float(round(Fraction(100 * part, total), 2)) for part, total in cases]
    assert apply(spark, percent_of, "bigint bigint", [*cases, (0, 0)]) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize("pairs", [[], [(1, 2)], [(0.1, 1), (0.1, 2), (0.1, 4)]])
def test_correlation_is_null_when_undefined(spark, pairs):
    assert apply(spark, correlation, "double double", pairs) == [None]


def plane(target, first, second):
    return array(*fit_linear_regression(target, first, second))


def test_linear_regression_matches_numpy_with_large_feature_offset(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 2))
    target = 3 + features @ [2, -0.5] + rng.normal(size=200)
    expected = np.linalg.lstsq(np.column_stack([np.ones(200), features]), target)[0]
    rows = [
        *map(tuple, np.column_stack([target, features + 1e7])),
        (None, 1, 1),
        (1, None, 1),
    ]
    ((_, *slopes, r_squared),) = apply(spark, plane, "double " * 3, rows)
    assert slopes == pytest.approx(expected[1:], rel=1e-6)
    assert 0.7 < r_squared < 0.9


def test_linear_regression_is_null_without_unique_solution(spark):
    assert apply(
        spark, plane, "double " * 3, [(n * n, n, 3 * n + 0.1) for n in range(9)]
    ) == [[None] * 4]
    assert apply(spark, plane, "double " * 3, [(5, n, n * n) for n in range(9)]) == [
        [5, 0, 0, None]
    ]
