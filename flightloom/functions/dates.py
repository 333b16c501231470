"""Column functions for calendar attributes. Out-of-range input returns null or false instead of raising."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    date_from_unix_date,
    date_sub,
    element_at,
    expr,
    extract,
    lit,
    lpad,
    make_date,
    pmod,
    unix_micros,
    weekday,
    weekofyear,
    when,
)

# English names in calendar order; weekday 1 is Monday.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_MICROSECONDS_PER_DAY = 86_400_000_000


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Return whether the parts form a valid Gregorian date in years 1 to 9999. False if any part is null."""
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        when(month == 2, 28 + is_leap_year.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return (
        year.between(1, 9999) & month.between(1, 12) & day.between(1, days_in_month)
    ).eqNullSafe(True)


def assemble_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day, or return null if the date is invalid."""
    return when(is_valid_date(year, month, day), make_date(year, month, day))


def quarter_of(month: Column) -> Column:
    return ceil(month / 3).cast("int")


def month_name(month: Column) -> Column:
    return _name_at(MONTH_NAMES, month)


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as YYYY-MM."""
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )


def to_year_month(date: Column) -> Column:
    """Convert a date to a yyyymm integer."""
    return F.year(date) * 100 + F.month(date)


def day_name(day_of_week: Column) -> Column:
    return _name_at(DAY_NAMES, day_of_week)


def is_weekend(day_of_week: Column) -> Column:
    return day_of_week.isin(6, 7)


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def iso_week(date: Column) -> Column:
    return weekofyear(date)


def iso_year(date: Column) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return extract(lit("YEAROFWEEK"), date)


def week_start(date: Column) -> Column:
    """Return the Monday of the date's week."""
    return date_sub(date, weekday(date))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))


def is_in_dates(column: str, dates: Collection[datetime.date]) -> Column:
    """Build an IN filter on a date column that supports predicate pushdown.

    Pushdown would rebase a date skipped by the 1582 Gregorian cutover to a different date.
    Dates in or before 1582 are therefore compared as strings, which is not pushed down.
    """
    modern_literals = ", ".join(f"DATE '{date}'" for date in dates if date.year > 1582)
    ancient_literals = ", ".join(f"'{date}'" for date in dates if date.year <= 1582)
    predicates = {
        f"{column} IN ({modern_literals})": modern_literals,
        f"{column} < DATE '1583-01-01' AND string({column}) IN ({ancient_literals})": ancient_literals,
    }
    return expr(" OR ".join(filter(predicates.get, predicates)) or "false")


def _name_at(names: Sequence[str], position: Column) -> Column:
    return when(position.between(1, len(names)), element_at(lit(list(names)), position))
