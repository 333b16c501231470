"""Column functions for local clock times, which flight records encode as hhmm numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, when

MINUTES_PER_DAY = 1440


def is_valid_hhmm(hhmm: Column) -> Column:
    """Return whether the value is an integer from 0 to 2359 with minutes below 60, or 2400 (end of day)."""
    return hhmm.between(0, 2400) & (hhmm % 1 == 0) & (hhmm % 100 < 60)


def minute_of_day(hhmm: Column) -> Column:
    """Return minutes since midnight, from 0 to 1440, or null for an invalid time."""
    return when(is_valid_hhmm(hhmm), (floor(hhmm / 100) * 60 + hhmm % 100).cast("int"))


def hour_of_day(hhmm: Column) -> Column:
    """Return the hour from 0 to 23 (2400 maps to 0), or null for an invalid time."""
    return when(is_valid_hhmm(hhmm), (floor(hhmm / 100) % 24).cast("int"))


def minutes_to_hhmm(minutes: Column) -> Column:
    """Convert minutes since midnight to hhmm."""
    return (floor(minutes / 60) * 100 + minutes % 60).cast("int")


def gap_within_day(minutes: Column) -> Column:
    """Return the distance in minutes to the nearest multiple of 24 hours, since clock times wrap at midnight."""
    remainder = F.abs(minutes) % MINUTES_PER_DAY
    return least(remainder, MINUTES_PER_DAY - remainder)
