"""Filters that select stored flights by date, airline or airport.

Each filter is a simple predicate on stored columns, so Spark can push it down. The declared table layouts then
allow partition pruning and file and page skipping, where a database would use an index.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightloom.functions.dates import is_in_dates
from flightloom.plans.star import Star

# Code and flag filters, as {selection: (staging column, star schema attribute)}.
_FILTER_COLUMNS = {
    "airline": ("airline_code", "airline_code"),
    "origin": ("origin_airport", "origin_code"),
    "destination": ("destination_airport", "destination_code"),
    "cancelled": ("cancelled", "cancelled"),
}


def select_staged(
    flights: DataFrame, selection: str, value: datetime.date | str | int
) -> DataFrame:
    """Filter staged records by `date`, `airline`, `origin`, `destination` or the `cancelled` flag."""
    if selection == "date":
        return flights.where(
            f"year = {value.year} AND month = {value.month} AND day = {value.day}"
        )
    return flights.where(col(_FILTER_COLUMNS[selection][0]) == value)


def select_facts(
    star: Star, selection: str, value: datetime.date | str | int
) -> DataFrame:
    """Filter facts by `date`, `airline`, `origin`, `destination` or the `cancelled` flag."""
    if selection == "date":
        month_facts = star.facts.where(f"year = {value.year} AND month = {value.month}")
        return month_facts.where(is_in_dates("flight_date", [value]))
    return star.facts.where(star.having(_FILTER_COLUMNS[selection][1], value))
