"""Predefined OLAP views with default dimension members. See `plans.olap` for the generic operations."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightloom.plans import olap
from flightloom.plans.star import Star
from flightloom.plans.warehouse import load_star

MAIN_AIRLINE = "Q1"
MAIN_HUB = "QHB"


def airline_measures(spark: SparkSession, location: str) -> DataFrame:
    """Roll up all measures by airline code and airline name, with a grand total."""
    return olap.rollup_hierarchy(Star.read(spark, location), olap.AIRLINE_HIERARCHY)


def rollup_date(spark: SparkSession, location: str) -> DataFrame:
    """Roll up all measures by day, month, quarter and year, with a grand total."""
    return olap.rollup_hierarchy(Star.read(spark, location), olap.DATE_HIERARCHY)


def rollup_week(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate all measures by ISO week. Weeks cross month and year boundaries, so they form a separate hierarchy."""
    week_cols = ["iso_year", "week", "week_start"]
    return olap.aggregate_measures(Star.read(spark, location), week_cols).select(
        *week_cols, *olap.STANDARD_MEASURES
    )


def rollup_geography(spark: SparkSession, location: str) -> DataFrame:
    """Roll up all measures by airport, city, state and country, separately for departures and arrivals."""
    rollup = olap.rollup_totals(
        olap.airport_totals(Star.read(spark, location)),
        olap.PLACE_HIERARCHY,
        within=["role"],
    )
    return rollup.select(
        "role", "level", *olap.PLACE_HIERARCHY.values(), *olap.STANDARD_MEASURES
    )


def state_flows(spark: SparkSession, location: str) -> DataFrame:
    """Return the flight count, average arrival delay and cancellation rate per origin-destination state pair."""
    group_cols = [
        "origin_country",
        "origin_state",
        "destination_country",
        "destination_state",
    ]
    flows = olap.aggregate_measures(Star.read(spark, location), group_cols)
    return flows.select(
        *group_cols, "flights", "avg_arrival_delay", "cancellation_rate"
    )


def drill_down_date(
    spark: SparkSession, location: str, year: int = 2015, month: int = 2
) -> DataFrame:
    """Drill down from `year` to its months, and from `month` to its days."""
    return olap.drill_down(Star.read(spark, location), (year, month))


def slice_cube(
    spark: SparkSession,
    location: str,
    airline: str = MAIN_AIRLINE,
    airport: str = MAIN_HUB,
) -> DataFrame:
    """Return all measures by month for each slice: airline, departure airport, arrival airport and weekends."""
    slices = {
        "airline": ("airline_code", airline),
        "departure_airport": ("origin_code", airport),
        "arrival_airport": ("destination_code", airport),
        "weekend": ("is_weekend", True),
    }
    return olap.slice_cube(Star.read(spark, location), slices, by=["year", "month"])


def dice_airline_month(
    spark: SparkSession,
    location: str,
    airlines: Sequence[str] = (MAIN_AIRLINE, "X2", "Z6"),
    year: int = 2015,
    months: Sequence[int] = (1, 2, 7, 10),
) -> DataFrame:
    """Return all measures for each combination of the selected airlines and months."""
    selections = {"airline_code": airlines, "year": [year], "month": months}
    return olap.dice_cube(
        Star.read(spark, location),
        selections,
        by=["airline_code", "airline_name", "year", "month"],
    )


def drill_through_flights(
    spark: SparkSession,
    location: str,
    origin: str = MAIN_HUB,
    first_day: datetime.date = datetime.date(2015, 2, 1),
    last_day: datetime.date = datetime.date(2015, 2, 28),
) -> DataFrame:
    """Drill through from a dashboard cell to the individual flights departing `origin` in the date range."""
    return olap.drill_through(load_star(spark, location), origin, first_day, last_day)
