"""Consistency checks of recorded values against clock times, component sums, coordinates and the calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from flightloom.functions.clock import gap_within_day, minute_of_day
from flightloom.functions.dates import iso_weekday
from flightloom.functions.geo import great_circle_miles
from flightloom.operators.constraints import Rule, check_rules
from flightloom.plans.cleaning import flight_date
from flightloom.plans.dimensions import observed_dates
from flightloom.plans.olap import base_totals
from flightloom.plans.star import Star
from flightloom.sources.store import scan_table
from flightloom.tables import DATE_PARTS, DELAY_CAUSES, FLIGHTS


def check_delay_arithmetic(
    spark: SparkSession, location: str, tolerance_minutes: float = 0.5
) -> DataFrame:
    """Find staged records whose delays or elapsed time are inconsistent with their clock times or components.

    A rule is skipped if any of its inputs is missing or is an invalid clock time.
    """

    def compute_delay_diff(event: str) -> Column:
        expected_delay = minute_of_day(col(f"{event}_time")) - minute_of_day(
            col(f"scheduled_{event}")
        )
        return gap_within_day(col(f"{event}_delay") - expected_delay)

    def compute_sum_diff(total: str, *components: str) -> Column:
        return F.abs(col(total) - sum(map(col, components)))

    diffs = {
        "departure": compute_delay_diff("departure"),
        "arrival": compute_delay_diff("arrival"),
        "elapsed": compute_sum_diff("elapsed_time", "taxi_out", "air_time", "taxi_in"),
        "causes": compute_sum_diff("arrival_delay", *DELAY_CAUSES),
    }
    rules = [
        Rule(name, column=name, broken=f"{name} > {tolerance_minutes}", evidence=name)
        for name in diffs
    ]
    violations = check_rules(
        scan_table(spark, location, FLIGHTS).withColumns(diffs), rules, ["src_seq"]
    )
    return violations.select("src_seq", "rule", col("evidence").alias("gap_minutes"))


def check_route_distances(
    spark: SparkSession, location: str, tolerance_miles: float = 10
) -> DataFrame:
    """Compare each route's recorded distances with the great-circle distance between its airports."""
    coord_cols = [
        "origin_latitude",
        "origin_longitude",
        "destination_latitude",
        "destination_longitude",
    ]
    star = Star.read(spark, location).where(col("distance").isNotNull())
    distances = base_totals(
        star, ["origin_code", "destination_code", *coord_cols, "distance"]
    ).dropna(subset=coord_cols)
    distances = distances.withColumn(
        "great_circle_miles", great_circle_miles(*map(col, coord_cols))
    )
    exceeds_tolerance = (
        F.abs(col("distance") - col("great_circle_miles")) > tolerance_miles
    )
    route = (
        col("origin_code").alias("origin_airport"),
        col("destination_code").alias("destination_airport"),
    )
    return distances.groupBy(*route, "great_circle_miles").agg(
        F.sum("flights").alias("flights"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.sum(when(exceeds_tolerance, col("flights")).otherwise(0)).alias(
            "suspect_flights"
        ),
    )


def check_weekdays(spark: SparkSession, location: str) -> DataFrame:
    """Find dates in the date dimension where some records' weekday doesn't match the calendar.

    The dimension uses the source weekday as is, so `in_dimension` flags incorrect values that reach reports.
    """
    flights = scan_table(spark, location, FLIGHTS)
    source_weekdays = flights.groupBy(*DATE_PARTS, "day_of_week").agg(
        count("*").alias("records")
    )
    dim_weekdays = observed_dates(flights).select(
        *DATE_PARTS, col("day_of_week").alias("chosen")
    )
    comparison_df = source_weekdays.join(dim_weekdays, list(DATE_PARTS)).select(
        flight_date().alias("flight_date"),
        "day_of_week",
        iso_weekday(flight_date()).alias("calendar_weekday"),
        "records",
        (col("day_of_week") == col("chosen")).alias("in_dimension"),
    )
    return comparison_df.where(col("day_of_week") != col("calendar_weekday"))
