"""Model how much of a departure delay each airline recovers en route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flightloom.functions.regression import fit_linear_regression
from flightloom.plans.cleaning import Staging, accepted_flights


def fit_arrival_delay(spark: SparkSession, location: str) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay and distance for each airline.

    Uses only operated flights with all three values non-null in staging; zero-filled values would bias the fit.
    """
    variables = ["arrival_delay", "departure_delay", "distance"]
    flights = (
        accepted_flights(Staging.read(spark, location))
        .where(col("cancelled") == 0)
        .dropna(subset=variables)
    )
    regression = fit_linear_regression(*map(col, variables))
    return flights.groupBy("airline_code").agg(
        count("*").alias("flights"),
        regression.intercept.alias("intercept"),
        regression.first_slope.alias("per_departure_minute"),
        regression.second_slope.alias("per_mile"),
        regression.r_squared.alias("r_squared"),
    )
