"""Same-day airport reachability via connecting flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from flightloom.functions.clock import minutes_to_hhmm, minute_of_day
from flightloom.operators.graph import IterationCheckpoint
from flightloom.plans.cleaning import Staging, accepted_flights
from flightloom.reports.cube_views import MAIN_HUB
from flightloom.session import materialize

MIN_CONNECTION_MINUTES = 30


def timetable(flights: DataFrame) -> DataFrame:
    """Return operated legs that depart and arrive on the same day, with scheduled times in minutes since midnight.

    Only the earliest arrival is kept per date, route and departure time, so the timetable's size is
    bounded by dates, routes and minutes, not by the number of flights.
    """
    times = {
        "leaves": minute_of_day(col("scheduled_departure")),
        "arrives": minute_of_day(col("scheduled_arrival")),
    }
    legs = (
        flights.where(col("cancelled") == 0)
        .withColumns(times)
        .where(col("arrives") > col("leaves"))
    )
    departures = legs.groupBy(
        "flight_date", "origin_airport", "destination_airport", "leaves"
    )
    return departures.agg(F.min("arrives").alias("arrives"))


def reachable_from(
    legs: DataFrame, hub: str, connection_minutes: int = MIN_CONNECTION_MINUTES
) -> DataFrame:
    """Return the earliest arrival and fewest legs for each date and airport reachable from `hub`.

    Iteration k finds the earliest arrivals with up to k legs, for all dates at once. Arriving earlier never
    loses a connection, so the frontier only includes airports whose arrival time just improved.
    """
    legs = materialize(legs.where(col("destination_airport") != hub))
    keys = ["flight_date", "iata_code"]

    def to_arrivals(selected_legs: DataFrame, leg_count: int) -> DataFrame:
        arrivals = selected_legs.withColumnRenamed("destination_airport", "iata_code")
        return arrivals.selectExpr(
            *keys, "arrives", f"{leg_count} AS fewest_legs", "int(NULL) AS best_before"
        )

    leg_count = 1
    candidates = to_arrivals(legs.where(col("origin_airport") == hub), leg_count)
    with IterationCheckpoint() as checkpointer:
        while True:
            best_arrivals = candidates.groupBy(keys).agg(
                F.min("arrives").alias("arrives"),
                F.min("fewest_legs").alias("fewest_legs"),
                (~F.min("arrives").eqNullSafe(F.min("best_before"))).alias("improved"),
            )
            reached, improved_count = checkpointer.advance(
                best_arrivals, count_if("improved")
            )
            if not improved_count:
                earliest_arrival = minutes_to_hhmm(col("arrives")).alias(
                    "earliest_arrival"
                )
                return materialize(
                    reached.select(*keys, earliest_arrival, "fewest_legs")
                )
            frontier = reached.where("improved").select(
                "flight_date",
                col("iata_code").alias("origin_airport"),
                (col("arrives") + connection_minutes).alias("ready_at"),
            )
            onward = legs.join(frontier, ["flight_date", "origin_airport"]).where(
                col("leaves") >= col("ready_at")
            )
            leg_count += 1
            previous_best = reached.drop("improved").withColumn(
                "best_before", col("arrives")
            )
            candidates = previous_best.unionByName(to_arrivals(onward, leg_count))


def same_day_connections(
    spark: SparkSession, location: str, hub: str = MAIN_HUB
) -> DataFrame:
    """Return the airports reachable from `hub` on each date, across all airlines, with the earliest arrival."""
    return reachable_from(
        timetable(accepted_flights(Staging.read(spark, location))), hub
    )
