"""Delay propagation across an aircraft's consecutive flights on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from flightloom.plans.cleaning import Staging, flight_date, loaded_flights
from flightloom.session import materialize
from flightloom.tables import LATE_MINUTES

# Skew threshold. No real aircraft has this many flights in a day, but a placeholder tail number can.
SKEWED_DAY_FLIGHTS = 50_000

_AIRCRAFT_DAY = ["tail_number", "flight_date"]
_ORDER = ["scheduled_departure", "first_src_seq"]
_OUTPUT_COLUMNS = [
    "first_src_seq",
    *_AIRCRAFT_DAY,
    "first_airport",
    "legs",
    "sum_departure_delay",
]


def delay_chains(
    staging: Staging, crowded_flights: int = SKEWED_DAY_FLIGHTS, slice_bits: int = 19
) -> DataFrame:
    """Return one row per run of two or more flights, each departing late from where the previous one arrived late.

    A normal aircraft-day is sorted in a single task. A skewed one is split into slices by departure
    time and ranges of 2^`slice_bits` `src_seq` values. Runs are found within each slice, and only those
    at slice boundaries are merged in a second pass.
    """
    daily_counts = staging.flights.groupBy(
        "tail_number", flight_date().alias("flight_date")
    ).count()
    skewed_keys = materialize(daily_counts.where(col("count") > crowded_flights))
    operated = (
        loaded_flights(staging)
        .where(col("cancelled") == 0)
        .dropna(subset=["tail_number", "scheduled_departure"])
    )
    slice_key = struct(
        "scheduled_departure", shiftright("src_seq", slice_bits).alias("positions")
    )
    single_legs = operated.join(skewed_keys, _AIRCRAFT_DAY, "left").select(
        *_AIRCRAFT_DAY,
        when(col("count").isNotNull(), slice_key).alias("slice"),
        "scheduled_departure",
        col("src_seq").alias("first_src_seq"),
        col("origin_airport").alias("first_airport"),
        when(col("departure_delay") >= LATE_MINUTES, col("origin_airport")).alias(
            "late_from"
        ),
        when(col("arrival_delay") >= LATE_MINUTES, col("destination_airport")).alias(
            "late_into"
        ),
        lit(1).alias("legs"),
        col("departure_delay").alias("sum_departure_delay"),
    )

    runs = materialize(_merge_adjacent_runs(single_legs))
    complete = runs.where(~col("at_edge"))
    merged = _merge_adjacent_runs(runs.where("at_edge").withColumn("slice", lit(None)))
    return (
        complete.select(_OUTPUT_COLUMNS)
        .unionByName(merged.select(_OUTPUT_COLUMNS))
        .where(col("legs") > 1)
    )


def aircraft_delay_chains(spark: SparkSession, location: str) -> DataFrame:
    """Read the staging tables and return the chains of propagated delays for each aircraft and day."""
    return delay_chains(Staging.read(spark, location))


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs within a slice when one arrives late at the airport the next departs late from.

    Single-flight runs are dropped unless they are at a slice boundary (`at_edge`), where they may link to
    an adjacent slice or prevent two other runs from merging.
    """
    partition_columns = [*_AIRCRAFT_DAY, "slice"]
    window = Window.partitionBy(partition_columns).orderBy(_ORDER)
    is_boundary = lag("legs").over(window).isNull() | lead("legs").over(window).isNull()
    flagged = runs.withColumns(
        {
            "follows": (lag("late_into").over(window) == col("late_from")).eqNullSafe(
                True
            ),
            "is_followed": lead("late_from").over(window) == col("late_into"),
            "at_edge": col("slice").isNotNull() & is_boundary,
            # Only the first and last rows of a slice can link to other slices.
            "open_from": when(lag("legs").over(window).isNull(), col("late_from")),
            "open_into": when(lead("legs").over(window).isNull(), col("late_into")),
        }
    ).where("follows OR is_followed OR at_edge OR legs > 1")
    run_number = count_if(~col("follows")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        flagged.withColumn("run", run_number)
        .groupBy(*partition_columns, "run")
        .agg(
            F.min(struct(*_ORDER, "first_airport")).alias("first"),
            F.max("open_from").alias("late_from"),
            F.max("open_into").alias("late_into"),
            F.sum("legs").alias("legs"),
            F.sum("sum_departure_delay").alias("sum_departure_delay"),
            F.max("at_edge").alias("at_edge"),
        )
    )
    return merged.select("*", "first.*").drop("first", "run")
