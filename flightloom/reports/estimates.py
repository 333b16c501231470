"""Estimates of non-additive measures, computed from mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from flightloom.operators.profiling import row_count, hll_sketch, value_hash
from flightloom.plans.cleaning import Staging, loaded_flights
from flightloom.plans.star import Star
from flightloom.sources.store import scan_table
from flightloom.tables import FLIGHTS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def approx_delay_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and tail percentiles of departure delay per airport, which averages don't reveal."""
    star = Star.read(spark, location).where(col("departure_delay").isNotNull())
    airports = star.facts.groupBy("airport_dep_id").agg(
        count("*").alias("measured_flights"),
        percentile_approx(
            "departure_delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return star.describe(airports, ["origin_code"]).select(
        col("origin_code").alias("origin_airport"),
        "measured_flights",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def approx_active_aircraft(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct aircraft each airline flew per month, per year and overall.

    Monthly HyperLogLog sketches are merged for the higher levels, so each aircraft is counted once per period.
    """
    operated = loaded_flights(Staging.read(spark, location)).where(
        "cancelled = 0 AND tail_number IS NOT NULL"
    )
    group_cols = ["airline_code", "year", "month"]
    monthly_sketches = operated.groupBy(group_cols).agg(
        count("*").alias("flights"),
        hll_sketch(value_hash(col("tail_number"))).alias("aircraft"),
    )
    rollup = monthly_sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("flights").alias("flights"),
        hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft_estimate"),
    )
    level = (
        when(col("year").isNull(), "all")
        .when(col("month").isNull(), "year")
        .otherwise("month")
    )
    return rollup.select(
        "airline_code",
        level.alias("level"),
        "year",
        "month",
        "flights",
        "aircraft_estimate",
    )


def approx_busiest_routes(
    spark: SparkSession, location: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the routes that account for at least `min_share` of all staged records, before cleaning.

    Route cardinality stays low regardless of record count, so each task's partial aggregate is as small as
    a frequency sketch would be, and the counts are exact.
    """
    flights = scan_table(spark, location, FLIGHTS)
    routes = flights.groupBy("origin_airport", "destination_airport").agg(
        count("*").alias("rows_estimate")
    )
    routes = routes.withColumn("total_rows", row_count(flights))
    return routes.where(col("rows_estimate") >= min_share * col("total_rows"))
