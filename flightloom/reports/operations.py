"""Operational reports on the causes, timing and trends of delays and cancellations.

All window functions in this module run over pre-aggregated rows, never over individual flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    rank,
    row_number,
    struct,
    try_divide,
    unix_date,
)

from flightloom.functions.clock import hour_of_day
from flightloom.plans.cleaning import Staging, loaded_flights
from flightloom.plans.olap import aggregate_measures, base_totals
from flightloom.plans.star import Star
from flightloom.tables import DELAY_CAUSES, MONTH


def delay_causes_by_airline(spark: SparkSession, location: str) -> DataFrame:
    """Return each airline's delay minutes by cause, with the affected flight count and share of total minutes."""
    minutes = {cause: coalesce(F.sum(cause), lit(0.0)) for cause in DELAY_CAUSES}
    cause_structs = [
        struct(
            lit(cause).alias("cause"),
            count_if(col(cause) > 0).alias("flights_affected"),
            minutes[cause].alias("minutes"),
            try_divide(minutes[cause], sum(minutes.values())).alias("share"),
        )
        for cause in DELAY_CAUSES
    ]
    by_airline = loaded_flights(Staging.read(spark, location)).groupBy("airline_code")
    return by_airline.agg(array(*cause_structs).alias("causes")).select(
        "airline_code", inline("causes")
    )


def cancellation_reasons_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Break down monthly cancellations by reported reason, to help explain seasonal peaks."""
    cancelled = loaded_flights(Staging.read(spark, location)).where(
        col("cancelled") == 1
    )
    reasons = cancelled.groupBy(*MONTH, "cancellation_reason").agg(
        count("*").alias("cancellations")
    )
    monthly_total = F.sum("cancellations").over(Window.partitionBy(*MONTH))
    return reasons.withColumn("share", col("cancellations") / monthly_total)


def delay_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate delays and cancellations by scheduled departure hour. Flights without a valid time form one group."""
    hour = hour_of_day(col("scheduled_departure")).alias("departure_hour")
    return (
        loaded_flights(Staging.read(spark, location))
        .groupBy(hour)
        .agg(
            count("*").alias("flights"),
            avg("departure_delay").alias("avg_departure_delay"),
            avg("arrival_delay").alias("avg_arrival_delay"),
            avg("cancelled").alias("cancellation_rate"),
        )
    )


def top_routes_per_airline(
    spark: SparkSession, location: str, top: int = 5
) -> DataFrame:
    """Return each airline's top routes by flight count, with average arrival delay and cancellation rate."""
    routes = aggregate_measures(
        Star.read(spark, location), ["airline_code", "origin_code", "destination_code"]
    )
    rank_window = Window.partitionBy("airline_code").orderBy(
        desc("flights"), "origin_code", "destination_code"
    )
    ranked = routes.select(
        "airline_code",
        row_number().over(rank_window).alias("position"),
        col("origin_code").alias("origin_airport"),
        col("destination_code").alias("destination_airport"),
        "flights",
        "avg_arrival_delay",
        "cancellation_rate",
    )
    return ranked.where(col("position") <= top)


def monthly_airline_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank airlines by average departure delay per month, lowest first, and include the previous month's rank."""
    months = aggregate_measures(Star.read(spark, location), [*MONTH, "airline_code"])
    months = months.select(*MONTH, "airline_code", "avg_departure_delay").where(
        "avg_departure_delay IS NOT NULL"
    )
    ranked = months.withColumn(
        "delay_rank",
        rank().over(Window.partitionBy(*MONTH).orderBy("avg_departure_delay")),
    )
    prev_month_window = (
        Window.partitionBy("airline_code")
        .orderBy(col("year") * 12 + col("month"))
        .rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_rank", F.max("delay_rank").over(prev_month_window)
    )


def rolling_airport_delay(
    spark: SparkSession, location: str, days: int = 7
) -> DataFrame:
    """Return daily departures per airport, with rolling flight count, delay and cancellation rate over `days` days."""
    window = (
        Window.partitionBy("origin_code")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )

    def rolling_sum(col_name: str) -> Column:
        return F.sum(col_name).over(window)

    average_delay = try_divide(
        rolling_sum("sum_departure_delay"), rolling_sum("count_departure_delay")
    )
    return base_totals(
        Star.read(spark, location), ["origin_code", "flight_date"]
    ).select(
        col("origin_code").alias("origin_airport"),
        "flight_date",
        "flights",
        rolling_sum("flights").alias(f"flights_{days}d"),
        average_delay.alias(f"avg_departure_delay_{days}d"),
        (rolling_sum("cancellations") / rolling_sum("flights")).alias(
            f"cancellation_rate_{days}d"
        ),
    )
