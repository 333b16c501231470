"""KPIs and the datasets for each dashboard chart.

Counts include cancelled flights, averages ignore nulls, and rates are unrounded fractions.
Airlines are identified by code, even if they share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from flightloom.functions.numbers import correlation
from flightloom.operators.profiling import row_count
from flightloom.plans.olap import aggregate_many, aggregate_measures, airport_totals
from flightloom.plans.star import Star
from flightloom.plans.warehouse import ROWS_READ
from flightloom.sources.store import TableStore, scan_table
from flightloom.tables import FLIGHTS

_AIRLINE = ["airline_code", "airline_name"]
_MONTH = ["year", "month", "month_name"]


def kpi_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return one row of KPIs: raw and loaded flights, mean departure delay, cancellation rate, airlines, airports."""
    star = Star.read(spark, location)
    rows_read = TableStore(spark, location).latest().marks.get(ROWS_READ)
    raw_flights = (
        row_count(scan_table(spark, location, FLIGHTS))
        if rows_read is None
        else lit(rows_read)
    )
    fact_kpis = star.facts.agg(
        count("*").alias("loaded_flights"),
        avg("departure_delay").alias("avg_departure_delay"),
        avg("cancelled").alias("cancellation_rate"),
    )
    return fact_kpis.select(
        raw_flights.cast("bigint").alias("raw_flights"),
        "*",
        row_count(star.lists.airlines).alias("airlines"),
        row_count(star.lists.airports).alias("airports"),
    )


def top_airlines_by_flights(
    spark: SparkSession, location: str, top: int = 10
) -> DataFrame:
    """Rank the top airlines by flight count, breaking ties by name and then by code."""
    sort_cols = [desc("flights"), "airline_name", "airline_code"]
    top_airlines = (
        aggregate_measures(Star.read(spark, location), _AIRLINE)
        .orderBy(sort_cols)
        .limit(top)
    )
    return top_airlines.select(
        row_number().over(Window.orderBy(sort_cols)).alias("position"),
        *_AIRLINE,
        "flights",
    )


def departure_delay_by_airline(spark: SparkSession, location: str) -> DataFrame:
    """Return each airline's average departure delay and the number of flights included in the average."""
    return _delay_by_airline(Star.read(spark, location), "departure_delay")


def arrival_delay_by_airline(spark: SparkSession, location: str) -> DataFrame:
    """Return each airline's average arrival delay. Diverted flights aren't cancelled, so their delay counts as 0."""
    return _delay_by_airline(Star.read(spark, location), "arrival_delay")


def cancellation_rate_by_airline(spark: SparkSession, location: str) -> DataFrame:
    """Return the cancellation count and rate for each airline."""
    airlines = aggregate_measures(Star.read(spark, location), _AIRLINE)
    return airlines.select(*_AIRLINE, "flights", "cancellations", "cancellation_rate")


def flights_per_month(spark: SparkSession, location: str) -> DataFrame:
    """Count flights per month, omitting months with no flights."""
    return aggregate_measures(Star.read(spark, location), _MONTH).select(
        *_MONTH, "flights"
    )


def cancellations_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the cancellation count and rate for each month."""
    months = aggregate_measures(Star.read(spark, location), _MONTH)
    return months.select(*_MONTH, "flights", "cancellations", "cancellation_rate")


def delay_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    """Return the average departure and arrival delay, grouped by the date dimension's weekday."""
    weekdays = aggregate_measures(
        Star.read(spark, location), ["day_of_week", "day_name"]
    )
    return weekdays.select(
        "day_of_week", "day_name", "flights", "avg_departure_delay", "avg_arrival_delay"
    )


def airport_map(spark: SparkSession, location: str) -> DataFrame:
    """Return each airport's coordinates and departure and arrival counts, omitting airports without coordinates."""
    geocoded = airport_totals(Star.read(spark, location)).dropna(
        subset=["latitude", "longitude"]
    )
    return geocoded.select(
        "role",
        "iata_code",
        "airport_name",
        "city",
        "state",
        "latitude",
        "longitude",
        "flights",
    )


def distance_vs_arrival_delay(spark: SparkSession, location: str) -> DataFrame:
    """Return the average arrival delay per distance for the scatter plot."""
    points = aggregate_measures(
        _with_distance_and_delay(Star.read(spark, location)), ["distance"]
    )
    return points.select("distance", "flights", "avg_arrival_delay")


def distance_delay_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Return one row with the Pearson correlation of distance and arrival delay (null if undefined)."""
    return _with_distance_and_delay(Star.read(spark, location)).facts.agg(
        count("*").alias("pairs"),
        correlation(col("distance"), col("arrival_delay")).alias("correlation"),
    )


def best_and_worst(spark: SparkSession, location: str) -> DataFrame:
    """Find the best and worst airline by departure delay and month by cancellation rate, plus the worst weekday.

    Ties are broken by label in ascending order.
    """
    views = {"airline": _AIRLINE, "month": ["year_month"], "weekday": ["day_name"]}
    metric = when(col("view") == "month", col("cancellation_rate")).otherwise(
        col("avg_departure_delay")
    )
    candidates = aggregate_many(Star.read(spark, location), views).select(
        "view",
        coalesce("airline_name", "year_month", "day_name").alias("label"),
        metric.alias("value"),
        explode(lit(["best", "worst"])).alias("end"),
    )
    candidates = candidates.withColumn("finding", concat_ws("_", "end", "view"))
    candidates = candidates.where(
        col("value").isNotNull() & (col("finding") != "best_weekday")
    )
    sort_key = when(col("end") == "best", col("value")).otherwise(-col("value"))
    top_candidate = min_by(struct("label", "value"), struct(sort_key, "label"))
    return (
        candidates.groupBy("finding")
        .agg(top_candidate.alias("winner"))
        .select("finding", "winner.*")
    )


def _delay_by_airline(star: Star, delay_col: str) -> DataFrame:
    measured_flights = col(f"count_{delay_col}").alias("measured_flights")
    return aggregate_measures(star, _AIRLINE).select(
        *_AIRLINE, "flights", measured_flights, f"avg_{delay_col}"
    )


def _with_distance_and_delay(star: Star) -> Star:
    return star.where(col("distance").isNotNull() & col("arrival_delay").isNotNull())
