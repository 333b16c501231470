"""Forecast each airline's daily flight count."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from flightloom.plans.olap import base_totals
from flightloom.plans.star import Star
from flightloom.session import materialize

FORECAST_START = datetime.date(2016, 1, 4)

# Exactly 52 weeks, so that a one-year lag falls on the same weekday.
_DAYS_PER_YEAR = 364

# Half-life of the exponential weights used to estimate the current level.
_HALF_LIFE_DAYS = 4

# Half-life of the exponential weights used to estimate the weekly pattern.
_PATTERN_HALF_LIFE_DAYS = _DAYS_PER_YEAR

# Prior-year traffic is smoothed over this many days on either side, giving a window of exactly three weeks.
_SEASON_RADIUS_DAYS = 10

# Prior strength: at this many flights on a weekday, an airline's own pattern and the pooled one have equal weight.
_PATTERN_PRIOR_FLIGHTS = 2000


def forecast_counts(
    daily_counts: DataFrame, start: datetime.date, days: int
) -> DataFrame:
    """Return a daily `forecast` per airline for `days` days from `start`, based on earlier `flights` counts.

    The forecast is the product of the airline's current level, its weekday factor and, where available,
    the change in total traffic between the same dates a year earlier.
    """
    history = daily_counts.where(col("flight_date") < start)
    series = _with_weekday_factor(_build_daily_series(history, start, days)).join(
        _seasonal_baseline(history), "flight_date", "left"
    )

    def ewma(name: str) -> Column:
        is_observed = col("flights").isNotNull() & col(name).isNotNull()
        weight = when(is_observed, F.pow(0.5, col("age") / _HALF_LIFE_DAYS))
        return try_divide(
            _sum_over(weight * col(name), "airline_code"),
            _sum_over(weight, "airline_code"),
        )

    level = coalesce(try_divide(ewma("flights"), ewma("factor")), lit(0.0))
    seasonal_change = coalesce(try_divide("season", ewma("season")), lit(1.0))
    forecasts = series.withColumn("forecast", level * col("factor") * seasonal_change)
    return forecasts.where(col("flight_date") >= start).select(
        "airline_code", "flight_date", "forecast"
    )


def forecast_daily_flights(
    spark: SparkSession,
    location: str,
    start: datetime.date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Return each airline's daily forecast from `start`, alongside the actual count of loaded flights."""
    keys = ["airline_code", "flight_date"]
    daily_counts = materialize(
        base_totals(Star.read(spark, location), keys).select(*keys, "flights")
    )
    with_actuals = forecast_counts(daily_counts, start, days).join(
        daily_counts, keys, "left"
    )
    return with_actuals.select(
        *keys, coalesce("flights", lit(0)).alias("actual_flights"), "forecast"
    )


def _build_daily_series(
    history: DataFrame, start: datetime.date, days: int
) -> DataFrame:
    """Build each airline's series over its history and the forecast horizon, with `age` and any known `flights`.

    Dates on which no airline has flights are treated as missing data and skipped, so an outlier date adds only
    one row. Any other missing day in the history is filled with zero.
    """
    airlines = history.groupBy("airline_code").agg(F.min("flight_date").alias("first"))
    airlines = airlines.withColumn(
        "reported", history.select(collect_set("flight_date")).scalar()
    )
    history_dates = F.filter("reported", lambda date: date >= col("first"))
    forecast_dates = sequence(lit(start), date_add(lit(start), days - 1))
    flights = coalesce("flights", when(col("flight_date") < start, 0))
    age = datediff(history.select(F.max("flight_date")).scalar(), "flight_date")
    return (
        airlines.select(
            "airline_code",
            explode(concat(history_dates, forecast_dates)).alias("flight_date"),
        )
        .join(history, ["airline_code", "flight_date"], "left")
        .withColumns({"flights": flights, "age": age})
    )


def _with_weekday_factor(series: DataFrame) -> DataFrame:
    """Add each airline's weekday `factor`, shrunk towards the all-airline factor where it has few flights."""
    weight = when(
        col("flights").isNotNull(), F.pow(0.5, col("age") / _PATTERN_HALF_LIFE_DAYS)
    ).otherwise(0)
    observed = weight * coalesce("flights", lit(0))
    expected = (
        weight * _sum_over(observed, "airline_code") / _sum_over(weight, "airline_code")
    )
    series = series.withColumns(
        {"flown": observed, "usual": expected, "weekday": weekday("flight_date")}
    )
    pooled_factor = coalesce(
        try_divide(_sum_over("flown", "weekday"), _sum_over("usual", "weekday")),
        lit(1.0),
    )
    smoothed = (
        _sum_over("flown", "airline_code", "weekday")
        + _PATTERN_PRIOR_FLIGHTS * pooled_factor
    )
    return series.withColumn(
        "factor",
        smoothed
        / (_sum_over("usual", "airline_code", "weekday") + _PATTERN_PRIOR_FLIGHTS),
    )


def _seasonal_baseline(history: DataFrame) -> DataFrame:
    """For each date, sum all flights in a centered window a year earlier. Null if the window has missing dates."""
    offsets = explode(
        sequence(lit(-_SEASON_RADIUS_DAYS), lit(_SEASON_RADIUS_DAYS))
    ).alias("shift")
    totals = (
        history.groupBy("flight_date")
        .agg(F.sum("flights").alias("flights"))
        .select("*", offsets)
    )
    by_date = totals.groupBy(
        date_add("flight_date", col("shift") + _DAYS_PER_YEAR).alias("flight_date")
    )
    return by_date.agg(
        when(count("*") == 2 * _SEASON_RADIUS_DAYS + 1, F.sum("flights")).alias(
            "season"
        )
    )


def _sum_over(value: Column | str, *partition_columns: str) -> Column:
    return F.sum(value).over(Window.partitionBy(*partition_columns))
