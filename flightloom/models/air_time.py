"""Impute air time from scheduled time and distance, as an alternative to filling it with zero."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from flightloom.functions.numbers import has_multiple_values
from flightloom.functions.regression import fit_linear_regression
from flightloom.models import HOLDOUT_START
from flightloom.plans.cleaning import Staging, accepted_flights
from flightloom.schema import Field, Table
from flightloom.session import temporary_table
from flightloom.sources.store import TableStore

log = logging.getLogger(__name__)

_INPUTS = ("scheduled_time", "distance")

# One linear formula per row, for flights with both features, one or neither. An unused feature has a null slope.
AIR_TIME_MODEL = Table(
    "air_time_model",
    (
        Field("preference", "int"),
        Field("intercept", "double"),
        *(Field(name, "double") for name in _INPUTS),
    ),
)

AIR_TIME_ESTIMATES = Table(
    "air_time_estimates",
    (
        Field("src_seq", "bigint"),
        Field("air_time", "double"),
        Field("estimate", "double"),
    ),
)

_MIN_AIR_TIME_MINUTES = 1.0


def fit_air_time(flights: DataFrame) -> DataFrame:
    """Fit the full regression and its fallback formulas on flights with a non-null air time."""
    air_time, scheduled_time, distance = col("air_time"), *map(col, _INPUTS)
    null_slope = lit(None).cast("double")

    def fit_univariate(x: Column) -> tuple[Column, Column]:
        return when(has_multiple_values(x), regr_intercept(air_time, x)), regr_slope(
            air_time, x
        )

    schedule_fit = fit_univariate(scheduled_time)
    distance_fit = fit_univariate(distance)
    formulas = [
        fit_linear_regression(air_time, scheduled_time, distance)[:3],
        (schedule_fit[0], schedule_fit[1], null_slope),
        (distance_fit[0], null_slope, distance_fit[1]),
        (avg(air_time), null_slope, null_slope),
    ]
    rows = (
        struct(
            *(
                value.alias(name)
                for name, value in zip(
                    AIR_TIME_MODEL.columns, (lit(preference), *formula)
                )
            )
        )
        for preference, formula in enumerate(formulas)
    )
    return (
        flights.where(air_time.isNotNull())
        .select(inline(array(*rows)))
        .dropna(subset="intercept")
    )


def air_time_estimate(model: DataFrame) -> Column:
    """Build a prediction column using the most preferred formula with non-null features. Always positive."""
    predictions = [
        sum(
            (
                formula[name] * col(name)
                for name in _INPUTS
                if formula[name] is not None
            ),
            lit(formula.intercept),
        )
        for formula in sorted(model.collect())
    ]
    return greatest(coalesce(*predictions, lit(None)), lit(_MIN_AIR_TIME_MINUTES))


def estimate_air_time(
    spark: SparkSession,
    location: str,
    model_location: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Fit and save the model, then estimate air time for operated flights that lack it or are in the holdout set."""
    store = (
        TableStore(spark, model_location)
        if model_location
        else TableStore.scratch(spark, "models")
    )
    operated = accepted_flights(Staging.read(spark, location)).where(
        col("cancelled") == 0
    )
    is_holdout = col("flight_date") >= holdout_start
    with temporary_table(
        operated.select("src_seq", "flight_date", "air_time", *_INPUTS)
    ) as flights:
        model = store.replace_table(
            AIR_TIME_MODEL, fit_air_time(flights.where(~is_holdout))
        )
        to_score = flights.where(is_holdout | col("air_time").isNull())
        estimates = store.replace_table(
            AIR_TIME_ESTIMATES,
            to_score.withColumn("estimate", air_time_estimate(model)),
        )
    (mae,) = estimates.select(avg(F.abs(col("estimate") - col("air_time")))).first()
    log.info("Mean absolute error of air time on the later flights: %s minutes", mae)
    return estimates
