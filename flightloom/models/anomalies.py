"""Detect anomalies in daily traffic, delays and cancellations, per airport and network-wide.

Days with flights are scored individually. Consecutive days without flights are scored as one gap, against the
total flights expected during it. A long outage is therefore detectable even at a small airport, never becomes
the baseline, and takes one row regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from flightloom.plans.cleaning import flight_date
from flightloom.plans.star import Star
from flightloom.session import materialize
from flightloom.tables import LATE_MINUTES

# Baseline traffic is the rolling median of the same weekday over this many weeks before and after.
_NEIGHBOUR_WEEKS = 6

# Clamp the rolling median to within this factor of the overall one, to track seasonality but not a lasting fault.
_SEASONAL_FACTOR = 2

# A gap between two days with flights counts as normal service up to this many times the 75th percentile gap.
_ORDINARY_GAP_FACTOR = 5

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

_COUNTS = ("flights", "late_departures", "cancellations")


def airport_days(star: Star) -> DataFrame:
    """Count flights, late departures and cancellations per departure airport and day with flights."""
    daily = star.facts.groupBy("airport_dep_id", "flight_date").agg(
        count("*").alias("flights"),
        count_if(col("departure_delay") >= LATE_MINUTES).alias("late_departures"),
        F.sum("cancelled").alias("cancellations"),
    )
    return star.describe(daily, ["origin_code"]).select(
        col("origin_code").alias("iata_code"), "flight_date", *_COUNTS
    )


def find_anomalies(days: DataFrame, calendar: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `finding` from `flight_date` to `last_date`, with `observed`, `expected` and `score`.

    `days` is the output of `airport_days`, and `calendar` lists each `flight_date` covered. A null `iata_code` means
    the whole network. The score is in standard deviations, scaled down for overdispersed series.
    """
    network_totals = days.groupBy("flight_date").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    days = days.unionByName(network_totals, allowMissingColumns=True).withColumn(
        "day", unix_date("flight_date")
    )
    signals = _day_signals(days).unionByName(_find_service_gaps(days, calendar))

    is_gap = col("is_silence")
    mad = median(when(~is_gap, F.abs("deviation"))).over(
        Window.partitionBy("iata_code", "signal")
    )
    scored = signals.withColumn(
        "score", col("deviation") / greatest(_MAD_TO_SIGMA * mad, lit(1.0))
    )
    is_low_traffic = (col("signal") == "flights") & (col("score") <= -threshold)
    finding = (
        when(col("score") >= threshold, concat(lit("many_"), "signal"))
        .when(is_low_traffic & is_gap, "no_flights")
        .when(is_low_traffic, "few_flights")
    )
    dates = date_from_unix_date("first").alias("flight_date"), date_from_unix_date(
        "last"
    ).alias("last_date")
    findings = scored.select(
        "iata_code", *dates, finding.alias("finding"), "observed", "expected", "score"
    )
    return findings.where(col("finding").isNotNull())


def detect_unusual_days(
    spark: SparkSession, location: str, threshold: float = 4.0
) -> DataFrame:
    """Flag likely disruptions (many late departures or cancellations) and source data issues (abnormal traffic).

    Every airport is checked through the last date in the source data, including records that weren't loaded.
    """
    star = Star.read(spark, location)
    calendar = materialize(star.dates().select(flight_date().alias("flight_date")))
    return find_anomalies(materialize(airport_days(star)), calendar, threshold)


def _day_signals(days: DataFrame) -> DataFrame:
    """Compare observed and expected counts on a square-root scale, which stabilizes variance across airport sizes."""
    by_airport = Window.partitionBy("iata_code")
    by_weekday = Window.partitionBy("iata_code", pmod("day", 7))
    overall_median = median("flights").over(by_weekday)
    rolling = percentile("flights", 0.5).over(
        by_weekday.orderBy("day").rowsBetween(-_NEIGHBOUR_WEEKS, _NEIGHBOUR_WEEKS)
    )

    def baseline(name: str) -> Column:
        if name == "flights":
            return least(
                greatest(rolling, overall_median / _SEASONAL_FACTOR),
                overall_median * _SEASONAL_FACTOR,
            )
        return (
            col("flights")
            * F.sum(name).over(by_airport).cast("double")
            / F.sum("flights").over(by_airport)
        )

    counts = {
        name: struct(col(name).alias("observed"), baseline(name).alias("expected"))
        for name in _COUNTS
    }
    signals = days.withColumns(counts).unpivot(
        ["iata_code", "day"], list(_COUNTS), "signal", "counts"
    )
    signals = signals.selectExpr(
        "iata_code",
        "day AS first",
        "day AS last",
        "signal",
        "counts.*",
        "false is_silence",
    )
    return signals.withColumn("deviation", _root("observed") - _root("expected"))


def _find_service_gaps(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive days without flights, each with the flight count expected on those weekdays."""
    first_day, last_day = (
        calendar.select(unix_date(agg_fn("flight_date"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    # An airport may open at any time, but the network should have flights from the first day, so add a sentinel row.
    sentinel = days.sparkSession.range(1).select((first_day - 1).alias("day"))
    days = days.unionByName(sentinel, allowMissingColumns=True).withColumn(
        "end", last_day + 1
    )

    by_airport = Window.partitionBy("iata_code")
    day = col("day")
    next_day = col("following")
    days = days.withColumn(
        "following", coalesce(lead("day").over(by_airport.orderBy("day")), "end")
    )
    is_normal_gap = next_day - day <= _ORDINARY_GAP_FACTOR * percentile(
        next_day - day, 0.75
    ).over(by_airport)
    days = days.withColumn(
        "served_until", when(is_normal_gap, next_day).otherwise(day + 1)
    )

    def estimate_flights(weekday: int) -> Column:
        def count_occurrences(start: Column, end: Column) -> Column:
            return ceil((end - weekday) / 7) - ceil((start - weekday) / 7)

        flights = F.sum(when(pmod(day, 7) == weekday, col("flights"))).over(by_airport)
        service_days = F.sum(count_occurrences(day, col("served_until"))).over(
            by_airport
        )
        return coalesce(
            try_divide(flights, service_days), lit(0.0)
        ) * count_occurrences(day + 1, next_day)

    gaps = days.withColumn("expected", sum(map(estimate_flights, range(7)))).where(
        next_day - day > 1
    )
    gaps = gaps.selectExpr(
        "iata_code",
        "day + 1 AS first",
        "following - 1 AS last",
        "0L AS observed",
        "expected",
    )
    # Approximate z-score for the Poisson probability of zero flights, exp(-expected).
    deviation = expr("-sqrt(greatest(0, 2 * expected - ln(1 + 4 * pi() * expected)))")
    return gaps.withColumns(
        {"signal": lit("flights"), "is_silence": lit(True), "deviation": deviation}
    )


def _root(count_column: str) -> Column:
    """Apply the Anscombe transform, which gives a Poisson count a variance of about 1."""
    return 2 * sqrt(col(count_column) + 3 / 8)
