"""Dry-run checks of the warehouse constraints, reporting which rows would violate them on load and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from flightloom.functions.dates import is_valid_date
from flightloom.operators import constraints
from flightloom.operators.cleaning import normalize_flags
from flightloom.operators.constraints import (
    Rule,
    check_rules,
    check_unique,
    declared_rules,
    in_domain,
    in_range,
)
from flightloom.operators.profiling import union_all
from flightloom.plans.cleaning import Staging
from flightloom.plans.dimensions import date_dimension, date_lookup
from flightloom.plans.gates import audit_constraints
from flightloom.plans.warehouse import load_warehouse_version
from flightloom.session import materialize
from flightloom.sources.store import scan_table, scan_tables
from flightloom.tables import (
    AIRPORT_UPDATES,
    DATE_PARTS,
    DIM_DATE,
    FACT_FLIGHTS,
    FLIGHT_FEED,
    FLIGHT_RECORD,
    FLIGHTS,
    STAR_TABLES,
)


def check_staging_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return the not-null and maximum-length violations in the flight feed."""
    feed = normalize_flags(scan_table(spark, location, FLIGHT_FEED), FLIGHT_RECORD)
    # Duplicate reports violate the same rules, so only the violations need deduplicating.
    violations = check_rules(
        feed, declared_rules(FLIGHT_RECORD), ["report_id"]
    ).distinct()
    return violations.withColumnRenamed("evidence", "actual_length")


def check_star_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged records' violations of the star schema's range, calendar and domain constraints."""
    month, day, weekday = DIM_DATE.pick("month", "day", "day_of_week")
    (cancelled,) = FACT_FLIGHTS.pick("cancelled")
    month_range = in_range(month.name, *month.bounds, name="month_range")
    day_range = in_range(day.name, *day.bounds, name="day_range")
    rules = [
        month_range,
        day_range,
        in_range(weekday.name, *weekday.bounds, name="weekday_range"),
        Rule(
            "impossible_date",
            day.name,
            f"NOT (is_real OR {month_range.broken} OR {day_range.broken})",
            day.name,
        ),
        in_domain(cancelled.name, cancelled.domain, name="cancelled_domain"),
    ]
    flights = scan_table(spark, location, FLIGHTS).withColumn(
        "is_real", is_valid_date(*map(col, DATE_PARTS))
    )
    violations = check_rules(flights, rules, ["src_seq"])
    return violations.select("src_seq", "rule", col("evidence").alias("bad_value"))


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate keys: dates with conflicting weekdays, airports with multiple updates, and redelivered reports."""
    flights, updates, feed = scan_tables(
        spark, location, FLIGHTS, AIRPORT_UPDATES, FLIGHT_FEED
    )
    checks = {
        "date": (flights.select(*DATE_PARTS, "day_of_week").distinct(), DATE_PARTS),
        "airport_code": (updates, ["iata_code"]),
        "report_id": (feed, ["report_id"]),
    }
    return union_all(
        check_unique(df, key_cols).select(
            lit(rule).alias("rule"),
            concat_ws("-", *key_cols).alias("key_text"),
            "occurrences",
        )
        for rule, (df, key_cols) in checks.items()
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find flight feed reports whose date, airline or airports have no matching dimension row."""
    staging = Staging.read(spark, location)
    lookups = [
        date_lookup(materialize(date_dimension(staging.flights))),
        *staging.code_lists.lookups,
    ]
    feed = scan_table(spark, location, FLIGHT_FEED)
    return constraints.check_foreign_keys(feed, lookups, ["report_id"]).distinct()


def audit_star(spark: SparkSession, location: str) -> DataFrame:
    """Report the rows checked and violations found for each declared constraint of the four stored star tables."""
    return audit_constraints(load_warehouse_version(spark, location), STAR_TABLES)
