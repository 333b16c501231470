"""Warehouse job: full refresh of the star schema from staging.

All tables are written and validated in a draft, then published atomically. A refresh that fails at
any point leaves no changes visible to readers and is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    map_from_arrays,
)

from flightloom.operators.constraints import ConstraintError
from flightloom.operators.keys import assign_dimension_keys, assign_fact_keys
from flightloom.operators.lookups import lookup_keys
from flightloom.operators.profiling import table_counts
from flightloom.plans.cleaning import (
    BROKEN,
    INVALID,
    CodeLists,
    Staging,
    first_records,
    select_loadable,
    validate_records,
)
from flightloom.plans.dimensions import (
    airline_dimension,
    airport_dimension,
    date_lookup,
    count_by_date_and_weekday,
    resolve_dates,
)
from flightloom.plans.gates import enforce_constraints
from flightloom.plans.star import Star
from flightloom.plans.summaries import DAILY_SUMMARY, daily_summary
from flightloom.schema import Field
from flightloom.session import run_concurrently, totalled_table
from flightloom.sources.store import Draft, TableStore, Version
from flightloom.tables import (
    APPLIED_AIRPORT_UPDATES,
    DATE_PARTS,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    DIMENSIONS,
    EXCLUDED_FLIGHTS,
    FACT_FLIGHTS,
    FACT_SOURCE,
    FLIGHT_RECORD,
    STAR_TABLES,
)

log = logging.getLogger(__name__)

# Keys in `marks`: the highest flight_id assigned, and the source row count (facts + excluded + duplicates).
LAST_FLIGHT_ID = "last_flight_id"
ROWS_READ = "rows_read"

_EXCLUSIONS = {"invalid_removed": INVALID, "broken_removed": BROKEN}


def refresh_warehouse(
    spark: SparkSession, staging_location: str, warehouse_location: str
) -> Version:
    """Rebuild the warehouse from staging and log missing-value counts for the staged flights."""
    staging = Staging.read(spark, staging_location)
    warehouse = TableStore(spark, warehouse_location)
    return build_star(staging, warehouse, assessed=FLIGHT_RECORD.fields)


def build_star(
    staging: Staging, warehouse: TableStore, assessed: Sequence[Field] = ()
) -> Version:
    """Overwrite the three dimensions and the fact table, restarting surrogate keys at 1.

    Invalid and broken records are quarantined in `excluded_flights`. The staged flights are scanned twice: once
    for the row count, dates and missing values in the `assessed` columns, and once for the load.
    """
    draft = warehouse.draft()
    draft.truncate(APPLIED_AIRPORT_UPDATES)
    rows_read, *_ = run_concurrently(
        draft.spark,
        lambda: _write_dates(draft, staging.flights, assessed),
        lambda: draft.replace_table(DIM_AIRLINES, airline_dimension(staging.airlines)),
        lambda: draft.replace_table(DIM_AIRPORTS, airport_dimension(staging.airports)),
    )
    dim_counts, (fact_count, removed_counts) = run_concurrently(
        draft.spark,
        lambda: enforce_constraints(draft, DIMENSIONS),
        lambda: _load_flights(draft, staging.flights),
    )
    log.info(
        "Read %d records, removed %s, wrote %d facts and %s",
        rows_read,
        removed_counts,
        fact_count,
        dim_counts,
    )
    if fact_count + sum(removed_counts.values()) != rows_read:
        raise ConstraintError(
            f"{fact_count} facts and {removed_counts} don't add up to the {rows_read} records read"
        )

    draft.marks.update(
        {LAST_FLIGHT_ID: fact_count, ROWS_READ: rows_read, **removed_counts}
    )
    if draft.has(DAILY_SUMMARY):
        draft.replace_table(DAILY_SUMMARY, daily_summary(Star.stored(draft)))
    return draft.publish()


def create_empty_star(
    airlines: DataFrame, airports: DataFrame, warehouse: TableStore
) -> Version:
    """Initialize a warehouse for later loads, with airline and airport dimensions and empty date and fact tables."""
    draft = warehouse.draft()
    if draft.has(FACT_FLIGHTS):
        raise FileExistsError(f"{warehouse.root.location} has a star already")
    for table in (DIM_DATE, FACT_FLIGHTS, EXCLUDED_FLIGHTS):
        draft.ensure_table(table)
    run_concurrently(
        draft.spark,
        lambda: draft.replace_table(DIM_AIRLINES, airline_dimension(airlines)),
        lambda: draft.replace_table(DIM_AIRPORTS, airport_dimension(airports)),
    )
    enforce_constraints(draft, [DIM_AIRLINES, DIM_AIRPORTS])
    draft.marks.update({LAST_FLIGHT_ID: 0, ROWS_READ: 0})
    return draft.publish()


def refresh_counts(version: Version) -> DataFrame:
    """Return (`figure`, `row_count`) for the rows read and removed by the last refresh, and for each star table."""
    metrics = {
        metric: version.marks[metric]
        for metric in (ROWS_READ, "duplicates_removed", *_EXCLUSIONS)
    }
    table_counts_df = table_counts(
        {table.name: version.scan_table(table) for table in STAR_TABLES}
    )
    metrics_map = map_from_arrays(lit(list(metrics)), lit(list(metrics.values())))
    return (
        version.spark.tvf.explode(metrics_map)
        .union(table_counts_df)
        .toDF("figure", "row_count")
    )


def scratch_warehouse(spark: SparkSession, staging_location: str) -> TableStore:
    """Build the star schema from the staging tables into a new scratch warehouse in the shared folder."""
    warehouse = TableStore.scratch(spark, "warehouse")
    build_star(Staging.read(spark, staging_location), warehouse)
    return warehouse


def load_warehouse_version(spark: SparkSession, location: str) -> Version:
    """Return the latest warehouse version, first building a scratch warehouse if `location` is a staging area."""
    version = TableStore(spark, location).latest()
    return (
        version
        if version.has(FACT_FLIGHTS)
        else scratch_warehouse(spark, location).latest()
    )


def load_star(spark: SparkSession, location: str) -> Star:
    return Star.stored(load_warehouse_version(spark, location))


def fact_control_totals(version: Version) -> DataFrame:
    """Compute monthly control totals for the fact table, to detect missing or duplicate rows."""
    return (
        version.scan_table(FACT_FLIGHTS)
        .groupBy(*FACT_FLIGHTS.partition_by)
        .agg(
            count("*").alias("flights"),
            count_distinct("flight_id").alias("distinct_ids"),
            F.min("flight_id").alias("min_flight_id"),
            F.max("flight_id").alias("max_flight_id"),
            F.sum("departure_delay").alias("sum_departure_delay"),
        )
    )


def to_fact_rows(version: Version, flights: DataFrame) -> DataFrame:
    """Add the date key to validated flights that have a `flight_id`, and fill missing lineage columns with null."""
    lineage = FACT_FLIGHTS.pick("src_seq", "report_id", "reported_at")
    null_columns = {
        field.name: lit(None).cast(field.type)
        for field in lineage
        if field.name not in flights.columns
    }
    return lookup_keys(
        flights.withColumns(null_columns), [date_lookup(version.scan_table(DIM_DATE))]
    )


def _write_dates(draft: Draft, flights: DataFrame, assessed: Sequence[Field]) -> int:
    """Write the date dimension, log missing-value counts, and return the input row count."""
    fields = {f"missing_{field.name}": field for field in assessed}
    missing_counts = (
        expr(f"count_if({_is_missing(field)}) AS {name}")
        for name, field in fields.items()
    )
    sums = {name: F.sum(name) for name in ("count", *fields)}
    with totalled_table(
        count_by_date_and_weekday(flights, *missing_counts), **sums
    ) as (weekday_counts, totals):
        draft.replace_table(
            DIM_DATE,
            assign_dimension_keys(resolve_dates(weekday_counts), DATE_PARTS, "date_id"),
        )
    for name in filter(totals.get, fields):
        log.info(
            "%s lacks %d values (%.2f%%)",
            fields[name].name,
            totals[name],
            100 * totals[name] / totals["count"],
        )
    return totals["count"]


def _is_missing(field: Field) -> str:
    return f"`{field.name}` IS NULL" + f" OR isnan(`{field.name}`)" * (
        field.type == "double"
    )


def _load_flights(draft: Draft, flights: DataFrame) -> tuple[int, dict[str, int]]:
    """Write the facts and excluded flights. Return the fact row count and the removed row counts by reason."""
    deduped_df = first_records(flights.select("src_seq", *FACT_SOURCE))
    aggs = {
        metric: count_if(col("reason") == reason)
        for metric, reason in _EXCLUSIONS.items()
    }
    aggs["duplicates_removed"] = F.sum(col("copies") - 1)
    with totalled_table(
        validate_records(deduped_df, CodeLists.of_warehouse(draft)), **aggs
    ) as (validated_df, removed_counts):
        excluded_df = validated_df.where(col("reason").isNotNull()).hint(
            "rebalance", *DATE_PARTS
        )
        fact_count, _ = run_concurrently(
            draft.spark,
            lambda: _write_facts(draft, validated_df),
            lambda: draft.replace_table(EXCLUDED_FLIGHTS, excluded_df),
        )
    return fact_count, removed_counts


def _write_facts(draft: Draft, validated_df: DataFrame) -> int:
    """Write the fact table, enforce its constraints, and return the written row count."""
    draft.replace_table(
        FACT_FLIGHTS,
        to_fact_rows(
            draft,
            assign_fact_keys(select_loadable(validated_df), "src_seq", "flight_id"),
        ),
    )
    return enforce_constraints(draft, [FACT_FLIGHTS])[FACT_FLIGHTS.name]
