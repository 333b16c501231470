"""An SCD Type 2 airport dimension, with facts keyed to the versions in effect on each flight date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, row_number, struct

from flightloom.functions.dates import utc_date
from flightloom.operators.cleaning import nan_to_null
from flightloom.operators.constraints import ConstraintError, rejection_reason
from flightloom.operators.dedupe import dedupe_keep_first
from flightloom.operators.keys import assign_dimension_keys
from flightloom.plans.gates import enforce_constraints, quarantine_rows
from flightloom.plans.star import Star
from flightloom.schema import Field, Table
from flightloom.session import run_concurrently
from flightloom.sources.store import TableStore, Version
from flightloom.tables import (
    AIRPORTS,
    FACT_FLIGHTS,
    MEASURES,
    MONTH,
    REJECTED_AIRPORT_UPDATES,
)

# valid_from is inclusive and valid_to is exclusive. A null bound is open-ended.
AIRPORT_VERSIONS = Table(
    "dim_airport_versions",
    (
        Field("version_id", "int", required=True),
        Field("version", "int", required=True),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
        *AIRPORTS.fields,
    ),
    primary_key=("version_id",),
    unique=(("iata_code", "version"),),
)

_ROLES = {
    "departure_version_id": "origin_code",
    "arrival_version_id": "destination_code",
}
_FACT_COLUMNS = ("flight_id", "flight_date", *MEASURES, "cancelled", *MONTH)

VERSIONED_FLIGHTS = Table(
    "fact_versioned_flights",
    (
        *(Field(key, "int", True, references=AIRPORT_VERSIONS) for key in _ROLES),
        *FACT_FLIGHTS.pick(*_FACT_COLUMNS),
    ),
    primary_key=("flight_id",),
    partition_by=MONTH,
    sort_by=("flight_date",),
)


def build_airport_versions(airports: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows from the initial airports and each day's latest update, skipping no-op updates."""
    dated_updates = valid_updates.withColumn("valid_from", utc_date(col("changed_at")))
    daily_updates = dedupe_keep_first(
        dated_updates,
        ["iata_code", "valid_from"],
        [desc("changed_at"), desc("change_id")],
    )
    snapshots = airports.unionByName(
        daily_updates.select(*AIRPORTS.columns, "valid_from"), allowMissingColumns=True
    )

    window = Window.partitionBy("iata_code").orderBy("valid_from")
    attributes = struct(*AIRPORTS.columns)
    changes = snapshots.withColumn(
        "same", lag(attributes).over(window).eqNullSafe(attributes)
    ).where("NOT same")
    scd_columns = {
        "version": row_number().over(window),
        "valid_to": lead("valid_from").over(window),
    }
    return assign_dimension_keys(
        changes.withColumns(scd_columns), ["iata_code", "version"], "version_id"
    )


def find_version_discontinuities(versions: DataFrame) -> DataFrame:
    """Return versions whose validity interval is empty, or has a gap or overlap with the airport's next version."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("iata_code").orderBy("version")
    )
    return versions.withColumn("next_from", next_valid_from).where(
        "NOT valid_to <=> next_from OR valid_from >= valid_to"
    )


def build_airport_history(
    star: Star, airports: DataFrame, updates: DataFrame, store: TableStore
) -> Version:
    """Publish all airport versions, and a stored star's facts with their departure and arrival version keys."""
    draft = store.draft()
    validated = nan_to_null(updates).withColumn("reason", rejection_reason(AIRPORTS))
    run_concurrently(
        store.spark,
        lambda: draft.replace_table(
            AIRPORT_VERSIONS,
            build_airport_versions(airports, validated.where("reason IS NULL")),
        ),
        lambda: quarantine_rows(draft, REJECTED_AIRPORT_UPDATES, validated),
    )
    versions = draft.scan_table(AIRPORT_VERSIONS)
    if discontinuity := find_version_discontinuities(versions).first():
        raise ConstraintError(
            f"The versions of {discontinuity.iata_code} overlap or leave a gap"
        )

    facts = star.denormalize(*_FACT_COLUMNS, *_ROLES.values())
    for key_col, code_col in _ROLES.items():
        lookup = versions.selectExpr(
            f"version_id AS {key_col}", "iata_code", "valid_from", "valid_to"
        )
        is_effective = "coalesce(flight_date >= valid_from, true) AND coalesce(flight_date < valid_to, true)"
        facts = facts.join(
            lookup, expr(f"{code_col} = iata_code AND {is_effective}"), "left"
        ).drop(*lookup.columns[1:])
    draft.replace_table(VERSIONED_FLIGHTS, facts)
    enforce_constraints(draft, [AIRPORT_VERSIONS, VERSIONED_FLIGHTS])
    return draft.publish()


def traffic_by_version(history: Version) -> DataFrame:
    """Return each stored airport version with its `departures` and `arrivals` counts."""
    route_counts = history.scan_table(VERSIONED_FLIGHTS).groupBy(*_ROLES).count()
    unpivoted = route_counts.selectExpr(
        "stack(2, departure_version_id, count, 0L, arrival_version_id, 0L, count) AS (version_id, departures, arrivals)"
    )
    traffic = unpivoted.groupBy("version_id").agg(
        *(F.sum(name).alias(name) for name in ("departures", "arrivals"))
    )
    versions = history.scan_table(AIRPORT_VERSIONS).join(traffic, "version_id", "left")
    output_columns = (
        "iata_code",
        "version",
        "valid_from",
        "valid_to",
        *AIRPORTS.columns[1:],
        "departures",
        "arrivals",
    )
    return versions.select(*output_columns).fillna(0, ["departures", "arrivals"])
