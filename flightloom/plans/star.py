"""Query interface to the star schema: facts plus named dimension attributes that are joined on demand."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, lit

from flightloom.functions import dates
from flightloom.plans.cleaning import CodeLists, Staging, flight_date, loaded_flights
from flightloom.plans.dimensions import observed_dates
from flightloom.sources.store import TableStore, Version
from flightloom.tables import DIM_DATE, FACT_FLIGHTS, FACT_SOURCE, MEASURES, MONTH


def _airport_role_attributes(role: str) -> dict[str, str]:
    geo_attributes = {
        f"{role}_{name}": name
        for name in ("city", "state", "country", "latitude", "longitude")
    }
    return {
        f"{role}_code": "iata_code",
        f"{role}_name": "airport_name",
        **geo_attributes,
    }


# Fact table foreign key -> {attribute name: dimension column}.
_DIMENSION_ATTRIBUTES = {
    "date_id": {name: name for name in ("day_of_week", "day_name", "is_weekend")},
    "airline_id": {"airline_code": "iata_code", "airline_name": "airline_name"},
    "airport_dep_id": _airport_role_attributes("origin"),
    "airport_arr_id": _airport_role_attributes("destination"),
}

# Attributes derived from the fact table's date columns without a join: name -> (function, input columns).
_CALENDAR_ATTRIBUTES: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "quarter": (dates.quarter_of, ("month",)),
    "month_name": (dates.month_name, ("month",)),
    "year_month": (dates.month_label, MONTH),
    "day": (dayofmonth, ("flight_date",)),
    "iso_year": (dates.iso_year, ("flight_date",)),
    "week": (dates.iso_week, ("flight_date",)),
    "week_start": (dates.week_start, ("flight_date",)),
}

_JOIN_KEY_BY_ATTRIBUTE = {
    name: key
    for key, attributes in _DIMENSION_ATTRIBUTES.items()
    for name in attributes
}


def fact_columns_for(attributes: Iterable[str]) -> list[str]:
    """Return the fact columns needed to resolve `attributes`. Any fact column is also a valid attribute."""
    columns: list[str] = []
    for name in attributes:
        columns += (
            _CALENDAR_ATTRIBUTES[name][1]
            if name in _CALENDAR_ATTRIBUTES
            else [_JOIN_KEY_BY_ATTRIBUTE.get(name, name)]
        )
    return list(dict.fromkeys(columns))


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Reports treat keys as opaque, so they run on a stored or virtual star."""

    facts: DataFrame
    # Most reports don't use the date dimension, so its query plan is built lazily.
    dates: Callable[[], DataFrame]
    lists: CodeLists

    @classmethod
    def stored(cls, version: Version) -> Star:
        """Read the star schema from a warehouse version."""
        facts = version.scan_table(FACT_FLIGHTS)
        return cls(
            facts, lambda: version.scan_table(DIM_DATE), CodeLists.of_warehouse(version)
        )

    @classmethod
    def virtual(cls, staging: Staging) -> Star:
        """Build a lazy view of the star schema a refresh would write, with natural keys and no `flight_id`."""
        pruned_staging = replace(
            staging, flights=staging.flights.select("src_seq", *FACT_SOURCE)
        )
        facts = loaded_flights(pruned_staging).select(
            col("flight_date").alias("date_id"),
            col("airline_code").alias("airline_id"),
            col("origin_airport").alias("airport_dep_id"),
            col("destination_airport").alias("airport_arr_id"),
            *MEASURES,
            "cancelled",
            lit(1).alias("nb_vols"),
            "flight_date",
            *MONTH,
        )
        return cls(
            facts,
            lambda: observed_dates(staging.flights).withColumn(
                "date_id", flight_date()
            ),
            staging.code_lists,
        )

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Star:
        """Return the stored star if `location` is a warehouse, otherwise a virtual star over its staging tables."""
        version = TableStore(spark, location).latest()
        return (
            cls.stored(version)
            if version.has(FACT_FLIGHTS)
            else cls.virtual(Staging.read(spark, location))
        )

    def describe(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Add `attributes` to `df`, which must have the fact columns they depend on. Unmatched keys yield nulls."""
        for join_key in _DIMENSION_ATTRIBUTES:
            dim_attributes = [
                name
                for name in attributes
                if _JOIN_KEY_BY_ATTRIBUTE.get(name) == join_key
            ]
            if dim_attributes:
                df = df.join(self._members(join_key, dim_attributes), join_key, "left")
        derived = [name for name in attributes if name in _CALENDAR_ATTRIBUTES]
        return (
            df.withColumns({name: _derive_fact_attribute(name) for name in derived})
            if derived
            else df
        )

    def denormalize(self, *columns: str) -> DataFrame:
        """Return one row per fact with the given fact columns and attributes."""
        return self.describe(self.facts, columns).select(*columns)

    def with_facts(self, facts: DataFrame) -> Star:
        return replace(self, facts=facts)

    def where(self, condition: Column) -> Star:
        """Return a star filtered by a condition on fact columns."""
        return self.with_facts(self.facts.where(condition))

    def restrict(self, attribute: str, values: Collection[object]) -> Star:
        """Return a star filtered to the facts whose `attribute` is in `values`."""
        if attribute not in _JOIN_KEY_BY_ATTRIBUTE:
            return self.where(_derive_fact_attribute(attribute).isin(*values))
        join_key = _JOIN_KEY_BY_ATTRIBUTE[attribute]
        matched_df = self._members(join_key, [attribute]).where(
            col(attribute).isin(*values)
        )
        return self.with_facts(self.facts.join(matched_df, join_key, "left_semi"))

    def having(self, attribute: str, value: object) -> Column:
        """Express `attribute == value` as a predicate on fact columns that can be pushed down to the scan.

        Matching dimension keys are collected eagerly. They come from a code list or calendar, so there are few.
        """
        if attribute not in _JOIN_KEY_BY_ATTRIBUTE:
            return _derive_fact_attribute(attribute) == value
        join_key = _JOIN_KEY_BY_ATTRIBUTE[attribute]
        matched_df = self._members(join_key, [attribute]).where(col(attribute) == value)
        # Cast to string so keys round-trip through Python unchanged, including pre-Gregorian dates.
        key_rows = matched_df.select(col(join_key).cast("string")).collect()
        return col(join_key).isin(
            [
                lit(key_str).cast(dict(matched_df.dtypes)[join_key])
                for (key_str,) in key_rows
            ]
        )

    def _members(self, join_key: str, attributes: Iterable[str]) -> DataFrame:
        if join_key == "date_id":
            dimension, primary_key = self.dates(), join_key
        elif join_key == "airline_id":
            dimension = self.lists.airlines
            primary_key = join_key
        else:
            dimension = self.lists.airports
            primary_key = "airport_id"
        columns = (
            col(_DIMENSION_ATTRIBUTES[join_key][name]).alias(name)
            for name in attributes
        )
        return dimension.select(col(primary_key).alias(join_key), *columns)


def _derive_fact_attribute(attribute: str) -> Column:
    if attribute not in _CALENDAR_ATTRIBUTES:
        return col(attribute)
    function, input_columns = _CALENDAR_ATTRIBUTES[attribute]
    return function(*map(col, input_columns))
