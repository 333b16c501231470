"""OLAP operations on a star schema: aggregate, roll up, drill down, slice, dice and drill through.

Facts are first pre-aggregated by their keys. Dimensions are joined to that small result, and
coarser levels are rolled up from it, which avoids skew from a busy airport or airline. Only sums
and counts are rolled up; averages and rates are derived last, at each level.

Every result has all the measures: `flights`, `cancellations`, `cancellation_rate`, and `sum_`,
`count_` and `avg_` of each fact measure. Select those you need and Spark prunes the other columns.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    explode,
    expr,
    grouping_id,
    lit,
    when,
)

from flightloom.plans.star import Star, fact_columns_for
from flightloom.session import run_concurrently
from flightloom.tables import MEASURES

# Hierarchies run from the coarsest level to the finest, as {level name: attribute}.
DATE_HIERARCHY = {"year": "year", "quarter": "quarter", "month": "month", "day": "day"}
AIRLINE_HIERARCHY = {"name": "airline_name", "code": "airline_code"}
PLACE_HIERARCHY = {
    "country": "country",
    "state": "state",
    "city": "city",
    "airport": "iata_code",
}
DRILL_PATH = ("year", "month", "day")

# Measures included in OLAP views: the additive measures as totals, and the cancelled flag as a rate.
STANDARD_MEASURES = (
    "flights",
    *(f"sum_{name}" for name in MEASURES),
    "cancellation_rate",
)

_TOTALS = {
    "flights": "sum(nb_vols)",
    "cancellations": "sum(cancelled)",
    **{
        f"{agg_func}_{name}": f"{agg_func}({name})"
        for agg_func in ("sum", "count")
        for name in MEASURES
    },
}
_RATIOS = {
    "cancellation_rate": "try_divide(cancellations, flights)",
    **{f"avg_{name}": f"try_divide(sum_{name}, count_{name})" for name in MEASURES},
}


def aggregate_totals(totals: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Compute all measures from grouped, pre-aggregated rows."""
    summed = totals.agg(
        *extra_aggs, *(expr(f"sum({name}) AS {name}") for name in _TOTALS)
    )
    return summed.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in _RATIOS.items())
    )


def base_totals(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Pre-aggregate sums and counts by the fact columns that `attributes` depend on, then add those attributes."""
    return star.describe(
        _aggregate_facts(star.facts.groupBy(fact_columns_for(attributes))), attributes
    )


def airport_totals(star: Star) -> DataFrame:
    """Aggregate measures by `role` (departure or arrival) and airport, and join the airport dimension."""
    route_totals = _aggregate_facts(
        star.facts.groupBy("airport_dep_id", "airport_arr_id")
    )
    role_totals = route_totals.withColumnsRenamed(
        {"airport_dep_id": "departure", "airport_arr_id": "arrival"}
    )
    role_totals = role_totals.unpivot(
        list(_TOTALS), ["departure", "arrival"], "role", "airport_id"
    )
    return aggregate_totals(role_totals.groupBy("role", "airport_id")).join(
        star.lists.airports, "airport_id", "left"
    )


def aggregate_measures(star: Star, by: Sequence[str]) -> DataFrame:
    """Compute the measures for each combination of attribute values that has flights."""
    return aggregate_totals(base_totals(star, by).groupBy(*by))


def aggregate_many(star: Star, views: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute `aggregate_measures` for several named attribute lists in one scan of the facts.

    The `view` column identifies each result. Attributes that aren't part of a row's view are null.
    """
    attributes = list(dict.fromkeys(name for by in views.values() for name in by))
    columns = fact_columns_for(attributes)
    grains = {view: sorted(fact_columns_for(by)) for view, by in views.items()}

    def get_grouping_id(grain: list[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in grain
        )

    distinct_grains = {get_grouping_id(grain): grain for grain in grains.values()}
    totals = _aggregate_facts(
        star.facts.groupingSets(list(distinct_grains.values()), *columns),
        grouping_id().alias("_grain"),
    )
    view_labels = (
        when(col("_grain") == get_grouping_id(grain), view)
        for view, grain in grains.items()
    )
    labelled = star.describe(totals, attributes).withColumn(
        "view", explode(array_compact(array(*view_labels)))
    )

    def mask_attribute(name: str) -> Column:
        return when(
            col("view").isin([view for view, by in views.items() if name in by]),
            col(name),
        )

    return aggregate_totals(
        labelled.groupBy(
            "view", *(mask_attribute(name).alias(name) for name in attributes)
        )
    )


def rollup_totals(
    totals: DataFrame, hierarchy: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Roll up `totals` to every level of a hierarchy, plus a grand total, for each `within` group.

    Attributes below a row's `level` are null; use `level` to distinguish these from nulls in the data.
    """
    attributes = list(hierarchy.values())
    grouping_sets = [
        [*within, *attributes[:depth]] for depth in range(len(attributes) + 1)
    ]
    level_names = lit([*reversed(hierarchy), "all"])
    level = level_names[bit_count(grouping_id())].alias("level")
    return aggregate_totals(
        totals.groupingSets(grouping_sets, *within, *attributes), level
    )


def rollup_hierarchy(star: Star, hierarchy: Mapping[str, str]) -> DataFrame:
    """Roll up the standard measures along the date or airline hierarchy."""
    attributes = list(hierarchy.values())
    return rollup_totals(base_totals(star, attributes), hierarchy).select(
        "level", *attributes, *STANDARD_MEASURES
    )


def cube(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Compute the standard measures for every subset of the attributes, where null represents all values."""
    return aggregate_totals(base_totals(star, attributes).cube(*attributes)).select(
        *attributes, *STANDARD_MEASURES
    )


def drill_down(
    star: Star, path: Sequence[object], hierarchy: Sequence[str] = DRILL_PATH
) -> DataFrame:
    """Return the children of each member along a path, with their share of the parent's flights.

    For example, the path (2015, 2) returns the months of 2015 and the days of February 2015.
    """
    if not 0 < len(path) < len(hierarchy):
        raise ValueError(
            f"A path names between 1 and {len(hierarchy) - 1} of the levels {hierarchy}"
        )
    attributes = hierarchy[: len(path) + 1]
    rollup = rollup_totals(
        base_totals(star.restrict(attributes[0], path[:1]), attributes),
        {name: name for name in attributes},
    )
    on_path, is_child = lit(True), lit(False)
    for attribute, member, child_level in zip(attributes, path, attributes[1:]):
        on_path &= col(attribute) == member
        is_child |= on_path & (col("level") == child_level)
    share = col("flights") / F.sum("flights").over(Window.partitionBy("level"))
    return rollup.where(is_child).select(
        "level", *attributes, *STANDARD_MEASURES, share.alias("share_of_parent")
    )


def slice_cube(
    star: Star, slices: Mapping[str, tuple[str, object]], by: Sequence[str]
) -> DataFrame:
    """Compute the standard measures for independent named slices, each filtering one attribute to one value.

    Only facts that match a slice are read, and each is counted once in every slice it matches.
    """
    conditions = run_concurrently(
        star.facts.sparkSession,
        *(partial(star.having, *spec) for spec in slices.values()),
    )
    tags = explode(array(*map(when, conditions, slices)))
    tagged = (
        star.facts.where(reduce(or_, conditions))
        .withColumn("slice", tags)
        .dropna(subset="slice")
    )
    return aggregate_measures(star.with_facts(tagged), ["slice", *by]).select(
        "slice", *by, *STANDARD_MEASURES
    )


def dice_cube(
    star: Star, filters: Mapping[str, Collection[object]], by: Sequence[str]
) -> DataFrame:
    """Compute the standard measures for the facts that match all the filters."""
    for attribute, values in filters.items():
        star = star.restrict(attribute, values)
    return aggregate_measures(star, by).select(*by, *STANDARD_MEASURES)


def drill_through(
    star: Star, origin: str, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return the individual flights departing an airport in an inclusive date range, pruning other month partitions."""
    month_bounds = (day.year * 12 + day.month for day in (start_date, end_date))
    partition_filter = (col("year") * 12 + col("month")).between(*month_bounds)
    filtered = star.where(
        partition_filter & col("flight_date").between(start_date, end_date)
    )
    return filtered.restrict("origin_code", [origin]).denormalize(
        "flight_id",
        "flight_date",
        "airline_name",
        "destination_code",
        "destination_name",
        "departure_delay",
        "arrival_delay",
        "cancelled",
    )


def _aggregate_facts(facts: GroupedData, *extra_aggs: Column) -> DataFrame:
    return facts.agg(
        *extra_aggs,
        *(expr(f"{formula} AS {name}") for name, formula in _TOTALS.items()),
    )
