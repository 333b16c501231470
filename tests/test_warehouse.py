from __future__ import annotations

import datetime
import re
from dataclasses import replace

import pytest

from flightloom.catalog import REPORTS
from flightloom.operators.constraints import ConstraintError
from flightloom.plans import olap
from flightloom.plans.cleaning import CodeLists, Staging
from flightloom.plans.dimensions import airline_dimension, replace_dimension
from flightloom.plans.exports import build_extract
from flightloom.plans.gates import enforce_constraints
from flightloom.plans.star import Star
from flightloom.plans.warehouse import build_star, refresh_counts, refresh_warehouse
from flightloom.sources.store import Draft, TableStore
from flightloom.tables import (
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    EXCLUDED_FLIGHTS,
    FACT_FLIGHTS,
)
from tests.builders import collect_sorted_tuples
from tests.plans import get_query_plan

_ = None
EXPECTED_FACTS = [
    (1, 1, 1, 2, 1, -5, -10, 400, 60, 0, 0, 0, 1),
    (2, 2, 2, 1, 1, 30, 25, 400, 65, 5, 20, 0, 1),
    (3, 3, 1, 3, 2, _, _, 900, _, _, _, 1, 1),
    (4, 3, 3, 1, 2, 12, _, 900, _, _, _, 1, 1),
    (5, 4, 2, 3, 2, 8, 0, 700, 0, 0, 0, 0, 1),
    (6, 4, 1, 2, 1, 0, 4, _, 58, 0, 0, 0, 1),
    (7, 7, 2, 1, 2, 10, -2, 400, 62, 0, 0, 0, 1),
]


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory) -> TableStore:
    location = str(tmp_path_factory.mktemp("warehouse"))
    refresh_warehouse(spark, small_dir, location)
    return TableStore(spark, location)


def facts(store: TableStore) -> list[tuple]:
    return collect_sorted_tuples(
        store.latest().scan_table(FACT_FLIGHTS), *FACT_FLIGHTS.columns[:13]
    )


def test_star_schema_contains_expected_rows(warehouse):
    version = warehouse.latest()
    assert facts(warehouse) == EXPECTED_FACTS
    assert [
        week
        for _, week in collect_sorted_tuples(
            version.scan_table(DIM_DATE), "date_id", "week"
        )
    ] == [1, 5, 5, 6, 41, 53, 53]
    assert collect_sorted_tuples(
        version.scan_table(EXCLUDED_FLIGHTS), "src_seq", "reason"
    ) == [(9, "invalid"), (11, "invalid")]
    assert dict(collect_sorted_tuples(refresh_counts(version))) == {
        "rows_read": 12,
        "duplicates_removed": 3,
        "invalid_removed": 2,
        "broken_removed": 0,
        "fact_flights": 7,
        "dim_date": 7,
        "dim_airlines": 3,
        "dim_airports": 4,
    }


def test_interrupted_refresh_publishes_nothing_and_can_be_retried(
    spark, small_dir, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    staging = Staging.read(spark, small_dir)
    build_star(replace(staging, flights=staging.flights.where("src_seq = 1")), store)
    original_replace_table = Draft.replace_table

    def interrupt_fact_write(draft, table, df):
        original_replace_table(
            draft, table, df.where("cancelled = 1") if table is FACT_FLIGHTS else df
        )
        if table is FACT_FLIGHTS:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "replace_table", interrupt_fact_write)
        build_star(staging, store)
    assert facts(store) == EXPECTED_FACTS[:1]
    assert store.latest().scan_table(DIM_DATE).count() == 1

    build_star(replace(staging, flights=staging.flights.repartition(5)), store)
    assert facts(store) == EXPECTED_FACTS


def test_duplicate_airline_code_fails_refresh_before_publish(
    spark, small_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    staging = Staging.read(spark, small_dir)
    with pytest.raises(
        ConstraintError, match=r"dim_airlines\(iata_code\) breaks unique"
    ):
        build_star(
            replace(staging, airlines=staging.airlines.union(staging.airlines)), store
        )
    assert not store.version_numbers()


def test_orphaned_fact_fails_foreign_key_check_but_is_still_exported(warehouse):
    draft = warehouse.draft()
    draft.replace_table(
        DIM_AIRPORTS, draft.scan_table(DIM_AIRPORTS).where("iata_code <> 'AAA'")
    )
    with pytest.raises(
        ConstraintError,
        match=r"fact_flights\(airport_dep_id\) breaks foreign_key 3 times",
    ):
        enforce_constraints(draft, [FACT_FLIGHTS])
    assert collect_sorted_tuples(build_extract(Star.stored(draft), rows=1)) == [
        (1, "Alpha Air", None, "Birch Field", -5, -10, 400, 60)
    ]


def test_replace_dimension_rejects_dimension_referenced_by_facts(warehouse):
    dim_airlines_df = airline_dimension(
        CodeLists.of_warehouse(warehouse.latest()).airlines
    )
    with pytest.raises(ValueError, match="refresh the whole warehouse"):
        replace_dimension(warehouse, DIM_AIRLINES, dim_airlines_df)


def test_airline_aggregates_match_expected_values(warehouse):
    airline_metrics_df = olap.aggregate_measures(
        Star.stored(warehouse.latest()), ["airline_name"]
    )
    columns = (
        "airline_name",
        "flights",
        "avg_departure_delay",
        "avg_arrival_delay",
        "cancellation_rate",
    )
    assert collect_sorted_tuples(airline_metrics_df, *columns) == [
        ("Alpha Air", 3, 25 / 3, 19 / 3, 0),
        ("Beta Lines", 4, 10, -1, 0.5),
    ]


@pytest.mark.parametrize(
    "name",
    ["kpi_summary", "best_and_worst", "rollup_geography", "rollup_week", "route_hops"],
)
def test_report_results_match_between_staging_and_warehouse(
    spark, small_dir, warehouse, name
):
    assert collect_sorted_tuples(
        REPORTS[name](spark, warehouse.root.location)
    ) == collect_sorted_tuples(REPORTS[name](spark, small_dir))


def test_dice_cube_combines_filters_across_dimensions(warehouse):
    filters = {"is_weekend": [True], "origin_state": ["IL"], "quarter": [1]}
    diced_df = olap.dice_cube(
        Star.stored(warehouse.latest()), filters, by=["origin_city"]
    )
    assert collect_sorted_tuples(diced_df, "origin_city", "flights") == [
        ("Salem", 1),
        ("Springfield", 1),
    ]


def test_drill_down_supports_custom_hierarchies(warehouse):
    star = Star.stored(warehouse.latest())
    states_df = olap.drill_down(
        star, ["USA"], ["origin_country", "origin_state", "origin_city"]
    )
    assert collect_sorted_tuples(states_df, "origin_state", "share_of_parent") == [
        ("IL", 4 / 7),
        ("MO", 3 / 7),
    ]
    with pytest.raises(ValueError, match="between 1 and 2"):
        olap.drill_down(star, [2015, 2, 1])


def test_drill_through_prunes_month_partitions(warehouse):
    date_range = datetime.date(2015, 1, 31), datetime.date(2015, 2, 2)
    flights_df = olap.drill_through(Star.stored(warehouse.latest()), "BBB", *date_range)
    assert re.search(r"PartitionFilters: \[.*month", get_query_plan(flights_df))
    assert collect_sorted_tuples(flights_df, "flight_id", "destination_code") == [
        (2, "AAA"),
        (5, "CCC"),
    ]
