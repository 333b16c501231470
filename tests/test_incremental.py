from __future__ import annotations

import shutil

import pytest

from flightloom.operators.constraints import ConstraintError
from flightloom.plans import incremental
from flightloom.plans.cleaning import Staging
from flightloom.plans.dimensions import upsert_airports
from flightloom.plans.recovery import RECOVERED_CODES, recover_numeric_codes
from flightloom.plans.staging import append_to_staging, import_flights
from flightloom.plans.star import Star
from flightloom.plans.summaries import (
    DAILY_SUMMARY,
    create_daily_summary,
    daily_summary,
)
from flightloom.plans.warehouse import build_star
from flightloom.reports.charts import kpi_summary
from flightloom.sources.store import TableStore
from flightloom.tables import (
    AIRPORT_UPDATES,
    DIM_AIRPORTS,
    DIM_DATE,
    EXCLUDED_FLIGHTS,
    FACT_FLIGHTS,
    FLIGHT_FEED,
    FLIGHTS,
    REJECTED_AIRPORT_UPDATES,
    REJECTED_REPORTS,
)
from tests.builders import (
    make_df,
    make_timestamp,
    record,
    make_report,
    collect_sorted_tuples,
)
from tests.plans import session_settings


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory) -> str:
    store = TableStore(spark, str(tmp_path_factory.mktemp("loaded")))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        build_star(Staging.read(spark, small_dir), store)
    create_daily_summary(store)
    return store.root.location


@pytest.fixture
def warehouse(spark, loaded, tmp_path):
    """Yield a copy of the small warehouse and check on teardown that its daily summary matches the fact table."""
    store = TableStore(spark, str(shutil.copytree(loaded, tmp_path / "warehouse")))
    yield store
    version = store.latest()
    assert collect_sorted_tuples(
        version.scan_table(DAILY_SUMMARY)
    ) == collect_sorted_tuples(daily_summary(Star.stored(version)))


def stored(store: TableStore, table, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(store.latest().scan_table(table), *columns)


def test_append_inserts_new_flights_and_dates_idempotently(spark, warehouse):
    initial_facts = stored(warehouse, FACT_FLIGHTS)
    initial_dates = stored(warehouse, DIM_DATE)
    reports = [
        make_report(9, year=2014, departure_delay=1),
        make_report(5, year=2014, departure_delay=float("nan"), cancelled=None),
        make_report(6, month=2, day=2, flight_number=None),
        make_report(7, airline_code="??"),
    ]
    for _ in range(2):
        incremental.append_new_flights(
            make_df(spark, FLIGHT_FEED, reports * 2), warehouse
        )
        assert stored(warehouse, FACT_FLIGHTS)[:7] == initial_facts
        inserted_rows = stored(
            warehouse,
            FACT_FLIGHTS,
            "flight_id",
            "date_id",
            "report_id",
            "departure_delay",
        )[7:]
        assert inserted_rows == [(8, 8, 5, 0)]
        assert stored(warehouse, DIM_DATE)[:-1] == initial_dates
        assert stored(warehouse, REJECTED_REPORTS, "report_id", "reason") == [
            (7, "invalid")
        ]


def test_merge_preserves_ids_and_ignores_stale_reports(spark, warehouse):
    initial_files = set(warehouse.latest().scan_table(FACT_FLIGHTS).inputFiles())
    newer_reports = [
        make_report(1, hour=5, flight_number=10, cancelled=1),
        make_report(2, flight_number=77, departure_delay=3),
    ]
    incremental.merge_flight_corrections(
        make_df(spark, FLIGHT_FEED, newer_reports), warehouse
    )
    merged = stored(
        warehouse,
        FACT_FLIGHTS,
        "flight_id",
        "flight_number",
        "departure_delay",
        "cancelled",
    )
    assert (len(merged), merged[0], merged[-1]) == (8, (1, 10, None, 1), (8, 77, 3, 0))
    # Each fact row has its own file, so only one file is rewritten even though the month contains another row.
    assert (
        len(
            initial_files
            - set(warehouse.latest().scan_table(FACT_FLIGHTS).inputFiles())
        )
        == 1
    )
    assert collect_sorted_tuples(
        kpi_summary(spark, warehouse.root.location), "raw_flights", "loaded_flights"
    ) == [(13, 8)]

    facts_after_merge = stored(warehouse, FACT_FLIGHTS)
    stale_reports = [
        make_report(3, hour=4, flight_number=10, departure_delay=500),
        newer_reports[1],
    ]
    incremental.merge_flight_corrections(
        make_df(spark, FLIGHT_FEED, stale_reports), warehouse
    )
    assert stored(warehouse, FACT_FLIGHTS) == facts_after_merge


def test_reload_overwrites_one_month_and_rejects_empty_batch(spark, warehouse):
    feed_df = make_df(
        spark,
        FLIGHT_FEED,
        [make_report(1, month=2, day=9), make_report(2, month=1, cancelled=2)],
    )
    with pytest.raises(ConstraintError, match="no usable report for 2015-01"):
        incremental.reload_month(feed_df, warehouse, 2015, 1)

    incremental.reload_month(feed_df, warehouse, 2015, 2)
    reloaded = stored(warehouse, FACT_FLIGHTS)
    assert [(row[0], row[-1]) for row in reloaded] == [(1, 1), (2, 1), (7, 1), (8, 2)]
    incremental.reload_month(feed_df, warehouse, 2015, 2)
    assert stored(warehouse, FACT_FLIGHTS) == reloaded


def test_reprocessing_loads_excluded_flights_after_airport_upsert(spark, warehouse):
    null_attributes = [None] * 5
    updates = [
        (1, make_timestamp(2), "10397", "Numbered", *null_attributes),
        (2, make_timestamp(1), "10397", "Stale", *null_attributes),
    ]
    updates = make_df(
        spark,
        AIRPORT_UPDATES,
        [*updates, (3, make_timestamp(0), "DDD", "Dune", *null_attributes)],
    )
    airports_df = upsert_airports(updates, warehouse).select(
        "airport_id", "airport_name", "action"
    )
    assert collect_sorted_tuples(airports_df.where("action <> 'unchanged'")) == [
        (4, "Dune", "updated"),
        (5, "Numbered", "inserted"),
    ]
    assert set(
        collect_sorted_tuples(upsert_airports(updates, warehouse), "action")
    ) == {("unchanged",)}

    for _ in range(2):
        incremental.reprocess_excluded_flights(warehouse)
        assert stored(
            warehouse, FACT_FLIGHTS, "flight_id", "src_seq", "airport_dep_id"
        )[7:] == [(8, 9, 5)]
        assert stored(warehouse, EXCLUDED_FLIGHTS, "src_seq") == [(11,)]


def test_jobs_do_not_restore_overwritten_months_or_apply_stale_updates(
    spark, warehouse
):
    incremental.reload_month(
        make_df(spark, FLIGHT_FEED, [make_report(1, month=10)]), warehouse, 2015, 10
    )
    null_attributes = [None] * 5
    newer_update = (2, make_timestamp(5), "10397", "Newer")
    stale_update = (1, make_timestamp(1), "10397", "Older")
    for updates in (
        [newer_update],
        [stale_update, (3, make_timestamp(9), "AAA", None)],
    ):
        upsert_airports(
            make_df(
                spark,
                AIRPORT_UPDATES,
                [(*update, *null_attributes) for update in updates],
            ),
            warehouse,
        )
    counts = incremental.report_row_counts(
        incremental.reprocess_excluded_flights(warehouse)
    )

    assert (
        counts["fact_flights"],
        counts["excluded_flights"],
        counts["dim_airports"],
    ) == (8, 1, 5)
    airport_names = dict(stored(warehouse, DIM_AIRPORTS, "iata_code", "airport_name"))
    assert (airport_names["10397"], airport_names["AAA"]) == ("Newer", "Aster Field")
    assert stored(warehouse, REJECTED_AIRPORT_UPDATES, "change_id", "reason") == [
        (3, "null_required")
    ]


def test_recover_numeric_codes_is_idempotent(spark, warehouse):
    matching_flights = [
        record(src_seq=0, flight_number=30, origin_airport=code)
        for code in ("10397", "CCC")
    ]
    for _ in range(2):
        recover_numeric_codes(make_df(spark, FLIGHTS, matching_flights), warehouse)
        assert stored(
            warehouse, FACT_FLIGHTS, "flight_id", "src_seq", "airport_dep_id"
        )[7:] == [(8, 9, 3)]
    assert stored(warehouse, RECOVERED_CODES) == [("10397", "CCC", 1, 1)]
    assert stored(warehouse, EXCLUDED_FLIGHTS, "src_seq") == [(11,)]


def test_append_to_staging_matches_columns_by_name(spark, tmp_path):
    staging = TableStore(spark, str(tmp_path))
    import_flights(make_df(spark, FLIGHTS, [record(src_seq=40, diverted=1)]), staging)
    reports = [
        make_report(8, flight_number=8),
        make_report(3, flight_number=3, cancelled=None),
        make_report(5, tail_number="x" * 11),
    ]
    feed_df = make_df(spark, FLIGHT_FEED, reports * 2)
    for _ in range(2):
        append_to_staging(
            feed_df.select(*reversed(feed_df.columns)).drop("diverted"), staging
        )
    assert stored(
        staging, FLIGHTS, "src_seq", "flight_number", "diverted", "cancelled"
    ) == [
        (40, 1, 1, 0),
        (41, 3, 0, 0),
        (42, 8, 0, 0),
    ]
    assert stored(staging, REJECTED_REPORTS, "report_id", "reason") == [(5, "too_long")]
    with pytest.raises(ValueError, match="origin_airport"):
        append_to_staging(feed_df.drop("origin_airport"), staging)
