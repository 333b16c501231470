"""Streaming tests. Each input batch is processed in a separate run, so every test also covers query restarts."""

from __future__ import annotations

import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flightloom.plans.cleaning import CodeLists, Staging, loaded_flights
from flightloom.plans.warehouse import create_empty_star
from flightloom.quality.load_impact import load_audit
from flightloom.reports.charts import departure_delay_by_airline
from flightloom.sources.store import Draft, TableStore, Version
from flightloom.streaming import facts, monitors, reports
from flightloom.streaming.runner import stream_csv_text, stream_parquet
from flightloom.streaming.staging import staged_file_counts, start_flight_staging
from flightloom.streaming.star import start_star_load
from flightloom.tables import (
    EXCLUDED_FLIGHTS,
    FACT_FLIGHTS,
    FLIGHT_DETAILS,
    FLIGHT_FEED,
    FLIGHTS,
    REJECTED_REPORTS,
)
from tests.builders import (
    FLIGHT_HEADER,
    csv_line,
    make_df,
    record,
    make_report,
    small_tables,
    collect_sorted_tuples,
)
from tests.plans import session_settings


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batch(start_query, table, rows) -> Version:
        landing_dir = str(tmp_path / "landing")
        store = TableStore(spark, str(tmp_path / "store"))
        if rows is not None:
            (
                make_df(spark, table, rows) if isinstance(rows, list) else rows
            ).write.mode("append").parquet(landing_dir)
        start_query(
            stream_parquet(spark, landing_dir, table), store=store
        ).awaitTermination()
        return store.latest()

    return run_batch


@pytest.fixture
def lists(spark, small_dir) -> CodeLists:
    return CodeLists.read(spark, small_dir)


def test_csv_files_are_staged_exactly_once_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = TableStore(spark, str(tmp_path / "staging"))
    landing_dir.mkdir()
    lines_by_file = {
        "z.csv": [csv_line(record(departure_delay=4)), "a line made up to be refused"],
        "a.csv": [csv_line(record(departure_delay=delay)) for delay in (1, 2)],
    }
    for name, lines in lines_by_file.items():
        (landing_dir / name).write_text("\n".join([FLIGHT_HEADER, *lines]))
        start_flight_staging(
            stream_csv_text(spark, str(landing_dir)), store
        ).awaitTermination()

    counts = [
        (Path(name).name, *metrics)
        for name, *metrics in collect_sorted_tuples(staged_file_counts(store.latest()))
    ]
    assert counts == [("a.csv", 2, 2, 0, 3), ("z.csv", 2, 1, 1, 4)]
    assert [
        delay
        for _, delay in collect_sorted_tuples(
            store.latest().scan_table(FLIGHTS), "src_seq", "departure_delay"
        )
    ] == [4, 1, 2]


def test_streamed_facts_match_batch_load_with_out_of_order_records(
    spark, awkward_dir, deliver
):
    staging = Staging.read(spark, awkward_dir)
    start_query = partial(facts.start_fact_load, lists=staging.code_lists)
    for predicate in (
        "src_seq > 30000",
        "src_seq < -30000",
        "src_seq BETWEEN -30000 AND 30000",
    ):
        version = deliver(start_query, FLIGHTS, staging.flights.where(predicate))

    assert collect_sorted_tuples(
        facts.streamed_facts(version)
    ) == collect_sorted_tuples(loaded_flights(staging), "src_seq", *FLIGHT_DETAILS)
    audit = load_audit(spark, awkward_dir).first()
    assert facts.running_counts(version) == {
        "rows_read": audit.rows_read,
        "duplicates_removed": audit.duplicates_removed,
        "rows_excluded": audit.invalid_removed + audit.broken_removed,
        "rows_loaded": audit.rows_loaded,
    }


def test_airline_kpis_use_latest_valid_report_per_flight(deliver, lists):
    start_query = partial(reports.start_airline_kpis, lists=lists)
    first_batch = [
        make_report(1, hour=1, departure_delay=1e18),
        make_report(2, hour=5, flight_number=None, departure_delay=3),
        make_report(3, month=2, cancelled=1),
    ]
    version = deliver(start_query, FLIGHT_FEED, first_batch)
    assert collect_sorted_tuples(
        version.scan_table(reports.AIRLINE_KPIS), "month", "avg_departure_delay"
    ) == [(1, 5e17), (2, None)]

    correction = make_report(4, hour=1, departure_delay=1)
    stale_report = make_report(5, hour=4, flight_number=None, cancelled=1)
    malformed_report = make_report(6, hour=9, cancelled=2)
    version = deliver(
        start_query,
        FLIGHT_FEED,
        [correction, stale_report, malformed_report, malformed_report, *first_batch],
    )
    assert collect_sorted_tuples(reports.current_flights(version), "report_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(version.scan_table(reports.AIRLINE_KPIS)) == [
        ("AA", 2015, 1, 2, 0, 2),
        ("AA", 2015, 2, 1, 1, None),
    ]
    assert collect_sorted_tuples(
        version.scan_table(REJECTED_REPORTS), "report_id", "reason"
    ) == [(6, "broken")]


def test_streamed_star_matches_batch_report_and_correction_rewrites_one_file(
    spark, small_dir, tmp_path
):
    staging = Staging.read(spark, small_dir)
    store = TableStore(spark, str(tmp_path / "warehouse"))
    create_empty_star(staging.airlines, staging.airports, store)

    def run_batch(flight_rows: list, report_rows: list):
        for table, rows in ((FLIGHTS, flight_rows), (FLIGHT_FEED, report_rows)):
            make_df(spark, table, rows).write.mode("append").parquet(
                str(tmp_path / table.name)
            )
        streams = (
            stream_parquet(spark, str(tmp_path / table.name), table)
            for table in (FLIGHTS, FLIGHT_FEED)
        )
        with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            start_star_load(*streams, store).awaitTermination()
        return store.latest().scan_table(FACT_FLIGHTS)

    # Duplicates with a higher src_seq arrive first and must be replaced by the earlier records.
    records = small_tables()["flights"]
    run_batch(records[1::2], [])
    loaded_df = run_batch(records[::2], [])
    streamed_df, batch_df = (
        departure_delay_by_airline(spark, location)
        for location in (store.root.location, small_dir)
    )
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(batch_df)

    earlier_malformed_records = [records[2] | {"src_seq": 0, "cancelled": 2}]
    updated_df = run_batch(
        earlier_malformed_records,
        [make_report(1, flight_number=10, departure_delay=77)],
    )
    before, after = (
        set(collect_sorted_tuples(df, "flight_number", "flight_id", "departure_delay"))
        for df in (loaded_df, updated_df)
    )
    corrected_row, deleted_row = sorted(before - after)
    assert after - before == {(10, corrected_row[1], 77)} and deleted_row[0] == 11
    assert len(set(loaded_df.inputFiles()) - set(updated_df.inputFiles())) == 2
    assert collect_sorted_tuples(
        store.latest().scan_table(EXCLUDED_FLIGHTS), "src_seq"
    ) == [(0,), (9,), (11,)]


def test_batch_with_records_and_reports_writes_fact_table_once(
    spark, small_dir, tmp_path
):
    staging = Staging.read(spark, small_dir)
    store = TableStore(spark, str(tmp_path / "warehouse"))
    create_empty_star(staging.airlines, staging.airports, store)

    def run_batch(flight_rows: list, report_rows: list) -> list[tuple]:
        for table, rows in ((FLIGHTS, flight_rows), (FLIGHT_FEED, report_rows)):
            make_df(spark, table, rows).write.mode("append").parquet(
                str(tmp_path / table.name)
            )
        streams = (
            stream_parquet(spark, str(tmp_path / table.name), table)
            for table in (FLIGHTS, FLIGHT_FEED)
        )
        start_star_load(*streams, store).awaitTermination()
        return collect_sorted_tuples(
            store.latest().scan_table(FACT_FLIGHTS),
            "flight_id",
            "flight_number",
            "src_seq",
            "report_id",
        )

    def make_records(*src_seqs: int, **overrides) -> list[dict]:
        return [
            record(src_seq=src_seq, flight_number=src_seq % 10, **overrides)
            for src_seq in src_seqs
        ]

    def make_reports(*flight_numbers: int) -> list[dict]:
        return [make_report(number, flight_number=number) for number in flight_numbers]

    loaded_rows = run_batch(
        [*make_records(51, 52, 53, 54), *make_records(59, origin_airport="X")],
        make_reports(1, 5),
    )
    assert loaded_rows == [
        (1, 1, 51, 1),
        (2, 2, 52, None),
        (3, 3, 53, None),
        (4, 4, 54, None),
        (5, 5, None, 5),
    ]

    # A malformed record deletes flight 4's fact row and a report inserts a new one.
    # The two records with flight number 9 have different origins, so they are not duplicates.
    second_batch = [
        *make_records(12, 63, 65, 66),
        *make_records(14, cancelled=2),
        *make_records(19, origin_airport="Y"),
    ]
    merged_rows = run_batch(second_batch, make_reports(2, 3, 4))
    assert merged_rows == [
        (1, 1, 51, 1),
        (2, 2, 12, 2),
        (3, 3, 53, 3),
        (5, 5, 65, 5),
        (6, 6, 66, None),
        (7, 4, None, 4),
    ]
    assert collect_sorted_tuples(
        store.latest().scan_table(EXCLUDED_FLIGHTS), "src_seq"
    ) == [(14,), (19,), (59,)]
    assert len(store.root.glob(f"{FACT_FLIGHTS.name}/write=*")) == 2


def test_mismatch_monitor_ignores_late_duplicate_reports(deliver, lists):
    start_query = partial(monitors.start_code_mismatch_monitor, lists=lists)
    old_report = make_report(1, hour=23, origin_airport=None)
    deliver(
        start_query,
        FLIGHT_FEED,
        [old_report, old_report, make_report(2, hour=24 * 400)],
    )
    version = deliver(start_query, FLIGHT_FEED, [old_report, make_report(3, hour=0)])
    assert collect_sorted_tuples(version.scan_table(monitors.CODE_MISMATCHES)) == [
        (datetime.date(2015, 3, 31), 2, 1, 0.5),
        (datetime.date(2016, 5, 4), 1, 0, 0),
    ]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_publish(
    deliver, monkeypatch, published
):
    original_publish = Draft.publish

    def failing_publish(draft):
        if published:
            original_publish(draft)
        raise RuntimeError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", failing_publish)
        deliver(
            monitors.start_missing_value_profile,
            FLIGHT_FEED,
            [make_report(1, distance=float("nan"))],
        )
    deliver(monitors.start_missing_value_profile, FLIGHT_FEED, None)
    version = deliver(
        monitors.start_missing_value_profile, FLIGHT_FEED, [make_report(2, distance=1)]
    )

    assert version.number == 2
    assert ("distance", 2, 1, 0.5) in collect_sorted_tuples(
        version.scan_table(monitors.MISSING_VALUE_PROFILE)
    )
