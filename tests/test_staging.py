"""Test staging jobs on small synthetic CSV files with some deliberately corrupt lines."""

from __future__ import annotations

from flightloom.plans.staging import (
    AIRLINE_FILES,
    FLIGHT_FILES,
    assign_files,
    import_flights,
    load_staging,
    staging_counts,
)
from flightloom.sources.store import FILE_COLUMN, TableStore
from flightloom.tables import AIRLINES, FLIGHTS, REJECTED_LINES
from tests.builders import (
    FLIGHT_HEADER,
    csv_line,
    make_df,
    record,
    collect_sorted_tuples,
)
from tests.plans import session_settings


def test_reloading_source_overwrites_only_its_own_rows_and_rejects(spark, tmp_path):
    input_dir = tmp_path / "files"
    staging_dir = str(tmp_path / "staging")
    input_dir.mkdir()
    (input_dir / "airlines.csv").write_text("IATA_CODE,AIRLINE\nAA,Old\nAA,Repeated\n")
    (input_dir / "flights.csv").write_text(
        f"{FLIGHT_HEADER}\n{csv_line(record(year='soon'))}\n"
    )
    (input_dir / "flights_empty.csv").write_text("")
    load_staging(spark, str(input_dir), staging_dir, [AIRLINE_FILES, FLIGHT_FILES])

    (input_dir / "airlines.csv").write_text("IATA_CODE,AIRLINE\nBB,New\n")
    version = load_staging(spark, str(input_dir), staging_dir, [AIRLINE_FILES])
    assert collect_sorted_tuples(version.scan_table(AIRLINES)) == [("BB", "New")]
    assert collect_sorted_tuples(version.scan_table(FLIGHTS)) == []
    assert collect_sorted_tuples(
        version.scan_table(REJECTED_LINES), "table_name", "row_no", "reason"
    ) == [("flight", 1, "bad_type")]
    counts_df = staging_counts(version, [AIRLINE_FILES, FLIGHT_FILES])
    assert collect_sorted_tuples(counts_df) == [
        ("airline", 1, 0, 1, None),
        ("flight", 1, 1, 0, None),
    ]


def test_csv_files_are_staged_or_logged_and_backups_are_skipped(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    file_names = [
        "2015_02.csv",
        "Flights_03 [final].CSV",
        "flights.csv",
        "flights.csv.bak",
    ]
    for flight_number, file_name in enumerate(file_names):
        (input_dir / file_name).write_text(
            f"{FLIGHT_HEADER}\n{csv_line(record(flight_number=flight_number))}\n"
        )
    version = load_staging(
        spark, str(input_dir), str(tmp_path / "staging"), [FLIGHT_FILES]
    )
    assert collect_sorted_tuples(version.scan_table(FLIGHTS), "flight_number") == [
        (0,),
        (1,),
        (2,),
    ]
    assert "flights.csv.bak" in caplog.text and "2015_02.csv" not in caplog.text

    assert (
        assign_files(file_names, {FLIGHT_FILES: "flights*"})[FLIGHT_FILES]
        == file_names[1:3]
    )
    assert "2015_02.csv" in caplog.text


def test_single_large_input_partition_is_sorted_by_multiple_tasks(spark, tmp_path):
    records = [
        record(src_seq=i, month=i % 12 + 1, day=i % 25 + 1, flight_number=i)
        for i in range(3000)
    ]
    flights_df = make_df(spark, FLIGHTS, records).coalesce(1)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        version = import_flights(flights_df, TableStore(spark, str(tmp_path)))
    rows_per_file_df = (
        version.scan_table(FLIGHTS, with_file=True).groupBy(FILE_COLUMN).count()
    )
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect()) < len(records) / 4
    )
    assert collect_sorted_tuples(version.scan_table(FLIGHTS)) == collect_sorted_tuples(
        flights_df
    )
