from __future__ import annotations

import csv
import datetime
import inspect
import shutil
from pathlib import Path

import pytest

from flightloom import cli
from flightloom.cli import build_parser, main
from flightloom.plans.staging import ALL_FILES
from flightloom.reports.dashboards import OVERVIEW
from flightloom.sources.store import TableStore, scan_table
from flightloom.streaming.facts import STREAMED_FLIGHTS
from flightloom.streaming.reports import AIRLINE_KPIS
from flightloom.tables import AIRPORT_UPDATES, FACT_FLIGHTS, FLIGHT_FEED, FLIGHTS
from tests.builders import (
    make_df,
    make_timestamp,
    record,
    make_report,
    small_tables,
    collect_sorted_tuples,
)


def write_csv_files(output_dir) -> None:
    output_dir.mkdir()
    for source in ALL_FILES:
        with open(output_dir / f"{source.staged.name}.csv", "w", newline="") as file:
            writer = csv.writer(file)
            writer.writerow(field.csv_header for field in source.record.fields)
            for row in small_tables()[source.staged.name]:
                writer.writerow(
                    map(row.get, source.record.columns)
                    if isinstance(row, dict)
                    else row
                )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Path:
    """Return a directory with the small tables as CSV files, the output of a full run and incremental batches."""
    base_dir = tmp_path_factory.mktemp("loaded")
    write_csv_files(base_dir / "files")
    run_command(base_dir, "run")
    incremental_batches = {
        "feed": (
            FLIGHT_FEED,
            [
                make_report(1, month=3),
                make_report(2, flight_number=10, departure_delay=9),
            ],
        ),
        "updates": (
            AIRPORT_UPDATES,
            [(1, make_timestamp(0), "10397", "Numbered", *[None] * 5)],
        ),
        "landing": (FLIGHTS, [record(src_seq=50, month=4)]),
    }
    for name, (table, rows) in incremental_batches.items():
        make_df(spark, table, rows).write.parquet(str(base_dir / name))
    return base_dir


@pytest.fixture
def folder(loaded, tmp_path) -> Path:
    return shutil.copytree(loaded, tmp_path / "copy")


def run_command(base_dir: Path, command: str, **options) -> None:
    """Run a CLI command, defaulting each required path option to the subdirectory of the same name."""
    parameters = list(
        inspect.signature(getattr(cli, command.replace("-", "_"))).parameters.values()
    )[1:]
    default_paths = {
        p.name: base_dir / p.name for p in parameters if p.default is p.empty
    }
    main(
        [
            command,
            *(
                f"--{name.replace('_', '-')}={value}"
                for name, value in (default_paths | options).items()
            ),
        ]
    )


def stored(spark, location: Path, table, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(scan_table(spark, str(location), table), *columns)


def test_full_run_produces_extract_and_reports_from_csv(loaded, capsys):
    lines = (loaded / "output" / "extract" / "extract.csv").read_text().splitlines()
    assert lines[0].split(",")[:4] == [
        "flight_id",
        "airline_name",
        "origin_airport",
        "destination_airport",
    ]
    assert lines[3] == '3,Beta Lines,Aster Field,"Cedar ""North"", Strip",,,900.0,'
    assert len(lines) == 8

    run_command(loaded, "audit")
    main(
        [
            "report",
            "top_airlines_by_flights",
            "--top=1",
            f"--location={loaded / 'warehouse'}",
        ]
    )
    stdout = capsys.readouterr().out
    assert "'fact_flights': 7" in stdout
    assert "Beta Lines" in stdout and "Alpha Air" not in stdout


def test_individual_load_steps_log_metrics(spark, folder, caplog):
    run_command(folder, "create-tables")
    assert stored(spark, folder / "warehouse", FACT_FLIGHTS) == []
    for command in ("stage", "refresh", "export", "export-all", "export-sample"):
        run_command(folder, command)
    assert (
        len(
            [
                export_dir
                for export_dir in (folder / "output").iterdir()
                if any(export_dir.glob("*.csv"))
            ]
        )
        == 3
    )
    for message in (
        "'missing_gps': 1",
        "tail_number lacks 12 values (100.00%)",
        "'duplicates_removed': 3",
        "7 facts",
    ):
        assert message in caplog.text


def test_dashboards_refresh_in_single_commit(spark, folder):
    run_command(folder, "refresh-dashboards")
    run_command(folder, "append-facts")
    run_command(folder, "refresh-dashboards")
    assert TableStore(spark, str(folder / "marts")).latest().number == 2
    assert [
        row for row in stored(spark, folder / "marts", OVERVIEW) if row[1] == "flights"
    ] == [("kpi", "flights", 8)]


def test_incremental_load_and_maintenance_commands(spark, folder, capsys):
    for command in (
        "append-staging",
        "merge-facts",
        "recover-codes",
        "update-airports",
        "airport-history",
    ):
        run_command(folder, command)
    run_command(folder, "reload-month", year=2015, month=1)
    run_command(folder, "create-daily-summary")
    run_command(
        folder, "compact", location=folder / "staging", table="flights", max_folders=1
    )
    run_command(folder, "list-unused", location=folder / "staging", keep_versions=1)
    assert stored(spark, folder / "warehouse", FACT_FLIGHTS, "flight_id") == [
        (1,),
        *((n,) for n in range(3, 10)),
    ]
    assert len(stored(spark, folder / "staging", FLIGHTS)) == 14
    assert capsys.readouterr().out.count("/flights/write=") == 2


def test_streaming_commands(spark, folder):
    run_command(
        folder, "stream-staging", landing=folder / "files", staging=folder / "streamed"
    )
    run_command(folder, "stream-star")
    run_command(folder, "stream-facts")
    run_command(folder, "stream-reports", landing=folder / "feed")
    assert len(stored(spark, folder / "streamed", FLIGHTS)) == 12
    assert len(stored(spark, folder / "warehouse", FACT_FLIGHTS)) == 9
    assert stored(spark, folder / "target", STREAMED_FLIGHTS, "src_seq") == [(50,)]
    assert stored(spark, folder / "target" / "flights", AIRLINE_KPIS, "month") == [
        (1,),
        (3,),
    ]


def test_unknown_report_error_lists_available_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "nothing", "--location=anywhere"])
    assert "rollup_date" in capsys.readouterr().err


def test_report_arguments_are_parsed_as_typed_options():
    parse_args = build_parser().parse_args
    dice_args = parse_args(
        "report dice_airline_month --location here --airlines AA BB --months 6".split()
    )
    assert (dice_args.airlines, dice_args.months, dice_args.year) == (
        ["AA", "BB"],
        [6],
        2015,
    )
    drill_through_args = parse_args(
        "report drill_through_flights --location here --last-day 2015-02-09".split()
    )
    assert drill_through_args.last_day == datetime.date(2015, 2, 9)
