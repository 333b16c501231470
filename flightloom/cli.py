"""Command-line interface. Each command and report is a function whose parameters become CLI options."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from flightloom.catalog import INCREMENTAL_TABLES, REPORTS
from flightloom.plans import (
    database,
    dimensions,
    end_to_end,
    exports,
    history,
    incremental,
    recovery,
    summaries,
)
from flightloom.plans.cleaning import CodeLists, Staging
from flightloom.plans.gates import enforce_constraints
from flightloom.plans.incremental import report_row_counts
from flightloom.plans.staging import (
    AIRLINE_FILES,
    AIRPORT_FILES,
    DEFAULT_PATTERNS,
    FLIGHT_FILES,
    append_to_staging,
    load_staging,
)
from flightloom.plans.star import Star
from flightloom.plans.warehouse import build_star, refresh_warehouse
from flightloom.reports import dashboards
from flightloom.session import build_session
from flightloom.sources.csv_output import write_csv
from flightloom.sources.jdbc import Database
from flightloom.sources.store import TableStore
from flightloom.streaming.facts import start_fact_load
from flightloom.streaming.monitors import (
    start_code_mismatch_monitor,
    start_missing_value_profile,
)
from flightloom.streaming.reports import start_airline_kpis
from flightloom.streaming.runner import stream_csv_text, stream_parquet
from flightloom.streaming.staging import start_flight_staging
from flightloom.streaming.star import start_star_load
from flightloom.tables import AIRLINES, AIRPORTS, FLIGHT_FEED, FLIGHTS, STAR_TABLES

_COMMANDS: dict[str, Callable[..., None]] = {}
_CHOICES = {"table": sorted(INCREMENTAL_TABLES)}


def command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def create_tables(spark: SparkSession, staging: str, warehouse: str) -> None:
    """Create or replace the three staging tables and four star schema tables as empty, typed tables."""
    TableStore(spark, staging).create_tables([AIRLINES, AIRPORTS, FLIGHTS])
    build_star(Staging.read(spark, staging), TableStore(spark, warehouse))


@command
def stage(
    spark: SparkSession,
    files: str,
    staging: str,
    airlines: str = DEFAULT_PATTERNS[AIRLINE_FILES],
    airports: str = DEFAULT_PATTERNS[AIRPORT_FILES],
    flights: str = DEFAULT_PATTERNS[FLIGHT_FILES],
) -> None:
    """Load a directory of CSV files into staging, routing each by the first filename pattern it matches."""
    patterns = {AIRLINE_FILES: airlines, AIRPORT_FILES: airports, FLIGHT_FILES: flights}
    load_staging(spark, files, staging, patterns=patterns)


@command
def refresh(spark: SparkSession, staging: str, warehouse: str) -> None:
    """Rebuild the star schema from staging."""
    refresh_warehouse(spark, staging, warehouse)


@command
def export(
    spark: SparkSession, warehouse: str, output: str, rows: int = exports.EXTRACT_ROWS
) -> None:
    """Export the first fact rows to a single CSV file, with dimension keys resolved to names."""
    exports.export_extract(spark, warehouse, output, rows)


@command
def run(
    spark: SparkSession, files: str, staging: str, warehouse: str, output: str
) -> None:
    """Run the stage, refresh and export steps end to end."""
    end_to_end.csv_to_extract(spark, files, staging, warehouse, output)


@command
def export_all(spark: SparkSession, warehouse: str, output: str) -> None:
    """Export all fact rows, joined to the date, airline and airport dimensions, as CSV files."""
    exports.export_dashboard_extract(
        Star.stored(TableStore(spark, warehouse).latest()), output
    )


@command
def export_sample(
    spark: SparkSession, staging: str, output: str, seed: int = 1, one_in: int = 50
) -> None:
    """Export a weighted random sample, stratified by airline and month."""
    exports.export_sample(Staging.read(spark, staging), output, seed, one_in)


@command
def refresh_dashboards(spark: SparkSession, warehouse: str, marts: str) -> None:
    """Write the three dashboard datasets and the summary cube from a single snapshot of the star schema."""
    dashboards.refresh_dashboards(
        Star.stored(TableStore(spark, warehouse).latest()), TableStore(spark, marts)
    )


@command
def audit(spark: SparkSession, warehouse: str) -> None:
    """Validate all constraints on the published star schema and print its row counts."""
    print(enforce_constraints(TableStore(spark, warehouse).latest(), STAR_TABLES))


@command
def append_staging(spark: SparkSession, feed: str, staging: str) -> None:
    """Append a Parquet batch of flight reports to the flights staging table."""
    append_to_staging(spark.read.parquet(feed), TableStore(spark, staging))


@command
def append_facts(spark: SparkSession, feed: str, warehouse: str) -> None:
    """Append flights from a Parquet batch that are not already in the fact table."""
    report_row_counts(
        incremental.append_new_flights(
            spark.read.parquet(feed), TableStore(spark, warehouse)
        )
    )


@command
def merge_facts(spark: SparkSession, feed: str, warehouse: str) -> None:
    """Upsert a Parquet batch of corrected and new flights into the star schema."""
    report_row_counts(
        incremental.merge_flight_corrections(
            spark.read.parquet(feed), TableStore(spark, warehouse)
        )
    )


@command
def reload_month(
    spark: SparkSession, feed: str, warehouse: str, year: int, month: int
) -> None:
    """Overwrite one month of fact rows with a Parquet batch."""
    report_row_counts(
        incremental.reload_month(
            spark.read.parquet(feed), TableStore(spark, warehouse), year, month
        )
    )


@command
def update_airports(spark: SparkSession, updates: str, warehouse: str) -> None:
    """Upsert airports from Parquet, then reprocess flights excluded because those airports were missing."""
    store = TableStore(spark, warehouse)
    dimensions.upsert_airports(spark.read.parquet(updates), store)
    report_row_counts(incremental.reprocess_excluded_flights(store))


@command
def recover_codes(spark: SparkSession, staging: str, warehouse: str) -> None:
    """Load the flights that were excluded for a numeric airport code, where the airport can be safely inferred."""
    flights = Staging.read(spark, staging).flights
    report_row_counts(
        recovery.recover_numeric_codes(flights, TableStore(spark, warehouse))
    )


@command
def airport_history(
    spark: SparkSession, updates: str, staging: str, warehouse: str, marts: str
) -> None:
    """Build SCD Type 2 airport history from staging and Parquet updates, and link facts to it by effective date."""
    star = Star.stored(TableStore(spark, warehouse).latest())
    airports = Staging.read(spark, staging).airports
    history.build_airport_history(
        star, airports, spark.read.parquet(updates), TableStore(spark, marts)
    )


@command
def create_daily_summary(spark: SparkSession, warehouse: str) -> None:
    """Create a daily summary by airline, which subsequent loads keep up to date."""
    summaries.create_daily_summary(TableStore(spark, warehouse))


@command
def staging_to_database(
    spark: SparkSession, staging: str, batch_size: int = database.STAGING_BATCH_ROWS
) -> None:
    """Copy the staging tables to the database at FLIGHTLOOM_JDBC_URL."""
    database.store_staging(
        Staging.read(spark, staging), Database.from_environment(), batch_size
    )


@command
def refresh_from_database(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the star schema from the staging tables in the database at FLIGHTLOOM_JDBC_URL."""
    build_star(
        database.read_staging(spark, Database.from_environment()),
        TableStore(spark, warehouse),
    )


@command
def star_to_database(
    spark: SparkSession, warehouse: str, batch_size: int = database.STAR_BATCH_ROWS
) -> None:
    """Publish the four star schema tables to the database at FLIGHTLOOM_JDBC_URL."""
    database.publish_star(
        TableStore(spark, warehouse).latest(), Database.from_environment(), batch_size
    )


@command
def stream_staging(
    spark: SparkSession, landing: str, staging: str, interval: str | None = None
) -> None:
    """Stream flight CSV files into staging. Without an interval, streams stop after processing all available data."""
    start_flight_staging(
        stream_csv_text(spark, landing), TableStore(spark, staging), interval
    ).awaitTermination()


@command
def stream_star(
    spark: SparkSession,
    landing: str,
    feed: str,
    warehouse: str,
    interval: str | None = None,
) -> None:
    """Merge Parquet streams of staged flights and flight reports into the star schema."""
    flights = stream_parquet(spark, landing, FLIGHTS)
    reports = stream_parquet(spark, feed, FLIGHT_FEED)
    start_star_load(
        flights, reports, TableStore(spark, warehouse), interval
    ).awaitTermination()


@command
def stream_facts(
    spark: SparkSession,
    landing: str,
    staging: str,
    target: str,
    interval: str | None = None,
) -> None:
    """Load facts from a Parquet stream of staged flights, validated against the staging code lists."""
    flights = stream_parquet(spark, landing, FLIGHTS)
    code_lists = CodeLists.read(spark, staging)
    start_fact_load(
        flights, code_lists, TableStore(spark, target), interval
    ).awaitTermination()


@command
def stream_reports(
    spark: SparkSession,
    landing: str,
    staging: str,
    target: str,
    interval: str | None = None,
) -> None:
    """Update current flights, airline KPIs and both data quality monitors from a stream of flight reports."""
    feed = stream_parquet(spark, landing, FLIGHT_FEED)
    code_lists = CodeLists.read(spark, staging)
    active_queries = [
        start_airline_kpis(
            feed, code_lists, TableStore(spark, f"{target}/flights"), interval
        ),
        start_missing_value_profile(
            feed, TableStore(spark, f"{target}/missing_values"), interval
        ),
        start_code_mismatch_monitor(
            feed, code_lists, TableStore(spark, f"{target}/code_mismatches"), interval
        ),
    ]
    # Poll each query in turn so that a failure in any of them ends the command.
    while active_queries := [
        query for query in active_queries if not query.awaitTermination(1)
    ]:
        continue


@command
def compact(
    spark: SparkSession, location: str, table: str, max_folders: int = 8
) -> None:
    """Compact the small data folders created by appends to a table. Not safe with concurrent writers."""
    TableStore(spark, location).compact(INCREMENTAL_TABLES[table], max_folders)


@command
def list_unused(spark: SparkSession, location: str, keep_versions: int = 2) -> None:
    """Print the data folders that the latest versions no longer reference, for a retention job to delete."""
    print(*TableStore(spark, location).unused_folders(keep_versions), sep="\n")


def run_report(
    report: Callable[..., DataFrame],
    spark: SparkSession,
    output: str | None,
    show: int,
    **options,
) -> None:
    df = report(spark, **options)
    if output:
        write_csv(df, output, report.__name__)
    else:
        df.show(show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightloom", description="A flight data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in _COMMANDS.items():
        _add_command(subparsers, name, function).set_defaults(run=function)

    report_parser = subparsers.add_parser(
        "report", help="Run a report on a staging or warehouse location."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="name")
    for name, report in REPORTS.items():
        subparser = _add_command(report_subparsers, name, report)
        subparser.add_argument(
            "--output", help="write all rows as CSV files under this location"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="otherwise print this many rows"
        )
        subparser.set_defaults(run=partial(run_report, report))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightloom").setLevel(logging.INFO)
    options.pop("run")(SparkSession.getActiveSession() or build_session(), **options)


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    """Add a subcommand with one option for each function parameter after `spark`."""
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(
        inspect.signature(function, eval_str=True).parameters.values()
    )[1:]:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        is_required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=datetime.date.fromisoformat if arg_type is datetime.date else arg_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            choices=_CHOICES.get(parameter.name),
            required=is_required,
            default=parameter.default,
            help=(
                None
                if is_required or parameter.default is None
                else "default: %(default)s"
            ),
        )
    return subparser
