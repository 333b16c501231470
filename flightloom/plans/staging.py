"""Staging job: load raw CSV files into typed staging tables and quarantine rejected lines."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from flightloom.operators.cleaning import conform_types, nan_to_null, normalize_flags
from flightloom.operators.constraints import ConstraintError, rejection_reason
from flightloom.operators.dedupe import dedupe_keep_first
from flightloom.operators.keys import assign_fact_keys
from flightloom.operators.profiling import union_all
from flightloom.plans.gates import quarantine_rows
from flightloom.schema import Table
from flightloom.session import run_concurrently, temporary_table
from flightloom.sources.csv_input import LINE_FIELDS, parse_csv, scan_csv_lines
from flightloom.sources.files import Folder
from flightloom.sources.store import Draft, TableStore, Version, scan_table
from flightloom.tables import (
    AIRLINES,
    AIRPORTS,
    APPENDED_REPORTS,
    FLIGHT_FEED,
    FLIGHT_RECORD,
    FLIGHTS,
    REJECTED_LINES,
    REJECTED_REPORTS,
    FLIGHTS_WITH_LINEAGE,
)

log = logging.getLogger(__name__)

# Per-source staging counters: data lines read and rejected, and the highest `src_seq` assigned.
LINES_READ = "lines_read"
LINES_REJECTED = "lines_rejected"
LAST_SRC_SEQ = "last_src_seq"


@dataclass(frozen=True)
class CsvSource:
    """A type of CSV input, defined by its record schema and target staging table."""

    label: str
    record: Table
    staged: Table

    @property
    def line_table(self) -> Table:
        return Table(f"{self.label}_lines", LINE_FIELDS)

    def mark(self, counter: str) -> str:
        """Return the key in the store's `marks` for one of this source's counters."""
        return f"{self.label}_{counter}"


AIRLINE_FILES = CsvSource("airline", AIRLINES, AIRLINES)
AIRPORT_FILES = CsvSource("airport", AIRPORTS, AIRPORTS)
FLIGHT_FILES = CsvSource("flight", FLIGHT_RECORD, FLIGHTS_WITH_LINEAGE)
ALL_FILES = (AIRLINE_FILES, AIRPORT_FILES, FLIGHT_FILES)
DEFAULT_PATTERNS = {
    AIRLINE_FILES: "airline*",
    AIRPORT_FILES: "airport*",
    FLIGHT_FILES: "*",
}

# Match CSV files that are uncompressed or use a Spark-supported codec. Spark treats a leading _ or . as hidden.
_CSV_FILE = re.compile(
    r"[^_.].*\.csv(\.(bz2|deflate|gz|lz4|snappy|zst))?", re.IGNORECASE
)


def load_staging(
    spark: SparkSession,
    input_location: str,
    staging_location: str,
    sources: Sequence[CsvSource] = ALL_FILES,
    patterns: Mapping[CsvSource, str] | None = None,
) -> Version:
    """Overwrite the staging tables with a folder's CSV files, mapped to sources by `assign_files`.

    If the folder contains a source's line table, such as `flight_lines.parquet`, it is read instead.
    """
    folder = Folder(spark, input_location)
    parquet_sources = [
        source
        for source in sources
        if folder.exists(f"{source.line_table.name}.parquet")
    ]
    lines = {
        source: scan_table(spark, input_location, source.line_table)
        for source in parquet_sources
    }
    files = (
        assign_files(folder.glob("*"), patterns)
        if len(parquet_sources) < len(sources)
        else {}
    )
    for source in sources:
        if source not in parquet_sources:
            if not files[source]:
                raise FileNotFoundError(f"{input_location} has no {source.label} files")
            paths = (
                folder.path(re.sub(r"[][{}*?\\]", r"\\\g<0>", name))
                for name in files[source]
            )
            lines[source] = scan_csv_lines(spark, *paths)
    return stage_files(lines, TableStore(spark, staging_location))


def assign_files(
    names: Sequence[str], patterns: Mapping[CsvSource, str] | None = None
) -> dict[CsvSource, list[str]]:
    """Assign each CSV file to the first source whose pattern matches (case-insensitive), and log skipped files.

    By default, any CSV file that isn't an airline or airport file is treated as a flight file.
    """
    patterns = {**DEFAULT_PATTERNS, **(patterns or {})}
    files: dict[CsvSource, list[str]] = {source: [] for source in patterns}
    for name in names:
        matches = [
            source
            for source, pattern in patterns.items()
            if fnmatchcase(name.lower(), pattern.lower())
        ]
        if not _CSV_FILE.fullmatch(name):
            log.warning("Not staged, as it isn't named like a CSV file: %s", name)
        elif not matches:
            log.warning("Not staged, as it matches no source's pattern: %s", name)
        else:
            files[matches[0]].append(name)
    return files


def stage_files(lines: Mapping[CsvSource, DataFrame], staging: TableStore) -> Version:
    """Overwrite each source's staged rows and rejected lines, and publish them atomically."""
    draft = staging.draft()
    run_concurrently(
        staging.spark,
        *(partial(_stage_source, draft, source, lines[source]) for source in lines),
    )
    for counts in staging_counts(draft, list(lines)).collect():
        log.info("Staging counts: %s", counts.asDict())
        if counts.rows_read != counts.rows_rejected + counts.row_count:
            raise ConstraintError(
                f"The written rows don't add up to the lines read: {counts.asDict()}"
            )
    return draft.publish()


def staging_counts(
    version: Version, sources: Sequence[CsvSource] = ALL_FILES
) -> DataFrame:
    """Count data lines read, lines rejected, rows stored and airports with a null latitude, per staging table."""

    def get_source_counts(source: CsvSource) -> DataFrame:
        missing_gps = (
            count_if(col("latitude").isNull()) if source is AIRPORT_FILES else lit(None)
        )
        return version.scan_table(source.staged).select(
            lit(source.label).alias("table_name"),
            lit(version.marks[source.mark(LINES_READ)])
            .cast("bigint")
            .alias("rows_read"),
            lit(version.marks[source.mark(LINES_REJECTED)])
            .cast("bigint")
            .alias("rows_rejected"),
            count("*").alias("row_count"),
            missing_gps.cast("bigint").alias("missing_gps"),
        )

    return union_all(get_source_counts(source) for source in sources)


def append_lines(draft: Draft, source: CsvSource, lines: DataFrame) -> None:
    """Append the lines of complete files to the staging table, and quarantine rejected lines."""
    seq_offset = draft.marks.get(source.mark(LAST_SRC_SEQ), 0)
    observation = Observation()
    parsed_df = parse_csv(lines, source.record).observe(
        observation,
        count("*").alias(LINES_READ),
        count("reason").alias(LINES_REJECTED),
        F.max("src_seq").alias(LAST_SRC_SEQ),
    )
    sequenced_df = parsed_df.withColumn("src_seq", col("src_seq") + seq_offset)
    rejected_df = draft.append_where(
        source.staged, sequenced_df, col("reason").isNull()
    )
    draft.append_table(
        REJECTED_LINES, rejected_df.withColumn("table_name", lit(source.label))
    )
    for counter, increment in observation.get.items():
        draft.advance(source.mark(counter), increment or 0)


def _stage_source(draft: Draft, source: CsvSource, lines: DataFrame) -> None:
    draft.truncate(source.staged)
    draft.truncate(REJECTED_LINES, [(source.label,)])
    if source is FLIGHT_FILES:
        draft.truncate(APPENDED_REPORTS)
    draft.marks.update(
        {
            source.mark(counter): 0
            for counter in (LINES_READ, LINES_REJECTED, LAST_SRC_SEQ)
        }
    )
    append_lines(draft, source, lines)


def import_flights(flights: DataFrame, staging: TableStore) -> Version:
    """Overwrite the staged flights with records that are already typed and have a `src_seq`."""
    draft = staging.draft()
    draft.replace_table(FLIGHTS, flights)
    draft.truncate(APPENDED_REPORTS)
    draft.marks[FLIGHT_FILES.mark(LAST_SRC_SEQ)] = (
        draft.scan_table(FLIGHTS).select(F.max("src_seq")).first()[0] or 0
    )
    return draft.publish()


def append_to_staging(batch_df: DataFrame, staging: TableStore) -> Version:
    """Append a batch of flight reports to the staged flights, deduplicated and ordered by `report_id`.

    Columns are matched by name. Missing or null flags get their default, and NaN becomes null. Reports
    that fail validation are quarantined, and reports appended by an earlier batch are skipped. A new
    report for an already staged flight is still appended, because staging retains duplicate flights.
    """
    reports = nan_to_null(
        conform_types(normalize_flags(batch_df, FLIGHT_RECORD), FLIGHT_FEED)
    )
    reports = dedupe_keep_first(reports, ["report_id"], ["report_id"])
    draft = staging.draft()
    if not draft.has(FLIGHTS):
        raise LookupError(
            f"Stage or import flights at {staging.root.location} before appending to them"
        )
    draft.ensure_table(APPENDED_REPORTS)
    reports = reports.join(draft.scan_table(APPENDED_REPORTS), "report_id", "left_anti")
    with temporary_table(
        reports.withColumn("reason", rejection_reason(FLIGHT_RECORD))
    ) as validated_df:
        accepted_df = validated_df.where(col("reason").isNull())
        seq_offset = draft.advance(FLIGHT_FILES.mark(LAST_SRC_SEQ), accepted_df.count())
        run_concurrently(
            draft.spark,
            lambda: draft.append_table(
                FLIGHTS,
                assign_fact_keys(accepted_df, "report_id", "src_seq", after=seq_offset),
            ),
            lambda: draft.append_table(APPENDED_REPORTS, accepted_df),
            lambda: quarantine_rows(draft, REJECTED_REPORTS, validated_df),
        )
    return draft.publish()


def staged_months(flights: DataFrame, appended_after: int) -> DataFrame:
    """Compute monthly control totals, with a separate count of rows whose `src_seq` exceeds `appended_after`."""
    return flights.groupBy("year", "month").agg(
        count("*").alias("row_count"),
        count_if(col("src_seq") > appended_after).alias("appended_rows"),
        count_if(col("diverted") == 1).alias("diverted_rows"),
        F.sum("departure_delay").alias("sum_departure_delay"),
    )
