"""Incremental loads into a stored star schema between full refreshes.

Each job reads only the dates in its batch, rewrites only the files that contain changed facts, and
validates only the rows it wrote. It preserves existing keys and publishes its changes atomically.
Jobs are idempotent: rerunning one changes no stored value.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, struct, when, xxhash64

from flightloom.operators.cleaning import conform_types
from flightloom.operators.constraints import ConstraintError
from flightloom.operators.dedupe import dedupe_keep_first, null_safe_join
from flightloom.operators.keys import assign_fact_keys
from flightloom.operators.profiling import table_counts
from flightloom.plans import cleaning
from flightloom.plans.cleaning import (
    CodeLists,
    latest_reports,
    select_loadable,
    report_version,
    validate_records,
)
from flightloom.plans.dimensions import add_dates
from flightloom.plans.gates import enforce_constraints_on_written_rows, quarantine_rows
from flightloom.plans.summaries import DAILY_SUMMARY, update_daily_summary
from flightloom.plans.warehouse import LAST_FLIGHT_ID, ROWS_READ, to_fact_rows
from flightloom.session import run_concurrently, temporary_table, totalled_table
from flightloom.sources.store import (
    FILE_COLUMN,
    Draft,
    TableStore,
    Version,
    collect_flight_dates,
)
from flightloom.tables import (
    DIM_DATE,
    EXCLUDED_FLIGHTS,
    FACT_FLIGHTS,
    FACT_KEY,
    FACT_SOURCE,
    NATURAL_KEY,
    REJECTED_REPORTS,
    STAR_TABLES,
)

log = logging.getLogger(__name__)

_REPORT_COLUMNS = list(
    dict.fromkeys(("report_id", "reported_at", *FACT_SOURCE, *FACT_KEY))
)


class FactChanges(NamedTuple):
    """A pending change set: the ID and file of each fact to delete, the facts to insert, and the affected flights."""

    outgoing: DataFrame
    incoming: DataFrame
    flights: DataFrame

    def then(self, later: FactChanges) -> FactChanges:
        """Combine this change set with a `later` one.

        A fact inserted here and deleted by `later` was never written, so it has no file to rewrite.
        """
        return FactChanges(
            self.outgoing.unionByName(
                later.outgoing.where(col(FILE_COLUMN).isNotNull())
            ),
            self.incoming.join(later.outgoing, "flight_id", "left_anti").unionByName(
                later.incoming
            ),
            self.flights.unionByName(later.flights, allowMissingColumns=True),
        )


def append_new_flights(feed: DataFrame, warehouse: TableStore) -> Version:
    """Append reported flights that are missing from the fact table, using the first valid report for each."""
    draft = warehouse.draft()
    first_reports = dedupe_keep_first(
        _prepare_valid_reports(draft, feed), NATURAL_KEY, ["report_id"]
    )
    with _match_reports_to_facts(draft, first_reports) as (reports, new_count):
        new_flights = reports.where(col("flight_id").isNull())
        draft.append_table(
            FACT_FLIGHTS,
            to_fact_rows(
                draft, _assign_flight_ids(draft, new_flights, new_count, "report_id")
            ),
        )
        draft.advance(ROWS_READ, new_count)
        _validate_and_update_summary(draft, new_flights)
    return draft.publish()


def merge_flight_corrections(feed: DataFrame, warehouse: TableStore) -> Version:
    """Upsert the latest valid report for each flight into the fact table.

    Each fact records its source report, so an older report in a later feed is ignored.
    """
    draft = warehouse.draft()
    merge_reports(draft, feed)
    return draft.publish()


def merge_reports(
    draft: Draft, feed: DataFrame, pending: FactChanges | None = None
) -> None:
    """Upsert the latest valid reports within a draft. `pending` changes are applied first, in the same write."""
    with _match_reports_to_facts(
        draft, latest_reports(_prepare_valid_reports(draft, feed)), pending
    ) as (reports, new_count):
        upserts = reports.where(
            col("_stored.report_id").isNull() | (report_version() > col("_stored"))
        )
        superseded = upserts.where(col("flight_id").isNotNull()).select(
            "flight_id", FILE_COLUMN
        )
        changes = FactChanges(
            superseded, _build_facts(draft, upserts, new_count, "report_id"), upserts
        )
        draft.advance(ROWS_READ, new_count)
        _write_changes(draft, pending.then(changes) if pending else changes)


def merge_staged_flights(
    draft: Draft, records: DataFrame, feed: DataFrame | None = None
) -> None:
    """Merge additional staged records, with the same result as including them in the initial load.

    A record is applied only if it precedes any existing record for its flight in source order. It then replaces that
    record in the facts or the excluded flights, but never overwrites values that came from a report.

    An accompanying `feed` is merged after the records, and the facts are rewritten once for both.
    """
    deduped = cleaning.first_records(records.select("src_seq", *FACT_SOURCE))
    validated = cleaning.zero_fill_operated(
        validate_records(deduped, CodeLists.of_warehouse(draft))
    )
    add_dates(draft, records)
    with totalled_table(
        validated, records=F.sum("copies"), sound=count_if(isnull("reason"))
    ) as (batch, totals):
        draft.advance(ROWS_READ, totals["records"])
        with _find_earliest_records(draft, batch, totals["sound"]) as (
            matched,
            unmatched,
            new_count,
        ):
            changes = _replace_first_records(draft, matched, unmatched, new_count)
            if feed is None:
                _write_changes(draft, changes)
            else:
                with temporary_table(changes.incoming) as incoming:
                    merge_reports(draft, feed, changes._replace(incoming=incoming))


def fact_merge_status() -> Column:
    """Classify a stored fact as 'kept' (unchanged from staging), or as 'updated' or 'inserted' by a report."""
    return (
        when(col("report_id").isNull(), "kept")
        .when(col("src_seq").isNull(), "inserted")
        .otherwise("updated")
    )


def reload_month(
    feed: DataFrame,
    warehouse: TableStore,
    year: int,
    month: int,
    allow_empty: bool = False,
) -> Version:
    """Overwrite one month's fact partition with its latest valid reports. Other reports are ignored.

    The month's excluded flights are also deleted, so no later job can reprocess them. A batch with no valid
    reports is more likely a mistake than an empty month, so it is rejected unless `allow_empty` is set.
    """
    draft = warehouse.draft()
    in_month = (col("year") == year) & (col("month") == month)
    with _match_reports_to_facts(
        draft, latest_reports(_prepare_valid_reports(draft, feed.where(in_month)))
    ) as (reports, new_count):
        old_facts = draft.scan_table(FACT_FLIGHTS, [(year, month)])
        excluded = draft.scan_table(EXCLUDED_FLIGHTS, with_file=True).where(in_month)
        report_count, *replaced_counts = run_concurrently(
            draft.spark, reports.count, old_facts.count, excluded.count
        )
        if not report_count and not allow_empty:
            raise ConstraintError(
                f"The delivery has no usable report for {year}-{month:02d}"
            )
        draft.replace_partitions(
            FACT_FLIGHTS,
            _build_facts(draft, reports, new_count, "report_id"),
            [(year, month)],
        )
        draft.replace_rows(
            EXCLUDED_FLIGHTS, outgoing=excluded, incoming=excluded.limit(0)
        )
        draft.advance(ROWS_READ, report_count - sum(replaced_counts))
        _validate_and_update_summary(
            draft, reports.unionByName(old_facts, allowMissingColumns=True)
        )
    return draft.publish()


def reprocess_excluded_flights(warehouse: TableStore) -> Version:
    """Load excluded flights whose codes now exist in the dimensions, without reading staging."""
    draft = warehouse.draft()
    reprocess_excluded_rows(draft, draft.scan_table(EXCLUDED_FLIGHTS, with_file=True))
    return draft.publish()


def reprocess_excluded_rows(draft: Draft, excluded: DataFrame) -> None:
    """Load the excluded rows that now pass validation.

    The input must be read with `with_file=True` and have one row per flight. If a flight already has a fact,
    that fact is unchanged and only the excluded row is removed.
    """
    with temporary_table(
        select_loadable(validate_records(excluded, CodeLists.of_warehouse(draft)))
    ) as loadable:
        draft.replace_rows(
            EXCLUDED_FLIGHTS, outgoing=loadable, incoming=excluded.limit(0)
        )
        unmatched = null_safe_join(
            loadable, _get_candidate_facts(draft, loadable), FACT_KEY, "left_anti"
        )
        with totalled_table(unmatched, rows=F.count("*")) as (new_flights, totals):
            draft.append_table(
                FACT_FLIGHTS,
                to_fact_rows(
                    draft,
                    _assign_flight_ids(draft, new_flights, totals["rows"], "src_seq"),
                ),
            )
            _validate_and_update_summary(draft, new_flights)


def report_row_counts(version: Version) -> dict[str, int]:
    """Log and return row counts for the star schema tables and the excluded flights."""
    tables = {
        table.name: version.scan_table(table)
        for table in (*STAR_TABLES, EXCLUDED_FLIGHTS)
    }
    counts = dict(table_counts(tables).collect())
    log.info("Version %d holds %s", version.number, counts)
    return counts


def _prepare_valid_reports(draft: Draft, feed: DataFrame) -> DataFrame:
    """Quarantine invalid reports and return the valid ones, adding their dates to the date dimension."""
    validated = cleaning.validate_reports(feed, CodeLists.of_warehouse(draft))
    loadable = select_loadable(validated).select(_REPORT_COLUMNS)
    run_concurrently(
        draft.spark,
        lambda: quarantine_rows(draft, REJECTED_REPORTS, validated),
        lambda: add_dates(draft, loadable),
    )
    return loadable


def _flight_hash() -> Column:
    """Hash the fact key consistently for facts and validated records. Joins sort the hash much faster than the key."""
    return xxhash64(
        *(col(field.name).cast(field.type) for field in FACT_FLIGHTS.pick(*FACT_KEY))
    )


def _filter_by_flight_hash(
    df: DataFrame, flights: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose key hash appears in `flights`, or with "left_anti" those whose hash does not.

    Hashes can collide, so a match must still be confirmed on the full key.
    """
    return df.join(
        flights.select(_flight_hash().alias("_hash")),
        _flight_hash() == col("_hash"),
        how,
    )


def _get_candidate_facts(
    draft: Draft, flights: DataFrame, pending: FactChanges | None = None
) -> DataFrame:
    """Return facts that match `flights` by key hash, with their files, after applying any `pending` changes.

    `flights` should be a temporary table so that Spark knows its size. A small batch is then broadcast and the
    stored facts are only scanned; a large batch uses a shuffle join.
    """
    facts = _filter_by_flight_hash(
        draft.scan_dates(FACT_FLIGHTS, collect_flight_dates(flights), with_file=True),
        flights,
    )
    if not pending:
        return facts
    unchanged = facts.join(pending.outgoing, "flight_id", "left_anti")
    return unchanged.unionByName(
        _filter_by_flight_hash(pending.incoming, flights), allowMissingColumns=True
    )


@contextmanager
def _match_reports_to_facts(
    draft: Draft, one_per_flight: DataFrame, pending: FactChanges | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Left join deduplicated reports to their facts, and yield the result and the number of unmatched reports.

    Each matched report gains its fact's `flight_id`, `src_seq`, file and `_stored` report version.
    """
    with temporary_table(one_per_flight) as reports:
        lineage = "flight_id", "src_seq", FILE_COLUMN, report_version().alias("_stored")
        facts = _get_candidate_facts(draft, reports, pending).select(
            *FACT_KEY, *lineage
        )
        joined = null_safe_join(reports, facts, FACT_KEY, "left")
        with totalled_table(joined, unknown=count_if(col("flight_id").isNull())) as (
            table,
            totals,
        ):
            yield table, totals["unknown"]


@contextmanager
def _find_earliest_records(
    draft: Draft, arrived: DataFrame, sound: int
) -> Iterator[tuple[DataFrame, DataFrame, int]]:
    """Yield incoming records with no earlier stored record, as two DataFrames, and the number of new IDs needed.

    `sound` is the number of valid records in `arrived`. The first DataFrame holds the key hash matches, each with
    its `_fact` and `_excluded` row, if any. The second holds new flights, which skip the key join and are not
    materialized again.
    """
    excluded = validate_records(
        draft.scan_table(EXCLUDED_FLIGHTS, with_file=True),
        CodeLists.of_warehouse(draft),
    )
    excluded = _filter_by_flight_hash(excluded, arrived).select(
        *FACT_KEY, struct(*NATURAL_KEY, "src_seq", FILE_COLUMN).alias("_excluded")
    )
    facts = _get_candidate_facts(draft, arrived).select(
        *FACT_KEY, struct("*").alias("_fact")
    )
    with temporary_table(
        facts.unionByName(excluded, allowMissingColumns=True)
    ) as stored:
        joined = _filter_by_flight_hash(arrived, stored)
        for struct_col, join_key in (("_fact", FACT_KEY), ("_excluded", NATURAL_KEY)):
            existing = stored.where(col(struct_col).isNotNull()).select(
                *(f"{struct_col}.{field}" for field in join_key), struct_col
            )
            joined = null_safe_join(joined, existing, join_key, "left")
        is_earlier = "coalesce(src_seq < least(_fact.src_seq, _excluded.src_seq), true)"
        no_new_id_count = expr(
            f"count_if(reason IS NULL AND NOT (_fact IS NULL AND {is_earlier}))"
        )
        with totalled_table(joined, unnumbered=no_new_id_count) as (matched, totals):
            yield matched.where(is_earlier), _filter_by_flight_hash(
                arrived, stored, "left_anti"
            ), sound - totals["unnumbered"]


def _replace_first_records(
    draft: Draft, matched: DataFrame, unmatched: DataFrame, new_count: int
) -> FactChanges:
    """Apply incoming records, replacing each flight's existing `_fact` or `_excluded` row, if any.

    Writes the excluded flights and returns the pending fact changes.
    """
    records = matched.unionByName(unmatched, allowMissingColumns=True)
    is_valid = col("reason").isNull()
    has_report = col("_fact.report_id").isNotNull()
    loadable = records.where(is_valid & ~has_report).withColumn(
        "flight_id", col("_fact.flight_id")
    )
    fact_with_lineage = col("_fact").withField(
        "src_seq", when(is_valid, col("src_seq"))
    )
    reported_facts = (
        matched.where(has_report)
        .select(fact_with_lineage.alias("fact"))
        .select("fact.*")
        .drop(FILE_COLUMN)
    )
    incoming = _build_facts(draft, loadable, new_count, "src_seq").unionByName(
        reported_facts
    )

    def get_superseded_rows(struct_col: str) -> DataFrame:
        return matched.where(col(struct_col).isNotNull()).select(f"{struct_col}.*")

    draft.replace_rows(
        EXCLUDED_FLIGHTS,
        outgoing=get_superseded_rows("_excluded"),
        incoming=records.where(~is_valid),
    )
    return FactChanges(
        get_superseded_rows("_fact").select("flight_id", FILE_COLUMN), incoming, records
    )


def _build_facts(
    draft: Draft, flights: DataFrame, new_count: int, order_col: str
) -> DataFrame:
    """Build fact rows. Existing flights keep their IDs, and the `new_count` new flights get the next available IDs."""
    is_new = col("flight_id").isNull()
    new_flights = _assign_flight_ids(draft, flights.where(is_new), new_count, order_col)
    return conform_types(
        to_fact_rows(draft, flights.where(~is_new).unionByName(new_flights)),
        FACT_FLIGHTS,
    )


def _assign_flight_ids(
    draft: Draft, flights: DataFrame, count: int, order_col: str
) -> DataFrame:
    """Assign the next `count` flight IDs, ordered by `order_col`. IDs are never reused."""
    return assign_fact_keys(
        flights, order_col, "flight_id", after=draft.advance(LAST_FLIGHT_ID, count)
    )


def _write_changes(draft: Draft, changes: FactChanges) -> None:
    draft.replace_rows(FACT_FLIGHTS, changes.outgoing, changes.incoming)
    _validate_and_update_summary(draft, changes.flights)


def _validate_and_update_summary(draft: Draft, changed_facts: DataFrame) -> None:
    """Enforce constraints on the written rows and update the daily summary if it exists."""
    steps = [
        lambda: enforce_constraints_on_written_rows(draft, [DIM_DATE, FACT_FLIGHTS])
    ]
    if draft.has(DAILY_SUMMARY):
        steps.append(lambda: update_daily_summary(draft, changed_facts))
    run_concurrently(draft.spark, *steps)
