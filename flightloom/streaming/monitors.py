"""Cumulative data quality metrics for a stream of flight reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.dates import to_year_month, utc_date
from flightloom.operators.lookups import any_unresolved, lookup_keys
from flightloom.operators.profiling import null_profile
from flightloom.plans.cleaning import CodeLists
from flightloom.schema import Field, Table
from flightloom.session import run_concurrently, temporary_table
from flightloom.sources.store import Draft, TableStore, collect_partitions
from flightloom.streaming.runner import publish_batches
from flightloom.tables import FLIGHT_RECORD

MISSING_VALUE_PROFILE = Table(
    "missing_value_profile",
    (
        Field("column_name", "string"),
        Field("total_rows", "bigint"),
        Field("missing_count", "bigint"),
        Field("missing_share", "double"),
    ),
)

CODE_MISMATCHES = Table(
    "code_mismatches",
    (
        Field("report_date", "date"),
        Field("reports", "bigint"),
        Field("invalid_reports", "bigint"),
        Field("invalid_share", "double"),
    ),
)

# Duplicates of a report share its `reported_at`, so deduplication scans only the batch's months (yyyymm).
COUNTED_REPORTS = Table(
    "counted_reports",
    (Field("report_id", "bigint"), Field("report_month", "int")),
    partition_by=("report_month",),
    sort_by=("report_id",),
)


def start_missing_value_profile(
    feed: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Publish cumulative missing-value counts for each flight column after every batch."""

    def write_profile(draft: Draft, profile_df: DataFrame) -> None:
        draft.replace_table(MISSING_VALUE_PROFILE, profile_df)

    profile_df = null_profile(feed, FLIGHT_RECORD.columns)
    return publish_batches(
        profile_df,
        store,
        "missing_value_profile",
        write_profile,
        interval,
        output_mode="complete",
    )


def start_code_mismatch_monitor(
    feed: DataFrame, lists: CodeLists, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Publish the share of reports with an unknown code per UTC report date, counting each report once.

    A spike in that share is the first sign that a supplier has changed its coding scheme.
    """
    return publish_batches(
        feed, store, "code_mismatches", partial(_count_mismatches, lists), interval
    )


def _count_mismatches(lists: CodeLists, draft: Draft, batch: DataFrame) -> None:
    draft.ensure_table(COUNTED_REPORTS)
    draft.ensure_table(CODE_MISMATCHES)
    lookups = lists.lookups
    report_date = utc_date(col("reported_at"))
    reports_df = lookup_keys(batch, lookups).select(
        "report_id",
        report_date.alias("report_date"),
        to_year_month(report_date).alias("report_month"),
        lit(1).alias("reports"),
        any_unresolved(lookups).cast("int").alias("invalid_reports"),
    )
    with temporary_table(reports_df.distinct()) as incoming_df:
        counted_df = draft.scan_table(
            COUNTED_REPORTS, collect_partitions(incoming_df, COUNTED_REPORTS)
        )
        duplicates_df = counted_df.join(
            incoming_df.select("report_id"), "report_id", "left_semi"
        )
        with temporary_table(
            incoming_df.join(duplicates_df, "report_id", "left_anti")
        ) as new_reports_df:
            daily_metrics_df = (
                new_reports_df.unionByName(
                    draft.scan_table(CODE_MISMATCHES), allowMissingColumns=True
                )
                .groupBy("report_date")
                .agg(
                    F.sum("reports").alias("reports"),
                    F.sum("invalid_reports").alias("invalid_reports"),
                )
                .withColumn("invalid_share", col("invalid_reports") / col("reports"))
            )
            run_concurrently(
                draft.spark,
                lambda: draft.append_table(COUNTED_REPORTS, new_reports_df),
                lambda: draft.replace_table(CODE_MISMATCHES, daily_metrics_df),
            )
