"""Data quality gates that run before a job publishes its writes: quarantine and constraint checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightloom.operators.constraints import count_violations, require_no_violations
from flightloom.operators.dedupe import dedupe_keep_first
from flightloom.operators.profiling import union_all
from flightloom.schema import Table
from flightloom.sources.store import Draft, Version


def quarantine_rows(draft: Draft, table: Table, validated: DataFrame) -> None:
    """Append rows with a rejection `reason` to the quarantine table, deduplicated by primary key across batches."""
    key = list(table.primary_key)
    rejected = dedupe_keep_first(validated.where(col("reason").isNotNull()), key, key)
    if draft.has(table):
        rejected = rejected.join(draft.scan_table(table), key, "left_anti")
    draft.append_table(table, rejected)


def audit_constraints(version: Version, tables: Sequence[Table]) -> DataFrame:
    """Count the violations of each declared constraint across all rows of the tables."""
    return union_all(
        _audit_table(version, table, version.scan_table(table)) for table in tables
    )


def enforce_constraints(version: Version, tables: Sequence[Table]) -> dict[str, int]:
    """Raise `ConstraintError` if any table violates its declared constraints; otherwise return row counts."""
    return require_no_violations(audit_constraints(version, tables))


def enforce_constraints_on_written_rows(draft: Draft, tables: Sequence[Table]) -> None:
    """Enforce constraints on only the rows written by this draft. Other rows were validated when published."""
    require_no_violations(
        union_all(
            _audit_table(draft, table, draft.scan_written(table)) for table in tables
        )
    )


def _audit_table(version: Version, table: Table, df: DataFrame) -> DataFrame:
    parents = {
        field.references.name: field.references
        for field in table.fields
        if field.references
    }
    return count_violations(
        table,
        df,
        {name: version.scan_table(parent) for name, parent in parents.items()},
    )
