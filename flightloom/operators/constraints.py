"""Database-style constraint checks, implemented as queries because Parquet doesn't enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, shiftright

from flightloom.operators.lookups import Lookup, lookup_keys
from flightloom.operators.profiling import union_all
from flightloom.schema import Table

# Maps each rule type to the rejection reason written to quarantine tables.
_REASONS = {
    "not_null": "null_required",
    "max_length": "too_long",
    "range": "bad_value",
    "domain": "bad_value",
}

# A Spark bitmap holds 2^15 values.
_BITMAP_BITS = 15


class ConstraintError(ValueError):
    """Raised when data violates a declared constraint and must not be published."""


@dataclass(frozen=True)
class Rule:
    """A row-level check in SQL: `broken` is the violation predicate and `evidence` is the offending value.

    As with a CHECK constraint, a row passes when the predicate evaluates to null.
    """

    name: str
    column: str
    broken: str
    evidence: str = "NULL"


def not_null(column: str) -> Rule:
    return Rule("not_null", column, f"`{column}` IS NULL")


def max_length(column: str, limit: int) -> Rule:
    """Build a rule allowing at most `limit` Unicode code points, including leading and trailing spaces."""
    return Rule(
        "max_length", column, f"length(`{column}`) > {limit}", f"length(`{column}`)"
    )


def in_range(column: str, low: int, high: int, name: str = "range") -> Rule:
    return Rule(name, column, f"`{column}` NOT BETWEEN {low} AND {high}", f"`{column}`")


def in_domain(column: str, values: Sequence[int], name: str = "domain") -> Rule:
    return Rule(
        name,
        column,
        f"`{column}` NOT IN ({', '.join(map(str, values))})",
        f"`{column}`",
    )


def declared_rules(table: Table) -> list[Rule]:
    """Return a table's row-level rules in order: not-null, length, range, then domain."""
    return [
        *(not_null(field.name) for field in table.fields if field.required),
        *(
            max_length(field.name, field.max_length)
            for field in table.fields
            if field.max_length
        ),
        *(
            in_range(field.name, *field.bounds)
            for field in table.fields
            if field.bounds
        ),
        *(
            in_domain(field.name, field.domain)
            for field in table.fields
            if field.domain
        ),
    ]


def rejection_reason(table: Table) -> Column:
    """Return the rejection reason for the first rule of `table` that a row violates, or null for a valid row."""
    cases = " ".join(
        f"WHEN {rule.broken} THEN '{_REASONS[rule.name]}'"
        for rule in declared_rules(table)
    )
    return expr(f"CASE {cases} END" if cases else "CAST(NULL AS STRING)")


def check_rules(
    df: DataFrame, rules: Sequence[Rule], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, with `id_columns`, `column_name`, `rule` and `evidence`."""
    invalid_df = df.where(" OR ".join(f"({rule.broken})" for rule in rules))
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.name}', {rule.evidence}, {rule.broken}"
        for rule in rules
    )
    stack_expr = (
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule, evidence, _broken)"
    )
    return (
        invalid_df.selectExpr(*id_columns, stack_expr).where("_broken").drop("_broken")
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `occurrences`. As with SQL UNIQUE, null keys are ignored."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("occurrences"))
    )
    return counts.where(col("occurrences") > 1)


def check_foreign_keys(
    df: DataFrame, lookups: Sequence[Lookup], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and unmatched lookup, with `id_columns` and `foreign_key`."""
    violations = check_rules(
        lookup_keys(df, lookups),
        [not_null(lookup.name) for lookup in lookups],
        id_columns,
    )
    return violations.select(*id_columns, col("column_name").alias("foreign_key"))


def count_violations(
    table: Table, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per declared constraint: `table_name`, `rule`, `column_name`, `violations`, `rows_checked`.

    `parents` maps the names of tables referenced by foreign keys to their DataFrames. Row-level rules and
    foreign keys share one scan. Unique keys need a second scan that reads only the key columns. If the only
    unique key is a single `bigint` column, it is pre-aggregated into one bitmap per block of ids before the shuffle.
    """
    joined_df = df
    row_checks = {
        (rule.name, rule.column): f"count_if({rule.broken})"
        for rule in declared_rules(table)
    }
    for field in table.fields:
        if field.references:
            (key,) = field.references.primary_key
            lookup = Lookup(
                f"_parent_{field.name}",
                parents[field.references.name],
                {field.name: key},
                key,
            )
            joined_df = lookup_keys(joined_df, [lookup])
            row_checks["foreign_key", field.name] = (
                f"count(`{field.name}`) - count({lookup.name})"
            )

    def summarize(
        input_df: DataFrame,
        checks: dict[tuple[str, str], str],
        rows_checked: str = "count(*)",
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{rule}', '{column}', {count_expr}"
            for (rule, column), count_expr in checks.items()
        )
        stack_expr = (
            f"stack({len(checks)}, {stack_args}) AS (rule, column_name, violations)"
        )
        return input_df.selectExpr(
            f"'{table.name}' AS table_name",
            stack_expr,
            f"{rows_checked} AS rows_checked",
        )

    if [field.type for key in table.unique_keys for field in table.pick(*key)] == [
        "bigint"
    ]:
        ((name,),) = table.unique_keys
        distinct_count = (
            f"bitmap_count(bitmap_construct_agg(`{name}` & {2**_BITMAP_BITS - 1}))"
        )
        aggregates = count("*").alias("_rows"), expr(
            f"count(`{name}`) - {distinct_count} AS _surplus"
        )
        blocks = df.groupBy(shiftright(name, _BITMAP_BITS)).agg(*aggregates)
        key_summary = summarize(
            blocks,
            {("unique", name): "coalesce(sum(_surplus), 0)"},
            "coalesce(sum(_rows), 0)",
        )
        return (
            summarize(joined_df, row_checks).unionByName(key_summary)
            if row_checks
            else key_summary
        )

    key_checks = {}
    for key in table.unique_keys:
        columns = ", ".join(f"`{name}`" for name in key)
        key_checks["unique", ", ".join(key)] = (
            f"count({columns}) - count(DISTINCT {columns})"
        )
    return union_all(
        summarize(*scan)
        for scan in ((joined_df, row_checks), (df, key_checks))
        if scan[1]
    )


def require_no_violations(violation_counts: DataFrame) -> dict[str, int]:
    """Raise `ConstraintError` if `count_violations` found violations; otherwise return each table's row count."""
    checks = violation_counts.collect()
    errors = [
        f"{check.table_name}({check.column_name}) breaks {check.rule} {check.violations} times"
        for check in checks
        if check.violations
    ]
    if errors:
        raise ConstraintError("; ".join(errors))
    return {check.table_name: check.rows_checked for check in checks}
