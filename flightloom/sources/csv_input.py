"""Parse CSV files with headers against a table schema, marking every data line as accepted or rejected.

Spark's CSV reader applies one header to all files, doesn't expose source line numbers, and converts
invalid values to null. This module instead reads the files as text and parses them with Spark expressions.

Expected format:

* Empty lines are skipped. A file's first line is its header, and multiline records are not supported.
* A field either contains no double quotes or is fully quoted, with embedded quotes escaped by doubling.
  Whitespace is never trimmed. Missing trailing fields are null.
* Columns are matched by exact header name, in any order. For duplicate names the first occurrence is
  used, and columns outside the schema are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    get,
    isnull,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_instr,
    replace,
    row_number,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from flightloom.functions.numbers import parse_double, parse_integer
from flightloom.operators.cleaning import normalize_flags
from flightloom.operators.constraints import rejection_reason
from flightloom.operators.keys import (
    block_offsets,
    number_in_blocks,
    exclusive_running_sum,
)
from flightloom.schema import Field, Table
from flightloom.session import materialize

# Tokens parsed as null, quoted or unquoted, in addition to the empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "NaN", "None")

# A line table stores CSV files as one row per line; line_id orders the lines within a file.
LINE_FIELDS = (
    Field("line_id", "bigint"),
    Field("file_name", "string"),
    Field("line_text", "string"),
)

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"

# Numeric patterns that are safe to cast directly, by column type.
_PLAIN_NUMBERS = {
    "int": r"-?\d{1,9}+(?:\.0)?+",
    "bigint": r"-?\d{1,18}+(?:\.0)?+",
    "double": r"-?\d{1,18}+(?:\.\d++)?+",
}

# Broadcast threshold for per-split headers and line counts. Above it, the lines are shuffled instead.
_MAX_BROADCAST_BYTES = 256 << 20


def scan_csv_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files, directories or globs into a line table. Large files are read in parallel."""
    return to_line_table(spark.read.text(list(paths)).select("value", "_metadata"))


def to_line_table(text_df: DataFrame) -> DataFrame:
    """Convert a text scan that includes `_metadata` into a line table, without copying the data.

    Each line gets the `split_start` offset of its file split and a `line_id` that is consecutive
    within that split. Empty lines are dropped.
    """
    lines = text_df.where(col("value") != "").select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    # Spark recomputes file splits for each query based on the available executors. Planning the scan once,
    # inside the JVM, pins the splits so that ids are deterministic across later passes and retries.
    spark = text_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.javaRDD(), lines._jdf.schema()),
        spark,
    )


def parse_csv(
    lines: DataFrame, table: Table, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse a line table into one row per data line, with the schema's columns plus:

    * `file_name`, and `row_no`, the 1-based position among the file's data lines;
    * `src_seq`, a non-contiguous sequence number ordered by file name and then by line;
    * `reason`, null for an accepted line and otherwise the first that applies of `missing_header`,
      `malformed`, `bad_type`, `null_required`, `too_long` and `duplicate_key`;
    * `line_text`, for rejected lines only.
    """
    # Using a generator splits the fields once and stops Spark from inlining the expression into later filters.
    fields = explode(array(_castable_fields(null_tokens))).alias("_fields")
    typed_cols = {
        field.name: _cast(get("_fields", col("_indexes")[index]), field.type)
        for index, field in enumerate(table.fields)
    }
    parse_error = (
        when(col("_indexes").isNull(), "missing_header")
        .when(col("_fields").isNull() | (size("_fields") > size("_types")), "malformed")
        .when(exists("_fields", isnull), "bad_type")
    )
    parsed = (
        _extract_data_lines(lines, table, null_tokens)
        .select("*", fields)
        .withColumns({**typed_cols, "reason": parse_error})
    )

    validated = normalize_flags(parsed, table).withColumn(
        "reason", coalesce("reason", rejection_reason(table))
    )
    if table.primary_key:
        occurrence = row_number().over(
            Window.partitionBy("reason", *table.primary_key).orderBy("src_seq")
        )
        validated = validated.withColumn(
            "reason", coalesce("reason", when(occurrence > 1, "duplicate_key"))
        )
    rejected_text = when(col("reason").isNotNull(), col("line_text")).alias("line_text")
    return validated.select(
        "file_name", "row_no", "src_seq", *table.columns, "reason", rejected_text
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(line.rlike(_WELL_FORMED), transform(fields, unquote))


def _extract_data_lines(
    lines: DataFrame, table: Table, null_tokens: Sequence[str]
) -> DataFrame:
    """Number the data lines and attach each file's header metadata."""
    number_lines = (
        _number_lines_by_split
        if "split_start" in lines.columns
        else _number_lines_with_shuffle
    )
    numbered = number_lines(
        lines.where(col("line_text") != ""),
        partial(_parse_headers, table=table, null_tokens=null_tokens),
    )
    row_no = col("_line_no") - 1
    positions = {"row_no": row_no, "src_seq": col("rows_in_earlier_groups") + row_no}
    return numbered.where(row_no > 0).withColumns(positions)


def _number_lines_by_split(
    lines: DataFrame, headers: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Number lines by split offset. Each split is already ordered, so only its count and first line need shuffling."""
    splits = lines.groupBy("file_name", "split_start").agg(
        count("*").alias("_lines"),
        F.min("line_id").alias("_id"),
        min_by("line_text", "line_id").alias("line_text"),
    )
    splits = materialize(splits)
    split_offset = exclusive_running_sum("_lines", ["split_start"], ["file_name"])
    file_offset = (
        exclusive_running_sum("_lines", ["file_name", "split_start"]) - split_offset
    ).alias("rows_in_earlier_groups")
    offsets = splits.select(
        "file_name",
        "split_start",
        (split_offset + 1 - col("_id")).alias("_shift"),
        file_offset,
    )
    offsets = offsets.join(headers(splits, "split_start"), "file_name")

    size_bytes = (
        offsets.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    offsets = offsets.hint(
        "broadcast" if size_bytes <= _MAX_BROADCAST_BYTES else "shuffle_hash"
    )
    return lines.join(offsets, ["file_name", "split_start"]).withColumn(
        "_line_no", col("line_id") + col("_shift")
    )


def _number_lines_with_shuffle(
    lines: DataFrame, headers: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Number unordered lines. Headers are joined to the block offsets, so a large file is spread across many tasks."""
    blocks = block_offsets(lines, "line_id", ["file_name"]).join(
        headers(lines, "line_id"), "file_name"
    )
    return number_in_blocks(lines, "line_id", blocks, "_line_no", ["file_name"])


def _parse_headers(
    lines: DataFrame, order: str, table: Table, null_tokens: Sequence[str]
) -> DataFrame:
    """Return one row of header metadata per file, parsed from its first line by `order`.

    `_indexes` holds the position of each schema column, and is null if any is missing. `_types` holds the type
    of each column in the file, and `_plain_line` is a regex matching lines that can be cast directly.
    """
    files = lines.groupBy("file_name").agg(
        split_fields(min_by("line_text", order)).alias("_names")
    )
    expected_headers = lit([field.csv_header for field in table.fields])
    indexes = transform(
        expected_headers, lambda name: (array_position("_names", name) - 1).cast("int")
    )

    def map_headers(values: list[str], default: str) -> Column:
        header_map = map_from_arrays(expected_headers, lit(values))

        def get_value(name: Column, index: Column) -> Column:
            is_first = array_position("_names", name) == index + 1
            return coalesce(
                when(is_first, try_element_at(header_map, name)), lit(default)
            )

        return transform("_names", get_value)

    field_patterns = map_headers(
        [_plain_field_pattern(field, null_tokens) for field in table.fields], '[^",]*+'
    )
    return files.select(
        "file_name",
        when(array_min(indexes) >= 0, indexes).alias("_indexes"),
        map_headers([field.type for field in table.fields], "string").alias("_types"),
        concat(lit("^"), array_join(field_patterns, ","), lit(r"\z")).alias(
            "_plain_line"
        ),
    )


def _plain_field_pattern(field: Field, null_tokens: Sequence[str]) -> str:
    """Build a regex matching an empty or directly castable field, quoted or unquoted."""
    pattern = _PLAIN_NUMBERS.get(field.type, '[^",]++')
    null_pattern = "|".join(
        re.escape(token) for token in null_tokens if re.fullmatch(pattern, token)
    )
    if null_pattern:
        pattern = f'(?!(?:{null_pattern})(?![^",])){pattern}'
    return f'(?>{pattern}|"{pattern}"|""|)'


def _castable_fields(null_tokens: Sequence[str]) -> Column:
    """Return a line's fields as castable strings: empty if missing, null if invalid for the column type.

    Nearly all lines take the fast path, a single whole-line regex match. The rest are parsed field by field.
    """

    def normalize_field(text: Column, index: Column) -> Column:
        data_type = get("_types", index)
        return (
            when(text.isin("", *null_tokens), "")
            .when(data_type == "double", parse_double(text).cast("string"))
            .when(data_type == "bigint", parse_integer(text, "bigint").cast("string"))
            .when(data_type == "int", parse_integer(text, "int").cast("string"))
            .otherwise(text)
        )

    line = col("line_text")
    is_plain = regexp_instr(line, col("_plain_line")) > 0
    unquoted = replace(line, lit('"'), lit(""))
    return when(is_plain, split(unquoted, ",")).otherwise(
        transform(split_fields(line), normalize_field)
    )


def _cast(text: Column, data_type: str) -> Column:
    castable_text = (
        substring_index(text, ".", 1) if data_type in ("int", "bigint") else text
    )
    return when(text != "", castable_text.cast(data_type))
