"""Write standard CSV files for external tools and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.operators.constraints import ConstraintError
from flightloom.sources.files import Folder

# Escape quotes by doubling them, as other tools expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fields may contain line breaks, so the files aren't splittable. This limit keeps each read task small.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, location: str, name: str, expected_rows: int | None = None
) -> DataFrame:
    """Overwrite the folder `name` under `location` with CSV files that have headers, and read them back.

    The previous export is preserved if the write fails or the row count differs from `expected_rows`.
    Nulls and empty strings are both written as empty fields and read back as null.
    """
    output = Folder(df.sparkSession, location)
    with output.replacing(name) as folder:
        _write(df, folder.location, MAX_ROWS_PER_FILE)
        if (
            expected_rows is not None
            and (actual_rows := _read_with_same_schema(df, folder.location).count())
            != expected_rows
        ):
            raise ConstraintError(
                f"The files of {name} hold {actual_rows} rows instead of {expected_rows}"
            )
    return _read_with_same_schema(df, output.path(name))


def write_single_csv(df: DataFrame, location: str, name: str, order: str) -> DataFrame:
    """Like `write_csv`, but write a single sorted file, `<name>/<name>.csv`. Use only for bounded extracts."""
    output = Folder(df.sparkSession, location)
    with output.replacing(name) as folder:
        _write(
            df.repartition(1).sortWithinPartitions(order),
            folder.location,
            rows_per_file=0,
        )
        (part_file,) = folder.glob("part-*.csv")
        folder.rename(part_file, f"{name}.csv")
    return _read_with_same_schema(df, output.path(name))


def _write(df: DataFrame, path: str, rows_per_file: int) -> None:
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    ).csv(path)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
