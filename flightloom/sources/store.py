"""Versioned Parquet tables with atomic multi-table commits (write-audit-publish).

Every write is an ordinary Spark write to a new folder. A version is a small JSON manifest that lists
the folders of each table, and creating the manifest publishes them all atomically:

    <location>/fact_flights/write=v3-5f0c1a2b9d4e/year=2015/month=3/part-*.parquet
    <location>/_versions/0000000003.json

As a result, a failed job leaves the published tables unchanged, readers always see a consistent snapshot,
and a job can read the table that it is overwriting. Nothing is deleted, and all manifests must be
retained. Each location supports a single writer; a concurrent writer fails when it publishes.
"""

from __future__ import annotations

import datetime
import json
import re
import threading
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from flightloom.functions.dates import is_in_dates
from flightloom.operators.cleaning import conform_types
from flightloom.schema import Field, Table
from flightloom.session import new_scratch_location
from flightloom.sources.files import Folder

# The values of a table's partition columns, such as (2015, 3).
Partition = tuple[int | str, ...]

# The column that holds the path of each row's data file.
FILE_COLUMN = "_file"

# Shifts and masks for Z-order (Morton) encoding: spread a 32-bit value over the even bits of a 64-bit one.
_BIT_SPACING = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def scan_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table published at `location`, falling back to a plain `<name>.parquet` there."""
    return scan_tables(spark, location, table)[0]


def scan_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read several tables like `scan_table`, all from the same version."""
    store = TableStore(spark, location)
    version = store.latest()

    def scan(table: Table) -> DataFrame:
        fallback_path = f"{table.name}.parquet"
        if version.has(table) or not store.root.exists(fallback_path):
            return version.scan_table(table)
        return spark.read.schema(table.schema).parquet(store.root.path(fallback_path))

    return [scan(table) for table in tables]


def collect_partitions(df: DataFrame, table: Table) -> list[Partition]:
    """Collect the distinct partitions of `table` in `df`. The result size is bounded by the partition count."""
    return sorted(
        tuple(values) for values in df.select(*table.partition_by).distinct().collect()
    )


def collect_flight_dates(df: DataFrame) -> list[datetime.date]:
    """Collect the distinct non-null `flight_date` values. The result size is bounded by the number of days."""
    return sorted(
        date for (date,) in df.select("flight_date").dropna().distinct().collect()
    )


class Version:
    """A snapshot of a store's tables. `marks` are counters saved with it, such as the last assigned key.

    `folders` lists each table's folders. A partially rewritten folder is listed as its remaining files.
    """

    def __init__(
        self,
        root: Folder,
        number: int,
        folders: dict[str, list[str]],
        marks: dict[str, int],
    ):
        self.spark = root.spark
        self.number = number
        self.folders = folders
        self.marks = marks
        self._root = root

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def scan_table(
        self,
        table: Table,
        partitions: Collection[Partition] | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a table, or only the given partitions. Filters on partition columns also prune partitions."""
        if not self.has(table):
            raise LookupError(f"{self._root.location} has no table {table.name}")
        return self._read(table, self._folders_of(table, partitions), with_file)

    def scan_dates(
        self, table: Table, dates: Collection[datetime.date], with_file: bool = False
    ) -> DataFrame:
        """Read the given `flight_date` values from a table partitioned by month, skipping data for other dates."""
        months = {(date.year, date.month) for date in dates}
        return self.scan_table(table, months, with_file).where(
            is_in_dates("flight_date", dates)
        )

    def _read(
        self, table: Table, paths: Sequence[str], with_file: bool = False
    ) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        if paths:
            reader = reader.option("basePath", self._root.path(table.name))
        df = reader.parquet(*map(self._root.path, paths))
        file_expr = f"substring_index(_metadata.file_path, '/', {-3 - len(table.partition_by)}) AS {FILE_COLUMN}"
        return df.selectExpr(
            *(f"`{name}`" for name in table.columns), *[file_expr] * with_file
        )

    def _folders_of(
        self, table: Table, partitions: Collection[Partition] | None
    ) -> list[str]:
        suffixes = (
            ""
            if partitions is None
            else tuple(_partition_path(table, values) for values in partitions)
        )
        return [
            path
            for path in self.folders[table.name]
            if _parent_folder(path).endswith(suffixes)
        ]


class Draft(Version):
    """The next, uncommitted version. It reads its own writes, which other readers can't see until `publish`."""

    # Allows multiple threads to modify different partitions of the same table.
    _listing_lock = threading.Lock()

    def ensure_table(self, table: Table) -> None:
        """Create a table if it doesn't exist."""
        self.folders.setdefault(table.name, [])

    def truncate(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> None:
        """Truncate a table or the given partitions. Existing DataFrames that read from them remain valid."""
        with self._listing_lock:
            self.ensure_table(table)
            truncated = set(self._folders_of(table, partitions))
            self.folders[table.name] = [
                folder for folder in self.folders[table.name] if folder not in truncated
            ]

    def append_table(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name and applying declared defaults."""
        folder = f"{table.name}/write={self._new_write()}"
        df = conform_types(df, table)
        if table.cluster_by or table.partition_by:
            # Rebalancing splits skewed partitions and coalesces small ones without a sampling pass.
            df = df.hint("rebalance", *(table.cluster_by or table.partition_by))
        writer = _sort_within_partitions(df, table, table.partition_by).write
        writer.partitionBy(*table.partition_by).parquet(self._root.path(folder))
        self._add_folders(
            table, folder + _partition_path(table, ["*"] * len(table.partition_by))
        )

    def append_where(self, table: Table, df: DataFrame, condition: Column) -> DataFrame:
        """Append rows matching `condition` to an unpartitioned table and return the rest, evaluating `df` once.

        `df` must already match the table's schema.
        """
        write_id = self._new_write()
        routed_df = df.withColumn(
            "write", when(condition, write_id).otherwise(f"{write_id}-refused")
        )
        routed_df = _sort_within_partitions(routed_df, table, ["write"])
        routed_df.write.mode("append").partitionBy("write").parquet(
            self._root.path(table.name)
        )
        self._add_folders(table, f"{table.name}/write={write_id}")
        rejected_paths = self._root.glob(f"{table.name}/write={write_id}-refused")
        return self.spark.read.schema(df.schema).parquet(
            *map(self._root.path, rejected_paths)
        )

    def replace_table(self, table: Table, df: DataFrame) -> None:
        self.truncate(table)
        self.append_table(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Truncate the given partitions and append `df`. Files in other partitions are untouched."""
        self.truncate(table, partitions)
        self.append_table(table, df)

    def replace_rows(
        self, table: Table, outgoing: DataFrame, incoming: DataFrame
    ) -> None:
        """Delete the rows whose primary keys are in `outgoing`, and insert `incoming`.

        Only files with deleted rows are rewritten (copy-on-write), so `outgoing` must be read with `with_file=True`.
        """
        files = {file for (file,) in outgoing.select(FILE_COLUMN).distinct().collect()}
        key_columns = list(table.primary_key)
        incoming = conform_types(incoming, table)
        if files:
            existing_df = self._read(table, self._unlist(table, files))
            incoming = existing_df.join(
                outgoing.select(key_columns), key_columns, "left_anti"
            ).unionByName(incoming)
        self.append_table(table, incoming)

    def scan_written(self, table: Table) -> DataFrame:
        """Read only the rows that this draft has written to a table."""
        return self._read(
            table,
            [
                path
                for path in self.folders[table.name]
                if f"/write=v{self.number}-" in path
            ],
        )

    def advance(self, counter_name: str, amount: int) -> int:
        """Increment a counter in `marks` and return its previous value."""
        previous = self.marks.get(counter_name, 0)
        self.marks[counter_name] = previous + amount
        return previous

    def publish(self) -> Version:
        manifest = json.dumps(
            {"folders": self.folders, "marks": self.marks}, indent=1, sort_keys=True
        )
        self._root.create_text(_version_file(self.number), manifest)
        return Version(self._root, self.number, **json.loads(manifest))

    def _new_write(self) -> str:
        return f"v{self.number}-{uuid.uuid4().hex[:12]}"

    def _unlist(self, table: Table, files: set[str]) -> list[str]:
        """Remove files from the manifest. Return their paths, or the folder's path if all its files are removed."""
        affected_folders = set(self.folders[table.name]) & set(
            map(_parent_folder, files)
        )
        remaining_files = {
            file
            for folder in affected_folders
            for file in self._root.glob(f"{folder}/part-*")
        } - files
        with self._listing_lock:
            self.folders[table.name] = sorted(
                remaining_files.union(self.folders[table.name])
                - affected_folders
                - files
            )
        emptied_folders = affected_folders - set(map(_parent_folder, remaining_files))
        return sorted(
            emptied_folders
            | {file for file in files if _parent_folder(file) not in emptied_folders}
        )

    def _add_folders(self, table: Table, pattern: str) -> None:
        new_folders = self._root.glob(pattern)
        with self._listing_lock:
            self.folders.setdefault(table.name, []).extend(new_folders)


class TableStore:
    """A location that holds published versions of a set of tables."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Folder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the cluster's shared scratch space."""
        return cls(spark, new_scratch_location(spark, label))

    def version_numbers(self) -> range:
        """Return the published version numbers. They are contiguous, so exponential search finds the latest."""

        def is_unused(number: int) -> bool:
            return not self.root.exists(_version_file(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return range(
            1,
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            ),
        )

    def version(self, number: int) -> Version:
        return Version(
            self.root, number, **json.loads(self.root.read_text(_version_file(number)))
        )

    def latest(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        numbers = self.version_numbers()
        return self.version(numbers[-1]) if numbers else Version(self.root, 0, {}, {})

    def draft(self) -> Draft:
        """Start a draft of the next version from the latest version's tables and counters."""
        latest = self.latest()
        return Draft(self.root, latest.number + 1, latest.folders, latest.marks)

    def replace_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table, publish it, and read it back."""
        draft = self.draft()
        draft.replace_table(table, df)
        return draft.publish().scan_table(table)

    def create_tables(self, tables: Sequence[Table]) -> Version:
        """Publish empty tables with their declared schemas, truncating any that already exist."""
        draft = self.draft()
        for table in tables:
            draft.truncate(table)
        return draft.publish()

    def compact(self, table: Table, max_folders: int = 8) -> Version:
        """Compact partitions that span more than `max_folders` folders, such as after streaming appends."""
        draft = self.draft()
        active_folders = set(map(_parent_folder, draft.folders[table.name]))
        folder_counts = Counter(
            tuple(re.findall("=([^/]*)", folder)[1:]) for folder in active_folders
        )
        fragmented_partitions = [
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        ]
        if fragmented_partitions:
            draft.replace_partitions(
                table,
                draft.scan_table(table, fragmented_partitions),
                fragmented_partitions,
            )
        return draft.publish()

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List paths unreferenced by the last `keep_versions` versions: old data and orphans from failed jobs.

        Deleting them is left to the operator, who should do so only while no job is writing to the store.
        """
        retained_versions = [
            self.version(number) for number in self.version_numbers()[-keep_versions:]
        ]
        used = {
            folder
            for version in retained_versions
            for folders in version.folders.values()
            for folder in folders
        }
        used_ancestors = {
            str(parent) for folder in used for parent in PurePosixPath(folder).parents
        }
        unused, pending = [], self.root.glob("*/write=*")
        while pending:
            folder = pending.pop()
            if folder in used_ancestors:
                pending += self.root.glob(f"{folder}/{{*=*,part-*}}")
            elif folder not in used:
                unused.append(self.root.path(folder))
        return sorted(unused)


def _sort_within_partitions(
    df: DataFrame, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Sort each Spark partition by the table's declared sort order, then by Z-order if `interleave` is set."""
    if not table.interleave:
        return (
            df.sortWithinPartitions(*folders, *table.sort_by) if table.sort_by else df
        )

    def to_uint32(field: Field) -> Column:
        name = f"`{field.name}`"
        value = (
            f"conv(rpad(hex({name}), 6, '0'), 16, 10)"
            if field.type == "string"
            else name
        )
        return expr(f"CAST({value} AS BIGINT) & {2**32 - 1}")

    z_columns = dict(
        zip(
            ("_one", "_other"),
            map(to_uint32, table.pick(*table.interleave)),
            strict=True,
        )
    )
    df = df.withColumns(z_columns)
    for shift, mask in _BIT_SPACING.items():
        df = df.withColumns(
            {
                name: expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
                for name in z_columns
            }
        )
    df = df.withColumn("_curve", expr("shiftleft(_one, 1) | _other")).drop(*z_columns)
    return df.sortWithinPartitions(*folders, *table.sort_by, "_curve").drop("_curve")


def _parent_folder(path: str) -> str:
    return path.partition("/part-")[0]


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _partition_path(table: Table, values: Sequence[object]) -> str:
    return "".join(
        f"/{column}={value}"
        for column, value in zip(table.partition_by, values, strict=True)
    )
