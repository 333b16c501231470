"""Read and write multi-member gzip files from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightloom.session import materialize

Row = dict[str, Any]

_GZIP_WBITS = 31
_BATCH_ROWS, _BATCH_BYTES = 2048, 4 << 20
# Coalesce reads of members within this gap into one request, up to a size limit.
_GAP_BYTES, _READ_BYTES = 64 << 10, 4 << 20
# Members that start in the same fixed-size block of a file are read by the same task.
_STRETCH_BITS, _TASK_BYTES = 18, 32 << 20


class TaskFolder:
    """Task-side access to a directory through an Arrow filesystem: local, HDFS, S3, GCS or Azure."""

    def __init__(self, uri: str) -> None:
        self._system, self._root = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )

    def create(self, name: str) -> pa.NativeFile:
        path = f"{self._root}/{name}"
        self._system.create_dir(path.rpartition("/")[0])
        return self._system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    @contextmanager
    def new_file(self, directory: str, suffix: str) -> Iterator[GzipMemberWriter]:
        """Open a file with a name unique across task attempts. Output from failed attempts is never listed."""
        name = f"{directory}/{uuid.uuid4().hex}{suffix}"
        with self.create(name) as stream:
            yield GzipMemberWriter(name, stream)

    def read(self, name: str) -> bytes:
        with self._system.open_input_file(f"{self._root}/{name}") as file:
            return file.read()

    def read_members(self, locations: Iterable[Row]) -> Iterator[tuple[Row, bytes]]:
        """Yield each location with its decompressed member. Input must be sorted by `file`, `offset` and `length`."""
        for name, file_locations in groupby(locations, lambda loc: loc["file"]):
            with self._system.open_input_file(f"{self._root}/{name}") as file:
                for group in _group_nearby_reads(file_locations):
                    start = group[0]["offset"]
                    data = file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                    for (offset, length), refs in groupby(
                        group, lambda loc: (loc["offset"] - start, loc["length"])
                    ):
                        content = zlib.decompress(
                            data[offset : offset + length], _GZIP_WBITS
                        )
                        yield from ((loc, content) for loc in refs)


class GzipMemberWriter:
    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self.name = name
        self.size = 0
        self._stream = stream

    def append(self, content: bytes) -> Row:
        """Write `content` as a separate gzip member and return its `file`, `offset` and `length`."""
        offset = self.size
        self.size += self._stream.write(zlib.compress(content, 5, _GZIP_WBITS))
        return {"file": self.name, "offset": offset, "length": self.size - offset}


def repartition_for_reads(locations: DataFrame) -> DataFrame:
    """Repartition rows by file block and sort each partition by `file` and `offset`, as `read_members` requires.

    Spark would size partitions from these rows, which are much smaller than the data they reference. The partition
    count is therefore based on the file blocks that need to be read.
    """
    locations = materialize(locations)
    block_key = xxhash64("file", shiftright("offset", _STRETCH_BITS))
    scan_bytes = (
        locations.select(approx_count_distinct(block_key)).first()[0] << _STRETCH_BITS
    )
    num_partitions = max(
        locations.sparkSession.sparkContext.defaultParallelism,
        math.ceil(scan_bytes / _TASK_BYTES),
    )
    return locations.repartition(num_partitions, block_key).sortWithinPartitions(
        "file", "offset"
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[Row]], Iterable[Row]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(
            transform(_batches_to_rows(batches)), arrow_schema
        ),
        schema,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _rows_to_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of bounded size, even when they contain large binary values."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if len(buffer) == _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _group_nearby_reads(locations: Iterable[Row]) -> Iterator[list[Row]]:
    group: list[Row] = []
    for loc in locations:
        if group and (
            loc["offset"] - group[-1]["offset"] - group[-1]["length"] > _GAP_BYTES
            or loc["offset"] - group[0]["offset"] > _READ_BYTES
            or len(group) == _BATCH_ROWS
        ):
            yield group
            group = []
        group.append(loc)
    if group:
        yield group
