"""A two-level index of the captures in a set of web archives.

Captures are sorted by `url_key` and written as CDXJ lines in gzip blocks. A sparse block index stores the first
and last key of each block. A lookup binary-searches the block index and then reads only the byte ranges of the
blocks that can match. Blocks and block index are range-partitioned into parts for parallel writes and lookups:

    <location>/index/<name>.cdx.gz        the blocks for one key range
    <location>/index/<name>.cdx.gz.idx    their block index
    <location>/parts/                     the key range of each part; writing this table commits the index
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, explode, lit

from flightloom.llm.frames import named
from flightloom.llm.task_files import Row, TaskFolder, repartition_for_reads, map_rows
from flightloom.llm.urls import reversed_host, url_key
from flightloom.sources.files import Folder

CAPTURE_SCHEMA = "key string, timestamp string, url string, record_type string, digest string, file string, offset long, length long"

# Cap the part count because the part list is sent to every lookup task. Past the cap, parts get larger instead.
MAX_PARTS = 1 << 16

_CAPTURES_PER_PART = 2_000_000
_PART_SCHEMA = "first_key string, last_key string, file string"


class CaptureIndex:
    """Writes and queries the capture index stored at `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)

    def exists(self) -> bool:
        return self.folder.exists("parts/_SUCCESS")

    def write(self, captures: DataFrame, block_lines: int = 1000) -> None:
        """Build the index from rows matching `CAPTURE_SCHEMA`.

        `captures` is scanned three times, so it should be materialized. One key may span many blocks and parts.
        """
        num_parts = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(captures.count() / _CAPTURES_PER_PART),
        )
        sort_columns = ["key", "timestamp", "file", "offset"]
        sorted_captures = captures.repartitionByRange(
            min(num_parts, MAX_PARTS), *sort_columns
        ).sortWithinPartitions(*sort_columns)
        parts = map_rows(
            sorted_captures,
            partial(_write_part, self.folder.uri, block_lines),
            _PART_SCHEMA,
        )
        parts.write.parquet(self.folder.path("parts"))

    def lookup(self, urls: DataFrame, column: str = "url") -> DataFrame:
        """Return the captures matching any URL's key, once each. A null URL matches captures with no URL."""
        key = url_key(named(column))
        return self._search(urls.select(key.alias("low"), key.alias("high")))

    def lookup_domains(self, domains: DataFrame, column: str = "domain") -> DataFrame:
        """Return the captures from the given domains and their subdomains, once each."""
        prefixes = array(
            *(
                concat(reversed_host(named(column)), lit(delimiter))
                for delimiter in "),:"
            )
        )
        lower_bounds = domains.select(explode(prefixes).alias("low"))
        return self._search(
            lower_bounds.withColumn("high", concat("low", lit("\U0010ffff")))
        )

    def _search(self, ranges: DataFrame) -> DataFrame:
        """Return the captures whose key is in any [`low`, `high`] range. Each required block is read by one task."""
        parts_df = self.spark.read.schema(_PART_SCHEMA).parquet(
            self.folder.path("parts")
        )
        parts = sorted(map(tuple, parts_df.collect()))
        ranges = ranges.distinct().repartitionByRange("low").sortWithinPartitions("low")
        find_blocks = partial(_find_blocks, self.folder.uri, parts)
        blocks = map_rows(
            ranges,
            find_blocks,
            "file string, offset long, length long, low string, high string",
        )
        return map_rows(
            repartition_for_reads(blocks),
            partial(_read_blocks, self.folder.uri),
            CAPTURE_SCHEMA,
        )


def _write_part(uri: str, block_lines: int, captures: Iterator[Row]) -> Iterator[Row]:
    blocks = iter(lambda: list(islice(captures, block_lines)), [])
    first_block = next(blocks, None)
    if first_block is None:
        return
    folder, block_index = TaskFolder(uri), []
    with folder.new_file("index", ".cdx.gz") as part:
        for block in chain([first_block], blocks):
            byte_range = part.append("".join(map(_format_index_line, block)).encode())
            block_index.append(
                (
                    block[0]["key"],
                    block[-1]["key"],
                    byte_range["offset"],
                    byte_range["length"],
                )
            )
    with folder.create(f"{part.name}.idx") as stream:
        stream.write(json.dumps(block_index).encode())
    yield {
        "first_key": block_index[0][0],
        "last_key": block_index[-1][1],
        "file": part.name,
    }


def _format_index_line(capture: Row) -> str:
    fields = {
        name: value
        for name, value in capture.items()
        if name not in ("key", "timestamp")
    }
    return f"{capture['key']} {capture['timestamp']} {json.dumps(fields)}\n"


def _find_overlapping(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted (first key, last key, ...) entries for those that overlap [`low`, `high`]."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]


def _find_blocks(uri: str, parts: list[tuple], ranges: Iterator[Row]) -> Iterator[Row]:
    folder = TaskFolder(uri)

    @lru_cache(maxsize=4)
    def load_block_index(file: str) -> list[list]:
        return json.loads(folder.read(f"{file}.idx"))

    for key_range in ranges:
        for _, _, file in _find_overlapping(parts, **key_range):
            for _, _, offset, length in _find_overlapping(
                load_block_index(file), **key_range
            ):
                yield {"file": file, "offset": offset, "length": length, **key_range}


def _read_blocks(uri: str, requests: Iterator[Row]) -> Iterator[Row]:
    for block, block_requests in groupby(
        TaskFolder(uri).read_members(requests), itemgetter(1)
    ):
        lines = [line.split(" ", 2) for line in block.decode().split("\n")[:-1]]
        keys = [line[0] for line in lines]
        matched_indices = set()
        for request, _ in block_requests:
            matched_indices.update(
                range(
                    bisect_left(keys, request["low"]),
                    bisect_right(keys, request["high"]),
                )
            )
        for key, timestamp, fields in map(lines.__getitem__, sorted(matched_indices)):
            yield {"key": key, "timestamp": timestamp, **json.loads(fields)}
