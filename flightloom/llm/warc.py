"""Write web pages to WARC 1.1 files and read them back through a capture index.

Each record is a separate gzip member, so it can be read by byte range. Tasks write to unique file names, and
only files listed in the index are part of the archive, so an executor failure can't corrupt it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, sha2, struct, unhex

from flightloom.llm.capture_index import CAPTURE_SCHEMA, CaptureIndex
from flightloom.llm.frames import Workspace, named, text_of
from flightloom.llm.task_files import Row, TaskFolder, repartition_for_reads, map_rows
from flightloom.llm.urls import url_key
from flightloom.session import materialize

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string"
)

# The standard WARC profile URI for a revisit record with an identical payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:blank"


class WebArchive:
    """A set of WARC files under `location`, with their capture `index`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.index = CaptureIndex(spark, location)

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        max_file_bytes: int = 1 << 30,
        block_lines: int = 1000,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> None:
        """Write and index one record per row, with the UTF-8 HTML as its payload. Fails if the archive exists.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest integer id
        is written as a response and the others as revisits. Null ids sort last, and rows tied for the smallest id
        are all responses. Null HTML is treated as empty, pages without a URL are still archived, and empty input
        produces an empty archive. `captured_at` defaults to the current time.
        """
        if self.index.exists():
            raise FileExistsError(self.index.folder.location)
        payload = text_of(html_column).cast("binary")
        pages = pages.select(
            named(id_column).cast("bigint").alias("page_id"),
            named(url_column).cast("string").alias("url"),
            payload.alias("payload"),
            # Deduplicate on SHA-256. WARC readers expect SHA-1 digests, but SHA-1 collisions can be crafted.
            unhex(sha2(payload, 256)).alias("content"),
        )
        capture_time = (captured_at or datetime.now()).astimezone(UTC)
        with Workspace(pages.sparkSession) as workspace:
            first_page = F.min(struct(isnull("page_id"), "page_id", "url")).alias(
                "first"
            )
            by_content = pages.where(length("payload") >= min_revisit_bytes).groupBy(
                "content"
            )
            duplicates = by_content.agg(first_page, count("*").alias("copies")).where(
                "copies > 1"
            )
            originals = duplicates.select("content", "first.page_id", "first.url")
            originals = workspace.table(
                originals.toDF("content", "original_id", "original_url")
            )
            records = pages.join(originals, "content", "left").withColumn(
                "key", url_key(col("url"))
            )
            writer = partial(
                _write_files, self.index.folder.uri, capture_time, max_file_bytes
            )
            self.index.write(
                workspace.table(
                    map_rows(records.drop("content"), writer, CAPTURE_SCHEMA)
                ),
                block_lines,
            )

    def read_records(self, captures: DataFrame) -> DataFrame:
        """Read each indexed capture by byte range into a `RECORD_SCHEMA` row, verifying response digests.

        A revisit has a null `payload`, but carries the original's size, digest and page id (`refers_to`).
        """
        byte_ranges = repartition_for_reads(
            captures.select("url", "file", "offset", "length")
        )
        return map_rows(
            byte_ranges, partial(_read_records, self.index.folder.uri), RECORD_SCHEMA
        )

    def fetch_pages(self, captures: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `html` for each capture, resolving revisits to the original response's HTML."""
        records = materialize(self.read_records(captures))
        revisits = records.where("record_type = 'revisit'").drop("payload")
        originals = self.read_records(
            self.index.lookup(revisits, "refers_to_url")
        ).where("record_type = 'response'")
        keys = ["refers_to", "payload_digest"]
        originals = materialize(
            originals.selectExpr(
                "page_id AS refers_to", keys[1], "payload"
            ).dropDuplicates(keys)
        )
        resolved = records.where("record_type = 'response'").unionByName(
            revisits.join(originals, keys, "left")
        )
        return resolved.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )


def _write_files(
    uri: str, moment: datetime, max_file_bytes: int, pages: Iterator[Row]
) -> Iterator[Row]:
    folder = TaskFolder(uri)
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    for first_page in pages:
        with folder.new_file("archives", ".warc.gz") as file:
            info_fields = {
                "WARC-Filename": file.name.rpartition("/")[2],
                "Content-Type": "application/warc-fields",
            }
            file.append(
                _build_record(
                    "warcinfo", date, info_fields, b"format: WARC File Format 1.1\r\n"
                )
            )
            for page in chain([first_page], pages):
                record_type, digest, record = _build_page_record(page, date)
                capture = {
                    "key": page["key"],
                    "timestamp": timestamp,
                    "url": page["url"],
                    "record_type": record_type,
                }
                yield {**capture, "digest": digest, **file.append(record)}
                if file.size >= max_file_bytes:
                    break


def _build_page_record(page: Row, date: str) -> tuple[str, str, bytes]:
    """Return the record type, payload digest and serialized WARC record for a page."""
    payload = page["payload"]
    digest = _digest(page["payload"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] in (None, page["page_id"]):
        return (
            "response",
            digest,
            _build_record("response", date, fields, http.encode() + payload),
        )
    fields |= {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["original_id"],
        # URI encoding is lossy for malformed URLs, so also store the exact URL for index lookups.
        "WARC-Refers-To-Address": page["original_url"] and quote(page["original_url"]),
    }
    return "revisit", digest, _build_record("revisit", date, fields, http.encode())


def _build_record(
    record_type: str, date: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    fields = {**required_fields, **fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _read_records(uri: str, places: Iterator[Row]) -> Iterator[Row]:
    for capture, record in TaskFolder(uri).read_members(places):
        fields, body = _split_header(record)
        http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        is_response = fields["WARC-Type"] == "response"
        if is_response and _digest(payload) != digest:
            raise ValueError(
                f"The record at byte {capture['offset']} of {capture['file']} doesn't match its digest"
            )
        page_id, refers_to = (
            fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        encoded_url = fields.get("WARC-Refers-To-Address")
        yield {
            "page_id": page_id and int(page_id),
            "url": capture["url"],
            "record_type": fields["WARC-Type"],
            "payload": payload if is_response else None,
            "payload_bytes": (
                len(payload) if is_response else int(http_headers["Content-Length"])
            ),
            "payload_digest": digest,
            "refers_to": refers_to and int(refers_to),
            "refers_to_url": encoded_url and unquote(encoded_url),
        }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return re.sub(r"[^!-~]+", lambda match: quote(match[0]), url) if url else _NO_URL
