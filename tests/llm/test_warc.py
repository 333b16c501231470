"""All addresses and pages here are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, collect_list, lit, spark_partition_id

from flightloom.llm.task_files import repartition_for_reads
from flightloom.llm.urls import url_key
from flightloom.llm.warc import WebArchive
from tests.llm.corpus import (
    with_conflicting_columns,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (
            i,
            f"https://site{i % 7}.example.com/{i}",
            f"<p>{generate_text(i, 30, 'fr')}</p>",
        )
        for i in range(60)
    ),
    *(
        (100 + i, "https://busy.example.org/", f"<p>version {i % 20}</p>")
        for i in range(60)
    ),
    (
        200,
        "http://odd.example.net/a b\r\nWARC-Type: forged/é",
        "\r\n\r\nWARC/1.1\r\n\x00",
    ),
    (201, "https://example.net.example.org:8080", "\r\n\r\nWARC/1.1\r\n\x00"),
    *[(202, None, None)] * 2,
    (203, "", ""),
    (None, "https://example.net/nameless", "<p>version 3</p>"),
    (None, "https://example.network/alone", "<p>alone</p>"),
    (204, "https://example.net/long", generate_text(1, 400_000)),
]


def expected_record(page_id: int | None, html: str | None) -> tuple:
    payload = (html or "").encode()
    canonical_id = min(
        (
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        ),
        default=None,
    )
    type_and_reference = (
        ("response", None)
        if canonical_id in (None, page_id)
        else ("revisit", canonical_id)
    )
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        *type_and_reference,
    )


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    pages_df = with_conflicting_columns(table(spark, PAGES, SCHEMA), "payload")
    WebArchive(spark, str(archive_dir)).write(
        pages_df, max_file_bytes=5000, block_lines=4
    )
    return archive_dir


def test_every_page_round_trips_exactly_once(spark, location):
    archive = WebArchive(spark, str(location))
    captures_df = archive.index.lookup(table(spark, PAGES, SCHEMA))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert collect_sorted_tuples(
        archive.read_records(captures_df), *columns
    ) == sort_rows(expected_record(p[0], p[2]) for p in PAGES)
    fetched_pages = collect_sorted_tuples(
        archive.fetch_pages(captures_df), "page_id", "url", "html"
    )
    assert fetched_pages == sort_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


def test_writes_standard_warc_files_and_sorted_cdx_index(location):
    record_types = []
    for file in location.glob("archives/*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Record-ID: <urn:uuid:" in header
            )
            record_types += re.findall(rb"\nWARC-Type: (\w+)", header)
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert data[length : length + 4] == b"\r\n\r\n"
            data = data[length + 4 :]
    assert record_types.count(b"warcinfo") > 8 and len(
        record_types
    ) - record_types.count(b"warcinfo") == len(PAGES)

    parts = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in location.glob("index/*.cdx.gz")
    ]
    keys = sum(sorted([line.split(b" ")[0] for line in part] for part in parts), [])
    assert len(keys) == len(PAGES) and keys == sorted(keys)


def test_lookup_prunes_non_matching_index_blocks(spark, location, tmp_path):
    archive_copy = shutil.copytree(location, tmp_path / "copy")
    # Deliberately corrupt every block that contains only example.com keys, so reading one would fail.
    for block_index_path in archive_copy.glob("index/*.idx"):
        with block_index_path.with_suffix("").open("r+b") as cdx_file:
            for _, last_key, offset, length in json.loads(block_index_path.read_text()):
                if last_key.startswith("com,"):
                    cdx_file.seek(offset)
                    cdx_file.write(bytes(length))
    index = WebArchive(spark, str(archive_copy)).index
    urls_df = table(
        spark,
        [("HTTP://www.busy.example.org:80#top",), ("https://absent.example.org/",)],
        "url string",
    )
    assert index.lookup(urls_df).count() == 60
    domain_captures_df = index.lookup_domains(
        table(spark, [("example.net",), ("odd.example.net",)], "domain string")
    )
    assert collect_sorted_tuples(domain_captures_df, "url") == sort_rows(
        (PAGES[i][1],) for i in (120, 125, 127)
    )


def test_read_partitions_are_sized_by_record_bytes_not_index_entry_size(spark):
    offsets_df = spark.range(8192).select(
        lit("one large file").alias("file"), (col("id") * 2**18).alias("offset")
    )
    partitions = (
        repartition_for_reads(offsets_df)
        .groupBy(spark_partition_id())
        .agg(collect_list("offset"))
        .collect()
    )
    assert sum(len(offsets) for _, offsets in partitions) == 8192
    assert all(
        offsets == sorted(offsets) and len(offsets) * 2**18 < 64 * 2**20
        for _, offsets in partitions
    )


def test_url_keys(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.com.:443/A?b=2&a=1#top": "com,example,blog)/a?a=1&b=2",
        "example.com:8080": "com,example:8080)/",
        "http://[::1]/a b": "[::1])/a%20b",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_empty_archive_returns_no_records_and_rejects_overwrite(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.write(table(spark, [], SCHEMA))
    assert (
        archive.read_records(
            archive.index.lookup(table(spark, PAGES[:2], SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        archive.write(table(spark, [], SCHEMA))
