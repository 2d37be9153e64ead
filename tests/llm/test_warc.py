"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.compare import assert_matches_sql
from tests.llm.made_up import collect_by_id, random_text, table
from tillhouse.llm.batches import CHUNK_BYTES, as_arrow_schema
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.sql import ARCHIVED_PAGES_SQL
from tillhouse.llm.warc import (
    MAX_READ_BYTES,
    RECORD_COLUMNS,
    WarcCollection,
    _read_record_batches,
    coalesce_ranges,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HTML = {
    **{1: None, 2: "", 3: "x" * 99, 4: "x" * 99, 7: "é" * 50, 0: "é" * 50, 5: "é" * 50},
    **{
        8: "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        9: random_text("long", 300_000),
    },
    **{page_id: random_text(page_id, 200) for page_id in range(10, 70)},
}
URLS = {
    1: None,
    2: "",
    3: "http://example.test/a b\r\nWARC-Type: forged",
    4: "http://example.test/é",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "with blank"
    rows = [
        (page_id, URLS.get(page_id, f"http://example.test/{page_id}"), html)
        for page_id, html in HTML.items()
    ]
    pages = table(spark, [*rows, *rows[:6], (None, "no id", "x")], PAGES_SCHEMA)
    WarcCollection(spark, str(folder)).write(
        pages, datetime(2021, 2, 3, tzinfo=UTC), archive_bytes=10_000
    )
    return folder


def test_pages_round_trip(spark, folder):
    collection = WarcCollection(spark, str(folder))
    pages = collect_by_id(collection.read_pages(collection.index()))
    assert {page_id: row.payload for page_id, row in pages.items()} == {
        page_id: (html or "").encode() for page_id, html in HTML.items()
    }
    assert all(
        row.payload_digest == hashlib.sha256(row.payload).hexdigest()
        for row in pages.values()
    )
    assert {
        page_id: row.refers_to
        for page_id, row in pages.items()
        if row.record_type == "revisit"
    } == {5: 0, 7: 0}
    expected_urls = [
        "urn:page:1",
        "urn:page:2",
        "http://example.test/a%20b%0D%0AWARC-Type:%20forged",
        URLS[4],
    ]
    assert [pages[page_id].url for page_id in URLS] == expected_urls


def test_filtered_read_resolves_revisit_payload(spark, folder):
    collection = WarcCollection(spark, str(folder))
    pages = collect_by_id(
        collection.read_pages(collection.index().filter("page_id IN (7, 20)"))
    )
    assert {page_id: row.payload.decode() for page_id, row in pages.items()} == {
        7: HTML[7],
        20: HTML[20],
    }


def test_archives_can_be_read_sequentially_without_index(folder):
    archives = list(folder.glob("archives/*.warc.gz"))
    headers = []
    for archive in archives:
        data = gzip.decompress(archive.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            data = data[length + 4 :]
            headers.append(fields)
    types = {header["WARC-Record-ID"]: header["WARC-Type"] for header in headers}
    assert len(archives) > 5 and len(types) == len(HTML) + len(archives)
    assert [
        types[header["WARC-Refers-To"]]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == ["response"] * 2
    assert {header["WARC-Date"] for header in headers} == {"2021-02-03T00:00:00Z"}


def test_coalesces_nearby_byte_ranges():
    ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 10),
        ("a", 51, 200),
        ("b", 251, 10),
    ]
    entries = [
        dict(zip(("archive", "offset", "length"), byte_range)) for byte_range in ranges
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_read=100)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41],
        [51],
        [251],
    ]


def test_highly_compressed_read_yields_bounded_batches(spark, tmp_path):
    rows = [(page_id, "url", f"{page_id:>500000}") for page_id in range(40)]
    collection = WarcCollection(spark, str(tmp_path))
    collection.write(table(spark, rows, PAGES_SCHEMA).coalesce(1))
    entries = collection.index().toArrow().sort_by("offset")
    assert sum(entries["length"].to_pylist()) < MAX_READ_BYTES
    uri = (tmp_path / "archives").as_uri()
    schema = as_arrow_schema(RECORD_COLUMNS)
    batches = list(
        _read_record_batches(entries.to_batches(), uri, schema, 0, MAX_READ_BYTES)
    )
    assert max(batch.nbytes for batch in batches) < 2 * CHUNK_BYTES
    records = [record for batch in batches for record in batch.to_pylist()]
    assert (
        sorted(
            (record["page_id"], record["url"], record["payload"].decode())
            for record in records
        )
        == rows
    )


def test_corrupt_record_fails_only_reads_that_include_it(spark, tmp_path):
    collection = WarcCollection(spark, str(tmp_path))
    collection.write(
        table(
            spark,
            [(page_id, "url", random_text(page_id, 50)) for page_id in range(2)],
            PAGES_SCHEMA,
        ).coalesce(1)
    )
    entry = collect_by_id(collection.index())[1]
    archive = tmp_path / "archives" / entry.archive
    # Corrupt one record and simulate a partial file left behind by a failed task.
    data = bytearray(archive.read_bytes())
    data[entry.offset + entry.length // 2] ^= 1
    archive.write_bytes(data)
    (tmp_path / "archives" / "leftover.warc.gz").write_bytes(data[:50])
    assert (
        collection.read_records(collection.index().filter("page_id = 0")).count() == 1
    )
    with pytest.raises(PythonException):
        collection.read_records(collection.index()).collect()


def test_empty_input_creates_empty_collection_that_rejects_overwrite(spark, tmp_path):
    collection = WarcCollection(spark, str(tmp_path))
    pages = table(spark, [], PAGES_SCHEMA)
    collection.write(pages)
    assert collection.read_pages(collection.index()).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        collection.write(pages)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), sample_dir, ARCHIVED_PAGES_SQL
    )
