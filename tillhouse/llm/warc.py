"""WARC 1.1 archives with indexed random access.

Each record is a separate gzip member, and its archive, offset, length, URL and payload digest are
added to a Parquet index as it is written. Readers select index rows; tasks sort them by offset and
fetch nearby records with a single byte-range read. Archives are never scanned.

Each task attempt writes archives under new names, and Spark commits the index rows of only one
attempt. A lost executor can therefore leave an orphaned file, but never an incorrect or duplicate record.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sha2

from tillhouse.llm.batches import (
    CHUNK_BYTES,
    as_arrow_schema,
    limit_arrow_batch_size,
    chunks,
)
from tillhouse.llm.corpus import build_id_lookup, deduplicate_by_key
from tillhouse.operators.joins import skew_aware_join, semi_join
from tillhouse.session import shuffle_partitions
from tillhouse.storage.filesystem import qualified_uri
from tillhouse.storage.scratch import materialize

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1024**3
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 2 * 1024**2

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMMON_COLUMNS = "page_id long, url string, record_type string, refers_to long, payload_digest string"
INDEX_COLUMNS = f"{_COMMON_COLUMNS}, archive string, offset long, length long"
RECORD_COLUMNS = f"{_COMMON_COLUMNS}, payload binary"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _encode_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP_WBITS
    )


def _encode_page_record(page: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(crawl_id, str(page_id)).urn}>"

    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    payload = page["payload"]
    ref_id = page["refers_to"]
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if ref_id is None:
        return _encode_gzip_member(headers, http_head + payload)
    revisit = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(ref_id),
        "Refers-To-Page-ID": ref_id,
    }
    return _encode_gzip_member(headers | revisit, http_head)


def _parse_gzip_member(member: bytes) -> dict:
    """Parse one WARC record. Raises if the gzip checksum fails or the block does not match its declared length."""
    raw_headers, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError(
            "the index points at something other than one whole WARC record"
        )
    return {
        "page_id": int(headers["Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": (
            int(headers["Refers-To-Page-ID"])
            if headers["WARC-Type"] == "revisit"
            else None
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2],
    }


def _write_archives(
    pages: Iterator[dict], uri: str, crawl_id: uuid.UUID, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write pages and yield their index entries, rolling over to a new archive after ``archive_bytes``."""
    filesystem, directory = _resolve_filesystem(uri)
    while first_page := next(pages, None):
        archive_id = uuid.uuid4()
        name = f"{archive_id.hex}.warc.gz"
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{archive_id.urn}>",
            "WARC-Date": date,
        }
        warcinfo |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(
            f"{directory}/{name}", compression=None, buffer_size=1024**2
        ) as archive:
            offset = archive.write(
                _encode_gzip_member(
                    warcinfo, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
                )
            )
            for page in chain([first_page], pages):
                page["url"] = _UNSAFE_IN_HEADER.sub(
                    lambda match: quote(match[0]), page["url"]
                )
                length = archive.write(_encode_page_record(page, crawl_id, date))
                yield {
                    **page,
                    "payload": None,
                    "archive": name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= archive_bytes:
                    break


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group index entries, sorted by archive and offset, so that each group needs a single byte-range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["archive"] != group[0]["archive"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _fetch_records(
    entries: Iterable[dict], uri: str, max_gap: int, max_read: int
) -> Iterator[dict]:
    filesystem, directory = _resolve_filesystem(uri)
    for group in coalesce_ranges(entries, max_gap, max_read):
        start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
        with filesystem.open_input_file(
            f"{directory}/{group[0]['archive']}"
        ) as archive:
            data = memoryview(archive.read_at(end - start, start))
        yield from (
            _parse_gzip_member(data[entry["offset"] - start :][: entry["length"]])
            for entry in group
        )


def _read_record_batches(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    schema: pa.Schema,
    max_gap: int,
    max_read: int,
) -> Iterator:
    """Yield record batches sized by uncompressed bytes, since a single read can expand a thousandfold."""
    records, batch_bytes = [], 0
    for record in _fetch_records(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        uri,
        max_gap,
        max_read,
    ):
        records.append(record)
        batch_bytes += (
            len(record["payload"]) + len(record["url"]) + len(record["payload_digest"])
        )
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, schema)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` of each duplicate payload, with the lowest id sharing that payload as ``refers_to``."""
    digests = materialize(
        pages.filter(F.length("payload") >= min_bytes).select(
            "page_id", "payload_digest"
        )
    )
    groups = digests.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("pages")
    )
    duplicates = skew_aware_join(
        digests, groups.filter("pages > 1"), ["payload_digest"]
    )
    return duplicates.filter("page_id != refers_to").select("page_id", "refers_to")


class WarcCollection:
    """A folder with ``archives/*.warc.gz`` and their ``index``, on storage that Spark and pyarrow both reach."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self._index_path = f"{base_path.rstrip('/')}/index"
        self._archives_uri = qualified_uri(spark, f"{base_path.rstrip('/')}/archives")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        archive_bytes: int = ARCHIVE_BYTES,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. Fails if the index already exists.

        The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the lowest id is stored as a response and the rest as revisits.
        A null or empty URL becomes ``urn:page:<id>``; spaces and control characters in URLs are percent-encoded.

        Rows with a null ``page_id`` are dropped, and the rest are deduplicated by ``page_id``. Other columns
        are ignored, and empty input produces an empty index.
        """
        normalised = deduplicate_by_key(
            pages.select("page_id", "url", "html"), "page_id", "html"
        ).selectExpr(
            "bigint(page_id) AS page_id",
            "make_valid_utf8(coalesce(nullif(string(url), ''), concat('urn:page:', page_id))) AS url",
            "binary(coalesce(string(html), '')) AS payload",
        )
        normalised = normalised.withColumn("payload_digest", sha2("payload", 256))
        records = normalised.join(
            build_id_lookup(_find_revisits(normalised, min_revisit_bytes)),
            "page_id",
            "left",
        )
        records = records.withColumn(
            "record_type", expr("if(refers_to IS NULL, 'response', 'revisit')")
        )

        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        uri = self._archives_uri
        crawl_id = uuid.uuid4()
        schema = as_arrow_schema(INDEX_COLUMNS)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(
                chunk.to_pylist() for chunk in chunks(batches, "payload")
            )
            entries = _write_archives(rows, uri, crawl_id, date, archive_bytes)
            while entry_batch := list(islice(entries, 4096)):
                yield pa.RecordBatch.from_pylist(entry_batch, schema)

        limit_arrow_batch_size(self.spark)
        records.mapInArrow(write_partition, INDEX_COLUMNS).write.parquet(
            self._index_path
        )

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_COLUMNS).parquet(self._index_path)

    def read_records(
        self,
        index_df: DataFrame,
        max_gap: int = MAX_GAP_BYTES,
        max_read: int = MAX_READ_BYTES,
    ) -> DataFrame:
        """Read the records referenced by the given index rows as stored, so revisit records have an empty payload.

        Each read spans at most ``max_read`` bytes, or one larger record, with no gap over ``max_gap`` bytes.
        Work is partitioned into ``max_read``-byte ranges, so many tasks read a large archive in parallel.
        """
        ranges = index_df.select("archive", "offset", "length")
        partitioned = ranges.repartition(
            shuffle_partitions(self.spark), "archive", expr(f"offset div {max_read}")
        )
        schema = as_arrow_schema(RECORD_COLUMNS)
        reader = partial(
            _read_record_batches,
            uri=self._archives_uri,
            schema=schema,
            max_gap=max_gap,
            max_read=max_read,
        )
        return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
            reader, RECORD_COLUMNS
        )

    def read_pages(self, index_df: DataFrame) -> DataFrame:
        """Like ``read_records``, but resolve revisit payloads from their responses, which need not be in ``index_df``."""
        responses = index_df.filter("refers_to IS NULL")
        revisits = index_df.filter("refers_to IS NOT NULL")
        originals = semi_join(
            self.index(), revisits.selectExpr("refers_to AS page_id"), ["page_id"]
        )
        payloads = self.read_records(originals).selectExpr(
            "page_id AS refers_to", "payload"
        )
        # Hint a sort-merge join: Spark estimates the payloads' size from the index rows and might broadcast them.
        resolved = skew_aware_join(
            self.read_records(revisits).drop("payload"),
            payloads.hint("merge"),
            ["refers_to"],
        )
        return self.read_records(responses).unionByName(resolved)
