"""Reads and writes WARC 1.1 archives, deduplicating payloads on write.

Each record is written as a separate gzip member so that an index can support random access.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import chain, islice
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    replace,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gigsheet.llm.arrays import Batches, chunks
from gigsheet.llm.files import create_part_file, open_for_reading
from gigsheet.operators.joins import lookup
from gigsheet.operators.sieve import prefiltered_lookup
from gigsheet.sources.commits import publish_table
from gigsheet.sources.folders import Folder
from gigsheet.sources.scratch import materialized

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_WARC_DATE = "1970-01-01T00:00:00Z"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 14
_RECORDS_PER_BATCH = 256


def _head(first_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _get_record_identifiers(
    capture: Mapping[str, Any], digest: str
) -> tuple[str, str, str]:
    """Return the record id, target URI and date of a capture."""
    uri = quote(capture["url"] or b"about:blank", safe=punctuation)
    name = f"{capture['page_id']} {uri} {capture['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri, capture["date"]


def _format_record(page: Mapping[str, Any]) -> bytes:
    capture = page["capture"]
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    digest = base64.b32encode(page["digest"]).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (b"" if is_revisit else payload)
    record_id, uri, date = _get_record_identifiers(capture, digest)
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        record_id, uri, date = _get_record_identifiers(original, digest)
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _head("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _write_archives(folder_uri: str, archive_bytes: int, batches: Batches) -> Batches:
    pages = (page for chunk in chunks(batches, "payload") for page in chunk.to_pylist())
    for first_page in pages:
        path, archive = create_part_file(folder_uri, ".warc.gz")
        entry = {"path": path, "n_records": 0, "n_bytes": 0}
        with archive:
            for page in chain([first_page], pages):
                entry["n_bytes"] += archive.write(
                    zlib.compress(_format_record(page), 3, _GZIP_WBITS)
                )
                entry["n_records"] += 1
                if entry["n_bytes"] >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist([entry])


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 28,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return ``(path, n_records, n_bytes)``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisit records. All rows with that id are responses, and a page with a null
    id is never the target of a revisit.

    A null or empty URL becomes ``about:blank``. ``time_column`` holds timezone-naive UTC
    timestamps; missing ones default to the Unix epoch. Payloads are never split or truncated, even
    if an archive then exceeds ``archive_bytes``. Other columns are ignored.

    The returned manifest is published to ``folder/manifest`` and is empty for an empty input. Only
    the archives it lists are complete.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    timestamp = col(time_column) if time_column else lit(None)
    iso_datetime = replace(left(timestamp.cast("string"), lit(19)), lit(" "), lit("T"))
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        coalesce(concat(iso_datetime, lit("Z")), lit(_DEFAULT_WARC_DATE)).alias("date"),
        col("url").cast("binary").alias("url"),
    )
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    original = F.min(when(col("capture.page_id").isNotNull(), col("capture")))
    duplicate_digests = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original.alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    folder_uri = Folder(pages.sparkSession, f"{folder}/archives").uri()
    with materialized(duplicate_digests) as originals:
        manifest = prefiltered_lookup(captures, originals, "digest").mapInArrow(
            partial(_write_archives, folder_uri, archive_bytes),
            "path string, n_records long, n_bytes long",
        )
        return publish_table(manifest, f"{folder}/manifest")


def _read_gzip_chunks(path: str) -> Iterator[tuple[int, bytes]]:
    """Yield decompressed chunks of a gzip file, each with the byte offset of its gzip member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    member_offset = 0
    bytes_read = 0
    pending = b""
    with open_for_reading(path) as file, pa.BufferedInputStream(
        file, 1 << 22
    ) as archive:
        while pending := pending or archive.read(_READ_BYTES):
            yield member_offset, decompressor.decompress(pending)
            bytes_read += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
            if decompressor.eof:
                decompressor, member_offset = (
                    zlib.decompressobj(_GZIP_WBITS),
                    bytes_read,
                )
    if member_offset != bytes_read:
        raise ValueError(f"{path} is cut off in the record at offset {member_offset}")


def _read_plain_chunks(path: str) -> Iterator[tuple[int, bytes]]:
    with open_for_reading(path) as file:
        while chunk := file.read(1 << 22):
            yield file.tell() - len(chunk), chunk


def _iter_raw_records(path: str) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield the offset, headers and content block of each record."""
    with open_for_reading(path) as file:
        is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    buffer, offset, headers = bytearray(), 0, None
    for chunk_offset, chunk in (
        _read_gzip_chunks(path) if is_compressed else _read_plain_chunks(path)
    ):
        offset = offset if buffer else chunk_offset
        buffer += chunk
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            headers = headers or _parse_headers(buffer[:header_end])
            start = header_end + len(_BLANK_LINE)
            end = start + int(headers["content-length"])
            if len(buffer) < end + len(_BLANK_LINE):
                break
            yield offset, headers, bytes(buffer[start:end])
            del buffer[: end + len(_BLANK_LINE)]
            offset = chunk_offset if is_compressed else offset + end + len(_BLANK_LINE)
            headers = None
    if buffer:
        raise ValueError(f"{path} is cut off in the record at offset {offset}")


def _iter_captures(path: str) -> Iterator[dict[str, Any]]:
    def parse_optional_int(text: str | None) -> int | None:
        return int(text) if text else None

    for offset, headers, block in _iter_raw_records(path):
        record_type = headers.get("warc-type")
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        if record_type == "response":
            size = len(payload)
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif record_type == "revisit":
            size = parse_optional_int(
                _parse_headers(raw_http_headers).get("content-length")
            )
            payload = None
            digest = (
                headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            )
        else:
            continue
        yield {
            "page_id": parse_optional_int(headers.get("page-id")),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": record_type,
            "refers_to": parse_optional_int(headers.get("refers-to-page-id")),
            "url": headers.get("warc-target-uri"),
            "timestamp": f"{datetime.fromisoformat(headers['warc-date']):%Y%m%d%H%M%S}",
            "archive": path,
            "offset": offset,
            "payload": payload,
        }


def read_warc(archives: DataFrame, *, with_payload: bool = False) -> DataFrame:
    """Read the archives listed in ``path`` into one ``RECORD_SCHEMA`` row per response or revisit.

    A response's size and digest are computed from its payload. A revisit takes those of the
    original payload from its headers and has a null ``payload``. ``timestamp`` is formatted as
    ``yyyyMMddHHmmss``. Other record types are skipped. Archives may be uncompressed or gzipped,
    and a truncated archive raises an error.
    """
    schema = (
        RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else RECORD_SCHEMA
    )

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        records = chain.from_iterable(map(_iter_captures, paths))
        while rows := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    partitioned_paths = archives.select("path").repartitionByRange(
        max(1, archives.count()), "path"
    )
    return partitioned_paths.mapInArrow(read_partition, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit record's ``payload`` from the response with the same digest."""
    responses = records.where("record_type = 'response'")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits = records.where("record_type = 'revisit'").drop("payload")
    return responses.unionByName(lookup(revisits, payloads, "payload_digest"))
