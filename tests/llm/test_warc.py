import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from gigsheet.llm.capture_index import build_capture_index, merge_runs, url_key
from gigsheet.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.samples import with_colliding_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string, seen_at timestamp_ntz"
NOON = datetime(2023, 3, 12, 12)
# Synthetic pages; some contain text that looks like WARC headers and record delimiters.
PAGES = [
    (5, "https://a.example/x", "<p>same</p>", NOON),
    (2, "https://b.example/y", "<p>same</p>", NOON),
    (2, "https://b.example/y", "<p>same</p>", NOON),
    (None, "https://c.example/", "<p>same</p>", None),
    (7, None, None, None),
    (8, "", "", NOON),
    (
        9,
        "https://d.example/a b\r\nWARC-Type: x/é",
        "\r\n\r\nWARC/1.1\r\n\r\n🎸\x00",
        NOON,
    ),
    (10, "no url", "".join(f"<li>{i * i}" for i in range(200_000)), NOON),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def archive(spark, output_dir, pages, **options):
    pages_df = with_colliding_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    return write_warc(
        pages_df, str(output_dir / "crawl 1"), time_column="seen_at", **options
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    records_df = read_warc(archive(spark, tmp_path, PAGES), with_payload=True)
    revisits = {5: 2, None: 2, 8: 7}
    expected = [
        (i, len((html or "").encode()), digest(html), i in revisits, revisits.get(i))
        for i, _, html, _ in PAGES
    ]
    is_revisit = col("record_type") == "revisit"
    actual = collect_sorted_rows(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        is_revisit,
        "refers_to",
    )
    assert_same_rows(actual, expected)
    restored = collect_sorted_rows(
        resolve_revisits(records_df), "page_id", col("payload").cast("string")
    )
    assert_same_rows(restored, [(i, html or "") for i, _, html, _ in PAGES])


@pytest.mark.parametrize("min_revisit_bytes", [0, 9])
def test_revisits_match_brute_force(spark, tmp_path, min_revisit_bytes):
    rng = random.Random(0)
    payloads = [None, "", *["<p>hot"] * 20, *("é" * n for n in range(40))]
    pages = [
        (i, "http://a.example/", rng.choice(payloads), NOON)
        for i in rng.sample(range(999), 300)
    ]
    expected = []
    for page_id, _, html, _ in pages:
        first_id = min(
            other_id
            for other_id, _, other_html, _ in pages
            if (other_html or "") == (html or "")
        )
        size = len((html or "").encode())
        is_revisit = first_id < page_id and size >= min_revisit_bytes
        record_fields = ("revisit", first_id) if is_revisit else ("response", None)
        expected.append((page_id, size, digest(html), *record_fields))
    records_df = read_warc(
        archive(spark, tmp_path, pages, min_revisit_bytes=min_revisit_bytes)
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert_same_rows(collect_sorted_rows(records_df, *columns), expected)


def test_records_support_random_access_by_offset(spark, tmp_path):
    headers = {}
    for row in read_warc(
        archive(spark, tmp_path, PAGES, min_revisit_bytes=1)
    ).collect():
        content = Path(row.archive.removeprefix("file:")).read_bytes()
        record = zlib.decompressobj(31).decompress(content[row.offset :])
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers[row.page_id] = dict(line.split(": ", 1) for line in lines)
        assert (version, len(block) - 4) == (
            "WARC/1.1",
            int(headers[row.page_id]["Content-Length"]),
        )
    assert headers[5]["WARC-Refers-To"] == headers[2]["WARC-Record-ID"]
    assert headers[5]["WARC-Date"] == "2023-03-12T12:00:00Z"
    assert {headers[i]["WARC-Type"] for i in (7, 8, 9)} == {"response"}


def test_reads_single_member_gzip_and_rejects_truncated_archive(spark, tmp_path):
    manifest = archive(spark, tmp_path, PAGES).collect()
    parts = [Path(row.path.removeprefix("file:")) for row in manifest]
    compressed = gzip.compress(
        b"".join(gzip.decompress(part.read_bytes()) for part in parts), 1
    )
    paths_df = spark.createDataFrame(
        [(str(tmp_path / "whole.warc.gz"),)], "path string"
    )
    (tmp_path / "whole.warc.gz").write_bytes(compressed)
    assert read_warc(paths_df).count() == len(PAGES)
    (tmp_path / "whole.warc.gz").write_bytes(compressed[:-20])
    with pytest.raises(PythonException, match="cut off"):
        read_warc(paths_df).count()


def test_uncompressed_archive_is_indexed_by_byte_offset(spark, tmp_path):
    manifest_df = archive(spark, tmp_path, PAGES)
    parts = [Path(row.path.removeprefix("file:")) for row in manifest_df.collect()]
    content = b"".join(gzip.decompress(part.read_bytes()) for part in parts) * 2
    (tmp_path / "twice.warc").write_bytes(content)
    (tmp_path / "empty.warc").touch()
    paths = [(str(path),) for path in tmp_path.glob("*.warc")]
    records = read_warc(spark.createDataFrame(paths, "path string")).collect()
    expected = read_warc(manifest_df).drop("archive", "offset").collect()
    assert_same_rows([row[:-2] for row in records], expected * 2)
    offsets = {row.offset for row in records}
    assert len(offsets) == len(records)
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type", offset) for offset in offsets
    )


def test_capture_index_is_globally_sorted_and_splits_skewed_url(spark, tmp_path):
    urls = [f"http://www.site{i % 17 if i % 2 else 'hot'}.example/" for i in range(600)]
    timestamps = [NOON + timedelta(hours=i * 37 % 50) for i in range(600)]
    pages = [(100 + i, urls[i], str(i % 40), timestamps[i]) for i in range(600)] + PAGES
    records_df = read_warc(archive(spark, tmp_path, pages, archive_bytes=30_000))
    index_df = build_capture_index(
        with_colliding_columns(records_df), run_rows=23, range_rows=50
    )
    rows = (
        index_df.withColumn("task", spark_partition_id()).orderBy("position").collect()
    )

    assert [row.position for row in rows] == list(range(len(pages)))
    keys = [(row.url_key, row.timestamp, row.page_id or 0) for row in rows]
    assert keys == sorted(keys)
    capture_counts = Counter()
    for row in rows:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
    assert len({row.task for row in rows if "hot" in row.url_key}) > 3


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert build_capture_index(read_warc(archive(spark, tmp_path, []))).collect() == []


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://www.Example.com:443/A?y=1&x=2#top") == "com,example)/a?x=2&y=1"
    )
    assert url_key("http://user@blog.example.com:8080") == "com,example,blog:8080)/"
    assert (url_key(None), url_key("No Url")) == ("", "no url")


@given(st.lists(st.lists(st.integers(0, 9)), max_size=12))
def test_loser_tree_merge_is_stable(value_lists):
    runs = [
        [(value, run) for value in sorted(values)]
        for run, values in enumerate(value_lists)
    ]
    assert list(merge_runs(runs, lambda item: item[0])) == sorted(sum(runs, []))
