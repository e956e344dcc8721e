"""Build a globally sorted index of captures with an external merge sort.

Each task sorts its captures into runs of bounded length and splits the runs at broadcast range
boundaries (splitters). The resulting segments are written to shared storage. One task per key range
then merges that range's segments with a loser tree. A splitter may fall between captures of the
same URL, so a heavily skewed URL is spread across multiple tasks.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice, pairwise
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from gigsheet.llm.arrays import Batches
from gigsheet.llm.warc import RECORD_SCHEMA
from gigsheet.sources.scratch import materialize, materialized

MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 16
_ROWS_PER_BLOCK = 512

_ENTRY_SCHEMA = RECORD_SCHEMA.append(pa.field("url_key", pa.string()))
_INDEX_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, ("position", pa.int64()), ("capture_number", pa.int64())]
)
_URL_PATTERN = re.compile(
    r"[^:/?#]*://(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)

Entry = dict[str, Any]


def url_key(url: str | None) -> str:
    """Canonicalize a URL into a SURT-style key, so that pages of the same domain sort together.

    ``https://www.Example.com:443/A?y=1&x=2#top`` becomes ``com,example)/a?x=2&y=1``. Text without a
    host is only lowercased, and null becomes an empty string.
    """
    url = (url or "").lower()
    if not (url_match := _URL_PATTERN.fullmatch(url)):
        return url
    host, port, path, query = url_match.groups("")
    reversed_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    sorted_query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{reversed_host}{'' if port in (':80', ':443') else port}){path or '/'}{sorted_query}"


def _sort_key(entry: Entry) -> tuple:
    page_key = (entry["page_id"] is None, entry["page_id"] or 0)
    location_key = (entry["archive"] or "", entry["offset"] or 0)
    return (entry["url_key"], entry["timestamp"] or "", *page_key, *location_key)


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        for entry in batch.to_pylist():
            entry["url_key"] = url_key(entry["url"])
            yield entry


def merge_runs(runs: Sequence[Iterable], key=lambda item: item) -> Iterator:
    """K-way merge sorted runs with a loser tree, using one comparison per level for each item.

    Leaf ``i`` is node ``len(runs) + i``. Each internal node stores the run that lost the comparison
    there, so the winning run's next item is only compared along its path to the root. The merge is
    stable: equal items are yielded in run order.
    """
    n_runs = len(runs)
    iterators = [iter(run) for run in runs]
    sentinel = object()

    def next_head(run: int) -> tuple:
        item = next(iterators[run], sentinel)
        return (True, run) if item is sentinel else (False, key(item), run, item)

    heads = [next_head(run) for run in range(n_runs)]
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in reversed(range(1, n_runs)):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)

    winner = winners[1] if runs else None
    while runs and not heads[winner][0]:
        yield heads[winner][-1]
        heads[winner] = next_head(winner)
        node = n_runs + winner
        while node := node >> 1:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]


def _serialize_entries(entries: list[Entry]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _ENTRY_SCHEMA) as writer:
        writer.write_table(
            pa.Table.from_pylist(entries, _ENTRY_SCHEMA), _ROWS_PER_BLOCK
        )
    return sink.getvalue().to_pybytes()


def _deserialize_entries(segment: pa.BinaryScalar) -> Iterator[Entry]:
    for batch in pa.ipc.open_stream(segment.as_buffer()):
        yield from batch.to_pylist()


def _sample_range_bounds(captures: DataFrame, range_rows: int) -> list[tuple]:
    """Sample the lower bound of each range after the first. ``MAX_RANGES`` caps the sample size."""
    n_rows = captures.count()
    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(MAX_RANGES, max(parallelism, n_rows // range_rows))
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1))
    keys = sorted(
        map(
            _sort_key,
            _entries(captures.sample(fraction, seed=0).toArrow().to_batches()),
        )
    )
    stride = max(1, len(keys) // n_ranges)
    return keys[stride::stride]


def _build_sorted_segments(
    splitters: Broadcast, run_rows: int, batches: Batches
) -> Batches:
    """Sort captures into runs and split each run into one serialized segment per key range.

    ``n_continued`` counts the segment's captures that share a URL key with the range's upper bound.
    """
    entries = _entries(batches)
    while run := sorted(islice(entries, run_rows), key=_sort_key):
        keys = list(map(_sort_key, run))
        ends = [
            *(bisect_left(keys, splitter) for splitter in splitters.value),
            len(run),
        ]
        last_url_starts = [
            *(bisect_left(keys, splitter[:1]) for splitter in splitters.value),
            len(run),
        ]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "key_range": key_range,
                    "n_rows": end - start,
                    "n_continued": end - max(start, last_url_starts[key_range]),
                    "segment": _serialize_entries(run[start:end]),
                }
                for key_range, (start, end) in enumerate(pairwise([0, *ends]))
                if start < end
            ]
        )


def _compute_range_starts(segments: DataFrame, splitters: list[tuple]) -> list[tuple]:
    """Return each range's global offset, starting URL key and count of that key's prior captures."""
    totals = segments.groupBy("key_range").agg(F.sum("n_rows"), F.sum("n_continued"))
    counts = {key_range: sums for key_range, *sums in totals.collect()}
    starts = [(0, None, 0)]
    for key_range, splitter in enumerate(splitters):
        position, start_url_key, n_prior = starts[-1]
        n_rows, n_continued = counts.get(key_range, (0, 0))
        n_carried_over = n_continued + (n_prior if start_url_key == splitter[0] else 0)
        starts.append((position + n_rows, splitter[0], n_carried_over))
    return starts


def build_capture_index(
    records: DataFrame, *, run_rows: int = 100_000, range_rows: int = 250_000
) -> DataFrame:
    """Sort the output of :func:`read_warc` by URL key and timestamp.

    Adds ``url_key``, ``position`` (0-based and contiguous across the whole index) and
    ``capture_number`` (1-based within a URL key). Ties are broken by ascending page ID, nulls last,
    then by archive and offset. Duplicate rows are kept. A null URL or timestamp sorts first.
    Extra columns are ignored, and empty input produces an empty index.
    """
    broadcast = records.sparkSession.sparkContext.broadcast
    with materialized(records.select(*RECORD_SCHEMA.names)) as captures:
        splitters = _sample_range_bounds(captures, range_rows)
        segments = materialize(
            captures.mapInArrow(
                partial(_build_sorted_segments, broadcast(splitters), run_rows),
                "key_range long, n_rows long, n_continued long, segment binary",
            )
        )
    range_starts = broadcast(_compute_range_starts(segments, splitters))

    def merge_range(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        position, prev_url_key, n_captures = range_starts.value[key[0].as_py()]
        runs = [
            _deserialize_entries(segment)
            for batch in batches
            for segment in batch["segment"]
        ]
        merged = merge_runs(runs, _sort_key)
        while entries := list(islice(merged, 8 * _ROWS_PER_BLOCK)):
            for entry in entries:
                n_captures = n_captures + 1 if entry["url_key"] == prev_url_key else 1
                entry.update(position=position, capture_number=n_captures)
                position = position + 1
                prev_url_key = entry["url_key"]
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    return (
        segments.select(col("key_range").cast("int"), "segment")
        .repartitionById(len(splitters) + 1, "key_range")
        .groupBy("key_range")
        .applyInArrow(merge_range, from_arrow_schema(_INDEX_SCHEMA))
    )
