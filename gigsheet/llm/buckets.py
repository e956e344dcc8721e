"""Shuffle NumPy records that are too small and numerous to send as individual Spark rows.

Each row is a compressed block of records for one bucket. A task writes at most ``MAX_FAN_OUT``
blocks at a time; otherwise blocks would shrink to single records as the bucket count grows.
Records are routed to their buckets in as many shuffle stages as this limit requires: one for half
a billion records, two for a thousand times as many.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gigsheet.llm.arrays import Batches, chunks

MAX_FAN_OUT = 1024
RECORDS_PER_BUCKET = 1 << 19

_BLOCK_SCHEMA = "bucket long, n_records long, block binary"
_BUFFER_BYTES = 16 << 20
# The destination bucket id (address) is appended to each record.
_ADDRESS_DTYPE = np.dtype("<u4")

# Yields arrays of records, each paired with the hashes that determine their buckets.
Producer = Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray]]]


def _partition_into_blocks(
    data: np.ndarray, source_bucket: int, n_settled: int
) -> pa.RecordBatch:
    """Partition serialised records into compressed blocks by address modulo ``n_settled``.

    That remainder gives the low digits of the next bucket id. The high digits come from
    ``source_bucket``, which keeps intermediate buckets as small as the final ones.
    """
    digits = (
        data[:, -_ADDRESS_DTYPE.itemsize :].copy().view(_ADDRESS_DTYPE).ravel()
        % n_settled
    )
    order = np.argsort(digits.astype(np.min_scalar_type(n_settled)), kind="stable")
    data, digits = data.take(order, axis=0), digits[order].astype(np.int64)
    offsets = np.flatnonzero(np.diff(digits, prepend=-1, append=-1))
    codec = pa.Codec("zstd")
    # Transpose into byte planes, so that unused high bytes compress to almost nothing.
    blocks = [
        codec.compress(data[i:j].T.ravel(), asbytes=True) for i, j in pairwise(offsets)
    ]
    buckets = source_bucket - source_bucket % n_settled + digits[offsets[:-1]]
    return pa.record_batch(
        {"bucket": buckets, "n_records": np.diff(offsets), "block": blocks}
    )


def _write_blocks(
    produce: Producer, n_buckets: int, fan_out: int, batches: Batches
) -> Batches:
    source_bucket = TaskContext.get().partitionId() * fan_out % n_buckets
    buffer = []
    n_bytes = 0
    for records, hashes in produce(batches):
        fields = (records, (hashes % np.uint64(n_buckets)).astype(_ADDRESS_DTYPE))
        buffer.append(
            np.hstack([arr.view(np.uint8).reshape(-1, arr.itemsize) for arr in fields])
        )
        if (n_bytes := n_bytes + records.nbytes) >= _BUFFER_BYTES:
            yield _partition_into_blocks(np.concatenate(buffer), source_bucket, fan_out)
            buffer, n_bytes = [], 0
    if n_bytes:
        yield _partition_into_blocks(np.concatenate(buffer), source_bucket, fan_out)


def _read_blocks(
    batches: Batches, record: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket id with a byte matrix holding one record and its address per row."""
    codec = pa.Codec("zstd")
    row_width = record.itemsize + _ADDRESS_DTYPE.itemsize

    def decompress_block(row: dict) -> np.ndarray:
        data = codec.decompress(
            row["block"], row["n_records"] * row_width, asbytes=True
        )
        return np.frombuffer(data, np.uint8).reshape(row_width, -1)

    rows = (row for chunk in chunks(batches, "block") for row in chunk.to_pylist())
    for bucket, bucket_rows in groupby(rows, itemgetter("bucket")):
        yield bucket, np.concatenate([*map(decompress_block, bucket_rows)], axis=1).T


def _repartition_blocks(record: np.dtype, n_settled: int, batches: Batches) -> Batches:
    for bucket, data in _read_blocks(batches, record):
        yield _partition_into_blocks(data, bucket, n_settled)


def choose_bucket_count(df: DataFrame, n_records: int) -> int:
    """Choose a bucket count that keeps buckets small and uses all shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * n_partitions, n_records // RECORDS_PER_BUCKET)


def into_buckets(
    df: DataFrame, produce: Producer, record: np.dtype, n_records: int
) -> DataFrame:
    """Shuffle about ``n_records`` records into blocks by bucket, for :func:`unpack_buckets`."""
    target_buckets = choose_bucket_count(df, n_records)
    n_shuffles = math.ceil(math.log(target_buckets, MAX_FAN_OUT))
    fan_out = min(math.ceil(target_buckets ** (1 / n_shuffles)), MAX_FAN_OUT)
    stages = [partial(_write_blocks, produce, fan_out**n_shuffles, fan_out)]
    stages += [
        partial(_repartition_blocks, record, fan_out**n)
        for n in range(2, n_shuffles + 1)
    ]
    for stage in stages:
        df = (
            df.mapInArrow(stage, _BLOCK_SCHEMA)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
    return df


def unpack_buckets(batches: Batches, record: np.dtype) -> Iterator[np.ndarray]:
    """Yield one array of records per bucket."""
    for _, data in _read_blocks(batches, record):
        yield data[:, : record.itemsize].ravel().view(record)
