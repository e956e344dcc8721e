"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
# Small enough for a chunk's temporary arrays to fit in the CPU cache.
SMALL_CHUNK_BYTES = 1 << 18

Batches = Iterator[pa.RecordBatch]


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks with about ``size`` bytes in ``column``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
        for start, stop in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks, so release this task's unused buffers.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def groups(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's first and last row index, and each row's group index."""
    return (
        np.flatnonzero(is_start),
        np.flatnonzero(np.roll(is_start, -1)),
        np.cumsum(is_start) - 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per range of ``values``.

    Spark transfers binary values much faster than lists.
    """
    offsets_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one element per range of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def stack_rows(rows: Sequence[np.ndarray]) -> pa.Array:
    """Build a list array with one element per input array. ``rows`` must not be empty."""
    return to_list_array(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


def encode_by_segment(
    data: np.ndarray,
    offsets: np.ndarray,
    is_boundary: np.ndarray,
    encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]],
) -> pa.Array:
    """Encode texts as token ids, splitting them into segments before each boundary byte.

    Segments are deduplicated, so each is encoded once. ``encode`` takes the bytes and offsets of
    the segments and returns their token ids and the offsets into those ids.
    """
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    ids = to_list_array(*encode(*get_bytes_and_offsets(segments.dictionary))).take(
        segments.indices
    )
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )
