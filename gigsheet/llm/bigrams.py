"""Bigram counts stored as adjacency lists: one row per unit, with successor and predecessor counts.

A unit is a word or a group of rare words. *Head* units have ids starting at 0 and are few enough
for their class assignments to be broadcast. *Tail* units have negative ids and unbounded
cardinality. In neighbour lists and in ``stand_in``, a tail unit is represented by the head id
reserved for its class. Bigrams of a unit with itself are counted separately, in ``repeats``.
"""

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gigsheet.llm.arrays import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    concat_ranges,
)

NEIGHBOURS_SCHEMA = (
    "unit long, stand_in long, repeats long, successors binary, predecessors binary"
)
SIDES = ("successors", "predecessors")

# Each 32-bit entry packs a neighbour id, one base-512 digit of its count and that digit's position.
# Nearly all counts fit in one entry; larger ones span several, so every count is stored exactly.
_NUMBER_BITS, _DIGIT_BITS = 20, 9
_PLACE_VALUES = 2.0 ** (_DIGIT_BITS * np.arange(8))
_DIGIT_VALUES = np.outer(_PLACE_VALUES, np.arange(1 << _DIGIT_BITS)).ravel()
MAX_HEAD_UNITS = 1 << _NUMBER_BITS
_BATCHES_PER_MERGE = 64

# Parallel arrays of row indices, neighbour ids and counts.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def decode_entries(side: pa.Array) -> Entries:
    """Decode a successors or predecessors column. A neighbour may have multiple entries."""
    data, offsets = get_bytes_and_offsets(side)
    packed = data.view(np.uint32)
    rows = np.repeat(np.arange(len(side)), np.diff(offsets) // 4)
    return rows, packed & MAX_HEAD_UNITS - 1, _DIGIT_VALUES.take(packed >> _NUMBER_BITS)


def _encode_entries(
    row_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Encode neighbour counts as one binary value per row id.

    ``keys`` must be sorted and packed as ``row_id << _NUMBER_BITS | neighbour``.
    """

    def pack_entries(
        indices: np.ndarray | slice, positions: np.ndarray | int
    ) -> np.ndarray:
        digits = (
            counts[indices].astype(np.int64) >> _DIGIT_BITS * positions
            & (1 << _DIGIT_BITS) - 1
        )
        codes = (positions << _DIGIT_BITS | digits) << _NUMBER_BITS
        return (codes | keys[indices] & MAX_HEAD_UNITS - 1).astype(np.uint32)

    [overflow_idx] = np.nonzero(counts >= _PLACE_VALUES[1])
    n_extra_digits = np.searchsorted(_PLACE_VALUES, counts[overflow_idx], "right") - 1
    extra_idx = np.repeat(overflow_idx, n_extra_digits)
    high_digits = pack_entries(
        extra_idx, concat_ranges(np.ones_like(overflow_idx), n_extra_digits)
    )
    offsets = np.append(np.searchsorted(keys, row_ids << _NUMBER_BITS), len(keys))
    offsets += np.searchsorted(extra_idx, offsets)
    return to_binary_array(
        np.insert(pack_entries(slice(None), 0), extra_idx, high_digits), offsets
    )


def _rows(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["unit", "stand_in", "repeats", *SIDES])


def build_head_rows(first_ids: np.ndarray, second_ids: np.ndarray) -> pa.RecordBatch:
    """Build ``NEIGHBOURS_SCHEMA`` rows from individual bigram occurrences of head units."""
    [units] = np.nonzero(np.bincount(np.concatenate([first_ids, second_ids])))
    repeats = np.bincount(
        first_ids[first_ids == second_ids], minlength=units.max(initial=0) + 1
    )[units]
    first_ids, second_ids = (
        first_ids[first_ids != second_ids],
        second_ids[first_ids != second_ids],
    )
    sides = (
        _encode_entries(
            units,
            *np.unique(src.astype(np.int64) << _NUMBER_BITS | dst, return_counts=True),
        )
        for src, dst in ((first_ids, second_ids), (second_ids, first_ids))
    )
    return _rows(units, units, repeats, *sides)


def _aggregate_by_unit(
    units: np.ndarray,
    proxy_ids: np.ndarray,
    repeats: np.ndarray,
    sides: Sequence[Entries],
) -> pa.RecordBatch:
    """Aggregate the input into one ``NEIGHBOURS_SCHEMA`` row per distinct unit."""
    units, first_idx, unit_idx = np.unique(
        units, return_index=True, return_inverse=True
    )
    columns = [
        units,
        proxy_ids[first_idx],
        np.bincount(unit_idx, repeats).astype(np.int64),
    ]
    for rows, neighbours, counts in sides:
        keys, key_idx = np.unique(
            unit_idx[rows] << _NUMBER_BITS | neighbours, return_inverse=True
        )
        columns.append(
            _encode_entries(np.arange(len(units)), keys, np.bincount(key_idx, counts))
        )
    return _rows(*columns)


def pair_rows(batches: Batches) -> Batches:
    """Convert bigrams ``(first, second, first_as, second_as, n)`` to ``NEIGHBOURS_SCHEMA`` rows."""
    while batch_group := list(islice(batches, _BATCHES_PER_MERGE)):
        first, second, first_as, second_as, n = map(
            np.asarray, pa.Table.from_batches(batch_group)
        )
        [rows] = np.nonzero(first != second)
        sides = [
            (rows, second_as[rows], n[rows]),
            (len(n) + rows, first_as[rows], n[rows]),
        ]
        repeats = np.append(n * (first == second), np.zeros_like(n))
        yield _aggregate_by_unit(
            np.append(first, second), np.append(first_as, second_as), repeats, sides
        )


def add_up(batches: Batches) -> Batches:
    """Merge ``NEIGHBOURS_SCHEMA`` rows into one row per unit. The input must be sorted by unit."""
    carryover = []
    for chunk in chunks(batches, "successors"):
        table = pa.Table.from_batches([*carryover, chunk])
        sides = [decode_entries(table[side].combine_chunks()) for side in SIDES]
        aggregated = _aggregate_by_unit(*map(np.asarray, table.columns[:3]), sides)
        yield aggregated.slice(0, len(aggregated) - 1)
        carryover = [aggregated.slice(len(aggregated) - 1)]
    yield from carryover


def sum_neighbours(df: DataFrame) -> DataFrame:
    """Sum the neighbour counts per unit. Runtime scales with the number of entries."""
    return (
        df.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(add_up, NEIGHBOURS_SCHEMA)
    )


def counts_by_class(side: pa.Array, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Return a matrix of bigram counts by row and neighbour class for one side."""
    rows, neighbours, counts = decode_entries(side)
    totals = np.bincount(
        rows * n_classes + classes.take(neighbours), counts, len(side) * n_classes
    )
    return totals.astype(float, copy=False).reshape(len(side), n_classes)


def map_neighbours_to_classes(
    batch: pa.RecordBatch, classes: np.ndarray, n_classes: int
) -> pa.RecordBatch:
    """Replace each neighbour with its class, which reduces the number of entries per row."""
    sides = []
    for side in SIDES:
        counts = counts_by_class(batch[side], classes, n_classes)
        rows, cols = np.nonzero(counts)
        sides.append(
            _encode_entries(
                np.arange(len(batch)), rows << _NUMBER_BITS | cols, counts[rows, cols]
            )
        )
    return _rows(*batch.columns[:3], *sides)
