"""Skew-tolerant lags, running totals and row numbers over groups of any size.

A window function processes each group in a single task. This module samples the data to find
oversized groups and splits them into range buckets, identified by the ``_slice`` column. The
window runs within each bucket, and a one-row aggregate per bucket carries its result over to the
following buckets. Sampling only affects partitioning, never the results.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    last,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

SLICE_ROWS = 100_000
MIN_BUCKETS = 4
MAX_BUCKETS = 8192
_SAMPLES_PER_BUCKET = 16


@dataclass(frozen=True)
class Scan:
    """A running aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    fold: Literal["sum", "least", "nearest"]
    backwards: bool

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the running aggregate as a window expression."""
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(desc if self.backwards else asc, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.fold == "sum":
            return coalesce(F.sum(value).over(window), lit(0))
        if self.fold == "least":
            return F.min(value).over(window)
        return last(value, ignorenulls=True).over(window)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression for an entire bucket."""
        if self.fold == "sum":
            return F.sum(self.value)
        if self.fold == "least":
            return F.min(self.value)
        sort_key = when(self.value.isNotNull(), struct(*order))
        return (min_by if self.backwards else max_by)(self.value, sort_key)

    def combine(self, bucket_value: Column, carry_over: Column) -> Column:
        """Merge the result within a bucket with the carry-over from previously scanned buckets."""
        if self.fold == "sum":
            return bucket_value + zeroifnull(carry_over)
        return (least if self.fold == "least" else coalesce)(bucket_value, carry_over)


def last_before(value: Column) -> Scan:
    """Scan for the previous non-null value. Wrap a nullable value in a struct for a plain lag."""
    return Scan(value, "nearest", backwards=False)


def first_after(value: Column) -> Scan:
    """Scan for the next non-null value."""
    return Scan(value, "nearest", backwards=True)


def sum_before(value: Column) -> Scan:
    """Scan for the sum of all preceding rows, which is 0 for the first row."""
    return Scan(value, "sum", backwards=False)


def sum_after(value: Column) -> Scan:
    """Scan for the sum of all following rows, which is 0 for the last row."""
    return Scan(value, "sum", backwards=True)


def min_before(value: Column) -> Scan:
    """Scan for the minimum of all preceding rows."""
    return Scan(value, "least", backwards=False)


def min_after(value: Column) -> Scan:
    """Scan for the minimum of all following rows."""
    return Scan(value, "least", backwards=True)


def _sample_bucket_boundaries(positions: DataFrame, slice_rows: int) -> list[dict]:
    """Sample sorted, evenly spaced boundaries within groups that fill at least one bucket.

    The sample size is bounded by ``MAX_BUCKETS``, regardless of the row count.
    """
    n_rows = positions.count()
    n_buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, n_rows // slice_rows))
    sample_size = min(n_rows, n_buckets * _SAMPLES_PER_BUCKET)
    sample = positions.sample(sample_size / max(n_rows, 1), seed=0)
    stride = max(1, sample_size // n_buckets)
    quantiles = F.filter(
        sort_array(collect_list("position")), lambda _, i: i % stride == 0
    )
    candidates = json.loads(sample.agg(to_json(quantiles)).first()[0])
    return [
        curr for prev, curr in pairwise(candidates) if prev["_hash"] == curr["_hash"]
    ]


class OrderedGroups:
    """Runs ordered scans over a DataFrame's groups, splitting oversized groups into buckets.

    ``order`` must uniquely identify rows within a group. The input is read multiple times, so it
    should be a stored table or a materialized DataFrame.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._hash = xxhash64(lit(0), *keys)
        self._position = struct(self._hash.alias("_hash"), *order)
        positions = df.select(self._position.alias("position"))
        self._cuts = _sample_bucket_boundaries(positions, slice_rows or SLICE_ROWS)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to the original DataFrame or one derived from it.

        The result may retain a ``_slice`` column so that subsequent scans avoid another shuffle.
        """

        def build_window_exprs(partition_cols: Sequence[str]) -> dict[str, Column]:
            return {
                name: s.over(s.value, partition_cols, self._order)
                for name, s in scans.items()
            }

        if not self._cuts:
            return df.withColumns(build_window_exprs(self._keys))
        if "_slice" not in df.columns:
            df = self._with_slice(df)
        # Wrap the join keys in a struct to make the join null-safe.
        bucket_key = struct(*self._keys, "_slice").alias("_key")
        carry_over_df = self._carried(df, scans).select(bucket_key, "_carried")
        carry_over = col("_carried")
        combined = {
            name: s.combine(col(name), carry_over[name]) for name, s in scans.items()
        }
        return (
            df.withColumns(build_window_exprs([*self._keys, "_slice"]))
            .select("*", bucket_key)
            .join(broadcast(carry_over_df), "_key", "left")
            .withColumns(combined)
            .drop("_key", "_carried")
        )

    def overlapping_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, duplicating rows on a boundary into both adjacent buckets.

        Any two consecutive positions in a group therefore share exactly one bucket. Here ``order``
        must consist of integer ids, which need not be unique; rows with equal ids stay together.
        """
        # Deduplicate boundaries, since a non-unique position may have been sampled more than once.
        self._cuts = [boundary for boundary, _ in groupby(self._cuts)]
        boundaries_type = ArrayType(df.select(self._position).schema[0].dataType)
        boundaries = sort_array(from_json(lit(json.dumps(self._cuts)), boundaries_type))
        bucket = col("_slice")
        is_boundary = get(boundaries, bucket - 1) == self._position
        buckets = when(is_boundary, array(bucket - 1, bucket)).otherwise(array(bucket))
        return self._with_slice(df).withColumn("_slice", explode(buckets))

    def _is_cut(self) -> Column:
        return self._hash.isin({boundary["_hash"] for boundary in self._cuts})

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row, using binary search.

        Rows in groups that are not split get 0.
        """
        df = df.withColumns(
            {"_position": when(self._is_cut(), self._position), "_slice": lit(0)}
        )
        boundaries_type = ArrayType(df.schema["_position"].dataType)
        boundaries = sort_array(from_json(lit(json.dumps(self._cuts)), boundaries_type))
        for power in reversed(range(len(self._cuts).bit_length())):
            candidate = col("_slice") + 2**power
            should_advance = try_element_at(boundaries, candidate) <= col("_position")
            df = df.withColumn(
                "_slice", when(should_advance, candidate).otherwise(col("_slice"))
            )
        return df.drop("_position")

    def _carried(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each bucket's carry-over for split groups, at most two rows per boundary."""
        summaries = (
            df.filter(self._is_cut())
            .groupBy(*self._keys, "_slice")
            .agg(
                F.max(self._hash).alias("_hash"),
                *(
                    scan.summary(self._order).alias(name)
                    for name, scan in scans.items()
                ),
            )
        )
        partition_cols = ["_hash", *self._keys]
        window_exprs = [
            s.over(col(name), partition_cols, ["_slice"]).alias(name)
            for name, s in scans.items()
        ]
        return summaries.withColumn("_carried", struct(*window_exprs))


def with_row_index(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based ``row_idx`` to a stored or materialized DataFrame."""
    indexed = OrderedGroups(df, [], order).scan(df, row_idx=sum_before(lit(1)))
    return indexed.drop("_slice")
