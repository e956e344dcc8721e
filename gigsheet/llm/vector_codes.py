"""Compresses integer vectors to one byte per subvector by product quantisation (Jégou et al., 2011).

Each subvector's nearest centroid is found by equal-average search (Guan and Kamel, 1992). By the
Cauchy-Schwarz inequality, two d-dimensional vectors whose component sums differ by g have a squared
distance of at least g * g / d. Centroids are therefore sorted by sum, and the search expands from
the subvector's sum until this lower bound exceeds the best distance in both directions.

Each training iteration is a single scan. The codebooks are broadcast and each task emits one
partial sum per codebook component, so vectors are never shuffled.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    expr,
    isnotnull,
    lit,
    size,
    struct,
)
from pyspark.sql.types import StructType

from gigsheet.llm.arrays import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
)
from gigsheet.llm.vectors import LONG_MAX, WIDE_INTEGER, saturating_sum
from gigsheet.operators.joins import lookup
from gigsheet.sources.scratch import materialize

MAX_ENTRIES = 256
# Together with MAX_ENTRIES, this limits the codebooks to 128 MB.
MAX_DIMENSIONS = 1 << 16


class EqualAverageSearch:
    """Nearest-centroid search over one codebook, sorted by sum and scanned in blocks of ``stride``.

    ``n_compared`` counts the distance computations performed.
    """

    def __init__(self, centroids: np.ndarray, stride: int = 16):
        self._entries, self.n_compared = centroids, 0
        sums = centroids.sum(axis=1)
        blocks = np.split(
            np.argsort(sums, kind="stable"), range(stride, len(centroids), stride)
        )
        self._lowest, self._highest = (
            sums[[block[end] for block in blocks]] for end in (0, -1)
        )
        # Sort each block by centroid index so that ties resolve to the lowest index.
        self._steps = list(map(np.sort, blocks))

    def _outward(self, start_block: int) -> Iterator[int]:
        return iter(
            sorted(range(len(self._steps)), key=lambda block: abs(block - start_block))
        )

    def _best_of(
        self, block: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of each subvector's nearest centroid within one block.

        The score is the squared distance minus the subvector's squared norm.
        """
        centroids = self._entries[self._steps[block]]
        scores = subvectors @ (-2 * centroids.T) + (centroids * centroids).sum(axis=1)
        self.n_compared += scores.size
        nearest = scores.argmin(axis=1)
        return self._steps[block][nearest], scores[np.arange(len(subvectors)), nearest]

    def _expand(
        self, start_block: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search outward from ``start_block`` for the subvectors whose sums fall in that block."""
        sums = subvectors.sum(axis=1)
        squared_norms = (subvectors * subvectors).sum(axis=1)
        blocks = self._outward(start_block)
        indexes, scores = self._best_of(next(blocks), subvectors)
        min_distances = squared_norms + scores
        for block in blocks:
            gaps = (
                sums - (self._lowest if block > start_block else self._highest)[block]
            )
            # The bound is inclusive: a centroid exactly on it can tie and win with a lower index.
            [rows] = np.nonzero(gaps * gaps <= subvectors.shape[1] * min_distances)
            if len(rows):
                candidates, scores = self._best_of(block, subvectors[rows])
                distances = squared_norms[rows] + scores
                is_tie = distances == min_distances[rows]
                is_better = np.where(
                    is_tie, candidates < indexes[rows], distances < min_distances[rows]
                )
                indexes[rows[is_better]], min_distances[rows[is_better]] = (
                    candidates[is_better],
                    distances[is_better],
                )
        return indexes, min_distances

    def nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index (lowest on ties) and squared distance."""
        start_blocks = np.searchsorted(
            self._lowest[1:], subvectors.sum(axis=1), "right"
        )
        indexes = np.empty(len(subvectors), np.intp)
        distances = np.empty(len(subvectors), subvectors.dtype)
        for start_block in np.unique(start_blocks).tolist():
            [rows] = np.nonzero(start_blocks == start_block)
            indexes[rows], distances[rows] = self._expand(start_block, subvectors[rows])
        return indexes, distances


def _split_into_subvectors(vectors: pa.Array, n_parts: int, width: int) -> np.ndarray:
    """Reshape vectors to ``(n_parts, n_rows, width)``, right-padding short ones with zeros."""
    matrix = np.zeros((len(vectors), n_parts * width), np.int64)
    has_value = np.arange(n_parts * width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix.reshape(len(vectors), n_parts, width).swapaxes(0, 1)


def _assign_subvectors(
    vectors: pa.Array, codebooks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the subvectors, nearest centroid indexes and squared distances for each subspace."""
    n_parts, _, width = codebooks.shape
    subspaces = _split_into_subvectors(vectors, n_parts, width)
    diff_bound = sum(
        np.abs(values, dtype=float).max(initial=0) for values in (subspaces, codebooks)
    )
    # Doubles multiply fastest and are exact up to 2**53. Fall back to Python integers beyond that.
    exact_dtype = float if (n_parts * width * diff_bound) ** 2 < 2.0**52 else object
    for subvectors, centroids in zip(
        subspaces.astype(exact_dtype), codebooks.astype(exact_dtype)
    ):
        yield subvectors, *EqualAverageSearch(centroids).nearest(subvectors)


def _as_integers(values: np.ndarray) -> np.ndarray:
    return values if values.dtype == object else values.astype(np.int64).astype(object)


def _sum_subvectors(shared: Broadcast, batches: Batches) -> Batches:
    """Yield ``(cell, n, total)`` partial sums for each component of every assigned centroid.

    ``cell`` is the component's index in the flattened codebooks.
    """
    codebooks = shared.value
    counts = np.zeros(codebooks.shape, np.int64)
    totals = np.zeros(codebooks.shape, object)
    for batch in batches:
        for subspace, (subvectors, indexes, _) in enumerate(
            _assign_subvectors(batch["vector"], codebooks)
        ):
            sums = np.zeros(codebooks.shape[1:], subvectors.dtype)
            np.add.at(sums, indexes, subvectors)
            totals[subspace] += _as_integers(sums)
            counts[subspace] += np.bincount(indexes, minlength=len(sums))[:, None]
    cells = np.flatnonzero(counts)
    total = pa.array(totals.flat[cells].tolist(), pa.decimal128(38))
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells], "total": total})


def fit_codebooks(
    vectors: DataFrame, *, n_parts: int, rounds: int, n_entries: int = MAX_ENTRIES
) -> np.ndarray:
    """Train codebooks of shape ``(n_parts, n_entries, width)`` on all ``(vec_id, vector)`` rows.

    Centroids are initialized from the rows with the smallest ids, with null ids last and ties
    broken by vector. Each of the ``rounds`` k-means iterations replaces a centroid with the floored
    mean of its assigned subvectors; centroids with no assignments are left unchanged.

    Vectors are zero-padded to the maximum length, rounded up to a multiple of ``n_parts``.
    Duplicate rows are all counted. With fewer than ``n_entries`` rows there is one centroid per
    row, so an empty input gives empty codebooks.
    """
    max_length = vectors.agg(F.max(size("vector"))).first()[0] or 0
    if n_entries > MAX_ENTRIES or max_length > MAX_DIMENSIONS:
        raise ValueError(
            f"at most {MAX_ENTRIES} entries of {MAX_DIMENSIONS} components will fit"
        )
    seeds = (
        vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .select("vector")
        .head(n_entries)
    )
    seeds = pa.array([row.vector for row in seeds], pa.list_(pa.int64()))
    codebooks = _split_into_subvectors(seeds, n_parts, -(-max_length // n_parts)).copy()
    for _ in range(rounds if codebooks.size else 0):
        sum_partition = partial(
            _sum_subvectors, vectors.sparkSession.sparkContext.broadcast(codebooks)
        )
        partial_sums = vectors.select("vector").mapInArrow(
            sum_partition, f"cell long, n long, total {WIDE_INTEGER}"
        )
        mean = expr("(sum(total) - pmod(sum(total), sum(n))) div sum(n)").alias("mean")
        means = partial_sums.groupBy("cell").agg(mean).toArrow()
        codebooks.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """Return the SHA-256 hex digest of all components, serialized as comma-separated decimals."""
    return hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()


def _encode_batches(shared: Broadcast, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        _, indexes, distances = zip(*_assign_subvectors(batch["vector"], shared.value))
        code_bytes = np.stack(indexes, axis=1).astype(np.uint8).ravel()
        codes = to_binary_array(code_bytes, len(indexes) * np.arange(len(batch) + 1))
        errors = np.minimum(_as_integers(sum(distances)), LONG_MAX).astype(np.int64)
        yield batch.drop_columns("vector").append_column("code", codes).append_column(
            "error", errors
        )


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``vector`` with its ``code`` (one byte per subvector) and quantisation ``error``.

    The error is the squared distance to the decoded vector, capped at ``LONG_MAX``. Vectors are
    zero-padded or truncated to the codebooks' dimension, and ties go to the lower centroid index.
    Rows with a null vector are dropped, as are all rows if the codebooks have no centroids.
    Existing ``code`` and ``error`` columns are overwritten; all other columns pass through.
    """
    n_parts, n_entries, width = codebooks.shape
    valid_df = vectors.drop("code", "error").filter(
        isnotnull("vector") & lit(n_entries > 0)
    )
    valid_df = valid_df.withColumn("vector", F.slice("vector", 1, n_parts * width))
    schema = (
        StructType([*valid_df.drop("vector").schema])
        .add("code", "binary")
        .add("error", "long")
    )
    encode = partial(
        _encode_batches, valid_df.sparkSession.sparkContext.broadcast(codebooks)
    )
    return valid_df.mapInArrow(encode, schema)


def decode_vectors(encoded_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add a ``vector`` column reconstructed from the ``code`` produced by :func:`encode_vectors`."""
    codebooks_bc = encoded_df.sparkSession.sparkContext.broadcast(codebooks)

    def decode(codes: pa.Array) -> pa.Array:
        n_parts, _, width = codebooks_bc.value.shape
        centroids = codebooks_bc.value[
            np.arange(n_parts), get_bytes_and_offsets(codes)[0].reshape(-1, n_parts)
        ]
        return to_list_array(
            centroids.ravel(), n_parts * width * np.arange(len(codes) + 1)
        )

    return encoded_df.withColumn("vector", arrow_udf(decode, "array<long>")("code"))


def with_group_error(
    encoded_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the total ``error`` per ``group_col`` value; nulls form one group."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = materialize(encoded_df).withColumn("_group", struct(group_col))
    totals = keyed_df.groupBy("_group").agg(saturating_sum("error").alias(output_col))
    return lookup(keyed_df.drop(output_col), totals, "_group").drop("_group")
