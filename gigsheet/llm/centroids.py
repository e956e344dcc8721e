"""K-means clustering of integer vectors (Lloyd, 1982), using only built-in Spark expressions.

The centroids are embedded in the query plan as array literals. ``zip_with`` and ``aggregate``
compute a vector's distance to each centroid, ``array_min`` selects the nearest, and per-component
sums give the updated centroids. Each iteration is a single scan. Partial aggregation emits one row
per cluster per task, so no vectors are shuffled and skewed cluster sizes add no cost.
"""

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    sha2,
    size,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from gigsheet.llm.vectors import LONG_MAX, WIDE_INTEGER, saturating_sum
from gigsheet.sources.scratch import materialize

Centroids = Sequence[Sequence[int]]


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def _squared_distance(vector: Column, centroid: Sequence[int]) -> Column:
    diffs = zip_with(
        vector, _long_array_literal(centroid), lambda x, c: try_subtract(x, c)
    )
    zero = lit(0).cast("long")
    total = aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    return coalesce(total, lit(LONG_MAX))


def nearest_centroid(vector: Column, centroids: Centroids) -> Column:
    """Return the ``(distance, cluster)`` struct of the nearest centroid.

    Requires at least one centroid. Ties go to the lowest cluster ID.
    """
    candidates = (
        struct(
            _squared_distance(vector, centroid).alias("distance"),
            lit(i).alias("cluster"),
        )
        for i, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _sample_initial_centroids(vectors: DataFrame, k: int, seed: int) -> Centroids:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    return [
        row.vector
        for row in vectors.orderBy(id_hash.asc_nulls_last(), "vector").head(k)
    ]


def _choose_sum_type(vectors: DataFrame) -> str:
    """Return the fastest data type that can sum a component over all rows without overflow."""
    bounds = F.min(array_min("vector")), F.max(array_max("vector"))
    n_rows, min_value, max_value = vectors.agg(
        count("*"), *map(zeroifnull, bounds)
    ).first()
    return "long" if n_rows * max(-min_value, max_value) <= LONG_MAX else WIDE_INTEGER


def _update_centroids(
    vectors: DataFrame, centroids: Centroids, sum_type: str
) -> Centroids:
    """Recompute each centroid as its cluster's floored mean. Empty clusters keep their centroid."""
    cluster = nearest_centroid(col("vector"), centroids)["cluster"].alias("cluster")
    sum_exprs = (
        expr(f"sum(vector[{i}]::{sum_type})") for i in range(len(centroids[0]))
    )
    totals = (
        vectors.select(cluster, "vector").groupBy("cluster").agg(count("*"), *sum_exprs)
    )
    means = {
        cluster_id: [int(total) // n for total in sums]
        for cluster_id, n, *sums in totals.collect()
    }
    return [
        means.get(cluster_id, centroid) for cluster_id, centroid in enumerate(centroids)
    ]


def fit_centroids(
    vectors: DataFrame, k: int, *, dimensions: int, rounds: int, seed: int = 1
) -> Centroids:
    """Run up to ``rounds`` k-means iterations on ``(vec_id, vector)`` rows and return the centroids.

    Only vectors of length ``dimensions`` are used. The initial centroids are the first k vectors
    ordered by the SHA-256 of ``<seed>:<vec_id>``. Null IDs sort last, and duplicate IDs are ordered
    by vector. With fewer than k rows there is one centroid per row, so empty input returns none.
    Rows are not deduplicated.
    """
    vectors = vectors.select("vec_id", "vector").filter(size("vector") == dimensions)
    centroids = _sample_initial_centroids(vectors, k, seed)
    sum_type = _choose_sum_type(vectors)
    for _ in range(rounds if centroids else 0):
        prev_centroids = centroids
        centroids = _update_centroids(vectors, centroids, sum_type)
        if centroids == prev_centroids:
            break
    return centroids


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``(vec_id, cluster, distance)`` for each vector with the centroids' dimensionality.

    ``distance`` is the squared Euclidean distance, saturating at ``LONG_MAX``, and ties go to the
    lowest cluster ID. Rows with null or duplicate IDs are assigned normally, and extra columns
    are ignored. The result is empty if there are no vectors or no centroids.
    """
    if not centroids:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long"
        )
    nearest = nearest_centroid(col("vector"), centroids).alias("nearest")
    valid_vectors = vectors.filter(size("vector") == len(centroids[0]))
    return valid_vectors.select("vec_id", nearest).select(
        "vec_id", "nearest.cluster", "nearest.distance"
    )


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``: the per-cluster and overall sums of ``distance``."""
    assignments = materialize(assignments)
    totals = dict(
        assignments.groupBy("cluster").agg(saturating_sum("distance")).collect()
    )
    cluster_inertias = _long_array_literal(
        totals.get(i, 0) for i in range(max(totals, default=0) + 1)
    )
    inertia = lit(min(sum(totals.values()), LONG_MAX)).cast("long").alias("inertia")
    return assignments.select(
        "*", get(cluster_inertias, "cluster").alias("cluster_inertia"), inertia
    )


def centroid_digest(cluster: Column, centroids: Centroids) -> Column:
    """Return the SHA-256 of the cluster's centroid, serialized as comma-separated integers."""
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return get(lit(digests).cast("array<string>"), cluster)
