import hashlib
import math
from collections import Counter

from gigsheet.llm.centroids import assign_clusters, fit_centroids
from gigsheet.llm.queries import cluster_embeddings
from gigsheet.llm.vectors import LONG_MAX
from tests.llm.samples import (
    make_embedding_rows,
    quantise_valid_vectors,
    write_embeddings,
)
from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(rows):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector, _ in quantise_valid_vectors(rows, 64)
        if len(vector) == 64
    ]
    hash_ordered = sorted(
        ("z" if vec_id is None else sha256(f"1:{vec_id}"), vector)
        for vec_id, vector in valid_rows
    )
    centroids = [vector for _, vector in hash_ordered[:16]]

    def find_nearest(vector):
        distances = (
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        )
        return min((min(distance, LONG_MAX), i) for i, distance in enumerate(distances))

    for _ in range(3):
        labels = [find_nearest(vector)[1] for _, vector in valid_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [(vec_id, *find_nearest(vector)) for vec_id, vector in valid_rows]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    for vec_id, distance, cluster in assignments:
        totals = (min(total, LONG_MAX) for total in (inertia[cluster], inertia.total()))
        yield vec_id, cluster, distance, *totals, sha256(
            ",".join(map(str, centroids[cluster]))
        )


def assert_matches_brute_force(spark, data_dir, rows):
    write_embeddings(spark, data_dir, rows)
    assert_same_rows(
        cluster_embeddings(spark, str(data_dir)).collect(), brute_force(rows)
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    clustered = cluster_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in clustered.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_same_rows(clustered.collect(), brute_force(rows))


def test_handles_malformed_rows_ties_and_empty_clusters(spark, tmp_path):
    assert_matches_brute_force(spark, tmp_path, make_embedding_rows(200, 64))


def test_handles_fewer_vectors_than_clusters_and_null_id(spark, tmp_path):
    assert_matches_brute_force(
        spark,
        tmp_path,
        [(None, [0.5] * 64, 1), (3, [-0.01] * 64, 1), (4, [-0.01] * 64, None)],
    )


def test_large_components_saturate_distances_and_keep_means_exact(spark, tmp_path):
    large_value_rows = [
        (900 + i, [math.ldexp(1 + i / 64, 56)] * 64, 0) for i in range(20)
    ]
    assert_matches_brute_force(
        spark, tmp_path, make_embedding_rows(20, 64) + large_value_rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert_matches_brute_force(spark, tmp_path, [])


def test_cluster_assignment_avoids_python_udfs_and_shuffles(spark):
    rows = [(i, [i % 2 * 100 + i, -i]) for i in range(8)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    centroids = fit_centroids(vectors, 2, dimensions=2, rounds=50)
    assert sorted(centroids) == [[3, -3], [104, -4]]
    plan = get_final_plan(assign_clusters(vectors, centroids))
    assert "zip_with" in plan and not any(
        name in plan for name in ("Exchange", "Python", "Arrow")
    )
