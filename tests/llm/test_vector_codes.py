import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gigsheet.llm.queries import compress_embeddings
from gigsheet.llm.vector_codes import (
    EqualAverageSearch,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
)
from gigsheet.llm.vectors import LONG_MAX
from tests.llm.samples import (
    make_embedding_rows,
    quantise_valid_vectors,
    with_colliding_columns,
    write_embeddings,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def pairwise_squared_distances(subvectors, centroids):
    return ((subvectors[:, None] - centroids) ** 2).sum(axis=2)


def brute_force(rows, dtype=np.int64):
    valid_rows = sorted(
        quantise_valid_vectors(rows, 1024),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    padded_dim = 4 * math.ceil(max(len(vector) for _, vector, _ in valid_rows) / 4)
    matrix = np.array(
        [vector + [0] * (padded_dim - len(vector)) for _, vector, _ in valid_rows],
        dtype,
    )
    codes, errors, components = [], 0, []
    for subvectors in np.split(matrix, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = subvectors[nearest == index].sum(axis=0) // int(
                    sum(nearest == index)
                )
        codes.append(
            pairwise_squared_distances(subvectors, centroids).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, centroids).min(axis=1)
        components += centroids.ravel().tolist()
    errors, error_by_label = [
        min(error, LONG_MAX) for error in errors.tolist()
    ], Counter()
    for (*_, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    for (vec_id, _, label), code, error in zip(valid_rows, zip(*codes), errors):
        yield vec_id, bytes(code).hex(), error, min(
            error_by_label[label], LONG_MAX
        ), digest


def small_integer_arrays(n_rows):
    return arrays(np.int64, st.tuples(n_rows, st.just(3)), elements=st.integers(-2, 2))


@given(
    small_integer_arrays(st.integers(0, 30)),
    small_integer_arrays(st.integers(1, 40)),
    st.integers(1, 9),
)
def test_search_returns_first_nearest_centroid(subvectors, centroids, stride):
    indexes, distances = EqualAverageSearch(centroids, stride).nearest(subvectors)
    assert (
        indexes.tolist()
        == pairwise_squared_distances(subvectors, centroids).argmin(axis=1).tolist()
    )
    assert (
        distances.tolist()
        == pairwise_squared_distances(subvectors, centroids).min(axis=1).tolist()
    )


def test_tie_break_includes_centroid_at_pruning_bound():
    search = EqualAverageSearch(np.array([[1, 1], [1, -1]]), stride=1)
    assert [result.tolist() for result in search.nearest(np.array([[0, 0]]))] == [
        [0],
        [2],
    ]


def test_search_prunes_most_centroids_when_sums_differ():
    rng = np.random.default_rng(0)
    subvectors = rng.integers(-20, 20, (2000, 16)) + rng.integers(
        -1000, 1000, (2000, 1)
    )
    search = EqualAverageSearch(subvectors[:256])
    assert (
        search.nearest(subvectors)[0]
        == pairwise_squared_distances(subvectors, subvectors[:256]).argmin(axis=1)
    ).all()
    assert search.n_compared < 0.15 * 2000 * 256


def test_compression_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_sorted_rows(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    encoded_df = compress_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in encoded_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(encoded_df.collect(), brute_force(rows))


@pytest.mark.parametrize(
    ("rows", "number"),
    [
        (make_embedding_rows(900, 8), np.int64),
        ([(7, [], None)], np.int64),
        (
            [
                (i, [math.ldexp(i % 300 - 149, 44), i / 7, 0.0, 1e9], 1)
                for i in range(310)
            ],
            object,
        ),
    ],
    ids=["odd rows and ties", "one empty vector", "huge components"],
)
def test_compression_matches_brute_force_on_edge_cases(spark, tmp_path, rows, number):
    write_embeddings(spark, tmp_path, rows)
    assert_same_rows(
        compress_embeddings(spark, str(tmp_path)).collect(), brute_force(rows, number)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_embeddings(spark, tmp_path, [])
    assert compress_embeddings(spark, str(tmp_path)).collect() == []


def test_error_equals_squared_distance_to_decoded_vector(spark):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-99, 99, (120, 6)).tolist())
    )
    vectors_df = with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    codebooks = fit_codebooks(vectors_df, n_parts=3, rounds=2, n_entries=8)
    decoded = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks).collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert row.error == round(math.dist(row.vector, rows[row.vec_id][1]) ** 2)
        assert (len(row.code), row.key) == (3, "x")
