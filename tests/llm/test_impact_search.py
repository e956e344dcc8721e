import math

import numpy as np
import pytest

from gigsheet.llm.impact_index import ImpactIndex
from gigsheet.llm.impact_search import (
    build_index,
    quantise,
    search_index,
    top_inner_products,
)
from tests.llm.samples import with_colliding_columns
from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantise(with_colliding_columns(df))


def brute_force(rows, k, every=10):
    valid_rows = [
        (i, tuple(math.floor(256 * x) for x in vector))
        for i, vector in rows
        if None not in (i, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {row for row in valid_rows if row[0] % every == 0}:
        neg_scores = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in valid_rows
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("tile_rows", [40, 8192])
def test_top_inner_products_match_brute_force(spark, tile_rows):
    rows = list(enumerate(np.random.default_rng(0).normal(0, 0.2, (260, 12)).tolist()))
    rows += [(i, rows[10][1]) for i in range(300, 430)] + [rows[20], *[rows[21]] * 9]
    edge_cases = [
        None,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [],
        [0.0] * 12,
        [0.5],
        [900.0] * 20,
    ]
    rows += [(500 + 10 * i, vector) for i, vector in enumerate(edge_cases)] + [
        (None, [9.0] * 12)
    ]
    vectors = make_vectors_df(spark, rows)
    result_df = top_inner_products(
        vectors, vectors.filter("vec_id % 10 = 0"), 5, tile_rows=tile_rows
    )
    assert_same_rows(result_df.collect(), brute_force(rows, 5))
    assert "Join" not in get_final_plan(
        result_df
    ) and "Broadcast" not in get_final_plan(result_df)


def test_pruning_keeps_top_k_and_leaves_few_candidates():
    vectors = np.random.default_rng(1).normal(0, 32, (4000, 64)).astype(np.int64)
    index = ImpactIndex.build(np.arange(4000), vectors)
    for query_idx, candidates, _ in index.possible_members(
        np.arange(50), vectors[:50], 5, -np.inf
    ):
        top_k = np.argsort(-(vectors @ vectors[query_idx]), kind="stable")[1:6]
        assert set(top_k) <= set(candidates) and len(candidates) < 260


@pytest.mark.parametrize(("spread", "most_read"), [(0, 0.95), (0.5, 0.5)])
def test_index_is_reused_across_groups_and_score_thresholds_reduce_postings_read(
    spark, monkeypatch, record_property, spread, most_read
):
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(3000, 32))
    scales = rng.lognormal(0, spread, 3000) / np.linalg.norm(directions, axis=1)
    rows = list(enumerate((directions * scales[:, None]).tolist()))
    vectors = make_vectors_df(spark, rows)
    index = build_index(vectors, shard_rows=200)
    queries = vectors.filter("vec_id % 50 = 0")
    shards = [ImpactIndex.from_bytes(row["index"]) for row in index.collect()]
    assert sorted(np.concatenate([shard.ids for shard in shards])) == list(range(3000))

    monkeypatch.delattr(ImpactIndex, "build")
    n_read = spark.sparkContext.accumulator(0)
    result_df = search_index(index, queries, 5, group_rows=20, postings_read=n_read)
    assert_same_rows(result_df.collect(), brute_force(rows, 5, every=50))

    ids, matrix = map(np.array, zip(*queries.collect()))
    baseline = sum(
        n
        for shard in shards
        for *_, n in shard.possible_members(ids, matrix, 5, -np.inf)
    )
    record_property("postings", (n_read.value, baseline))
    assert 0 < n_read.value < most_read * baseline


def test_handles_fewer_than_k_vectors_overflow_and_empty_input(spark):
    pair_df = make_vectors_df(spark, [(0, [1e15]), (1, [-1e15])])
    min_score = -(2**63 - 1)
    assert collect_sorted_rows(top_inner_products(pair_df, pair_df, 5)) == [
        (0, 1, 1, min_score),
        (1, 1, 0, min_score),
    ]
    empty_df = make_vectors_df(spark, [])
    assert top_inner_products(empty_df, pair_df, 5).collect() == []
    assert top_inner_products(pair_df, empty_df, 5).collect() == []
