"""Test the generic operators against brute force, with limits lowered to cover every branch."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from gigsheet.functions.geo import place
from gigsheet.operators import components, edit_distance, ordered, sieve, spatial
from gigsheet.operators.grouping import earliest_per_key, latest_per_key, top_k
from gigsheet.operators.joins import lookup, tiled_join
from gigsheet.operators.pagerank import pagerank
from gigsheet.operators.set_similarity import find_similar_sets
from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted_rows
from tests.support.plain import connected_components, edit_distance_of, distance_metres


@pytest.fixture
def rng():
    return random.Random(7)


def test_latest_and_earliest_keep_null_values(spark):
    data = [(1, 1, "a"), (1, 2, None), (1, 2, None)]
    df = spark.createDataFrame(data, "k int, at int, v string")
    assert collect_sorted_rows(latest_per_key(df, ["k"], "at")) == [(1, 2, None)]
    assert collect_sorted_rows(earliest_per_key(df, ["k"], "at")) == [(1, 1, "a")]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_hot_key(spark, k):
    df = spark.range(5000).withColumn("is_cold", col("id") < 2)
    expected = [(1, True, 1), (0, True, 2)] + [
        (5000 - n, False, n) for n in range(1, k + 1)
    ]
    assert_same_rows(top_k(df, ["is_cold"], [desc("id")], k).collect(), expected)


def test_lookup_uses_skew_join_even_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000).withColumn("key", expr("if(id < 100, id, 0)"))
    lookup_df = (
        spark.range(50).groupBy(col("id").alias("key")).agg(F.count("*").alias("n"))
    )

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum("n"), F.max("id"))

    assert "skew=true" not in get_final_plan(
        aggregate_by_key(df.join(lookup_df, "key", "left"))
    )
    assert "skew=true" in get_final_plan(aggregate_by_key(lookup(df, lookup_df, "key")))


def test_tiled_join_returns_each_pair_once(spark, rng):
    left, right = (
        [(rng.choice([0, 0, 0, 1, 2, None]), n) for n in range(60)] for _ in range(2)
    )
    left += [left[0], (3, 0)]
    joined_df = tiled_join(
        spark.createDataFrame(left, "key int, a int"),
        spark.createDataFrame(right, "key int, b int"),
        ["key"],
        tile_rows=12,
    )
    expected = [
        (k, a, b) for (k, a), (j, b) in product(left, right) if k == j and k is not None
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(200).select(lit(0).alias("key"), "id") for _ in range(2)
    )
    joined_df = tiled_join(
        left_df.toDF("key", "a"), right_df.toDF("key", "b"), ["key"], tile_rows=20
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 40_000 and max(sizes) < 16_000


def test_scans_carry_state_across_slices_of_hot_keys(spark, rng, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 25)
    data = [
        (rng.choice(["hot", None, f"cold {n % 90}"]), n, rng.choice([n, *[None] * 30]))
        for n in range(1500)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "key string, at int, value int"
    )
    value = col("value")
    scanned_df = ordered.OrderedGroups(df, ["key"], ["at"]).scan(
        df,
        last=ordered.last_before(value),
        next=ordered.first_after(value),
        before=ordered.sum_before(value),
        after=ordered.sum_after(value),
    )
    expected = []
    for key, position, _ in data:
        non_null = [v for k, _, v in data if k == key and v is not None]
        before = [v for v in non_null if v < position]
        after = [v for v in non_null if v > position]
        nearest = max(before, default=None), min(after, default=None)
        expected.append((position, *nearest, sum(before), sum(after)))
    assert_same_rows(
        collect_sorted_rows(scanned_df, "at", "last", "next", "before", "after"),
        expected,
    )
    assert max(Counter(collect_sorted_rows(scanned_df, "key", "_slice")).values()) < 100


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_row_index_is_dense_and_ordered(spark, monkeypatch, size):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 30)
    df = spark.range(size).select(col("id").cast("string").alias("text")).repartition(3)
    expected = [
        (text, index) for index, text in enumerate(sorted(map(str, range(size))))
    ]
    assert_same_rows(ordered.with_row_index(df, ["text"]).collect(), expected)


def test_connected_components_of_chain_star_and_random_graphs(
    spark, rng, settings, monkeypatch
):
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(5000, 5000), edges[0]]
    nodes_by_component = defaultdict(set)
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == connected_components(
        [], edges
    )


def test_pagerank_matches_linear_system_solution(spark, rng):
    size = 150
    links = {(n, 0) for n in range(1, 60)} | {(n, n + 1) for n in range(60, size - 3)}
    links |= {(size - 2, size - 1), (size - 1, size - 2), (5, size - 1)}
    links |= {tuple(rng.sample(range(1, 80), 2)) for _ in range(120)}
    transitions = np.zeros((size, size))
    for src, dst in links:
        transitions[dst, src] = 1
    in_links = transitions.sum(1)
    out_links = transitions.sum(0)
    transitions[:, out_links == 0] = 1
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions / transitions.sum(0),
        np.full(size, 0.15 / size),
    )

    actual = sorted(
        pagerank(spark.createDataFrame(sorted(links), "src int, dst int")).collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-3)
    assert [(row.in_links, row.out_links) for row in actual] == list(
        zip(in_links, out_links)
    )


def test_close_pairs_match_brute_force_in_oversized_blocks(spark, rng, monkeypatch):
    monkeypatch.setattr(edit_distance, "BLOCK_ROWS", 12)

    def generate_texts():
        stems = ("".join(rng.choices("abé🎷", k=rng.randrange(8))) for _ in range(150))
        return sorted({stem + rng.choice(["", " trio"]) for stem in stems})

    probes = generate_texts()
    targets = generate_texts()
    pairs_df = edit_distance.find_close_pairs(
        spark.createDataFrame(zip(probes), "probe string"),
        spark.createDataFrame(zip(targets), "target string"),
    )
    distances = [(a, b, edit_distance_of(a, b)) for a, b in product(probes, targets)]
    assert_same_rows(pairs_df.collect(), [pair for pair in distances if pair[2] <= 2])


def test_one_edit_pairs_match_brute_force(spark, rng):
    probes, targets = (
        sorted({"".join(rng.choices("abé🎷", k=rng.randrange(7))) for _ in range(200)})
        for _ in range(2)
    )
    pairs_df = edit_distance.find_one_edit_pairs(
        spark.createDataFrame(zip([None, *probes]), "probe string"),
        spark.createDataFrame(zip([None, *targets]), "target string"),
    )
    distances = [(a, b, edit_distance_of(a, b)) for a, b in product(probes, targets)]
    assert_same_rows(pairs_df.collect(), [pair for pair in distances if pair[2] <= 1])


def test_close_pairs_match_brute_force_for_numbered_names(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "BLOCK_ROWS", 30)
    targets = [f"open mic no. {number} tonight" for number in range(0, 3000, 7)]
    probes = [
        "open mic no. 1400 tonight",
        "pen mic no. 1401 tonight",
        "open mic no.  tonight",
    ]
    probes += ["open mic no. 14 tonigth", "open mic no. 1400 tonight!!", "open", ""]
    pairs_df = edit_distance.find_close_pairs(
        spark.createDataFrame(
            [(1, probe) for probe in probes], "night int, probe string"
        ),
        spark.createDataFrame(
            [(1, target) for target in targets], "night int, target string"
        ),
        within=["night"],
    )
    distances = [(1, a, b, edit_distance_of(a, b)) for a, b in product(probes, targets)]
    assert_same_rows(pairs_df.collect(), [pair for pair in distances if pair[3] <= 2])


def test_spanning_mode_connects_similar_names_with_one_pair_each(spark):
    names = [f"night {chr(0x4E00 + i)}{chr(0x5E00 + i)} live" for i in range(600)]
    probes_df = spark.createDataFrame(
        [(1, name) for name in names], "night int, probe string"
    )
    targets_df = probes_df.toDF("night", "target")
    pairs_df = edit_distance.find_close_pairs(
        probes_df, targets_df, ["night"], spanning=True
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df, "probe", "target"),
        [(name, names[0]) for name in names],
    )
    assert (
        edit_distance.find_close_pairs(probes_df, targets_df, ["night"]).count()
        == len(names) ** 2
    )


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_prefiltered_lookup_matches_left_join_even_with_saturated_bitmap(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(4000).selectExpr("nullif(id, 7) AS key")
    lookup_df = spark.range(0, 5000, 10).selectExpr("id AS key", "-id AS value")
    expected = df.join(lookup_df, "key", "left").collect()
    assert_same_rows(sieve.prefiltered_lookup(df, lookup_df, "key").collect(), expected)
    assert (sieve.sieve(df, lookup_df, "key")[0].count() < 600) == (max_words > 1)


def test_running_minima_carry_across_slices_of_hot_key(spark, rng):
    values = [rng.randrange(10_000) for _ in range(400)]
    df = spark.createDataFrame(enumerate(values), "at int, v int")
    scanned_df = ordered.OrderedGroups(df, [], ["at"], slice_rows=20).scan(
        df, before=ordered.min_before(col("v")), after=ordered.min_after(col("v"))
    )
    windows = [(values[:i], values[i + 1 :]) for i in range(400)]
    expected = [
        (i, *(min(window, default=None) for window in pair))
        for i, pair in enumerate(windows)
    ]
    assert_same_rows(collect_sorted_rows(scanned_df, "at", "before", "after"), expected)
    assert scanned_df.select("_slice").distinct().count() > 10


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_sets_match_brute_force(spark, rng, threshold):
    sets = [{0, *rng.sample(range(25), rng.randint(1, 12))} for _ in range(120)]
    sets += [sets[0], {100, 101, 102}, {100, 101, 102}]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= threshold
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(rows, "set_id int, member int"), threshold, 3
    )
    assert_same_rows(pairs_df.collect(), expected)


@pytest.fixture
def scattered(spark, rng):
    """Return probes, items and pairwise distances for a city, the date line and the North Pole."""

    def generate_points(count):
        centres = rng.choices(
            [(38.9, -77.0), (38.9, -77.0), (0.0, 180.0), (90.0, 0.0)], k=count
        )
        jittered = [
            (lat - abs(rng.gauss(0, 0.03)), lon + rng.gauss(0, 0.03))
            for lat, lon in centres
        ]
        return [(lat, math.remainder(lon, 360)) for lat, lon in jittered]

    def make_points_df(points, key, column):
        rows = [
            (n, *point) for n, point in enumerate([*points, (None, 0.0), (95.0, 0.0)])
        ]
        df = spark.createDataFrame(rows, f"{key} int, lat double, lon double")
        return df.select(key, place(col("lat"), col("lon")).alias(column))

    probes = generate_points(80)
    items = generate_points(300) + [(38.9, -77.0)] * 100
    distances = [
        (p, distance_metres(a, b), i)
        for (p, a), (i, b) in product(enumerate(probes), enumerate(items))
    ]
    return (
        make_points_df(probes, "probe", "origin"),
        make_points_df(items, "item", "place"),
        sorted(distances),
    )


def test_join_within_radius_matches_brute_force(scattered):
    probes_df, items_df, distances = scattered
    actual = collect_sorted_rows(
        spatial.join_within_radius(probes_df, items_df, 900),
        "probe",
        "distance_m",
        "item",
    )
    assert_same_rows(actual, [pair for pair in distances if pair[1] <= 900])


def test_nearest_matches_brute_force_when_subdividing_dense_cells(
    scattered, monkeypatch
):
    monkeypatch.setattr(spatial, "CELL_PLACES", 8)
    probes_df, items_df, distances = scattered
    expected, ranks = [], Counter()
    for probe, distance, item in distances:
        ranks[probe] += 1
        if ranks[probe] <= 5 and distance <= 3000:
            expected.append((probe, ranks[probe], item, distance))
    nearest_df = spatial.nearest(probes_df, items_df, "probe", 5, 3000, ties=["item"])
    assert_same_rows(
        collect_sorted_rows(nearest_df, "probe", "rank", "item", "distance_m"), expected
    )
