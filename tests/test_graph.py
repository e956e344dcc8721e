"""Test graph analyses and show identity against brute-force references or quality metrics."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, count, permutations

import numpy as np
import pytest

from gigsheet.operators.neighbourhoods import label_communities, build_neighbour_pairs
from gigsheet.plans.artists.graph import (
    artist_communities,
    artist_embeddings,
    artist_influence,
    communities,
    genre_propagation,
)
from gigsheet.plans.catalog.identity import (
    build_identity_clusters,
    show_identity_clusters,
)
from gigsheet.sources.commits import read_published
from gigsheet.sources.scratch import LoopState
from tests.support.compare import (
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.support.plain import connected_components, edit_distance_of


@pytest.fixture(scope="module")
def links(rough_db):
    return fetch_definition_rows(rough_db, "artist_links")


def test_influence_matches_power_iteration(spark, rough_dir, links):
    artists, endpoints = np.unique(links, return_inverse=True)
    src, dst = endpoints.reshape(-1, 2).T
    size = len(artists)
    out_links = np.bincount(src, minlength=size)
    scores = np.full(size, 1 / size)
    for _ in range(200):
        inflow = np.bincount(dst, scores[src] / out_links[src], size)
        scores = 0.15 / size + 0.85 * (inflow + scores[out_links == 0].sum() / size)
    actual = dict(
        collect_sorted_rows(artist_influence(spark, rough_dir), "artist_id", "score")
    )
    assert actual == pytest.approx(dict(zip(artists, scores)), rel=1e-3)


def test_genres_propagate_breadth_first(spark, rough_dir, rough_db, links):
    tagged = fetch_definition_rows(
        rough_db, "artist_dimension_merge", "artist_id, genres"
    )
    known_genres = {artist: set(genres) for artist, genres in tagged if genres}
    expected = {
        node: (None, None, None)
        for link in links
        for node in link
        if node not in known_genres
    }
    for iteration in count(1):
        votes = defaultdict(Counter)
        for src, dst in links:
            if src not in known_genres and dst in known_genres:
                votes[src].update(known_genres[dst])
        if not votes:
            break
        for artist, counts in votes.items():
            genre = max(sorted(counts), key=counts.get)
            known_genres[artist], expected[artist] = {genre}, (
                genre,
                iteration,
                counts[genre],
            )
    assert iteration > 2
    actual = genre_propagation(spark, rough_dir).collect()
    assert_same_rows(
        actual, [(artist, *assignment) for artist, assignment in expected.items()]
    )


def test_detects_planted_communities_despite_hub_node(spark):
    groups = {
        genre: [f"{genre}{n}" for n in range(6)] for genre in ("folk", "jazz", "punk")
    }
    links = [link for members in groups.values() for link in permutations(members, 2)]
    links += [(member, "star") for members in groups.values() for member in members]
    tagged = [
        (member, [genre]) for genre in ("folk", "jazz") for member in groups[genre]
    ]
    communities_df = communities(
        spark.createDataFrame(links, "src string, dst string"),
        spark.createDataFrame(tagged, "artist_id string, genres array<string>"),
    )
    planted_df = communities_df.filter("artist_id <> 'star'")
    assert collect_sorted_rows(
        planted_df, "artist_id", "community_id", "typical_genres"
    ) == [
        (member, members[0], [] if genre == "punk" else [genre])
        for genre, members in groups.items()
        for member in members
    ]


def test_communities_have_high_modularity_and_bounded_size(spark, rough_dir, links):
    rows = artist_communities(spark, rough_dir).collect()
    community = {row.artist_id: row.community_id for row in rows}
    sizes = Counter(community.values())
    assert sorted(row.artist_id for row in rows) == sorted(
        {node for link in links for node in link}
    )
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert max(sizes.values()) < len(rows) / 5

    volumes = Counter(community[node] for link in links for node in link)
    internal_share = np.mean([community[src] == community[dst] for src, dst in links])
    chance_share = sum((volume / (2 * len(links))) ** 2 for volume in volumes.values())
    assert internal_share - chance_share > 0.6

    edge_counts = Counter([*links, *((dst, src) for src, dst in links)])
    degrees = Counter(node for node, _ in edge_counts)
    votes = defaultdict(Counter)
    for (node, neighbour), n_links in [
        *edge_counts.items(),
        *(((node, node), 1) for node in degrees),
    ]:
        votes[node][community[neighbour]] += np.ceil(
            1e6 * n_links / np.sqrt(degrees[neighbour])
        )
    assert all(
        node_votes[community[node]] == max(node_votes.values())
        for node, node_votes in votes.items()
    )

    internal_degrees = Counter(
        node
        for node, neighbour in edge_counts
        if community[node] == community[neighbour]
    )
    shares = {node: internal_degrees[node] / degree for node, degree in degrees.items()}
    assert {row.artist_id: row.inside_share for row in rows} == pytest.approx(shares)


def test_label_communities_raises_if_not_converged(spark):
    links_df = spark.createDataFrame(permutations("abcd", 2), "src string, dst string")
    with pytest.raises(RuntimeError, match="not settled"):
        label_communities(build_neighbour_pairs(links_df), max_steps=1)


def test_edges_of_converged_communities_are_not_reshuffled(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    shuffled_counts = []
    original_save = LoopState.save

    def counting_save(state, df):
        shuffled_counts.append(count_shuffled_rows(df))
        return original_save(state, df)

    monkeypatch.setattr(LoopState, "save", counting_save)
    groups = [sorted(f"{group}-{n}" for n in range(20)) for group in range(40)]
    links = [link for members in groups for link in permutations(members, 2)]
    links_df = spark.createDataFrame([*links, (None, "0-0")], "src string, dst string")
    nodes_by_label = defaultdict(list)
    for node, label in label_communities(build_neighbour_pairs(links_df)).collect():
        nodes_by_label[label].append(node)
    assert nodes_by_label.pop(None) == [None]
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(groups)
    assert max(shuffled_counts[-3:]) < len(links) / 4


def test_linked_artists_have_similar_unit_norm_embeddings(
    spark, rough_dir, links, tmp_path
):
    rows = artist_embeddings(spark, rough_dir, str(tmp_path)).collect()
    assert_same_rows(
        read_published(spark, str(tmp_path / "artist_vectors")).collect(), rows
    )
    degrees = Counter(node for pair in set(map(frozenset, links)) for node in pair)
    assert {row.artist_id: row.n_neighbours for row in rows} == degrees
    vectors = np.array([row.embedding for row in rows])
    assert vectors.shape == (len(degrees), 32)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)

    index = {row.artist_id: n for n, row in enumerate(rows)}
    similarity = vectors @ vectors.T
    percentile_ranks = [
        np.mean(similarity[index[a], index[b]] > similarity[index[a]]) for a, b in links
    ]
    assert np.mean(percentile_ranks) >= 0.9


def reference_identity_clusters(shows):
    acts_by_venue_date = defaultdict(dict)
    for venue_id, act, day, n_sightings in shows:
        acts_by_venue_date[venue_id, day][act] = n_sightings
    for (venue_id, day), acts in acts_by_venue_date.items():
        similar_pairs = [
            (a, b)
            for a, b in combinations(sorted(acts), 2)
            if b.startswith(tuple(a + separator for separator in " \n:,"))
            or (abs(len(a) - len(b)) <= 2 and edit_distance_of(a, b) <= 2)
        ]
        for cluster in connected_components(acts, similar_pairs):
            canonical = max(sorted(cluster), key=acts.get)
            yield from (
                (venue_id, act, day, canonical, len(cluster)) for act in cluster
            )


def test_show_identity_matches_brute_force(spark, sample_dir, sample_db):
    shows = fetch_definition_rows(
        sample_db, "show_catalog", "venue_id, act, show_date, n_sightings"
    )
    expected = list(reference_identity_clusters(shows))
    assert max(size for *_, size in expected) > 1
    assert_same_rows(show_identity_clusters(spark, sample_dir).collect(), expected)


def test_show_identity_merges_transitive_matches_in_oversized_block(spark, monkeypatch):
    monkeypatch.setattr("gigsheet.operators.edit_distance.BLOCK_ROWS", 4)
    acts = ["owls", "owls: live", "owls: life!", "owls\ntour", "owlsley band"]
    acts += ["🎷é x", "🎷é x, yz", "a", "b"]
    shows = [(1, act, date(2023, 1, 13), n % 3) for n, act in enumerate(acts)]
    shows.append((2, "owls", date(2023, 1, 13), 9))
    schema = "venue_id long, act string, show_date date, n_sightings long"
    shows_df = spark.createDataFrame(shows, schema)
    assert_same_rows(
        build_identity_clusters(shows_df).collect(), reference_identity_clusters(shows)
    )
