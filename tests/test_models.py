"""Test that the models beat their baselines on held-out data and report correct metrics."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from gigsheet.models import event_genre, ticket_price
from gigsheet.models.act_recommender import (
    get_popular_candidates,
    venue_act_recommender,
)
from gigsheet.models.sell_out import build_sell_out_features, sell_out_model
from gigsheet.models.venue_segments import assign_segments, venue_segments
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.catalog.sightings import read_sightings
from gigsheet.plans.tickets.events import read_events
from gigsheet.sources.commits import read_published
from tests.support.compare import (
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
)
from tests.support.tables import (
    event,
    response,
    make_scrape_row,
    search,
    venue,
    write_tables,
)

TEST_START_DATE = date(2023, 9, 1)


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Return a function that runs a job and collects its result and one published table."""

    def run_job(job, table="report"):
        rows = job(spark, sample_dir, str(tmp_path)).collect()
        return (
            rows,
            read_published(spark, str(tmp_path / job.__name__ / table)).collect(),
        )

    return run_job


def test_price_model(run, sample_db):
    events = fetch_definition_rows(
        sample_db, "music_events", "event_id, date, low_price"
    )
    training = {
        key: price
        for key, day, price in events
        if price is not None and day < TEST_START_DATE
    }
    rows, (report,) = run(ticket_price.ticket_price_model)
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (k, "unpriced" if p is None else "test", p)
            for k, _, p in events
            if k not in training
        ],
    )
    assert all(0 <= row.predicted_price < 1000 for row in rows)
    actual, predicted = np.array([row[2:] for row in rows if row.split == "test"]).T
    mae = np.abs(actual - predicted).mean()
    assert mae <= 0.9 * np.abs(actual - np.median(list(training.values()))).mean()
    assert report.mean_absolute_error == pytest.approx(mae)


def test_price_offsets_separate_genre_and_venue_effects(spark):
    genres = {"Jazz": 0.5, "Punk": -0.5}
    venues = {"hall": 0.25, "Jazz": -0.25}
    rows = [
        (g, v, 3.0, 3 + genres[g] + venues[v]) for g in genres for v in venues
    ] * 100
    schema = "genre_key string, venue_key string, prediction double, log_price double"
    model = SQLTransformer(statement="SELECT * FROM __THIS__")
    offsets = ticket_price.fit_price_offsets(model, spark.createDataFrame(rows, schema))
    test_rows = [
        *rows[:4],
        ("Jazz", "new", 3.0, 3.5),
        ("new", "hall", 3.0, 3.25),
        ("", "", 3.0, 3.0),
    ]
    scored_df = ticket_price.predict_prices(
        model, offsets, spark.createDataFrame(test_rows, schema)
    )
    log_prices, predicted = np.array(
        collect_sorted_rows(scored_df, "log_price", "predicted_price")
    ).T
    assert len(predicted) == len(test_rows)
    assert predicted == pytest.approx(np.expm1(log_prices), rel=0.01)


def test_genre_model(run, sample_db):
    events = fetch_definition_rows(
        sample_db, "music_events", "event_id, date, nullif(genre, 'Undefined')"
    )
    training = {
        key: genre for key, day, genre in events if genre and day < TEST_START_DATE
    }
    rows, (report,) = run(event_genre.event_genre_model)
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (k, "test" if genre else "unlabelled")
            for k, _, genre in events
            if k not in training
        ],
    )
    genres = Counter(training.values())
    assert all(
        row.predicted_genre in genres and 0 <= row.confidence <= 1 for row in rows
    )
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([row.genre == row.predicted_genre for row in test_rows])
    baseline = np.mean([row.genre == max(genres, key=genres.get) for row in test_rows])
    assert accuracy >= baseline + 0.2
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


@pytest.mark.parametrize(
    ("job", "answers", "prediction"),
    [
        (
            ticket_price.ticket_price_model,
            {"low_price": 1.0, "high_price": 2.0},
            "predicted_price",
        ),
        (event_genre.event_genre_model, {"genre": "Polka"}, "confidence"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tiny_dir, monkeypatch, job, answers, prediction
):
    expected = collect_sorted_rows(job(spark, tiny_dir), "event_id", prediction)
    is_held_out = col("date") >= TEST_START_DATE
    relabelled_df = read_events(spark, tiny_dir).withColumns(
        {
            name: when(is_held_out, value).otherwise(col(name))
            for name, value in answers.items()
        }
    )
    monkeypatch.setattr(f"{job.__module__}.read_events", lambda *_: relabelled_df)
    assert_same_rows(
        collect_sorted_rows(job(spark, tiny_dir), "event_id", prediction), expected
    )


def test_sell_out_model(run, sample_db):
    shows = fetch_definition_rows(
        sample_db, "sell_out_times", "venue_id, act, show_date, sold_out"
    )
    rows, (report,) = run(sell_out_model)
    assert_same_rows(
        [row[:4] for row in rows],
        [show for show in shows if show[2] >= TEST_START_DATE],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    pos_scores, neg_scores = (
        [row.probability for row in rows if row.sold_out is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc >= 0.7
    assert report.area_under_roc == pytest.approx(auc, abs=0.01)


def test_sell_out_features_ignore_later_sightings(spark, tmp_path):
    scrapes = [make_scrape_row(1, 0, "a"), make_scrape_row(1, 1, "b")]
    scrapes += [make_scrape_row(2, 0, "b", "$90"), make_scrape_row(3, 0, "b", None)]
    data_dir = write_tables(tmp_path, venues=[venue(1)], scraped_shows=scrapes)
    features_df = build_sell_out_features(
        read_sightings(spark, data_dir), read_act_artists(spark, data_dir)
    )
    seen_once, sold_out = features_df.orderBy("act").collect()
    assert (seen_once.sold_out, sold_out.sold_out) == (False, True)
    assert seen_once.features == sold_out.features


def test_venue_segments(run, sample_db):
    genres = dict(fetch_definition_rows(sample_db, "act_artists", "act, genres"))
    tags = defaultdict(list)
    for venue_id, act in fetch_definition_rows(
        sample_db, "show_catalog", "venue_id, act"
    ):
        if genres.get(act):
            tags[venue_id].append(genres[act])
    rows, published_profiles = run(venue_segments, "profiles")
    eligible_venues = [
        (venue_id, len(shows)) for venue_id, shows in tags.items() if len(shows) >= 5
    ]
    assert_same_rows([row[:2] for row in rows], eligible_venues)

    vocabulary = sorted(
        {genre for act_genres in genres.values() for genre in act_genres or []}
    )
    profiles = np.array(
        [
            np.mean(
                [np.isin(vocabulary, act_genres) for act_genres in tags[row.venue_id]],
                axis=0,
            )
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    distances = np.linalg.norm(profiles - centroids, axis=1)
    assert set(segments) <= set(range(8))
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-6)
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert {row.segment: row.n_venues for row in published_profiles} == Counter(
        segments
    )


def test_recommender(run, sample_db):
    matched = dict(fetch_definition_rows(sample_db, "act_artists", "act, 1"))
    booked = defaultdict(list)
    shows = fetch_definition_rows(sample_db, "show_catalog", "show_date, act, venue_id")
    for _, act, venue_id in sorted(shows):
        if act in matched and act not in booked[venue_id]:
            booked[venue_id].append(act)
    held_out = {
        venue_id: acts.pop() for venue_id, acts in booked.items() if len(acts) >= 5
    }
    counts = Counter(act for acts in booked.values() for act in acts)
    popular = sorted(counts, key=lambda act: (-counts[act], act))

    rows, (report,) = run(venue_act_recommender)
    assert {row.venue_id: row.held_out_act for row in rows} == held_out
    hits, baseline_hits = [], []
    for venue_id, act in held_out.items():
        _, ranks, acts, scores, _ = zip(
            *sorted(row for row in rows if row.venue_id == venue_id)
        )
        candidates = [
            candidate for candidate in popular if candidate not in booked[venue_id]
        ]
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(acts) & set(candidates)) == 10
        hits.append(act in acts)
        baseline_hits.append(act in candidates[:10])
    assert sum(hits) > sum(baseline_hits)
    assert tuple(report) == pytest.approx((np.mean(hits), np.mean(baseline_hits)))


def test_event_models_handle_single_training_row(spark, tmp_path):
    train_event = event("a", price=20)
    test_event = event("b", "2023-10-01T20:00:00Z")
    train_event["classifications"][0]["genre"] = {"name": "Folk"}
    del test_event["name"], test_event["_embedded"]
    data_dir = write_tables(
        tmp_path, ticket_responses=[response(1, train_event, test_event)]
    )
    prices = collect_sorted_rows(ticket_price.ticket_price_model(spark, data_dir))
    assert prices == [("b", "unpriced", None, pytest.approx(20))]
    genres = collect_sorted_rows(event_genre.event_genre_model(spark, data_dir))
    assert genres == [("b", "unlabelled", None, "Folk", 1.0)]


def test_show_models_handle_single_venue_without_sell_outs(spark, tmp_path):
    scrapes = [make_scrape_row(1, position, act) for position, act in enumerate("abcd")]
    scrapes += [
        make_scrape_row(1, 9, "e", date="Sun, Oct 01"),
        make_scrape_row(2, 0, "f", venue_id=2),
    ]
    hits = [{"name": act, "genres": ["folk", None, "folk"]} for act in "abcdef"]
    data_dir = write_tables(
        tmp_path,
        venues=[venue(1), venue(2)],
        scraped_shows=scrapes,
        artist_search=[
            search(response_id, hit["name"], hit)
            for response_id, hit in enumerate(hits)
        ],
    )
    assert collect_sorted_rows(
        sell_out_model(spark, data_dir), "act", "probability"
    ) == [("e", 0.0)]
    untrained_df = sell_out_model(spark, data_dir, test_from="2020-01-01")
    assert set(collect_sorted_rows(untrained_df, "probability")) == {(0.5,)}
    assert collect_sorted_rows(venue_segments(spark, data_dir)) == [(1, 5, 0, 0.0)]
    recommendations_df = venue_act_recommender(spark, data_dir)
    assert collect_sorted_rows(
        recommendations_df, "venue_id", "rank", "act", "held_out_act"
    ) == [(1, 1, "f", "e")]


def test_genre_features_have_no_hash_collisions(spark):
    # These two genres collide when hashed to 256 buckets.
    rows = [(i, ["anchor pop", "badger soul"][i % 2], 1.0) for i in range(10)]
    profiles_df = spark.createDataFrame(
        rows, "venue_id long, genre string, share double"
    )
    genre_segments = {
        (row.venue_id % 2, row.segment)
        for row in assign_segments(profiles_df, 8).collect()
    }
    assert len(genre_segments) == len({segment for _, segment in genre_segments}) == 2


def test_fit_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("gigsheet.models.training.MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        sell_out_model(spark, sample_dir)


def test_popular_candidates_join_is_spread_across_partitions(spark):
    venues_df = spark.range(40_000).selectExpr("id AS venue_id", "5 AS n_booked")
    popularity_df = spark.range(1000).selectExpr("string(id) AS act", "id AS place")
    partition_counts_df = (
        get_popular_candidates(venues_df, popularity_df, 10)
        .groupBy("place", spark_partition_id())
        .count()
    )
    per_rank_df = partition_counts_df.groupBy("place").agg(
        F.sum("count"), F.max("count") < 16_000
    )
    assert_same_rows(
        per_rank_df.collect(), [(rank, 40_000, True) for rank in range(16)]
    )
