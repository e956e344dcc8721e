"""Recommends acts to venues with a sparse item-to-item model.

The model estimates how often a venue that books an act also books each of its related artists.
Restricting it to those links keeps training linear, because it avoids generating all pairs of a
venue's bookings. An act's score for a venue is the sum of these affinities plus the fraction of
all venues that book it. Each recommendation list is the exact top-k by that score.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from gigsheet.operators.grouping import top_k
from gigsheet.operators.joins import lookup, tiled_join
from gigsheet.operators.ordered import with_row_index
from gigsheet.plans.artists.answers import (
    read_act_artists,
    read_related,
    build_related_links,
)
from gigsheet.plans.catalog.sightings import read_shows
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder

# Smoothing prior: each link starts with one co-booking out of this many venues.
PRIOR_VENUES = 10


def hold_out_latest(
    bookings: DataFrame, min_bookings: int
) -> tuple[DataFrame, DataFrame]:
    """Hold out the latest booking of each venue with at least ``min_bookings`` bookings.

    Returns the training bookings, and the test venues with their ``held_out_act``.
    """
    test_venues = materialize(
        bookings.groupBy("venue_id")
        .agg(
            max_by("act", struct("booked_for", "act")).alias("held_out_act"),
            count("*").alias("n_booked"),
        )
        .filter(col("n_booked") >= min_bookings)
    )
    held_out = test_venues.select("venue_id", col("held_out_act").alias("act"))
    return (
        materialize(bookings.join(held_out, ["venue_id", "act"], "anti")),
        test_venues,
    )


def compute_popularity(train_df: DataFrame) -> DataFrame:
    """Compute each act's ``base_rate`` (fraction of venues booking it) and 0-based rank ``place``."""
    counts = train_df.groupBy("act", "artist_id").agg(count("*").alias("n_venues"))
    ranked = with_row_index(
        materialize(counts.withColumn("rarity", -col("n_venues"))), ["rarity", "act"]
    )
    base_rate = col("n_venues") / train_df.select("venue_id").distinct().count()
    return ranked.select(
        "act", "artist_id", base_rate.alias("base_rate"), col("row_idx").alias("place")
    )


def compute_affinities(
    train_df: DataFrame, popularity: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(booked, act, affinity)`` for each pair of related acts.

    The affinity is the smoothed fraction of venues with ``booked`` that also book ``act``.
    """
    sources = popularity.select(
        col("artist_id").alias("src"), col("act").alias("booked")
    )
    targets = popularity.select(col("artist_id").alias("dst"), "act")
    related = lookup(lookup(links, sources, "src", "inner"), targets, "dst", "inner")
    bookings = train_df.select("venue_id", "act")
    candidates = lookup(bookings.toDF("venue_id", "booked"), related, "booked", "inner")
    outcomes = candidates.join(
        bookings.withColumn("taken", lit(1)), ["venue_id", "act"], "left"
    )
    affinity = (count("taken") + 1) / (count("*") + PRIOR_VENUES)
    return outcomes.groupBy("booked", "act").agg(affinity.alias("affinity"))


def get_popular_candidates(
    venues: DataFrame, popularity: DataFrame, size: int
) -> DataFrame:
    """Pair each venue with the most popular acts, up to rank ``n_booked + size``.

    The range join uses rank buckets that double in width, so even the largest venue needs few
    join keys.
    """

    def rank_bucket(rank: Column) -> Column:
        return length(F.bin(rank))

    max_rank = col("n_booked") + size
    venue_buckets = venues.withColumn(
        "band", explode(sequence(lit(1), rank_bucket(max_rank)))
    )
    top_acts = popularity.filter(
        col("place") <= lit(venues.agg(F.max(max_rank)).first()[0])
    )
    act_buckets = top_acts.withColumn("band", rank_bucket(col("place")))
    return tiled_join(venue_buckets, act_buckets, ["band"]).filter(
        col("place") <= max_rank
    )


def score_candidates(
    venues: DataFrame,
    train_df: DataFrame,
    popularity: DataFrame,
    affinities: DataFrame,
    size: int,
) -> DataFrame:
    """``(venue_id, act, score, place)`` for every new act that could make a venue's list.

    An act without affinity scores by popularity alone. So beside the related acts, only the
    most popular ones can.
    """
    booked = lookup(train_df, venues, "venue_id", "semi").select("venue_id", "act")
    related = lookup(booked.toDF("venue_id", "booked"), affinities, "booked", "inner")
    popular = get_popular_candidates(venues, popularity, size).withColumn(
        "affinity", lit(0.0)
    )
    columns = ["venue_id", "act", "affinity"]
    candidates = (
        related.select(*columns)
        .union(popular.select(*columns))
        .groupBy("venue_id", "act")
        # Decimal sums are order-independent, which keeps ties deterministic.
        .agg(
            F.sum(col("affinity").cast("decimal(8,7)")).cast("double").alias("affinity")
        )
        .join(booked, ["venue_id", "act"], "anti")
    )
    score = col("affinity") + col("base_rate")
    return lookup(candidates, popularity, "act").select(
        "venue_id", "act", score.alias("score"), "place"
    )


def venue_act_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 10,
    min_bookings: int = 5,
) -> DataFrame:
    """Return the acts each venue is most likely to book next, with its held-out latest booking.

    The report compares the hit rate on held-out bookings against a popularity baseline.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/venue_act_recommender"
    shows = read_shows(spark, data_dir)
    first_shows = shows.groupBy("venue_id", "act").agg(
        F.min("show_date").alias("booked_for")
    )
    artists = read_act_artists(spark, data_dir).select("act", "artist_id")
    bookings = materialize(lookup(first_shows, artists, "act", "inner"))
    train_df, venues = hold_out_latest(bookings, min_bookings)

    popularity = publish_table(compute_popularity(train_df), f"{path}/popularity")
    links = build_related_links(read_related(spark, data_dir))
    affinities = publish_table(
        compute_affinities(train_df, popularity, links), f"{path}/affinities"
    )
    scored = materialize(
        score_candidates(venues, train_df, popularity, affinities, size)
    )
    recommendations = top_k(scored, ["venue_id"], [desc("score"), "place"], size).join(
        venues, "venue_id"
    )
    baseline = top_k(scored, ["venue_id"], ["place"], size).join(venues, "venue_id")

    hit_rate = try_divide(
        count_if(col("act") == col("held_out_act")), lit(venues.count())
    )
    report = recommendations.agg(hit_rate.alias("hit_rate")).withColumn(
        "baseline_hit_rate", baseline.agg(hit_rate).scalar()
    )
    publish_table(report, f"{path}/report")
    return recommendations.select("venue_id", "rank", "act", "score", "held_out_act")
