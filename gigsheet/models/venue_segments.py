"""Clusters venues by the genres that they book.

K-means runs to convergence on sparse profiles with one dimension per genre. It fits more clusters
than requested and then merges them, because a poor initialization could otherwise miss an entire
segment. Mean profiles and distances are computed in long format, with one row per venue and genre.
"""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from gigsheet.models.training import MAX_ITERATIONS, require_convergence
from gigsheet.operators.joins import lookup
from gigsheet.operators.ordered import with_row_index
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.catalog.sightings import read_shows
from gigsheet.plans.reports.venues import with_genre_sets
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder

CLUSTERS_PER_SEGMENT = 3


def build_genre_profiles(
    shows: DataFrame, artists: DataFrame, min_shows: int
) -> DataFrame:
    """Compute each genre's ``share`` of tagged shows for venues with at least ``min_shows`` such shows."""
    bookings = with_genre_sets(shows.groupBy("venue_id", "act").count(), artists)
    tagged = materialize(bookings.filter(isnotnull("genres")))
    venue_totals = tagged.groupBy("venue_id").agg(F.sum("count").alias("n_tagged"))
    genre_counts = (
        tagged.withColumn("genre", explode("genres"))
        .groupBy("venue_id", "genre")
        .agg(F.sum("count").alias("n_shows"))
    )
    profiles = lookup(
        genre_counts,
        venue_totals.filter(col("n_tagged") >= min_shows),
        "venue_id",
        "inner",
    )
    return profiles.withColumn("share", col("n_shows") / col("n_tagged"))


def _merge_clusters(
    centroids: list[np.ndarray], sizes: list[int], n_segments: int
) -> list[int]:
    """Return each cluster's segment, merging by Ward's minimum variance criterion."""
    groups = {
        (i,): (centroid, max(size, 1))
        for i, (centroid, size) in enumerate(zip(centroids, sizes))
    }

    def ward_cost(pair: tuple) -> float:
        (a, n_a), (b, n_b) = map(groups.get, pair)
        return n_a * n_b / (n_a + n_b) * np.sum((a - b) ** 2)

    while len(groups) > n_segments:
        first, second = min(combinations(groups, 2), key=ward_cost)
        (a, n_a), (b, n_b) = groups.pop(first), groups.pop(second)
        groups[first + second] = ((n_a * a + n_b * b) / (n_a + n_b), n_a + n_b)
    segment_by_cluster = {
        cluster: segment for segment, group in enumerate(groups) for cluster in group
    }
    return [segment_by_cluster[cluster] for cluster in range(len(centroids))]


def _to_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Return ``(venue_id, features)``, using JSON because no built-in creates sparse vectors."""
    genres = materialize(profiles.select("genre").distinct())
    indexed = lookup(profiles, with_row_index(genres, ["genre"]), "genre")
    entries = sort_array(collect_list(struct("row_idx", "share")))
    vector = struct(
        lit(0).alias("type"),
        lit(genres.count()).alias("size"),
        entries["row_idx"].alias("indices"),
        entries["share"].alias("values"),
    )
    as_json = to_json(struct(vector.alias("features")))
    parsed = from_json(as_json, StructType().add("features", VectorUDT()))
    return indexed.groupBy("venue_id").agg(parsed["features"].alias("features"))


def assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Cluster the venue profiles and return ``(venue_id, segment)``."""
    if profiles.isEmpty():
        return profiles.select("venue_id", lit(0).alias("segment"))
    vectors = materialize(_to_sparse_vectors(profiles))
    # The default block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(k=CLUSTERS_PER_SEGMENT * n_segments, seed=1, solver="row")
    model = k_means.setMaxIter(MAX_ITERATIONS).fit(vectors)
    require_convergence(model.summary.numIter)
    segments = _merge_clusters(
        model.clusterCenters(), model.summary.clusterSizes, n_segments
    )
    segment = get(lit(segments), "prediction").alias("segment")
    return model.transform(vectors).select("venue_id", segment)


def compute_mean_profiles(members: DataFrame) -> DataFrame:
    """Average the profiles by ``segment``, returning ``(segment, n_venues, genre, mean_share)``."""
    sizes = members.groupBy("segment").agg(count_distinct("venue_id").alias("n_venues"))
    totals = members.groupBy("segment", "genre").agg(F.sum("share").alias("total"))
    mean_share = (col("total") / col("n_venues")).alias("mean_share")
    return lookup(totals, sizes, "segment").select(
        "segment", "n_venues", "genre", mean_share
    )


def compute_centroid_distances(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each venue's Euclidean distance from its segment's centroid (mean profile).

    The squared distance is the centroid's squared norm plus a correction term that involves only
    the genres the venue books.
    """
    share, mean = col("share"), col("mean_share")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("squared_length")
    )
    corrections = (
        lookup(members, centroids, ["segment", "genre"])
        .groupBy("venue_id", "n_tagged", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("correction"))
    )
    squared_distance = greatest(col("squared_length") + col("correction"), lit(0.0))
    return lookup(corrections, squared_norms, "segment").select(
        "venue_id", "n_tagged", "segment", sqrt(squared_distance).alias("distance")
    )


def venue_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_segments: int = 8,
    min_shows: int = 5,
) -> DataFrame:
    """Return each venue's genre-based segment and its distance from the segment centroid.

    Writes each segment's size and mean profile to ``venue_segments/profiles``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/venue_segments"
    shows = read_shows(spark, data_dir)
    artists = read_act_artists(spark, data_dir)
    profiles = materialize(build_genre_profiles(shows, artists, min_shows))
    members = lookup(
        profiles, materialize(assign_segments(profiles, n_segments)), "venue_id"
    )
    return compute_centroid_distances(
        members, publish_table(compute_mean_profiles(members), f"{path}/profiles")
    )
