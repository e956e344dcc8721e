"""Traverses the related-artist graph starting from each fan's liked acts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
)

from gigsheet.functions.genres import TOP_RELATED
from gigsheet.functions.text import fold_name
from gigsheet.operators.grouping import earliest_per_key, top_k
from gigsheet.operators.joins import lookup
from gigsheet.plans.artists.answers import (
    distinct_related_ids,
    read_act_artists,
    read_related,
)
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_shows, with_venue
from gigsheet.sources.scratch import materialize
from gigsheet.sources.tables import read_table


def resolve_liked_artists(filters: DataFrame, artists: DataFrame) -> DataFrame:
    """Resolve each filter's liked acts to distinct ``(filter_id, city, artist_id)`` rows."""
    liked_acts = filters.select(
        "filter_id", "city", explode("liked_acts").alias("typed")
    )
    matched = lookup(
        liked_acts.withColumn("act", fold_name("typed")), artists, "act", "inner"
    )
    identified = matched.filter(isnotnull("artist_id"))
    return identified.select("filter_id", "city", "artist_id").distinct()


def _expand_one_hop(df: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return each row plus one copy per id in its artist's ``next_ids``, flagged by ``moved``."""
    self_and_neighbours = concat(array("artist_id"), coalesce("next_ids", array()))
    other_columns = [name for name in df.columns if name != "artist_id"]
    return (
        lookup(df, adjacency, "artist_id")
        .select(
            *other_columns, posexplode(self_and_neighbours).alias("choice", "artist_id")
        )
        .select(*other_columns, "artist_id", (col("choice") > 0).alias("moved"))
    )


def recommend_related_shows(
    liked: DataFrame, related: DataFrame, shows: DataFrame, size: int
) -> DataFrame:
    """Return each fan's top local shows; ``score`` counts the liked artists linking to the act."""
    scores = (
        _expand_one_hop(
            liked, related.select("artist_id", distinct_related_ids().alias("next_ids"))
        )
        .groupBy("filter_id", "city", "artist_id")
        .agg(count("*").cast("int").alias("score"), bool_and("moved").alias("is_new"))
        .filter("is_new")
    )
    # Prune before the join: an artist's shows in a city share a score, so only the first `size`
    # can appear in any fan's results.
    tiebreakers = ["show_date", "venue_id", "act"]
    earliest_shows = top_k(shows, ["city", "artist_id"], tiebreakers, size).drop("rank")
    candidates = lookup(scores, earliest_shows, ["city", "artist_id"], "inner")
    recommendations = top_k(
        candidates, ["filter_id"], [desc("score"), *tiebreakers], size
    )
    return recommendations.select("filter_id", "rank", *SHOW_KEY, "score")


def find_reachable_artists(
    liked: DataFrame, related: DataFrame, max_hops: int
) -> DataFrame:
    """Return the artists each fan reaches via top-five related lists, with the minimum hop count.

    Traversal starts from distinct artists, so an artist liked by millions is expanded only once.
    """
    top_ids = array_compact(F.slice("items.id", 1, TOP_RELATED))
    adjacency = materialize(related.select("artist_id", top_ids.alias("next_ids")))
    liked = materialize(
        liked.select("filter_id", col("artist_id").alias("via_artist_id"))
    )
    reached = liked.select(
        "via_artist_id", col("via_artist_id").alias("artist_id"), lit(0).alias("hops")
    ).distinct()
    for _ in range(max_hops):
        reached = (
            _expand_one_hop(reached, adjacency)
            .groupBy("via_artist_id", "artist_id")
            .agg(F.min(col("hops") + col("moved").cast("int")).alias("hops"))
        )
    paths = lookup(liked, reached, "via_artist_id", "inner")
    shortest_paths = earliest_per_key(
        paths, ["filter_id", "artist_id"], "hops", "via_artist_id"
    )
    not_liked = shortest_paths.filter(col("hops") > 0)
    return not_liked.select("filter_id", "artist_id", "hops", "via_artist_id")


def related_act_picks(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Recommend local shows by artists related to each fan's liked acts."""
    artists = materialize(read_act_artists(spark, data_dir).select("act", "artist_id"))
    liked = resolve_liked_artists(read_table(spark, data_dir, "saved_filters"), artists)
    shows = lookup(
        read_shows(spark, data_dir).select(*SHOW_KEY), artists, "act", "inner"
    )
    shows_with_city = with_venue(shows, read_table(spark, data_dir, "venues"), "city")
    return recommend_related_shows(
        liked, read_related(spark, data_dir), shows_with_city, size
    )


def liked_act_hops(
    spark: SparkSession, data_dir: str, *, max_hops: int = 3
) -> DataFrame:
    """Return the related artists within ``max_hops`` of each fan's liked acts."""
    filters = read_table(spark, data_dir, "saved_filters")
    liked = resolve_liked_artists(filters, read_act_artists(spark, data_dir))
    return find_reachable_artists(liked, read_related(spark, data_dir), max_hops)
