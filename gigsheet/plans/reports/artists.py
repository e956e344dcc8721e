"""Reports on artist tours, genre co-occurrence and the most frequently listed acts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gigsheet.functions.genres import genre_set
from gigsheet.functions.geo import distance_m, place
from gigsheet.operators.joins import lookup
from gigsheet.operators.ordered import OrderedGroups, last_before, sum_before
from gigsheet.plans.artists.answers import (
    artist_top_hits,
    deduplicate_artists,
    read_act_artists,
)
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_shows, with_venue
from gigsheet.plans.scrapes.cleaning import read_clean_scrapes
from gigsheet.sources.scratch import materialize
from gigsheet.sources.tables import read_table


def build_tour_legs(
    shows: DataFrame, venues: DataFrame, max_gap_days: int
) -> DataFrame:
    """Sessionize each act's shows into legs by ``max_gap_days`` and sum the distance travelled."""
    position = place(col("lat"), col("lon")).alias("place")
    stops = materialize(with_venue(shows.select(*SHOW_KEY), venues, "city", position))
    stops_by_act = OrderedGroups(stops, ["act"], ["show_date", "venue_id"])
    is_same_leg = datediff("show_date", "previous.show_date") <= max_gap_days
    segments = stops_by_act.scan(
        stops, previous=last_before(struct("show_date", "place"))
    ).withColumns(
        {
            "starts_leg": when(is_same_leg, 0).otherwise(1),
            "metres": when(
                is_same_leg, distance_m(col("previous.place"), col("place"))
            ),
        }
    )
    numbered = stops_by_act.scan(segments, earlier_starts=sum_before(col("starts_leg")))
    leg = (col("earlier_starts") + col("starts_leg")).cast("int")
    return numbered.groupBy("act", leg.alias("leg")).agg(
        F.min("show_date").alias("first_date"),
        F.max("show_date").alias("last_date"),
        count("*").alias("n_shows"),
        count_distinct("city").alias("n_cities"),
        zeroifnull(F.sum("metres") / 1000).alias("km"),
    )


def compute_genre_pairs(artists: DataFrame, min_artists: int) -> DataFrame:
    """Compute confidence and lift for ordered genre pairs shared by at least ``min_artists``.

    Artists with identical genre sets are pre-aggregated. Pairs are generated within each set,
    which avoids a self-join across the artists of a genre.
    """
    genres = sort_array(genre_set(col("genres"))).alias("genres")
    set_counts = materialize(artists.groupBy(genres).count().filter(size("genres") > 0))
    n_artists = set_counts.agg(F.sum("count")).first()[0]
    exploded = set_counts.select("*", explode("genres").alias("genre"))
    genre_counts = exploded.groupBy("genre").agg(F.sum("count").alias("n_genre"))
    frequent_genres = genre_counts.filter(col("n_genre") >= min_artists)
    pairs = (
        lookup(exploded, frequent_genres, "genre", "inner")
        .withColumn("other_genre", explode(array_remove("genres", col("genre"))))
        .groupBy("genre", "other_genre", "n_genre")
        .agg(F.sum("count").alias("n_both"))
        .filter(col("n_both") >= min_artists)
    )
    confidence = col("n_both") / col("n_genre")
    return lookup(
        pairs, frequent_genres.toDF("other_genre", "n_other"), "other_genre"
    ).select(
        *("genre", "other_genre", "n_both", "n_genre"),
        confidence.alias("confidence"),
        (confidence / (col("n_other") / n_artists)).alias("lift"),
    )


def find_frequent_acts(cleaned: DataFrame, min_share: float) -> DataFrame:
    """Return the acts that account for at least ``min_share`` of the rows with a non-null act.

    Partial aggregation already limits the shuffle to distinct names, so exact counts are used.
    """
    counts = materialize(cleaned.groupBy("act").count()).filter(isnotnull("act"))
    total = lit(counts.agg(F.sum("count")).first()[0]).cast("bigint")
    frequent = counts.filter(col("count") / total >= min_share)
    return frequent.select(
        "act", col("count").alias("approx_count"), total.alias("total")
    )


def act_tour_legs(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 14
) -> DataFrame:
    """Reconstruct each artist's tours from all venues' listings, with dates, stops and distance."""
    shows = lookup(
        read_shows(spark, data_dir), read_act_artists(spark, data_dir), "act", "semi"
    )
    return build_tour_legs(shows, read_table(spark, data_dir, "venues"), max_gap_days)


def genre_affinity(
    spark: SparkSession, data_dir: str, *, min_artists: int = 3
) -> DataFrame:
    """Find co-occurring genres to help fans broaden their genre filters."""
    return compute_genre_pairs(
        deduplicate_artists(artist_top_hits(spark, data_dir)), min_artists
    )


def approx_frequent_acts(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most listed artists and recurring events, whose lookups are worth caching."""
    return find_frequent_acts(read_clean_scrapes(spark, data_dir), min_share)
