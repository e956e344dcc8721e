"""Reports on venue genre profiles and venue similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, percentile

from gigsheet.functions.genres import genre_set
from gigsheet.operators.grouping import top_k
from gigsheet.operators.joins import lookup
from gigsheet.operators.set_similarity import find_similar_sets
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.catalog.sightings import read_shows
from gigsheet.sources.scratch import materialize


def with_genre_sets(df: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the distinct ``genres`` of each row's act; null if it has no artist or no genre."""
    act_genres = artists.select("act", genre_set(col("genres")).alias("genres"))
    return lookup(df, act_genres.filter(F.size("genres") > 0), "act")


def compute_top_genres(shows: DataFrame, artists: DataFrame, size: int) -> DataFrame:
    """Return each venue's most frequent genres, with their share of shows and median price."""
    show_counts = materialize(shows.groupBy("venue_id", "act", "price").count())
    totals = show_counts.groupBy("venue_id").agg(F.sum("count").alias("total"))
    # The percentile aggregate buffers one count per distinct price rather than one value per show.
    median = percentile("price", 0.5, col("count"))
    genre_stats = (
        with_genre_sets(show_counts, artists)
        .withColumn("genre", explode("genres"))
        .groupBy("venue_id", "genre")
        .agg(F.sum("count").alias("n_shows"), median.alias("median_price"))
    )
    ranked = top_k(genre_stats, ["venue_id"], [desc("n_shows"), "genre"], size)
    share = (col("n_shows") / col("total")).alias("share")
    return ranked.join(totals, "venue_id").select(
        "venue_id", "rank", "genre", "n_shows", share, "median_price"
    )


def venue_genre_profile(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Report each venue's most frequently booked genres, with share and median price."""
    return compute_top_genres(
        read_shows(spark, data_dir), read_act_artists(spark, data_dir), size
    )


def similar_venues(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.5, min_acts: int = 5
) -> DataFrame:
    """Find all venue pairs with similar artist sets (Jaccard) to help fans discover venues."""
    venue_acts = read_shows(spark, data_dir).select("venue_id", "act").distinct()
    matched = lookup(venue_acts, read_act_artists(spark, data_dir), "act", "semi")
    members = materialize(matched.select("venue_id", "act").toDF("set_id", "member"))
    pairs = find_similar_sets(members, min_jaccard, min_acts)
    return pairs.toDF("venue_id", "other_venue_id", "n_shared", "jaccard")
