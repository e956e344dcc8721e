"""Enriches shows with the headliner's artist data.

A null array means no artist matched; an empty array means the matched artist has no entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, struct, when

from gigsheet.functions.genres import top_related
from gigsheet.operators.joins import lookup
from gigsheet.operators.ordered import OrderedGroups, last_before
from gigsheet.operators.projection import with_pushdown_barrier
from gigsheet.plans.artists.answers import extract_first_hits, read_artist_lookup
from gigsheet.plans.scrapes.cleaning import CARD_KEY, read_clean_scrapes
from gigsheet.sources.scratch import materialize
from gigsheet.sources.tables import read_captures


def with_artist(shows: DataFrame, artists: DataFrame) -> DataFrame:
    """Left join shows to artists on ``name``, ignoring case but with no other normalization."""
    keyed_shows = shows.withColumn("query_key", lower("name"))
    keyed_artists = artists.withColumnRenamed("act", "query_key")
    return lookup(keyed_shows, keyed_artists, "query_key").drop("query_key")


def inner_join_artists(shows: DataFrame, artists: DataFrame) -> DataFrame:
    """Like :func:`with_artist`, but keeps only shows with a matching artist."""
    keyed_shows = with_pushdown_barrier(shows, query_key=lower("name"))
    keyed_artists = artists.withColumnRenamed("act", "query_key")
    return lookup(keyed_shows, keyed_artists, "query_key", "inner").drop("query_key")


def when_exact_match(value: Column) -> Column:
    """Return ``value`` if the show and artist names match case-sensitively, otherwise null."""
    return when(col("artist_name") == col("name"), value)


def join_artist_as_of(scrapes: DataFrame, hits: DataFrame) -> DataFrame:
    """Join each scraped row to the first hit of the latest search as of its ``captured_at``.

    Rows and searches are unioned into one timeline per name, so the cost of a hot key with
    millions of both scales with their sum rather than their product.
    """
    is_match = col("is_match")
    searches = hits.select(
        "query_key",
        "captured_at",
        lit(False).alias("is_row"),
        "response_id",
        struct(
            "response_id",
            when(is_match, col("artist_id")).alias("artist_id"),
            when(is_match, col("genres")).alias("genres"),
        ).alias("hit"),
    ).distinct()
    keyed_scrapes = scrapes.select(
        lower("name").alias("query_key"),
        "captured_at",
        lit(True).alias("is_row"),
        *CARD_KEY,
        "name",
    )
    timeline = materialize(
        keyed_scrapes.unionByName(searches, allowMissingColumns=True)
    )
    sort_columns = ["captured_at", "is_row", "response_id", *CARD_KEY]
    return (
        OrderedGroups(timeline, ["query_key"], sort_columns)
        .scan(timeline, known=last_before(col("hit")))
        .filter("is_row")
        .select(*CARD_KEY, "name", "known.*")
    )


def enrich_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add genres and related artists to scraped rows, by both case-insensitive and exact match."""
    shows = with_artist(
        read_clean_scrapes(spark, data_dir), read_artist_lookup(spark, data_dir)
    )
    related = col("related_names")
    return shows.select(
        *CARD_KEY,
        "name",
        "artist_id",
        "genres",
        top_related(related).alias("rel_artists"),
        when_exact_match(col("genres")).alias("genres_exact"),
        when_exact_match(related).alias("rel_artists_all"),
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped row's genres as of its capture time, to reproduce past exports."""
    hits = extract_first_hits(read_captures(spark, data_dir, "artist_search"))
    return join_artist_as_of(read_clean_scrapes(spark, data_dir), hits)
