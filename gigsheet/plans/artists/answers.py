"""Builds current lookup tables from captured artist service responses.

A response is valid when its whole body is well-formed JSON and contains the expected list, even
an empty one. The latest valid response is used, so a failed retry never overwrites earlier data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
)

from gigsheet.functions.answers import read_body
from gigsheet.operators.grouping import latest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.operators.projection import with_pushdown_barrier
from gigsheet.sources.tables import read_captures

SEARCH_RESPONSE_SCHEMA = """
    struct<artists: struct<
        items: array<struct<id: string, name: string, genres: array<string>, popularity: int>>>>
"""
RELATED_RESPONSE_SCHEMA = "struct<artists: array<struct<id: string, name: string>>>"


def parse_search_responses(artist_search: DataFrame) -> DataFrame:
    """Parse each search response into a lowercase ``query_key`` and ``items`` (null if invalid)."""
    items = read_body(SEARCH_RESPONSE_SCHEMA)["artists"]["items"]
    return with_pushdown_barrier(artist_search, items=items).select(
        lower("query_text").alias("query_key"), "response_id", "captured_at", "items"
    )


def extract_first_hits(artist_search: DataFrame) -> DataFrame:
    """Extract each valid response's first hit, with ``is_match`` set if its name matches the query."""
    hit = get("items", 0)
    query_key = col("query_key")
    return (
        parse_search_responses(artist_search)
        .filter(isnotnull("items"))
        .select(
            "query_key",
            "response_id",
            "captured_at",
            hit["id"].alias("artist_id"),
            hit["name"].alias("artist_name"),
            hit["genres"].alias("genres"),
            hit["popularity"].alias("popularity"),
            ((query_key != "") & query_key.eqNullSafe(lower(hit["name"]))).alias(
                "is_match"
            ),
        )
    )


def get_latest_hits(hits: DataFrame) -> DataFrame:
    """Return the latest first hit for each ``query_key``."""
    return latest_per_key(hits.drop("captured_at"), ["query_key"], "response_id")


def parse_related_responses(artist_related: DataFrame) -> DataFrame:
    """Parse related-artist responses into ``items``, dropping invalid responses."""
    items = read_body(RELATED_RESPONSE_SCHEMA)["artists"]
    responses = with_pushdown_barrier(artist_related, items=items)
    return responses.filter(isnotnull("items")).select(
        "artist_id", "response_id", "items"
    )


def get_latest_related(responses: DataFrame) -> DataFrame:
    """Return the latest related-artist list for each artist."""
    return latest_per_key(responses, ["artist_id"], "response_id")


def explode_related_edges(related: DataFrame) -> DataFrame:
    """Explode related-artist lists into one row per entry, with a 1-based ``position``."""
    entries = related.select("*", posexplode("items").alias("index", "entry"))
    return entries.select(
        "artist_id",
        (col("index") + 1).alias("position"),
        "response_id",
        col("entry.id").alias("related_id"),
        col("entry.name").alias("related_name"),
    )


def distinct_related_ids() -> Column:
    """Return an artist's distinct related-artist ids, excluding nulls and self-references."""
    return array_except("items.id", array("artist_id", lit(None)))


def build_related_links(related: DataFrame) -> DataFrame:
    """Build the ``(src, dst)`` edge list of the related-artist graph."""
    return related.select(
        col("artist_id").alias("src"), explode(distinct_related_ids()).alias("dst")
    )


def act_artists(hits: DataFrame) -> DataFrame:
    """Map each ``act`` to its first search hit, keeping only hits that match the act's name."""
    return (
        hits.filter("is_match").withColumnRenamed("query_key", "act").drop("is_match")
    )


def with_related_names(artists: DataFrame, related: DataFrame) -> DataFrame:
    """Add ``related_names``, most closely related first, defaulting to an empty array."""
    names = related.select("artist_id", col("items.name").alias("related_names"))
    return lookup(artists, names, "artist_id").withColumn(
        "related_names", coalesce("related_names", array())
    )


def deduplicate_artists(hits: DataFrame) -> DataFrame:
    """Deduplicate matched artists by ``artist_id``, keeping the latest hit across all queries."""
    artists = act_artists(hits).filter(isnotnull("artist_id"))
    return latest_per_key(artists, ["artist_id"], "response_id").select(
        "artist_id", col("artist_name").alias("name"), "genres", "popularity"
    )


def build_artist_dimension(hits: DataFrame, related: DataFrame) -> DataFrame:
    """Build the artist dimension: one row per matched artist, with genres and all related names."""
    artists = with_related_names(deduplicate_artists(hits), related)
    return artists.withColumnRenamed("related_names", "rel_artists")


def artist_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hit of the latest valid response for each searched name."""
    return get_latest_hits(
        extract_first_hits(read_captures(spark, data_dir, "artist_search"))
    )


def read_act_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the act-to-artist mapping, omitting unmatched acts."""
    return act_artists(artist_top_hits(spark, data_dir))


def read_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each artist's current list of related artists."""
    return get_latest_related(
        parse_related_responses(read_captures(spark, data_dir, "artist_related"))
    )


def read_artist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the act-to-artist mapping with related names, so enriching shows takes just one join."""
    return with_related_names(
        read_act_artists(spark, data_dir), read_related(spark, data_dir)
    )


def artist_related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's current related artists, one row per entry, numbered closest first."""
    return explode_related_edges(read_related(spark, data_dir))
