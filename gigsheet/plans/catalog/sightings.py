"""Deduplicates repeated scrapes into shows.

A show is keyed by venue, act and date. A sighting is a show's first card in one capture. Sightings
are always ordered by capture, never by arrival time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, struct, when

from gigsheet.operators.grouping import earliest_per_key, latest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.operators.projection import with_pushdown_barrier
from gigsheet.plans.scrapes.cleaning import (
    CARD_KEY,
    clean_scrapes,
    read_clean_scrapes_with_duplicates,
)
from gigsheet.sources.tables import read_table

SHOW_KEY = ["venue_id", "act", "show_date"]
_DETAIL_COLUMNS = ("name", "openers_text", "cost_text", "price")


def select_show_cards(cleaned: DataFrame) -> DataFrame:
    """Select the catalog columns from cleaned scrapes. Show key columns may be null."""
    keyed = with_pushdown_barrier(
        cleaned, show_act=col("act"), show_date=col("clean_date")
    )
    return keyed.select(
        *CARD_KEY,
        "venue_id",
        col("show_act").alias("act"),
        "show_date",
        "layout",
        "captured_at",
        *_DETAIL_COLUMNS,
    )


def unidentified_reason() -> Column:
    """Return the reason a card does not identify a show, or null if it does."""
    return (
        when(isnull("layout"), "unknown_venue")
        .when(isnull("act"), "no_act")
        .when(isnull("show_date"), "no_date")
    )


def _filter_identified_cards(cards: DataFrame) -> DataFrame:
    return cards.filter(isnull(unidentified_reason())).drop("layout")


def build_sightings(cards: DataFrame) -> DataFrame:
    """Return one row per show and capture, removing duplicate rows in the same step."""
    return earliest_per_key(
        _filter_identified_cards(cards), ["capture_id", *SHOW_KEY], "card_pos"
    )


def build_shows(scrapes: DataFrame, venues: DataFrame) -> DataFrame:
    """Return one row per show with the details of its latest sighting.

    Most rows repeat an earlier capture's name and date exactly, so scrapes are deduplicated by
    venue and raw name and date text before the venue join and cleaning.
    """
    # Single sort key that is highest for the first card of the latest capture.
    recency = col("capture_id").cast("decimal(19,0)") * 2**32 - col("card_pos")

    def get_latest_cards(df: DataFrame, keys: list[str]) -> DataFrame:
        return latest_per_key(df.withColumn("recency", recency), keys, "recency")

    latest_scrapes = get_latest_cards(scrapes, ["venue_id", "name_text", "date_text"])
    cards = _filter_identified_cards(
        select_show_cards(clean_scrapes(latest_scrapes, venues))
    )
    return get_latest_cards(cards, SHOW_KEY).select(*SHOW_KEY, *_DETAIL_COLUMNS)


def with_venue(
    shows: DataFrame, venues: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join the given venue columns onto each show."""
    return lookup(shows, venues.select("venue_id", *columns), "venue_id")


def build_catalog(sightings: DataFrame, venues: DataFrame) -> DataFrame:
    """Return one row per show with its latest details, location and sighting statistics."""
    shows = sightings.groupBy(*SHOW_KEY).agg(
        max_by(struct(*_DETAIL_COLUMNS), "capture_id").alias("last"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        count("*").alias("n_sightings"),
    )
    return with_venue(shows, venues, "city", "state_code").select(
        *SHOW_KEY,
        "last.*",
        "city",
        "state_code",
        "first_seen",
        "last_seen",
        "n_sightings",
    )


def read_sightings(
    spark: SparkSession, data_dir: str, layout: str | None = None
) -> DataFrame:
    """Read the sightings for all venues, optionally filtered to one layout."""
    cards = select_show_cards(read_clean_scrapes_with_duplicates(spark, data_dir))
    return build_sightings(cards.filter(col("layout") == layout) if layout else cards)


def read_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scrapes and build the shows in a single batch."""
    scrapes = read_table(spark, data_dir, "scraped_shows")
    return build_shows(scrapes, read_table(spark, data_dir, "venues"))
