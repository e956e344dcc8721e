"""Evaluates all fans' saved filters as a single join instead of one query per fan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dayname,
    explode,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from gigsheet.functions.genres import genre_set, genre_text
from gigsheet.functions.geo import place
from gigsheet.operators.joins import lookup, tiled_join
from gigsheet.operators.spatial import nearest
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_shows, with_venue
from gigsheet.plans.tickets.events import music_events, read_events
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder
from gigsheet.sources.tables import read_table

# Up to this many filters, testing a show against each one is preferred to replicating and
# shuffling it under additional join keys.
HOT_CITY_THRESHOLD = 100

_ANY_GENRE = ""
_TERM_PREFIX_LENGTH = 3


def _match_act_genre_terms(artists: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(act, act_terms)``, listing the filter terms that occur in each act's genres.

    Term prefixes are joined to character n-grams of the genre text, so the full substring check
    only runs on texts that contain the prefix.
    """
    genre_texts = artists.select("act", genre_text(col("genres")).alias("text"))
    ngrams = [
        regexp_extract_all("text", lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, _TERM_PREFIX_LENGTH + 1)
    ]
    act_ngrams = genre_texts.withColumn(
        "anchor", explode(array_distinct(concat(*ngrams)))
    )
    vocabulary = materialize(terms.distinct())
    term_prefixes = vocabulary.withColumn(
        "anchor", substring("term", 1, _TERM_PREFIX_LENGTH)
    )
    return (
        lookup(act_ngrams, term_prefixes, "anchor", "inner")
        .filter(col("text").contains(col("term")))
        .groupBy("act")
        .agg(collect_list("term").alias("act_terms"))
    )


def _find_hot_cities(filters: DataFrame) -> DataFrame:
    """Return the cities with enough genre or weekday filters to justify the extra join key."""
    cities = filters.groupBy("city").agg(
        (count_if(F.size("terms") > 0) > HOT_CITY_THRESHOLD).alias("by_term"),
        (count("only_weekday") > HOT_CITY_THRESHOLD).alias("by_day"),
    )
    return materialize(cities.filter("by_term OR by_day"))


def find_matching_shows(
    filters: DataFrame, shows: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join each filter to the shows in its ``city`` that meet its price, genre and day criteria.

    In hot cities, genre term and requested weekday are also join keys, so the work scales with the
    number of matches rather than the cross product of fans and shows. This replicates each show
    per key, so elsewhere a show is shuffled once and tested against all of its city's few filters.
    """
    filters = filters.withColumn(
        "terms", array_remove(genre_set(col("genre_terms")), "")
    )
    hot_cities = _find_hot_cities(filters)
    by_term = col("by_term")
    by_day = col("by_day")
    has_terms = F.size("terms") > 0
    weekday = dayname("show_date")
    any_genre = lit([_ANY_GENRE])

    # Wrap the weekday in a struct to make the join key null-safe; null means any weekday.
    def build_day_key(day: Column) -> Column:
        return struct(day.alias("name"))

    filter_terms = when(by_term & has_terms, col("terms")).otherwise(any_genre)
    is_joined_by_term = col("term") != _ANY_GENRE
    earlier_terms = F.slice("terms", 1, col("index"))
    keyed_filters = (
        lookup(filters, hot_cities, "city")
        .select(
            *(
                "filter_id",
                "city",
                "max_price",
                "keep_unpriced",
                "only_weekday",
                "skip_weekday",
            ),
            "terms",
            build_day_key(when(by_day, col("only_weekday"))).alias("day"),
            posexplode(filter_terms).alias("index", "term"),
        )
        .withColumn(
            "terms", when(is_joined_by_term, earlier_terms).otherwise(col("terms"))
        )
        .drop("index")
    )
    act_terms = _match_act_genre_terms(
        artists, filters.select(explode("terms").alias("term"))
    )
    tagged = lookup(shows, act_terms, "act").select(
        *SHOW_KEY, "name", "price", "city", "act_terms"
    )
    tagged = materialize(lookup(tagged, hot_cities, "city"))
    any_day = array(build_day_key(lit(None)))
    show_terms = when(by_term, concat("act_terms", any_genre)).otherwise(any_genre)
    show_days = when(by_day, concat(array(build_day_key(weekday)), any_day)).otherwise(
        any_day
    )
    keyed_shows = (
        tagged.withColumn("act_terms", coalesce("act_terms", array()))
        .withColumn("term", explode(show_terms))
        .withColumn("day", explode(show_days))
        .drop("by_term", "by_day")
    )
    is_affordable = isnull("max_price") | coalesce(
        col("price") <= col("max_price"), "keep_unpriced"
    )
    is_requested_day = isnull("only_weekday") | (weekday == col("only_weekday"))
    matches_day = is_requested_day & ~weekday.eqNullSafe(col("skip_weekday"))
    # To avoid duplicates, a filter-show pair joined on several terms is kept only for the first.
    overlaps = arrays_overlap("terms", "act_terms")
    matches_genre = when(is_joined_by_term, ~overlaps).otherwise(~has_terms | overlaps)
    return (
        tiled_join(keyed_filters, keyed_shows, ["city", "term", "day"])
        .filter(is_affordable & matches_genre & matches_day)
        .select("filter_id", *SHOW_KEY, "name", "price")
    )


def find_nearby_events(
    filters: DataFrame, events: DataFrame, size: int, radius_m: int
) -> DataFrame:
    """Return the events nearest to each fan's home, breaking ties by date, then id."""
    position = place(col("lat"), col("lon"))
    details = ["event_id", "name", "date", "low_price"]
    origins = filters.select("filter_id", position.alias("origin"))
    locations = events.select(*details, position.alias("place"))
    ranked = nearest(
        origins, locations, "filter_id", size, radius_m, ties=["date", "event_id"]
    )
    return ranked.select("filter_id", "rank", *details, "distance_m")


def saved_filter_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each fan's saved filter to the shows in their city. Writes ``filter_matches``."""
    shows = with_venue(
        read_shows(spark, data_dir), read_table(spark, data_dir, "venues"), "city"
    )
    filters = read_table(spark, data_dir, "saved_filters")
    matches = find_matching_shows(filters, shows, read_act_artists(spark, data_dir))
    return publish_table(
        matches, f"{resolve_output_folder(spark, output_dir)}/filter_matches"
    )


def events_near_fans(
    spark: SparkSession, data_dir: str, *, size: int = 10, radius_m: int = 10_000
) -> DataFrame:
    """Return the nearest ticketed music events within a radius of each fan's home."""
    filters = read_table(spark, data_dir, "saved_filters")
    return find_nearby_events(
        filters, music_events(read_events(spark, data_dir)), size, radius_m
    )
