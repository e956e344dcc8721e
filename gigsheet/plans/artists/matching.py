"""Act-to-artist matching: match audits, fuzzy matching and support act lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    length,
    lower,
    nullifzero,
    posexplode,
    struct,
    transform,
    when,
)

from gigsheet.functions.names import split_lineup
from gigsheet.operators.edit_distance import (
    MAX_EDITS,
    find_close_pairs,
    find_one_edit_pairs,
)
from gigsheet.operators.grouping import latest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.plans.artists.answers import read_act_artists, parse_search_responses
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_shows
from gigsheet.session import run_concurrently
from gigsheet.sources.scratch import materialize
from gigsheet.sources.tables import read_captures

CHARACTERS_PER_EDIT = 4


def classify_match_outcomes(shows: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each act by the outcome of its latest valid search, and count its shows and venues."""
    hit_names = transform("items.name", lower)
    searches = responses.select(
        col("query_key").alias("act"),
        isnotnull("items").alias("is_usable"),
        "response_id",
        array_size("items").alias("n_hits"),
        get("items.name", 0).alias("top_hit"),
        nullifzero(array_position(hit_names, col("query_key")))
        .cast("int")
        .alias("hit_position"),
    )
    act_counts = shows.groupBy("act").agg(
        count("*").alias("n_shows"), count_distinct("venue_id").alias("n_venues")
    )
    outcome = (
        when(isnull("is_usable"), "not_searched")
        .when(~col("is_usable"), "search_failed")
        .when(col("hit_position") == 1, "matched")
        .when(col("n_hits") == 0, "no_hits")
        .when(col("hit_position") > 1, "later_hit")
        .otherwise("other_artist")
    )
    return act_counts.join(
        latest_per_key(searches, ["act"], "is_usable", "response_id"), "act", "left"
    ).select(
        "act",
        outcome.alias("outcome"),
        "top_hit",
        "hit_position",
        "n_shows",
        "n_venues",
    )


def _find_pairs_within_edit_limit(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the probe-target pairs within the edit distance allowed for the probe's length.

    Short names are limited to one edit, as two would approach a cross join.
    """
    length_threshold = MAX_EDITS * CHARACTERS_PER_EDIT
    is_long = length("probe") >= length_threshold
    target_length = length("target")
    long_targets = targets.filter(target_length >= length_threshold - MAX_EDITS)
    short_pairs, long_pairs = run_concurrently(
        probes.sparkSession,
        lambda: find_one_edit_pairs(
            probes.filter(~is_long), targets.filter(target_length <= length_threshold)
        ),
        lambda: find_close_pairs(probes.filter(is_long), long_targets),
    )
    return long_pairs.unionByName(short_pairs)


def find_closest_artists(shows: DataFrame, artists: DataFrame) -> DataFrame:
    """Match each unmatched act to the artist whose name has the smallest edit distance.

    At most two edits are allowed, and only one per four characters of the act's name.
    """
    artists = materialize(
        artists.select(col("act").alias("target"), "artist_id", "genres")
    )
    acts = (
        shows.filter(length("act") >= CHARACTERS_PER_EDIT)
        .selectExpr("act AS probe")
        .distinct()
    )
    unmatched = materialize(acts.join(artists, col("probe") == col("target"), "anti"))
    best_matches = (
        _find_pairs_within_edit_limit(unmatched, artists)
        .groupBy("probe")
        .agg(
            F.min(struct("distance", "target")).alias("best"),
            count("*").alias("n_candidates"),
        )
        .select("probe", "best.*", "n_candidates")
    )
    return (
        lookup(best_matches, artists, "target", "inner")
        .withColumnsRenamed({"probe": "act", "target": "query_key"})
        .select("act", "query_key", "artist_id", "genres", "distance", "n_candidates")
    )


def build_lineups(shows: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row per show and support act, with its billing position and artist, if matched."""
    lineup = split_lineup(col("openers_text"), col("act"))
    openers = shows.select(*SHOW_KEY, posexplode(lineup).alias("index", "opener"))
    return lookup(openers, artists.withColumnRenamed("act", "opener"), "opener").select(
        *SHOW_KEY, (col("index") + 1).alias("billing"), "opener", "artist_id", "genres"
    )


def artist_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each act did or did not match an artist, with the number of shows affected."""
    responses = parse_search_responses(read_captures(spark, data_dir, "artist_search"))
    return classify_match_outcomes(read_shows(spark, data_dir), responses)


def fuzzy_artist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match acts that failed the exact lookup due to typos, missing accents or symbols."""
    return find_closest_artists(
        read_shows(spark, data_dir), read_act_artists(spark, data_dir)
    )


def opener_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's support acts with their artists, so that fans can find them too."""
    return build_lineups(read_shows(spark, data_dir), read_act_artists(spark, data_dir))
