"""Entity resolution for shows listed under several spellings or titles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    left,
    lit,
    min_by,
    split,
    struct,
    transform,
    when,
)

from gigsheet.operators.components import connected_components
from gigsheet.operators.edit_distance import find_close_pairs
from gigsheet.operators.joins import lookup
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_sightings
from gigsheet.sources.scratch import materialize

# Characters that separate an act's name from a subtitle.
SUBTITLE_DELIMITERS = " \n:,"

_VENUE_DATE_KEY = ["venue_id", "show_date"]


def _build_node_id(act_col: str) -> Column:
    return concat_ws("|", *_VENUE_DATE_KEY, act_col)


def _build_typo_edges(shows: DataFrame) -> DataFrame:
    """Build edges connecting acts with the same venue and date that are at most two edits apart."""
    probes, targets = (
        shows.withColumnRenamed("act", side) for side in ("probe", "target")
    )
    pairs = find_close_pairs(probes, targets, _VENUE_DATE_KEY, spanning=True).filter(
        "probe != target"
    )
    return pairs.select(
        _build_node_id("probe").alias("a"), _build_node_id("target").alias("b")
    )


def _build_subtitle_edges(shows: DataFrame) -> DataFrame:
    """Build edges from each subtitled act to the acts that prefix it at the same venue and date."""
    delimiter_positions = transform(
        split("act", ""),
        lambda char, i: when(lit(SUBTITLE_DELIMITERS).contains(char), i),
    )
    split_points = shows.select(
        *SHOW_KEY, explode(array_compact(delimiter_positions)).alias("cut")
    )
    prefixes = split_points.select(
        *_VENUE_DATE_KEY, col("act").alias("title"), left("act", "cut").alias("act")
    )
    matched_prefixes = lookup(prefixes, shows.select(*SHOW_KEY), SHOW_KEY, "semi")
    return matched_prefixes.select(
        _build_node_id("title").alias("a"), _build_node_id("act").alias("b")
    )


def build_identity_clusters(shows: DataFrame) -> DataFrame:
    """Return each show with its cluster's size and canonical act, the one with the most sightings."""
    shows = materialize(shows.select(*SHOW_KEY, "n_sightings"))
    components = connected_components(
        _build_typo_edges(shows).union(_build_subtitle_edges(shows))
    )
    members = shows.withColumn("node", _build_node_id("act")).join(
        components, "node", "left"
    )
    clusters = (
        members.filter(isnotnull("component"))
        .groupBy("component")
        .agg(
            min_by("act", struct(-col("n_sightings"), "act")).alias("best_act"),
            count("*").alias("size"),
        )
    )
    # An unmatched show forms a singleton component, which also keeps null keys out of the shuffle.
    members = members.withColumn("component", coalesce("component", "node"))
    return lookup(members, clusters, "component").select(
        *SHOW_KEY,
        coalesce("best_act", "act").alias("canonical_act"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def show_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelled and subtitled variants at the same venue and date to one canonical act."""
    sightings = read_sightings(spark, data_dir)
    return build_identity_clusters(
        sightings.groupBy(*SHOW_KEY).agg(count("*").alias("n_sightings"))
    )
