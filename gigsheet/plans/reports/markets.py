"""Reports on show counts and prices by state, month and genre."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    try_divide,
)

from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.catalog.sightings import read_shows, read_sightings, with_venue
from gigsheet.plans.reports.venues import with_genre_sets
from gigsheet.plans.tickets.events import music_events, read_events
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import resolve_output_folder
from gigsheet.sources.tables import read_table

UNKNOWN = "unknown"
SUBTOTAL_LABEL = "all"

# An HLL sketch with 2**14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _year_month(date_col: str) -> Column:
    return substring(col(date_col).cast("string"), 1, 7).alias("month")


def _grouping_level() -> Column:
    return grouping_id().cast("int").alias("level")


def build_market_cube(events: DataFrame) -> DataFrame:
    """Aggregate event counts and prices by state, genre and month, including all subtotals.

    Events are pre-aggregated at the finest grain so the cube does not expand each into eight rows.
    """
    dimensions = ["state_code", "genre", "month"]
    preaggregated = (
        events.fillna(UNKNOWN, ["state_code", "genre"])
        .groupBy("state_code", "genre", _year_month("date"))
        .agg(
            count("*").alias("n_events"),
            count("low_price").alias("n_priced"),
            F.min("low_price").alias("min_low"),
            F.sum("low_price").alias("sum_low"),
            F.max("high_price").alias("max_high"),
        )
    )
    cube = preaggregated.cube(*dimensions).agg(
        _grouping_level(),
        F.sum("n_events").alias("n_events"),
        F.sum("n_priced").alias("n_priced"),
        F.min("min_low").alias("min_low"),
        try_divide(F.sum("sum_low"), F.sum("n_priced")).alias("avg_low"),
        F.max("max_high").alias("max_high"),
    )
    return cube.fillna(SUBTOTAL_LABEL, dimensions).select(
        "level", *cube.drop("level").columns
    )


def act_sketches(sightings: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of distinct acts for each state and month."""
    return (
        sightings.fillna(UNKNOWN, ["state_code"])
        .groupBy("state_code", _year_month("show_date"))
        .agg(
            count("*").alias("n_sightings"),
            hll_sketch_agg("act", SKETCH_LOG_SIZE).alias("acts"),
        )
    )


def estimate_distinct_acts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct acts by state and month, including all subtotals."""
    dimensions = ["state_code", "month"]
    cube = sketches.cube(*dimensions).agg(
        _grouping_level(),
        F.sum("n_sightings").alias("n_sightings"),
        hll_sketch_estimate(hll_union_agg("acts")).alias("approx_acts"),
    )
    return cube.fillna(SUBTOTAL_LABEL, dimensions).select(
        "level", *cube.drop("level").columns
    )


def estimate_price_quantiles(shows: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p10, p50 and p90 of non-null prices per genre."""
    priced = with_genre_sets(shows.filter(isnotnull("price")), artists)
    quantiles = percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        priced.withColumn("genre", explode(coalesce("genres", lit([UNKNOWN]))))
        .groupBy("genre")
        .agg(
            count("*").alias("n_shows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
        )
    )


def ticket_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticketed music event counts and prices by state, genre and month, with subtotals."""
    return build_market_cube(music_events(read_events(spark, data_dir)))


def approx_distinct_acts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct acts per state and month. Writes ``act_sketches``."""
    venues = read_table(spark, data_dir, "venues")
    sketches = act_sketches(
        with_venue(read_sightings(spark, data_dir), venues, "state_code")
    )
    published = publish_table(
        sketches, f"{resolve_output_folder(spark, output_dir)}/act_sketches"
    )
    return estimate_distinct_acts(published)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of show prices per genre to help fans choose a price cap."""
    return estimate_price_quantiles(
        read_shows(spark, data_dir), read_act_artists(spark, data_dir)
    )
