"""Streaming jobs that maintain alerts, current listings and crawl health from scraped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    floor,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from gigsheet.operators.grouping import earliest_per_key, latest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.catalog.sightings import SHOW_KEY
from gigsheet.plans.scrapes.cleaning import clean_scrapes, filter_known_venues
from gigsheet.plans.scrapes.enrichment import inner_join_artists
from gigsheet.plans.scrapes.filters import AREA_LAYOUTS, has_any_genre, is_top_show
from gigsheet.sources.scratch import materialized, resolve_output_folder
from gigsheet.sources.stored_tables import (
    HASH_PARTITIONS,
    PartitionedTable,
    StoredTable,
    by_hash,
    by_week,
)
from gigsheet.sources.tables import read_table, stream_captures
from gigsheet.streaming.runner import process_available_batches, filter_to_batch_range

LATE_AFTER_HOURS = 24
_COUNTERS = ("n_cards", "n_late", "n_unnamed", "n_undated", "n_unpriced")


def _stream_clean_scrapes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    scrapes = stream_captures(spark, data_dir, "scraped_shows", files_per_batch)
    return filter_known_venues(
        clean_scrapes(scrapes, read_table(spark, data_dir, "venues"))
    )


def stream_top_show_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert per show when it first qualifies as a top show. Maintains ``alerts``.

    Alerts are deduplicated against the output table, so the stream itself is stateless.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    scrapes = _stream_clean_scrapes(spark, data_dir, files_per_batch)
    matching_artists = (
        read_act_artists(spark, data_dir)
        .filter(has_any_genre())
        .select("act", "genres")
    )
    with materialized(matching_artists) as artists:
        area_shows = scrapes.filter(col("layout").isin(*AREA_LAYOUTS))
        top_cards = (
            inner_join_artists(area_shows, artists)
            .filter(is_top_show())
            .withColumnRenamed("clean_date", "show_date")
            .select(*SHOW_KEY, "venue", "capture_id", "clean_cost")
        )
        alerts_table = StoredTable(spark, f"{output_dir}/alerts", top_cards.schema)

        def append_new_alerts(batch: DataFrame, batch_id: int) -> None:
            earliest_cards = earliest_per_key(
                batch.dropna(subset=SHOW_KEY), SHOW_KEY, "capture_id", "clean_cost"
            )
            with materialized(earliest_cards) as shows:
                existing_alerts = filter_to_batch_range(
                    alerts_table.read(before=batch_id), shows, "show_date"
                )
                alerts_table.append(
                    batch_id, shows.join(existing_alerts, SHOW_KEY, "anti")
                )

        process_available_batches(
            top_cards, f"{output_dir}/_progress/alerts", append_new_alerts
        )
    return alerts_table.read()


def stream_current_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    partitions: int = HASH_PARTITIONS,
) -> DataFrame:
    """Return the rows from each venue's latest capture. Maintains ``current_listings``.

    A newer capture replaces all of a venue's rows, so delisted shows are removed.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    venues = read_table(spark, data_dir, "venues")
    listing_key = ["venue_id", "card_pos"]
    scrapes = stream_captures(spark, data_dir, "scraped_shows", files_per_batch)

    def clean_listings(df: DataFrame) -> DataFrame:
        columns = [
            *listing_key,
            "capture_id",
            "captured_at",
            "name",
            "clean_date",
            "price",
        ]
        return filter_known_venues(clean_scrapes(df, venues)).select(*columns)

    path = f"{output_dir}/current_listings"
    partitioning = by_hash("venue_id", partitions)
    listings_table = PartitionedTable(
        spark, path, clean_listings(scrapes).schema, partitioning
    )

    def replace_listings(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            clean_listings(latest_per_key(batch, listing_key, "capture_id"))
        ) as updates:
            affected_partitions = listings_table.touched_by(updates)
            combined = listings_table.read(
                affected_partitions, before=batch_id
            ).unionByName(updates)
            latest_captures = combined.groupBy("venue_id").agg(
                F.max("capture_id").alias("newest")
            )
            listings = lookup(
                latest_per_key(combined, listing_key, "capture_id"),
                latest_captures,
                "venue_id",
            )
            listings_table.replace(
                batch_id, affected_partitions, listings.filter("capture_id = newest")
            )

    process_available_batches(
        scrapes, f"{output_dir}/_progress/current_listings", replace_listings
    )
    return listings_table.read()


def build_card_bitmaps(flagged_cards: DataFrame) -> DataFrame:
    """Build a bitmap of flagged card positions per capture and counter, with 64 bits per row.

    Setting a bit is idempotent, so duplicates are handled without storing individual cards.
    """
    bit_mask = expr("shiftleft(1L, pmod(card_pos, 64))")
    word_index = floor(col("card_pos") / 64).alias("word")
    return flagged_cards.groupBy("day", "layout", "capture_id", word_index).agg(
        *(
            bit_or(when(col(name), bit_mask).otherwise(0)).alias(name)
            for name in _COUNTERS
        )
    )


def compute_daily_counts(bitmaps: DataFrame) -> DataFrame:
    """Count the distinct cards for each counter, per day and layout."""
    return (
        bitmaps.groupBy("day", "layout", "capture_id", "word")
        .agg(*(bit_count(bit_or(name)).alias(name) for name in _COUNTERS))
        .groupBy("day", "layout")
        .agg(*(F.sum(name).alias(name) for name in _COUNTERS))
    )


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count cards, late arrivals and unparsed names, dates and prices per capture day and layout.

    Maintains ``crawl_health`` and the intermediate ``counted_cards`` table.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    deadline = col("captured_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    flagged_cards = _stream_clean_scrapes(spark, data_dir, files_per_batch).select(
        col("captured_at").cast("date").alias("day"),
        *("layout", "capture_id", "card_pos"),
        lit(True).alias("n_cards"),
        (col("loaded_at") > deadline).alias("n_late"),
        isnull("act").alias("n_unnamed"),
        isnull("clean_date").alias("n_undated"),
        isnull("price").alias("n_unpriced"),
    )
    bitmaps_table = StoredTable(
        spark, f"{output_dir}/counted_cards", build_card_bitmaps(flagged_cards).schema
    )
    schema = compute_daily_counts(bitmaps_table.read()).schema
    health_table = PartitionedTable(
        spark, f"{output_dir}/crawl_health", schema, by_week("day")
    )

    def upsert_daily_counts(batch: DataFrame, batch_id: int) -> None:
        new_bitmaps = bitmaps_table.append(batch_id, build_card_bitmaps(batch))
        with materialized(
            compute_daily_counts(
                filter_to_batch_range(bitmaps_table.read(), new_bitmaps, "day")
            )
        ) as counts:
            health_table.upsert(batch_id, counts, ["day", "layout"])

    process_available_batches(
        flagged_cards, f"{output_dir}/_progress/crawl_health", upsert_daily_counts
    )
    return health_table.read()
