"""Ranks venues for recrawling by their expected number of newly announced shows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, min_by, zeroifnull

from gigsheet.operators.ordered import with_row_index
from gigsheet.plans.pages.layouts import LAYOUTS
from gigsheet.plans.pages.shows import (
    extract_complete_shows,
    explode_cards,
    read_parsed_pages,
)
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialized, resolve_output_folder
from gigsheet.sources.tables import read_table


def summarise_announcements(listings: DataFrame) -> DataFrame:
    """Return each venue's first and last listing day, and count the shows added after the first."""
    day = col("captured_at").cast("date")
    shows = listings.dropna(subset=["name", "date"]).groupBy("venue_id", "name", "date")
    return (
        shows.agg(F.min(day).alias("since"), F.max(day).alias("until"))
        .groupBy("venue_id", "since")
        .agg(count("*").alias("n"), F.max("until").alias("until"))
        .groupBy("venue_id")
        .agg(
            F.min("since").alias("first_day"),
            F.max("until").alias("last_day"),
            (F.sum("n") - min_by("n", "since")).alias("n_new"),
        )
    )


def recrawl_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all venues with a supported layout by crawl priority. Writes ``recrawl_plan``.

    Each venue's historical announcement rate is extrapolated from its last listing to the date of
    the latest capture. Venues seen on fewer than two days have no rate and are ranked first.
    """
    columns = ["venue_id", "name", "date", "captured_at"]
    page_shows = extract_complete_shows(
        explode_cards(read_parsed_pages(spark, data_dir))
    ).select(*columns)
    scrapes = read_table(spark, data_dir, "scraped_shows")
    listings = page_shows.union(
        scrapes.select("venue_id", "name_text", "date_text", "captured_at")
    )
    pages = read_table(spark, data_dir, "listing_pages")
    captures = pages.select("captured_at").union(scrapes.select("captured_at"))
    latest_capture_date = captures.agg(F.max("captured_at").cast("date")).first()[0]

    venues = read_table(spark, data_dir, "venues").filter(col("layout").isin(*LAYOUTS))
    expected = expr("n_new * days_unseen div nullif(datediff(last_day, first_day), 0)")
    scored_venues = (
        venues.select("venue_id", "url")
        .join(summarise_announcements(listings), "venue_id", "left")
        .withColumn("days_unseen", datediff(lit(latest_capture_date), "last_day"))
        .withColumns(
            {"n_new": zeroifnull("n_new"), "expected_new": expected, "order": -expected}
        )
    )
    with materialized(scored_venues) as materialized_venues:
        plan = with_row_index(materialized_venues, ["order", "venue_id"]).select(
            "venue_id",
            (col("row_idx") + 1).alias("rank"),
            *("url", "first_day", "last_day", "n_new", "expected_new"),
        )
        return publish_table(
            plan, f"{resolve_output_folder(spark, output_dir)}/recrawl_plan"
        )
