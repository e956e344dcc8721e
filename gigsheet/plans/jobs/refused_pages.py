"""Recovers shows from pages that routing refused for an unknown URL or unsupported layout.

A page's layout is detected from its markup, and its venue is matched by normalised URL.
Refused pages are identified without reading any HTML, so few other pages are parsed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    col,
    count,
    element_at,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gigsheet.functions.text import strip_text
from gigsheet.operators.cards import extract_cards_by_spec, limit_arrow_batch_size
from gigsheet.operators.grouping import earliest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.operators.sieve import sieve
from gigsheet.plans.pages.layouts import LAYOUTS, SPECS
from gigsheet.plans.pages.routing import route_pages
from gigsheet.plans.pages.shows import extract_complete_shows, build_page_cards
from gigsheet.plans.pages.ticket_prices import ticket_page_prices, with_ticket_prices
from gigsheet.session import run_concurrently
from gigsheet.sources.commits import publish_quarantine, publish_table
from gigsheet.sources.scratch import resolve_output_folder, scratch_tables
from gigsheet.sources.tables import read_table

RECOVERABLE_STATUSES = ("unknown_url", "unsupported_layout")

_COLUMNS = "page_id card_pos status venue_id layout name openers date doors cost location".split()


def normalise_url(url: Column) -> Column:
    """Trim and lowercase a URL, and remove its query, fragment and HTTP(S) scheme."""
    before_query = regexp_extract(lower(strip_text(url)), r"\A[^?#]*", 0)
    return regexp_replace(before_query, r"\Ahttps?://", "")


def find_recoverable_routes(pages: DataFrame, venues: DataFrame) -> DataFrame:
    """Return one row per recoverable page with its venue.

    Pages without a venue fall back to the lowest ``venue_id`` with the same normalised URL.
    """
    routed = route_pages(pages.select("page_id", "url", lit("").alias("html")), venues)
    refused = routed.filter(col("status").isin(*RECOVERABLE_STATUSES)).distinct()
    site = normalise_url(col("url")).alias("site")
    venue = struct("venue_id", "venue")
    registry = earliest_per_key(
        venues.select(site, venue.alias("alike")), ["site"], "alike.venue_id"
    )
    resolved_venue = when(isnotnull("venue_id"), venue).otherwise(col("alike"))
    matched = lookup(refused.select("*", site), registry, "site").withColumn(
        "alike", resolved_venue
    )
    return matched.select("page_id", "url", "status", "alike.*")


def select_best_layout(cards: Column) -> Column:
    """Return the layout that yields the most shows (first on ties), or null if none yields any."""

    def count_shows(name: str) -> Column:
        def is_show(card: Column, position: Column) -> Column:
            required = array(*(card[field] for field in LAYOUTS[name].required))
            return (position >= LAYOUTS[name].teasers) & forall(
                required, lambda x: x.isNotNull()
            )

        return zeroifnull(array_size(F.filter(cards[name], is_show)))

    counts = array(*map(count_shows, LAYOUTS))
    best_position = array_position(counts, array_max(counts)).cast("int")
    return when(array_max(counts) > 0, element_at(lit(list(LAYOUTS)), best_position))


def detect_page_layouts(pages: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each page's best-matching ``layout`` and its ``cards`` to the materialized routes."""
    limit_arrow_batch_size(pages.sparkSession)
    candidates, _ = sieve(pages, routes, "page_id")
    parsed = candidates.select(
        "page_id", extract_cards_by_spec(col("html"), SPECS).alias("cards")
    )
    classified = parsed.withColumn("layout", select_best_layout(col("cards")))
    classified = classified.withColumn("cards", try_element_at("cards", "layout"))
    return routes.join(classified.dropDuplicates(["page_id"]), "page_id")


def job_refused_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover shows from pages with an unknown URL or unsupported layout, using layout detection.

    Writes ``recovered_shows``, the ``registry_proposals`` that would have routed their pages, and
    the ``unreadable_pages`` that still yield no shows.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    pages = read_table(spark, data_dir, "listing_pages")
    with scratch_tables() as persist:
        routes = persist(
            find_recoverable_routes(pages, read_table(spark, data_dir, "venues"))
        )
        classified = persist(detect_page_layouts(pages, routes))
        readable = classified.filter(isnotnull("layout"))
        prices = ticket_page_prices(spark, data_dir)
        shows = with_ticket_prices(
            extract_complete_shows(build_page_cards(readable)), prices
        ).select(_COLUMNS)
        proposals = readable.groupBy("url", "venue_id", "layout").agg(
            count("*").alias("n_pages")
        )
        unreadable = classified.filter(isnull("layout")).drop("layout", "cards")
        return run_concurrently(
            spark,
            lambda: publish_table(shows, f"{output_dir}/recovered_shows"),
            lambda: publish_table(proposals, f"{output_dir}/registry_proposals"),
            lambda: publish_quarantine(unreadable, f"{output_dir}/unreadable_pages"),
        )[0]
