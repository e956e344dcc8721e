"""Extracts shows from listing pages of all layouts in a single pass.

Pages are parsed in the scan stage. The venue registry join and deduplication run only after the
HTML has been reduced to cards, which keeps it out of the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    isnull,
    last,
    lit,
    posexplode_outer,
    try_element_at,
    when,
)

from gigsheet.functions.names import clean_headliner, clean_openers
from gigsheet.functions.prices import split_doors_cost
from gigsheet.operators.cards import extract_cards_by_spec, limit_arrow_batch_size
from gigsheet.operators.sieve import flag_possible_matches
from gigsheet.plans.pages.layouts import LAYOUTS, SPECS, Layout
from gigsheet.plans.pages.routing import route_pages
from gigsheet.plans.pages.ticket_prices import ticket_page_prices, with_ticket_prices
from gigsheet.sources.commits import publish_quarantine
from gigsheet.sources.scratch import resolve_output_folder
from gigsheet.sources.tables import read_captures, read_table

UNION_COLUMNS = (
    *("page_id", "card_pos", "captured_at", "layout", "venue"),
    *("name", "openers", "date", "doors", "cost", "location"),
)
_SHOW_COLUMNS = (
    "page_id",
    "card_pos",
    "venue",
    "name",
    "openers",
    "date",
    "doors",
    "cost",
)
_PAGE_LEVEL_POS = -1


def _switch_on_layout(get_value: Callable[[Layout], Column | int]) -> Column:
    layout = col("layout")
    return coalesce(
        *(when(layout == name, get_value(rules)) for name, rules in LAYOUTS.items())
    )


def _missing_required_fields(layout: Layout) -> Column:
    names = array(*(when(isnull(name), name).otherwise("") for name in layout.required))
    return array_remove(names, "")


def parse_pages(
    pages: DataFrame, venues: DataFrame, layouts: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Return routed pages of the given layouts plus rejected pages, replacing HTML with ``cards``.

    ``cards`` is null if a page has no listing section and empty if the page was rejected.
    """
    unsupported = sorted(set(layouts) - set(LAYOUTS))
    if unsupported:
        raise ValueError(
            f"unsupported layouts {unsupported}; choose from {list(LAYOUTS)}"
        )
    limit_arrow_batch_size(pages.sparkSession)
    html = col("html")
    is_ok = col("status") == "ok"
    is_requested = col("layout").isin(*layouts)
    if 2 * len(layouts) < len(LAYOUTS):
        pages = flag_possible_matches(pages, venues.filter(is_requested), "url")
        html = when(col("_suspect"), html)
    cards = extract_cards_by_spec(html, SPECS, only=layouts)
    parsed = pages.withColumn("cards", cards).drop("_suspect")
    layout_cards = when(is_ok, try_element_at("cards", "layout")).otherwise(array())
    return (
        route_pages(parsed, venues)
        .filter(is_requested | ~is_ok)
        .withColumn("cards", layout_cards)
    )


def explode_cards(parsed: DataFrame) -> DataFrame:
    """Explode to one row per card (at least one per page) and list ``missing`` required fields.

    ``missing`` is null for teasers and pages without cards, so they are neither shows nor
    rejected. A page without a listing section reports 'scope' as missing, at position -1.
    """
    page_columns = [name for name in parsed.columns if name != "cards"]
    cards = parsed.select(
        *page_columns,
        isnull("cards").alias("lacks_scope"),
        posexplode_outer("cards").alias("card_pos", "card"),
    )
    is_card = col("card_pos") >= _switch_on_layout(lambda layout: layout.teasers)
    missing = when(col("lacks_scope"), lit(["scope"])).when(
        is_card, _switch_on_layout(_missing_required_fields)
    )
    return (
        cards.select("*", "card.*")
        .withColumns(
            {"missing": missing, "card_pos": coalesce("card_pos", lit(_PAGE_LEVEL_POS))}
        )
        .drop("card", "lacks_scope")
    )


def split_show_text(cards: DataFrame, carry: bool = True) -> DataFrame:
    """Fill in doors and cost from the line in which schedule sites print both.

    With ``carry``, a card without that line takes the nearest one above it on the page.
    """
    if carry:
        window = (
            Window.partitionBy("page_id")
            .orderBy("card_pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        cards = cards.withColumn(
            "show_text", last("show_text", ignorenulls=True).over(window)
        )
    doors, cost = split_doors_cost(col("show_text"))
    return cards.withColumns(
        {"doors": coalesce("doors", doors), "cost": coalesce("cost", cost)}
    ).drop("show_text")


def build_page_cards(
    parsed: DataFrame, layouts: Sequence[str] = tuple(LAYOUTS), corrected: bool = False
) -> DataFrame:
    """Deduplicate pages parsed for the given layouts and return their cards, complete or not.

    Each rejected page also keeps a row, so one scan yields both cards and rejected pages.
    """
    cards = explode_cards(parsed.dropDuplicates(["page_id"]))
    has_show_text = any("show_text" in SPECS[name].fields for name in layouts)
    return split_show_text(cards, carry=has_show_text and not corrected)


def is_complete() -> Column:
    """Check whether a card has all the fields that its layout requires."""
    return array_size("missing") == 0


def extract_complete_shows(cards: DataFrame, corrected: bool = False) -> DataFrame:
    """Filter to complete cards and clean their names using the layout's rules."""
    layout = col("layout")
    cleaned_columns = {
        "name": clean_headliner(col("name"), layout, col("venue"), corrected),
        "openers": clean_openers(col("openers"), layout, corrected),
    }
    return cards.filter(is_complete()).drop("missing").withColumns(cleaned_columns)


def rejected_cards(cards: DataFrame) -> DataFrame:
    """Return the cards rejected for missing a required field."""
    columns = ["page_id", "card_pos", "venue_id", "layout", "missing"]
    return cards.filter(~is_complete()).select(*columns)


def read_parsed_pages(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Read the captured listing pages and add their venue, status and cards."""
    pages = read_captures(spark, data_dir, "listing_pages")
    return parse_pages(pages, read_table(spark, data_dir, "venues"), layouts)


def _read_layout_shows(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return extract_complete_shows(
        build_page_cards(read_parsed_pages(spark, data_dir, [layout]), [layout])
    )


def shows_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract live, available shows from feed pages, removing symbols and promotional phrases."""
    return _read_layout_shows(spark, data_dir, "feed").select(*_SHOW_COLUMNS)


def shows_listview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shows from listview pages, skipping each page's leading teaser card."""
    return _read_layout_shows(spark, data_dir, "listview").select(*_SHOW_COLUMNS)


def shows_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shows from schedule pages, splitting cost and doors out of their shared line."""
    return _read_layout_shows(spark, data_dir, "schedule").select(*_SHOW_COLUMNS)


def shows_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shows from the listing section of grid pages, with prices from their ticket pages."""
    shows = _read_layout_shows(spark, data_dir, "grid").select(
        *_SHOW_COLUMNS, "ticket_url"
    )
    return with_ticket_prices(shows, ticket_page_prices(spark, data_dir))


def shows_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shows from tiered pages with their room and raw cost (null when sold out)."""
    columns = ["page_id", "card_pos", "venue", "name", "date", "cost", "location"]
    return _read_layout_shows(spark, data_dir, "tiered").select(*columns)


def union_venues(
    spark: SparkSession, data_dir: str, *, layouts: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Combine the shows of the given layouts into one table; fields a layout lacks are null."""
    shows = extract_complete_shows(
        build_page_cards(read_parsed_pages(spark, data_dir, layouts), layouts)
    )
    return with_ticket_prices(shows, ticket_page_prices(spark, data_dir)).select(
        *UNION_COLUMNS
    )


def card_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return cards that are missing a required field. Writes ``rejected_cards``."""
    rejected = rejected_cards(build_page_cards(read_parsed_pages(spark, data_dir)))
    return publish_quarantine(
        rejected, f"{resolve_output_folder(spark, output_dir)}/rejected_cards"
    )
