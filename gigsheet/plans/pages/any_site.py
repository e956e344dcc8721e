"""Extracts cards from pages of any site, for testing the selectors of a new layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from gigsheet.operators.cards import (
    CardSpec,
    Field,
    extract_cards,
    limit_arrow_batch_size,
    text_field,
)
from gigsheet.operators.markup import Selector
from gigsheet.sources.tables import read_captures

ARTICLES_AND_MENUS = CardSpec(
    card=Selector("article nav"),
    fields={
        "heading": text_field("h1"),
        "link": Field((Selector("a"),), "href"),
        "text": Field(),
    },
)


def extract_card_rows(pages: DataFrame, spec: CardSpec) -> DataFrame:
    """Return one row per card: ``page_id``, ``card_pos`` (document order) and the spec's fields."""
    limit_arrow_batch_size(pages.sparkSession)
    cards = posexplode(extract_cards(col("html"), spec)).alias("card_pos", "card")
    return pages.select("page_id", cards).select("page_id", "card_pos", "card.*")


def html_cards(
    spark: SparkSession, data_dir: str, spec: CardSpec = ARTICLES_AND_MENUS
) -> DataFrame:
    """Extract cards from ``pages``; by default, each article and menu with its first link."""
    return extract_card_rows(read_captures(spark, data_dir, "pages"), spec)
