"""Extracts prices that grid sites list only on a linked ticket page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from gigsheet.operators.cards import limit_arrow_batch_size, extract_text_at_path
from gigsheet.operators.grouping import latest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.plans.pages.layouts import PRICED_LINK_MARKER, TICKET_PRICE_PATH
from gigsheet.sources.tables import read_captures


def is_priced_link(ticket_url: Column) -> Column:
    """Check whether the URL points to a seller whose pages list a price."""
    return ticket_url.contains(PRICED_LINK_MARKER)


def parse_ticket_prices(ticket_pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with its ``price_text``, which is null if no price is found."""
    limit_arrow_batch_size(ticket_pages.sparkSession)
    price_text = extract_text_at_path(col("html"), TICKET_PRICE_PATH)
    return ticket_pages.withColumn("price_text", price_text).drop("html")


def get_latest_prices(ticket_pages: DataFrame) -> DataFrame:
    """Return the price text of each URL's latest capture, parsing first to avoid shuffling HTML."""
    return latest_per_key(
        parse_ticket_prices(ticket_pages.select("url", "page_id", "html")),
        ["url"],
        "page_id",
    )


def with_ticket_prices(shows: DataFrame, prices: DataFrame) -> DataFrame:
    """Fill null ``cost`` values from the ticket page. Only shows with a priced link are joined."""
    is_linked = is_priced_link(col("ticket_url")).eqNullSafe(True)
    prices_by_url = prices.select(col("url").alias("ticket_url"), "price_text")
    joined = lookup(shows.filter(is_linked), prices_by_url, "ticket_url")
    priced = joined.withColumn("cost", coalesce("cost", "price_text")).select(
        *shows.columns
    )
    return priced.union(shows.filter(~is_linked))


def ticket_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price text from the latest capture of every ticket page."""
    return get_latest_prices(read_captures(spark, data_dir, "ticket_pages"))
