"""Turns captured listing pages into cleaned, enriched CSV exports.

Each job parses its pages once, quarantines ``refused_pages`` and ``rejected_cards`` under
``<export>_quarantine``, and replaces its exports atomically.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from gigsheet.functions.dates import DEFAULT_YEAR, parse_date_and_weekday
from gigsheet.functions.genres import top_related
from gigsheet.functions.prices import (
    extract_advance_cost,
    clean_cost,
    extract_day_of_cost,
)
from gigsheet.operators.ordered import with_row_index
from gigsheet.plans.artists.answers import read_artist_lookup
from gigsheet.plans.pages.routing import refused_pages
from gigsheet.plans.pages.shows import (
    extract_complete_shows,
    build_page_cards,
    read_parsed_pages,
    rejected_cards,
)
from gigsheet.plans.pages.ticket_prices import ticket_page_prices, with_ticket_prices
from gigsheet.plans.scrapes.cleaning import CARD_KEY, read_clean_scrapes
from gigsheet.plans.scrapes.enrichment import when_exact_match, with_artist
from gigsheet.plans.scrapes.filters import (
    AREA_LAYOUTS,
    GENRE_WORDS,
    SKIPPED_WEEKDAY,
    TOP_SHOW_MAX_PRICE,
    drop_sold_out,
    is_top_show,
    with_genre_flags,
)
from gigsheet.session import run_concurrently
from gigsheet.sources.commits import publish_quarantine, publish_table
from gigsheet.sources.scratch import materialize, materialized, resolve_output_folder
from gigsheet.sources.show_csv import read_csv, write_csv

_POSITION_COLUMNS = ("page_id", "card_pos", "row_idx")


@contextmanager
def _read_listed_shows(
    spark: SparkSession,
    data_dir: str,
    path: str,
    layouts: Sequence[str],
    corrected: bool = False,
) -> Iterator[DataFrame]:
    """Yield the shows on sale with their artists, indexed by layout, page and card position."""
    page_cards = build_page_cards(
        read_parsed_pages(spark, data_dir, layouts), layouts, corrected
    )
    if "grid" in layouts:
        page_cards = with_ticket_prices(page_cards, ticket_page_prices(spark, data_dir))
    with materialized(page_cards) as cards:
        shows = drop_sold_out(extract_complete_shows(cards, corrected)).withColumn(
            "layout_rank", array_position(lit(list(layouts)), col("layout"))
        )
        indexed_shows, artists, *_ = run_concurrently(
            spark,
            lambda: with_row_index(shows, ["layout_rank", "page_id", "card_pos"]),
            lambda: read_artist_lookup(spark, data_dir),
            lambda: publish_table(
                refused_pages(cards), f"{path}_quarantine/refused_pages"
            ),
            lambda: publish_quarantine(
                rejected_cards(cards), f"{path}_quarantine/rejected_cards"
            ),
        )
        yield with_artist(indexed_shows, artists)


def _export_csv(shows: DataFrame, path: str) -> DataFrame:
    """Write the CSV folder and return the typed rows, materialized to avoid recomputation."""
    materialized_shows = materialize(shows)
    write_csv(materialized_shows, path)
    return materialized_shows


def job_area_shows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEFAULT_YEAR,
    genre_words: Sequence[str] = GENRE_WORDS,
    corrected: bool = False,
) -> DataFrame:
    """Clean, enrich and flag all shows from feed, listview, schedule and grid sites.

    Exports ``area_shows``. ``corrected`` replaces the legacy rules, which lose some prices, dates
    and artists, with the rules listed in the README.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/area_shows"
    date, weekday = parse_date_and_weekday(col("date"), col("layout"), year, corrected)
    columns = (
        *_POSITION_COLUMNS,
        *("name", "openers", "date", "doors", "cost", "venue", "genres"),
        top_related(col("related_names"), corrected).alias("rel_artists"),
        clean_cost(col("cost"), corrected).alias("clean_cost"),
        date.alias("clean_date"),
        weekday.alias("weekday"),
    )
    with _read_listed_shows(spark, data_dir, path, AREA_LAYOUTS, corrected) as shows:
        return _export_csv(with_genre_flags(shows.select(*columns), genre_words), path)


def job_top_shows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_price: float = TOP_SHOW_MAX_PRICE,
    skip_weekday: str = SKIPPED_WEEKDAY,
    genre_words: Sequence[str] = GENRE_WORDS,
    year: int = DEFAULT_YEAR,
    corrected: bool = False,
) -> DataFrame:
    """Return the affordable area shows in the requested genres, excluding ``skip_weekday``.

    Exports ``area_shows`` and ``top_shows``; a show has the same ``row_idx`` in both.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    shows = job_area_shows(
        spark,
        data_dir,
        output_dir,
        year=year,
        genre_words=genre_words,
        corrected=corrected,
    )
    top_shows = shows.filter(is_top_show(max_price, skip_weekday, genre_words))
    write_csv(top_shows, f"{output_dir}/top_shows")
    return top_shows


def job_area_shows_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all area shows using the corrected rules, with ``is_top`` flagging the top shows.

    Exports ``area_shows`` and ``top_shows``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    shows = job_area_shows(spark, data_dir, output_dir, corrected=True)
    write_csv(shows.filter(is_top_show()), f"{output_dir}/top_shows")
    return shows.withColumn("is_top", is_top_show())


def job_tiered_shows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the tiered shows still on sale, with both price tiers and all related artists.

    Artists are matched by exact name. Exports ``tiered_shows``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/tiered_shows"
    columns = (
        *_POSITION_COLUMNS,
        *("venue", "name", "date", "cost", "location"),
        extract_advance_cost(col("cost")).alias("advanced_cost"),
        extract_day_of_cost(col("cost")).alias("dayof_cost"),
        when_exact_match(col("genres")).alias("genres"),
        when_exact_match(col("related_names")).alias("rel_artists"),
    )
    with _read_listed_shows(spark, data_dir, path, ["tiered"]) as shows:
        return _export_csv(shows.select(*columns), path)


def job_listview_shows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the listview shows with their raw text fields, genres and five related artists.

    Artists are matched by exact name. Exports ``listview_shows``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/listview_shows"
    columns = (
        *_POSITION_COLUMNS,
        *("venue", "name", "openers", "date", "doors", "cost"),
        when_exact_match(col("genres")).alias("genres"),
        when_exact_match(top_related(col("related_names"))).alias("rel_artists"),
    )
    with _read_listed_shows(spark, data_dir, path, ["listview"]) as shows:
        return _export_csv(shows.select(*columns), path)


def shows_csv_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export enriched scraped shows to ``scraped_shows`` and reload them with the same schema."""
    path = f"{resolve_output_folder(spark, output_dir)}/scraped_shows"
    columns = [*CARD_KEY, "name", "openers", "cost", "clean_cost", "clean_date"]
    cleaned = read_clean_scrapes(spark, data_dir).withColumnRenamed("cost_text", "cost")
    indexed_shows = with_row_index(materialize(cleaned.select(*columns)), CARD_KEY)
    shows = with_artist(indexed_shows, read_artist_lookup(spark, data_dir)).select(
        "row_idx",
        *columns,
        "genres",
        top_related(col("related_names")).alias("rel_artists"),
    )
    write_csv(shows, path)
    return read_csv(spark, path, shows.schema)
