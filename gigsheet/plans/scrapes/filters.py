"""Filter shows by genre, price and weekday."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, replace

from gigsheet.functions.dates import month_day_slices
from gigsheet.functions.genres import has_genre, has_genre_after_start
from gigsheet.functions.text import parse_number
from gigsheet.plans.artists.answers import read_act_artists
from gigsheet.plans.scrapes.cleaning import CARD_KEY, read_clean_scrapes_with_duplicates
from gigsheet.plans.scrapes.enrichment import when_exact_match, inner_join_artists

# Layouts included in the area listing, in display order.
AREA_LAYOUTS = ("feed", "listview", "schedule", "grid")

# Default criteria for the cheap-show and top-show filters.
CHEAP_MAX_PRICE = 20.0
TOP_SHOW_MAX_PRICE = 25.0
SKIPPED_WEEKDAY = "Tue"
GENRE_WORDS = ("indie", "alt", "alternative")


def with_genre_flags(
    shows: DataFrame, genre_words: Sequence[str] = GENRE_WORDS
) -> DataFrame:
    """Add a non-null boolean column for each genre word, named after that word."""
    column_names = [name.lower() for name in (*shows.columns, *genre_words)]
    conflicts = sorted(
        {word for word in genre_words if column_names.count(word.lower()) > 1}
    )
    if conflicts:
        raise ValueError(
            f"genre words {conflicts} would give two columns the same name"
        )
    return shows.select(
        "*", *(has_genre(col("genres"), word).alias(word) for word in genre_words)
    )


def has_any_genre(genre_words: Sequence[str] = GENRE_WORDS) -> Column:
    """Return whether ``genres`` contains any of the genre words."""
    return reduce(
        or_, (has_genre(col("genres"), word) for word in genre_words), lit(False)
    )


def is_top_show(
    max_price: float = TOP_SHOW_MAX_PRICE,
    skip_weekday: str = SKIPPED_WEEKDAY,
    genre_words: Sequence[str] = GENRE_WORDS,
) -> Column:
    """Return whether a show is within ``max_price``, matches a genre and avoids ``skip_weekday``.

    A null price fails the check. A null or differently spelled weekday passes.
    """
    is_affordable = coalesce(col("clean_cost") <= max_price, lit(False))
    return (
        has_any_genre(genre_words)
        & is_affordable
        & ~col("weekday").eqNullSafe(skip_weekday)
    )


def is_cheap_or_unknown(max_price: float = CHEAP_MAX_PRICE) -> Column:
    """Return whether an area show's ``clean_cost`` is null or at most ``max_price``."""
    return coalesce(col("clean_cost") <= max_price, lit(True))


def advance_price() -> Column:
    """Parse a tiered show's ``advanced_cost`` as a number."""
    return parse_number(replace("advanced_cost", lit("$")))


def is_cheap_in_advance(max_price: float = CHEAP_MAX_PRICE) -> Column:
    """Return whether a tiered show's advance price is non-null and at most ``max_price``."""
    return coalesce(advance_price() <= max_price, lit(False))


def is_on_weekday(weekday: str = "Fri") -> Column:
    """Return whether a tiered show's raw ``date`` starts with the three-letter ``weekday``."""
    _, day = month_day_slices(col("date"))
    return day.eqNullSafe(weekday)


def drop_sold_out(shows: DataFrame) -> DataFrame:
    """Drop tiered shows with a null ``cost``, which means sold out on those sites."""
    return shows.filter((col("layout") != "tiered") | isnotnull("cost"))


def filter_genre(
    spark: SparkSession, data_dir: str, *, genre_words: Sequence[str] = GENRE_WORDS
) -> DataFrame:
    """Return scraped shows matching the first genre word, with a flag column for every word."""
    artists = read_act_artists(spark, data_dir).filter(
        has_genre(col("genres"), genre_words[0])
    )
    shows = inner_join_artists(
        read_clean_scrapes_with_duplicates(spark, data_dir), artists
    )
    deduplicated = shows.select(*CARD_KEY, "name", "genres").dropDuplicates(CARD_KEY)
    return with_genre_flags(deduplicated, genre_words)


def filter_cheap_or_unknown(
    spark: SparkSession, data_dir: str, *, max_price: float = CHEAP_MAX_PRICE
) -> DataFrame:
    """Return scraped area shows whose price is unknown or at most ``max_price``."""
    return (
        read_clean_scrapes_with_duplicates(spark, data_dir)
        .filter(col("layout").isin(*AREA_LAYOUTS))
        .filter(is_cheap_or_unknown(max_price))
        .withColumnRenamed("cost_text", "cost")
        .select(*CARD_KEY, "venue", "name", "clean_date", "cost", "clean_cost")
        .dropDuplicates(CARD_KEY)
    )


def filter_top_shows(
    spark: SparkSession,
    data_dir: str,
    *,
    max_price: float = TOP_SHOW_MAX_PRICE,
    skip_weekday: str = SKIPPED_WEEKDAY,
    genre_words: Sequence[str] = GENRE_WORDS,
) -> DataFrame:
    """Return top shows from the scraped rows of area sites whose raw pages were not retained."""
    shows = read_clean_scrapes_with_duplicates(spark, data_dir).filter(
        col("layout").isin(*AREA_LAYOUTS)
    )
    return (
        inner_join_artists(shows, read_act_artists(spark, data_dir))
        .filter(is_top_show(max_price, skip_weekday, genre_words))
        .select(
            *CARD_KEY, "venue", "name", "clean_date", "weekday", "clean_cost", "genres"
        )
        .dropDuplicates(CARD_KEY)
    )


def filter_max_price(
    spark: SparkSession, data_dir: str, *, max_price: float = CHEAP_MAX_PRICE
) -> DataFrame:
    """Return scraped tiered shows whose advance price is non-null and at most ``max_price``."""
    return (
        read_clean_scrapes_with_duplicates(spark, data_dir)
        .filter((col("layout") == "tiered") & (col("price") <= max_price))
        .withColumnsRenamed({"date_text": "date", "price": "advance_price"})
        .select(
            *CARD_KEY,
            "venue",
            "name",
            "date",
            "advanced_cost",
            "dayof_cost",
            "advance_price",
        )
        .dropDuplicates(CARD_KEY)
    )


def filter_friday_indie(
    spark: SparkSession,
    data_dir: str,
    *,
    max_price: float = CHEAP_MAX_PRICE,
    genre_word: str = "indie",
    weekday: str = "Fri",
    corrected: bool = False,
) -> DataFrame:
    """Return cheap tiered shows for one genre and weekday, matching artists by exact name.

    Genres that start with ``genre_word`` do not match unless ``corrected`` is set.
    """
    cheap_shows = filter_max_price(spark, data_dir, max_price=max_price)
    month, day = month_day_slices(col("date"))
    genre_predicate = has_genre if corrected else has_genre_after_start
    return (
        inner_join_artists(
            cheap_shows.filter(is_on_weekday(weekday)),
            read_act_artists(spark, data_dir),
        )
        .withColumns(
            {"month": month, "day": day, "genres": when_exact_match(col("genres"))}
        )
        .filter(genre_predicate(col("genres"), genre_word))
        .select(*CARD_KEY, "venue", "name", "month", "day", "advance_price", "genres")
    )
