"""Cleans names, prices and dates in scraped rows using the rules for each venue's layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, dayname, isnotnull, lower, substring

from gigsheet.functions.dates import (
    DEFAULT_YEAR,
    parse_date_and_weekday,
    next_occurrence,
)
from gigsheet.functions.names import clean_headliner, clean_openers
from gigsheet.functions.prices import (
    extract_advance_cost,
    clean_cost,
    extract_day_of_cost,
    extract_show_price,
)
from gigsheet.functions.text import fold_name
from gigsheet.operators.joins import lookup
from gigsheet.sources.tables import read_captures, read_table

CARD_KEY = ["capture_id", "card_pos"]


def clean_scrapes(
    scrapes: DataFrame, venues: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Add the venue and all cleaned columns; Spark prunes any that are unused.

    Rows with an unknown venue are kept with a null ``layout``. Supports streaming DataFrames.
    """
    layout, cost = col("layout"), col("cost_text")
    date, weekday = parse_date_and_weekday(col("date_text"), layout, year)
    joined = lookup(scrapes, venues.select("venue_id", "venue", "layout"), "venue_id")
    cleaned_columns = {
        "name": clean_headliner(col("name_text"), layout, col("venue")),
        "openers": clean_openers(col("openers_text"), layout),
        "clean_cost": clean_cost(cost),
        "advanced_cost": extract_advance_cost(cost),
        "dayof_cost": extract_day_of_cost(cost),
        "price": extract_show_price(cost, layout),
        "clean_date": date,
        "weekday": weekday,
    }
    return joined.withColumns(cleaned_columns).withColumn("act", fold_name(col("name")))


def filter_known_venues(cleaned: DataFrame) -> DataFrame:
    """Keep the cleaned rows whose venue is in the registry."""
    return cleaned.filter(isnotnull("layout"))


def read_clean_scrapes_with_duplicates(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Read and clean the scraped rows of known venues without deduplicating them.

    Selective queries start here so they can filter before the deduplication shuffle.
    """
    scrapes = read_captures(spark, data_dir, "scraped_shows")
    return filter_known_venues(
        clean_scrapes(scrapes, read_table(spark, data_dir, "venues"), year)
    )


def read_clean_scrapes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Read, clean and deduplicate the scraped rows of known venues."""
    return read_clean_scrapes_with_duplicates(spark, data_dir, year).dropDuplicates(
        CARD_KEY
    )


def resolve_years(cleaned: DataFrame, grace_days: int) -> DataFrame:
    """Infer the year of each dated row from its capture time.

    Sites list upcoming shows and keep past ones for at most ``grace_days``. The listed weekday
    provides an independent check on the result.
    """
    capture_day = col("captured_at").cast("date")
    show_date = col("show_date")
    listed_weekday, actual_weekday = (
        lower(substring(day, 1, 2)) for day in ("weekday", dayname(show_date))
    )
    return (
        cleaned.filter(isnotnull("clean_date"))
        .withColumn(
            "show_date", next_occurrence(col("clean_date"), capture_day - grace_days)
        )
        .select(
            *CARD_KEY,
            "clean_date",
            "show_date",
            datediff(show_date, capture_day).alias("days_ahead"),
            (show_date != col("clean_date")).alias("year_changed"),
            listed_weekday.eqNullSafe(actual_weekday).alias("weekday_agrees"),
        )
    )


def clean_act_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped row's cleaned headliner and openers, and its normalized ``act`` key."""
    return read_clean_scrapes(spark, data_dir).select(
        *CARD_KEY, "name", "openers", "act"
    )


def clean_show_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped row's cost as a number and as advance and day-of tiers."""
    columns = ["clean_cost", "advanced_cost", "dayof_cost", "price"]
    return read_clean_scrapes(spark, data_dir).select(*CARD_KEY, *columns)


def clean_show_dates(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each scraped row's date in the given year, and its weekday as listed."""
    return read_clean_scrapes(spark, data_dir, year).select(
        *CARD_KEY, "clean_date", "weekday"
    )


def show_year_resolve(
    spark: SparkSession, data_dir: str, *, grace_days: int = 30
) -> DataFrame:
    """Resolve full show dates, e.g. a January show captured in December falls in the next year."""
    return resolve_years(read_clean_scrapes(spark, data_dir), grace_days)
