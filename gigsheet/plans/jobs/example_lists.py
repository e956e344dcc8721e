"""Builds five predefined show lists by running the page jobs and filtering their output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gigsheet.functions.genres import has_genre, has_genre_after_start
from gigsheet.plans.jobs.show_exports import job_area_shows, job_tiered_shows
from gigsheet.plans.scrapes.filters import (
    CHEAP_MAX_PRICE,
    advance_price,
    is_cheap_in_advance,
    is_cheap_or_unknown,
    is_on_weekday,
)
from gigsheet.sources.scratch import resolve_output_folder
from gigsheet.sources.show_csv import write_csv

_COLUMNS = (
    "page_id card_pos row_idx venue name date cost price genres rel_artists".split()
)


def job_example_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_price: float = CHEAP_MAX_PRICE,
    genre_word: str = "indie",
    weekday: str = "Fri",
) -> DataFrame:
    """Filter area and tiered shows by genre, price and weekday; return one row per list and show.

    Exports ``area_shows``, ``tiered_shows`` and one CSV folder per list. List names are fixed
    regardless of the options. Each show keeps the ``row_idx`` from its source table.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    area = job_area_shows(spark, data_dir, output_dir).withColumn(
        "price", col("clean_cost")
    )
    tiered = job_tiered_shows(spark, data_dir, output_dir).withColumn(
        "price", advance_price()
    )
    is_cheap = is_cheap_in_advance(max_price)
    matches_genre = has_genre_after_start(col("genres"), genre_word)
    show_lists = {
        "area_indie": area.filter(has_genre(col("genres"), genre_word)),
        "area_cheap": area.filter(is_cheap_or_unknown(max_price)),
        "tiered_cheap": tiered.filter(is_cheap),
        "tiered_indie": tiered.filter(matches_genre),
        "tiered_friday_indie": tiered.filter(
            is_cheap & matches_genre & is_on_weekday(weekday)
        ),
    }
    labelled_dfs = []
    for name, shows in show_lists.items():
        write_csv(shows.select(*_COLUMNS), f"{output_dir}/{name}")
        labelled_dfs.append(shows.select(lit(name).alias("list_name"), *_COLUMNS))
    return reduce(DataFrame.union, labelled_dfs)
