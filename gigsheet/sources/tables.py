"""Input table schemas and readers.

Each table is a Parquet file or directory named ``<table>.parquet`` in the data directory.
"""

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "venues": """
        venue_id bigint, venue string, url string, layout string, city string, state_code string,
        lat double, lon double""",
    "listing_pages": "page_id bigint, url string, captured_at timestamp_ntz, html string",
    "ticket_pages": "page_id bigint, url string, captured_at timestamp_ntz, html string",
    "pages": "page_id bigint, url string, html string",
    "scraped_shows": """
        capture_id bigint, card_pos int, venue_id bigint, captured_at timestamp_ntz,
        loaded_at timestamp_ntz, name_text string, openers_text string, date_text string,
        doors_text string, cost_text string, location_text string""",
    "artist_search": """
        response_id bigint, query_text string, captured_at timestamp_ntz, body string""",
    "artist_related": """
        response_id bigint, artist_id string, captured_at timestamp_ntz, body string""",
    "ticket_responses": "response_id bigint, captured_at timestamp_ntz, body string",
    "saved_filters": """
        filter_id bigint, city string, lat double, lon double, max_price double,
        keep_unpriced boolean, genre_terms array<string>, only_weekday string,
        skip_weekday string, liked_acts array<string>""",
}

# By default, the file stream source ignores files more than a week older than its newest file.
_LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _spread_if_small(df: DataFrame, source_table: DataFrame) -> DataFrame:
    """Repartition ``df`` by its ID if ``source_table`` has too few splits to keep the cores busy.

    Pages and responses compress so well that a single split can be expensive to parse. Tables
    with enough splits are parsed without a shuffle.
    """
    parallelism = source_table.sparkSession.sparkContext.defaultParallelism
    if 2 * source_table.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def read_captures(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed to parallelize parsing."""
    df = read_table(spark, data_dir, table_name)
    return _spread_if_small(df, df)


def stream_captures(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**_LATE_FILE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", data_dir)
    stream = reader.parquet(f"{escaped_dir}/{{{table_name}.parquet}}")
    parallelism = spark.sparkContext.defaultParallelism
    if files_per_batch and 2 * files_per_batch <= parallelism:
        return stream.repartition(parallelism, stream.columns[0])
    return _spread_if_small(stream, read_table(spark, data_dir, table_name))
