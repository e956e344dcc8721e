"""Flatten nested ticket service responses and aggregate them to one row per event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode_outer,
    reverse,
    size,
)

from gigsheet.functions.answers import read_body
from gigsheet.functions.dates import iso_date, iso_instant
from gigsheet.functions.text import parse_json_number
from gigsheet.sources.tables import read_captures

RESPONSE_SCHEMA = """
    struct<_embedded: struct<events: array<struct<
        id: string,
        name: string,
        dates: struct<
            start: struct<localDate: string, dateTime: string>, status: struct<code: string>>,
        classifications: array<struct<segment: struct<name: string>, genre: struct<name: string>>>,
        priceRanges: array<struct<min: string, max: string>>,
        _embedded: struct<venues: array<struct<
            name: string,
            city: struct<name: string>,
            state: struct<name: string, stateCode: string>,
            country: struct<countryCode: string>,
            address: struct<line1: string>,
            location: struct<latitude: string, longitude: string>>>>>>>>
"""
# Fields that may arrive as either JSON numbers or numeric strings.
_NUMERIC_FIELDS = ("min", "max", "latitude", "longitude")

_CATALOG_DETAIL_COLUMNS = (
    "response_id name date start_ts status segment genre low_price high_price"
    " venue city state_code country_code lat lon"
).split()


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into ``events``, which is null if malformed or missing."""
    events = read_body(RESPONSE_SCHEMA, _NUMERIC_FIELDS)["_embedded"]["events"]
    return responses.select("response_id", "captured_at", events.alias("events"))


def flatten_events(parsed_responses: DataFrame) -> DataFrame:
    """Explode events into typed rows, using each one's first classification, price range and venue.

    ``is_version`` flags the last occurrence of each event ID within its response.
    """
    event = col("event")
    start = event["dates"]["start"]
    classification = get(event["classifications"], 0)
    price_range = get(event["priceRanges"], 0)
    venue = get(event["_embedded"]["venues"], 0)
    last_pos = size("ids_backwards") - array_position("ids_backwards", event["id"])
    # Use posexplode_outer: posexplode would add an empty-array filter that reparses every body.
    exploded = parsed_responses.withColumn(
        "ids_backwards", reverse("events.id")
    ).select("*", posexplode_outer("events").alias("event_pos", "event"))
    return exploded.filter(isnotnull("event_pos")).select(
        "response_id",
        "event_pos",
        "captured_at",
        event["id"].alias("event_id"),
        event["name"].alias("name"),
        iso_date(start["localDate"]).alias("date"),
        iso_instant(start["dateTime"]).alias("start_ts"),
        event["dates"]["status"]["code"].alias("status"),
        classification["segment"]["name"].alias("segment"),
        classification["genre"]["name"].alias("genre"),
        parse_json_number(price_range["min"]).alias("low_price"),
        parse_json_number(price_range["max"]).alias("high_price"),
        venue["name"].alias("venue"),
        venue["city"]["name"].alias("city"),
        venue["state"]["name"].alias("state"),
        venue["state"]["stateCode"].alias("state_code"),
        venue["country"]["countryCode"].alias("country_code"),
        venue["address"]["line1"].alias("address"),
        parse_json_number(venue["location"]["latitude"]).alias("lat"),
        parse_json_number(venue["location"]["longitude"]).alias("lon"),
        last_pos.eqNullSafe(col("event_pos")).alias("is_version"),
    )


def get_event_versions(listed_events: DataFrame) -> DataFrame:
    """Keep the last occurrence of each event per response, dropping events without an ID."""
    return listed_events.filter("is_version").drop("is_version")


def to_catalog_entries(versions: DataFrame) -> DataFrame:
    """Convert each event version to a single-version catalog row."""
    return versions.select(
        "event_id",
        *_CATALOG_DETAIL_COLUMNS,
        col("captured_at").alias("first_seen"),
        lit(1).cast("bigint").alias("n_versions"),
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge catalog rows by event ID. An event's rows must come from distinct responses."""
    return entries.groupBy("event_id").agg(
        *(max_by(name, "response_id").alias(name) for name in _CATALOG_DETAIL_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.sum("n_versions").alias("n_versions"),
    )


def music_events(events: DataFrame) -> DataFrame:
    """Return music events that have a date and are not cancelled."""
    is_scheduled = isnotnull("date") & ~col("status").eqNullSafe("cancelled")
    return events.filter((col("segment") == "Music") & is_scheduled)


def read_listed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from deduplicated responses, parsing first to avoid shuffling raw bodies."""
    parsed_responses = parse_responses(
        read_captures(spark, data_dir, "ticket_responses")
    )
    return flatten_events(parsed_responses.dropDuplicates(["response_id"]))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event catalog from all responses in a single batch."""
    return merge_entries(
        to_catalog_entries(get_event_versions(read_listed_events(spark, data_dir)))
    )


def ticket_events_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per event in each distinct response. Unparseable values are null."""
    return read_listed_events(spark, data_dir).drop("is_version")
