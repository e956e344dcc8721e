"""Link ticketed events to the venue registry and scraped shows. The sources share no IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull

from gigsheet.functions.geo import place
from gigsheet.functions.text import fold_name
from gigsheet.operators.grouping import earliest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.operators.spatial import join_within_radius
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_shows
from gigsheet.plans.tickets.events import music_events, read_events
from gigsheet.sources.commits import publish_quarantine, publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder
from gigsheet.sources.tables import read_table

LINK_RADIUS_M = 250


def link_venues(
    events: DataFrame, venues: DataFrame, radius_m: int = LINK_RADIUS_M
) -> DataFrame:
    """Add the ``venue_id`` and ``distance_m`` of the nearest registered venue with a matching name.

    Names match when one contains the other. Each distinct name and location is looked up once,
    regardless of how many events share it.
    """
    location = place(col("lat"), col("lon"))
    join_keys = ["ticket_name", "origin"]
    keyed_events = materialize(
        events.withColumns({"ticket_name": fold_name("venue"), "origin": location})
    )
    registry = venues.select(
        "venue_id", fold_name("venue").alias("name"), location.alias("place")
    )
    ticket_name = col("ticket_name")
    registry_name = col("name")
    candidates = (
        join_within_radius(
            keyed_events.select(*join_keys).distinct(), registry, radius_m
        )
        .filter(
            ticket_name.contains(registry_name) | registry_name.contains(ticket_name)
        )
        .select(*join_keys, "venue_id", "distance_m")
    )
    nearest_venues = earliest_per_key(candidates, join_keys, "distance_m", "venue_id")
    return lookup(keyed_events, nearest_venues, join_keys).drop(*join_keys)


def merge_calendars(shows: DataFrame, events: DataFrame) -> DataFrame:
    """Full outer join scraped shows and ticketed events into one row per show, with both prices."""
    site_shows = shows.select(
        *SHOW_KEY, col("price").alias("site_price"), lit(True).alias("on_site")
    )
    ticket_shows = events.groupBy(*SHOW_KEY).agg(
        F.min("low_price").alias("ticket_price"), count("*").alias("n_events")
    )
    source = (
        when(isnull("n_events"), "site")
        .when(col("on_site"), "both")
        .otherwise("tickets")
    )
    return site_shows.join(ticket_shows, SHOW_KEY, "full").select(
        *SHOW_KEY,
        source.alias("source"),
        "site_price",
        "ticket_price",
        (col("ticket_price") - col("site_price")).alias("price_gap"),
        zeroifnull("n_events").alias("n_events"),
    )


def ticket_venue_links(
    spark: SparkSession, data_dir: str, *, radius_m: int = LINK_RADIUS_M
) -> DataFrame:
    """Return every ticketed event with its matching registered venue, if any."""
    events = read_events(spark, data_dir).select("event_id", "venue", "lat", "lon")
    linked = link_venues(events, read_table(spark, data_dir, "venues"), radius_m)
    return linked.select(
        "event_id", col("venue").alias("ticket_venue"), "venue_id", "distance_m"
    )


def cross_source_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge scraped shows and ticketed music events into one deduplicated calendar.

    Writes ``calendar`` and quarantines events with no linked venue or name in ``unplaced_events``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    events = music_events(read_events(spark, data_dir)).select(
        "event_id",
        fold_name("name").alias("act"),
        col("date").alias("show_date"),
        *("low_price", "venue", "lat", "lon"),
    )
    linked = materialize(link_venues(events, read_table(spark, data_dir, "venues")))
    has_show_key = isnotnull("venue_id") & isnotnull("act")
    publish_quarantine(linked.filter(~has_show_key), f"{output_dir}/unplaced_events")
    calendar = merge_calendars(read_shows(spark, data_dir), linked.filter(has_show_key))
    return publish_table(calendar, f"{output_dir}/calendar")
