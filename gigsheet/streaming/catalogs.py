"""Incrementally maintained tables of shows, ticketed events and artists.

Each micro-batch reads and rewrites only the affected partitions. Prior state for events, searched
names and related-artist lists is kept in Spark's state store, so it needs no table lookup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, struct, when

from gigsheet.operators.grouping import earliest_per_key
from gigsheet.plans.artists.answers import (
    build_artist_dimension,
    extract_first_hits,
    get_latest_hits,
    parse_related_responses,
)
from gigsheet.plans.catalog.sightings import (
    SHOW_KEY,
    build_catalog,
    select_show_cards,
    build_sightings,
    unidentified_reason,
)
from gigsheet.plans.scrapes.cleaning import CARD_KEY, clean_scrapes
from gigsheet.plans.tickets.events import (
    to_catalog_entries,
    flatten_events,
    parse_responses,
)
from gigsheet.session import run_concurrently
from gigsheet.sources.scratch import resolve_output_folder
from gigsheet.sources.stored_tables import (
    HASH_PARTITIONS,
    PartitionedTable,
    StoredTable,
    by_hash,
    by_week,
)
from gigsheet.sources.tables import read_table, stream_captures
from gigsheet.streaming.runner import (
    process_available_batches,
    stored_first,
    filter_to_batch_range,
)


def show_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return one row per show, with its latest details and when it was listed.

    Maintains ``shows`` and the underlying ``sightings``, both partitioned by show week, plus the
    ``unidentified_cards`` quarantine. Each batch recomputes the affected weeks from their
    sightings, so late or duplicate cards never overwrite newer ones or get counted twice.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    venues = read_table(spark, data_dir, "venues")
    scrapes = stream_captures(spark, data_dir, "scraped_shows", files_per_batch)
    cards = select_show_cards(clean_scrapes(scrapes, venues)).withColumn(
        "reason", unidentified_reason()
    )

    def open_table(table_name: str, df: DataFrame) -> PartitionedTable:
        return PartitionedTable(
            spark, f"{output_dir}/{table_name}", df.schema, by_week("show_date")
        )

    sightings = open_table("sightings", build_sightings(cards.drop("reason")))
    shows = open_table("shows", build_catalog(cards, venues))
    quarantine = StoredTable(spark, f"{output_dir}/unidentified_cards", cards.schema)

    def quarantine_unidentified(batch: DataFrame, batch_id: int) -> None:
        quarantined = filter_to_batch_range(
            quarantine.read(before=batch_id), batch, "capture_id"
        )
        unidentified = batch.filter(isnotnull("reason")).join(
            quarantined, CARD_KEY, "anti"
        )
        quarantine.append(batch_id, unidentified.dropDuplicates(CARD_KEY))

    @stored_first
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_sightings = batch.filter(isnull("reason")).drop("layout", "reason")
        affected_weeks = shows.touched_by(new_sightings)
        combined = sightings.read(affected_weeks, before=batch_id).unionByName(
            new_sightings
        )
        deduplicated = earliest_per_key(combined, ["capture_id", *SHOW_KEY], "card_pos")
        run_concurrently(
            spark,
            lambda: sightings.replace(batch_id, affected_weeks, deduplicated),
            lambda: shows.replace(
                batch_id, affected_weeks, build_catalog(deduplicated, venues)
            ),
            lambda: quarantine_unidentified(batch, batch_id),
        )

    process_available_batches(cards, f"{output_dir}/_progress/shows", upsert_batch)
    return shows.read()


def _flatten_last_row(aggregated: DataFrame) -> DataFrame:
    """Expand the ``last`` struct into top-level columns alongside the other aggregates."""
    return aggregated.select("last.*", "*").drop("last")


def ticket_event_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the latest version of each ticketed event, with its version count and first-seen time.

    Maintains ``events``, partitioned by event week, and the ``events_without_id`` quarantine.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    responses = stream_captures(spark, data_dir, "ticket_responses", files_per_batch)
    listed_events = flatten_events(
        parse_responses(responses).dropDuplicates(["response_id"])
    )
    schema = to_catalog_entries(listed_events).schema
    has_id = isnotnull("event_id")
    events = PartitionedTable(spark, f"{output_dir}/events", schema, by_week("date"))
    quarantine = StoredTable(
        spark, f"{output_dir}/events_without_id", listed_events.schema
    )
    aggregated = (
        listed_events.filter(col("is_version") | ~has_id)
        .groupBy(
            "event_id",
            when(~has_id, struct("response_id", "event_pos")).alias("own_key"),
        )
        .agg(
            max_by(struct(*listed_events.columns), "response_id").alias("last"),
            F.min("captured_at").alias("first_seen"),
            count("*").alias("n_versions"),
            events.homes(),
        )
        .drop("event_id", "own_key")
    )

    @stored_first
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch_id, batch.filter(~has_id))
        events.upsert(batch_id, batch.filter(has_id), ["event_id"])

    process_available_batches(
        _flatten_last_row(aggregated),
        f"{output_dir}/_progress/events",
        upsert_batch,
        "update",
    )
    return events.read()


def artist_dimension_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    partitions: int = HASH_PARTITIONS,
) -> DataFrame:
    """Return one row per matched artist with genres and related names, for reuse across runs.

    Maintains ``artists`` and the underlying ``matched_names`` and ``related_lists``, co-partitioned
    by artist ID. An artist is deleted once it no longer matches any name's latest valid search.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    search_hits = extract_first_hits(
        stream_captures(spark, data_dir, "artist_search", files_per_batch)
    )
    related_responses = parse_related_responses(
        stream_captures(spark, data_dir, "artist_related", files_per_batch)
    )

    def open_table(table_name: str, df: DataFrame) -> PartitionedTable:
        partitioning = by_hash("artist_id", partitions)
        return PartitionedTable(
            spark, f"{output_dir}/{table_name}", df.schema, partitioning
        )

    matched_names = open_table("matched_names", get_latest_hits(search_hits))
    related_lists = open_table("related_lists", related_responses)
    artists = open_table(
        "artists", build_artist_dimension(matched_names.read(), related_lists.read())
    )
    combined = search_hits.unionByName(related_responses, allowMissingColumns=True)
    is_related_list = isnull("query_key")
    latest_records = (
        combined.groupBy(
            "query_key", when(is_related_list, col("artist_id")).alias("own_key")
        )
        .agg(
            max_by(struct(*combined.columns), "response_id").alias("last"),
            artists.homes(),
        )
        .drop("query_key", "own_key")
    )

    @stored_first
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        is_matched = col("is_match") & isnotnull("artist_id")
        affected_partitions = {
            *matched_names.upsert(
                batch_id, batch.filter(~is_related_list), ["query_key"], is_matched
            ),
            *related_lists.upsert(
                batch_id, batch.filter(is_related_list), ["artist_id"]
            ),
        }
        updated_artists = build_artist_dimension(
            matched_names.read(affected_partitions),
            related_lists.read(affected_partitions),
        )
        artists.replace(batch_id, affected_partitions, updated_artists)

    process_available_batches(
        _flatten_last_row(latest_records),
        f"{output_dir}/_progress/artists",
        upsert_batch,
        "update",
    )
    return artists.read()
