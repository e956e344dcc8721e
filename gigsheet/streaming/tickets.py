"""Streaming jobs that maintain lists of ticketed events from ticket responses.

The streaming state is one small row per event, and each batch emits only the events it updates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from gigsheet.operators.joins import lookup
from gigsheet.plans.jobs.ticket_events import (
    LIST_SIZE,
    SEARCH_END,
    SEARCH_START,
    earliest_per_state,
    matches_search_criteria,
)
from gigsheet.plans.tickets.events import (
    get_event_versions,
    flatten_events,
    parse_responses,
)
from gigsheet.sources.scratch import resolve_output_folder
from gigsheet.sources.stored_tables import PartitionedTable, StoredTable, by_week
from gigsheet.sources.tables import stream_captures
from gigsheet.streaming.runner import process_available_batches, stored_first

_SORT_COLUMNS = ("start_ts", "event_id")
_LISTING_COLUMNS = ("event_id", "name", "start_ts", "venue", "low_price")


def _stream_event_versions(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    responses = stream_captures(spark, data_dir, "ticket_responses", files_per_batch)
    return get_event_versions(flatten_events(parse_responses(responses)))


def _build_shortlists(events: DataFrame, limit: int) -> DataFrame:
    """Return each state's earliest ``limit`` events and the shortlist's ``horizon``.

    The horizon is the sort key up to which the shortlist is complete, or null if it has all events.
    """
    cutoff_key = when(col("row_idx") == limit - 1, struct(*_SORT_COLUMNS))
    horizon = coalesce(
        F.max(cutoff_key).over(Window.partitionBy("state_code")), "horizon"
    )
    ranked = earliest_per_state(events, limit)
    return ranked.select(
        "state_code", "row_idx", *_LISTING_COLUMNS, horizon.alias("horizon")
    )


def _get_candidate_events(
    shortlists: DataFrame, batch: DataFrame, size: int
) -> DataFrame | None:
    """Merge the batch and shortlists up to each horizon; return None if a full scan is needed."""
    horizons = shortlists.filter("row_idx = 0 AND horizon IS NOT NULL")[
        "state_code", "horizon"
    ]
    unchanged = lookup(shortlists, batch.select("event_id"), "event_id", "anti")
    columns = ["state_code", *_LISTING_COLUMNS]
    merged = (
        batch.filter("is_eligible").select(columns).union(unchanged.select(columns))
    )
    is_within_horizon = isnull("horizon") | (struct(*_SORT_COLUMNS) <= col("horizon"))
    candidates = lookup(merged, horizons, "state_code").filter(is_within_horizon)
    filled_states = (
        candidates.groupBy("state_code").count().filter(col("count") >= size)
    )
    return (
        candidates
        if horizons.join(filled_states, "state_code", "anti").isEmpty()
        else None
    )


def stream_earliest_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = SEARCH_START,
    end: str = SEARCH_END,
    size: int = LIST_SIZE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return each state's earliest music events in a UTC time range. Maintains ``earliest_events``.

    A postponed event is replaced by the next on its state's shortlist of ``2 * size`` events.
    The full ``eligible_events`` table is also stored, but scanned only to refill a shortlist.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    is_eligible = matches_search_criteria(start, end) & isnotnull("state_code")
    versions = _stream_event_versions(spark, data_dir, files_per_batch).select(
        "state_code", *_LISTING_COLUMNS, "response_id", is_eligible.alias("is_eligible")
    )
    schema = versions.select("state_code", *_LISTING_COLUMNS).schema
    eligible_table = PartitionedTable(
        spark, f"{output_dir}/eligible_events", schema, by_week("start_ts")
    )

    def read_eligible_events() -> DataFrame:
        return eligible_table.read().withColumn("horizon", lit(None))

    ranked = _build_shortlists(read_eligible_events(), size)
    shortlists_table = StoredTable(
        spark, f"{output_dir}/event_shortlists", ranked.schema
    )
    earliest_table = StoredTable(
        spark, f"{output_dir}/earliest_events", ranked.drop("horizon").schema
    )

    @stored_first
    def refresh_event_lists(batch: DataFrame, batch_id: int) -> None:
        eligible_table.upsert(batch_id, batch, ["event_id"], keep=col("is_eligible"))
        events = None
        if not shortlists_table.is_new(batch_id):
            events = _get_candidate_events(
                shortlists_table.read(before=batch_id), batch, size
            )
        if events is None:
            events = read_eligible_events()
        shortlists_table.replace(batch_id, _build_shortlists(events, 2 * size))
        earliest_table.replace(
            batch_id, shortlists_table.read().filter(col("row_idx") < size)
        )

    value_columns = versions.drop("event_id").columns
    latest_values = (max_by(name, "response_id").alias(name) for name in value_columns)
    latest_events = versions.groupBy("event_id").agg(
        *latest_values, eligible_table.homes()
    )
    process_available_batches(
        latest_events,
        f"{output_dir}/_progress/earliest_events",
        refresh_event_lists,
        "update",
    )
    return earliest_table.read()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return ticketed events currently priced below their peak. Maintains ``price_drops``."""
    output_dir = resolve_output_folder(spark, output_dir)
    versions = _stream_event_versions(spark, data_dir, files_per_batch)
    by_event = versions.filter(isnotnull("low_price")).groupBy("event_id")
    current_price = max_by("low_price", "response_id")
    peak_price = F.max("low_price")
    aggregations = (
        F.max("response_id").alias("response_id"),
        max_by("name", "response_id").alias("name"),
        current_price.alias("current_price"),
        peak_price.alias("peak_price"),
        (peak_price - current_price).alias("saving"),
        max_by("date", "response_id").alias("date"),
    )
    schema = by_event.agg(*aggregations).schema
    price_drops_table = PartitionedTable(
        spark, f"{output_dir}/price_drops", schema, by_week("date")
    )

    @stored_first
    def upsert_price_drops(batch: DataFrame, batch_id: int) -> None:
        price_drops_table.upsert(batch_id, batch, ["event_id"], keep=col("saving") > 0)

    prices = by_event.agg(*aggregations, price_drops_table.homes())
    process_available_batches(
        prices, f"{output_dir}/_progress/price_drops", upsert_price_drops, "update"
    )
    return price_drops_table.read().drop("date")
