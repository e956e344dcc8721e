"""Streaming extraction of shows and ticket prices from captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
)

from gigsheet.operators.joins import lookup
from gigsheet.operators.ordered import OrderedGroups, min_after, min_before
from gigsheet.plans.pages.routing import refused_pages
from gigsheet.plans.pages.shows import (
    UNION_COLUMNS,
    extract_complete_shows,
    explode_cards,
    parse_pages,
    rejected_cards,
    split_show_text,
)
from gigsheet.plans.pages.ticket_prices import (
    is_priced_link,
    parse_ticket_prices,
    ticket_page_prices,
    with_ticket_prices,
)
from gigsheet.session import run_concurrently
from gigsheet.sources.scratch import materialized, resolve_output_folder, scratch_tables
from gigsheet.sources.stored_tables import PartitionedTable, StoredTable, by_week
from gigsheet.sources.tables import read_table, stream_captures
from gigsheet.streaming.runner import (
    process_available_batches,
    stored_first,
    filter_to_batch_range,
)

_HOUR_MICROS = 3_600_000_000
_MOMENT_KEY = ("ticket_url", "hour", "offset")
_CARD_COLUMNS = ("page_id", "card_pos", "name", "ticket_url")


def stream_page_shows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Extract and append shows from all five layouts, deduplicating pages across batches.

    Maintains ``page_shows``, the intermediate ``parsed_pages`` table, and ``refused_pages`` and
    ``rejected_cards`` under ``page_shows_quarantine``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    pages = stream_captures(spark, data_dir, "listing_pages", files_per_batch)
    parsed = parse_pages(pages, read_table(spark, data_dir, "venues"))
    cards = explode_cards(parsed)

    path = f"{output_dir}/page_shows"
    pages_table = StoredTable(spark, f"{output_dir}/parsed_pages", parsed.schema)
    shows_table = StoredTable(spark, path, cards.select(*UNION_COLUMNS).schema)
    refused_table = StoredTable(
        spark, f"{path}_quarantine/refused_pages", refused_pages(parsed).schema
    )
    rejected_table = StoredTable(
        spark, f"{path}_quarantine/rejected_cards", rejected_cards(cards).schema
    )

    with materialized(ticket_page_prices(spark, data_dir)) as prices:

        @stored_first
        def append_batch(batch: DataFrame, batch_id: int) -> None:
            existing_pages = filter_to_batch_range(
                pages_table.read(before=batch_id), batch, "page_id"
            )
            deduplicated = batch.dropDuplicates(["page_id"]).join(
                existing_pages, "page_id", "anti"
            )
            new_pages = pages_table.append(batch_id, deduplicated)
            new_cards = explode_cards(new_pages)
            new_shows = extract_complete_shows(split_show_text(new_cards))
            run_concurrently(
                spark,
                lambda: shows_table.append(
                    batch_id, with_ticket_prices(new_shows, prices)
                ),
                lambda: refused_table.append(batch_id, refused_pages(new_pages)),
                lambda: rejected_table.append(batch_id, rejected_cards(new_cards)),
            )

        process_available_batches(
            parsed, f"{output_dir}/_progress/page_shows", append_batch
        )
    return shows_table.read()


def _split_capture_time(df: DataFrame) -> DataFrame:
    """Replace ``captured_at`` with the start of its ``hour`` and its ``offset`` in that hour."""
    since_epoch = col("captured_at") - lit("1970-01-01").cast("timestamp_ntz")
    micros = (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")
    offset = pmod(micros, _HOUR_MICROS)
    return df.withColumns({"hour": micros - offset, "offset": offset}).drop(
        "captured_at"
    )


def link_timeline(cards: DataFrame, ticket_pages: DataFrame) -> DataFrame:
    """Union cards and ticket pages into a timeline keyed by ``ticket_url`` and ``hour``.

    Each ticket page is also replicated to the previous hour's group, so that every card's group
    contains all pages fetched within an hour after the card was captured.
    """
    pages = _split_capture_time(parse_ticket_prices(ticket_pages)).withColumn(
        "hours_ahead", explode(lit([0, 1]))
    )
    fetches = pages.select(
        col("url").alias("ticket_url"),
        (col("hour") - col("hours_ahead") * _HOUR_MICROS).alias("hour"),
        "offset",
        "hours_ahead",
        struct(col("page_id").alias("ticket_page_id"), "price_text").alias("fetch"),
    )
    linked_cards = cards.filter(is_priced_link(col("ticket_url")))
    listings = linked_cards.select(*_CARD_COLUMNS, "captured_at")
    return _split_capture_time(listings).unionByName(fetches, allowMissingColumns=True)


def build_timeline_moments(timeline: DataFrame) -> DataFrame:
    """Per group and offset, find the lowest-ID page fetched then and exactly one hour later."""
    min_fetches = (F.min(when(col("hours_ahead") == n, col("fetch"))) for n in (0, 1))
    return (
        timeline.groupBy(*_MOMENT_KEY)
        .agg(*min_fetches)
        .toDF(*_MOMENT_KEY, "this_hour", "next_hour")
    )


def match_cards_to_ticket_pages(timeline: DataFrame, moments: DataFrame) -> DataFrame:
    """Join each card to the lowest-ID ticket page fetched within an hour after its capture.

    Two running minima over the materialized ``moments`` avoid a range join of cards and pages.
    Skewed URL and hour groups are scanned in slices.
    """
    running_minima = OrderedGroups(moments, ["ticket_url", "hour"], ["offset"]).scan(
        moments, later=min_after(col("this_hour")), earlier=min_before(col("next_hour"))
    )
    best_match = least("this_hour", "later", "earlier", "next_hour").alias("best")
    matches = running_minima.select(*_MOMENT_KEY, best_match).filter(isnotnull("best"))
    cards = timeline.filter(isnotnull("page_id")).distinct()
    return lookup(cards, matches, _MOMENT_KEY, "inner").select(
        *_CARD_COLUMNS, "best.*", "hour"
    )


def stream_ticket_price_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join grid cards to prices from ticket pages fetched within an hour after their listing.

    Maintains ``priced_cards``, partitioned by listing week. Either side may arrive arbitrarily
    late, so both are stored in the ``link_timeline`` table instead of stream-stream join state.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    listing_pages = stream_captures(spark, data_dir, "listing_pages", files_per_batch)
    parsed = parse_pages(listing_pages, read_table(spark, data_dir, "venues"), ["grid"])
    cards = extract_complete_shows(explode_cards(parsed))
    ticket_pages = stream_captures(spark, data_dir, "ticket_pages", files_per_batch)
    timeline_stream = link_timeline(cards, ticket_pages)

    timeline_table = StoredTable(
        spark, f"{output_dir}/link_timeline", timeline_stream.schema
    )
    schema = timeline_stream.select(*_CARD_COLUMNS, "fetch.*", "hour").schema
    day = date_from_unix_date(floor(col("hour") / (24 * _HOUR_MICROS)).cast("int"))
    priced_table = PartitionedTable(
        spark, f"{output_dir}/priced_cards", schema, by_week(day)
    )

    def upsert_priced_cards(batch: DataFrame, batch_id: int) -> None:
        new_rows = timeline_table.append(batch_id, batch)
        group_keys = ["ticket_url", "hour"]
        history = filter_to_batch_range(
            timeline_table.read(before=batch_id), new_rows, "hour"
        )
        matching_history = lookup(
            history, new_rows.select(*group_keys).distinct(), group_keys, "semi"
        )
        affected = new_rows.unionByName(matching_history)
        with scratch_tables() as materialize:
            repriced = materialize(
                match_cards_to_ticket_pages(
                    affected, materialize(build_timeline_moments(affected))
                )
            )
            priced_table.upsert(batch_id, repriced, ["page_id", "card_pos"])

    process_available_batches(
        timeline_stream, f"{output_dir}/_progress/priced_cards", upsert_priced_cards
    )
    return priced_table.read().drop("hour")
