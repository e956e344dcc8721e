"""Streaming output tables do not depend on batching, arrival order, duplicates or restarts."""

import random
import re
from datetime import timedelta
from itertools import count
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gigsheet.cli import get_commands
from gigsheet.sources.commits import CommitLog
from gigsheet.streaming.catalogs import (
    artist_dimension_merge,
    show_catalog,
    ticket_event_catalog,
)
from gigsheet.streaming.pages import stream_ticket_price_join
from gigsheet.streaming.tickets import stream_earliest_events, stream_price_alerts
from tests.support.compare import (
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
)
from tests.support.tables import (
    NOON,
    connect,
    append_file,
    event,
    make_related_response,
    response,
    search,
    venue,
    write_tables,
)

STREAMED_TABLES = {
    "show_catalog": ["scraped_shows"],
    "ticket_event_catalog": ["ticket_responses"],
    "artist_dimension_merge": ["artist_search", "artist_related"],
    "stream_current_listings": ["scraped_shows"],
    "stream_crawl_health": ["scraped_shows"],
    "stream_earliest_events": ["ticket_responses"],
    "stream_price_alerts": ["ticket_responses"],
    "stream_top_show_alerts": ["scraped_shows"],
    "stream_page_shows": ["listing_pages"],
    "stream_ticket_price_join": ["listing_pages", "ticket_pages"],
}
STATIC_TABLES = ("venues", "ticket_pages", "artist_search")

# A synthetic grid listing with one card, and a ticket page with its price at the standard path.
GRID_PAGE = """<div id="event-listing-view">
<div class="wpem-event-box-col wpem-col wpem-col-12 wpem-col-md-6 wpem-col-lg-4">
<div class="wpem-event-title">owls</div><div class="wpem-from-date"></div>
<div class="wpem-event-ticket-type"><a href="https://dice.example/1">"""
TICKET_PAGE = (
    "<html><body><div><div><div><div></div><div><div><div></div><div>"
    "<div></div><div></div><div><div><div><span>${}"
)


def write_out_of_order_files(source_dir, data_dir, streamed_tables):
    """Write each streamed table as two shuffled files with overlapping rows."""
    late_batches = {}
    for name in {*streamed_tables, *STATIC_TABLES}:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in streamed_tables:
            table = table.take(random.Random(3).sample(range(len(table)), len(table)))
            table, late_batches[name] = (
                table[: len(table) * 3 // 5],
                table[len(table) * 2 // 5 :],
            )
        append_file(data_dir, name, table)
    for name, table in late_batches.items():
        append_file(data_dir, name, table)


@pytest.fixture(scope="module")
def troubled_runs(spark, tiny_dir, tmp_path_factory, side_by_side):
    """Run each job with injected failures and return its output rows and directory.

    The job fails and restarts after every commit in its second micro-batch. When commits run
    concurrently, only one succeeds before each failure.
    """
    original_commit = CommitLog.commit
    commit_locks = {}

    def commit_then_fail(log, number, since, write):
        if number != 1 or number < log.next_number():
            return original_commit(log, number, since, write)
        [job_dir] = (
            path for path in list(commit_locks) if log.path.startswith(f"{path}/")
        )
        if commit_locks[job_dir].acquire(blocking=False):
            original_commit(log, number, since, write)
        raise RuntimeError("stopped on purpose")

    def run_with_restarts(name):
        job_dir = str(tmp_path_factory.mktemp(name))
        write_out_of_order_files(tiny_dir, job_dir, STREAMED_TABLES[name])
        for restart_count in count():
            commit_locks[job_dir] = Lock()
            try:
                rows = get_commands()[name](
                    spark, job_dir, job_dir, files_per_batch=1
                ).collect()
            except StreamingQueryException as error:
                assert "RuntimeError: stopped on purpose" in str(error)
            else:
                assert restart_count > 0
                return rows, job_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "commit", commit_then_fail)
        return side_by_side(run_with_restarts)


@pytest.mark.parametrize("name", ["stream_top_show_alerts"])
def test_each_top_show_is_alerted_exactly_once(troubled_runs, tiny_dir, name):
    qualifying_cards = set(fetch_definition_rows(connect(tiny_dir), "top_show_cards"))
    alerts, _ = troubled_runs[name].result()
    assert qualifying_cards and set(map(tuple, alerts)) <= qualifying_cards
    assert_same_rows(
        [alert[:3] for alert in alerts], {card[:3] for card in qualifying_cards}
    )


def test_artist_is_deleted_when_name_resolves_to_another_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        artist_search=[search(1, "Owls", {"id": "old", "name": "Owls"})],
        artist_related=[make_related_response(1, "new", "fox")],
    )
    assert collect_sorted_rows(
        artist_dimension_merge(spark, data_dir, data_dir), "artist_id"
    ) == [("old",)]
    next_batch = [
        search(2, "OWLS", {"id": "new", "name": "Owls"}),
        search(3, "owls", body=None),
    ]
    append_file(data_dir, "artist_search", next_batch)
    artists_df = artist_dimension_merge(spark, data_dir, data_dir)
    assert collect_sorted_rows(artists_df, "artist_id", "rel_artists") == [
        ("new", ["FOX"])
    ]


def test_artist_is_retained_while_another_name_resolves_to_it(spark, tmp_path):
    searches = [
        search(n, name, {"id": "old", "name": name})
        for n, name in enumerate(["Owl", "Owls"])
    ]
    data_dir = write_tables(
        tmp_path,
        artist_search=searches,
        artist_related=[make_related_response(1, "new")],
    )

    def collect_artists():
        return collect_sorted_rows(
            artist_dimension_merge(spark, data_dir, data_dir), "artist_id", "name"
        )

    assert collect_artists() == [("old", "Owls")]
    append_file(
        data_dir, "artist_search", [search(2, "Owls", {"id": "new", "name": "Owls"})]
    )
    assert collect_artists() == [("new", "Owls"), ("old", "Owl")]


def test_earliest_events_replaces_postponed_or_ineligible_events(spark, tmp_path):
    events = [
        event(name, f"2023-01-1{day}T20:00:00Z") for day, name in enumerate("abcd")
    ]
    data_dir = write_tables(tmp_path, ticket_responses=[response(2, *events)])

    def collect_earliest_events():
        earliest_df = stream_earliest_events(spark, data_dir, data_dir, size=2)
        return collect_sorted_rows(earliest_df, "row_idx", "event_id")

    assert collect_earliest_events() == [(0, "a"), (1, "b")]
    newer_response = response(
        3, event("a", "2023-06-01T20:00:00Z"), event("b", segment="Sports")
    )
    append_file(
        data_dir,
        "ticket_responses",
        [newer_response, response(1, event("c", segment="Sports"))],
    )
    assert collect_earliest_events() == [(0, "c"), (1, "d")]


def test_price_alerts_are_inserted_and_deleted(spark, tmp_path):
    initial_response = response(2, event("a", price=30), event("b", price=10))
    data_dir = write_tables(
        tmp_path, ticket_responses=[initial_response, response(3, event("a", price=20))]
    )

    def collect_savings():
        return collect_sorted_rows(
            stream_price_alerts(spark, data_dir, data_dir), "event_id", "saving"
        )

    assert collect_savings() == [("a", 10.0)]
    next_batch = [
        response(4, event("a", price=30), event("b")),
        response(1, event("b", price=15)),
    ]
    append_file(data_dir, "ticket_responses", next_batch)
    assert collect_savings() == [("b", 5.0)]


def test_cards_join_ticket_pages_regardless_of_arrival_order(spark, tmp_path):
    venue_row = venue(1, "grid")
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    listed_at = NOON + timedelta(minutes=20)

    def make_listing_page(page_id, captured_at):
        return {
            "page_id": page_id,
            "url": venue_row["url"],
            "html": GRID_PAGE,
            "captured_at": captured_at,
        }

    def make_ticket_page(page_id, captured_at):
        url = "https://dice.example/1"
        html = TICKET_PAGE.format(page_id)
        return {
            "page_id": page_id,
            "url": url,
            "html": html,
            "captured_at": captured_at,
        }

    def collect_prices():
        return collect_sorted_rows(
            stream_ticket_price_join(spark, data_dir, data_dir), "page_id", "price_text"
        )

    outside_window = [
        make_ticket_page(1, listed_at - microsecond),
        make_ticket_page(2, listed_at + hour + microsecond),
    ]
    data_dir = write_tables(
        tmp_path,
        venues=[venue_row],
        listing_pages=[make_listing_page(1, listed_at)],
        ticket_pages=[*outside_window, make_ticket_page(9, listed_at + hour)],
    )
    assert collect_prices() == [(1, "$9")]
    append_file(data_dir, "ticket_pages", [make_ticket_page(8, listed_at)])
    append_file(
        data_dir,
        "listing_pages",
        [make_listing_page(2, listed_at + hour), make_listing_page(3, NOON + 2 * hour)],
    )
    assert collect_prices() == [(1, "$8"), (2, "$2")]
