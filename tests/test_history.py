"""Test order-dependent results on short, hand-written histories."""

from datetime import date, timedelta

from gigsheet.plans.catalog.history import (
    listing_changes,
    sell_out_times,
    show_price_history,
)
from gigsheet.plans.reports.answers import api_response_audit
from gigsheet.plans.scrapes.cleaning import show_year_resolve
from gigsheet.plans.scrapes.enrichment import enrich_as_of
from gigsheet.plans.tickets.events import ticket_events_flatten
from gigsheet.sources.commits import read_published
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    NOON,
    event,
    response,
    make_scrape_row,
    search,
    venue,
    write_tables,
)


def day(offset):
    return NOON + timedelta(days=offset)


def test_price_history_and_sell_out_time_when_show_sells_out_twice(spark, tmp_path):
    costs = ["$10", "$10", None, "$10", None, None]
    scrapes = [
        make_scrape_row(n, 0, "Owls", cost, captured_at=day(n))
        for n, cost in enumerate(costs)
    ]
    data_dir = write_tables(
        tmp_path, venues=[venue(1)], scraped_shows=scrapes[::-1] + scrapes[:2]
    )
    history_df = show_price_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df, "version", "price", "valid_from", "valid_to", "n_sightings"
    ) == [
        (1, 10.0, day(0), day(2), 2),
        (2, None, day(2), day(3), 1),
        (3, 10.0, day(3), day(4), 1),
        (4, None, day(4), None, 2),
    ]
    sell_outs_df = sell_out_times(spark, data_dir)
    assert collect_sorted_rows(sell_outs_df, "sold_out_at", "hours_to_sell_out") == [
        (day(4), 96)
    ]


def test_show_delisted_after_its_date_is_not_marked_removed(spark, tmp_path):
    scrapes = [
        make_scrape_row(1, 0, "Past", date="Sun, Jan 01"),
        make_scrape_row(1, 1, "Owls"),
        make_scrape_row(1, 2, "Fox"),
    ]
    scrapes += [
        make_scrape_row(2, 0, "Fox", "Free"),
        make_scrape_row(3, 0, "Fox", None),
        make_scrape_row(3, 1, "Owls"),
    ]
    data_dir = write_tables(tmp_path, venues=[venue(1)], scraped_shows=scrapes)
    assert collect_sorted_rows(
        listing_changes(spark, data_dir), "capture_id", "act", "change"
    ) == [
        (2, "fox", "repriced"),
        (2, "owls", "removed"),
        (3, "owls", "added"),
    ]


def test_date_over_thirty_days_before_capture_resolves_to_next_year(spark, tmp_path):
    scrapes = [
        make_scrape_row(1, 0, "A", date="Sat, Dec 03"),
        make_scrape_row(1, 1, "B", date="Fri, Dec 02"),
    ]
    data_dir = write_tables(tmp_path, venues=[venue(1)], scraped_shows=scrapes)
    resolved_df = show_year_resolve(spark, data_dir)
    assert collect_sorted_rows(
        resolved_df, "show_date", "days_ahead", "weekday_agrees"
    ) == [
        (date(2022, 12, 3), -30, True),
        (date(2023, 12, 2), 334, False),
    ]


def test_as_of_join_includes_searches_with_equal_timestamp(spark, tmp_path):
    searches = [
        search(9, "owls", {"id": "first", "name": "Owls"}, captured_at=day(1)),
        search(
            4, "OWLS", {"id": "tribute", "name": "Owls Revival"}, captured_at=day(2)
        ),
        search(3, "owls", {"id": "tied", "name": "Owls"}, captured_at=day(2)),
    ]
    scrapes = [make_scrape_row(n, 0, "Owls", captured_at=day(n)) for n in range(3)]
    data_dir = write_tables(
        tmp_path, venues=[venue(1)], scraped_shows=scrapes, artist_search=searches
    )
    actual = collect_sorted_rows(
        enrich_as_of(spark, data_dir), "capture_id", "response_id", "artist_id"
    )
    assert actual == [(0, None, None), (1, 9, "first"), (2, 4, None)]


def test_flatten_keeps_all_rows_when_an_event_is_malformed(spark, tmp_path):
    # Synthetic events, some with deliberately malformed fields.
    events = [
        event("a", price="NaN"),
        event("b", price=5) | {"dates": "TBA"},
        None,
        event("c"),
    ]
    data_dir = write_tables(tmp_path, ticket_responses=[response(1, *events)])
    flattened_df = ticket_events_flatten(spark, data_dir)
    assert collect_sorted_rows(
        flattened_df, "event_pos", "event_id", "date", "low_price"
    ) == [
        (0, "a", date(2023, 1, 13), None),
        (1, "b", None, 5.0),
        (2, None, None, None),
        (3, "c", date(2023, 1, 13), None),
    ]


def test_audit_classifies_responses_and_publishes_failures(spark, tmp_path):
    # Synthetic response bodies, keyed by expected outcome.
    bodies = {
        "no_body": [None],
        "malformed": ["", "null", "[]", '"text"', "{} {}", '{"artists": [1]'],
        "error": ['{"error": 0, "artists": [{}]}', '{"error": {"status": 429}}'],
        "empty": ["{}", '{"error": null, "artists": []}', '{"artists": {"id": "a"}}'],
        "ok": ['{"artists": [1, null, {}]}'],
    }
    responses = [
        {"response_id": response_id, "artist_id": "a", "body": body}
        for response_id, body in enumerate(sum(bodies.values(), []))
    ]
    data_dir = write_tables(tmp_path, artist_related=responses * 2)
    audit_df = api_response_audit(spark, data_dir, data_dir)
    assert collect_sorted_rows(audit_df, "outcome", "n_responses", "n_items") == sorted(
        (outcome, len(texts), 3 * (outcome == "ok"))
        for outcome, texts in bodies.items()
    )
    assert read_published(spark, f"{data_dir}/failed_answers").count() == 9
