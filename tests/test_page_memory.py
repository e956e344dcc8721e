"""Python workers keep a bounded number of pages in memory, regardless of task size."""

from weakref import WeakValueDictionary

import pytest

from gigsheet.cli import get_commands
from gigsheet.operators import cards
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.pages import FEED_PAGE, TIERED_PAGE
from tests.support.tables import search, venue, write_tables

QUERIES = get_commands()
N_CAPTURES = 2000
MAX_PAGES_IN_MEMORY = 300


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write many captures of two synthetic sites, each listing one show."""
    sites = [(venue(1, "feed"), FEED_PAGE), (venue(2, "tiered"), TIERED_PAGE)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        venues=[venue_row for venue_row, _ in sites],
        listing_pages=[
            {"page_id": page_id, "url": venue_row["url"], "html": html}
            for page_id, (venue_row, html) in enumerate(sites * N_CAPTURES)
        ],
        artist_search=[
            search(1, "Owls", {"id": "a1", "name": "Owls", "genres": ["dark indie"]})
        ],
    )


@pytest.fixture(autouse=True)
def few_pages_held(monkeypatch):
    """Fail any task whose worker retains the cards of too many pages as Python objects."""
    read_cards = cards.read_cards
    refs_by_selector = {}

    class TrackedCards(list):
        """A list subclass that supports weak references."""

    def tracked_read_cards(page, spec):
        parsed = read_cards(page, spec)
        if parsed is None:
            return None
        parsed = TrackedCards(parsed)
        live_refs = refs_by_selector.setdefault(spec.card, WeakValueDictionary())
        live_refs[id(parsed)] = parsed
        if len(live_refs) > MAX_PAGES_IN_MEMORY:
            raise MemoryError(f"the cards of {len(live_refs)} pages are held at once")
        return parsed

    monkeypatch.setattr(cards, "read_cards", tracked_read_cards)


def test_recrawl_plan_limits_pages_in_memory(spark, crowded_dir):
    plan = QUERIES["recrawl_plan"](spark, crowded_dir).filter("first_day IS NOT NULL")
    assert collect_sorted_rows(plan, "venue_id", "rank", "n_new") == [
        (1, 1, 0),
        (2, 2, 0),
    ]


def test_top_shows_job_limits_pages_in_memory(spark, crowded_dir):
    shows = collect_sorted_rows(
        QUERIES["job_top_shows"](spark, crowded_dir), "page_id", "clean_cost"
    )
    assert_same_rows(shows, [(2 * n, 15.0) for n in range(N_CAPTURES)])


def test_lookup_backlog_limits_pages_in_memory(spark, crowded_dir):
    backlog = QUERIES["lookup_backlog"](spark, crowded_dir)
    assert collect_sorted_rows(backlog) == [
        ("artist_related", "a1", 2 * N_CAPTURES, 2 * N_CAPTURES - 1)
    ]


def test_example_lists_job_limits_pages_in_memory(spark, crowded_dir):
    sizes = (
        QUERIES["job_example_lists"](spark, crowded_dir).groupBy("list_name").count()
    )
    assert collect_sorted_rows(sizes, "count") == [(N_CAPTURES,)] * 5


def test_union_venues_limits_pages_in_memory(spark, crowded_dir):
    shows = collect_sorted_rows(
        QUERIES["union_venues"](spark, crowded_dir), "page_id", "cost"
    )
    assert_same_rows(shows, enumerate(["$15", "$20 adv / $23 day of"] * N_CAPTURES))


def test_area_shows_job_limits_pages_in_memory(spark, crowded_dir):
    shows = collect_sorted_rows(
        QUERIES["job_area_shows"](spark, crowded_dir), "row_idx", "page_id"
    )
    assert_same_rows(shows, [(n, 2 * n) for n in range(N_CAPTURES)])
