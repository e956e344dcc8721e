"""Tests for page extraction and export job output."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from gigsheet.operators.cards import CardSpec, Field
from gigsheet.operators.markup import Selector
from gigsheet.plans.jobs.example_lists import job_example_lists
from gigsheet.plans.jobs.show_exports import (
    job_area_shows,
    job_area_shows_corrected,
    job_listview_shows,
    job_top_shows,
)
from gigsheet.plans.pages.any_site import ARTICLES_AND_MENUS, html_cards
from gigsheet.plans.pages.routing import venue_route
from gigsheet.plans.pages.shows import card_quarantine, shows_schedule, union_venues
from gigsheet.sources.commits import get_published_folder, read_published
from tests.support import html_tree
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.pages import (
    FEED_PAGE,
    LISTVIEW_PAGE,
    TICKET_PAGE,
    TIERED_PAGE,
    make_grid_page,
)
from tests.support.tables import make_related_response, search, venue, write_tables

# Synthetic schedule page: a complete card, one with no name, and one with only a name.
SCHEDULE_PAGE = """
<div class="show-details">
  <h1 class="headline"><a href="/1">THE OWLS</a></h1>
  <h2 class="support">Fox &amp; Wren</h2><h2 class="support">Ignored</h2>
  <h2 class="date">Tuesday January 10</h2>
  <p class="show-text">$15 Adv / $18 DOS / Doors at 7:30</p>
</div>
<div class="show-details"><p class="show-text">From $30 / Doors at 8</p></div>
<div class="featured show-details"><h1 class="headline">DON'T STOP</h1></div>
"""


@pytest.fixture(scope="module")
def schedule_dir(tmp_path_factory):
    schedule_venue = venue(1, "schedule")
    unsupported_venue = venue(2, "custom")
    artist = {"id": "a1", "name": "the owls", "genres": ["indie rock"]}
    return write_tables(
        tmp_path_factory.mktemp("schedule"),
        venues=[
            schedule_venue,
            unsupported_venue,
            venue(3, "feed", url=schedule_venue["url"]),
        ],
        listing_pages=[
            {"page_id": 1, "url": schedule_venue["url"], "html": SCHEDULE_PAGE},
            {"page_id": 1, "url": schedule_venue["url"], "html": SCHEDULE_PAGE},
            {"page_id": 2, "url": schedule_venue["url"].upper(), "html": SCHEDULE_PAGE},
            {"page_id": 3, "url": unsupported_venue["url"], "html": SCHEDULE_PAGE},
            {"page_id": 4, "url": schedule_venue["url"], "html": ""},
        ],
        artist_search=[search(1, "The Owls", artist)],
        artist_related=[make_related_response(1, "a1", "fox", "wren")],
    )


def read_exported_rows(spark, path):
    rows = []
    for file in Path(get_published_folder(spark, str(path))).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as stream:
            rows += csv.DictReader(stream)
    return sorted(rows, key=lambda row: int(row["row_idx"]))


@pytest.mark.parametrize(
    "spec",
    [
        ARTICLES_AND_MENUS,
        CardSpec(Selector("a"), {"to": Field((), "HREF")}, scope=Selector("nav")),
    ],
)
def test_html_cards_uses_given_selectors(spark, rough_dir, rough_db, spec):
    expected = [
        (page_id, position, *card.values())
        for page_id, html in rough_db.sql("SELECT page_id, html FROM pages").fetchall()
        for position, card in enumerate(html_tree.cards(html, spec) or [])
    ]
    assert_same_rows(html_cards(spark, rough_dir, spec).collect(), expected)


def test_show_text_is_forward_filled_from_rejected_card(spark, schedule_dir):
    assert collect_sorted_rows(
        shows_schedule(spark, schedule_dir).drop("page_id", "venue")
    ) == [
        (
            0,
            "The Owls",
            "Fox & Wren",
            "Tuesday January 10",
            " Doors at 7:30",
            "$15 Adv ",
        ),
        (2, "Don'T Stop", None, None, " Doors at 8", "From $30 "),
    ]


def test_corrections_apply_to_weekdays_related_artists_and_show_text(
    spark, schedule_dir, tmp_path
):
    shows = job_area_shows_corrected(spark, schedule_dir, str(tmp_path))
    assert collect_sorted_rows(
        shows, "row_idx", "cost", "weekday", "rel_artists", "is_top"
    ) == [
        (0, "$15 Adv ", "Tue", ["FOX", "WREN"], False),
        (1, None, None, None, False),
    ]
    assert len(read_exported_rows(spark, tmp_path / "area_shows")) == 2
    assert read_exported_rows(spark, tmp_path / "top_shows") == []


def test_rerun_replaces_both_exports(spark, schedule_dir, tmp_path):
    top_shows = job_top_shows(
        spark, schedule_dir, str(tmp_path), year=2024, genre_words=["rock", "r.b"]
    )
    assert collect_sorted_rows(top_shows, "weekday", "clean_date", "rock") == [
        ("Tu", date(2024, 1, 10), True)
    ]
    (row,) = read_exported_rows(spark, tmp_path / "top_shows")
    assert list(row)[0] == "row_idx"
    assert json.loads(row["genres"]) == ["indie rock"]
    assert row == read_exported_rows(spark, tmp_path / "area_shows")[0]

    job_top_shows(spark, schedule_dir, str(tmp_path), max_price=14.99)
    assert read_exported_rows(spark, tmp_path / "top_shows") == []
    assert [
        row["row_idx"] for row in read_exported_rows(spark, tmp_path / "area_shows")
    ] == ["0", "1"]

    quarantine_dir = tmp_path / "area_shows_quarantine"
    rejected_cards = read_published(spark, str(quarantine_dir / "rejected_cards"))
    assert collect_sorted_rows(rejected_cards, "card_pos", "missing") == [(1, ["name"])]
    refused_pages = read_published(spark, str(quarantine_dir / "refused_pages"))
    assert collect_sorted_rows(refused_pages, "page_id", "status") == [
        (2, "unknown_url"),
        (3, "unsupported_layout"),
        (4, "no_html"),
    ]


def test_accepted_pages_are_partitioned_by_layout_and_day(
    spark, schedule_dir, tmp_path
):
    venue_route(spark, schedule_dir, str(tmp_path))
    folder = Path(get_published_folder(spark, str(tmp_path / "accepted_pages")))
    partition_df = spark.read.parquet(
        str(folder / "layout=schedule" / "capture_day=2023-01-02")
    )
    assert collect_sorted_rows(partition_df, "page_id", "html") == [(1, SCHEDULE_PAGE)]
    assert read_published(spark, str(tmp_path / "refused_pages")).count() == 3


def test_invalid_arguments_raise_value_error(spark, schedule_dir):
    with pytest.raises(ValueError, match="unsupported layouts"):
        union_venues(spark, schedule_dir, layouts=["custom"])
    with pytest.raises(ValueError, match="same name"):
        job_area_shows(spark, schedule_dir, genre_words=["indie", "Venue"])


@pytest.fixture(scope="module")
def layouts_dir(tmp_path_factory):
    pages = {"feed": FEED_PAGE, "listview": LISTVIEW_PAGE, "tiered": TIERED_PAGE}
    pages["grid"] = make_grid_page("Owls")
    venues = [venue(venue_id, layout) for venue_id, layout in enumerate(pages)]
    return write_tables(
        tmp_path_factory.mktemp("layouts"),
        venues=venues,
        listing_pages=[
            {
                "page_id": row["venue_id"],
                "url": row["url"],
                "html": pages[row["layout"]],
            }
            for row in venues
        ],
        ticket_pages=[
            {"page_id": 1, "url": "https://dice.example/Owls", "html": TICKET_PAGE}
        ],
        artist_search=[
            search(1, "Owls", {"id": "a1", "name": "Owls", "genres": ["dark indie"]})
        ],
    )


def test_extracts_expected_fields_for_each_layout(spark, layouts_dir):
    assert collect_sorted_rows(
        union_venues(spark, layouts_dir).drop("page_id", "captured_at", "venue")
    ) == [
        (0, "feed", "Owls", "Fox", "Fri Jan 6", "7 pm", "$15", None),
        (0, "grid", "Owls", "Friends of Owls", "Fri\n6\nJan", "6 pm", "$18", None),
        (
            0,
            "tiered",
            "Owls",
            None,
            "Fri, Jan 06",
            None,
            "$20 adv / $23 day of",
            "Back Room",
        ),
        (1, "listview", "Wren", "Fox", "Fri 06 Jan", "8 pm", "$25.00", None),
    ]
    assert collect_sorted_rows(
        card_quarantine(spark, layouts_dir), "layout", "missing"
    ) == [
        ("feed", ["name", "date", "doors"]),
        ("grid", ["name", "date", "ticket_url"]),
        ("listview", ["name", "date", "doors"]),
        ("tiered", ["name", "date", "location"]),
    ]


def test_example_lists_are_filtered_from_job_tables_and_exported(
    spark, layouts_dir, tmp_path
):
    example_lists = job_example_lists(spark, layouts_dir, str(tmp_path))
    expected = {"area_indie": [0, 2], "area_cheap": [0, 2]}
    expected |= {f"tiered_{rule}": [0] for rule in ("cheap", "indie", "friday_indie")}
    pairs = [
        (name, row_idx) for name, indices in expected.items() for row_idx in indices
    ]
    assert_same_rows(collect_sorted_rows(example_lists, "list_name", "row_idx"), pairs)
    job_listview_shows(spark, layouts_dir, str(tmp_path))
    for name, indices in (
        expected | {"tiered_shows": [0], "listview_shows": [0]}
    ).items():
        assert [
            int(row["row_idx"]) for row in read_exported_rows(spark, tmp_path / name)
        ] == indices
