"""Shows recovered from refused pages match those extracted with the correct layout registered."""

import re
from collections import Counter

import pyarrow.parquet as pq

from gigsheet.plans.jobs.refused_pages import job_refused_pages
from gigsheet.plans.pages.layouts import LAYOUTS
from gigsheet.sources.commits import read_published
from tests.support import html_tree
from tests.support.compare import (
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
)
from tests.support.page_tables import connect_with_page_tables
from tests.support.pages import (
    FEED_PAGE,
    LISTVIEW_PAGE,
    TICKET_PAGE,
    TIERED_PAGE,
    make_grid_page,
)
from tests.support.tables import venue, write_tables

FIELDS = "layout, name, openers, date, doors, cost, location"


def normalize_url(url):
    return re.sub("^https?://", "", re.split("[?#]", url.strip().lower())[0])


def test_recovered_sample_shows_match_corrected_registry_output(
    spark, sample_dir, sample_db, tmp_path
):
    venues = sample_db.sql(
        "SELECT url, venue_id, venue FROM venues ORDER BY 2 DESC"
    ).fetchall()
    id_by_url = {normalize_url(url): i for url, i, _ in venues}
    name_by_id = {i: name for _, i, name in venues}
    html_by_page = dict(
        sample_db.sql("SELECT page_id, html FROM listing_pages").fetchall()
    )
    routes, registry, pages = {}, [], []
    for page_id, url, venue_id, *_, status in fetch_definition_rows(
        sample_db, "venue_route"
    ):
        if status in ("unknown_url", "unsupported_layout"):
            html, venue_id = html_by_page[page_id], id_by_url.get(
                normalize_url(url), venue_id
            )
            missing_fields = {
                name: [card[2] for card in html_tree.parse_listing(html, name)]
                for name in LAYOUTS
            }
            layout = max(LAYOUTS, key=lambda name: missing_fields[name].count([]))
            registry.append(
                venue(page_id, layout, venue=name_by_id.get(venue_id, "No Such Hall"))
            )
            pages.append({"page_id": page_id, "url": registry[-1]["url"], "html": html})
            routes[page_id] = (status, venue_id)
    ticket_pages = pq.read_table(f"{sample_dir}/ticket_pages.parquet")
    write_tables(
        tmp_path, venues=registry, listing_pages=pages, ticket_pages=ticket_pages
    )
    shows = fetch_definition_rows(
        connect_with_page_tables(tmp_path),
        "union_venues",
        f"page_id, card_pos, {FIELDS}",
    )

    expected = [(*show[:2], *routes[show[0]], *show[2:]) for show in shows]
    assert len({show[2] for show in shows}) > 1
    assert_same_rows(job_refused_pages(spark, sample_dir).collect(), expected)


def test_rerun_publishes_recovered_shows_proposals_and_unreadable_pages(
    spark, tmp_path
):
    custom_venue, same_site_venue = venue(7, "custom"), venue(
        5, url="http://VENUE7.example/#top"
    )
    residency_page = FEED_PAGE.replace("Owls", "Owls Hall 5 Residency")
    pages = [
        (1, custom_venue["url"], TIERED_PAGE + make_grid_page("wren", "fox")),
        *[(2, "\xa0HTTPS://venue7.example/?from=feed ", LISTVIEW_PAGE + residency_page)]
        * 2,
        (3, "https://https://venue7.example/", residency_page),
        (4, custom_venue["url"], None),
        (5, "https://elsewhere.example/", "<p>Closed</p>"),
        (6, same_site_venue["url"], FEED_PAGE),
    ]
    data_dir = write_tables(
        tmp_path,
        venues=[custom_venue, same_site_venue],
        listing_pages=[dict(zip(("page_id", "url", "html"), page)) for page in pages],
        ticket_pages=[
            {"page_id": 1, "url": "https://dice.example/fox", "html": TICKET_PAGE}
        ],
    )
    for _ in range(2):
        job_refused_pages(spark, data_dir, data_dir)

    def read_output(name, *columns):
        return collect_sorted_rows(
            read_published(spark, f"{data_dir}/{name}"), *columns
        )

    assert read_output(
        "recovered_shows", "page_id", "venue_id", "layout", "name", "cost"
    ) == [
        (1, 7, "grid", "Fox", "$18"),
        (1, 7, "grid", "Wren", None),
        (2, 5, "feed", "Owls", "$15"),
        (3, None, "feed", "Owls Hall 5 Residency", "$15"),
    ]
    proposals = Counter(
        read_output("registry_proposals", "venue_id", "layout", "n_pages")
    )
    assert proposals == {(7, "grid", 1): 1, (5, "feed", 1): 1, (None, "feed", 1): 1}
    assert read_output("unreadable_pages", "page_id", "venue_id") == [(4, 7), (5, None)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert job_refused_pages(spark, write_tables(tmp_path)).collect() == []
