"""Test the corrected area job against a pure-Python reference implementation of its rules."""

import re
from datetime import datetime

from gigsheet.plans.jobs.show_exports import job_area_shows_corrected
from gigsheet.plans.scrapes.filters import filter_friday_indie
from tests.support import html_tree
from tests.support.compare import (
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
)
from tests.support.tables import make_scrape_row, search, venue, write_tables

DATE_PATTERNS = {
    "feed": (r"[^ ]* (\w+ \d\d?)", "%b %d"),
    "listview": (r"...(\d\d?)(?!\d).*(...)", "%d %b"),
    "schedule": (r"[^ ]* (\w+ \d\d?)", "%B %d"),
    "grid": (r".*\n(\d\d?)\n(\w+)", "%d %b"),
}


def clean_feed_name(text, *phrases):
    for phrase in phrases:
        text = text.replace(phrase, "")
    text = re.sub(r"[^a-zA-Z\d\s:]", "", text)
    return (text.partition(":")[0] or text).strip()


def parse_amount(cost):
    first_token = (
        (cost or "")
        .replace("$", "")
        .replace("From", "")
        .strip()
        .partition(" ")[0]
        .strip()
    )
    return float(first_token) if re.fullmatch(r"\d+(\.\d+)?", first_token) else None


def show_date(text, layout):
    pattern, date_format = DATE_PATTERNS[layout]
    match = re.fullmatch(
        pattern, text.replace(" ", "") if layout == "listview" else text or ""
    )
    try:
        return (
            match
            and datetime.strptime(
                f"2023 {' '.join(match.groups())}", f"%Y {date_format}"
            ).date()
        )
    except ValueError:
        return None


def expected_corrected_cards(conn):
    latest_pages_sql = (
        "SELECT url, arg_max_null(html, page_id) FROM ticket_pages GROUP BY url"
    )
    ticket_pages = dict(conn.sql(latest_pages_sql).fetchall())
    for layout in DATE_PATTERNS:
        pages = conn.sql(f"""
            SELECT DISTINCT page_id, venue, html FROM listing_pages JOIN venues USING (url)
            WHERE layout = '{layout}' ORDER BY page_id""")
        for page_id, venue_name, html in pages.fetchall():
            for position, card, missing in html_tree.parse_listing(html, layout):
                if missing:
                    continue
                if layout == "feed":
                    card["name"] = clean_feed_name(
                        card["name"], f"{venue_name} Residency", "(FINAL SHOW)"
                    )
                    openers = card["openers"]
                    card["openers"] = openers and clean_feed_name(
                        openers, "✰ ✰ ✰ More info", "More info"
                    )
                if layout == "schedule":
                    card["name"] = card["name"].title()
                    card |= (
                        {"doors": None, "cost": None}
                        if card["show_text"] is None
                        else {}
                    )
                if layout == "grid":
                    card["name"] = re.split("[:|–]", card["name"])[0].strip().title()
                    ticket_url = (
                        card["ticket_url"] if "dice" in card["ticket_url"] else None
                    )
                    card["cost"] = html_tree.ticket_price(ticket_pages.get(ticket_url))
                yield page_id, position, layout, venue_name, card


def test_corrected_area_shows_match_reference(spark, rough_dir, rough_db):
    artists = {
        act: artist_fields
        for act, *artist_fields in fetch_definition_rows(rough_db, "act_artists")
    }
    related_names = dict(fetch_definition_rows(rough_db, "related_names"))
    expected = []
    for row_idx, (page_id, position, layout, venue_name, card) in enumerate(
        expected_corrected_cards(rough_db)
    ):
        artist_id, genres = artists.get(card["name"].lower(), (None, None))
        cost = parse_amount(card.get("cost"))
        event_date = show_date(card["date"], layout)
        weekday = event_date and f"{event_date:%a}"
        genre_flags = [
            word in " ".join(genres or []) for word in ("indie", "alt", "alternative")
        ]
        is_top = (
            cost is not None and cost <= 25 and weekday != "Tue" and any(genre_flags)
        )
        fields = map(card.get, ("name", "openers", "date", "doors", "cost"))
        related = artist_id and related_names.get(artist_id, [])[:5]
        derived_fields = (
            genres,
            related,
            cost,
            event_date,
            weekday,
            *genre_flags,
            is_top,
        )
        expected.append(
            (page_id, position, row_idx, *fields, venue_name, *derived_fields)
        )
    assert_same_rows(job_area_shows_corrected(spark, rough_dir).collect(), expected)


def test_corrected_friday_filter_matches_genre_at_start_of_list(spark, tmp_path):
    artist = {"id": "a1", "name": "Owls", "genres": ["indie rock"]}
    data_dir = write_tables(
        tmp_path,
        venues=[venue(1)],
        scraped_shows=[make_scrape_row(1, 0, "Owls"), make_scrape_row(1, 1, "OWLS")],
        artist_search=[search(1, "owls", artist)],
    )
    assert collect_sorted_rows(filter_friday_indie(spark, data_dir)) == []
    assert collect_sorted_rows(
        filter_friday_indie(spark, data_dir, corrected=True), "name"
    ) == [("Owls",)]
