"""Selector relearning recovers all shows after a site redesign."""

import re

from gigsheet.plans.pages.layouts import FIELD_NAMES
from gigsheet.plans.pages.relearning import extract_page_elements, selector_relearn
from gigsheet.sources.commits import read_published
from tests.support import html_tree
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.pages import TICKET_PAGE, make_grid_page
from tests.support.tables import venue, write_tables

FIELDS = ("date", "doors", "cost", "location", "ticket_url")

# Synthetic feed page whose only card is marked as no longer available.
SOLD_OUT_PAGE = """
<article class="wfea-venue__event status-live city-washington region-dc country-us event__gone">
  <h2 class="wfea-venue__title wfea-header__title entry-title">Owls</h2>
  <time class="eaw-time published">Fri Jan 6</time>
  <div class="wfea-venue__door-time door-time">7 pm</div>
</article>"""


def rename_css_classes(html):
    """Simulate a redesign by renaming every CSS class."""

    def rename(match):
        return f"""class="{" ".join(f"new-{name}" for name in match[2].split())}" """

    return re.sub(r"""class=(["'])(.*?)\1""", rename, html, flags=re.IGNORECASE)


def test_recovers_every_layout_after_css_classes_are_renamed(
    spark, sample_db, tmp_path
):
    originals = sample_db.sql("""
        SELECT layout, arg_max(html, (len(string_split(html, '<img')), page_id))
        FROM listing_pages JOIN venues USING (url)
        WHERE layout <> 'custom' AND length(html) < 20000 GROUP BY layout""").fetchall()
    venues, pages, expected = [], [], []
    for index, (layout, html) in enumerate(originals):
        venues.append(venue(index, layout))
        pages.append({"page_id": index, "url": venues[-1]["url"], "html": html})
        pages.append(
            {
                "page_id": 10 + index,
                "url": venues[-1]["url"],
                "html": rename_css_classes(html),
            }
        )
        expected += [
            (10 + index, position, *map(card.get, FIELDS))
            for position, card, missing in html_tree.parse_listing(html, layout)
            if not missing
        ]
    data_dir = write_tables(tmp_path, venues=venues, listing_pages=pages)
    recovered = selector_relearn(spark, data_dir, data_dir)
    assert_same_rows(
        collect_sorted_rows(recovered, "page_id", "card_pos", *FIELDS), expected
    )

    learned_selectors = read_published(spark, f"{data_dir}/learned_selectors").collect()
    assert len(learned_selectors) == 5
    schedule_spec = next(
        row for row in learned_selectors if row.card.classes == "new-show-details"
    )
    assert ("name", [("h1", "new-headline")], "") in schedule_spec.fields


def test_sold_out_cards_and_error_pages_are_not_treated_as_redesigns(spark, tmp_path):
    venue_row = venue(1, "feed")
    on_sale_page = SOLD_OUT_PAGE.replace("gone", "available")
    versions = [on_sale_page, SOLD_OUT_PAGE, "<h1>Back soon</h1>", None]
    pages = [
        {"page_id": n, "url": venue_row["url"], "html": html}
        for n, html in enumerate(versions)
    ]
    data_dir = write_tables(tmp_path, venues=[venue_row], listing_pages=pages)
    assert collect_sorted_rows(selector_relearn(spark, data_dir)) == []


def test_recovers_shows_and_prices_across_repeated_and_rolled_back_redesigns(
    spark, tmp_path
):
    venue_row = venue(1, "grid")
    original = make_grid_page("Owls", "Wren")
    versions = [
        original,
        rename_css_classes(original),
        original,
        rename_css_classes(rename_css_classes(original)),
        "<p>",
    ]
    pages = [
        {"page_id": n, "url": venue_row["url"], "html": html}
        for n, html in enumerate(versions)
    ]
    data_dir = write_tables(
        tmp_path,
        venues=[venue_row],
        listing_pages=pages,
        ticket_pages=[
            {"page_id": 1, "url": "https://dice.example/Owls", "html": TICKET_PAGE}
        ],
    )
    recovered = collect_sorted_rows(
        selector_relearn(spark, data_dir, data_dir), "page_id", "name", "cost"
    )
    assert recovered == [
        (n, *show) for n in (1, 3) for show in (("Owls", "$18"), ("Wren", None))
    ]
    assert collect_sorted_rows(
        read_published(spark, f"{data_dir}/unreadable_pages"), "page_id"
    ) == [(4,)]


def test_element_text_size_is_linear_for_deeply_nested_page(spark):
    page = (1, "feed", 1, "<li>unclosed item" * 3000)
    pages = spark.createDataFrame(
        [page], "venue_id int, layout string, page_id int, html string"
    )
    assert sum(
        len(row.text or "") for row in extract_page_elements(pages).collect()
    ) < len(page[-1])


def test_extracts_nested_text_unless_longer_than_all_known_values(spark):
    name = "Owls" * 10
    # Synthetic markup with one span per letter.
    heading = "".join(f"<span>{letter}</span>" for letter in name)
    page = (
        1,
        "feed",
        1,
        f"<h2> {heading} </h2><h3>{name}!</h3>" + "<li>unclosed item" * 3000,
    )
    pages = spark.createDataFrame(
        [page], "venue_id long, layout string, page_id int, html string"
    )
    shows = spark.createDataFrame(
        [{"venue_id": 1, **dict.fromkeys(FIELD_NAMES, ""), "name": name}]
    )
    elements = extract_page_elements(pages, shows).collect()
    text_by_tag = {row.path[-1].tags: row.text for row in elements}
    assert (text_by_tag["h2"], text_by_tag["h3"]) == (name, None)
    assert sum(len(row.text or "") for row in elements) < len(page[-1])
