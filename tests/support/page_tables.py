"""Build the extracted input tables for the SQL definitions of page queries."""

import pyarrow as pa

from tests.support import html_tree
from tests.support.tables import connect

_FIELDS = ("name", "openers", "date", "doors", "cost", "location", "ticket_url")


def connect_with_page_tables(data_dir):
    """Connect to DuckDB and add the cards and ticket prices extracted by the reference parser."""
    conn = connect(data_dir)
    pages = conn.sql("""
        SELECT DISTINCT page_id, captured_at, venue_id, layout, html
        FROM listing_pages JOIN venues USING (url) WHERE layout <> 'custom'""")
    cards = []
    for *page, html in pages.fetchall():
        for position, card, missing in html_tree.parse_listing(html, layout=page[-1]):
            row = dict(zip(pages.columns, page), card_pos=position, missing=missing)
            cards.append(row | {name: card.get(name) for name in _FIELDS})
    cards_relation = conn.from_arrow(pa.Table.from_pylist(cards))
    cards_relation.select("* REPLACE (card_pos::INTEGER AS card_pos)").create(
        "extracted_cards"
    )
    prices = [
        dict(
            page_id=page_id,
            url=url,
            captured_at=captured_at,
            price_text=html_tree.ticket_price(html),
        )
        for page_id, url, captured_at, html in conn.sql(
            "SELECT DISTINCT * FROM ticket_pages"
        ).fetchall()
    ]
    conn.register("extracted_prices", pa.Table.from_pylist(prices))
    return conn
