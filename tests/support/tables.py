"""Build input table directories. All names, pages and API responses in the tests are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gigsheet.sources.tables import SCHEMAS

NOON = datetime(2023, 1, 2, 12)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULTS = {"captured_at": NOON, "loaded_at": NOON, "keep_unpriced": False}

# Maps each table to its key columns and column replacement expressions. ``h`` is a hash of the
# key, so duplicate rows remain identical after corruption.
_CORRUPTION_RULES = {
    "venues": (
        "venue_id",
        """CASE WHEN h % 3 = 0 THEN 'Big City' WHEN h % 19 > 0 THEN city END AS city,
        CASE WHEN h % 23 > 0 THEN state_code END AS state_code,
        CASE WHEN h % 29 = 0 THEN 91 WHEN h % 31 > 0 THEN lat END AS lat""",
    ),
    "saved_filters": (
        "filter_id",
        """CASE WHEN h % 3 = 0 THEN 'Big City' WHEN h % 19 > 0 THEN city END AS city,
        if(h % 11 = 0, ['p', NULL, '', 'k i', 'p', 'rock indie'], genre_terms) AS genre_terms,
        if(h % 4 = 0, liked_acts || [' OPEN MIC NIGHT ', NULL], liked_acts) AS liked_acts,
        CASE WHEN h % 29 = 0 THEN 181 WHEN h % 31 > 0 THEN lon END AS lon""",
    ),
    "scraped_shows": (
        "capture_id, card_pos",
        """CASE
            WHEN hash(capture_id) % 41 = 0 THEN -1
            WHEN hash(capture_id) % 2 = 0 AND location_text IS NOT NULL
                THEN (SELECT min(venue_id) FROM venues WHERE layout = 'tiered')
            WHEN date_text SIMILAR TO '... [0-9]+ ...'
                THEN (SELECT min(venue_id) FROM venues WHERE layout = 'listview')
            ELSE venue_id
        END AS venue_id,
        captured_at - to_hours(if(h % 7 = 0, h % 500, 0)::BIGINT) AS captured_at,
        CASE WHEN h % 3 = 0 THEN 'Open Mic Night' WHEN h % 43 > 0 THEN name_text END AS name_text,
        CASE WHEN h % 47 > 0 THEN date_text END AS date_text,
        CASE WHEN h % 13 > 0 THEN cost_text END AS cost_text""",
    ),
    "ticket_responses": (
        "response_id",
        """CASE WHEN h % 37 > 0 THEN regexp_replace(body, '"id":"ev[a-t]\\w*"', '"id":"hot"', 'g')
        END AS body""",
    ),
    "artist_search": (
        "response_id",
        "if(h % 17 = 0, body || ' trailing', body) AS body",
    ),
    "artist_related": ("response_id", "if(h % 17 = 0, body[:-2], body) AS body"),
    "listing_pages": ("page_id", "CASE WHEN h % 37 > 0 THEN html END AS html"),
    "ticket_pages": ("page_id", "CASE WHEN h % 37 > 0 THEN html END AS html"),
    "pages": ("page_id", "CASE WHEN h % 37 > 0 THEN html END AS html"),
}
_TABLES_WITHOUT_DUPLICATES = ("venues", "saved_filters", "pages")


def connect(data_dir):
    """Open an in-process DuckDB connection and create a view for each table."""
    conn = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return conn


def write_corrupted_copy(data_dir, output_dir):
    """Copy the tables, injecting corrupt values, duplicate rows and key skew."""
    conn = connect(data_dir)
    for table_name, (key_columns, replacements) in _CORRUPTION_RULES.items():
        hash_query = f"SELECT *, hash({key_columns}) AS h FROM {table_name}"
        query = f"SELECT * EXCLUDE (h) REPLACE ({replacements}) FROM ({hash_query})"
        if table_name not in _TABLES_WITHOUT_DUPLICATES:
            query = f"{query} UNION ALL {query} WHERE h % 10 = 1"
        conn.sql(query).write_parquet(str(output_dir / f"{table_name}.parquet"))
    return str(output_dir)


def append_file(data_dir, table_name, rows):
    """Append a Parquet file to a table, from an Arrow table or dicts with a subset of columns."""
    if not isinstance(rows, pa.Table):
        columns = (column.split() for column in SCHEMAS[table_name].split(","))
        schema = pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
        rows = pa.Table.from_pylist([_DEFAULTS | row for row in rows], schema)
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet")


def write_tables(data_dir, **tables):
    """Write all input tables and return their directory. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        append_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def venue(venue_id, layout="tiered", **columns):
    name = f"Hall {venue_id}"
    url = f"https://venue{venue_id}.example/"
    return {"venue_id": venue_id, "venue": name, "url": url, "layout": layout} | columns


def make_scrape_row(
    capture_id, card_pos, name, cost="$10", date="Fri, Jan 13", venue_id=1, **columns
):
    keys = {"capture_id": capture_id, "card_pos": card_pos, "venue_id": venue_id}
    return keys | {"name_text": name, "cost_text": cost, "date_text": date} | columns


def search(response_id, query, *hits, **columns):
    body = json.dumps({"artists": {"items": list(hits)}})
    return {"response_id": response_id, "query_text": query, "body": body} | columns


def make_related_response(response_id, artist_id, *related_ids):
    body = json.dumps(
        {
            "artists": [
                {"id": related_id, "name": related_id.upper()}
                for related_id in related_ids
            ]
        }
    )
    return {"response_id": response_id, "artist_id": artist_id, "body": body}


def event(event_id, start="2023-01-13T20:00:00Z", price=None, segment="Music"):
    event_venue = {
        "name": "Hall",
        "state": {"stateCode": "DC"},
        "country": {"countryCode": "US"},
    }
    return {
        "id": event_id,
        "name": f"Act {event_id}",
        "dates": {"start": {"localDate": start[:10], "dateTime": start}},
        "classifications": [{"segment": {"name": segment}}],
        "priceRanges": [] if price is None else [{"min": price}],
        "_embedded": {"venues": [event_venue]},
    }


def response(response_id, *events):
    return {
        "response_id": response_id,
        "body": json.dumps({"_embedded": {"events": events}}),
    }
