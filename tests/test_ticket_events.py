"""Numeric fields in ticket API responses are parsed from both JSON numbers and strings."""

import pytest

from gigsheet.plans.tickets.events import ticket_events_flatten
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import write_tables

# A synthetic response body, and test values for its prices and coordinates.
BODY_TEMPLATE = """{"_embedded": {"events": [{"id": ID, "priceRanges": [{"min": VALUE, "max": VALUE}],
    "_embedded": {"venues": [{"location": {"latitude": VALUE, "longitude": VALUE}}]}}]}}"""
VALID_NUMBERS = {
    "38.9": 38.9,
    '"12.5"': 12.5,
    '" -77 "': -77,
    "20": 20,
    "0.0001": 1e-4,
    "2e7": 2e7,
}
INVALID_NUMBERS = [
    "true",
    "null",
    "[1]",
    '{"value": 1}',
    '"15d"',
    '"NaN"',
    '"~5"',
    '""',
    "1e999",
]
VALID_NUMBERS |= {'"\xa0+.5\u3000"': 0.5}
INVALID_NUMBERS += ["-1e999", '"Infinity"', '"1 2"', '" "']


@pytest.mark.parametrize("event_id", ['"fitting"', '["of another type"]'])
def test_parses_prices_and_coordinates_from_numbers_or_strings(
    spark, tmp_path, event_id
):
    cases = list(enumerate((VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)).items()))
    body = BODY_TEMPLATE.replace("ID", event_id)
    responses = [
        {"response_id": i, "body": body.replace("VALUE", text)}
        for i, (text, _) in cases
    ]
    events_df = ticket_events_flatten(
        spark, write_tables(tmp_path, ticket_responses=responses)
    )
    actual = collect_sorted_rows(
        events_df, "response_id", "low_price", "high_price", "lat", "lon"
    )
    assert_same_rows(actual, [(i, *[expected] * 4) for i, (_, expected) in cases])
