"""Python worker memory stays bounded when extracted text is far larger than the source HTML."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length

from gigsheet.cli import get_commands
from tests.support.compare import collect_sorted_rows
from tests.support.pages import FEED_PAGE
from tests.support.tables import venue, write_tables

QUERIES = get_commands()
N_CAPTURES = 24
CARDS_PER_PAGE = 50
NAME, OPENERS = "Owls", "Fox," * 250
MAX_BYTES_RETURNED = 2 << 20

# Each openers field extends to the end of the page, including all later cards' names and openers.
FULL_OPENER_LENGTHS = [
    (page, card, (CARDS_PER_PAGE - card) * len(NAME + OPENERS) - len(NAME))
    for page in range(N_CAPTURES)
    for card in range(CARDS_PER_PAGE)
]


@pytest.fixture(scope="module")
def unclosed_dir(tmp_path_factory):
    """Write synthetic listing pages where each card and its last field lack closing tags."""
    venue_row = venue(1, "schedule")
    card_html = f'<div class="show-details"><h1 class="headline">{NAME}</h1><h2 class="support">'
    return write_tables(
        tmp_path_factory.mktemp("unclosed"),
        venues=[venue_row],
        listing_pages=[
            {
                "page_id": page_id,
                "url": venue_row["url"],
                "html": (card_html + OPENERS) * CARDS_PER_PAGE,
            }
            for page_id in range(N_CAPTURES)
        ],
    )


@pytest.fixture
def small_results(monkeypatch):
    """Fail any task whose Arrow UDF returns a batch larger than MAX_BYTES_RETURNED."""
    original_arrow_udf = arrow_udf

    def check_batch_size(batch):
        if batch.nbytes > MAX_BYTES_RETURNED:
            raise MemoryError(f"{batch.nbytes} bytes of cards were held at once")
        return batch

    def make_size_checked_udf(process_batches, return_type):
        def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(check_batch_size, process_batches(batches))

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_size_checked_udf)


def test_union_venues_returns_long_text_in_bounded_batches(
    spark, unclosed_dir, small_results
):
    shows_df = QUERIES["union_venues"](spark, unclosed_dir).withColumn(
        "length", length("openers")
    )
    assert (
        sorted(collect_sorted_rows(shows_df, "page_id", "card_pos", "length"))
        == FULL_OPENER_LENGTHS
    )


def test_area_shows_job_returns_long_text_in_bounded_batches(
    spark, unclosed_dir, small_results
):
    shows_df = QUERIES["job_area_shows"](spark, unclosed_dir).withColumn(
        "length", length("openers")
    )
    assert (
        sorted(collect_sorted_rows(shows_df, "page_id", "card_pos", "length"))
        == FULL_OPENER_LENGTHS
    )


def test_area_shows_job_skips_card_extraction_for_other_layouts(
    spark, tmp_path, small_results
):
    # A synthetic tiered-layout page whose unclosed room elements would yield 5 MB of text.
    card_html = (
        '<div class="col-12 eventWrapper rhpSingleEvent py-4 px-0">'
        f'<div class="d-inline-block eventVenue"><a class="venueLink">{"Hall" * 250}'
    )
    sites = [(venue(1, "feed"), FEED_PAGE), (venue(2, "tiered"), card_html * 100)]
    data_dir = write_tables(
        tmp_path,
        venues=[venue_row for venue_row, _ in sites],
        listing_pages=[
            {"page_id": page_id, "url": venue_row["url"], "html": html}
            for page_id, (venue_row, html) in enumerate(sites)
        ],
    )
    assert collect_sorted_rows(
        QUERIES["job_area_shows"](spark, data_dir), "page_id", "name"
    ) == [(0, "Owls")]
