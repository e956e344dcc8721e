"""HTML batches sent to Python workers are limited to a few megabytes, regardless of task size."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gigsheet.cli import get_commands
from tests.support.compare import collect_sorted_rows
from tests.support.pages import TICKET_PAGE, TIERED_PAGE, make_grid_page
from tests.support.tables import search, venue, write_tables

QUERIES = get_commands()
BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_CAPTURES = 80
MAX_BYTES_RECEIVED = 5 << 20


def script(n_bytes):
    return f"<script>{'x' * n_bytes}</script>"


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write synthetic listing and ticket pages, padded with scripts to 40 MB per table."""
    sites = [
        (venue(1, "grid"), make_grid_page("Owls")),
        (venue(2, "tiered"), TIERED_PAGE),
    ]
    padding = script(256 << 10)
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        venues=[venue_row for venue_row, _ in sites],
        listing_pages=[
            {"page_id": page_id, "url": venue_row["url"], "html": padding + html}
            for page_id, (venue_row, html) in enumerate(sites * N_CAPTURES)
        ],
        ticket_pages=[
            {
                "page_id": page_id,
                "url": "https://dice.example/Owls",
                "html": padding + TICKET_PAGE,
            }
            for page_id in range(2 * N_CAPTURES)
        ],
        artist_search=[
            search(1, "Owls", {"id": "a1", "name": "Owls", "genres": ["dark indie"]})
        ],
    )


@pytest.fixture(autouse=True)
def no_limit_chosen(spark):
    """Unset the session's Arrow batch size limit before and after each test."""
    spark.conf.unset(BATCH_LIMIT_KEY)
    yield
    spark.conf.unset(BATCH_LIMIT_KEY)


@pytest.fixture
def small_batches(monkeypatch):
    """Fail any task whose worker receives a batch larger than MAX_BYTES_RECEIVED."""
    arrow_udf = F.arrow_udf

    def check_batch_size(batch):
        if batch.nbytes > MAX_BYTES_RECEIVED:
            raise MemoryError(f"{batch.nbytes} bytes of HTML arrived at once")
        return batch

    def size_checked_udf(read_batches, result_type):
        def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return read_batches(map(check_batch_size, batches))

        return arrow_udf(wrapper, result_type)

    monkeypatch.setattr(F, "arrow_udf", size_checked_udf)


def test_preserves_configured_batch_limit(spark, bulky_dir, settings):
    settings({BATCH_LIMIT_KEY: "32m"})
    QUERIES["ticket_page_prices"](spark, bulky_dir)
    assert spark.conf.get(BATCH_LIMIT_KEY) == "32m"


def test_page_exceeding_batch_limit_is_not_truncated(spark, tmp_path):
    page = {
        "page_id": 1,
        "url": "https://dice.example/",
        "html": script(9 << 20) + TICKET_PAGE,
    }
    prices = QUERIES["ticket_page_prices"](
        spark, write_tables(tmp_path, ticket_pages=[page])
    )
    assert collect_sorted_rows(prices, "price_text") == [("$18",)]


def test_lookup_backlog_limits_batch_size(spark, bulky_dir, small_batches):
    backlog = QUERIES["lookup_backlog"](spark, bulky_dir)
    assert collect_sorted_rows(backlog) == [
        ("artist_related", "a1", 2 * N_CAPTURES, 2 * N_CAPTURES - 1)
    ]


def test_example_lists_job_limits_batch_size(spark, bulky_dir, small_batches):
    sizes = QUERIES["job_example_lists"](spark, bulky_dir).groupBy("list_name").count()
    assert collect_sorted_rows(sizes, "count") == [(N_CAPTURES,)] * 5


def test_union_venues_limits_batch_size(spark, bulky_dir, small_batches):
    shows = collect_sorted_rows(
        QUERIES["union_venues"](spark, bulky_dir), "page_id", "cost"
    )
    assert sorted(shows) == list(
        enumerate(["$18", "$20 adv / $23 day of"] * N_CAPTURES)
    )


def test_area_shows_job_limits_batch_size(spark, bulky_dir, small_batches):
    shows = collect_sorted_rows(
        QUERIES["job_area_shows"](spark, bulky_dir), "row_idx", "page_id", "clean_cost"
    )
    assert sorted(shows) == [(n, 2 * n, 18.0) for n in range(N_CAPTURES)]


@pytest.fixture
def second_session(spark):
    """Return a session that has its own configuration and is not the active session."""
    return spark.newSession()


@pytest.mark.parametrize(
    "query", ["html_cards", "job_refused_pages", "selector_relearn"]
)
def test_sets_batch_limit_on_session_reading_pages(second_session, tmp_path, query):
    QUERIES[query](second_session, write_tables(tmp_path))
    assert second_session.conf.get(BATCH_LIMIT_KEY) == str(4 << 20)


def test_preserves_configured_batch_limit_in_second_session(second_session, bulky_dir):
    second_session.conf.set(BATCH_LIMIT_KEY, "32m")
    QUERIES["ticket_page_prices"](second_session, bulky_dir)
    assert second_session.conf.get(BATCH_LIMIT_KEY) == "32m"


def test_example_lists_job_limits_batch_size_in_second_session(
    second_session, bulky_dir, small_batches
):
    sizes = (
        QUERIES["job_example_lists"](second_session, bulky_dir)
        .groupBy("list_name")
        .count()
    )
    assert collect_sorted_rows(sizes, "count") == [(N_CAPTURES,)] * 5


def test_union_venues_limits_batch_size_in_second_session(
    second_session, bulky_dir, small_batches
):
    shows = collect_sorted_rows(
        QUERIES["union_venues"](second_session, bulky_dir), "page_id", "cost"
    )
    assert sorted(shows) == list(
        enumerate(["$18", "$20 adv / $23 day of"] * N_CAPTURES)
    )


def test_area_shows_job_limits_batch_size_in_second_session(
    second_session, bulky_dir, small_batches
):
    shows = QUERIES["job_area_shows"](second_session, bulky_dir)
    expected = [(n, 2 * n, 18.0) for n in range(N_CAPTURES)]
    assert (
        sorted(collect_sorted_rows(shows, "row_idx", "page_id", "clean_cost"))
        == expected
    )
