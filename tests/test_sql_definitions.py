"""Every query with a SQL definition matches that definition's columns, types and rows exactly."""

import inspect

import pytest

from gigsheet.cli import get_commands
from gigsheet.sources.commits import read_published
from gigsheet.sql_definitions import list_definition_names, build_definition_sql
from tests.support.compare import (
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.page_tables import connect_with_page_tables

QUERIES = get_commands()
DEFINITION_NAMES = [
    *list_definition_names(),
    *list_definition_names(from_extracted=True),
]
# Output table name for each query that also publishes its result.
STORED_TABLE_NAMES = {
    "cross_source_calendar": "calendar",
    "lookup_backlog": "fetch_backlog",
    "recrawl_plan": "recrawl_plan",
    "saved_filter_matches": "filter_matches",
    "show_price_history": "price_history",
}


@pytest.fixture(scope="module")
def database(rough_dir):
    return connect_with_page_tables(rough_dir)


@pytest.fixture(scope="module")
def results(spark, rough_dir, side_by_side, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("outputs")

    def run_query(name):
        writes_output = "output_dir" in inspect.signature(QUERIES[name]).parameters
        df = QUERIES[name](
            spark, rough_dir, *([str(output_root / name)] if writes_output else [])
        )
        return df.dtypes, df.collect(), output_root / name

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("gigsheet.operators.ordered.SLICE_ROWS", 10)
        return side_by_side(run_query)


@pytest.mark.parametrize("name", [name for name in DEFINITION_NAMES if name in QUERIES])
def test_query_matches_sql_definition(spark, database, results, name):
    expected_columns, expected_rows = run_sql(database, build_definition_sql(name))
    assert expected_rows, "the tables should give the query some rows"
    columns, rows, output_dir = results[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    if name in STORED_TABLE_NAMES:
        assert_same_rows(
            read_published(spark, str(output_dir / STORED_TABLE_NAMES[name])).collect(),
            rows,
        )


def test_every_music_event_is_in_calendar_or_unplaced_events(
    spark, database, rough_dir, tmp_path
):
    calendar = QUERIES["cross_source_calendar"](spark, rough_dir, str(tmp_path))
    name_by_event = dict(
        fetch_definition_rows(database, "music_events", "event_id, name")
    )
    venue_by_event = dict(
        fetch_definition_rows(database, "ticket_venue_links", "event_id, venue_id")
    )
    named_ids = (
        event_id for event_id, name in name_by_event.items() if name and name.strip()
    )
    matched_ids = {
        event_id for event_id in named_ids if venue_by_event[event_id] is not None
    }
    unmatched_rows = collect_sorted_rows(
        read_published(spark, str(tmp_path / "unplaced_events")), "event_id"
    )
    assert unmatched_rows and sum(
        n for (n,) in collect_sorted_rows(calendar, "n_events")
    ) == len(matched_ids)
    assert_same_rows(unmatched_rows, zip(name_by_event.keys() - matched_ids))
