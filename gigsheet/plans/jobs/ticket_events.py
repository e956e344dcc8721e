"""Finds the earliest ticketed music events in each state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gigsheet.operators.grouping import latest_per_key, top_k
from gigsheet.plans.tickets.events import get_event_versions, read_listed_events
from gigsheet.sources.scratch import materialize
from gigsheet.sources.show_csv import write_csv

# Search defaults: states, inclusive start time range in UTC, and number of events per state.
STATES = ("DC", "NC")
SEARCH_START = "2022-10-24 00:00:00"
SEARCH_END = "2023-10-24 00:00:00"
LIST_SIZE = 100

_EVENT_COLUMNS = (
    "name date genre low_price high_price venue city state address lat lon".split()
)


def matches_search_criteria(start: str = SEARCH_START, end: str = SEARCH_END) -> Column:
    """Return a predicate for US music events starting between ``start`` and ``end``, inclusive."""
    lower_bound, upper_bound = (
        lit(bound).cast("timestamp_ntz") for bound in (start, end)
    )
    is_us_music = (col("segment") == "Music") & (col("country_code") == "US")
    return is_us_music & col("start_ts").between(lower_bound, upper_bound)


def search_events(
    listings: DataFrame, states: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the events whose latest version is music in the given states and time range."""
    events = latest_per_key(get_event_versions(listings), ["event_id"], "response_id")
    return events.filter(
        matches_search_criteria(start, end) & col("state_code").isin(list(states))
    )


def earliest_per_state(events: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Return each state's earliest events, with their zero-based rank in ``row_idx``."""
    earliest = top_k(events, ["state_code"], ["start_ts", "event_id"], size)
    return earliest.withColumn("row_idx", col("rank") - 1).drop("rank")


def ticket_events_search(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = STATES,
    start: str = SEARCH_START,
    end: str = SEARCH_END,
) -> DataFrame:
    """Return all music events in the given states that start between two UTC times."""
    events = search_events(read_listed_events(spark, data_dir), states, start, end)
    return events.select("event_id", "state_code", "start_ts", *_EVENT_COLUMNS)


def job_ticket_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    states: Sequence[str] = STATES,
    start: str = SEARCH_START,
    end: str = SEARCH_END,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return the earliest music events in each given state between two UTC times.

    Exports them to the CSV folder ``ticket_events`` if ``output_dir`` is set.
    """
    events = ticket_events_search(spark, data_dir, states=states, start=start, end=end)
    columns = ["state_code", "row_idx", "event_id", *_EVENT_COLUMNS]
    earliest = earliest_per_state(events, size).select(*columns)
    if output_dir:
        earliest = materialize(earliest)
        write_csv(earliest, f"{output_dir}/ticket_events")
    return earliest
