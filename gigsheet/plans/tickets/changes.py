"""Detect changes to events between successive ticket service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    size,
    struct,
    when,
)

from gigsheet.operators.ordered import OrderedGroups, last_before
from gigsheet.plans.tickets.events import get_event_versions, read_listed_events
from gigsheet.sources.scratch import materialize

TRACKED_FIELDS = ("date", "status", "venue", "low_price", "high_price")


def detect_version_changes(versions: DataFrame) -> DataFrame:
    """Return each event version that differs from the previous one, with the changed fields."""
    versions = materialize(versions.select("event_id", "response_id", *TRACKED_FIELDS))
    with_previous = OrderedGroups(versions, ["event_id"], ["response_id"]).scan(
        versions, previous=last_before(struct("response_id", *TRACKED_FIELDS))
    )
    previous = col("previous")
    changed_fields = [
        when(~col(name).eqNullSafe(previous[name]), name) for name in TRACKED_FIELDS
    ]
    return (
        with_previous.filter(previous.isNotNull())
        .select(
            "event_id",
            "response_id",
            previous["response_id"].alias("prev_response_id"),
            array_compact(array(*changed_fields)).alias("changed"),
            "status",
            datediff("date", previous["date"]).alias("days_moved"),
            (col("low_price") - previous["low_price"]).alias("low_price_change"),
        )
        .filter(size("changed") > 0)
    )


def ticket_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticketed events whose date, status, venue or prices changed between responses."""
    return detect_version_changes(
        get_event_versions(read_listed_events(spark, data_dir))
    )
