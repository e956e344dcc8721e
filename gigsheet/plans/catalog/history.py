"""Change detection across consecutive sightings of a show and consecutive captures of a venue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    dense_rank,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gigsheet.functions.dates import whole_hours_between
from gigsheet.operators.grouping import top_k
from gigsheet.operators.joins import lookup
from gigsheet.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from gigsheet.plans.catalog.sightings import SHOW_KEY, read_sightings
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder

# Keep slices much smaller than a task, but large enough to span many captured pages, because the
# capture at each slice boundary is shuffled twice.
SLICE_SIGHTINGS = 1_000

_SIGHTING_COLUMNS = (*SHOW_KEY, "capture_id", "captured_at")
_BUCKET_KEY = ("venue_id", "_slice")


def _build_capture_comparisons(sightings: DataFrame) -> DataFrame:
    """Return each venue capture with its previous and next capture ids and the next one's date."""
    captures = materialize(
        sightings.groupBy("venue_id", "capture_id").agg(F.min("day").alias("day"))
    )
    adjacent_captures = OrderedGroups(captures, ["venue_id"], ["capture_id"]).scan(
        captures,
        prev_capture_id=last_before(col("capture_id")),
        following=first_after(struct("capture_id", "day")),
    )
    return adjacent_captures.select(
        *("venue_id", "capture_id", "prev_capture_id"),
        col("following.capture_id").alias("next_capture_id"),
        col("following.day").alias("next_day"),
    )


def _find_changed_sightings(sightings: DataFrame) -> DataFrame:
    """Find the sightings at which a show is added or repriced, or after which it is removed.

    Each slice holds consecutive captures of one venue, so all its windows share one shuffle.
    """
    by_capture = OrderedGroups(sightings, ["venue_id"], ["capture_id"], SLICE_SIGHTINGS)
    # Fix the partition count: sightings compress so well that coalescing partitions by byte size
    # would leave each task with far more rows to sort.
    n_partitions = int(sightings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = by_capture.overlapping_slices(sightings).repartition(
        n_partitions, *_BUCKET_KEY
    )
    deduplicated = top_k(
        sliced, [*_BUCKET_KEY, "capture_id", "act", "show_date"], [desc("price")], 1
    )
    slice_window = Window.partitionBy(*_BUCKET_KEY)
    ranked = deduplicated.select(
        "*",
        dense_rank().over(slice_window.orderBy("capture_id")).alias("number"),
        (col("capture_id") < F.max("capture_id").over(slice_window)).alias("has_next"),
    )
    show_window = Window.partitionBy(*_BUCKET_KEY, "act", "show_date").orderBy("number")
    capture_rank = col("number")
    price = col("price")
    was_listed = lag(capture_rank).over(show_window).eqNullSafe(capture_rank - 1)
    compared = ranked.select(
        "*",
        was_listed.alias("was_listed"),
        lead(capture_rank)
        .over(show_window)
        .eqNullSafe(capture_rank + 1)
        .alias("stays_listed"),
        when(was_listed, lag(price).over(show_window)).alias("old_price"),
    )
    added_or_repriced = (
        when(capture_rank == 1, None)
        .when(~col("was_listed"), "added")
        .when(~col("old_price").eqNullSafe(price), "repriced")
    )
    removed = when(col("has_next") & ~col("stays_listed"), "removed")
    change = explode(array(added_or_repriced, removed)).alias("change")
    return compared.select(
        *SHOW_KEY, "capture_id", "old_price", "price", change
    ).filter(isnotnull("change"))


def detect_listing_changes(sightings: DataFrame) -> DataFrame:
    """Detect the shows added, repriced or removed in each capture, ignoring removals of past shows."""
    capture_date = col("captured_at").cast("date").alias("day")
    sightings = materialize(
        sightings.select(*SHOW_KEY, "capture_id", capture_date, "price")
    )
    changes = lookup(
        _find_changed_sightings(sightings),
        _build_capture_comparisons(sightings),
        ["venue_id", "capture_id"],
        "inner",
    )
    is_removal = col("change") == "removed"

    # A removal is detected at the show's last sighting, but attributed to the next capture.
    def if_removed(value: Column | None, default_col: str) -> Column:
        return when(is_removal, value).otherwise(col(default_col))

    return (
        changes.filter(~is_removal | (col("show_date") >= col("next_day")))
        .select(
            *SHOW_KEY,
            if_removed(col("next_capture_id"), "capture_id").alias("capture_id"),
            if_removed(col("capture_id"), "prev_capture_id").alias("prev_capture_id"),
            "change",
            if_removed(col("price"), "old_price").alias("old_price"),
            if_removed(None, "price").alias("new_price"),
        )
        .dropna(subset=["prev_capture_id"])
    )


def build_price_periods(sightings: DataFrame) -> DataFrame:
    """Collapse a show's consecutive same-price sightings into versioned periods (SCD Type 2)."""
    sightings = materialize(sightings.select(*_SIGHTING_COLUMNS, "price"))
    by_capture = OrderedGroups(sightings, SHOW_KEY, ["capture_id"])
    price, one = struct("price"), lit(1)
    period_starts = by_capture.scan(
        sightings, previous_price=last_before(price), n_later=sum_after(one)
    ).filter(~col("previous_price").eqNullSafe(price))
    periods = by_capture.scan(
        period_starts,
        n_earlier=sum_before(one),
        next=first_after(struct("captured_at", "n_later")),
    )
    return periods.select(
        *SHOW_KEY,
        (col("n_earlier") + 1).cast("int").alias("version"),
        "price",
        col("captured_at").alias("valid_from"),
        col("next.captured_at").alias("valid_to"),
        (col("n_later") - coalesce("next.n_later", lit(-1))).alias("n_sightings"),
    )


def detect_sell_outs(sightings: DataFrame) -> DataFrame:
    """Detect whether and when each show that was first seen on sale sold out.

    A show is sold out once its ``cost_text`` becomes null and stays null.
    """
    on_sale = col("on_sale")
    sightings = materialize(
        sightings.select(*_SIGHTING_COLUMNS, isnotnull("cost_text").alias("on_sale"))
    )
    transitions = OrderedGroups(sightings, SHOW_KEY, ["capture_id"]).scan(
        sightings, was_on_sale=last_before(on_sale)
    )
    sold_out = ~max_by(on_sale, "capture_id")
    goes_off_sale = col("was_on_sale") & ~on_sale
    last_off_sale_at = max_by("captured_at", when(goes_off_sale, col("capture_id")))
    shows = transitions.groupBy(*SHOW_KEY).agg(
        min_by(on_sale, "capture_id").alias("began_on_sale"),
        min_by("captured_at", "capture_id").alias("on_sale_at"),
        sold_out.alias("sold_out"),
        when(sold_out, last_off_sale_at).alias("sold_out_at"),
    )
    sold_out_at = col("sold_out_at")
    duration_columns = {
        "hours_to_sell_out": whole_hours_between(col("on_sale_at"), sold_out_at),
        "days_before_show": datediff("show_date", sold_out_at.cast("date")),
    }
    return (
        shows.filter("began_on_sale")
        .drop("began_on_sale")
        .withColumns(duration_columns)
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shows added, removed or repriced between consecutive scrapes of each venue."""
    return detect_listing_changes(read_sightings(spark, data_dir))


def show_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each show's price periods; the current one is open-ended. Writes ``price_history``."""
    periods = build_price_periods(read_sightings(spark, data_dir))
    return publish_table(
        periods, f"{resolve_output_folder(spark, output_dir)}/price_history"
    )


def sell_out_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which shows sold out and how fast at tiered venues, where a null cost means sold out."""
    return detect_sell_outs(read_sightings(spark, data_dir, "tiered"))
