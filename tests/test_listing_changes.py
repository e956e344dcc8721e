"""Test change detection between captures against a Python reference, using synthetic sightings."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from gigsheet.operators.ordered import OrderedGroups
from gigsheet.plans.catalog.history import detect_listing_changes
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.support.tables import NOON

SIGHTINGS_SCHEMA = """
    venue_id bigint, act string, show_date date, capture_id bigint, captured_at timestamp_ntz,
    price double"""


def reference_listing_changes(sightings):
    listings = defaultdict(lambda: defaultdict(dict))
    capture_dates = defaultdict(list)
    for venue, act, date, capture, captured_at, price in sorted(
        sightings, key=lambda row: row[-1] or 0
    ):
        if venue is not None and capture is not None:
            listings[venue][capture][act, date] = price
            capture_dates[venue, capture] += [captured_at.date()] if captured_at else []
    for venue, captures in listings.items():
        for prev_capture, capture in pairwise(sorted(captures)):
            old = captures[prev_capture]
            new = captures[capture]
            capture_date = min(capture_dates[venue, capture], default=None)
            for show in old | new:
                if show not in old:
                    yield venue, *show, capture, prev_capture, "added", None, new[show]
                elif show in new and old[show] != new[show]:
                    yield venue, *show, capture, prev_capture, "repriced", old[
                        show
                    ], new[show]
                elif (
                    show not in new
                    and capture_date
                    and show[1]
                    and show[1] >= capture_date
                ):
                    yield venue, *show, capture, prev_capture, "removed", old[
                        show
                    ], None


@pytest.mark.parametrize("slice_rows", [2, 60])
def test_changes_match_reference_across_slices_with_nulls_and_duplicates(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr("gigsheet.plans.catalog.history.SLICE_SIGHTINGS", slice_rows)
    rng = random.Random(7)
    sightings = [
        (
            rng.choice([1, 1, 1, None, rng.randrange(2, 60)]),
            rng.choice(["owls", "fox", "", None]),
            rng.choice([NOON.date(), NOON.date() + timedelta(days=1), None]),
            rng.choice([None, *range(0, 90, 3)]),
            rng.choice([None, *(NOON + timedelta(days=n) for n in (0, 1, 1, 2, 2))]),
            rng.choice([10.0, 10.0, 12.0, None]),
        )
        for _ in range(900)
    ]
    sightings += sightings[:90]
    changes_df = detect_listing_changes(
        spark.createDataFrame(sightings, SIGHTINGS_SCHEMA)
    )
    assert_same_rows(changes_df.collect(), reference_listing_changes(sightings))


def test_empty_input_produces_no_changes(spark):
    assert (
        detect_listing_changes(spark.createDataFrame([], SIGHTINGS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("n_venues", [1, 20])
def test_unchanged_sightings_are_shuffled_once(spark, settings, n_venues):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    sightings = [
        (capture % n_venues, f"act {act}", NOON.date(), capture, NOON, 10.0)
        for capture in range(200)
        for act in range(20)
    ]
    changes_df = detect_listing_changes(
        spark.createDataFrame(sightings, SIGHTINGS_SCHEMA)
    )
    assert count_shuffled_rows(changes_df) < 1.2 * len(sightings)


def test_consecutive_positions_of_hot_key_share_one_bounded_slice(spark):
    df = spark.range(2000).selectExpr("0 AS key", "id div 5 AS at")
    sliced_rows = collect_sorted_rows(
        OrderedGroups(df, ["key"], ["at"], 50).overlapping_slices(df)
    )
    slices = defaultdict(set)
    for _, position, slice_id in sliced_rows:
        slices[position].add(slice_id)
    assert all(len(slices[a] & slices[b]) == 1 for a, b in pairwise(range(400)))
    assert max(Counter(slice_id for *_, slice_id in sliced_rows).values()) < 200
