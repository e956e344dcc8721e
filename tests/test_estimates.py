"""Test that sketch-based reports stay within their error bounds."""

from collections import defaultdict
from itertools import product

import numpy as np

from gigsheet.plans.reports.markets import (
    approx_distinct_acts,
    approx_price_quantiles,
    estimate_distinct_acts,
)
from gigsheet.sources.commits import read_published
from tests.support.compare import assert_same_rows, fetch_definition_rows


def test_approx_distinct_acts_within_error_bounds(spark, rough_dir, rough_db, tmp_path):
    acts_by_group = defaultdict(list)
    for state, show_date, act in fetch_definition_rows(
        rough_db, "sightings", "state_code, show_date, act"
    ):
        for level, key in enumerate(
            product([state or "unknown", "all"], [f"{show_date:%Y-%m}", "all"])
        ):
            acts_by_group[(level, *key)].append(act)

    rows = approx_distinct_acts(spark, rough_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(acts)) for key, acts in acts_by_group.items()],
    )
    for row in rows:
        exact_count = len(set(acts_by_group[row[:3]]))
        assert abs(row.approx_acts - exact_count) <= max(2, 0.05 * exact_count)
    sketches_df = read_published(spark, str(tmp_path / "act_sketches"))
    assert_same_rows(estimate_distinct_acts(sketches_df).collect(), rows)


def test_approx_price_quantiles_within_error_bounds(spark, rough_dir, rough_db):
    genres_by_act = dict(fetch_definition_rows(rough_db, "act_artists", "act, genres"))
    prices_by_genre = defaultdict(list)
    for act, price in fetch_definition_rows(rough_db, "show_catalog", "act, price"):
        for genre in (
            set(genres_by_act.get(act) or ["unknown"]) if price is not None else []
        ):
            prices_by_genre[genre].append(price)

    rows = approx_price_quantiles(spark, rough_dir).collect()
    exact_stats = [
        (genre, len(prices), min(prices), max(prices))
        for genre, prices in prices_by_genre.items()
    ]
    assert_same_rows([row[:4] for row in rows], exact_stats)
    for row in rows:
        prices = np.array(prices_by_genre[row.genre])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert estimate in prices
            assert (
                np.mean(prices < estimate) - 0.01
                <= quantile
                <= np.mean(prices <= estimate) + 0.01
            )
