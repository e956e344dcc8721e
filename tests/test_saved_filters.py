"""Compare saved filter matching with a brute-force reference, using synthetic filters and shows."""

import random
from datetime import date
from itertools import product

import pytest

from gigsheet.plans.fans.saved_filters import find_matching_shows
from tests.support.compare import assert_same_rows, count_shuffled_rows

FILTERS_SCHEMA = """
    filter_id bigint, city string, max_price double, keep_unpriced boolean,
    genre_terms array<string>, only_weekday string, skip_weekday string"""
SHOWS_SCHEMA = "venue_id bigint, act string, show_date date, name string, price double, city string"
GENRES = {"owls": ["indie rock", None, "pop"], "fox": ["jazz"], "elk": [], "bat": None}
FRIDAY = date(2023, 1, 13)
SATURDAY = date(2023, 1, 14)


def matches(spark, filters, shows):
    return find_matching_shows(
        spark.createDataFrame(filters, FILTERS_SCHEMA),
        spark.createDataFrame(shows, SHOWS_SCHEMA),
        spark.createDataFrame(list(GENRES.items()), "act string, genres array<string>"),
    )


def passes(saved_filter, show):
    _, city, max_price, keep_unpriced, terms, only_weekday, skip_weekday = saved_filter
    _, act, show_date, _, price, show_city = show
    terms, genre_text = list(filter(None, terms or [])), " ".join(
        filter(None, GENRES.get(act) or [])
    )
    weekday = {FRIDAY: "Fri", SATURDAY: "Sat"}[show_date]
    return (
        (city is not None and city == show_city)
        and (
            max_price is None
            or (keep_unpriced if price is None else price <= max_price)
        )
        and (not terms or any(term in genre_text for term in terms))
        and (only_weekday in (None, weekday) and skip_weekday != weekday)
    )


def test_edge_cases_and_duplicates_match_reference_across_city_sizes(spark):
    rng = random.Random(7)
    term_lists = [
        None,
        [],
        ["", None],
        ["Pop"],
        ["pop", "rock", "pop"],
        ["x", None, "k p", "az"],
    ]
    filter_counts = {
        "Large": 300,
        "Any day": 300,
        "Any genre": 300,
        None: 300,
        "": 60,
        "Silent": 5,
    }
    cities = [city for city, count in filter_counts.items() for _ in range(count)]
    filters = [
        (
            *(filter_id, city, rng.choice([None, 10.0, 20.0]), rng.random() < 0.5),
            (
                rng.choice(term_lists)
                if city != "Any genre" or filter_id % 5 == 0
                else None
            ),
            (
                rng.choice([None, "Fri", "Sat", ""])
                if city != "Any day" or filter_id % 5 == 0
                else None
            ),
            rng.choice([None, None, "Fri", ""]),
        )
        for filter_id, city in enumerate(cities)
    ]
    show_variants = product(
        [*GENRES, "unknown", None], [FRIDAY, SATURDAY], [None, 10.0, 15.0]
    )
    shows = [
        (1, act, day, act, price, city)
        for (act, day, price), city in product(
            show_variants, [*list(filter_counts)[:-1], "Fanless"]
        )
    ]
    filters, shows = filters + filters[::30], shows + shows[::7]
    expected = [
        (f[0], *show[:5]) for f, show in product(filters, shows) if passes(f, show)
    ]
    assert_same_rows(matches(spark, filters, shows).collect(), expected)


def test_no_filters_returns_no_matches(spark):
    assert (
        matches(spark, [], [(1, "owls", FRIDAY, "Owls", 10.0, "Small")]).collect() == []
    )


@pytest.mark.parametrize("n_hot_fans", [0, 300])
def test_shows_are_not_replicated_for_cities_with_few_filters(
    spark, settings, n_hot_fans
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    cities = [f"Town {n}" for n in range(40)] + ["Town 0"] * n_hot_fans
    filters = [
        (n, city, None, True, ["pop", "rock"], "Fri", None)
        for n, city in enumerate(cities)
    ]
    shows = [(n, "owls", FRIDAY, "Owls", 10.0, f"Town {n % 40}") for n in range(4000)]
    # A tiled join shuffles its rows twice when broadcast joins are disabled.
    expected_shuffles = 2 if n_hot_fans else 1
    assert count_shuffled_rows(
        matches(spark, filters, shows)
    ) < 1.5 * expected_shuffles * len(shows)
