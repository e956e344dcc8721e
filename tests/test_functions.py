"""Tests for column functions using hand-picked inputs."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from gigsheet.functions import answers, dates, genres, geo, names, prices, text

NBSP = "\N{NO-BREAK SPACE}"


def apply(spark, function, values, dtype="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.coalesce(1).select(function(col("value"))).collect()]


def make_date_parser(layout, **options):
    return lambda value: struct(
        *dates.parse_date_and_weekday(value, lit(layout), **options)
    )


def make_headliner_cleaner(layout, corrected=False):
    return lambda value: names.clean_headliner(
        value, lit(layout), lit("Loft"), corrected
    )


CASES = {
    "strip_text": (
        text.strip_text,
        {
            f"\n\t Band{NBSP}": "Band",
            "Fri\n13\nJan": "Fri\n13\nJan",
            " ": "",
            None: None,
        },
    ),
    "fold_name": (text.fold_name, {f" ÉLAN{NBSP}": "élan", NBSP: None}),
    "title_case": (
        text.title_case,
        {
            "DON'T STOP": "Don'T Stop",
            "AC/DC": "Ac/Dc",
            "2ND-hand": "2Nd-Hand",
            "": "",
            None: None,
        },
    ),
    "parse_number": (
        text.parse_number,
        {
            " -1.5\n": -1.5,
            "5.": 5.0,
            ".5": 0.5,
            ".": None,
            "1e3": None,
            "NaN": None,
            "٥": None,
        },
    ),
    "feed name": (
        make_headliner_cleaner("feed"),
        {
            "The Owls (FINAL SHOW)": "The Owls FINAL SHOW",
            "The Owls - Loft Residency": "The Owls",
            "Loft Residency: The Owls: Live": ": The Owls: Live",
            "Owls : Live\nnow": "Owls ",
            "Café & Co. ٥": "Caf  Co ٥",
            None: None,
        },
    ),
    "corrected feed name": (
        make_headliner_cleaner("feed", corrected=True),
        {"The Owls (FINAL SHOW)": "The Owls", "★ Owls : Live": "Owls"},
    ),
    "grid name": (
        make_headliner_cleaner("grid"),
        {
            "OWLS | Tour: 2023": "Owls ",
            "Owls – Live": "Owls ",
            "owls - live": "Owls - Live",
            ":Owls": "",
        },
    ),
    "corrected grid name": (
        make_headliner_cleaner("grid", corrected=True),
        {"OWLS | Tour": "Owls"},
    ),
    "listview name": (
        make_headliner_cleaner("listview"),
        {"OWLS: Live!": "OWLS: Live!"},
    ),
    "feed openers": (
        lambda value: names.clean_openers(value, lit("feed")),
        {"Fox, Wren ✰ ✰ ✰ More info": "Fox Wren", "More info": "", None: None},
    ),
    "lineup": (
        lambda value: names.split_lineup(value, lit("owls")),
        {
            "With AC/DC, Owls + Fox & Wren / ac/dc, ✰ More info": [
                "ac/dc",
                "fox & wren",
            ],
            None: None,
        },
    ),
    "doors and cost": (
        lambda value: struct(*prices.split_doors_cost(value)),
        {
            "Doors 7": ("Doors 7", None),
            "$20 / Doors 7": (" Doors 7", "$20 "),
            "$15 / $18 / Doors 7": (" Doors 7", "$15 "),
            "a/b/c/d": (None, None),
            "/": ("", ""),
        },
    ),
    "clean_cost": (
        prices.clean_cost,
        {"$20": 20.0, "$25.00 - $30.00": 25.0, "From$15": 15.0, f"From{NBSP}$15": 15.0}
        | dict.fromkeys(["From $15", "$15-$20", "$1,000", "Free", "$15d", "", None]),
    ),
    "corrected clean_cost": (
        lambda value: prices.clean_cost(value, True),
        {"From $15": 15.0},
    ),
    "tiers": (
        lambda value: struct(
            prices.extract_advance_cost(value), prices.extract_day_of_cost(value)
        ),
        {
            "$15 adv / $18 day of": ("$15", "$18"),
            "$15, Day of Show: $18": ("$15", "$18"),
            "$15-$20": ("$15", "$15"),
            "$10/$12/$15": ("$10", "$12/$15"),
            "Adv: $15 / Door: $18": (":", "$18"),
            "/ $9, $11 door": ("/", "$11"),
            "$1,000": ("$1", "000"),
            "$5/": ("$5", None),
            "Free": (None, None),
        },
    ),
    "tiered price": (
        lambda value: prices.extract_show_price(value, lit("tiered")),
        {"$15-$20": 15.0, "$1,000": 1.0, "Adv: $15 / Door: $18": None, "Free": None},
    ),
    "listview date": (
        make_date_parser("listview"),
        {
            "Fri 13 Jan": (date(2023, 1, 13), "Fri"),
            "Fri 6 Jan": (None, "Fri"),
            "": (None, ""),
        },
    ),
    "corrected listview date": (
        make_date_parser("listview", corrected=True),
        {"Mon 6 Jan": (date(2023, 1, 6), "Fri"), "Fri 006 Jan": (None, None)},
    ),
    "schedule date": (
        make_date_parser("schedule"),
        {
            "Tuesday January 10": (date(2023, 1, 10), "Tu"),
            "Tuesday Jan 10": (None, "Tu"),
        },
    ),
    "feed date": (
        make_date_parser("feed"),
        {
            "TUE, JAN 10": (date(2023, 1, 10), "TUE,"),
            "Thu Feb 29": (None, "Thu"),
            "Thu Feb 0": (None, "Thu"),
            "Thu jan,feb 1": (None, "Thu"),
            "Fri Jan 13 2023": (None, None),
            None: (None, None),
        },
    ),
    "leap year": (
        make_date_parser("feed", year=2024),
        {"Thu Feb 29": (date(2024, 2, 29), "Thu")},
    ),
    "grid date": (
        make_date_parser("grid"),
        {"Fri\n13\nJan": (date(2023, 1, 13), "Fri")},
    ),
    "tiered date": (
        make_date_parser("tiered"),
        {"Fri, Sept 08": (date(2023, 9, 8), "Fri")},
    ),
    "unknown layout": (make_date_parser("custom"), {"Fri Jan 13": (None, None)}),
    "month_day_slices": (
        lambda value: struct(*dates.month_day_slices(value)),
        {"Fri, Jan 13": (" Jan", "Fri")},
    ),
    "iso_date": (
        dates.iso_date,
        {"2023-01-13": date(2023, 1, 13), "2023": None, "2023-02-30": None},
    ),
    "iso_instant": (
        dates.iso_instant,
        {"2023-03-12T02:30:00Z": datetime(2023, 3, 12, 2, 30), "2023-01-13": None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    function, expected = CASES[case]
    assert dict(zip(expected, apply(spark, function, expected))) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZéÉñЖжßǆª9 '-\n霧🎷", max_size=12), min_size=80, max_size=80))
def test_title_case_matches_python(spark, values):
    assert apply(spark, text.title_case, values) == [value.title() for value in values]


def test_genre_terms_match_substrings_of_joined_list(spark):
    def build_genre_flags(value):
        return struct(
            genres.has_genre(value, "indie"),
            genres.has_genre(value, "alt"),
            genres.has_genre_after_start(value, "indie"),
        )

    genre_lists = [
        ["indie rock"],
        ["basalt indie"],
        ["Indie pop", None],
        ["folk", "indie"],
        [],
        None,
    ]
    assert apply(spark, build_genre_flags, genre_lists, "array<string>") == [
        (True, False, False),
        (True, True, True),
        (False, False, False),
        (True, False, True),
        (False, False, False),
        (False, False, False),
    ]


def test_short_related_lists_are_emptied_unless_corrected(spark):
    def get_top_related_variants(value):
        return struct(
            genres.top_related(value), genres.top_related(value, corrected=True)
        )

    assert apply(
        spark,
        get_top_related_variants,
        [list("abcd"), list("abcdefg"), None],
        "array<string>",
    ) == [
        ([], list("abcd")),
        (list("abcde"), list("abcde")),
        (None, None),
    ]


def test_distance_is_null_for_invalid_coordinates(spark):
    def get_distance_from_origin(value):
        return geo.whole_metres(
            geo.place(value[0], value[1]), geo.place(lit(0.0), lit(0.0))
        )

    coordinates = [
        [0.0, 1.0],
        [0.0, 180.0],
        [91.0, 0.0],
        [None, 0.0],
        [float("nan"), 0.0],
    ]
    assert apply(spark, get_distance_from_origin, coordinates, "array<double>") == [
        111195,
        20015087,
        None,
        None,
        None,
    ]


def test_read_body_parses_only_well_formed_responses(spark):
    # Synthetic API responses, most of them deliberately malformed.
    expected = {
        ' {"list": [{"n": 1}], "more": 2}\n': [(1,)],
        '{"list": []}': [],
        '{"list": [7, {"n": "many"}, {"n": 2}, null]}': [None, (None,), (2,), None],
        '{"list": [{"n": 1}]} trailing': None,
        '{"list": [{"n": 1}]}, {"list": []}': None,
        '{"list": [{"n": 1}]}]': None,
        '{"list": [{"n": 1}]': None,
        '{"list": [{"n": 1}': None,
        '{"list": [{"n": 1}], "more": [1, ': None,
        '{"list": {"n": 1}}': None,
        '[{"list": []}]': None,
        "{'list': []}": None,
        "<html></html>": None,
        "": None,
        None: None,
    }
    assert parse_json_lists(spark, expected, "n: int") == expected


def parse_json_lists(spark, bodies, fields_ddl):
    parsed = answers.read_body(f"struct<list: array<struct<{fields_ddl}>>>")
    df = spark.createDataFrame(zip(bodies), "body string")
    return dict(df.select("body", parsed["list"]).collect())


def test_read_body_nulls_mistyped_fields_and_rejects_json_injection(spark):
    # Synthetic API responses, deliberately malformed.
    expected = {
        '{"list": [{"id": "a", "min": true}]}': [("a", None, None)],
        '{"list": [{"id": {"en": "X"}}, {"id": ["x"]}, {"id": 5}]}': [
            (None, None, None)
        ]
        * 3,
        '{"list": [{"\\u0069d": 5, "min": 2}]}': [(None, 2.0, None)],
        '{"list": [{"tags": ["a\\"]", 1, null, "~"]}]}': [
            (None, None, ['a"]', None, None, "~"])
        ],
        '{"x": 1, "x": 2, "list": [{"id": "a", "id": "b", "tags": 7}]}': [
            ("b", None, None)
        ],
        '{"list": [{"id": "a"}]}],"x":[': None,
        '{"list": [{"id": "a"}]}],"x":[1': None,
        '{"list": "[{}]"}': None,
    }
    assert (
        parse_json_lists(
            spark, expected, "id: string, min: double, tags: array<string>"
        )
        == expected
    )
