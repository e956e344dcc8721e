import random

import pytest
from pyspark.sql.functions import col

from gigsheet.llm import bloom_cascade
from gigsheet.llm.bloom_cascade import build_cascade, is_listed
from gigsheet.llm.queries import URL_RULES
from gigsheet.llm.url_rules import classify_urls, parse_rules
from tests.llm.samples import with_colliding_columns
from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted_rows

LONG_HOST = "a." * 5000 + "net"
LONG_PATH = "/fr/" + "x/" * 5000
CASES = [
    (
        "http://WWW.Example.com/en/a?q#f",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://blog.example.com/en/",
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "unlisted"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "unlisted"),
    ("x://net/es/\n?y://com/", "net", "/es/\n", "net/es/", "block"),
    ("://É.NET/es", "É.net", "/es", None, "unlisted"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/fr/", "block"),
    *((url, "", "", None, "unlisted") for url in (None, "", "example.com/en/")),
]


def pages(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def test_classifies_edge_case_urls_without_join_or_python_udf(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = pages(spark, [(i, case[0]) for i, case in cases])
    result_df = classify_urls(
        pages_df, parse_rules(spark, URL_RULES), default="unlisted"
    )
    assert_same_rows(result_df.collect(), [(i, *case[1:]) for i, case in cases])
    assert not any(
        operator in get_final_plan(result_df)
        for operator in ("Join", "Exchange", "Python", "Arrow")
    )


@pytest.mark.parametrize("limit", [bloom_cascade.MAX_LISTED_KEYS, 10])
def test_large_rule_set_matches_brute_force_below_and_above_size_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(bloom_cascade, "MAX_LISTED_KEYS", limit)
    rng = random.Random(0)

    def sample_host_and_path(max_length):
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_length)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_length)))[
                : rng.randint(0, max_length + 1)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *sample_host_and_path(3)) for _ in range(150)
    ]
    url_parts = [sample_host_and_path(4) for _ in range(3000)]
    expected = []
    for i, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((i, host, path, rule, verdict))

    invalid_rules = [("block", None, "/"), (None, "a", "/"), ("maybe", "a", None)]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "verdict string, host string, path string"
    )
    pages_df = pages(
        spark, [(i, f"http://{host}{path}") for i, (host, path) in enumerate(url_parts)]
    )
    assert_same_rows(classify_urls(pages_df, rules_df).collect(), expected)


def test_later_cascade_levels_remove_false_positives(spark):
    all_keys_df = spark.range(60_000).select(col("id").alias("key"))
    key = col("key")
    levels = build_cascade(all_keys_df.filter(key % 30 == 0), all_keys_df)
    assert (
        len(levels) >= 3 and sum(len(level.words) for level in levels) * 64 < 20 * 2000
    )
    assert all_keys_df.filter(is_listed(levels[:1], key)).count() > 2000
    assert all_keys_df.filter(is_listed(levels, key) != (key % 30 == 0)).count() == 0


def test_empty_pages_and_empty_rules(spark):
    assert (
        classify_urls(pages(spark, []), parse_rules(spark, URL_RULES)).collect() == []
    )
    result_df = classify_urls(
        pages(spark, [(1, "http://a.com/")]), parse_rules(spark, [])
    )
    assert collect_sorted_rows(result_df) == [(1, "a.com", "/", None, "allow")]
