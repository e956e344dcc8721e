"""Test the HTML parsing rules on synthetic and deliberately malformed markup."""

import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gigsheet.operators.cards import (
    CardSpec,
    Field,
    extract_cards,
    read_cards,
    collect_selectors,
    text_field,
)
from gigsheet.operators.markup import Page, Selector, make_tag_parser
from tests.support import html_tree

FRAGMENTS = [
    *(
        "<div>",
        "<div class='a'>",
        '<DIV CLASS="a  b">',
        "<div class='b a'>",
        "<div id=main>",
    ),
    *(
        "</div>",
        "</DIV >",
        "<p>",
        "</p>",
        "<span class>",
        "<span class=a>",
        "</span>",
        "</em>",
    ),
    *(
        "<a href='/x?a=1&amp;b=2' title='a > b'>",
        "<a>",
        "</a>",
        "<br>",
        "<br/>",
        "<p/>",
    ),
    *(
        "<!-- <div class=a> -->",
        "<script>x = '</div>' < 1</script>",
        "<style>a>b{}</style>",
    ),
    *("<img src=x>", "<!DOCTYPE html>"),
    *("text", " ", "\n  ", "&nbsp;", "&lt;p&gt;", "&#8211;", "é", ">"),
]
FIELDS = {
    "text": Field(),
    "bare": text_field("span", ""),
    "nested": Field((Selector("p"), Selector("span", "a"))),
    "link": Field((Selector("a"),), "href"),
}
SPECS = [
    CardSpec(Selector("div", "a"), FIELDS),
    CardSpec(Selector("div", "a b"), FIELDS),
    CardSpec(Selector("div p"), FIELDS, scope=Selector(id="main")),
]


def cards(html, spec):
    return read_cards(Page(html, make_tag_parser(collect_selectors(spec))), spec)


def extract_texts(html, *selector):
    return [
        card["text"]
        for card in cards(html, CardSpec(Selector(*selector), {"text": Field()}))
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60),
    st.sampled_from(SPECS),
)
def test_cards_match_standard_parser_reference(fragments, spec):
    html = "".join(fragments)
    assert cards(html, spec) == html_tree.cards(html, spec)


def test_single_class_matches_by_membership_and_multiple_classes_match_exactly():
    html = '<p class="a b">1</p><p class="b a">2</p><p class="a b c">3</p><p class="">4</p><p>5</p>'
    assert extract_texts(html, "p", "a") == ["1", "2", "3"]
    assert extract_texts(html, "p", "a b") == ["1"]
    assert extract_texts(html, "p", "") == ["4", "5"]


def test_elements_close_only_at_end_tag_or_end_of_input():
    assert extract_texts("<div><p>a</em><p>b</div>c<p>d<b cla", "p") == [
        "ab",
        "b",
        "d<b cla",
    ]


@pytest.mark.parametrize(
    "tag", ["<b", "</b", "<a title='x > y", '<a href="x>', "<script src"]
)
def test_truncated_tag_is_text_but_truncated_script_or_comment_is_dropped(tag):
    assert extract_texts(f"<p>a {tag}", "p") == [f"a {tag}"]
    assert (
        extract_texts(f"<p>a<script>{tag}", "p")
        == extract_texts(f"<p>a<!-- {tag}", "p")
        == ["a"]
    )


def test_collapses_indentation_and_preserves_other_text():
    html = "<p>\n  <b>Fri</b>\n\n  <b>6</b>  <b>a  < b &amp; c</b>&nbsp;</p>"
    assert extract_texts(html, "p") == ["Fri\n6 a  < b & c"]


def test_tolerates_oversized_entities_and_invalid_utf8(spark):
    assert extract_texts(f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "p") == [
        "A\N{REPLACEMENT CHARACTER}"
    ]
    html = lit("<p>Café".encode("latin-1")).cast("string")
    cards_df = spark.range(1).select(
        extract_cards(html, CardSpec(Selector("p"), {"text": Field()}))
    )
    assert cards_df.first()[0] == [("Caf\N{REPLACEMENT CHARACTER}",)]


@pytest.mark.parametrize(
    "piece", ["<a ", "<p></em>", "<!--", "<script>", '<a b="', "<"]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    extract_texts(piece * 200_000, "div")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "markup", ["<script>{}</script>", "<!--{}-->", "<img src='{}'>", "<a{}>"]
)
def test_long_markup_is_not_retained_in_memory_between_pages(markup):
    parse_tag = make_tag_parser([Selector("p")])
    tracemalloc.start()
    for page_index in range(200):
        Page(markup.format(f"{page_index:060000}"), parse_tag)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 1_000_000
