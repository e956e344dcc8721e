"""Normalise headliner and opener text into artist names for lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    ifnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)

from gigsheet.functions.text import remove, strip_text, title_case

# Promotional phrases that feed sites add to names. The residency suffix follows the venue name.
RESIDENCY_SUFFIX = " Residency"
HEADLINER_PHRASES = ("(FINAL SHOW)",)
OPENER_PHRASES = ("✰ ✰ ✰ More info", "More info")

# Characters removed from feed names, and separators at which grid names are truncated.
SYMBOL_PATTERN = r"(?U)[^a-zA-Z\d\s:]"
TITLE_SEPARATORS = ":|–"


def clean_name(text: Column, *phrases: Column | str, corrected: bool = False) -> Column:
    """Remove symbols, the given phrases, trailing whitespace and any subtitle after a colon.

    By default symbols are removed first, so a phrase containing one never matches. ``corrected``
    removes the phrases first and trims the result.
    """
    if corrected:
        cleaned = regexp_replace(remove(text, *phrases), SYMBOL_PATTERN, "")
    else:
        cleaned = remove(regexp_replace(text, SYMBOL_PATTERN, ""), *phrases)
    name = regexp_replace(rtrim(cleaned, lit(" \t")), r"(?s)\A([^:]++):.*", "$1")
    return strip_text(name) if corrected else name


def truncate_at_separator(text: Column, corrected: bool = False) -> Column:
    """Return the text before the first title separator, trimmed only if ``corrected``."""
    prefix = regexp_extract(text, f"[^{TITLE_SEPARATORS}]*", 0)
    return strip_text(prefix) if corrected else prefix


def clean_headliner(
    text: Column, layout: Column, venue: Column, corrected: bool = False
) -> Column:
    """Clean the headliner name according to the site layout.

    The residency phrase is not removed if ``venue`` is null.
    """
    residency = ifnull(concat(venue, lit(RESIDENCY_SUFFIX)), lit(""))
    feed_name = clean_name(text, residency, *HEADLINER_PHRASES, corrected=corrected)
    title = when(layout == "grid", truncate_at_separator(text, corrected)).otherwise(
        text
    )
    return (
        when(layout == "feed", feed_name)
        .when(layout.isin("grid", "schedule"), title_case(title))
        .otherwise(text)
    )


def clean_openers(text: Column, layout: Column, corrected: bool = False) -> Column:
    """Clean the opener text for feed sites, the only layout that adds promotional text to it."""
    cleaned = clean_name(text, *OPENER_PHRASES, corrected=corrected)
    return when(layout == "feed", cleaned).otherwise(text)


def split_lineup(openers: Column, headliner: Column) -> Column:
    """Return the distinct lowercase support acts in billing order, excluding the headliner."""
    cleaned = regexp_replace(
        remove(lower(openers), "✰", "more info"), r"\A(?:with|w/) ", ""
    )
    acts = transform(split(cleaned, r",| \+ | / "), strip_text)
    return array_except(acts, array(lit(""), headliner))
