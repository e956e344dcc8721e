"""Parse prices from free-form cost text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    substr,
    substring_index,
    when,
)

from gigsheet.functions.text import parse_number, remove, strip_text

# Prefixes that may precede an amount.
PRICE_MARKERS = ("$", "From")

# A tier's price token is the first match of the corresponding pattern.
ADVANCE_TOKEN = r"(?U)[^a-zA-Z\-\s]+"
DAY_OF_TOKEN = r"(?U)[^a-zA-Z\-:\s]+"


def split_doors_cost(line: Column) -> tuple[Column, Column]:
    """Split a line such as ``$15 Adv / $18 DOS / Doors at 7`` into untrimmed ``(doors, cost)``.

    A line without a slash has a null cost. Both are null for a line with more than three parts.
    """
    n_slashes = length(line) - length(remove(line, "/"))
    doors = when(n_slashes <= 2, substring_index(line, "/", -1))
    cost = when(n_slashes.isin(1, 2), substring_index(line, "/", 1))
    return doors, cost


def _extract_leading_amount(cost: Column, corrected: bool = False) -> Column:
    cleaned = remove(cost, *PRICE_MARKERS)
    return substring_index(strip_text(cleaned) if corrected else cleaned, " ", 1)


def clean_cost(cost: Column, corrected: bool = False) -> Column:
    """Parse the leading amount as a number, or return null if there is none.

    ``From $15`` leaves a leading space and therefore parses as null, unless ``corrected`` trims it.
    """
    return parse_number(_extract_leading_amount(cost, corrected))


def _extract_advance_tier(cost: Column) -> Column:
    """Return the text before the first slash, else before the first comma, else the full text.

    A delimiter is ignored if the text starts with it.
    """
    return (
        when(instr(cost, "/") > 1, substring_index(cost, "/", 1))
        .when(instr(cost, ",") > 1, substring_index(cost, ",", 1))
        .otherwise(cost)
    )


def extract_advance_cost(cost: Column) -> Column:
    """The first tier's token: ``$15`` in ``$15 adv / $18 day of``."""
    return regexp_substr(_extract_advance_tier(cost), lit(ADVANCE_TOKEN))


def extract_day_of_cost(cost: Column) -> Column:
    """The second tier's token: ``$18`` in ``$15 adv / $18 day of``. One tier serves as both."""
    advance_tier = _extract_advance_tier(cost)
    tier = when(advance_tier == cost, cost).otherwise(
        substr(cost, length(advance_tier) + 2)
    )
    return regexp_substr(tier, lit(DAY_OF_TOKEN))


def extract_show_price(cost: Column, layout: Column) -> Column:
    """Return the advance price: the first tier for tiered sites, otherwise the leading amount."""
    advance = remove(regexp_extract(_extract_advance_tier(cost), ADVANCE_TOKEN, 0), "$")
    return parse_number(
        when(layout == "tiered", advance).otherwise(_extract_leading_amount(cost))
    )
