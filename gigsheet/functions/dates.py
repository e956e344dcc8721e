"""Parse yearless dates from venue sites and ISO dates from the ticket API."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    dayname,
    find_in_set,
    floor,
    lit,
    lower,
    octet_length,
    regexp_extract,
    substring,
    when,
)

from gigsheet.functions.text import null_unless_matches, remove

DEFAULT_YEAR = 2023

_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"
_SHORT_MONTHS = ",".join(month[:3] for month in _MONTHS.split(","))
_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_INSTANT = _ISO_DATE + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


class _DateParts(NamedTuple):
    weekday: Column
    month: Column
    day: Column


def _take_parts(text: Column, separator: Column, count: int) -> Column:
    """Return the first ``count`` delimited parts, counting from the end if it is negative."""
    return call_function("substring_index", text, separator, lit(count))


def month_day_slices(text: Column) -> tuple[Column, Column]:
    """Return a tiered date's untrimmed ``(month, weekday)``.

    For example, ``Fri, Jan 13`` gives `` Jan`` and ``Fri``.
    """
    return substring(text, 5, 4), substring(text, 1, 3)


def _extract_date_parts(text: Column, layout: Column, corrected: bool) -> _DateParts:
    """Extract the raw weekday, month and day. The first two are null on a layout mismatch."""
    is_listview, is_tiered, is_grid = (
        layout == name for name in ("listview", "tiered", "grid")
    )
    compact_text = remove(text, " ")
    listview_day = substring(compact_text, 4, 2)
    if corrected:
        listview_day = regexp_extract(compact_text, r"(?s)\A...([0-9]*)", 1)
    month_slice, weekday_slice = month_day_slices(text)

    separator = when(is_grid, "\n").otherwise(" ")
    first = _take_parts(text, separator, 1)
    last = _take_parts(text, separator, -1)
    middle = _take_parts(_take_parts(text, separator, 2), separator, -1)
    has_three_parts = layout.isin("feed", "schedule", "grid") & (
        octet_length(text) - octet_length(remove(text, separator)) == 2
    )
    return _DateParts(
        weekday=when(is_listview, substring(compact_text, 1, 3))
        .when(is_tiered, weekday_slice)
        .when(
            has_three_parts,
            when(layout == "schedule", first.substr(1, 2)).otherwise(first),
        ),
        month=when(is_listview, substring(compact_text, -3, 3))
        .when(is_tiered, remove(month_slice, " "))
        .when(has_three_parts, when(is_grid, last).otherwise(middle)),
        day=when(is_listview, listview_day).when(is_grid, middle).otherwise(last),
    )


def parse_date_and_weekday(
    text: Column, layout: Column, year: int = DEFAULT_YEAR, corrected: bool = False
) -> tuple[Column, Column]:
    """Parse the day and month as a date in ``year``, and return it with the raw weekday.

    Unparseable and invalid dates are null. ``corrected`` also parses single-digit listview days
    and derives the weekday from the date, so ``Tu`` and ``TUE,`` both become ``Tue``.
    """
    parts = _extract_date_parts(text, layout, corrected)
    month_names = when(layout == "schedule", _MONTHS).otherwise(_SHORT_MONTHS)
    month = find_in_set(lower(parts.month), month_names)
    day = null_unless_matches(parts.day, "[0-9]{1,2}")
    date = concat(lit(f"{year:04d}-"), month, lit("-"), day).try_cast("date")
    return date, dayname(date) if corrected else parts.weekday


def next_occurrence(date: Column, not_before: Column) -> Column:
    """Return the earliest date on or after ``not_before`` with the month and day of ``date``."""
    month_offset = 12 * (F.year(not_before) - F.year(date))
    same_year = add_months(date, month_offset)
    return when(same_year >= not_before, same_year).otherwise(
        add_months(date, month_offset + 12)
    )


def iso_date(text: Column) -> Column:
    """Parse a date such as ``2023-01-13``. Other formats return null."""
    return null_unless_matches(text, _ISO_DATE).try_cast("date")


def iso_instant(text: Column) -> Column:
    """``2023-01-13T20:00:00Z`` as a UTC timestamp without a zone; anything else is null."""
    return null_unless_matches(text, _ISO_INSTANT).try_cast("timestamp_ntz")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the hours from start to end, rounded down, regardless of the session time zone."""
    return floor((end - start).cast("decimal(20,6)") / 3600).cast("bigint")
