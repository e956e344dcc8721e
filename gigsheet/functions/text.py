"""Unicode-aware trimming, case conversion and number parsing."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*)?|\.[0-9]+)"


def strip_text(text: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fold_name(text: Column) -> Column:
    """Normalise a name for comparison: trim, lowercase and convert empty strings to null."""
    return nullif(lower(strip_text(text)), lit(""))


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters, so ``AC/DC`` becomes ``Ac/Dc``.

    ``initcap`` only starts a word after a space, so a temporary space is inserted before each run.
    """
    spaced = regexp_replace(text, f"{_CASED}+", " $0")
    return regexp_replace(initcap(spaced), f" (?={_CASED})", "")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regex, otherwise null."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def parse_number(text: Column) -> Column:
    """Parse a plain decimal. Unlike a cast, this returns null for ``15d``, ``1e3`` and ``NaN``."""
    return null_unless_matches(strip_text(text), _DECIMAL).cast("double")


def parse_json_number(text: Column) -> Column:
    """Like :func:`parse_number`, but allow an exponent. Values that overflow a double are null."""
    padding = f"[{WHITE_SPACE}]*+"
    token = regexp_extract(
        text, rf"\A{padding}({_DECIMAL}(?:[eE][+-]?[0-9]+)?){padding}\z", 1
    )
    number = nullif(token, lit("")).cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def remove(text: Column, *phrases: Column | str) -> Column:
    """Remove all occurrences of each literal phrase, in the order given."""
    for phrase in phrases:
        text = replace(text, lit(phrase))
    return text
