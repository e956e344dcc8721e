"""Predicates and transformations for an artist's genre and related-artist arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat_ws,
    instr,
    when,
)

TOP_RELATED = 5


def genre_text(genres: Column) -> Column:
    """Concatenate genres into a searchable string, which is empty if there are none."""
    return concat_ws(" ", genres)


def has_genre(genres: Column, word: str) -> Column:
    """Check for a case-sensitive substring match, so ``cobalt jazz`` matches ``alt``."""
    return genre_text(genres).contains(word)


def has_genre_after_start(genres: Column, word: str) -> Column:
    """Like :func:`has_genre`, but return false if the first genre starts with ``word``."""
    return instr(genre_text(genres), word) > 1


def genre_set(genres: Column) -> Column:
    """Return the distinct non-null genres, or an empty array (never null) if there are none."""
    return coalesce(array_distinct(array_compact(genres)), array())


def top_related(related: Column, corrected: bool = False) -> Column:
    """Return the top five related artists. Shorter arrays become empty unless ``corrected``."""
    if corrected:
        return F.slice(related, 1, TOP_RELATED)
    has_enough = array_size(related) >= TOP_RELATED
    return F.slice(related, 1, when(has_enough, TOP_RELATED).otherwise(0))
