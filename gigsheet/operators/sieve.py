"""Bloom filter joins that avoid shuffling wide rows when few of them match the lookup table.

The table's join keys are hashed into a Bloom filter of at most ``MAX_WORDS`` 64-bit words, which
is broadcast. Rows that it rejects have no match and skip the shuffle. If the table would saturate
the filter, none is built: all rows then go through the join, in one scan and with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from gigsheet.operators.joins import lookup

MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
# At this many keys per word (one per bit), the false positive rate reaches about 75%.
_BITS_PER_WORD = 64


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Add a ``_suspect`` flag that is false only if the row's key is absent from ``lookup_df``.

    ``lookup_df`` should be materialized, as it is read more than once.
    """
    n_keys = lookup_df.count()
    if n_keys > MAX_WORDS * _BITS_PER_WORD:
        n_keys = lookup_df.agg(approx_count_distinct(xxhash64(join_key))).first()[0]
        if n_keys > MAX_WORDS * _BITS_PER_WORD:
            return df.withColumn("_suspect", lit(True))
    n_words = min(MAX_WORDS, n_keys // _KEYS_PER_WORD + 1)

    def bit_mask(shift: int) -> Column:
        bit_index = shiftrightunsigned(xxhash64(join_key), shift) % 64
        return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))

    word_index = pmod(xxhash64(join_key), n_words).alias("_word")
    mask = bit_mask(52).bitwiseOR(bit_mask(58))
    bloom_filter = lookup_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.withColumn("_suspect", might_match).drop("_word", "_bits")


def sieve(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``lookup_df`` and rows that cannot."""
    flagged = flag_possible_matches(df, lookup_df, join_key)
    return flagged.filter("_suspect").drop("_suspect"), flagged.filter(
        "NOT _suspect"
    ).drop("_suspect")


def prefiltered_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Run an inner or left :func:`lookup` against a materialized table, with a Bloom prefilter.

    A left join scans ``df`` twice.
    """
    candidates, unmatched = sieve(df, lookup_df, join_key)
    joined = lookup(candidates, lookup_df, join_key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
