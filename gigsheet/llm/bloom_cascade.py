"""Bloom filter cascade: a column expression for exact membership tests over a known key universe.

The first level contains the listed keys. The second contains the first level's false positives
from the universe, the third contains the listed keys that pass the second, and so on until a level
has no false positives. A key is listed if it passes an odd number of consecutive levels, starting
from the first.

The cascade's size is linear in the list size and only logarithmic in the universe size. It is
built and probed using only DataFrame operations.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from gigsheet.sources.scratch import scratch_tables

# For a universe of a trillion keys, the cascade for a list of this size takes about 8 MB.
MAX_LISTED_KEYS = 2_000_000
_LATER_ERROR_RATE = 1 / 32


class BloomLevel(NamedTuple):
    """One Bloom filter. ``depth`` salts its hashes, making false positives independent by level."""

    depth: int
    n_hashes: int
    words: list[int]

    def probes(self) -> Column:
        """Return the hash function indices as an array column."""
        return sequence(lit(1), lit(self.n_hashes))

    def locate(self, key: Column, probe: Column) -> tuple[Column, Column]:
        """Return the word index and bit offset of ``key`` for hash function ``probe``."""
        digest = xxhash64(lit(self.depth), probe, key)
        word = pmod(digest, len(self.words))
        bit = shiftrightunsigned(digest, 58)
        return word.cast("int"), bit.cast("int")

    def passes(self, key: Column) -> Column:
        """Check whether all of the key's bits are set."""
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_set(probe: Column) -> Column:
            word, bit = self.locate(key, probe)
            return bit_get(get(words, word), bit) == 1

        return forall(self.probes(), is_set)


def _build_level(
    depth: int, keys_df: DataFrame, n_keys: int, error_rate: float
) -> BloomLevel:
    n_hashes = math.ceil(-math.log2(error_rate))
    level = BloomLevel(
        depth, n_hashes, [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
    )
    word, bit = level.locate(col("key"), col("probe"))
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    probes_df = keys_df.select("key", explode(level.probes()).alias("probe"))
    for index, bits in probes_df.groupBy(word).agg(bit_or(mask)).collect():
        level.words[index] = bits
    return level


def build_cascade(listed_df: DataFrame, universe_df: DataFrame) -> list[BloomLevel]:
    """Build a cascade that separates the ``key`` values of a list from the rest of the universe.

    ``listed_df`` should be materialised. ``universe_df`` may contain duplicate keys. It is scanned
    twice, and only keys that pass the first level are shuffled. Raises ``ValueError`` if the list
    has more than ``MAX_LISTED_KEYS`` keys.
    """
    n_keys = listed_df.count()
    if n_keys > MAX_LISTED_KEYS:
        raise ValueError(f"{n_keys} keys are too many to send to every task")
    if not n_keys:
        return []
    # This error rate keeps the first level's expected false positives within the list size.
    n_universe = universe_df.agg(approx_count_distinct("key")).first()[0]
    levels = [_build_level(0, listed_df, n_keys, min(0.5, n_keys / max(n_universe, 1)))]
    with scratch_tables() as materialise:
        candidates_df = (
            universe_df.filter(levels[0].passes(col("key"))).select("key").distinct()
        )
        encoded_df, false_pos_df = listed_df, materialise(
            candidates_df.join(listed_df, "key", "left_anti")
        )
        while n_keys := false_pos_df.count():
            levels.append(
                _build_level(len(levels), false_pos_df, n_keys, _LATER_ERROR_RATE)
            )
            encoded_df, false_pos_df = false_pos_df, materialise(
                encoded_df.filter(levels[-1].passes(col("key")))
            )
    return levels


def is_listed(levels: list[BloomLevel], key: Column) -> Column:
    """Check whether a key is listed. The result is exact only for keys in the universe."""
    is_member = lit(False)
    for level in reversed(levels):
        is_member = level.passes(key) & ~is_member
    return is_member
