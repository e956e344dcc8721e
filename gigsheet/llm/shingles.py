"""Converts documents to sets of hashed word shingles and computes their compact signatures."""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2

from gigsheet.llm.arrays import Batches, chunks, mix64, lengths_to_offsets, stack_rows
from gigsheet.llm.words import TokenizedTexts, hash_ngrams

# Number of hash buckets for document frequencies. Each takes one byte in the broadcast table.
FREQUENCY_SLOTS = 1 << 23
_CHUNKS_PER_GROUP = 8
_LONG_WORD_LENGTH = 10


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    Shingles of long words get the smallest hashes, as they tend to be the rarest in any corpus.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    cum_deficit = lengths_to_offsets(np.maximum(_LONG_WORD_LENGTH - words.lengths(), 0))
    length_penalty = (
        (cum_deficit[width:] - cum_deficit[:-width]) * 64 // (_LONG_WORD_LENGTH * width)
    )
    ngrams = length_penalty.view(np.uint64) << np.uint64(58) | hash_ngrams(
        hashes, width
    ) >> np.uint64(6)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield hash_ngrams(hashes[start:end], max(1, end - start))
            continue
        sorted_ngrams = np.sort(ngrams[start : end - width + 1])
        is_first = np.ones(len(sorted_ngrams), bool)
        np.not_equal(sorted_ngrams[1:], sorted_ngrams[:-1], out=is_first[1:])
        yield sorted_ngrams[is_first]


def _frequency_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (FREQUENCY_SLOTS - 1)


def _estimate_log_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Return, per hash bucket, the rounded log2 count of duplicate shingles seen within tasks.

    An estimate is enough because any shingle ordering produces the same matches. This one sorts
    rare shingles first, which makes the prefix filter selective, and avoids shuffling the shingles.
    """

    def count_duplicates(batches: Batches) -> Batches:
        arrays = (
            np.concatenate([*shingle_sets(chunk["text"], width)])
            for chunk in chunks(batches)
        )
        while group := list(islice(arrays, _CHUNKS_PER_GROUP)):
            shingles = np.sort(np.concatenate(group))
            duplicates = shingles[1:][shingles[1:] == shingles[:-1]]
            yield pa.record_batch(
                [*np.unique(_frequency_slots(duplicates), return_counts=True)],
                ["slot", "n"],
            )

    counts = docs.select("text").mapInArrow(count_duplicates, "slot long, n long")
    level = (log2(F.sum("n")) + 1).cast("byte").alias("level")
    table = counts.groupBy(col("slot").cast("int").alias("slot")).agg(level).toArrow()
    levels = np.zeros(FREQUENCY_SLOTS, np.uint8)
    levels[table["slot"].to_numpy()] = table["level"].to_numpy()
    return levels


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    n_bits = max(64, 2 << len(shingles).bit_length())
    counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _compute_batch_signatures(
    levels: Broadcast, width: int, threshold: Fraction, n_orders: int, batches: Batches
) -> Batches:
    # The first salt is 1, which preserves the original hash order.
    salts = mix64(np.arange(n_orders, dtype=np.uint64))[:, None] | np.uint64(1)
    for chunk in chunks(batches):
        sets, prefixes = list(shingle_sets(chunk["text"], width)), []
        for shingles in sets:
            # Every ordering sorts by ascending frequency and breaks ties with its own salted hash.
            frequency_bits = levels.value[_frequency_slots(shingles)].astype(
                np.uint64
            ) << np.uint64(56)
            ranks = frequency_bits | (shingles * salts) >> np.uint64(8)
            prefix_length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
            if prefix_length < len(shingles):
                ranks = np.partition(ranks, prefix_length)[:, :prefix_length]
            prefixes.append(np.sort(ranks).view(np.int64))
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": [len(shingles) for shingles in sets],
                "set_id": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "parities": stack_rows([_parity_bitmap(shingles) for shingles in sets]),
                "prefix": stack_rows([p[0] for p in prefixes]),
                "other_prefixes": stack_rows(
                    [p[1:].ravel().astype(np.int32) for p in prefixes]
                ),
            }
        )


def compute_signatures(
    docs: DataFrame, width: int, threshold: Fraction, n_orders: int
) -> DataFrame:
    """Compute the shingle set size, digest, parity bitmap and prefixes of each ``(key, text)`` row.

    Under any global ordering, two sets that meet the similarity threshold share a shingle in their
    prefixes. ``prefix`` uses the first ordering; ``other_prefixes`` concatenates the rest.
    """
    levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(docs, width)
    )
    return docs.mapInArrow(
        partial(_compute_batch_signatures, levels, width, threshold, n_orders),
        f"""key {docs.schema["key"].dataType.simpleString()}, size long, set_id binary,
        parities array<long>, prefix array<long>, other_prefixes array<int>""",
    )
