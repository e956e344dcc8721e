"""Joins each seed to the first occurrence of its key in the corpus.

The first occurrence represents all the others, so the number of links per key is linear rather than
quadratic. Seeds are bucketed by key. To handle skew, hot keys are detected by sampling: their first
occurrences are broadcast and their seeds are salted across all buckets. Sampling only affects where
a link is computed, never the result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, struct, xxhash64

from gigsheet.llm.arrays import Batches, groups, mix64, group_start_mask
from gigsheet.llm.buckets import choose_bucket_count, into_buckets, unpack_buckets
from gigsheet.sources.scratch import materialized

_WORD_SPAN_FIELDS = [("doc_id", "<i8"), ("start", "<i4"), ("length", "<i2")]
SEED_DTYPE = np.dtype([("key", "<i8"), *_WORD_SPAN_FIELDS])
# ``is_pair`` is true if the link's key occurs exactly twice.
LINK_DTYPE = np.dtype(
    [
        *_WORD_SPAN_FIELDS,
        ("source_id", "<i8"),
        ("source_start", "<i4"),
        ("is_pair", "?"),
    ]
)

# Caps the broadcast size at 92 MB.
MAX_HOT_KEYS = 1 << 22
# A key is hot if this many keys of the same frequency would fill a bucket.
_HOT_KEYS_PER_BUCKET = 4
# Sample one in _DOCUMENT_STRIDE documents, and one in _SEED_STRIDE of their seeds.
_DOCUMENT_STRIDE, _SEED_STRIDE = 8, 31
_MIN_HOT_KEY_SAMPLES = 16

Seeder = Callable[[Batches], Iterator[np.ndarray]]


def _seeds_to_batch(seeds: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: seeds[name].copy() for name in ("key", "doc_id", "start")}
    )


def _select_seed_rows(df: DataFrame, seeder: Seeder, selector: Callable) -> DataFrame:
    def select_seeds(batches: Batches) -> Batches:
        return (_seeds_to_batch(selector(seeds)) for seeds in seeder(batches))

    return df.mapInArrow(select_seeds, "key long, doc_id long, start int")


def _find_hot_key_seeds(df: DataFrame, seeder: Seeder) -> tuple[np.ndarray, int]:
    """Return the first seed of each hot key and an estimate of the total seed count."""
    sampled_docs = df.where(pmod(xxhash64("doc_id"), _DOCUMENT_STRIDE) == 0)
    with materialized(
        _select_seed_rows(sampled_docs, seeder, lambda seeds: seeds[::_SEED_STRIDE])
    ) as sample:
        n_sampled = sample.count()
        n_seeds = n_sampled * _DOCUMENT_STRIDE * _SEED_STRIDE
        hot_key_limit = min(
            _HOT_KEYS_PER_BUCKET * choose_bucket_count(df, n_seeds), MAX_HOT_KEYS
        )
        is_hot = count("*") >= max(_MIN_HOT_KEY_SAMPLES, n_sampled // hot_key_limit + 1)
        is_hot &= F.min("doc_id") < F.max("doc_id")
        key_stats = sample.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), is_hot.alias("is_hot")
        )
        hot_keys = key_stats.where("is_hot").toArrow()
    first_seeds = np.zeros(len(hot_keys), SEED_DTYPE)
    if len(hot_keys):
        doc_id_bounds = pd.Series(
            hot_keys["doc_id"].to_numpy(), hot_keys["key"].to_numpy()
        )
        bounds_bc = df.sparkSession.sparkContext.broadcast(doc_id_bounds)

        def filter_candidates(seeds: np.ndarray) -> np.ndarray:
            hot_idx = bounds_bc.value.index.get_indexer(seeds["key"].copy())
            return seeds[
                (hot_idx >= 0)
                & (seeds["doc_id"] <= bounds_bc.value.to_numpy()[hot_idx])
            ]

        candidate_docs = df.where(col("doc_id") <= int(doc_id_bounds.max()))
        by_key = _select_seed_rows(candidate_docs, seeder, filter_candidates).groupBy(
            "key"
        )
        first_occurrences = by_key.agg(F.min(struct("doc_id", "start")).alias("first"))
        first_occurrences = first_occurrences.select("key", "first.*").toArrow()
        for name in first_occurrences.column_names:
            first_seeds[name] = first_occurrences[name].to_numpy()
    return first_seeds, n_seeds


def _route_seeds(
    seeder: Seeder, hot: Broadcast, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield seeds with truncated keys and their bucket hashes; hot keys become ``~index``."""
    hot_keys = pd.Index(hot.value["key"].copy())
    for seeds in seeder(batches):
        hashes = seeds["key"].astype(np.uint64)
        # 40 bits are enough to distinguish keys within a bucket; alignment verifies the words.
        seeds["key"] = hashes >> np.uint64(24)
        if len(hot_keys):
            hot_idx = hot_keys.get_indexer(hashes.view(np.int64))
            [hot_rows] = np.nonzero(hot_idx >= 0)
            seeds["key"][hot_rows] = ~hot_idx[hot_rows]
            hashes[hot_rows] = mix64(
                hashes[hot_rows] + seeds["doc_id"][hot_rows].astype(np.uint64)
            )
        yield seeds, hashes


def _links(
    seeds: np.ndarray, first_seeds: np.ndarray, is_pair: np.ndarray | bool
) -> np.ndarray:
    links = np.empty(len(seeds), LINK_DTYPE)
    for name, _ in _WORD_SPAN_FIELDS:
        links[name] = seeds[name]
    links["source_id"], links["source_start"] = (
        first_seeds["doc_id"],
        first_seeds["start"],
    )
    links["is_pair"] = is_pair
    return links


def _link_by_sorting(seeds: np.ndarray) -> np.ndarray:
    keys = seeds["key"].copy()
    order = np.argsort(keys)
    is_group_start = group_start_mask(keys := keys[order])
    seeds = seeds.take(
        order[~(is_group_start & np.roll(is_group_start, -1)) & (keys >= 0)]
    )
    seeds = seeds.take(np.lexsort([seeds[name] for name in ("start", "doc_id", "key")]))
    first_idx, last_idx, group_ids = groups(group_start_mask(seeds["key"]))
    is_pair = last_idx - first_idx == 1
    is_linked = (seeds["doc_id"][first_idx] < seeds["doc_id"][last_idx])[group_ids]
    is_linked[first_idx[is_pair]] = False
    return _links(seeds, seeds.take(first_idx[group_ids]), is_pair[group_ids]).compress(
        is_linked
    )


def _link_buckets(
    hot: Broadcast, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for seeds in unpack_buckets(batches, SEED_DTYPE):
        hot_seeds = seeds.compress(seeds["key"] < 0)
        for links in (
            _link_by_sorting(seeds),
            _links(hot_seeds, hot.value[~hot_seeds["key"]], False),
        ):
            yield links, mix64(links["doc_id"].astype(np.uint64))


def link_seeds(df: DataFrame, seeder: Seeder) -> DataFrame:
    """Link the seeds of ``df`` and return blocks of ``LINK_DTYPE`` records, bucketed by document.

    Input rows must have a ``doc_id``. Every occurrence of a key shared by multiple documents gets
    a link. The first occurrence links to itself, unless the key occurs exactly twice.
    """
    first_seeds, n_seeds = _find_hot_key_seeds(df, seeder)
    hot = df.sparkSession.sparkContext.broadcast(first_seeds)
    seeds = into_buckets(df, partial(_route_seeds, seeder, hot), SEED_DTYPE, n_seeds)
    return into_buckets(seeds, partial(_link_buckets, hot), LINK_DTYPE, n_seeds)
