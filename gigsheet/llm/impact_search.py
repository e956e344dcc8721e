"""Exact top-k inner product search over a materialized table of impact-ordered indexes.

Rows are sharded by vector norm, and each shard is indexed once. Every query first searches the
shard with the largest norms. Its k-th score there is the pruning threshold for all other shards:
the query exits a shard as soon as the remaining rows provably score below the threshold, or skips
the shard if its norms are too small.

Each task searches a few shards for one group of queries, raising the thresholds after each shard.
Neither side is broadcast, and per-task memory does not grow with the table.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    ifnull,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gigsheet.llm.arrays import Batches
from gigsheet.llm.impact_index import ImpactIndex
from gigsheet.llm.vectors import LONG_MAX, to_integer_vectors
from gigsheet.operators.grouping import top_k
from gigsheet.sources.scratch import materialize

_QUERY_BATCH_SIZE = 256
_MAX_SHARDS_PER_TASK = 16
_QUERY_KEY_COLUMNS = ["query_id", "variant"]

_SearchFunction = Callable[[pa.Table, pa.Table], Iterator[tuple[int, int, int]]]


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Zero-pad or truncate the vectors to ``width``, which defaults to the largest dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, mapping each component x of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other
    columns are ignored.
    """
    return to_integer_vectors(embeddings, scale).filter(isnotnull("vec_id"))


def _index_shard(batches: Batches) -> Batches:
    if non_empty_batches := list(filter(len, batches)):
        rows = pa.Table.from_batches(non_empty_batches)
        index = ImpactIndex.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
        )
        yield pa.record_batch(
            {"longest": [index.lengths.max()], "index": [index.to_bytes()]}
        )


def build_index(vectors: DataFrame, *, shard_rows: int = 8192) -> DataFrame:
    """Materialize a reusable ``(longest, index, shard)`` table from the output of :func:`quantise`."""
    n_shards = vectors.count() // shard_rows + 1
    # Salt duplicate rows with an offset so that a heavily repeated row can span several shards.
    counts = vectors.groupBy("vec_id", "vector").count()
    counts = counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {shard_rows:d})) AS first"
    )
    rows = counts.selectExpr(
        "*", f"explode(sequence(1, least(count - first, {shard_rows:d})))"
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    shards = rows.repartitionByRange(
        n_shards, squared_norm, xxhash64("vec_id", "vector", "first")
    )
    indexed = shards["vec_id", "vector"].mapInArrow(
        _index_shard, "longest double, index binary"
    )
    return materialize(indexed.withColumn("shard", spark_partition_id()))


def _search_shards(
    k: int, postings_read: Accumulator | None, shards: pa.Table, group: pa.Table
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query index, vec_id, score)`` for each shard's top rows that meet the threshold."""
    query_ids = group["query_id"].to_numpy()
    thresholds = group["floor"].to_numpy()
    # A score clamped to the lower limit cannot be used to prune the rows that tie with it.
    top_scores = np.repeat(
        np.where(thresholds > -LONG_MAX, thresholds, -np.inf)[:, None], k, axis=1
    )
    for serialized_index in shards.sort_by([("longest", "descending")])["index"]:
        index = ImpactIndex.from_bytes(serialized_index.as_py())
        for start in range(0, len(group), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            queries = _to_padded_matrix(group["vector"][batch], index.vectors.shape[1])
            candidates = index.possible_members(
                query_ids[batch], queries, k, top_scores[batch, 0]
            )
            for i, rows, n_read in candidates:
                ids, scores = index.rescore(queries[i], rows, k)
                query_top_k = top_scores[start + i]
                query_top_k[:] = np.sort(
                    np.append(query_top_k, scores[scores > -LONG_MAX])
                )[-k:]
                yield from (
                    (start + i, *hit)
                    for hit in zip(ids, scores[scores >= query_top_k[0]])
                )
                if postings_read is not None:
                    postings_read.add(n_read)


def _search_tile(
    search_fn: _SearchFunction, shards: pa.Table, group: pa.Table
) -> pa.Table:
    query_indices, ids, scores = np.fromiter(
        search_fn(shards, group), (np.int64, 3)
    ).T.copy()
    hits = group.select(_QUERY_KEY_COLUMNS).take(query_indices)
    return hits.append_column("vec_id", [ids]).append_column("score", [scores])


def _run_tiled_search(
    shards: DataFrame,
    n_shard_groups: int,
    queries: DataFrame,
    n_query_groups: int,
    search_fn: _SearchFunction,
) -> DataFrame:
    """Search every tile, a (shard group, query group) pair, and return the hits."""

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n - 1)))

    def partition_by_tile(
        df: DataFrame, shard_group: Column, query_group: Column
    ) -> DataFrame:
        assigned = df.select(
            "*", shard_group.alias("stack"), query_group.alias("group")
        )
        tiles = assigned.withColumn(
            "tile", col("stack").cast("long") * n_query_groups + col("group")
        )
        # Tiles are small but compute-heavy, so Spark must not coalesce them into one task.
        return tiles.repartition(
            min(2 * n_shard_groups * n_query_groups, 1 << 17), "tile"
        )

    shard_tiles = partition_by_tile(
        shards, col("shard") % n_shard_groups, explode_range(n_query_groups)
    ).groupBy("tile")
    query_tiles = partition_by_tile(
        queries, explode_range(n_shard_groups), pmod("variant", n_query_groups)
    ).groupBy("tile")
    return shard_tiles.cogroup(query_tiles).applyInArrow(
        lambda shard_group, query_group: _search_tile(
            search_fn, shard_group, query_group
        ),
        "query_id long, variant long, vec_id long, score long",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    group_rows: int = 1 << 15,
    postings_read: Accumulator | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top k vectors, or all if fewer.

    ``queries`` must be in the format returned by :func:`quantise`. A query never matches a row with
    its own id, and ties are broken by the smaller id. Duplicate vectors are separate candidates,
    whereas duplicate queries are deduplicated. Shorter vectors are zero-padded, and scores are
    clamped to the 64-bit range. Other columns are ignored. If either input is empty, so is the
    result.
    """
    query_hash = xxhash64("query_id", "vector").alias("variant")
    queries = queries.select(col("vec_id").alias("query_id"), "vector").distinct()
    queries = materialize(queries.select("*", query_hash))
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_queries = queries.count()
    n_shards, top_shard = index.agg(count("*"), F.max("shard")).first()
    search_fn = partial(_search_shards, k, postings_read)
    order = [desc("score"), "vec_id"]

    def find_hits(
        shards: DataFrame, n_shard_groups: int, bounded_queries: DataFrame
    ) -> DataFrame:
        min_query_groups = min(
            -(-n_cores // n_shard_groups), n_queries // _QUERY_BATCH_SIZE
        )
        n_query_groups = max(n_queries // group_rows + 1, min_query_groups)
        return _run_tiled_search(
            shards, n_shard_groups, bounded_queries, n_query_groups, search_fn
        )

    is_top_shard = col("shard") == lit(top_shard)
    no_threshold = lit(-LONG_MAX)
    hits = find_hits(
        index.filter(is_top_shard), 1, queries.withColumn("floor", no_threshold)
    )
    top_hits = materialize(top_k(hits, _QUERY_KEY_COLUMNS, order, k))
    if n_shards > 1:
        bounded_queries = queries.join(
            top_hits.filter(col("rank") == k), _QUERY_KEY_COLUMNS, "left"
        )
        bounded_queries = bounded_queries.select(
            *queries.columns, ifnull("score", no_threshold).alias("floor")
        )
        n_shard_groups = max(
            min(n_shards, n_cores), -(-n_shards // _MAX_SHARDS_PER_TASK)
        )
        hits = find_hits(
            index.filter(~is_top_shard), n_shard_groups, materialize(bounded_queries)
        )
        top_hits = top_k(
            top_hits.drop("rank").union(hits), _QUERY_KEY_COLUMNS, order, k
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, *, tile_rows: int = 8192
) -> DataFrame:
    """Build a single-use index of ``vectors`` and query it with :func:`search_index`."""
    index = build_index(vectors, shard_rows=tile_rows)
    return search_index(index, queries, k, group_rows=4 * tile_rows)
