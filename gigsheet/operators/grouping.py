"""Per-key deduplication and top-k. Map-side reduction keeps the shuffle small for hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

_NUM_SALTS = 256


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately, rather than as one struct, so Spark can prune unused columns.
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def latest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the latest row for each key. Rows that tie on ``order`` must be exact duplicates."""
    return _select_row_per_key(df, keys, order, max_by)


def earliest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the earliest row for each key. Rows that tie on ``order`` must be exact duplicates."""
    return _select_row_per_key(df, keys, order, min_by)


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, with a 1-based ``rank`` column."""

    def filter_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    # Up to this threshold, Spark already drops rows outside the top k before the shuffle.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(df, *keys, pmod(xxhash64(*df.columns), _NUM_SALTS))
    return filter_top_k(df, *keys)
