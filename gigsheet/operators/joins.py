"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gigsheet.sources.scratch import materialize

TILE_ROWS = 500
_TILES_PER_TASK = 400


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has few rows per key.

    Spark broadcasts the table if its runtime size allows, and otherwise splits hot keys across
    tasks. However, it skips this skew optimization when the join shares its shuffle with an
    upstream or downstream aggregation on the same key, which is the usual case. Adding a hash of
    the key to the join keys forces a separate shuffle for the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(xxhash64(lit(",".join(table.columns))), *keys).alias("_route")
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for keys with many rows on both sides. Each side is read twice.

    Such a key can be too small in bytes for Spark to detect skew, yet produce most of the output.
    Its rows are salted into buckets of about ``tile_rows`` per side, and each pair of left and
    right buckets (a tile) gets its own join key.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*on).agg(ceil(count("*") / tile_rows).alias(output_col))

    tiles_per_key = col("_left_band") * col("_right_band")
    bucket_counts = count_buckets(left, "_left_band").join(
        count_buckets(right, "_right_band"), list(on)
    )
    hot_keys = materialize(bucket_counts.filter(tiles_per_key > 1))
    n_tiles = hot_keys.agg(F.sum(tiles_per_key)).first()[0]
    if not n_tiles:
        return lookup(left, right, on, "inner")

    # Set the partition count explicitly, or AQE would coalesce partitions based on input size.
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, n_tiles // _TILES_PER_TASK)
    tile_keys = [*on, "_left_band", "_right_band"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(name, lit(1)) for name in (salt_col, replica_col)
        )
        salted = lookup(df, hot_keys, on).select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_salts).alias(salt_col),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_col),
        )
        return salted.repartition(n_partitions, *tile_keys)

    return (
        add_salt(left, "_left_band", "_right_band")
        .join(add_salt(right, "_right_band", "_left_band"), tile_keys)
        .drop("_left_band", "_right_band")
    )
