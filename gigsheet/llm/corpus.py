"""Helpers for reading corpus tables and joining operator results back to the original rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from gigsheet.sources.folders import Folder

_REPARTITION_SIZE_RANGE = range(1 << 20, 1 << 28)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if a few small files would leave most cores idle."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) <= parallelism
        and Folder(spark, path).size() in _REPARTITION_SIZE_RANGE
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and a hash of ``text``.

    The key distinguishes documents with null or duplicate IDs. Duplicate rows share a key.
    """
    digest = xxhash64(col("text").cast("string")).alias("digest")
    return struct(col("doc_id").cast("long").alias("doc_id"), digest).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, with all columns in the ``row`` struct; expand with ``select("row.*")``."""
    return docs.select(row_key(), struct("*").alias("row"))
