"""Projection helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Spark pushes a filter below ``withColumn`` by inlining the column's expression into it. It
    cannot push one below a generator, so the columns are generated from a one-element array.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
