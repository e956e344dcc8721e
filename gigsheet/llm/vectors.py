"""Converts embeddings to integer vectors so sums and distances do not depend on execution order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, least, lit, transform

LONG_MAX = (1 << 63) - 1
WIDE_INTEGER = "decimal(38,0)"


def to_integer_vectors(
    embeddings: DataFrame, scale: int, *extra_cols: str
) -> DataFrame:
    """Return ``(vec_id, vector, *extra_cols)``, mapping each ``embedding`` x to ``floor(scale * x)``.

    Rows whose embedding is null or has a null or non-finite component are dropped. Components are
    clamped to the signed 64-bit range.
    """
    values = col("embedding").cast("array<double>")
    vector = transform(values, lambda x: floor(scale * x))
    valid_df = embeddings.filter(forall(values, lambda x: F.abs(x) < math.inf))
    return valid_df.select(
        col("vec_id").cast("long"), vector.alias("vector"), *extra_cols
    )


def saturating_sum(column: str) -> Column:
    """Sum a column of non-negative longs, capping the result at ``LONG_MAX``."""
    return least(F.sum(col(column).cast(WIDE_INTEGER)), lit(LONG_MAX)).cast("long")
