"""Exact set similarity self-join using prefix filtering.

Each set's members are sorted by ascending frequency. Two sets with enough overlap must share a
member in their prefixes, so candidates come from rare members, and members that occur in nearly
every set generate no pairs. Sets are stored as one row per member, so they may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from gigsheet.operators.joins import lookup, tiled_join
from gigsheet.operators.ordered import OrderedGroups, sum_before
from gigsheet.sources.scratch import materialize


def _at_least_with_tolerance(count: Column, bound: Column) -> Column:
    """Check ``count >= bound``, allowing for floating-point error in the bound."""
    return count >= bound - 1e-6


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(small, large)`` set pairs that could reach the Jaccard threshold."""
    ordered = OrderedGroups(members, ["set_id"], ["frequency", "member"])
    prefixes = (
        ordered.scan(members, passed=sum_before(lit(1)))
        .withColumn("left", col("size") - col("passed"))
        .filter(
            (col("frequency") > 1)
            & _at_least_with_tolerance(col("left"), threshold * col("size"))
        )
    )
    prefixes = materialize(prefixes.select("member", "set_id", "size", "left"))
    overlap_ratio = threshold / (1 + threshold)
    small_prefixes = prefixes.filter(
        _at_least_with_tolerance(col("left"), 2 * overlap_ratio * col("size"))
    )
    min_overlap = overlap_ratio * (col("small_size") + col("large_size"))
    return (
        tiled_join(
            small_prefixes.toDF("member", "small", "small_size", "small_left"),
            prefixes.toDF("member", "large", "large_size", "large_left"),
            ["member"],
        )
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(
            _at_least_with_tolerance(least("small_left", "large_left"), min_overlap)
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least ``threshold``.

    Expects distinct ``(set_id, member)`` rows. Returns one
    ``(set_id, other_set_id, n_shared, jaccard)`` row per pair, with the smaller id first.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))
    members_with_size = lookup(
        members, sizes.filter(col("size") >= min_size), "set_id", "inner"
    )
    members = materialize(lookup(members_with_size, frequencies, "member", "inner"))

    repeated_members = members.filter(col("frequency") > 1).select("set_id", "member")
    candidates = _generate_candidate_pairs(members, threshold)
    candidate_members = lookup(
        candidates, repeated_members.toDF("small", "member"), "small", "inner"
    )
    intersection = lookup(
        candidate_members,
        repeated_members.toDF("large", "member"),
        ["large", "member"],
        "semi",
    )
    union_size = col("small_size") + col("large_size") - col("n_shared")
    return (
        intersection.groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .select(
            least("small", "large").alias("set_id"),
            greatest("small", "large").alias("other_set_id"),
            "n_shared",
            (col("n_shared") / union_size).alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
    )
