"""Similarity join for strings within edit distance two, using blocking to avoid a cross join.

Each target is split into four segments. Two edits affect at most two of them, so a matching string
contains the other two near their original offsets. Those two segments and the target's length form
a blocking key, and only strings in the same block are compared. Oversized blocks, such as those
caused by names with a common suffix, are split recursively on the two segments that can differ.
These further splits fall between the common prefix and suffix of the block's targets, so every
split separates some targets. Oversized blocks that cannot be split fall back to a tiled join.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from gigsheet.operators.joins import lookup, tiled_join
from gigsheet.sources.scratch import materialize, materialized

MAX_EDITS = 2
BLOCK_ROWS = 128
_SEGMENTS = MAX_EDITS + 2
_EDIT_SPAN_FIELDS = ("from1", "to1", "growth1", "from2", "to2", "growth2")


def _enumerate_edit_spans(edited: bool) -> Column:
    """Return an array of all combinations of two edited segment spans and their length changes."""
    span_tuples = []
    for i, j in combinations(range(_SEGMENTS), 2):
        if j == i + 1:
            span_tuples += [
                (i, j + 1, n, _SEGMENTS, _SEGMENTS, 0) for n in (-2, -1, 0, 1, 2)
            ]
        else:
            span_tuples += [
                (i, i + 1, m, j, j + 1, n) for m, n in product((-1, 0, 1), repeat=2)
            ]
    spans = [dict(zip(_EDIT_SPAN_FIELDS, values)) for values in span_tuples]
    selected_spans = [
        span for span in spans if edited or span["growth1"] == span["growth2"] == 0
    ]
    fields = ", ".join(f"{name}: int" for name in _EDIT_SPAN_FIELDS)
    return from_json(lit(json.dumps(selected_spans)), f"array<struct<{fields}>>")


def _split_blocks(df: DataFrame, edited: bool) -> DataFrame:
    """Explode each row into the sub-blocks of its ``_block``, keeping edited spans in ``_rest``.

    Splits never fall within a target's first ``_head`` or last ``_tail`` characters.
    """
    rest = col("_rest")
    growth1 = col("growth1")
    growth2 = col("growth2")
    target_length = length(rest) - growth1 - growth2
    varying_length = greatest(target_length - col("_head") - col("_tail"), lit(0))

    def segment_offset(segment_col: str) -> Column:
        index = col(segment_col)
        inner_offset = col("_head") + floor(varying_length * index / _SEGMENTS).cast(
            "int"
        )
        return least(
            when(index == 0, 0).when(index < _SEGMENTS, inner_offset), target_length
        )

    def substring(start: Column, end: Column) -> Column:
        return substr(rest, start + 1, end - start)

    offsets = {
        "_a": segment_offset("from1"),
        "_b": segment_offset("to1") + growth1,
        "_c": segment_offset("from2") + growth1,
        "_d": segment_offset("to2") + growth1 + growth2,
    }
    start1, end1, start2, end2 = map(col, offsets)
    unedited_parts = [
        substring(lit(0), start1),
        substring(end1, start2),
        substr(rest, end2 + 1),
    ]
    block_key = xxhash64("_block", target_length, "from1", "from2", *unedited_parts)
    return (
        df.select("*", inline(_enumerate_edit_spans(edited)))
        .withColumns(offsets)
        .filter((target_length >= 0) & (start1 <= end1) & (start2 <= end2))
        .withColumns(
            {
                "_block": block_key,
                "_rest": concat(substring(start1, end1), substring(start2, end2)),
            }
        )
        .select(*df.drop("_head", "_tail").columns)
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute a group's common prefix length by comparing its minimum and maximum strings."""
    min_chars, max_chars = (split(agg_func(text), "") for agg_func in (F.min, F.max))
    char_matches = zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _find_oversized_blocks(targets: DataFrame) -> DataFrame | None:
    """Return oversized blocks with their ``_head``, ``_tail`` and minimum target, or None."""
    oversized = targets.groupBy("_block").count().filter(col("count") > BLOCK_ROWS)
    with materialized(oversized) as oversized_blocks:
        if oversized_blocks.isEmpty():
            return None
        return materialize(
            lookup(targets, oversized_blocks, "_block", "semi")
            .groupBy("_block")
            .agg(
                _common_prefix_length(col("_rest")).alias("_head"),
                _common_prefix_length(reverse("_rest")).alias("_tail"),
                F.max(length("_rest")).alias("length"),
                F.min("target").alias("_least"),
            )
            # Targets that vary in at most MAX_EDITS characters all match, so no split separates them.
            .withColumn(
                "can_split", col("length") - col("_head") - col("_tail") > MAX_EDITS
            )
        )


def find_close_pairs(
    probes: DataFrame,
    targets: DataFrame,
    within: Sequence[str] = (),
    spanning: bool = False,
) -> DataFrame:
    """Return ``probe`` and ``target`` pairs with a ``distance`` of at most two code point edits.

    Only rows with equal ``within`` columns are paired. Both inputs are read multiple times.
    If they contain the same strings, ``spanning`` omits pairs that are already connected
    transitively: in an oversized block of mutual matches, each string is paired only with the
    minimum one.
    """

    def assign_blocks(df: DataFrame, text: str) -> DataFrame:
        blocked = df.select(
            *within,
            text,
            xxhash64(lit(0), *within).alias("_block"),
            col(text).alias("_rest"),
        )
        if within:
            return blocked
        unsplit = blocked.withColumns({"_head": lit(0), "_tail": lit(0)})
        return _split_blocks(unsplit, edited=text == "probe")

    def filter_by_distance(pairs: DataFrame) -> DataFrame:
        distance = levenshtein("probe", "target", MAX_EDITS).alias("distance")
        return pairs.select(*within, "probe", "target", distance).filter(
            col("distance") >= 0
        )

    def match_blocks(probes: DataFrame, targets: DataFrame) -> DataFrame:
        # Hashes do not compress, so use a shorter hash of the block key. Collisions add a few
        # comparisons but never produce false matches.
        probes = probes.select(*within, "probe", F.hash("_block").alias("_probe_block"))
        targets = targets.select(
            *within, "target", F.hash("_block").alias("_target_block")
        )
        # Spark's size estimates ignore the row growth from splitting, so prevent a broadcast join.
        pairs = lookup(probes, targets.hint("shuffle_hash"), within, "inner")
        # Spark pushes this predicate into the join. As a lookup key it would add a second, long hash.
        return filter_by_distance(pairs.filter("_probe_block = _target_block"))

    def match_unsplittable_blocks(
        probes: DataFrame, targets: DataFrame, blocks: DataFrame
    ) -> list[DataFrame]:
        def get_block_rows(df: DataFrame, text: str) -> DataFrame:
            min_targets = blocks.select("_block", "_least")
            block_rows = lookup(df.drop("_rest"), min_targets, "_block", "inner")
            is_near = levenshtein(text, "_least", MAX_EDITS) >= 0
            return materialize(block_rows.distinct().withColumn("_near", is_near))

        probes = get_block_rows(probes, "probe")
        targets = get_block_rows(targets, "target")
        if not spanning:
            return [filter_by_distance(tiled_join(probes, targets, join_keys))]
        return [
            filter_by_distance(probes.withColumnRenamed("_least", "target")),
            filter_by_distance(
                tiled_join(probes.filter("NOT _near"), targets, join_keys)
            ),
            filter_by_distance(
                tiled_join(
                    probes.filter("_near"), targets.filter("NOT _near"), join_keys
                )
            ),
        ]

    def split_oversized(df: DataFrame, oversized: DataFrame, edited: bool) -> DataFrame:
        splittable = oversized.filter("can_split").select("_block", "_head", "_tail")
        block_rows = lookup(df, splittable, "_block", "semi").distinct()
        return _split_blocks(
            materialize(lookup(block_rows, splittable, "_block")), edited
        )

    probes, targets = assign_blocks(probes, "probe"), assign_blocks(targets, "target")
    join_keys, match_dfs = ["_block", *within], []
    while (oversized := _find_oversized_blocks(targets)) is not None:
        match_dfs.append(
            match_blocks(probes, lookup(targets, oversized, "_block", "anti"))
        )
        if not (unsplittable := oversized.filter("NOT can_split")).isEmpty():
            match_dfs += match_unsplittable_blocks(probes, targets, unsplittable)
        probes, targets = split_oversized(
            probes, oversized, edited=True
        ), split_oversized(targets, oversized, edited=False)
    return reduce(DataFrame.union, match_dfs, match_blocks(probes, targets)).distinct()


def _explode_gap_variants(df: DataFrame, text: str) -> DataFrame:
    """Emit a blocking key for each way to replace a character with a gap or to insert a gap."""
    positions = explode(sequence(lit(0), length(text))).alias("_place")
    gaps = df.select(text, positions).withColumn("_width", explode(lit([0, 1])))
    gap_end = col("_place") + col("_width")
    block_key = xxhash64(left(text, "_place"), substr(text, gap_end + 1))
    return gaps.filter(gap_end <= length(text)).select(text, block_key.alias("_block"))


def find_one_edit_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``probe`` and ``target`` pairs with a ``distance`` of at most one edit.

    Intended for short strings. Two strings are within one edit exactly when they share the prefix
    and suffix around a gap, so the join generates only true matches.
    """
    pairs = tiled_join(
        _explode_gap_variants(probes, "probe"),
        _explode_gap_variants(targets, "target"),
        ["_block"],
    )
    distance = levenshtein("probe", "target", 1).alias("distance")
    return (
        pairs.select("probe", "target", distance)
        .filter(col("distance") >= 0)
        .distinct()
    )
