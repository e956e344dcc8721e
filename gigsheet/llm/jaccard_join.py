"""An exact Jaccard self-join on word shingles, with prefix filtering under several global orderings.

Candidate pairs share a prefix shingle under the first ordering. They must also share one under
every other ordering (Rong et al., 2013) before their texts are fetched and compared.

Identical sets are deduplicated before the join. Large clusters of near-duplicates also avoid an
all-pairs comparison: each set is first compared with the pivot (the most central member) of its
posting list, and pairs already in the same connected component are never generated. The remaining
postings go through a tiled join, so no edge between components is missed.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from gigsheet.llm.arrays import Batches, chunks
from gigsheet.llm.corpus import with_row_key, row_key, select_texts
from gigsheet.llm.shingles import shingle_sets, compute_signatures
from gigsheet.operators.components import connected_components
from gigsheet.operators.joins import lookup, tiled_join
from gigsheet.operators.sieve import sieve, prefiltered_lookup
from gigsheet.sources.scratch import materialize, scratch_tables

# Posting lists with at most this many entries outside their largest component are joined directly.
_MAX_OUTSIDE_LARGEST_COMPONENT = 4
_TILE_ROWS = 128


def _join_pair_nodes(
    pairs: DataFrame, nodes: DataFrame, sifted: bool = False
) -> DataFrame:
    """Add the columns of ``nodes`` to each pair ``(a, b)``, as structs ``left`` and ``right``."""
    joined = pairs
    for join_key, struct_name in (("a", "left"), ("b", "right")):
        attributes = struct(*nodes.drop("node").columns).alias(struct_name)
        side = nodes.select(col("node").alias(join_key), attributes)
        joined = lookup(
            joined,
            sieve(side, pairs, join_key)[0] if sifted else side,
            join_key,
            "inner",
        )
    return joined


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("node"))


class _SelfJoin:
    """State for a single run of the self-join. Each node is a row of the signature table."""

    def __init__(
        self,
        docs: DataFrame,
        persist: Callable[[DataFrame], DataFrame],
        width: int,
        threshold: float,
        n_orders: int,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._hold = persist
        self._width = width
        self._n_orders = n_orders
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._docs = select_texts(docs).select(row_key(), "text")
        signatures = compute_signatures(self._docs, width, self._threshold, n_orders)
        signatures = persist(
            signatures.withColumn("node", monotonically_increasing_id())
        )

        sets = signatures.filter("size > 0").select("set_id", "node")
        set_counts = sets.groupBy("set_id").agg(
            F.min("node").alias("twin"), count("*").alias("n")
        )
        duplicates = lookup(sets, set_counts.filter("n > 1"), "set_id", "inner").filter(
            "node != twin"
        )
        self._signed = signatures
        self.rows = prefiltered_lookup(
            signatures, persist(duplicates.select("node", "twin")), "node"
        )

    def _suffices(self, overlap: Column, sizes: Column) -> Column:
        """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (sizes - overlap)

    def postings(self) -> DataFrame:
        """Return postings for prefix shingles shared by distinct sets, with one component per set."""
        entries = self.rows.filter("twin IS NULL").select(
            "node", "size", posexplode("prefix").alias("place", "token")
        )
        shared_tokens = self._hold(
            entries.groupBy("token").count().filter("count > 1").select("token")
        )
        postings = self._hold(
            prefiltered_lookup(entries, shared_tokens, "token", "inner")
        )
        return postings.withColumn("component", col("node"))

    def open_lists(self, postings: DataFrame) -> DataFrame:
        """Return the length, largest component and pivot of each multi-component posting list."""
        component_stats = postings.groupBy("token", "component").agg(
            count("*").alias("n"), F.min(_posting_struct()).alias("pivot")
        )
        list_stats = component_stats.groupBy("token").agg(
            F.sum("n").alias("n"),
            F.max(struct("n", "component")).alias("largest"),
            F.min("pivot").alias("pivot"),
        )
        return self._hold(list_stats.filter("n > largest.n"))

    def members(self, postings: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Return each posting ``y`` of the lists, flagged if outside its list's largest component."""
        return self._hold(
            lookup(postings, list_stats, "token", "inner").select(
                "token",
                _posting_struct().alias("y"),
                expr("component != largest.component").alias("is_outside"),
                when(_is_hot_posting_list(), col("pivot")).alias("pivot"),
            )
        )

    def links(self, posting_pairs: DataFrame) -> DataFrame:
        """Return ``(a, b, similarity)`` for the posting pairs ``(x, y)`` that meet the threshold."""
        # Positional filter: if this is the first shared shingle, no earlier ones can overlap.
        max_overlap = least(expr("x.size - x.place"), expr("y.size - y.place"))
        pairs = self._hold(
            posting_pairs.filter(self._suffices(max_overlap, expr("x.size + y.size")))
            .filter("x.component != y.component")
            .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
            .distinct()
        )
        signatures = self._signed.select("node", "size", "parities", "other_prefixes")
        filtered_pairs = _join_pair_nodes(pairs, signatures, sifted=True).filter(
            self._passes()
        )
        candidates = self._hold(filtered_pairs.select("a", "b"))

        candidate_keys = self._signed.join(_ends(candidates).distinct(), "node").select(
            "key", "node"
        )
        texts = prefiltered_lookup(
            self._docs, self._hold(candidate_keys), "key", "inner"
        )
        texts = self._hold(texts.select("node", "text").dropDuplicates(["node"]))
        pair_overlaps = _overlaps(_join_pair_nodes(candidates, texts), self._width)
        overlap, sizes = col("overlap"), col("sizes")
        edges = pair_overlaps.filter(self._suffices(overlap, sizes))
        return self._hold(
            edges.select("a", "b", (overlap / (sizes - overlap)).alias("similarity"))
        )

    def _passes(self) -> Column:
        """Check that a pair passes the bitmap filter and the remaining orderings' prefix filters."""

        def get_prefix(side: str, order: int) -> Column:
            prefixes = col(f"{side}.other_prefixes")
            length = (size(prefixes) / (self._n_orders - 1)).cast("int")
            return F.slice(prefixes, order * length + 1, length)

        orders = range(self._n_orders - 1)
        prefix_filters = (
            arrays_overlap(get_prefix("left", i), get_prefix("right", i))
            for i in orders
        )
        bit_diffs = expr(
            "zip_with(left.parities, right.parities, (x, y) -> bit_count(x ^ y))"
        )
        # Bitmaps of different lengths are not comparable: the sum is null and is treated as zero.
        hamming_distance = zeroifnull(
            aggregate(bit_diffs, lit(0), lambda acc, x: acc + x)
        )
        sizes = expr("left.size + right.size")
        return reduce(
            and_,
            [*prefix_filters, self._suffices((sizes - hamming_distance) / 2, sizes)],
        )

    def all_links(self) -> DataFrame:
        """Return ``(a, b, similarity)`` for every edge between two distinct sets."""
        postings = self.postings()
        members = self.members(postings, self.open_lists(postings))
        return self.links(_cross_component_pairs(members, _join_in_tiles))

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for every distinct set with at least one edge."""
        postings = self.postings()
        edges = []
        prev_n_pairs = math.inf
        pair_budget = postings.count()
        while True:
            list_stats = self.open_lists(postings)
            members = self.members(postings, list_stats)
            fragmented_lists = list_stats.filter(_is_hot_posting_list()).filter(
                "n > 2 * largest.n"
            )
            n_pairs = (
                fragmented_lists.selectExpr("sum(1D * (n - largest.n) * n)").first()[0]
                or 0
            )
            # Pivot rounds pay off while the pair count of lists with no dominant component keeps halving.
            if n_pairs <= pair_budget or 2 * n_pairs > prev_n_pairs:
                break
            hot_members = members.filter("pivot IS NOT NULL")
            direct_pairs = _cross_component_pairs(
                members.filter("pivot IS NULL"), partial(lookup, how="inner")
            )
            edges.append(
                self.links(direct_pairs.union(hot_members.select("pivot", "y")))
            )
            labels = connected_components(
                reduce(DataFrame.union, edges).select("a", "b")
            )
            # Each pivot has now been compared with its entire posting list, so it can be removed.
            remaining = (
                hot_members.filter("y.node != pivot.node")
                .select("token", "y.*")
                .drop("component")
            )
            component = coalesce("component", "node")
            postings = self._hold(
                lookup(remaining, labels, "node").withColumn("component", component)
            )
            prev_n_pairs = n_pairs
        edges.append(self.links(_cross_component_pairs(members, _join_in_tiles)))
        return connected_components(reduce(DataFrame.union, edges).select("a", "b"))


def _is_hot_posting_list() -> Column:
    return col("n") - col("largest.n") > _MAX_OUTSIDE_LARGEST_COMPONENT


def _join_in_tiles(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    return tiled_join(left, right, [on], _TILE_ROWS)


def _cross_component_pairs(
    members: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return each list's posting pairs ``(x, y)``, excluding those within its largest component."""
    outside_postings = members.filter("is_outside").select("token", col("y").alias("x"))
    posting_pairs = join_fn(members.drop("pivot"), outside_postings, "token")
    return posting_pairs.filter("NOT is_outside OR x.node < y.node").select("x", "y")


def _posting_struct() -> Column:
    """Build a posting struct that sorts the most central set (fewest rarer shingles) first."""
    return struct("place", "node", "size", "component")


def _overlaps(pairs: DataFrame, width: int) -> DataFrame:
    def compute_overlaps(batches: Batches) -> Batches:
        for chunk in chunks(batches, "left"):
            sets = list(
                zip(*(shingle_sets(chunk[side], width) for side in ("left", "right")))
            )
            yield pa.record_batch(
                {
                    "a": chunk["a"],
                    "b": chunk["b"],
                    "overlap": [
                        len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets
                    ],
                    "sizes": [len(x) + len(y) for x, y in sets],
                }
            )

    with_texts = pairs.selectExpr("a", "b", "left.text AS left", "right.text AS right")
    return with_texts.mapInArrow(
        compute_overlaps, "a long, b long, overlap long, sizes long"
    )


def _classes(docs: DataFrame, width: int, threshold: float, n_orders: int) -> DataFrame:
    """Return each row's ``key`` and ``size``, with its component's ``first`` key and ``n_rows``."""
    with scratch_tables() as persist:
        self_join = _SelfJoin(docs, persist, width, threshold, n_orders)
        rows = self_join.rows.select(
            "key", "size", coalesce("twin", "node").alias("node")
        )
        rows = lookup(rows, self_join.components(), "node")
        rows = persist(
            rows.select("key", "size", coalesce("component", "node").alias("component"))
        )
        min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
        components = rows.groupBy("component").agg(
            min_key.alias("first"), count("*").alias("n_rows")
        )
        return materialize(
            lookup(rows, components, "component", "inner").drop("component")
        )


def near_duplicate_classes(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

    A text's shingle set contains its distinct ``width``-word n-grams, with ASCII letters lowercased;
    a shorter text forms a single shingle. Two rows are linked when the Jaccard similarity of their
    full sets is at least ``threshold``. ``component_id`` is the smallest id in the row's connected
    component, including its own.

    A null text or one with no words has an empty set and no links. Rows with a duplicate or null id
    are treated like any other, but ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    return _classes(docs, width, threshold, n_orders).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("n_rows").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`near_duplicate_classes` component.

    The row with the smallest id is kept. Among rows with the same id and text, the choice is
    arbitrary.
    """
    rows_to_check = _classes(docs, width, threshold, n_orders).filter(
        "n_rows > 1 OR size = 0"
    )
    keep_flags = materialize(
        rows_to_check.selectExpr("key", "key = first AS stays").distinct()
    )
    candidates, unique_rows = sieve(with_row_key(docs), keep_flags, "key")
    retained = lookup(candidates, keep_flags, "key").filter("stays IS NOT FALSE")
    return unique_rows.select("row.*").union(
        retained.dropDuplicates(["key"]).select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Return ``(doc_id, other_id, similarity)`` for every linked pair of distinct shingle sets.

    Each set is identified by the smallest id among its rows. If only the clusters are needed,
    :func:`near_duplicate_classes` is far cheaper, as a large cluster has a very large number of pairs.
    """
    with scratch_tables() as persist:
        self_join = _SelfJoin(docs, persist, width, threshold, n_orders)
        node = coalesce("twin", "node").alias("node")
        set_ids = self_join.rows.groupBy(node).agg(F.min("key.doc_id").alias("id"))
        ids = array_sort(array("left.id", "right.id"))
        id_pairs = _join_pair_nodes(self_join.all_links(), set_ids).select(
            ids[0], ids[1], "similarity"
        )
        return materialize(id_pairs.toDF("doc_id", "other_id", "similarity"))


def count_links(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Return ``(doc_id, set_id, n_links)`` for every row, counting the other rows linked to it.

    ``set_id`` is the id that :func:`find_similar_pairs` uses for the row's set. Rows with identical
    sets, including duplicate rows, are linked to each other and counted without generating pairs.
    A null text or one with no words has its own id as ``set_id`` and no links. This is as expensive
    as finding all similar pairs.
    """
    with scratch_tables() as persist:
        self_join = _SelfJoin(docs, persist, width, threshold, n_orders)
        rows = persist(
            self_join.rows.select("key.doc_id", coalesce("twin", "node").alias("node"))
        )
        sets = rows.groupBy("node").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("n")
        )
        edges = self_join.all_links()
        symmetric_edges = (
            edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "partner")
        )
        neighbours = lookup(
            symmetric_edges, sets.selectExpr("node AS partner", "n"), "partner", "inner"
        )
        neighbour_counts = neighbours.groupBy("node").agg(F.sum("n").alias("n_outside"))
        n_links = (col("n") - 1 + zeroifnull("n_outside")).alias("n_links")
        link_counts = lookup(sets, neighbour_counts, "node").select(
            "node", "set_id", n_links
        )
        return materialize(lookup(rows, link_counts, "node", "inner").drop("node"))
