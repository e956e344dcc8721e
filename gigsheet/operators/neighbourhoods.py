"""Community detection and node embeddings, both based on iterative neighbour aggregation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gigsheet.operators.joins import lookup
from gigsheet.operators.ordered import with_row_index
from gigsheet.operators.sieve import sieve
from gigsheet.session import run_concurrently
from gigsheet.sources.scratch import LoopState, materialize, materialized


def build_neighbour_pairs(links: DataFrame) -> DataFrame:
    """Symmetrize ``(src, dst)`` links into ``(node, neighbour, n_links)``; mutual links count 2."""
    both_directions = array(
        struct(col("src").alias("node"), col("dst").alias("neighbour")),
        struct(col("dst").alias("node"), col("src").alias("neighbour")),
    )
    pairs = links.select(inline(both_directions))
    return pairs.groupBy("node", "neighbour").agg(count("*").alias("n_links"))


def _nodes(pairs: DataFrame) -> DataFrame:
    return materialize(pairs.groupBy("node").agg(count("*").alias("n_neighbours")))


def _join_neighbour_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    return lookup(
        edges, values.withColumnRenamed("node", "neighbour"), "neighbour", "inner"
    )


def _assign_numeric_ids(nodes: DataFrame) -> DataFrame:
    """Assign numeric node ids to reduce shuffle size, keeping the original id as ``name``.

    Nodes are numbered in hash order, so that label tie-breaking is not biased by the original ids.
    """
    hashed = nodes.dropna(subset="node").withColumn("hash", xxhash64("node"))
    indexed = with_row_index(hashed, ["hash", "node"])
    return indexed.selectExpr("row_idx AS node", "node AS name", "n_neighbours")


def _compute_vote_weights(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the ``weight`` each numeric node gives to its own and its neighbours' labels.

    High-degree neighbours are down-weighted so that hubs do not merge all communities into one.
    ``name`` is non-null only on self-loops, which represent a node's vote for its own label.
    """
    edges = lookup(pairs.withColumnRenamed("node", "name"), nodes, "name", "inner")
    edges = edges.selectExpr("node AS voter", "neighbour AS name", "n_links")
    # Integer sums do not depend on summation order, which keeps close votes deterministic.
    weight = ceil(1e6 * col("n_links") / sqrt("n_neighbours"))
    neighbour_edges = lookup(edges, nodes, "name", "inner").select(
        "voter", "node", weight, lit(None)
    )
    self_loops = nodes.withColumn("n_links", lit(1)).select(
        "node", "node", weight, "name"
    )
    return neighbour_edges.union(self_loops).toDF("node", "neighbour", "weight", "name")


def _propose_label_updates(edges: DataFrame, labels: DataFrame, step: int) -> DataFrame:
    """Return ``(node, wanted, moves)`` for nodes whose top-voted label is not their current one."""
    # Defer some updates: if all nodes updated at once, two neighbours could swap labels forever.
    should_update = when(isnotnull("name"), pmod(xxhash64(lit(step), "name"), 5) != 0)
    votes = (
        edges.withColumn("moves", should_update)
        .join(labels.withColumnRenamed("node", "neighbour"), "neighbour")
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"), F.max("moves").alias("moves"))
    )
    best_labels = votes.groupBy("node").agg(
        max_by("label", struct("weight", "label")).alias("wanted"),
        F.max(when(isnotnull("moves"), col("label"))).alias("held"),
        F.max("moves").alias("moves"),
    )
    return best_labels.filter("wanted != held").drop("held")


def _apply_label_updates(labels: DataFrame, proposals: DataFrame) -> DataFrame:
    joined = labels.join(proposals.filter("moves"), "node", "left")
    return joined.select("node", coalesce("wanted", "label").alias("label"))


def _get_active_nodes(edges: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the nodes to re-evaluate: neighbours of updated nodes and those with deferred updates."""
    updated = proposals.filter("moves").select(col("node").alias("neighbour"))
    candidate_edges, _ = sieve(edges, updated, "neighbour")
    return (
        candidate_edges.join(updated, "neighbour")
        .select("node")
        .union(proposals.select("node"))
        .distinct()
    )


def label_communities(pairs: DataFrame, max_steps: int = 500) -> DataFrame:
    """Run label propagation to convergence and return ``(node, label)``.

    After the first iteration, only nodes affected by an update are re-evaluated, and the other
    nodes' edges are filtered out before any shuffle. Raises ``RuntimeError`` if the labels do not
    converge within ``max_steps``.
    """
    degrees = _nodes(pairs)
    nodes = materialize(_assign_numeric_ids(degrees))
    label_state = LoopState()
    proposal_state = LoopState()
    active_state = LoopState()
    with materialized(_compute_vote_weights(pairs, nodes)) as edges:
        labels, active_edges = nodes.selectExpr("node", "node AS label"), edges
        for step in range(max_steps):
            proposals = proposal_state.save(
                _propose_label_updates(active_edges, labels, step)
            )
            if proposals.isEmpty():
                break
            labels, active_nodes = run_concurrently(
                pairs.sparkSession,
                partial(label_state.save, _apply_label_updates(labels, proposals)),
                partial(active_state.save, _get_active_nodes(edges, proposals)),
            )
            # False positives are harmless: a converged node just selects its current label again.
            active_edges, _ = sieve(edges, active_nodes, "node")
        else:
            raise RuntimeError(f"communities have not settled after {max_steps} steps")
    label_names = nodes.selectExpr("node AS label", "name AS label_name")
    labelled_nodes = lookup(labels.join(nodes, "node"), label_names, "label")
    null_nodes = degrees.filter(isnull("node")).select("node", "node")
    return labelled_nodes.selectExpr("name AS node", "label_name AS label").union(
        null_nodes
    )


def embed_nodes(pairs: DataFrame, dimensions: int = 32, steps: int = 3) -> DataFrame:
    """Return ``(node, n_neighbours, embedding)`` with L2-normalized embeddings.

    Each node starts from a pseudo-random vector and is averaged with its neighbours ``steps``
    times. The result is a random projection of where short random walks from that node end.
    """
    nodes = _nodes(pairs)
    # The sum of n independent unit vectors has norm about sqrt(n), so weight self-loops to match.
    self_loops = nodes.select(
        "node", col("node").alias("neighbour"), sqrt("n_neighbours")
    )
    edges = pairs.union(self_loops).withColumnRenamed("n_links", "weight")
    axes = [f"axis_{i}" for i in range(dimensions)]

    def normalize(df: DataFrame) -> DataFrame:
        norm = sqrt(sum(col(axis) * col(axis) for axis in axes))
        with_norm = df.withColumn("length", norm)
        return with_norm.select(
            "node", *((col(a) / col("length")).alias(a) for a in axes)
        )

    initial_values = [
        (xxhash64(lit(axis), "node") / 2.0**63).alias(axis) for axis in axes
    ]
    vectors = nodes.select("node", *initial_values)
    for _ in range(steps):
        weighted_sums = [F.sum(col("weight") * col(axis)).alias(axis) for axis in axes]
        vectors = normalize(
            _join_neighbour_values(edges, vectors).groupBy("node").agg(*weighted_sums)
        )
    return nodes.join(vectors.select("node", array(*axes).alias("embedding")), "node")
