"""PageRank with a proven bound on every node's relative error.

Rank from dangling nodes is redistributed uniformly, just like the teleport probability.
PageRank is therefore the solution of ``x = 1 + damping * inflow(x)``, normalised to sum to 1,
and no iteration needs a global aggregate. If an iteration changes no score by more than ``r``,
each score is within a relative error ``r`` of that solution.

Iterations run in cycles. After each cycle the iterates are combined to minimise the residual
(reduced rank extrapolation), which saves over half of the iterations.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from gigsheet.operators.joins import lookup
from gigsheet.sources.scratch import (
    LoopState,
    materialize,
    materialized,
    scratch_tables,
)

STEPS_PER_CYCLE = 8


def _nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's degrees and assign a numeric ``id``, a faster join key than a string."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("is_dst", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_dst").alias("in_links"), F.sum(1 - col("is_dst")).alias("out_links")
    )
    return materialize(degrees.withColumn("id", monotonically_increasing_id()))


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition weight (``share``) of each edge from ``id`` to ``to``."""
    sources = nodes.select(col("node").alias("src"), "id", "out_links")
    targets = nodes.select(col("node").alias("dst"), col("id").alias("to"))
    transitions = lookup(lookup(edges, sources, "src"), targets, "dst").select(
        "id", "to", (damping / col("out_links")).alias("share")
    )
    # A zero-weight self-loop carries each node and its earlier iterates through every iteration.
    return transitions.union(nodes.select("id", "id", lit(0.0)))


def _run_iteration_cycle(
    transitions: DataFrame, initial_scores: DataFrame
) -> DataFrame:
    """Run one cycle, returning the initial scores as ``x0`` and the iterates as ``x1``, ``x2``, ...

    All iterations reuse a single shuffle of the transitions.
    """
    iterates, is_self_loop = initial_scores, col("id") == col("to")
    for step in range(STEPS_PER_CYCLE):
        history = [
            F.sum(when(is_self_loop, col(x))).alias(x) for x in iterates.columns[1:]
        ]
        inflow = F.sum(col("share") * col(f"x{step}"))
        iterates = (
            transitions.join(iterates.hint("shuffle_hash"), "id")
            .groupBy(col("to").alias("id"))
            .agg(*history, (1 + inflow).alias(f"x{step + 1}"))
        )
    return iterates


def _weighted_sum(weights: np.ndarray, columns: list[Column]) -> Column:
    return sum(float(weight) * column for weight, column in zip(weights, columns))


def _extrapolate_scores(iterates: DataFrame) -> tuple[Column, float]:
    """Return the best score estimate from a cycle and its maximum residual over all nodes."""
    x = [col(f"x{step}") for step in range(STEPS_PER_CYCLE + 1)]
    deltas = [after - before for before, after in zip(x, x[1:])]
    index_pairs = list(combinations_with_replacement(range(STEPS_PER_CYCLE), 2))
    dot_products = iterates.agg(
        *(F.sum(deltas[i] * deltas[j]) for i, j in index_pairs)
    ).first()
    gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    for (i, j), dot_product in zip(index_pairs, dot_products):
        gram[i, j] = gram[j, i] = dot_product or 0.0
    ridge = (1e-15 * gram.trace() or 1.0) * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(gram + ridge, np.ones(STEPS_PER_CYCLE))
    weights /= weights.sum()

    # Plain iteration always reduces the L1 residual, so falling back to it guarantees progress.
    estimates = [_weighted_sum(weights, x[1:]), x[-1]]
    residuals = [F.abs(_weighted_sum(weights, deltas)), F.abs(deltas[-1])]
    norms = iterates.agg(
        *(array(zeroifnull(F.sum(r)), zeroifnull(F.max(r))) for r in residuals)
    ).first()
    best_index = 0 if norms[0] <= norms[1] else 1
    return estimates[best_index], norms[best_index][1]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over distinct ``(src, dst)`` edges without self-loops.

    Returns ``(node, score, in_links, out_links)``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance must be positive")
    with scratch_tables() as materialize_scoped:
        with materialized(edges) as materialized_edges:
            nodes = _nodes(materialized_edges)
            transitions = materialize_scoped(
                _build_transition_weights(materialized_edges, nodes, damping)
            )

        state, residual = LoopState(), float("inf")
        scores = nodes.select("id", lit(1.0).alias("x0"))
        while residual > tolerance / (2 + tolerance):
            iterates = state.save(_run_iteration_cycle(transitions, scores))
            estimate, residual = _extrapolate_scores(iterates)
            scores = iterates.select("id", estimate.alias("x0"))
    total_score = scores.agg(F.sum("x0")).first()[0]
    return scores.join(nodes, "id").select(
        "node", (col("x0") / total_score).alias("score"), "in_links", "out_links"
    )
