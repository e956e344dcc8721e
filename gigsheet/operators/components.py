"""Connected components by iterative graph contraction.

Each task computes components over the edges in its own partition. When a node receives
conflicting labels, those labels become the edges of a smaller graph for the next iteration.
Randomizing the node order in each iteration shrinks the graph by a constant factor, so even long
chains converge in a few iterations.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from gigsheet.operators.joins import lookup
from gigsheet.sources.scratch import materialize, scratch_tables

BATCHES_AT_ONCE = 100


def _label_local_components(edges: DataFrame, step: int) -> DataFrame:
    """Return ``(node, label)``, where the label is the local component's lowest-ranked node."""
    batches_per_chunk = BATCHES_AT_ONCE

    def find_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
        parent = np.arange(n_nodes)
        while (is_unmerged := parent[a] != parent[b]).any():
            a = parent[a[is_unmerged]]
            b = parent[b[is_unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        return parent

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            sides = [table.select([side, f"{side}_rank"]) for side in "ab"]
            endpoints = pa.concat_tables(
                side.rename_columns(["node", "rank"]) for side in sides
            )
            nodes = endpoints.sort_by("rank")["node"].unique()
            a, b = np.split(pc.index_in(endpoints["node"], nodes).to_numpy(), 2)
            yield pa.record_batch(
                [nodes, nodes.take(find_roots(a, b, len(nodes)))], ["node", "label"]
            )

    ranked = edges.withColumns(
        {f"{side}_rank": xxhash64(lit(step), side) for side in "ab"}
    )
    # Partition by the higher-ranked endpoint to colocate each node with its lower-ranked neighbours.
    partitioned = ranked.withColumn("owner", greatest("a_rank", "b_rank")).hint(
        "rebalance", "owner"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return partitioned.sortWithinPartitions("owner").mapInArrow(
        label_partition, f"node {node_type}, label {node_type}"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected edges ``(a, b)``.

    Each component is identified by an arbitrary one of its nodes.
    """
    with scratch_tables() as materialize_temp:
        levels = []
        for step in count():
            labels = materialize_temp(_label_local_components(edges, step))
            assignments = labels.groupBy("node").agg(
                F.min("label").alias("component"),
                (F.count("*") > 1).alias("is_disputed"),
            )
            levels.append(assignments.drop("is_disputed"))
            conflicts = assignments.filter("is_disputed")
            if conflicts.isEmpty():
                break
            edges = (
                lookup(labels, conflicts, "node", "inner")
                .select(col("label").alias("a"), col("component").alias("b"))
                .filter(col("a") != col("b"))
                .distinct()
            )

        components = levels.pop()
        for level in reversed(levels):
            merged = lookup(
                level, components.toDF("component", "merged_into"), "component"
            )
            resolved_component = coalesce("merged_into", "component")
            components = merged.select("node", resolved_component.alias("component"))
        return materialize(components)
