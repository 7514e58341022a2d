"""Connected components using union-find within bounded partitions and graph contraction across them."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from pitchlake.llm.arrays import mix64
from pitchlake.llm.tables import ScratchTables

EDGES_PER_TASK = 500_000


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its component, given edges ``left[i]``-``right[i]``."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parent


def _find_local_components(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition with the smallest node and the leader of its local component.

    The leader (``drawn``) is the node with the lowest pseudorandom priority (``lot``), seeded by ``level``.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    roots = union_find(len(nodes), *endpoints.reshape(2, -1))
    priorities = mix64(nodes, level).view(np.int64)
    order = np.lexsort((priorities, roots))
    leaders = order[np.searchsorted(roots[order], roots)]
    yield pa.record_batch(
        {
            "node": nodes,
            "smallest": nodes[roots],
            "drawn": nodes[leaders],
            "lot": priorities[leaders],
        }
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id. Nodes missing from ``components`` are unchanged."""
    labels = components.select(
        col("node").alias("_node"), col("component").alias("_component")
    )
    joined = df.join(labels, col(column) == col("_node"), "left")
    return joined.withColumn(column, coalesce("_component", column)).drop(
        "_node", "_component"
    )


def connected_components(
    edges: DataFrame, scratch: ScratchTables, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the materialized ``edges`` (a, b) with its ``component``, the smallest reachable node.

    Each task runs union-find on about ``edges_per_task`` edges; range partitioning splits the edges of a
    high-degree node across tasks. A node in several local components then picks the leader with the lowest random
    priority, and nodes with the same leader are contracted into one. Priorities are reseeded every round, so a
    constant fraction of the nodes is eliminated regardless of graph shape, until the remaining edges fit in one task.
    """
    contractions: list[DataFrame] = []
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = (
            edges.coalesce(1)
            if num_partitions == 1
            else edges.repartitionByRange(num_partitions, "a", "b")
        )
        find_components = partial(_find_local_components, level=len(contractions))
        forest = scratch.store(
            partitioned.mapInArrow(
                find_components, "node long, smallest long, drawn long, lot long"
            )
        )
        if num_partitions == 1:
            break
        contractions.append(
            scratch.store(
                forest.groupBy("node").agg(min_by("drawn", "lot").alias("component"))
            )
        )
        leader_edges = forest.selectExpr("drawn AS a", "node AS b")
        contracted = relabel(
            relabel(leader_edges, "a", contractions[-1]), "b", contractions[-1]
        ).filter("a != b")
        edges = scratch.store(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    components = forest.selectExpr("node", "smallest AS component")
    if not contractions:
        return components
    for contraction in reversed(contractions):
        components = scratch.store(relabel(contraction, "component", components))
    min_labels = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return scratch.store(relabel(components, "component", scratch.store(min_labels)))
