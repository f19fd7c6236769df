"""Connected components using distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from setlake.llm.frames import range_partition, materialize_to_scratch, task_count
from setlake.operators.joins import skew_join

EDGE_SCHEMA = "a bigint, b bigint"

_MIN_EDGES_PER_TASK = 5_000


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in ``edges`` (non-null ``a`` and ``b``) with the smallest reachable node as ``component``.

    Each task runs union-find on its partition of the edges. Trees from different tasks that share a node
    belong to the same component, so their root pairs form a smaller graph that is solved recursively.
    No task holds more than about ``edges_per_task`` edges, even if all edges share one node.
    """
    return _compute_components(
        materialize_to_scratch(edges.select("a", "b")), edges_per_task, depth=0
    )


def _compute_components(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    n_edges = edges.count()
    if not n_edges:
        return edges.toDF("node", "component")
    n_tasks = task_count(
        edges.sparkSession, n_edges, _MIN_EDGES_PER_TASK, edges_per_task
    )
    # Partition edges by their smaller endpoint hash, so chains contract regardless of node numbering.
    endpoint_hashes = [xxhash64(endpoint, lit(depth)) for endpoint in ("a", "b")]
    partitioned = range_partition(
        edges, n_tasks, least(*endpoint_hashes), greatest(*endpoint_hashes)
    )
    trees = materialize_to_scratch(
        partitioned.mapInArrow(_union_find_partition, "node bigint, root bigint")
    )
    if n_tasks == 1:
        return trees.withColumnRenamed("root", "component")

    parents = trees.groupBy("node").agg(
        F.min("root").alias("parent"), F.max("root").alias("other")
    )
    multi_root_nodes = parents.filter(col("parent") != col("other"))
    root_edges = skew_join(trees, multi_root_nodes, ["node"]).filter(
        col("root") != col("parent")
    )
    root_components = _compute_components(
        materialize_to_scratch(
            root_edges.select("parent", "root").distinct().toDF("a", "b")
        ),
        edges_per_task,
        depth + 1,
    )
    return skew_join(
        parents, root_components.withColumnRenamed("node", "parent"), ["parent"], "left"
    ).select("node", coalesce("component", "parent").alias("component"))


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield pa.record_batch(
            list(union_find(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "root"],
        )


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node connected to each."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    return (
        nodes,
        nodes[find_roots(len(nodes), node_indices[: len(a)], node_indices[len(a) :])],
    )


def find_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on zero-indexed nodes: repeatedly attach each root to its smallest neighbor and compress paths."""
    parents = np.arange(n_nodes)
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        a, b = parents[a], parents[b]
    return parents


def spanning_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge between each non-root node and its root, preserving the original graph's connectivity."""
    is_non_root = nodes != roots
    return pa.record_batch([roots[is_non_root], nodes[is_non_root]], ["a", "b"])
