"""Connected components over an edge list, without collecting the graph or any component on one machine."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from reviewsift.llm.batches import Batches
from reviewsift.llm.groups import salted_left_join


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find on index pairs. ``roots`` maps each index to the smallest index in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_component_roots(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its connected component as ``parent``.

    Each edge connects a ``node`` to a smaller ``parent``, both bigint. Edges are repeatedly partitioned
    by node and merged within each partition until every node has one parent. Pointer jumping then
    flattens the forest. ``checkpoint`` saves each iteration, so losing an executor recomputes only one.
    """
    while True:
        partitioned_df = edges_df.select("node", "parent").repartition("node")
        edges_df = checkpoint(
            partitioned_df.mapInArrow(
                _merge_partition_edges, "node bigint, parent bigint, moved boolean"
            )
        )
        if edges_df.filter("moved").isEmpty():
            break
    while True:
        grandparents_df = edges_df.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        updated_df = salted_left_join(
            edges_df, grandparents_df, "parent", "node"
        ).select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            col("grandparent").isNotNull().alias("moved"),
        )
        edges_df = checkpoint(updated_df)
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")


def _merge_partition_edges(batches: Batches) -> Batches:
    """Map each non-root node to the smallest node in its partition-local connected component."""
    if not (partition_batches := list(batches)):
        return
    table = pa.Table.from_batches(partition_batches)
    nodes, endpoint_indices = np.unique(
        [table["node"].to_numpy(), table["parent"].to_numpy()], return_inverse=True
    )
    children, parents = endpoint_indices.reshape(2, -1)
    roots = union_sets(np.arange(len(nodes)), children, parents)
    had_no_parent = np.ones(len(nodes), bool)
    had_no_parent[children] = False
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {
            "node": nodes[is_non_root],
            "parent": nodes[roots[is_non_root]],
            "moved": had_no_parent[is_non_root],
        }
    )
