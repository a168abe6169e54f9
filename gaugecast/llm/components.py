"""Connected components: in-memory union-find and a distributed DataFrame implementation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize_and_count


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after adding edges (`left`, `right`). A root is its component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Convert edges (`id`, `other`) to (`id`, `component`) for every linked node, labelling components by smallest ID.

    Edges point to the smaller node. Each iteration reattaches a node's other parents to its smallest parent and applies
    pointer jumping, until every component is a star. The edge count never grows, and chains halve in length.
    The skew from high-degree nodes is confined to a join that Spark can split.
    """
    node, parent, min_parent, min_grandparent = map(
        F.col, ("id", "parent", "lowest", "next_lowest")
    )
    directed_edges = edges.select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("parent")
    )
    parent_edges, num_changed = materialize_and_count(
        directed_edges.filter(node != parent).distinct(), F.lit(True)
    )
    while num_changed:
        min_parents = broadcast_if_small(
            parent_edges.groupBy("id").agg(F.min(parent).alias("lowest"))
        )
        needs_reattach = parent != min_parent
        updated_edges = (
            parent_edges.join(min_parents, "id")
            .join(min_parents.toDF("parent", "next_lowest"), "parent", "left")
            .groupBy(
                F.when(needs_reattach, parent).otherwise(node).alias("id"),
                F.when(needs_reattach, min_parent)
                .otherwise(F.coalesce(min_grandparent, parent))
                .alias("parent"),
            )
            .agg(F.bool_or(needs_reattach | min_grandparent.isNotNull()).alias("moved"))
        )
        parent_edges, num_changed = materialize_and_count(updated_edges, F.col("moved"))
    roots = parent_edges.select(
        parent.alias("id"), parent.alias("component")
    ).distinct()
    return parent_edges.select(node, parent.alias("component")).union(roots)
