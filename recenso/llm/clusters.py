"""Clustering by connected components, without materialising every edge of a dense cluster.

Each task reduces its edges to one per node, and the results are then merged across tasks.
"""

import numpy as np
from pyspark.sql import DataFrame

from recenso.operators.components import connected_components
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup


class UnionFind:
    """Task-local union-find over nodes 0 to `size` - 1. `roots` maps each node to the smallest in its component."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label (node, first_id, ...) rows with `component_id`, the smallest first_id reachable via (node, other) edges."""
    roots_df = connected_components(
        edges_df.selectExpr("0 AS graph", "node", "other")
    ).drop("graph")
    joined_df = nodes_df.join(roots_df, "node", "left").selectExpr(
        *nodes_df.columns, "coalesce(root, node) AS root"
    )
    return join_lookup(
        joined_df,
        aggregate(joined_df, ["root"], component_id="min(first_id)"),
        ["root"],
    ).drop("root", "first_id")
