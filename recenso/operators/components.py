"""Connected components using alternating large-star and small-star operations.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every step is a min aggregation
and a join, so no task holds a node's whole neighbourhood, and the number of edges never grows.
"""

from pyspark.sql import DataFrame

from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute (graph, node, root) component assignments from undirected (graph, node, other) edges.

    Each `graph` value identifies a separate graph. A component's root is its smallest node and has no output row.
    """
    edges = input_edges.selectExpr(
        "graph", "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = materialize(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("graph", "node", "root")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return aggregate(edges, ["graph", "high"], lowest="min(low)").withColumnRenamed(
        "high", node_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, _find_min_neighbours(edges, "low"), ["graph", "low"], "left"
    )
    return joined.selectExpr("graph", "high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, _find_min_neighbours(edges, "high"), ["graph", "high"], "left"
    )
    return joined.selectExpr(
        "graph", "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "graph", "stack(2, high, true, low, false) AS (node, points)"
    )
    return (
        aggregate(
            endpoints, ["graph", "node"], unsettled="any(points) AND count(*) > 1"
        )
        .filter("unsettled")
        .isEmpty()
    )
