"""Exact nearest-neighbour search in low dimensions, without comparing all pairs.

Space is partitioned into cells with roughly equal point counts. Each point first searches its own cell,
which bounds the distance to its neighbours, and then searches only the other cells within that bound.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.operators.kdtree import KdTree
from recenso.operators.ordered import top_per_group
from recenso.session import materialize

# Pickle these functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_POINTS = 2048
MAX_CELLS = 2**15
SAMPLE_PER_CELL = 32
# Maximum number of queries from other cells that one task handles for a cell.
TASK_VISITORS = 100_000


def nearest_outside_group(
    points: DataFrame,
    key: Sequence[str],
    group_col: str,
    features: Sequence[str],
    k: int,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Find each point's `k` nearest neighbours from other groups, by Euclidean distance.

    `key` identifies a point and includes `group_col`; the features must be finite. Returns the key,
    a 1-based `ranking`, the neighbour's key as the `peer` struct, and the `distance`.
    """
    points = points.selectExpr(*key, f"array({', '.join(features)}) AS location")
    # Keeping k points per group and 2k in total at each location leaves every point k eligible neighbours,
    # if that many existed. Duplicate locations are therefore searched once, and the results joined back.
    candidates = top_per_group(points, ["location", group_col], key, k).drop("ranking")
    candidates = top_per_group(candidates, ["location"], key, 2 * k)
    search_points = candidates.selectExpr(
        "location",
        f"xxhash64({group_col}) AS owner",
        f"struct({', '.join(key)}) AS peer",
    )

    matches = _search_neighbours(materialize(search_points), k, cell_points).selectExpr(
        "location", "explode(matches) AS match"
    )
    neighbours = aggregate(
        matches, ["location"], matches="sort_array(collect_set(match))"
    )
    top_k_expr = f"slice(filter(matches, match -> NOT match.peer.{group_col} <=> {group_col}), 1, {k})"
    ranked = join_lookup(points, neighbours, ["location"]).selectExpr(
        *key, f"posexplode({top_k_expr}) AS (place, match)"
    )
    return ranked.selectExpr(
        *key, "place + 1 AS ranking", "match.peer", "match.distance"
    )


def _search_neighbours(points: DataFrame, k: int, cell_points: int) -> DataFrame:
    """Return (location, matches) rows that together contain each point's k nearest neighbours from other owners."""
    peer_type = points.schema["peer"].dataType.simpleString()
    matches_type = f"array<struct<distance: double, peer: {peer_type}>>"
    count = points.count()
    if count == 0:
        return points.selectExpr("location", f"CAST(NULL AS {matches_type}) AS matches")
    cell_tree = _build_cell_tree(points, count, cell_points)

    result_schema = f"location array<double>, matches {matches_type}"
    assign_cell = F.arrow_udf(
        lambda locations: pa.array(cell_tree.leaf_of(_rotated_coordinates(locations))),
        "bigint",
    )
    points_by_cell = points.withColumn("cell", assign_cell("location")).groupBy("cell")
    # Safe to collect: one row per cell, so at most `MAX_CELLS` rows.
    owner_stats = points_by_cell.agg(F.min("owner"), F.max("owner")).toArrow()
    owner_range = np.zeros((2, 2 << cell_tree.depth), np.int64)
    owner_range[:, owner_stats["cell"].to_numpy()] = owner_stats[1], owner_stats[2]
    local_results = materialize(
        points_by_cell.applyInArrow(
            lambda table: _search_local_cell(table, cell_tree, owner_range, k),
            f"{result_schema}, owner bigint, peer {peer_type}, cell bigint, radius double, visits array<bigint>",
        )
    )
    remote_results = _cogroup_queries_by_cell(local_results).applyInArrow(
        lambda queries, candidates: _search_remote_cell(queries, candidates, k),
        result_schema,
    )
    return local_results.select("location", "matches").unionByName(remote_results)


def _cogroup_queries_by_cell(points: DataFrame) -> PandasCogroupedOps:
    """Cogroup each cell's points with task-sized batches of queries from other cells."""
    queries = points.selectExpr(
        "location", "owner", "radius", "explode(visits) AS cell"
    )
    # Safe to broadcast: one row per cell, so at most `MAX_CELLS` rows.
    task_counts = F.broadcast(
        aggregate(queries, ["cell"], tasks=f"1 + count(*) DIV {TASK_VISITORS}")
    )
    queries = queries.join(task_counts, "cell")
    queries = queries.selectExpr(
        "cell", "pmod(xxhash64(location), tasks) AS task", "location", "owner", "radius"
    )
    candidates = points.join(task_counts, "cell")
    candidates = candidates.selectExpr(
        "cell", "explode(sequence(0, tasks - 1))", "location", "owner", "peer"
    )
    # Re-alias the columns to avoid ambiguous references, as both sides derive from the same DataFrame.
    candidates = candidates.toDF("cell", "task", "location", "owner", "peer")
    return queries.groupBy("cell", "task").cogroup(candidates.groupBy("cell", "task"))


def _build_cell_tree(points: DataFrame, count: int, cell_points: int) -> KdTree:
    """Build a tree whose leaves are the cells, from a sample of at most about `MAX_CELLS * SAMPLE_PER_CELL` points."""
    depth = min(max(count // cell_points, 1), MAX_CELLS).bit_length() - 1
    fraction = min(1.0, max(SAMPLE_PER_CELL << depth, 4096) / count)
    sample = points.select("location", "owner").sample(fraction, seed=0).toArrow()
    return KdTree(
        _rotated_coordinates(sample["location"]), sample["owner"].to_numpy(), depth
    )


def _search_local_cell(
    residents: pa.Table, cell_tree: KdTree, owner_range: np.ndarray, k: int
) -> pa.Table:
    """Find neighbours among a cell's own points, and list the other cells that may contain closer ones.

    `owner_range` holds each cell's min and max owner, used to skip cells that contain only the query's owner.
    """
    coordinates = _rotated_coordinates(residents["location"])
    owners = residents["owner"].to_numpy()
    result, radius = _search_cell(
        residents, residents, cell_tree.reach(coordinates, owners, k), k
    )
    query_idx, cell = cell_tree.leaves_within(coordinates, radius)
    needs_remote_search = (cell != residents["cell"][0].as_py()) & (
        owner_range[:, cell] != owners[query_idx]
    ).any(axis=0)
    remote_cells = _group_into_lists(
        query_idx[needs_remote_search],
        pa.array(cell[needs_remote_search]),
        len(residents),
    )
    passthrough_cols = {name: residents[name] for name in ("owner", "peer", "cell")}
    return pa.table(
        {**result, **passthrough_cols, "radius": radius, "visits": remote_cells}
    )


def _search_remote_cell(queries: pa.Table, residents: pa.Table, k: int) -> pa.Table:
    if not (queries.num_rows and residents.num_rows):
        return pa.table({})
    return pa.table(
        _search_cell(queries, residents, queries["radius"].to_numpy(), k)[0]
    )


def _search_cell(
    queries: pa.Table, residents: pa.Table, radius: np.ndarray, k: int
) -> tuple[dict, np.ndarray]:
    """Return the cell's nearest points within each query's radius, and the radius tightened to the k-th match."""
    tree = KdTree(
        _rotated_coordinates(residents["location"]), residents["owner"].to_numpy()
    )
    query_idx, point_idx, distance = tree.nearest(
        _rotated_coordinates(queries["location"]),
        queries["owner"].to_numpy(),
        radius,
        k,
    )
    # Cast to make all nested fields nullable, matching the declared output schemas.
    locations = queries["location"].cast(pa.list_(pa.float64()))
    peers = residents["peer"].combine_chunks().take(point_idx)
    peers = peers.cast(pa.struct(field.with_nullable(True) for field in peers.type))
    matches = _group_into_lists(
        query_idx,
        pa.StructArray.from_arrays([distance, peers], ["distance", "peer"]),
        len(queries),
    )
    match_counts = np.bincount(query_idx, minlength=len(queries))
    radius = radius.copy()
    radius[match_counts == k] = distance[match_counts.cumsum()[match_counts == k] - 1]
    return {"location": locations, "matches": matches}, radius


def _group_into_lists(row_idx: np.ndarray, values: pa.Array, rows: int) -> pa.ListArray:
    """Group `values` by `row_idx` into a list array of length `rows`."""
    order = np.argsort(row_idx, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx[order], np.arange(rows + 1)), values.take(order)
    )


def _rotated_coordinates(locations: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert locations to a matrix and apply a fixed rotation.

    The rotation preserves distances but keeps a value shared by many points from lying on a split plane.
    """
    matrix = pc.list_flatten(locations).to_numpy().reshape(len(locations), -1)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(matrix.shape[1],) * 2)
    )
    return (matrix[:, :, None] * rotation).sum(axis=1)
