"""Deterministic k-means that is independent of how the rows are partitioned.

MLlib's initialisation depends on partitioning and runs only once. This module picks the best of several restarts
on a small, weighted, hash-based sample (Bachem et al., "Scalable k-Means Clustering via Lightweight Coresets",
2018), then runs Lloyd's algorithm over all rows, one aggregation per iteration, until no assignment changes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from recenso.functions.arithmetic import number, uniform_hash
from recenso.operators.grouping import aggregate

SEED_SAMPLE = 5000
SEED_STARTS = 10


def k_means(points: DataFrame, key: str, features: Sequence[str], k: int) -> DataFrame:
    """Add each row's `cluster_id` and its `distance` to that cluster's mean.

    The features must be standardised. Clusters are numbered from 1 by the mean of the first feature.
    No cluster is empty, and there are fewer than `k` only if there are fewer than `k` distinct points.
    """
    num_points = points.count()
    if num_points == 0:
        return points.selectExpr("*", "1 AS cluster_id", "0D AS distance")
    centres = _seed_centres(points, key, features, k, num_points)
    means, _ = _lloyd_step(points, features, centres, centres)
    seen_means = set()
    # Every iteration lowers the cost, so only rounding at an exact tie could cause a cycle.
    while means.tobytes() not in seen_means:
        seen_means.add(means.tobytes())
        next_means, num_reassigned = _lloyd_step(points, features, means, centres)
        if not num_reassigned:
            break
        while len(next_means) < len(means):
            means = _add_farthest_centres(points, features, next_means, len(means))
            next_means, _ = _lloyd_step(points, features, means, means)
        centres, means = means, next_means

    cluster_ids = np.lexsort(means.T[::-1]).argsort() + 1
    return points.selectExpr(
        "*", f"{_nearest_centre_expr(features, centres)} AS _cluster"
    ).selectExpr(
        *points.columns,
        f"array({', '.join(map(str, cluster_ids))})[_cluster] AS cluster_id",
        f"sqrt({_squared_distances(features, means)}[_cluster]) AS distance",
    )


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> str:
    diffs = [
        [f"({name} - {number(value)})" for name, value in zip(features, centre)]
        for centre in centres
    ]
    return f"array({', '.join(' + '.join(f'{diff} * {diff}' for diff in row) for row in diffs)})"


def _nearest_centre_expr(features: Sequence[str], centres: np.ndarray) -> str:
    distances = _squared_distances(features, centres)
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def _lloyd_step(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Assign rows to `centres`; return the non-empty clusters' means and the count reassigned since `prev_centres`."""
    assignments = points.selectExpr(
        *features,
        f"{_nearest_centre_expr(features, centres)} AS cluster",
        f"{_nearest_centre_expr(features, prev_centres)} AS was",
    )
    mean_expr = f"array({', '.join(f'avg({name})' for name in features)})"
    clusters = sorted(
        aggregate(
            assignments, ["cluster"], mean=mean_expr, moved="count_if(cluster <> was)"
        ).collect()
    )
    return np.array([cluster.mean for cluster in clusters]), sum(
        cluster.moved for cluster in clusters
    )


def _add_farthest_centres(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, k: int
) -> np.ndarray:
    """Add centres by farthest-first traversal until there are `k` or no distinct points remain."""
    while len(centres) < k:
        min_distance_expr = f"array_min({_squared_distances(features, centres)})"
        distance, *farthest = points.selectExpr(
            f"max(struct({min_distance_expr}, {', '.join(features)}))"
        ).first()[0]
        if distance == 0:
            break
        centres = np.vstack([centres, farthest])
    return centres


def _seed_centres(
    points: DataFrame, key: str, features: Sequence[str], k: int, num_points: int
) -> np.ndarray:
    # Oversample points far from the mean. For standardised features the probabilities sum to at most `SEED_SAMPLE`.
    mean_square = (
        f"({' + '.join(f'{name} * {name}' for name in features)}) / {len(features)}"
    )
    probability = (
        f"least(1D, {number(SEED_SAMPLE / num_points / 2)} * (1 + {mean_square}))"
    )
    sample = (
        points.filter(f"{uniform_hash(key)} < {probability}")
        .selectExpr(*features, f"{probability} AS chance")
        .toArrow()
    )
    sample, counts = np.unique(
        np.column_stack(sample.columns), axis=0, return_counts=True
    )
    sample, weights = sample[:, :-1], counts / sample[:, -1]

    rng = np.random.default_rng(0)
    _, centres = min(
        (_fit_sample(sample, weights, k, rng) for _ in range(SEED_STARTS)),
        key=lambda fit: fit[0],
    )
    return _add_farthest_centres(points, features, centres, k)


def _fit_sample(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Fit weighted k-means to distinct points with k-means++ initialisation, and return the cost and centres."""
    if len(sample) <= k:
        return 0.0, sample

    def compute_sq_distances(centres: Sequence[np.ndarray]) -> np.ndarray:
        return np.stack(
            [
                np.square(sample - centre) @ np.ones(sample.shape[1])
                for centre in centres
            ]
        )

    centres, seed_weights = [], weights
    for _ in range(k):
        centres.append(rng.choice(sample, p=seed_weights / seed_weights.sum()))
        seed_weights = weights * compute_sq_distances(centres).min(axis=0)
    cost = np.inf
    while True:
        sq_distances = compute_sq_distances(centres)
        cost, prev_cost = weights @ sq_distances.min(axis=0), cost
        member_weights = weights * (
            sq_distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        )
        non_empty = member_weights.any(axis=1)
        if cost >= 0.9999 * prev_cost:
            return cost, np.array(centres)[non_empty]
        centres = (
            member_weights[non_empty]
            @ sample
            / member_weights[non_empty].sum(axis=1, keepdims=True)
        )
