"""Hamming-distance self-join of 64-bit fingerprints by pairwise traversal of a binary trie.

Each node pair accumulates the number of bits in which its paths differ, and is pruned once that
exceeds the error budget. The top of the trie is traversed with joins, four levels at a time, until
both nodes of a pair are small enough for a single task to finish the traversal. Dense regions are
split to a greater depth before being assigned to tasks.

Fingerprints within distance d differ by at most d // 2 bits in one of their halves. There are therefore
two tries, one starting with each half, and the first 32 levels of both allow only that many differences.
This keeps the number of candidate pairs near n log n for a distance of 3, with no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenso.llm.clusters import UnionFind
from recenso.operators.grouping import aggregate, union_all
from recenso.operators.joins import join_lookup
from recenso.session import materialize, summary_frame

BITS = 64
STRIDE = 4
NODE_SIZE = 50_000
PAIRS_PER_STEP = 2**15

_CHILD_MASK = 2**STRIDE - 1


def error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between the first `depth` bits of two paths."""
    return max_distance // 2 if depth <= BITS // 2 else max_distance


def find_close_pairs(
    paths: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs in `paths`, which must be sorted, distinct and under one or two nodes at `depth`.

    A node is a range of the sorted paths. Pairs are traversed depth-first in bounded batches.
    """
    cumulative_ones = np.zeros((BITS, len(paths) + 1), np.int32)
    for level in range(depth, BITS):
        np.cumsum(
            (paths >> np.uint64(BITS - 1 - level)).astype(np.uint8) & 1,
            out=cumulative_ones[level, 1:],
        )
    prefixes = paths >> np.uint64(BITS - depth)
    split = np.searchsorted(prefixes, prefixes[-1])
    root_pair = [
        [0],
        [split or len(paths)],
        [split],
        [len(paths)],
        [np.bitwise_count(prefixes[0] ^ prefixes[-1])],
    ]
    stack = [(depth, np.array(root_pair, np.int32))]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            stack += [(level, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        # When both nodes hold a single path there is no more branching, so compare the paths directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_close = (left != right) & (
            np.bitwise_count(paths[left] ^ paths[right]) <= max_distance
        )
        if is_close.any():
            yield left[is_close], right[is_close]
        if not is_leaf_pair.all():
            budget = error_budget(level + 1, max_distance)
            stack.append(
                (
                    level + 1,
                    _expand_child_pairs(
                        pairs[:, ~is_leaf_pair], cumulative_ones[level], budget
                    ),
                )
            )


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, budget: int
) -> np.ndarray:
    """Expand each (left start, left end, right start, right end, errors) column into its child pairs within `budget`."""
    left_start, left_end, right_start, right_end, errors = pairs
    left_split = left_end - (cumulative_ones[left_end] - cumulative_ones[left_start])
    right_split = right_end - (
        cumulative_ones[right_end] - cumulative_ones[right_start]
    )
    # A node paired with itself would yield both (0, 1) and (1, 0), so push the duplicate over budget.
    mirrored_errors = np.where(left_start == right_start, budget + 1, errors + 1)
    children = np.hstack(
        [
            [left_start, left_split, right_start, right_split, errors],
            [left_split, left_end, right_split, right_end, errors],
            [left_start, left_split, right_split, right_end, errors + 1],
            [left_split, left_end, right_start, right_split, mirrored_errors],
        ]
    )
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= budget),
    ]


def _descend(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Return the pairs of `nodes` one stride below `pairs` that are within `budget`, with the larger node's size."""
    left_nodes = nodes.selectExpr(
        "trie",
        f"shiftrightunsigned(prefix, {STRIDE}) AS left",
        "prefix",
        "size AS left_size",
    )
    flips = F.explode(F.sequence(F.lit(0), F.lit(_CHILD_MASK))).alias("flips")
    candidates = (
        pairs.join(left_nodes, ["trie", "left"])
        .select("*", flips)
        .selectExpr(
            "trie",
            "prefix AS left",
            f"shiftleft(right, {STRIDE}) | ((prefix & {_CHILD_MASK}) ^ flips) AS right",
            "errors + bit_count(flips) AS errors",
            "left_size",
        )
        .filter(f"errors <= {budget} AND left ^ {-(2**63)} <= right ^ {-(2**63)}")
    )
    matched = candidates.join(
        nodes.withColumnRenamed("prefix", "right"), ["trie", "right"]
    )
    return matched.selectExpr(
        "trie", "left", "right", "errors", "greatest(size, left_size) AS size"
    )


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, node_size: int = NODE_SIZE
) -> DataFrame:
    """Return (node, other) edges that form the same connected components as all pairs within `max_distance`.

    `fingerprints` must have distinct `node` values. No task receives more than twice `node_size` fingerprints at a time.
    """

    def find_local_edges(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        trie, depth = key[0].as_py(), key[1].as_py()
        paths = np.sort(group["path"].to_numpy().view(np.uint64))
        union_find = UnionFind(len(paths))
        for left, right in find_close_pairs(paths, depth, max_distance):
            union_find.link(left, right)
        nodes = (
            (paths << np.uint64(32)) | (paths >> np.uint64(32)) if trie else paths
        ).view(np.int64)
        non_roots = np.flatnonzero(union_find.roots != np.arange(len(paths)))
        return pa.table(
            {"node": nodes[non_roots], "other": nodes[union_find.roots[non_roots]]}
        )

    rotations_expr = "array(node, shiftleft(node, 32) | shiftrightunsigned(node, 32))"
    paths = fingerprints.selectExpr(f"posexplode({rotations_expr}) AS (trie, path)")
    roots = [(trie, 0, 0, 0) for trie in (0, 1)]
    pairs = summary_frame(
        fingerprints.sparkSession, roots, "trie int, left long, right long, errors int"
    )
    assigned_paths = []
    for depth in range(STRIDE, BITS + 1, STRIDE):
        paths = paths.selectExpr(
            "trie", "path", f"shiftrightunsigned(path, {BITS - depth}) AS prefix"
        )
        nodes = aggregate(paths, ["trie", "prefix"], size="count(*)")
        pairs = materialize(_descend(pairs, nodes, error_budget(depth, max_distance)))
        pair_nodes = pairs.selectExpr(
            "*",
            f"{depth} AS depth",
            "explode(array_distinct(array(left, right))) AS prefix",
        )
        fits_in_task = F.col("size") <= node_size
        assigned_paths.append(
            join_lookup(paths, pair_nodes.filter(fits_in_task), ["trie", "prefix"])
        )
        pairs = pairs.filter(~fits_in_task).drop("size")
        if not pairs.count():
            break
        paths = materialize(
            join_lookup(
                paths, pair_nodes.filter(~fits_in_task), ["trie", "prefix"], "left_semi"
            )
        )
    task_inputs = union_all(assigned_paths).select(
        "trie", "depth", "left", "right", "path"
    )
    return task_inputs.groupBy("trie", "depth", "left", "right").applyInArrow(
        find_local_edges, "node long, other long"
    )
