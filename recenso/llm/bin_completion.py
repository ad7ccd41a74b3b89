"""Bin completion over a histogram of item lengths.

Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Items of equal length are
interchangeable, so a plan only records how many bins use each packing pattern. The cost therefore
depends on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

BinPattern = tuple[int, ...]

SEARCH_STEPS = 20_000
# Number of search levels between attempts to complete a partial plan with best-fit decreasing.
INCUMBENT_INTERVAL = 16


def best_fit_decreasing(counts: np.ndarray) -> Counter[BinPattern]:
    """Pack items using best-fit decreasing.

    `counts[n]` is the number of items of length n, and the last index is the bin capacity.
    """
    capacity = len(counts) - 1
    bins: list[tuple[int, BinPattern, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, pattern, num_bins = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, (), remaining)
            )
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            insort(
                bins,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    bins_used,
                ),
            )
            if pattern and num_bins > bins_used:
                insort(bins, (free_space, pattern, num_bins - bins_used))
            remaining -= items_per_bin * bins_used
    plan: Counter[BinPattern] = Counter()
    for _, pattern, num_bins in bins:
        plan[pattern] += num_bins
    return plan


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Compute a lower bound on the number of bins from the total tokens plus unavoidable waste.

    The waste is the space that shorter items cannot fill in bins holding an item over half the capacity.
    """
    capacity = len(counts) - 1
    short_lengths = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        short_lengths * (counts[capacity - short_lengths] - counts[short_lengths])
    ).max()
    return -(-(_count_tokens(counts) + int(waste)) // capacity)


def _count_tokens(counts: np.ndarray) -> int:
    return int(counts @ np.arange(len(counts)))


def _iter_completions(
    available: list[int], free_space: int, max_waste: int
) -> Iterator[BinPattern]:
    """Yield sets of available items that fit `free_space`, least waste first, preferring longer items on ties."""
    if free_space == 0 or available[free_space]:
        # A single item that fits exactly dominates every other completion.
        yield (free_space,) if free_space else ()
        return
    lengths = [length for length in range(free_space, 0, -1) if available[length]]
    # Subset-sum bitsets: bit s of reachable[i] is set if items of the first i lengths can sum to s.
    reachable = [1]
    for length in lengths:
        sums = reachable[-1]
        for _ in range(min(available[length], free_space // length)):
            sums |= sums << length
        reachable.append(sums & ((2 << free_space) - 1))

    def iter_subsets_with_sum(total: int, num_lengths: int) -> Iterator[BinPattern]:
        if total == 0:
            yield ()
        elif reachable[num_lengths] >> total & 1:
            for idx, shortest in enumerate(lengths[:num_lengths]):
                for copies in range(1, min(available[shortest], total // shortest) + 1):
                    if reachable[idx] >> (total - copies * shortest) & 1:
                        for longer_items in iter_subsets_with_sum(
                            total - copies * shortest, idx
                        ):
                            yield longer_items + (shortest,) * copies

    for total in range(free_space, max(free_space - max_waste, 0) - 1, -1):
        yield from iter_subsets_with_sum(total, len(lengths))


def _is_dominated(completion: BinPattern, unused: np.ndarray, waste: int) -> bool:
    """Check whether an unused item could be added, replace a shorter one, or replace several of no greater total."""
    item_lengths: set[int] = set()
    multi_item_sums: set[int] = set()
    for length in completion:
        multi_item_sums |= {total + length for total in item_lengths | multi_item_sums}
        item_lengths.add(length)
    ranges = [(s + 1, s + waste) for s in (0, *item_lengths)] + [
        (s, s + waste) for s in multi_item_sums
    ]
    return any(unused[low : high + 1].any() for low, high in ranges)


def _iter_branches(
    counts: np.ndarray, bin_budget: int
) -> Iterator[tuple[BinPattern, int]]:
    """Yield (pattern, repeat count) pairs that include the longest item and waste no more than `bin_budget` allows."""
    capacity = len(counts) - 1
    longest = int(np.flatnonzero(counts)[-1])
    available = counts.tolist()
    available[longest] -= 1
    for completion in _iter_completions(
        available, capacity - longest, bin_budget * capacity - _count_tokens(counts)
    ):
        pattern = (longest, *completion)
        max_repeats = min(
            int(counts[length]) // copies for length, copies in Counter(pattern).items()
        )
        # The maximum repeat count descends the search tree quickly; a count of one keeps the search exhaustive.
        for repeats in sorted({max_repeats, 1}, reverse=True):
            yield pattern, repeats


@dataclass
class _SearchNode:
    """A partial plan, with its most recent pattern, remaining item counts and unexplored branches."""

    filling: BinPattern
    times: int
    bins: int
    counts: np.ndarray
    branches: Iterator[tuple[BinPattern, int]]


def plan_bins(
    histogram: Mapping[int, int], capacity: int, search_steps: int = SEARCH_STEPS
) -> Counter[BinPattern]:
    """Return the number of bins per pattern, given the item count for each length from 1 to `capacity`.

    The plan always packs every item and is never worse than best-fit decreasing. It is optimal
    unless the branch-and-bound search exhausts `search_steps` first.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    incumbent = best_fit_decreasing(counts)
    lower_bound = bin_count_lower_bound(counts)
    upper_bound = incumbent.total()
    path = [_SearchNode((), 0, 0, counts, _iter_branches(counts, upper_bound - 1))]
    for _ in range(search_steps):
        if not path or upper_bound == lower_bound:
            break
        node = path[-1]
        pattern, repeats = next(node.branches, ((), 0))
        if not repeats or node.bins + bin_count_lower_bound(node.counts) >= upper_bound:
            path.pop()
            continue
        pattern_counts = np.bincount(pattern, minlength=capacity + 1)
        remaining = node.counts - repeats * pattern_counts
        bins = node.bins + repeats
        cannot_improve = bins + bin_count_lower_bound(remaining) >= upper_bound
        if cannot_improve or _is_dominated(
            pattern[1:], node.counts - pattern_counts, capacity - sum(pattern)
        ):
            continue
        path.append(
            _SearchNode(
                pattern,
                repeats,
                bins,
                remaining,
                (
                    _iter_branches(remaining, upper_bound - 1 - bins)
                    if remaining.any()
                    else iter(())
                ),
            )
        )
        if len(path) % INCUMBENT_INTERVAL == 0 or not remaining.any():
            plan = best_fit_decreasing(remaining)
            if bins + plan.total() < upper_bound:
                for step in path[1:]:
                    plan[step.filling] += step.times
                incumbent, upper_bound = plan, plan.total()
    return incumbent
