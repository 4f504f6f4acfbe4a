"""Best-fit decreasing bin packing for a single partition, and a lower bound on the optimal bin count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from ledgermart.llm.arrays import sizes_to_offsets

_ROUNDING_STEPS = np.arange(1, 33)[:, None]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, assigning items longest first to the fullest bin they fit in."""
    assignments = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_index = capacity, num_bins
            num_bins += 1
        assignments[item] = bin_index
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_mask |= 1 << (free_space - length)
    return assignments


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms lengths so that items that fit in one bin still do, so the transformed volume
    is also a lower bound. This takes the tightest bound from two families of such functions (Fekete and Schepers,
    "New classes of fast lower bounds for bin packing problems", 2001).
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        _threshold_bound(sizes, counts, capacity),
        _rounding_bound(sizes, counts, capacity),
    )


def _threshold_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Compute a bound by ignoring items below a threshold and counting those above capacity - threshold as full bins."""
    thresholds = np.append(sizes[2 * sizes <= capacity], 0)
    prefix_volume = sizes_to_offsets(sizes * counts)
    prefix_count = sizes_to_offsets(counts)
    start = np.searchsorted(sizes, thresholds)
    end = np.searchsorted(sizes, capacity - thresholds, side="right")
    medium_item_bins = (
        prefix_volume[end] - prefix_volume[start] + capacity - 1
    ) // capacity
    return int((prefix_count[-1] - prefix_count[end] + medium_item_bins).max())


def _rounding_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Compute a bound by counting each item larger than j / (k + 1) of a bin as j / k of a bin."""
    quotients, remainders = np.divmod((_ROUNDING_STEPS + 1) * sizes, capacity)
    volumes = (
        np.where(remainders == 0, sizes * _ROUNDING_STEPS, quotients * capacity)
        @ counts
    )
    capacities = _ROUNDING_STEPS.ravel() * capacity
    return int(((volumes + capacities - 1) // capacities).max())
