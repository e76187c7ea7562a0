"""Task-local bin packing: best-fit decreasing, plus lower bounds for evaluating packing quality."""

from bisect import bisect_left, insort

import numpy as np

from lotledger.llm.kernels.arrays import lengths_to_offsets

# Number of Fekete-Schepers rounding functions to evaluate.
ROUNDINGS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the open bin with the tightest fit."""
    assignments = np.empty(len(lengths), np.int64)
    num_bins = 0
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        idx = bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[idx]
        assignments[item], free_space = bin_id, free_space - length
        if free_space not in bins_by_free_space:
            insort(free_spaces, free_space)
        bins_by_free_space.setdefault(free_space, []).append(bin_id)
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function rescales lengths so that items that fit in a bin still fit, so the rescaled total gives a
    lower bound. This takes the best bound over the composition of two families. The first drops items shorter than a
    cutoff and assigns a full bin to items that leave less free space than the cutoff. The second rounds down to
    multiples of 1 / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    cum_counts = lengths_to_offsets(counts)
    upper_cutoffs = capacity - cutoffs + 1
    scales = [(sizes, capacity)]
    for k in range(1, ROUNDINGS + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        scales.append(
            (np.where(remainder == 0, sizes * k, quotient * capacity), capacity * k)
        )
    best_bound = 0
    for scaled_sizes, bin_size in scales:
        cum_weights = lengths_to_offsets(scaled_sizes * counts)
        weights = (
            cum_weights[upper_cutoffs]
            - cum_weights[cutoffs]
            + bin_size * (len(lengths) - cum_counts[upper_cutoffs])
        )
        best_bound = max(best_bound, -(-int(weights.max()) // bin_size))
    return best_bound
