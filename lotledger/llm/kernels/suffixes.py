"""Suffix sampling for a block of texts, and suffix sorting and comparison within a bucket."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotledger.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from lotledger.llm.kernels.words import sliding_uint64

# Sample windows in batches small enough to fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Sampled suffixes. All windows within bytes ``starts`` to ``stops`` of a text are anchored at ``positions``."""

    texts: np.ndarray
    starts: np.ndarray
    positions: np.ndarray
    stops: np.ndarray


def sample_anchors(texts: pa.Array, length: int, lead: int) -> Anchors:
    """Select an anchor in each window of ``length`` bytes, at least ``lead`` bytes before the end of the window.

    The anchor is the window's minimizer: the first position whose next eight bytes have the smallest hash. It depends
    only on the window's content, so identical windows get the same offset and adjacent windows usually share an anchor.
    """
    data, offsets = from_binary(texts)
    ngrams = sliding_uint64(data)
    num_candidates = length - lead + 1
    num_windows = max(0, len(data) - length + 1)
    run_starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, num_windows, WINDOWS_PER_STEP):
        hashes = (
            ngrams[
                start : min(start + WINDOWS_PER_STEP, num_windows) + num_candidates - 1
            ]
            * GOLDEN_GAMMA
        )
        minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        change_points = run_offsets(minimizers)[:-1]
        run_starts.append(start + change_points)
        anchors.append(
            start + (minimizers[change_points] & POSITION_MASK).astype(np.int64)
        )
    run_starts, anchors = np.concatenate([*run_starts, [num_windows]]), np.concatenate(
        anchors
    )
    runs = run_offsets(anchors)
    run_starts, anchors = run_starts[runs], anchors[runs[:-1]]

    rows = np.searchsorted(offsets, anchors, "right") - 1
    starts = np.maximum(run_starts[:-1], offsets[rows])
    stops = np.minimum(run_starts[1:] - 1 + length, offsets[rows + 1])
    has_window = stops - starts >= length
    return Anchors(
        rows[has_window],
        *((pos - offsets[rows])[has_window] for pos in (starts, anchors, stops)),
    )


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a symbol matrix, using three-way radix quicksort.

    Each range of rows is partitioned around a pivot symbol at its current depth, and only the equal partition advances
    to the next symbol. Each pass partitions all unsorted ranges at once.
    """
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(strings)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < strings.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        rows = order[concat_ranges(starts, sizes)]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        keys = strings[rows, depths[range_ids]]
        pivots = strings[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = (keys >= pivots).astype(np.int8) + (keys > pivots)
        sizes = np.bincount(
            3 * range_ids + partition_ids, minlength=3 * len(sizes)
        ).reshape(-1, 3)
        starts = starts[:, None] + sizes.cumsum(axis=1) - sizes
        for partition in range(3):
            order[concat_ranges(starts[:, partition], sizes[:, partition])] = rows[
                partition_ids == partition
            ]
        starts = starts.ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def compare_windows(
    left_contexts: pa.Array, suffixes: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows in a bucket, given the bytes before each anchor and the suffix starting at it.

    Two windows that start ``shift`` bytes before their anchors are equal if their suffixes share ``length - shift``
    bytes and their left contexts share ``shift``. Each condition holds within a run of the corresponding sort order.

    Returns:
        Two boolean matrices indexed by row and ``shift``. The first flags windows duplicated within the bucket. The
        second flags one copy of each window in the bucket's first or last run, which may extend to an adjacent bucket.
    """
    right_rank, right_lcp, right_sizes = _sort_byte_strings(*from_binary(suffixes))
    data, offsets = from_binary(left_contexts)
    left_rank, left_lcp, left_sizes = _sort_byte_strings(
        data[::-1], offsets[-1] - offsets[::-1]
    )
    left_rank = left_rank[::-1]
    left_sizes = left_sizes[::-1]

    is_duplicate, is_boundary = np.zeros((2, left_sizes.max() + 1, len(suffixes)), bool)
    for shift in range(len(is_duplicate)):
        rows = np.flatnonzero((left_sizes >= shift) & (right_sizes >= length - shift))
        right_runs = lengths_to_offsets(right_lcp < length - shift)
        left_runs = lengths_to_offsets(left_lcp < shift)
        right_run = right_runs[right_rank[rows]]
        window_keys = right_run * len(suffixes) + left_runs[left_rank[rows]]
        _, first_idx, inverse, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate[shift, rows] = counts[inverse] > 1
        is_boundary[shift, rows[first_idx]] = (right_run[first_idx] == 0) | (
            right_run[first_idx] == right_runs[-1]
        )
    return is_duplicate.T, is_boundary.T


def flag_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of each run of true values."""
    rows, columns = np.nonzero(np.diff(flags, axis=1, prepend=False, append=False))
    return rows[::2], columns[::2], columns[1::2] - 1


def _sort_byte_strings(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort zero-padded byte strings and return their ranks, longest common prefix (LCP) array and unpadded sizes."""
    sizes = np.diff(offsets)
    padded = np.zeros((len(sizes), 8 * max(1, (sizes.max() + 7) // 8)), np.uint8)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = data
    order = multikey_quicksort(padded.view(">u8"))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    padded = padded[order]
    mismatches = padded[1:] != padded[:-1]
    return (
        ranks,
        np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), padded.shape[1]),
        sizes,
    )
