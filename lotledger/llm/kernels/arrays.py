"""Utilities for ragged arrays, hashing, and conversion between NumPy and Arrow.

A ragged array is a flat array of values plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets (prefix sums starting at 0)."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment of a ragged array, returning new values and offsets."""
    values, bounds = values.copy(), offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def union_edges(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of union-find array ``root``, which maps each node to its component's minimum node."""
    root = root.copy()
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary or string column to a ragged byte array. The column must not contain nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = whole(column.cast(pa.large_binary()))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding the raw bytes of each segment."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as a binary column of varints: seven data bits and a continuation bit per byte."""
    widths = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127) | (has_more << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary(data, starts[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by :func:`to_varints` back into a ragged array."""
    data, offsets = from_binary(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for i in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > i)
        values[pending] = values[pending] << 7 | data[ends[pending] - i] & 127
    return values, np.searchsorted(ends, offsets)
