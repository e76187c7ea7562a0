"""Task-local set-similarity join using a prefix tree of sorted sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from lotledger.llm.kernels.arrays import (
    segment_sums,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

# Maximum number of steps used to scan a long edge. Probes that can no longer match are pruned between steps.
STEPS_PER_SET = 4
MIN_STEP = 64


class PrefixTree:
    """A path-compressed trie that indexes a subset of the input sets and can be probed with any of them.

    The stored sets are sorted, so each node covers a contiguous range of them and its path is their common prefix.

    Args:
        sets: Each set's tokens in global sort order, as big-endian 64-bit integers. Tokens unique to one set may
            be omitted.
        sizes: The full size of each set, including omitted tokens.
        stored: Indices of the sets to insert into the tree.
    """

    def __init__(self, sets: list[bytes], sizes: np.ndarray, stored: list[int]) -> None:
        vocabulary, self.tokens = np.unique(
            np.frombuffer(b"".join(sets), ">u8").astype(np.uint64), return_inverse=True
        )
        self.lengths = np.array([len(tokens) // 8 for tokens in sets])
        self.offsets = lengths_to_offsets(self.lengths)
        self.sizes = sizes
        self.leaves = np.array(sorted(stored, key=sets.__getitem__))
        self.common = np.array(
            [self._common_prefix(*pair) for pair in zip(self.leaves, self.leaves[1:])]
        )
        self._on_edge = np.zeros(len(vocabulary), bool)
        self._by_set_and_token = (
            segment_ids(self.offsets) * len(vocabulary) + self.tokens
        )

    def join(
        self, probes: np.ndarray, groups: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        """Merge ``groups`` in place wherever a probe matches a stored set, and yield each merged pair of groups.

        All probes traverse the tree as a batch, so overlap with a prefix is computed once for the whole subtree.
        A probe is pruned from a subtree when the remaining tokens on either side cannot reach the required overlap,
        or when the whole subtree is already in its group. The latter reduces a large cluster of near-duplicates to
        about one full comparison per set.
        """
        stack = [
            (
                0,
                len(self.leaves),
                0,
                np.stack([probes, self.offsets[probes], np.zeros_like(probes)]),
            )
        ]
        while stack:
            low, high, depth, probe_states = stack.pop()
            subtree = self.leaves[low:high]
            group = groups[subtree[0]]
            if (groups[subtree] == group).all():
                probe_states = probe_states[:, groups[probe_states[0]] != group]
            end = (
                self.common[low : high - 1].min()
                if len(subtree) > 1
                else self.lengths[subtree[0]]
            )
            probe_states = self._follow_edge(
                subtree, depth, end, probe_states, threshold
            )
            if not probe_states.size:
                continue
            if len(subtree) > 1:
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(self.common[low : high - 1] == end)),
                    high,
                ]
                stack.extend(
                    (start, stop, end, probe_states)
                    for start, stop in zip(child_bounds, child_bounds[1:])
                )
            else:
                matched_groups = np.unique(groups[probe_states[0]])
                groups[np.isin(groups, matched_groups)] = group
                yield from ((other, group) for other in matched_groups)

    def _follow_edge(
        self,
        subtree: np.ndarray,
        depth: int,
        end: int,
        probe_states: np.ndarray,
        threshold: Fraction,
    ):
        """Advance each (probe, token cursor, overlap) state column along an edge, pruning those that cannot match."""
        max_length = self.lengths[subtree].max()
        min_size = self.sizes[subtree].min()
        path = self._tokens_of(subtree[0])
        # Jaccard similarity t requires an overlap of at least t / (1 + t) times the sum of the two set sizes.
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        while probe_states.size:
            probe, cursor, overlap = probe_states
            max_overlap = overlap + np.minimum(
                self.offsets[probe + 1] - cursor, max_length - depth
            )
            probe_states = probe_states[
                :,
                max_overlap * denominator >= (self.sizes[probe] + min_size) * numerator,
            ]
            if depth == end or not probe_states.size:
                break
            probe, cursor, overlap = probe_states
            edge = path[
                depth : min(end, depth + max(MIN_STEP, max_length // STEPS_PER_SET + 1))
            ]
            consumed = (
                np.searchsorted(
                    self._by_set_and_token,
                    probe * len(self._on_edge) + edge[-1],
                    "right",
                )
                - cursor
            )
            self._on_edge[edge] = True
            overlap += segment_sums(
                self._on_edge[self.tokens[concat_ranges(cursor, consumed)]],
                lengths_to_offsets(consumed),
            )
            self._on_edge[edge] = False
            cursor += consumed
            depth += len(edge)
        return probe_states

    def _tokens_of(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]

    def _common_prefix(self, first: int, second: int) -> int:
        min_length = min(self.lengths[first], self.lengths[second])
        mismatches = (
            self._tokens_of(first)[:min_length] != self._tokens_of(second)[:min_length]
        )
        return mismatches.argmax() if mismatches.any() else min_length
