"""Locality-sensitive spherical-cap filters whose directions form a random product code."""

import math
from dataclasses import dataclass

import numpy as np

from lotledger.llm.kernels.arrays import lengths_to_offsets

# Filters that differ only in the last block's codeword are processed by the same task.
LAST_BLOCK_CODEWORDS = 32
MAX_BLOCK_CODEWORDS = 128
MIN_BLOCK_DIMENSIONS = 8

TRIAL_PAIRS = 2000
VECTORS_PER_STEP = 256


@dataclass(frozen=True)
class ProductCode:
    """A product code over orthogonal subspaces, where each filter direction is the sum of one codeword per block.

    The number of filters is the product of the block sizes, but the cost of scoring a vector is only their sum.

    Attributes:
        blocks: One codebook per block, with codewords as rows.
        cap: Minimum inner product for a unit vector to pass a filter.
        least: Minimum number of filters per vector. The cap is lowered as needed for each vector to reach it.
    """

    blocks: tuple[np.ndarray, ...]
    cap: float
    least: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        vectors_per_filter: float,
        num_vectors: int,
        cosine: float,
        recall: float,
        seed: int,
    ):
        """Build a code with just enough filters per vector for pairs at ``cosine`` to collide at rate ``recall``.

        The code is randomly rotated, so recall estimated on random pairs holds for any dataset.
        """
        rng = np.random.default_rng(seed)
        anchors, noise = (
            _l2_normalise(rng.normal(size=(TRIAL_PAIRS, dimensions))) for _ in range(2)
        )
        noise = _l2_normalise(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
        )
        positives = _l2_normalise(cosine * anchors + math.sqrt(1 - cosine**2) * noise)
        min_filters = 2
        while True:
            blocks = _random_blocks(
                dimensions, max(num_vectors / vectors_per_filter, 1) * min_filters, rng
            )
            # A typical vector passes half its filters at the global cap, and the rest once the cap is lowered.
            cap = float(
                np.median(
                    _kth_largest_sums(
                        [
                            anchors[:VECTORS_PER_STEP] @ codebook.T
                            for codebook in blocks
                        ],
                        min_filters // 2,
                    )
                )
            )
            code = cls(blocks, cap, min_filters)
            pairs = zip(
                *(
                    np.split(filters, offsets[1:-1])
                    for filters, offsets in map(code.decode, (anchors, positives))
                )
            )
            if (
                np.mean(
                    [
                        not set(left.tolist()).isdisjoint(right.tolist())
                        for left, right in pairs
                    ]
                )
                >= recall
            ):
                return code
            min_filters += max(2, min_filters // 4)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters each unit vector passes, in ascending order, as a ragged array.

        Codewords are selected block by block. A partial candidate is pruned once it cannot reach the cap even with
        the best codewords of the remaining blocks, so the cost scales with the number of filters passed.
        """
        filter_batches, counts = [], []
        for start in range(0, len(unit_vectors), VECTORS_PER_STEP):
            scores = [
                unit_vectors[start : start + VECTORS_PER_STEP] @ codebook.T
                for codebook in self.blocks
            ]
            caps = np.minimum(self.cap, _kth_largest_sums(scores, self.least)) - 1e-12
            slack = sum(block.max(axis=1) for block in scores) - caps
            rows = np.arange(len(caps))
            filters = np.zeros(len(caps), np.int64)
            for block in scores:
                next_slack = (
                    slack[:, None] - (block.max(axis=1, keepdims=True) - block)[rows]
                )
                parents, codewords = np.nonzero(next_slack >= 0)
                rows = rows[parents]
                filters = filters[parents] * block.shape[1] + codewords
                slack = next_slack[parents, codewords]
            filter_batches.append(filters)
            counts.append(np.bincount(rows, minlength=len(caps)))
        return np.concatenate(filter_batches), lengths_to_offsets(
            np.concatenate(counts)
        )


def _random_blocks(
    dimensions: int, num_filters: float, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    num_prefixes = max(num_filters / LAST_BLOCK_CODEWORDS, 1)
    leading_blocks = math.ceil(math.log(num_prefixes, MAX_BLOCK_CODEWORDS))
    sizes = [
        *(
            math.ceil(num_prefixes ** (1 / leading_blocks))
            for _ in range(leading_blocks)
        ),
        LAST_BLOCK_CODEWORDS,
    ]
    padded_dims = max(dimensions, MIN_BLOCK_DIMENSIONS * len(sizes))
    subspaces = np.array_split(
        np.linalg.qr(rng.normal(size=(padded_dims, dimensions)))[0], len(sizes)
    )
    return tuple(
        _l2_normalise(rng.normal(size=(size, len(basis)))) @ basis
        for size, basis in zip(sizes, subspaces)
    )


def _kth_largest_sums(scores: list[np.ndarray], k: int) -> np.ndarray:
    """Return, for each row, the ``k``-th largest sum formed by taking one score from each block."""
    top_k = np.zeros((len(scores[0]), 1))
    for block in scores:
        sums = top_k[:, :, None] + np.sort(block, axis=1)[:, None, -k:]
        top_k = np.sort(sums.reshape(len(top_k), -1), axis=1)[:, -k:]
    return top_k[:, 0]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
