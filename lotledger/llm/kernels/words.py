"""Vectorised word splitting and hashing. A word is a maximal run of bytes other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotledger.llm.kernels.arrays import GOLDEN_GAMMA, from_binary, mix64, concat_ranges

# The mask at index n selects the first n bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data + between(data, "A", "Z") * np.uint8(32)


def letters_only(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters and replace all other ASCII characters with spaces."""
    lowercased = lower_ascii(data)
    return np.maximum(
        lowercased * (between(lowercased, "a", "z") | (lowercased > 127)),
        np.uint8(ord(" ")),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` has words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalise=None) -> "Words":
        """Split a binary column into words, first applying ``normalise`` to its bytes if provided."""
        data, text_offsets = from_binary(texts)
        data = normalise(data) if normalise else data
        space_mask = is_space(data)
        can_start = np.append(True, space_mask)
        can_stop = np.append(space_mask, True)
        can_start[text_offsets] = can_stop[text_offsets] = True
        starts = np.flatnonzero(can_start[:-1] & ~space_mask)
        stops = np.flatnonzero(can_stop[1:] & ~space_mask) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its eight-byte chunks, each mixed with the remaining length."""
        chunks = sliding_uint64(self.data)
        lengths = self.stops - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(chunks[starts] & LEADING_BYTE_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_chunks)
        byte_offset = 8 * concat_ranges(1, num_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
            ),
        )
        return hashes


def rolling_hashes(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray, base=GOLDEN_GAMMA
) -> np.ndarray:
    """Compute Rabin-Karp hashes of token ranges: ``sum(tokens[start + k] * base ** k)`` modulo 2 ** 64, then bit-mixed.

    Prefix sums make the cost independent of a range's length. ``base`` must be odd to have a modular inverse.
    """

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(tokens), factor, np.uint64))

    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers(int(base)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * powers(pow(int(base), -1, 1 << 64))[starts]
    )
