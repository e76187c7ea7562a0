"""Batch encoding of texts to token ids with a ``tokenizers`` tokenizer."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lotledger.llm.kernels.arrays import segment_sums, lengths_to_offsets, concat_ranges
from lotledger.llm.kernels.words import Words

CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 23
TEXTS_PER_CALL = 128
WORDS_PER_TEXT = 128

# Delimiter appended to each word when words are concatenated for tokenisation. It is rare in real text.
WORD_MARK = b" \x01 "

# Test input for detecting whether token ids depend on the whitespace around a word.
PROBE = " It's  one\tword,\nthen 12 more.\r\n\vÉté\f(end) "


class Encoder:
    """Encodes texts without special tokens.

    If the tokenizer ignores whitespace, texts are encoded word by word using a fixed-size cache keyed by 64-bit word
    hashes, and only cache misses are tokenised. Otherwise whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary text column as a ragged array of ids. Invalid UTF-8 is decoded to replacement characters."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            ids, lengths = self._tokenise(texts.to_pylist())
            return ids, lengths_to_offsets(lengths)
        if self._used > CACHE_IDS:
            self._clear()

        words = Words.of(texts)
        hashes = words.hashes()
        slots = (hashes % CACHE_SLOTS).astype(np.intp)
        cached = self._slots[slots]
        starts = (cached[:, 1] >> 32).astype(np.int64)
        lengths = (cached[:, 1] & 0xFFFFFFFF).astype(np.int64)
        cache_misses = np.flatnonzero(cached[:, 0] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_idx = cache_misses[first_idx]
        data = words.data.tobytes()
        new_words = [
            data[start:stop]
            for start, stop in zip(
                words.starts[new_idx].tolist(), words.stops[new_idx].tolist()
            )
        ]
        new_starts, new_lengths = self._remember(new_words)
        self._slots[slots[new_idx]] = np.stack(
            [hashes[new_idx], (new_starts << 32 | new_lengths).view(np.uint64)], axis=1
        )
        starts[cache_misses], lengths[cache_misses] = (
            new_starts[inverse],
            new_lengths[inverse],
        )
        return self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(
            segment_sums(lengths, words.offsets)
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._tokenise([PROBE.encode()])[0],
            self._tokenise(PROBE.encode().split())[0],
        )
        self._mark = self._tokenise([WORD_MARK])[0]
        self._clear()

    def _clear(self) -> None:
        """Reset the cache. Each slot stores a word's hash, followed by the packed offset and length of its ids."""
        self._slots, self._ids, self._used = (
            np.zeros((CACHE_SLOTS, 2), np.uint64),
            np.empty(CACHE_IDS, np.int32),
            0,
        )

    def _remember(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self._tokenise_together(words)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        else:
            self._ids[start : self._used] = ids
        return start + lengths_to_offsets(lengths)[:-1], lengths

    def _tokenise_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise words concatenated to reduce per-text overhead, or separately if the delimiter is ambiguous."""
        if len(self._mark) == 1:
            starts = range(0, len(words), WORDS_PER_TEXT)
            ids, _ = self._tokenise(
                [
                    WORD_MARK.join([*words[start : start + WORDS_PER_TEXT], b""])
                    for start in starts
                ]
            )
            delimiter_positions = np.flatnonzero(ids == self._mark)
            if len(delimiter_positions) == len(words):
                return (
                    np.delete(ids, delimiter_positions),
                    np.diff(delimiter_positions, prepend=-1) - 1,
                )
        return self._tokenise(words)

    def _tokenise(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + TEXTS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, np.int32), np.array(lengths, np.int64)
