"""Language-independent text statistics at the byte, word and line level."""

import numpy as np
import pyarrow as pa

from lotledger.llm.kernels.arrays import (
    segment_unique,
    from_binary,
    segment_sums,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from lotledger.llm.kernels.words import (
    Words,
    between,
    is_space,
    lower_ascii,
    rolling_hashes,
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 15
SENTENCE_TERMINATORS = b".!?"
CLAUSE_SEPARATORS = b",;:"


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute one finite value per statistic for each text in a binary column. Ratios with a zero denominator are 0."""
    data, offsets = from_binary(texts)
    words = Words.of(texts, lower_ascii)
    hashes = words.hashes()
    return (
        _byte_statistics(data, offsets)
        | _word_statistics(data, words, hashes)
        | _line_statistics(words, hashes)
    )


def _byte_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(offsets)
    byte_values = np.arange(256, dtype=np.uint8)
    counts = np.bincount(
        segment_ids(offsets) << 8 | data, minlength=256 * len(sizes)
    ).reshape(-1, 256)
    class_masks = {
        "upper_case": between(byte_values, "A", "Z"),
        "other_letters": between(byte_values, "a", "z") | (byte_values > 127),
        "digits": between(byte_values, "0", "9"),
        "spaces": is_space(byte_values),
        "sentence_ends": _is_one_of(byte_values, SENTENCE_TERMINATORS),
        "pauses": _is_one_of(byte_values, CLAUSE_SEPARATORS),
    }
    class_masks |= {
        "symbols": ~np.any(list(class_masks.values()), axis=0),
        "non_ascii": byte_values > 127,
    }
    frequencies = _ratio(counts, sizes[:, None])
    return {
        "bytes": sizes,
        "byte_entropy": -(
            frequencies * np.log2(np.where(counts > 0, frequencies, 1))
        ).sum(axis=1),
        **{
            name: _ratio(counts[:, mask].sum(axis=1), sizes)
            for name, mask in class_masks.items()
        },
    }


def _word_statistics(
    raw_data: np.ndarray, words: Words, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    lengths = words.stops - words.starts
    first = words.data[words.starts]
    last = words.data[words.stops - 1]
    is_capitalised = between(raw_data[words.starts], "A", "Z")
    ends_sentence = _is_one_of(last, SENTENCE_TERMINATORS)
    starts_sentence = np.append(True, ends_sentence)
    starts_sentence[words.offsets] = True

    def mean(values: np.ndarray) -> np.ndarray:
        return _ratio(segment_sums(values, words.offsets), words.counts)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        counts = np.maximum(words.counts - n + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        return _duplicate_ratio(
            rolling_hashes(hashes, starts, starts + n), lengths_to_offsets(counts)
        )

    num_sentences = segment_sums(starts_sentence[:-1], words.offsets)
    return {
        "words": words.counts,
        "word_length": mean(lengths),
        "word_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        "short_words": mean((lengths <= SHORT_WORD_BYTES) & _is_letter(first)),
        "long_words": mean(lengths > LONG_WORD_BYTES),
        "words_starting_in_letter": mean(_is_letter(first)),
        "words_ending_in_letter": mean(_is_letter(last)),
        "capitalised_words": mean(is_capitalised),
        "words_per_sentence": _ratio(words.counts, num_sentences),
        "capitalised_sentences": _ratio(
            segment_sums(starts_sentence[:-1] & is_capitalised, words.offsets),
            num_sentences,
        ),
        "repeated_words": _duplicate_ratio(hashes, words.offsets),
        "repeated_pairs": duplicate_ngram_ratio(2),
        "repeated_five_words": duplicate_ngram_ratio(5),
    }


def _line_statistics(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute line-level statistics, ignoring blank lines."""
    newlines_before = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    lines = run_offsets(newlines_before + segment_ids(words.offsets))
    offsets = np.searchsorted(lines, words.offsets)
    counts = np.diff(offsets)
    ends_sentence = _is_one_of(
        words.data[words.stops[lines[1:] - 1] - 1], SENTENCE_TERMINATORS
    )
    return {
        "words_per_line": _ratio(words.counts, counts),
        "lines_ending_sentence": _ratio(segment_sums(ends_sentence, offsets), counts),
        "repeated_lines": _duplicate_ratio(
            rolling_hashes(hashes, lines[:-1], lines[1:]), offsets
        ),
    }


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _ratio(
        np.diff(offsets) - np.diff(segment_unique(hashes, offsets)[1]), np.diff(offsets)
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.any([data == character for character in characters], axis=0)


def _is_letter(lowercased: np.ndarray) -> np.ndarray:
    return between(lowercased, "a", "z") | (lowercased > 127)
