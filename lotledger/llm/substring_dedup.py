"""Word-level passage deduplication using corpus-wide counts of Rabin-Karp window hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.fingerprints import BLOCK_BYTES, Occurrences, Repeats, map_repeats
from lotledger.llm.kernels.arrays import (
    MIX_SECOND,
    from_binary,
    concat_ranges,
    run_offsets,
)
from lotledger.llm.kernels.words import Words, rolling_hashes
from lotledger.llm.spans import SPANS_TYPE, outside
from lotledger.llm.tasks import (
    blockwise_udf,
    row_key,
    struct_array,
    text_bytes,
    with_fields,
    join_results,
)
from lotledger.storage import materialise


def remove_repeated_windows(
    docs: DataFrame,
    *,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All windows are hashed and counted (see :mod:`lotledger.llm.fingerprints`), and duplicates are merged into maximal
    intervals. All occurrences are removed, including the first. Duplicates may occur within one text and may overlap,
    but windows never span texts. Words are compared without normalisation, ignoring the whitespace between them. Two
    windows match when their 64-bit hashes are equal and a second hash maps them to the same bucket, giving about one
    false positive per 10 ** 13 windows at any corpus size. The text is shuffled at most once, to join its intervals.

    Null text is treated as empty, and texts with fewer than ``window`` words are unchanged. Texts of any length are
    processed in full. Ids may be null or non-unique. Duplicate rows count as separate occurrences, so the words are
    removed from both. Empty input produces an empty result.

    Returns:
        ``docs`` with these columns added or replaced: ``n_words``; ``removed``, the 0-based ``[start, stop)`` word
        intervals; ``n_removed``, the number of words removed; and ``kept_text``, which preserves the whitespace
        between the remaining words.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key = row_key(id_col, text_col)
    intervals = map_repeats(
        docs.select(key.alias("key"), text_bytes(text_col).alias("text")),
        partial(_hash_windows, window=window),
        partial(_merge_windows, window=window),
        f"key binary, removed {SPANS_TYPE}",
        block_bytes=block_bytes,
    )
    intervals = materialise(intervals.distinct())

    joined = join_results(docs, key, intervals).withColumn(
        "removed", F.coalesce("removed", F.array().cast(SPANS_TYPE))
    )
    remove_udf = blockwise_udf(
        _cut_words, "n_words bigint, n_removed bigint, kept_text binary"
    )
    deduplicated = with_fields(joined, remove_udf(text_bytes(text_col), "removed"))
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def _hash_windows(block: pa.RecordBatch, window: int) -> Occurrences:
    """Hash every window in a block. ``places`` holds the block-relative index of each window's first word."""
    words = Words.of(block["text"])
    word_hashes = words.hashes()
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    return Occurrences(
        places=starts,
        fingerprints=rolling_hashes(word_hashes, starts, starts + window),
        routes=rolling_hashes(word_hashes, starts, starts + window, MIX_SECOND),
        documents=pa.record_batch(
            {"key": block["key"], "first_word": words.offsets[:-1]}
        ),
    )


def _merge_windows(documents: pa.Table, repeats: Repeats, window: int) -> pa.Table:
    """Merge overlapping or adjacent duplicate windows into intervals, for each document with duplicates."""
    doc_starts = documents["first_word"].to_numpy()
    starts = np.sort(repeats.places)
    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    starts -= doc_starts[doc_idx]
    runs = run_offsets(
        np.cumsum(
            (np.diff(doc_idx, prepend=-1) > 0) | (np.diff(starts, prepend=0) > window)
        )
    )
    intervals = struct_array(
        start=starts[runs[:-1]], stop=starts[runs[1:] - 1] + window
    )
    doc_idx = doc_idx[runs[:-1]]
    row_offsets = run_offsets(doc_idx)
    removed = pa.ListArray.from_arrays(row_offsets, intervals)
    return pa.table(
        {"key": documents["key"].take(doc_idx[row_offsets[:-1]]), "removed": removed}
    )


def _cut_words(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Remove each word interval along with its trailing whitespace."""
    words = Words.of(texts)
    text_offsets = from_binary(texts)[1]
    kept_texts = texts.to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row, intervals in enumerate(removed.to_pylist()):
        if intervals:
            starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
            bounds = np.append(starts, text_offsets[row + 1]) - text_offsets[row]
            spans = [
                {"start": bounds[interval["start"]], "stop": bounds[interval["stop"]]}
                for interval in intervals
            ]
            kept_texts[row] = b"".join(outside(kept_texts[row], spans))
            n_removed[row] = sum(
                interval["stop"] - interval["start"] for interval in intervals
            )
    return struct_array(
        n_words=words.counts,
        n_removed=n_removed,
        kept_text=pa.array(kept_texts, pa.binary()),
    )
