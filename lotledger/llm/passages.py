"""Remove duplicate passages by combining byte-level and word-level matching."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import from_binary
from lotledger.llm.kernels.words import Words
from lotledger.llm.spans import SPANS_TYPE, merged, outside
from lotledger.llm.substring_dedup import remove_repeated_windows
from lotledger.llm.suffix_dedup import remove_repeated_bytes
from lotledger.llm.tasks import (
    blockwise_udf,
    row_key,
    struct_array,
    text_bytes,
    unique_column_name,
    with_fields,
    join_results,
)
from lotledger.storage import stores_result


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_length: int = 400,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove text covered by a duplicate substring of ``min_length`` bytes or ``window`` consecutive words.

    Both rules are needed: byte matching misses passages of short words and copies with different line wrapping, and
    word matching misses text without spaces. Both run on the original input, so removals by one cannot hide duplicates
    from the other. All occurrences are removed, including the first. Nulls and duplicate rows are handled as in
    :func:`remove_repeated_bytes`.

    Returns:
        ``docs`` with these columns added or replaced: ``removed``, the maximal 0-based ``[start, stop)`` byte spans;
        and ``kept_text``, the complete characters outside those spans.
    """
    key = row_key(id_col, text_col)
    texts = docs.select(id_col, text_col)
    repeats_col = unique_column_name(docs, "_repeats")

    @stores_result
    def find_spans(
        df: DataFrame,
        dedup_func: Callable[..., DataFrame],
        output_col: str,
        **kwargs: int,
    ) -> DataFrame:
        with_repeats = dedup_func(
            df, id_col=id_col, text_col=text_col, **kwargs
        ).filter(F.size("removed") > 0)
        return with_repeats.select(
            key.alias("key"), F.col("removed").alias(output_col)
        ).distinct()

    byte_repeats = find_spans(
        texts, remove_repeated_bytes, "bytes", min_length=min_length
    )
    word_repeats = find_spans(texts, remove_repeated_windows, "words", window=window)
    repeats = byte_repeats.join(word_repeats, "key", "full").select(
        "key", F.struct("bytes", "words").alias(repeats_col)
    )
    # Mark the UDF nondeterministic, or a filter on its result re-evaluates it in a second Python worker per task.
    remove_udf = blockwise_udf(
        _cut_passages, f"removed {SPANS_TYPE}, kept_text string"
    ).asNondeterministic()
    result_struct = remove_udf(
        text_bytes(text_col), F.col(repeats_col)["bytes"], F.col(repeats_col)["words"]
    )
    return with_fields(join_results(docs, key, repeats), result_struct).drop(
        repeats_col
    )


def _cut_passages(
    texts: pa.Array, byte_spans: pa.Array, word_intervals: pa.Array
) -> pa.Array:
    """Remove the byte spans and word intervals from each text.

    Words are removed with their trailing whitespace, and a text's first word also with its leading whitespace.
    """
    words = Words.of(texts)
    text_offsets = from_binary(texts)[1]
    removed = [spans or [] for spans in byte_spans.to_pylist()]
    for row, intervals in enumerate(word_intervals.to_pylist()):
        if intervals:
            inner_bounds = words.starts[words.offsets[row] + 1 : words.offsets[row + 1]]
            bounds = (
                np.r_[text_offsets[row], inner_bounds, text_offsets[row + 1]]
                - text_offsets[row]
            )
            spans = [
                {"start": bounds[interval["start"]], "stop": bounds[interval["stop"]]}
                for interval in intervals
            ]
            removed[row] = merged(
                sorted(removed[row] + spans, key=lambda span: span["start"])
            )
    segments_per_text = map(outside, texts.to_pylist(), removed)
    kept_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in segments_per_text
    ]
    return struct_array(
        removed=pa.array(removed, byte_spans.type),
        kept_text=pa.array(kept_texts, pa.string()),
    )
