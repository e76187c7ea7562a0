"""Exact byte-level substring deduplication using a distributed sparse suffix array.

Sorting every suffix would shuffle each byte hundreds of times. Instead, each window of the target length selects one
suffix within it, its *anchor*, based only on its content. Identical windows therefore have identical anchors, and only
about one suffix in 170 is sorted. Comparisons use bytes rather than hashes, and no duplicate is missed.

Suffixes are sorted in two passes: first all of them by a short prefix (``lead`` bytes), then only those with tied
prefixes, using their full context (all bytes covered by their windows). Both passes follow the same steps:

1. Identical suffixes within a block of texts are deduplicated locally, so only one copy is shuffled.
2. The suffixes are range-partitioned into buckets using sampled boundaries. A boundary may fall between identical
   suffixes, so frequent passages do not cause skew.
3. Each bucket is sorted with multikey quicksort and adjacent suffixes are compared.
4. Windows in a bucket's first or last run may have a match in a neighbouring bucket. They are identical after the
   anchor, so they are reversed and sorted again by the bytes before it. The few windows left at each boundary are
   compared directly.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import from_binary, whole
from lotledger.llm.kernels.suffixes import (
    Anchors,
    compare_windows,
    flag_runs,
    sample_anchors,
)
from lotledger.llm.spans import SPANS_TYPE, merged, outside
from lotledger.llm.tasks import (
    blockwise_udf,
    row_key,
    task_count,
    text_blocks,
    text_bytes,
    join_results,
)
from lotledger.storage import materialise, stores_result

BUCKET_BYTES = 16 << 20
LEAD_BYTES = 64
MIN_LEAD_BYTES = 8
ROW_OVERHEAD_BYTES = 48

# Bytes `start` to `stop` of a document, split at the anchor. Null `before` and `suffix` mark a confirmed duplicate.
# Reversed rows have negated positions.
CONTEXT_SCHEMA = "key binary, start bigint, stop bigint, before binary, suffix binary"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. Duplicates are detected on the original input; they may occur
    within one text and may overlap, but never span texts. ``bucket_bytes`` sets how much data each task sorts and does
    not affect the result.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Texts of any length are
    processed in full. Ids may be null or non-unique. Duplicate rows count as separate occurrences, so the bytes are
    removed from both. Empty input produces an empty result.

    Returns:
        ``docs`` with these columns added or replaced: ``removed``, the maximal 0-based ``[start, stop)`` byte spans;
        ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes decoded, dropping any partial characters
        at span boundaries.
    """
    if min_length < MIN_LEAD_BYTES:
        raise ValueError(f"min_length must be at least {MIN_LEAD_BYTES}")
    key = row_key(id_col, text_col)
    text = text_bytes(text_col)
    texts = docs.select(key.alias("key"), text.alias("text")).filter(
        F.octet_length("text") >= min_length
    )
    spans = _repeated_spans(texts, min_length, bucket_bytes)

    joined = join_results(docs, key, spans).withColumn(
        "removed", F.coalesce("removed", F.array().cast(SPANS_TYPE))
    )
    bytes_udf = blockwise_udf(_kept_bytes, "binary")
    text_udf = blockwise_udf(_kept_text, "string")
    return joined.withColumns(
        {
            "kept_bytes": bytes_udf(text, "removed"),
            "kept_text": text_udf(text, "removed"),
        }
    )


@stores_result
def _repeated_spans(texts: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return the ``removed`` spans for each document that contains duplicates."""
    lead = min(LEAD_BYTES, max(MIN_LEAD_BYTES, length // 2))
    prefixes = texts.mapInArrow(
        partial(_leading_bytes, length=length, lead=lead), CONTEXT_SCHEMA
    )
    prefix_matches = _find_repeats(prefixes, lead, lead, bucket_bytes)
    contexts = texts.join(prefix_matches, "key").mapInArrow(
        partial(_tied_contexts, length=length, lead=lead), CONTEXT_SCHEMA
    )
    repeats = _find_repeats(contexts, length, lead, bucket_bytes)
    return repeats.select(
        "key", F.arrow_udf(_merge_spans, SPANS_TYPE)("spans").alias("removed")
    )


@stores_result
def _find_repeats(
    stretches: DataFrame, length: int, lead: int, bucket_bytes: int
) -> DataFrame:
    """Find duplicate windows of ``length`` bytes in ``stretches`` and return their sorted ``spans`` per document."""
    spark = stretches.sparkSession
    is_unresolved = F.col("suffix").isNotNull()
    steps = [materialise(stretches)]
    # Skip the reverse sort if the prefix is the entire window, since there are no bytes before the anchor.
    for _ in range(1 if length == lead else 2):
        suffixes = steps[-1].filter(is_unresolved)
        num_buckets = task_count(
            spark,
            suffixes.count() * (2 * length - lead + ROW_OVERHEAD_BYTES),
            bucket_bytes,
        )
        bucketed = suffixes.repartitionByRange(num_buckets, "suffix", "key", "start")
        steps.append(
            materialise(
                bucketed.mapInArrow(
                    partial(_sort_bucket, length=length, lead=lead), CONTEXT_SCHEMA
                )
            )
        )

    repeats = _compare_across_boundaries(steps[-1].filter(is_unresolved), length)
    for step in steps:
        repeats = repeats.union(
            step.filter(~is_unresolved).select("key", "start", "stop")
        )
    endpoints = F.abs("start"), F.abs("stop")
    span = F.struct(
        F.least(*endpoints).alias("start"), F.greatest(*endpoints).alias("stop")
    )
    return repeats.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def _compare_across_boundaries(stretches: DataFrame, length: int) -> DataFrame:
    """Return the boundary windows emitted by more than one bucket. A bucket never emits the same window twice."""
    offset = F.explode(
        F.sequence(F.lit(0), (F.col("stop") - F.col("start") - length).cast("int"))
    )
    content = F.concat("before", "suffix").substr(F.col("skip") + 1, F.lit(length))
    return (
        stretches.withColumn("skip", offset)
        .select(
            "key",
            (F.col("start") + F.col("skip")).alias("start"),
            content.alias("content"),
        )
        .withColumn("copies", F.count("*").over(Window.partitionBy("content")))
        .filter(F.col("copies") > 1)
        .select("key", "start", (F.col("start") + length).alias("stop"))
    )


def _leading_bytes(
    batches: Iterator[pa.RecordBatch], length: int, lead: int
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        anchors = sample_anchors(block["text"], length, lead)
        yield _extract_contexts(
            block,
            anchors._replace(starts=anchors.positions, stops=anchors.positions + lead),
        )


def _tied_contexts(
    batches: Iterator[pa.RecordBatch], length: int, lead: int
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        anchors, offsets = (
            sample_anchors(block["text"], length, lead),
            from_binary(block["text"])[1],
        )
        text_starts = np.repeat(
            offsets[:-1], pc.list_value_length(block["spans"]).to_numpy()
        )
        starts, stops = (
            text_starts + endpoints.to_numpy()
            for endpoints in block["spans"].flatten().flatten()
        )
        # Overlapping prefix matches may have been merged, so an anchor is not always at the start of its span.
        positions = offsets[anchors.texts] + anchors.positions
        max_stops = np.maximum.accumulate(np.append(0, stops))
        is_tied = (
            max_stops[np.searchsorted(starts, positions, "right")] >= positions + lead
        )
        yield _extract_contexts(
            block, Anchors(*(column[is_tied] for column in anchors))
        )


def _extract_contexts(block: pa.RecordBatch, anchors: Anchors) -> pa.RecordBatch:
    """Return one row per distinct context in a block, plus the spans of contexts duplicated within the block."""
    keys = block["key"].to_pylist()
    texts = block["text"].to_pylist()
    first_seen = {}
    duplicate_spans = defaultdict(list)
    for row, start, anchor, stop in zip(*map(memoryview, anchors)):
        content = texts[row][start:anchor], texts[row][anchor:stop]
        first = first_seen.get(content)
        if first is None:
            first_seen[content] = [row, start, stop, False]
            continue
        first[-1], spans = True, duplicate_spans[row]
        if spans and start <= spans[-1][1]:
            spans[-1][1] = stop
        else:
            spans.append([start, stop])
    rows = [
        (keys[row], start, stop, *content)
        for content, (row, start, stop, _) in first_seen.items()
    ]
    rows += [
        (keys[row], start, stop, None, None)
        for row, start, stop, repeated in first_seen.values()
        if repeated
    ]
    rows += [
        (keys[row], start, stop, None, None)
        for row, spans in duplicate_spans.items()
        for start, stop in spans
    ]
    return _build_context_batch(rows)


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], length: int, lead: int
) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and yield its duplicate spans and reversed boundary windows."""
    if not (batches := list(batches)):
        return
    keys, starts, _, left_contexts, suffixes = map(
        whole, pa.Table.from_batches(batches).columns
    )
    del batches
    anchors = starts.to_numpy() + pc.binary_length(left_contexts).to_numpy()
    repeated, at_boundary = compare_windows(left_contexts, suffixes, length)

    rows, min_offset, max_offset = flag_runs(repeated)
    spans = (anchors[rows] - max_offset).tolist(), (
        anchors[rows] - min_offset + length
    ).tolist()
    output_rows = [
        (*span, None, None) for span in zip(keys.take(rows).to_pylist(), *spans)
    ]
    for row, min_offset, max_offset in zip(*flag_runs(at_boundary)):
        left_context = left_contexts[row].as_py()
        suffix = suffixes[row].as_py()
        reversed_bytes = (
            left_context[len(left_context) - max_offset :]
            + suffix[: length - min_offset]
        )[::-1]
        stop = max_offset - anchors[row]
        split = length - min_offset - lead
        output_rows.append(
            (
                keys[row].as_py(),
                stop - len(reversed_bytes),
                stop,
                reversed_bytes[:split],
                reversed_bytes[split:],
            )
        )
    yield _build_context_batch(output_rows)


def _build_context_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {
        "key": pa.binary(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "before": pa.binary(),
        "suffix": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


def _merge_spans(spans: pa.Array) -> pa.Array:
    return pa.array([merged(row.as_py()) for row in spans], spans.type)


def _kept_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    segments_per_text = map(outside, texts.to_pylist(), removed.to_pylist())
    return pa.array([b"".join(segments) for segments in segments_per_text], pa.binary())


def _kept_text(texts: pa.Array, removed: pa.Array) -> pa.Array:
    segments_per_text = map(outside, texts.to_pylist(), removed.to_pylist())
    return pa.array(
        [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in segments_per_text
        ],
        pa.string(),
    )
