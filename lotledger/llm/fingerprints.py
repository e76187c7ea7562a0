"""Count fingerprints across a corpus and identify the duplicated ones in each document.

There is about one fingerprint per word, so one row per fingerprint would be several times larger than the text.
Fingerprints are packed into binary columns for the shuffle instead:

1. Each task splits its documents into blocks and pre-aggregates counts per block. It emits each distinct fingerprint
   once per block, in one row per hash bucket, so even a passage that fills a third of the corpus costs only one entry
   per block.
2. Rows are grouped by bucket. Each task sums a bucket's counts and returns only the duplicated fingerprints.
3. The results are grouped by block and combined with that block's document metadata.

Each entry takes about nine bytes, and no text is shuffled.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import (
    from_binary,
    from_varints,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    to_binary,
    to_varints,
)
from lotledger.llm.tasks import shuffle_partitions, text_blocks

# Target bytes of source text per block and per hash bucket.
BLOCK_BYTES = 4 << 20

PACKED_COLUMN_NAMES = ("places", "fingerprints", "counts", "origins", "documents")
PACKED_SCHEMA = "bucket bigint, block bigint, " + ", ".join(
    f"{name} binary" for name in PACKED_COLUMN_NAMES
)


class Occurrences(NamedTuple):
    """Fingerprint occurrences in a block.

    Attributes:
        places: Position of each occurrence in the block, in ascending order. The caller defines the unit.
        fingerprints: Unsigned 64-bit hashes.
        routes: Hashes of the same content, used for bucket assignment. If they are independent of the fingerprints,
            collisions only occur within a bucket, so the error probability per entry does not grow with the corpus.
        documents: Document metadata that is passed back to the caller with the block's results.
    """

    places: np.ndarray
    fingerprints: np.ndarray
    routes: np.ndarray
    documents: pa.RecordBatch


class Repeats(NamedTuple):
    """Occurrences in a block whose fingerprint appears more than once in the corpus, in no particular order.

    Attributes:
        places: See :class:`Occurrences`. The other attributes are populated only when ``details=True``.
        fingerprints: See :class:`Occurrences`.
        counts: Corpus-wide count of each fingerprint.
        origins: Hash of one canonical position of the fingerprint, shared by all of its occurrences.
    """

    places: np.ndarray
    fingerprints: np.ndarray | None = None
    counts: np.ndarray | None = None
    origins: np.ndarray | None = None


def map_repeats(
    texts_df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Occurrences],
    result_fn: Callable[[pa.Table, Repeats], pa.Table],
    schema: str,
    *,
    details: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``fingerprint_fn`` to each block, count globally, and map ``result_fn`` over each block's repeats.

    ``texts_df`` must have ``key``, binary ``text`` and any other columns that ``fingerprint_fn`` requires. Partitions
    are sorted by key first so that a retried task produces the same blocks.
    """
    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(corpus_bytes / block_bytes),
        2 * shuffle_partitions(texts_df.sparkSession),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in enumerate(
            text_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from _pack_block(
                block_id, fingerprint_fn(rows), num_buckets, details
            ).to_batches()

    def aggregate_bucket(packed: pa.Table) -> pa.Table:
        metadata, entries = _split_block_metadata(packed)
        return pa.concat_tables(
            [metadata, _count_bucket(entries, details).cast(packed.schema)]
        )

    def finalise_block(packed: pa.Table) -> pa.Table:
        metadata, results = _split_block_metadata(packed)
        documents = pa.ipc.open_stream(metadata["documents"][0].as_py()).read_all()
        return result_fn(documents, _resolve_block_repeats(metadata, results, details))

    packed_df = texts_df.sortWithinPartitions("key").mapInArrow(
        pack_partition, PACKED_SCHEMA
    )
    return (
        packed_df.groupBy("bucket")
        .applyInArrow(aggregate_bucket, PACKED_SCHEMA)
        .groupBy("block")
        .applyInArrow(finalise_block, schema)
    )


def _pack_block(
    block_id: int, occurrences: Occurrences, num_buckets: int, details: bool
) -> pa.Table:
    """Pack a block's first occurrences into one row per bucket, and all later occurrences into a metadata row."""
    order = np.argsort(occurrences.fingerprints)
    runs = run_offsets(occurrences.fingerprints[order])
    counts = np.zeros(len(order), np.int64)
    counts[np.minimum.reduceat(order, runs[:-1])] = np.diff(runs)
    first_idx = np.flatnonzero(counts)
    duplicate_idx = np.flatnonzero(counts == 0)

    bucket_ids = (occurrences.routes[first_idx] % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    first_idx = first_idx[bucket_order]
    bucket_ids = bucket_ids[bucket_order]
    row_offsets = run_offsets(bucket_ids)
    metadata_offsets = np.array([0, len(duplicate_idx)])
    entries = _build_packed_table(
        bucket_ids[row_offsets[:-1]],
        np.full(len(row_offsets) - 1, block_id),
        places=_delta_encode(occurrences.places[first_idx], row_offsets),
        fingerprints=to_binary(occurrences.fingerprints[first_idx], row_offsets),
        counts=to_varints(counts[first_idx], row_offsets),
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, occurrences.documents.schema) as writer:
        writer.write(occurrences.documents)
    metadata = _build_packed_table(
        mix64(np.array([block_id])) % num_buckets,
        np.array([block_id]),
        places=_delta_encode(occurrences.places[duplicate_idx], metadata_offsets),
        fingerprints=(
            to_binary(occurrences.fingerprints[duplicate_idx], metadata_offsets)
            if details
            else None
        ),
        documents=pa.array([sink.getvalue().to_pybytes()]),
    )
    return pa.concat_tables([entries, metadata])


def _count_bucket(entries: pa.Table, details: bool) -> pa.Table:
    """Sum a bucket's counts by fingerprint and return one row per block with the entries whose total exceeds one."""
    positions, offsets = _delta_decode(entries["places"])
    fingerprints = _decode_hashes(entries["fingerprints"])
    row_idx = segment_ids(offsets)
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(inverse, from_varints(entries["counts"])[0]).astype(np.int64)[
        inverse
    ]

    repeated_idx = np.flatnonzero(totals > 1)
    positions = positions[repeated_idx]
    inverse = inverse[repeated_idx]
    row_offsets = run_offsets(row_idx[repeated_idx])
    block_ids = entries["block"].to_numpy()[row_idx[repeated_idx]]
    columns = {"places": _delta_encode(positions, row_offsets)}
    if details:
        origins = np.full(len(distinct), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(
            origins, inverse, mix64(mix64(block_ids) + positions.view(np.uint64))
        )
        columns["fingerprints"] = to_binary(fingerprints[repeated_idx], row_offsets)
        columns["counts"] = to_varints(totals[repeated_idx], row_offsets)
        columns["origins"] = to_binary(origins[inverse], row_offsets)
    return _build_packed_table(
        np.zeros(len(row_offsets) - 1), block_ids[row_offsets[:-1]], **columns
    )


def _resolve_block_repeats(
    metadata: pa.Table, results: pa.Table, details: bool
) -> Repeats:
    """Merge bucket results with the block's later occurrences, which reuse the result of their first occurrence."""
    positions = np.concatenate(
        [_delta_decode(results["places"])[0], _delta_decode(metadata["places"])[0]]
    )
    if not details:
        return Repeats(positions)
    fingerprints = _decode_hashes(results["fingerprints"])
    order = np.argsort(fingerprints)
    first_idx = order[
        np.searchsorted(fingerprints[order], _decode_hashes(metadata["fingerprints"]))
    ]
    result_idx = np.concatenate([np.arange(len(fingerprints)), first_idx])
    counts = from_varints(results["counts"])[0]
    origins = _decode_hashes(results["origins"])
    return Repeats(
        positions, fingerprints[result_idx], counts[result_idx], origins[result_idx]
    )


def _build_packed_table(
    bucket_ids: np.ndarray, block_ids: np.ndarray, **packed: pa.Array | None
) -> pa.Table:
    nulls = pa.nulls(len(block_ids), pa.binary())
    columns = {
        name: nulls if packed.get(name) is None else packed[name]
        for name in PACKED_COLUMN_NAMES
    }
    return pa.table(
        {"bucket": bucket_ids.astype(np.int64), "block": block_ids, **columns}
    )


def _split_block_metadata(packed: pa.Table) -> tuple[pa.Table, pa.Table]:
    return packed.filter(packed["documents"].is_valid()), packed.filter(
        packed["documents"].is_null()
    )


def _decode_hashes(column: pa.ChunkedArray) -> np.ndarray:
    return from_binary(column)[0].view(np.uint64)


def _delta_encode(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each row's ascending positions as varints. Most deltas fit in one byte."""
    deltas = np.diff(positions, prepend=0)
    row_starts = offsets[offsets < len(positions)]
    deltas[row_starts] = positions[row_starts]
    return to_varints(deltas, offsets)


def _delta_decode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = from_varints(column)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
