"""Pack tokenised documents into as few fixed-length training sequences as possible, without unnecessary splits."""

import math
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from lotledger.llm.kernels.bin_packing import best_fit_decreasing, lower_bound
from lotledger.llm.kernels.tokens import Encoder
from lotledger.llm.tasks import (
    broadcast_model,
    task_count,
    text_blocks,
    text_bytes,
    unique_column_name,
    join_results,
)
from lotledger.storage import materialise, stores_result

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECES_PER_PARTITION = 100_000

# `sequence_id` is the key of a piece in the sequence. `gap` is a partition's sequence count minus its lower bound.
PLACEMENT_SCHEMA = "key bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean, gap bigint"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = True,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split any that exceed ``capacity`` into full pieces and a remainder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. A relative path is resolved against ``tokenizer_dir``, which
    defaults to the ``TOKENIZER_DIR`` environment variable. The file is read on the driver and broadcast, so executors
    do not need a copy.

    A null or empty text produces one piece containing only ``end_id``. Texts are never truncated. Every row produces
    its own pieces, including duplicate rows and rows with a null id. Other columns are dropped, regardless of name.
    Empty input produces an empty result.

    Returns:
        The id, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` (checksum of
        the token ids as little-endian uint32) and, if ``keep_ids`` is set, the token ``ids``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    base_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ".")
    encoder = broadcast_model(
        docs.sparkSession,
        Encoder(Path(base_dir, tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for block in text_blocks(batches):
            ids, offsets = encoder.value.encode(block["text"])
            ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = segment_ids(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(capacity, doc_lengths[doc_idx] - piece_idx * capacity)
            columns = {
                "id": block["id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
            }
            bounds, ids = lengths_to_offsets(lengths), ids.astype("<i4", copy=False)
            checksums = np.array(
                [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(bounds.tolist())
                ],
                np.int64,
            )
            ids_column = (
                {"ids": pa.ListArray.from_arrays(bounds, ids)} if keep_ids else {}
            )
            yield pa.record_batch(
                {**columns, "length": lengths, "ids_crc32": checksums, **ids_column}
            )

    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    schema = f"id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = texts.mapInArrow(
        tokenize_partition, f"{schema}, ids array<int>" if keep_ids else schema
    )
    return pieces.withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 4096,
    length_col: str = "length",
    pieces_per_partition: int = PIECES_PER_PARTITION,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each piece to a sequence of at most ``capacity`` tokens.

    Pieces are hash-partitioned evenly, and each partition is packed with best-fit decreasing. A lower bound from dual
    feasible functions either certifies the packing as optimal or leaves an optimality gap. Partitions with a gap
    reshuffle and repack their partially filled sequences, keeping the new packing if it is no worse. This repeats
    until all partitions are certified, a round saves no sequences, or ``exchanges`` rounds have run. Packing uses only
    the lengths; the pieces are materialised once and joined to their placements at the end.

    Duplicate rows are packed separately, and pieces of equal length are interchangeable. A piece whose length is
    null, negative or above ``capacity`` is left unassigned and gets nulls. Empty input produces an empty result.

    Returns:
        ``pieces`` with these columns added or replaced: ``sequence_id``; ``offset``, the piece's position in the
        sequence, contiguous from 0; and ``certified``, whether the partition that last packed it met its lower bound.
    """
    row_id_col = unique_column_name(pieces, "_number")
    pieces = materialise(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    lengths = pieces.select(
        F.col(row_id_col).alias("key"), F.col(length_col).cast("bigint").alias("length")
    )
    lengths = lengths.filter(F.col("length").between(0, capacity))
    return join_results(
        pieces,
        F.col(row_id_col),
        _assign_sequences(lengths, capacity, pieces_per_partition, exchanges),
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame, *, ids_col: str = "ids") -> DataFrame:
    """Aggregate :func:`pack_pieces` output into one row per sequence, with its ``ids`` and piece start ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(ids_col).alias("ids")))
    )
    sequences = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )


@stores_result
def _assign_sequences(
    lengths: DataFrame, capacity: int, pieces_per_partition: int, exchanges: int
) -> DataFrame:
    needs_repack = (F.col("gap") > 0) & ~F.col("is_full")
    is_first_piece = F.col("key") == F.col("sequence_id")
    pending = lengths.withColumn("sequence_id", F.col("key"))
    finalised = []
    prev_num_sequences = lengths.count()
    num_partitions = task_count(
        lengths.sparkSession, prev_num_sequences, pieces_per_partition
    )
    for iteration in range(exchanges + 1):
        partitioned = pending.withColumn(
            "partition",
            F.pmod(F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)),
        )
        packed = partitioned.groupBy("partition").applyInArrow(
            lambda table: _pack_partition(table, capacity), PLACEMENT_SCHEMA
        )
        packed = materialise(packed)
        count_exprs = (
            F.count_if(is_first_piece),
            F.count_if(needs_repack),
            F.count_if(needs_repack & is_first_piece),
        )
        num_sequences, num_pending_pieces, num_pending_sequences = packed.agg(
            *count_exprs
        ).first()
        if (
            not num_pending_pieces
            or num_partitions == 1
            or iteration == exchanges
            or (iteration and num_sequences == prev_num_sequences)
        ):
            break
        finalised.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack).select("key", "length", "sequence_id")
        prev_num_sequences = num_pending_sequences
        num_partitions = math.ceil(num_pending_pieces / pieces_per_partition)
    for placements in finalised:
        packed = packed.union(placements)
    return packed.select(
        "key", "sequence_id", "offset", (F.col("gap") == 0).alias("certified")
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keeping the existing packing if it uses fewer sequences."""
    pieces = pieces.sort_by("key")
    keys = pieces["key"].to_numpy()
    lengths = pieces["length"].to_numpy()
    existing_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), existing_bins, key=np.max)

    order = np.argsort(bins, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    bins = bins[order]
    bounds = run_offsets(bins)
    token_offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": keys[bounds[bins]],
            "offset": token_offsets[:-1] - token_offsets[bounds[bins]],
            "is_full": (np.diff(token_offsets[bounds]) == capacity)[bins],
            "gap": np.full(
                len(keys), len(bounds) - 1 - max(1, lower_bound(lengths, capacity))
            ),
        }
    )
