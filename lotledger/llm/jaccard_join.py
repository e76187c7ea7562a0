"""Near-duplicate clustering using an exact Jaccard similarity join over word n-gram sets, backed by prefix trees.

1. Prefix filtering. N-grams are counted across the corpus and every set is sorted by ascending frequency. Similar
   sets must share an n-gram in their *prefix*. Most sets have only unique n-grams there and are pruned at this step.
2. Blocking. Sets of equal size that differ only in unique n-grams, including exact duplicates, collapse into one
   *node*. Each shared n-gram maps to a *cell*, a bucket keyed by one document that contains it, and a node is
   replicated to the cells of its prefix. Co-occurring n-grams share a cell, so a node is shuffled a few times rather
   than once per n-gram, while any two similar sets still have a cell in common.
3. Local join. Each cell is joined using a prefix tree, which emits only edges between components that are not yet
   connected. The smaller of two similar sets has the shared n-gram in an even shorter *index prefix*, so a node is
   indexed only in those cells (``homes``) and just probes the others. Cells with no indexed node are dropped.
4. Skew handling. A cell too large for one task is salted into overlapping chunks, which connects a large cluster of
   near-duplicates at linear cost. *Residual* sets, those left outside the cell's largest component, are then compared
   with every chunk so that no match is missed. This is the only superlinear step: its cost is the number of residual
   sets times the size of their cell.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.components import connected_components
from lotledger.llm.fingerprints import Occurrences, Repeats, map_repeats
from lotledger.llm.kernels.arrays import (
    segment_unique,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_binary,
)
from lotledger.llm.kernels.prefix_tree import PrefixTree
from lotledger.llm.kernels.words import Words, lower_ascii, rolling_hashes
from lotledger.llm.tasks import (
    iter_row_groups,
    row_key,
    shuffle_partitions,
    text_bytes,
    unique_column_name,
    join_results,
)
from lotledger.operators.rows import union_all
from lotledger.operators.skew import join_lookup
from lotledger.storage import materialise, stores_result

CHUNK_SHINGLES = 250_000
MIN_SETS_PER_CHUNK = 16
TILE = ("cell", "row", "column")
ORDERED_SET = "node binary, is_clique boolean, tokens binary, cells array<bigint>, homes array<bigint>"

# A token is an n-gram hash prefixed with an 8-bit log-frequency bucket, with this many buckets per doubling.
RARITY_STEPS = 4


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Cluster documents into connected components, matching shingle sets with Jaccard similarity >= ``threshold``.

    Each set holds the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing; a shorter text is a single
    shingle. Shingles are compared by hash. The threshold is evaluated as an exact fraction and is inclusive.
    ``chunk_shingles`` limits the size of each prefix tree and does not affect the result.

    A text that is null or has no words yields an empty set and matches nothing. Texts are never truncated. Duplicate
    rows get the same result. Ids may be null or duplicated, since matching uses only the text. Empty input returns an
    empty result.

    Returns:
        ``docs`` with two columns added or overwritten: ``n_shingles``, and ``component_id``, the minimum id in the
        document's component, including its own. ``component_id`` is null only if every id in the component is null.
    """
    groups = _group_by_jaccard(
        docs, shingle_words, threshold, id_col, text_col, chunk_shingles
    )
    return join_results(docs, row_key(id_col, text_col), groups.drop("is_first"))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Deduplicate to one row per :func:`group_near_duplicates` component, leaving the columns unchanged.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash. Rows with the same id and text are
    also deduplicated.
    """
    key_col = unique_column_name(docs, "_key")
    groups = _group_by_jaccard(
        docs, shingle_words, threshold, id_col, text_col, chunk_shingles
    )
    canonical_keys = groups.filter("is_first").select(F.col("key").alias(key_col))
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col)).dropDuplicates(
        [key_col]
    )
    return keyed_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)


@stores_result
def _group_by_jaccard(
    docs: DataFrame,
    words: int,
    threshold: float,
    id_col: str,
    text_col: str,
    chunk_shingles: int,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``is_first`` (the canonical row flag) for each distinct row key."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    id_type = docs.select(id_col).dtypes[0][1]
    key = row_key(id_col, text_col)
    sets = map_repeats(
        docs.select(
            key.alias("key"),
            F.col(id_col).alias("id"),
            text_bytes(text_col).alias("text"),
        ),
        partial(_hash_shingles, shingle_words=words),
        partial(_build_prefix_index, threshold=exact_threshold),
        f"key binary, id {id_type}, size bigint, {ORDERED_SET}",
        details=True,
    )
    sets = materialise(sets.withColumn("number", F.monotonically_increasing_id()))

    components = _cluster_similar_sets(
        sets.filter(F.size("cells") > 0), exact_threshold, chunk_shingles
    )
    sets = join_lookup(
        sets.select("key", "id", "size", "node", "is_clique").distinct(),
        components,
        ["node"],
        "left",
    )
    # All sets in a node share its edges. In an isolated node, they form a component only if they match each other.
    sets = materialise(
        sets.withColumn(
            "component", F.coalesce("component", F.expr("if(is_clique, node, NULL)"))
        )
    )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "key")
    grouped = sets.filter(F.isnotnull("component"))
    singletons = sets.filter(F.isnull("component"))
    grouped = join_lookup(
        grouped,
        grouped.groupBy("component").agg(F.min(sort_key).alias("first")),
        ["component"],
    )
    return grouped.unionByName(singletons.withColumn("first", sort_key)).select(
        "key",
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        (F.col("first.key") == F.col("key")).alias("is_first"),
    )


def _cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, chunk_shingles: int
) -> DataFrame:
    """Return the ``component`` of each node with a match, using one representative set (``number``) per node."""
    nodes = materialise(
        sets.select("node", "number", "size", "cells", "homes").dropDuplicates(["node"])
    )
    members = nodes.withColumn("cell", F.explode("cells"))
    members = members.withColumn(
        "is_home", F.array_contains("homes", F.col("cell"))
    ).drop("cells", "homes")
    shingles_per_partition = (
        members.agg(F.sum("size")).first()[0] or 0
    ) // shuffle_partitions(sets.sparkSession)
    num_chunks = _chunk_count(
        max(1, min(chunk_shingles, shingles_per_partition))
    ).alias("chunks")
    cells = members.groupBy("cell").agg(
        ((F.count("*") > 1) & F.max("is_home")).alias("can_link"), num_chunks
    )
    members = materialise(
        join_lookup(members, cells.filter("can_link").drop("can_link"), ["cell"])
    )

    salted = members.withColumn(
        "row",
        F.explode(
            F.array_distinct(F.array(_chunk_id("chunks", 1), _chunk_id("chunks", 2)))
        ),
    )
    tile_cols = {
        "column": F.col("row"),
        "component": F.col("node"),
        "stored": F.col("is_home"),
        "probes": F.lit(True),
    }
    components = connected_components(
        _join_tiles(salted.withColumns(tile_cols), sets, threshold)
    )
    skewed = members.filter("chunks > 1").drop("chunks")
    if skewed.isEmpty():
        return components
    residual_edges = _join_tiles(
        _build_residual_tiles(skewed, components, num_chunks), sets, threshold
    )
    return connected_components(residual_edges.union(components))


def _build_residual_tiles(
    skewed: DataFrame, components: DataFrame, num_chunks: Column
) -> DataFrame:
    """Pair each chunk of residual sets (those outside a split cell's largest component) with each candidate chunk.

    Residuals indexed in the cell (``is_home``) can match any of its sets, while the rest can match only indexed sets.
    The two cases get separate cell keys.
    """
    skewed = materialise(
        skewed.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    max_by_size = F.max_by("component", F.struct("count", "component"))
    largest = (
        skewed.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(max_by_size.alias("largest"))
    )
    residuals = (
        join_lookup(skewed, largest, ["cell"])
        .filter("component != largest")
        .drop("largest")
    )

    def tag_join_side(
        df: DataFrame, residual_is_indexed: Column, stored: bool
    ) -> DataFrame:
        return df.withColumns(
            {"cell": F.xxhash64("cell", residual_is_indexed), "stored": F.lit(stored)}
        )

    probes = [
        tag_join_side(skewed, F.lit(True), False),
        tag_join_side(skewed.filter("is_home"), F.lit(False), False),
    ]
    sides = union_all([tag_join_side(residuals, F.col("is_home"), True), *probes])
    stored = F.col("stored")
    counts = sides.groupBy("cell", "stored").agg(num_chunks)
    counts = counts.join(
        counts.selectExpr("cell", "NOT stored AS stored", "chunks AS opposite"),
        ["cell", "stored"],
    )
    chunk = _chunk_id("chunks", 3)
    other_chunk = F.col("other")
    return (
        join_lookup(sides, counts, ["cell", "stored"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("opposite") - 1)))
        .withColumns(
            {
                "row": F.when(stored, chunk).otherwise(other_chunk),
                "column": F.when(stored, other_chunk).otherwise(chunk),
            }
        )
        .withColumn("probes", ~stored)
    )


def _chunk_count(chunk_shingles: int) -> Column:
    return F.ceil(
        F.least(F.sum("size") / chunk_shingles, F.count("*") / MIN_SETS_PER_CHUNK)
    )


def _chunk_id(num_chunks_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("cell", "node", F.lit(seed)), F.col(num_chunks_col))


def _join_tiles(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between components by matching each tile's ``probes`` to a prefix tree of its ``stored`` sets."""

    def join_on_prefix_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_row_groups(batches, *TILE):
            stored, probes = (
                [i for i, row in enumerate(tile) if row[role]]
                for role in ("stored", "probes")
            )
            component_to_idx = {row["component"]: i for i, row in enumerate(tile)}
            if stored and probes and len(component_to_idx) > 1:
                tree = PrefixTree(
                    [row["tokens"] for row in tile],
                    np.array([row["size"] for row in tile]),
                    stored,
                )
                groups = np.array([component_to_idx[row["component"]] for row in tile])
                if edges := list(tree.join(np.array(probes), groups, threshold)):
                    endpoints = [
                        [tile[i]["component"] for i in side] for side in zip(*edges)
                    ]
                    yield pa.record_batch(endpoints, ["node", "other"])

    assignments = tiles.select(*TILE, "number", "component", "stored", "probes")
    with_tokens = join_lookup(
        sets.select("number", "size", "tokens"), assignments, ["number"]
    ).drop("number")
    sorted_tiles = with_tokens.repartition(
        shuffle_partitions(sets.sparkSession), *TILE
    ).sortWithinPartitions(*TILE)
    return sorted_tiles.mapInArrow(join_on_prefix_trees, "node binary, other binary")


def _hash_shingles(block: pa.RecordBatch, shingle_words: int) -> Occurrences:
    """Hash each document's distinct shingles, using the document's index in the block as their position."""
    words = Words.of(block["text"], lower_ascii)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = rolling_hashes(words.hashes(), starts, starts + np.repeat(widths, counts))
    hashes, offsets = segment_unique(hashes, lengths_to_offsets(counts))
    documents = pa.record_batch(
        {"key": block["key"], "id": block["id"], "size": np.diff(offsets)}
    )
    return Occurrences(segment_ids(offsets), hashes, hashes, documents)


def _build_prefix_index(
    documents: pa.Table, repeats: Repeats, threshold: Fraction
) -> pa.Table:
    """Add each set's ``node``, sorted shared ``tokens``, probe-prefix ``cells`` and index-prefix cells (``homes``).

    ``is_clique`` indicates whether the sets within that node match each other. A set that shares too few shingles
    with the rest of the corpus to reach the threshold gets no tokens or cells.
    """
    sizes = documents["size"].to_numpy()
    min_overlap, min_same_size_overlap = (
        np.maximum(1, -(-sizes * ratio.numerator // ratio.denominator))
        for ratio in (threshold, 2 * threshold / (1 + threshold))
    )
    num_shared = np.bincount(repeats.places, minlength=len(sizes))
    num_shared[num_shared < min_overlap] = 0
    doc_indices, fingerprints, counts, origins = (
        column[num_shared[repeats.places] > 0] for column in repeats
    )

    tokens = (RARITY_STEPS * np.log2(counts)).astype(
        np.uint64
    ) << 56 | fingerprints >> 8
    order = np.lexsort((tokens, doc_indices))
    offsets = lengths_to_offsets(num_shared)
    tokens = to_binary(tokens[order].astype(">u8"), offsets)

    def get_prefix_cells(overlap: np.ndarray) -> pa.Array:
        lengths = np.maximum(0, num_shared - overlap + 1)
        cells, bounds = segment_unique(
            origins[order[concat_ranges(offsets[:-1], lengths)]],
            lengths_to_offsets(lengths),
        )
        return pa.ListArray.from_arrays(bounds, cells.view(np.int64))

    nodes = documents["key"].to_pylist()
    for row in np.flatnonzero(num_shared):
        nodes[row] = xxhash.xxh3_128_digest(tokens[row].as_py(), seed=int(sizes[row]))
    new_columns = {
        "node": nodes,
        "is_clique": num_shared >= min_same_size_overlap,
        "tokens": tokens,
    }
    new_columns |= {
        "cells": get_prefix_cells(min_overlap),
        "homes": get_prefix_cells(min_same_size_overlap),
    }
    return pa.table(
        {**{name: documents[name] for name in documents.column_names}, **new_columns}
    )
