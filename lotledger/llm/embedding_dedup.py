"""Group near-duplicate embeddings using spherical-cap filters (locality-sensitive filtering).

1. Deduplicate identical vectors and record their copy counts.
2. List-decode each vector to its nearby filter directions (:mod:`lotledger.llm.kernels.product_code`). The number
   of filters scales with the input, keeping the number of vectors per filter constant.
3. Join vectors on their filters and verify candidate pairs by exact cosine similarity. A vector is shuffled once per
   filter prefix (``stem``), which covers filters that differ only in their last codeword. Each pair is counted only
   in its first shared filter.
4. Choose a pivot vector for each oversized prefix. Vectors within half the threshold angle of the pivot form a dense
   cluster (``crowd``). All pairs in a dense cluster are linked, so they are counted without being compared.
5. Split each oversized prefix into chunks and process each pair of chunks as a task, unless both belong to the
   prefix's largest dense cluster. Tasks emit link counts and a spanning forest rather than individual pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.components import connected_components
from lotledger.llm.kernels.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    union_edges,
    whole,
)
from lotledger.llm.kernels.product_code import LAST_BLOCK_CODEWORDS, ProductCode
from lotledger.llm.tasks import shuffle_partitions, join_results
from lotledger.llm.vectors import as_matrix, is_valid_vector, rescale
from lotledger.operators.skew import join_lookup
from lotledger.storage import materialise, stores_result

STEM = ["dimensions", "stem"]
TILE = [*STEM, "row", "column"]
VECTORS_PER_STEP = 1024

# Prevents floating-point error from admitting a pair below the threshold into a dense cluster.
CROWD_MARGIN = 1e-9


def group_near_vectors(
    vectors_df: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.998,
    vectors_per_filter: int = 512,
    chunk_size: int = 16_384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine`` and group them into connected components.

    Similarity is computed in double precision, and pairs below ``min_cosine`` are never linked. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.
    ``vectors_per_filter`` trades compute against shuffle volume. ``chunk_size`` limits task size without losing links.

    Null vectors, zero vectors and vectors with null or non-finite elements have no links. Vectors of different
    dimensions are never linked, and identical valid vectors always are. Each row counts as a separate vector, even if
    it is a duplicate or has a null id. Empty input produces an empty result.

    Returns:
        ``vectors_df`` with these columns added or overwritten: ``n_links``, the number of other rows directly linked;
        ``component_id``, the smallest id in the row's connected component, null only if all of its ids are null; and
        ``kept``, whether ``component_id`` equals the row's id.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    join_key = F.when(is_valid_vector(vector_col), _vector_key(vector_col)).otherwise(
        F.lit(b"")
    )
    valid_df = vectors_df.filter(is_valid_vector(vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    groups_df = _group_by_cosine(
        valid_df, min_cosine, recall, vectors_per_filter, chunk_size, seed
    )
    result_df = join_results(vectors_df, join_key, groups_df, hot_keys=True).withColumn(
        "n_links", F.zeroifnull("n_links")
    )
    result_df = result_df.withColumn("component_id", F.coalesce("component_id", id_col))
    return result_df.withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col)))


def _vector_key(vector_col: str) -> Column:
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector_col)), 16, "0") for salt in range(2)
    )
    return F.unhex(F.concat(*hashes))


@stores_result
def _group_by_cosine(
    rows: DataFrame,
    cosine: float,
    recall: float,
    per_filter: int,
    chunk_size: int,
    seed: int,
) -> DataFrame:
    """Return ``key``, ``n_links`` and ``component_id`` for each distinct vector that has links or duplicates."""
    distinct_df = rows.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("id")
    )
    distinct_df = materialise(
        distinct_df.withColumns(
            {"node": _vector_key("vector"), "dimensions": F.size("vector")}
        )
    )
    num_vectors = distinct_df.count()

    def list_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = {}
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                if dimensions not in codes:
                    codes[dimensions] = ProductCode.design(
                        dimensions, per_filter, num_vectors, cosine, recall, seed
                    )
                sub_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
                filters, offsets = codes[dimensions].decode(
                    _to_unit_vectors(sub_batch["vector"])
                )
                yield sub_batch.append_column(
                    "filters", pa.ListArray.from_arrays(offsets, filters)
                )

    decoded = materialise(
        distinct_df.mapInArrow(
            list_decode, f"{distinct_df.schema.toDDL()}, filters array<bigint>"
        )
    )
    decoded = _with_dense_clusters(decoded, cosine, chunk_size)
    tiles_df = _tiles(decoded.drop("id"), chunk_size).repartition(
        shuffle_partitions(rows.sparkSession), *TILE
    )
    schema = "node binary, other binary, links bigint"
    matches_df = materialise(
        tiles_df.groupBy(*TILE).applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, cosine), schema
        )
    )

    clusters_df = decoded.groupBy("crowd").agg(
        F.sum("copies").alias("crowd_size"), F.min("node").alias("other")
    )
    nodes_df = decoded.select(
        "node", "id", "copies", F.coalesce("crowd", "node").alias("crowd")
    )
    nodes_df = join_lookup(nodes_df, clusters_df, ["crowd"], "left")
    edges_df = (
        matches_df.select("node", "other")
        .union(nodes_df.select("node", "other"))
        .filter("node != other")
    )
    linked_df = materialise(
        nodes_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn(
            "n_links", F.coalesce("crowd_size", "copies") - 1 + F.zeroifnull("links")
        )
        .filter("n_links > 0")
        .join(connected_components(edges_df), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids_df = linked_df.groupBy("component").agg(F.min("id").alias("component_id"))
    return join_lookup(linked_df, min_ids_df, ["component"]).select(
        F.col("node").alias("key"), "n_links", "component_id"
    )


def _explode_filter_prefixes(decoded: DataFrame) -> DataFrame:
    prefixes = F.array_distinct(
        F.transform(
            "filters", lambda filter_id: filter_id - filter_id % LAST_BLOCK_CODEWORDS
        )
    )
    return decoded.withColumn("stem", F.explode(prefixes))


def _with_dense_clusters(
    decoded: DataFrame, min_cosine: float, chunk_size: int
) -> DataFrame:
    """Add the dense cluster id ``crowd``: the smallest key among nearby pivots of oversized prefixes, or null."""
    prefixes_df = (
        _explode_filter_prefixes(decoded)
        .groupBy(STEM)
        .agg(F.count("*").alias("vectors"), F.min("node").alias("pick"))
    )
    oversized_df = materialise(
        prefixes_df.filter(F.col("vectors") > chunk_size).drop("vectors")
    )
    if oversized_df.isEmpty():
        return decoded.withColumn("crowd", F.lit(None).cast("binary"))

    @F.arrow_udf("double")
    def cosine(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        cosines = np.empty(len(vectors))
        for mask in (lengths == length for length in np.unique(lengths)):
            cosines[mask] = (
                _to_unit_vectors(vectors.filter(mask))
                * _to_unit_vectors(centres.filter(mask))
            ).sum(axis=1)
        return pa.array(cosines)

    pivots_df = oversized_df.join(
        decoded.selectExpr("node AS pick", "vector AS centre"), "pick"
    )
    is_near_pivot = (
        cosine("vector", "centre") >= math.sqrt((1 + min_cosine) / 2) + CROWD_MARGIN
    )
    members_df = join_lookup(_explode_filter_prefixes(decoded), pivots_df, STEM).filter(
        is_near_pivot
    )
    return materialise(
        decoded.join(
            members_df.groupBy("node").agg(F.min("pick").alias("crowd")), "node", "left"
        )
    )


def _tiles(decoded: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each vector once per filter prefix and, for split prefixes, once per tile (chunk pair) it belongs to.

    Chunks of a prefix's largest dense cluster are numbered after the ``mixed`` chunks that hold its other vectors.
    """
    members_df = _explode_filter_prefixes(decoded)
    count = F.col("count")
    largest_cluster = F.max(F.when(F.isnotnull("crowd"), F.struct(count, "crowd")))
    cluster_sizes_df = members_df.groupBy(*STEM, "crowd").count()
    layouts_df = cluster_sizes_df.groupBy(STEM).agg(
        (F.sum(count) > chunk_size).alias("is_split"),
        largest_cluster["crowd"].alias("largest"),
        F.ceil(
            (F.sum(count) - F.zeroifnull(largest_cluster["count"])) / chunk_size
        ).alias("mixed"),
        F.ceil(largest_cluster["count"] / chunk_size).alias("crowded"),
    )
    in_largest_cluster = F.col("crowd") == F.col("largest")
    node_hash = F.xxhash64("node")
    num_mixed = F.coalesce("mixed", F.lit(1))
    chunk_id = F.when(
        in_largest_cluster, num_mixed + F.pmod(node_hash, "crowded")
    ).otherwise(F.pmod(node_hash, num_mixed))
    num_tiles = F.when(in_largest_cluster, num_mixed).otherwise(
        num_mixed + F.zeroifnull("crowded")
    )
    return (
        join_lookup(members_df, layouts_df.filter("is_split"), STEM, "left")
        .filter(num_tiles > 0)
        .select(
            *members_df.columns,
            chunk_id.alias("chunk"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {
                "row": F.least("chunk", "partner"),
                "column": F.greatest("chunk", "partner"),
            }
        )
        .drop("partner")
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = rescale(as_matrix(vectors), axis=1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verify_candidate_pairs(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile's candidate pairs and return the link count and component root of each linked vector."""
    prefix, row, column = (tile[name][0].as_py() for name in ("stem", "row", "column"))
    matrix = rescale(as_matrix(tile["vector"]), 1)
    chunk_ids = tile["chunk"].to_numpy()
    copies = tile["copies"].to_numpy()
    sq_norms = (matrix**2).sum(axis=1)
    filters = whole(tile["filters"]).flatten().to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tile["filters"]).to_numpy())
    vector_idx = segment_ids(offsets)
    link_counts = np.zeros(len(tile), np.int64)
    root_idx = np.arange(len(tile))
    cluster_ids = (
        whole(pc.coalesce(tile["crowd"], tile["node"]))
        .dictionary_encode()
        .indices.to_numpy()
    )

    for filter_id in range(prefix, prefix + LAST_BLOCK_CODEWORDS):
        candidates = vector_idx[filters == filter_id]
        for left, right in _steps(
            candidates[chunk_ids[candidates] == row],
            candidates[chunk_ids[candidates] == column],
            row == column,
        ):
            is_match = (
                matrix[left]
                @ matrix[right].T
                / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
                >= min_cosine
            )
            is_match &= cluster_ids[left, None] != cluster_ids[right]
            if row == column:
                is_match &= left[:, None] < right
            left_mask = is_match.any(axis=1)
            right_mask = is_match.any(axis=0)
            if left_mask.any():
                left = left[left_mask]
                right = right[right_mask]
                is_match = is_match[left_mask][:, right_mask]
                is_match &= ~_share_earlier_filter(
                    left, right, filter_id, filters, offsets
                )
                link_counts[left] += is_match @ copies[right]
                link_counts[right] += copies[left] @ is_match
                pairs = np.nonzero(is_match)
                root_idx = union_edges(root_idx, left[pairs[0]], right[pairs[1]])
    linked_idx = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked_idx),
            "other": nodes.take(root_idx[linked_idx]),
            "links": link_counts[linked_idx],
        }
    )


def _steps(
    left: np.ndarray, right: np.ndarray, is_self_join: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a pairwise comparison into bounded-size batches, covering only the upper triangle for a self-join."""
    for left_start in range(0, len(left), VECTORS_PER_STEP):
        for right_start in range(
            left_start if is_self_join else 0, len(right), VECTORS_PER_STEP
        ):
            yield left[left_start : left_start + VECTORS_PER_STEP], right[
                right_start : right_start + VECTORS_PER_STEP
            ]


def _share_earlier_filter(
    left: np.ndarray,
    right: np.ndarray,
    filter_id: int,
    filters: np.ndarray,
    offsets: np.ndarray,
):
    """Return a boolean matrix marking the pairs that share a filter with an id below ``filter_id``."""
    indices = np.concatenate([left, right])
    counts = offsets[indices + 1] - offsets[indices]
    filter_ids = filters[concat_ranges(offsets[indices], counts)]
    row_idx = segment_ids(lengths_to_offsets(counts))
    earlier_filters, col_idx = np.unique(
        filter_ids[filter_ids < filter_id], return_inverse=True
    )
    membership = np.zeros((len(indices), len(earlier_filters)), np.float32)
    membership[row_idx[filter_ids < filter_id], col_idx] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0
