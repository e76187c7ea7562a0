"""Approximate nearest neighbour search by inner product, using a sharded directed graph with robust pruning."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import whole
from lotledger.llm.kernels.pruned_graph import (
    POINTS_PER_BATCH,
    beam_search,
    build_graph,
)
from lotledger.llm.tasks import shuffle_partitions, task_count
from lotledger.llm.vectors import as_matrix, is_valid_vector, rescale
from lotledger.storage import materialise, stores_result

SHARD = ("dimensions", "shard")
QUERIES_PER_BLOCK = 16_384

# Recall at a fixed beam width drops as a shard grows, so the width scales linearly above this node count.
NODES_PER_BEAM = 2048

# Returns candidate nodes for each query in a batch, given a shard's points and edges.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A reusable nearest neighbour index. To persist it, write ``nodes`` to a table.

    Attributes:
        nodes: One row per distinct vector: ``dimensions``, ``shard``, ``node``, ``vector``, ``ids`` and ``edges``.
        shards: The number of shards.
        max_neighbours: The maximum number of neighbours a search can request.
    """

    nodes: DataFrame
    shards: int
    max_neighbours: int


def build_index(
    vectors: DataFrame,
    *,
    max_neighbours: int = 20,
    degree: int = 32,
    beam: int = 48,
    relaxation: float = 1.2,
    shard_size: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> GraphIndex:
    """Hash-partition the vectors into shards of up to roughly ``shard_size`` and build a graph for each shard.

    Each node gets up to ``degree`` edges. Candidates come from a greedy search of width ``beam`` and are pruned with
    a distance test relaxed by the factor ``relaxation``. Identical vectors share one node, which stores only their
    ``max_neighbours + 1`` smallest ids: ties are broken by smaller id, so a search can never return the others.

    Rows are skipped if the id is null, or if the vector is null, zero, or has a null or non-finite component.
    Duplicate rows count once. Vectors of different dimensions get separate graphs. Other columns are ignored,
    regardless of name. Empty input produces an empty index.
    """
    nodes = _build_nodes(
        _select_valid_vectors(vectors, id_col, vector_col),
        max_neighbours,
        degree,
        beam,
        relaxation,
        shard_size,
    )
    return GraphIndex(
        nodes, 1 + (nodes.agg(F.max("shard")).first()[0] or 0), max_neighbours
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    *,
    neighbours: int = 20,
    beam: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's top ``neighbours`` matches by inner product, using a beam search of every shard.

    Queries are cogrouped with the shards in blocks of bounded size. Visited nodes are scored exactly, in double
    precision on the original vectors; a wider ``beam`` improves :func:`recall`. ``beam`` is the width for shards of up
    to ``NODES_PER_BEAM`` nodes, and is scaled proportionally for larger shards to maintain recall.

    Results exclude the query's own id and include all candidates if there are too few. Ties are broken by smaller id.
    Queries are filtered and deduplicated as in :func:`build_index`, and only match vectors of the same dimension.
    Different queries with the same id share one ranking. The result is empty if there are no queries or no nodes.

    Returns:
        ``query_id``, ``rank`` (1-based), the neighbour's id, and ``score``.
    """

    def get_beam_candidates(
        points: np.ndarray, edges: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        width = math.ceil(
            max(beam, neighbours + 1) * max(1, len(points) / NODES_PER_BEAM)
        )
        return beam_search(
            points, edges, rescale(batch, axis=1).astype(np.float32), width
        )

    return _search_shards(
        index,
        _select_valid_vectors(queries, id_col, vector_col),
        neighbours,
        get_beam_candidates,
        id_col,
    )


def exact_search(
    index: GraphIndex,
    queries: DataFrame,
    *,
    neighbours: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Run a brute-force :func:`search` that scores every node, to provide ground truth for :func:`recall`."""

    def get_all_candidates(
        points: np.ndarray, _: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(np.arange(len(points)), (len(batch), len(points)))

    return _search_shards(
        index,
        _select_valid_vectors(queries, id_col, vector_col),
        neighbours,
        get_all_candidates,
        id_col,
    )


def recall(
    approximate: DataFrame, exact: DataFrame, *, id_col: str = "vec_id"
) -> float:
    """Return the fraction of exact neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", id_col]
    hits = exact.select(join_keys).join(
        approximate.select(join_keys).distinct().withColumn("hit", F.lit(1)),
        join_keys,
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    valid_rows = vectors.filter(F.isnotnull(id_col) & is_valid_vector(vector_col))
    return valid_rows.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    ).distinct()


@stores_result
def _build_nodes(
    rows: DataFrame,
    most: int,
    degree: int,
    beam: int,
    relaxation: float,
    shard_size: int,
) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so a heavily duplicated vector cannot skew one task.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    top_ranked = rows.withColumn("rank", rank).filter(F.col("rank") <= most + 1)
    distinct_vectors = materialise(
        top_ranked.groupBy("vector").agg(
            F.sort_array(F.collect_list("id")).alias("ids")
        )
    )
    num_shards = task_count(rows.sparkSession, distinct_vectors.count(), shard_size)
    sharded = distinct_vectors.withColumns(
        {"dimensions": F.size("vector"), "draw": F.xxhash64("vector")}
    )
    sharded = sharded.withColumn("shard", F.pmod("draw", F.lit(num_shards)))

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        edges = build_graph(
            rescale(as_matrix(shard["vector"]), None).astype(np.float32),
            degree,
            beam,
            relaxation,
        )
        adjacency = pa.ListArray.from_arrays(
            np.arange(len(edges) + 1) * edges.shape[1], edges.ravel()
        )
        return shard.append_column(
            "node", pa.array(range(len(edges)), pa.int32())
        ).append_column("edges", adjacency)

    schema = f"{sharded.schema.toDDL()}, node int, edges array<int>"
    return (
        _repartition_and_group(sharded, num_shards, *SHARD)
        .applyInArrow(build_shard, schema)
        .drop("draw")
    )


def _search_shards(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    get_candidates: CandidateGenerator,
    id_col: str,
) -> DataFrame:
    if not 1 <= k <= index.max_neighbours:
        raise ValueError(
            f"this index answers for 1 to {index.max_neighbours} neighbours"
        )
    num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def explode_range(count: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        query_rows = []
        nodes = []
        scores = []
        if len(shard) and len(block):
            vectors = as_matrix(shard["vector"])
            query_vectors = as_matrix(block["vector"])
            points = rescale(vectors, None).astype(np.float32)
            edges = whole(shard["edges"]).flatten().to_numpy().reshape(len(shard), -1)
            for start in range(0, len(query_vectors), POINTS_PER_BATCH):
                for row, candidates in enumerate(
                    get_candidates(
                        points, edges, query_vectors[start : start + POINTS_PER_BATCH]
                    ),
                    start,
                ):
                    candidates = np.unique(candidates)
                    exact_scores = (vectors[candidates] * query_vectors[row]).sum(
                        axis=1
                    )
                    # Keep the top k + 1, since the query may match itself, plus any ties at the cutoff.
                    is_best = exact_scores >= np.sort(exact_scores)[-k - 1 :][0]
                    query_rows += [row] * is_best.sum()
                    nodes += candidates[is_best].tolist()
                    scores += exact_scores[is_best].tolist()
        query_rows = np.array(query_rows, int)
        nodes = np.array(nodes, int)
        scores = np.array(scores, float)
        return pa.table(
            {
                "query_id": block["id"].take(query_rows),
                "ids": shard["ids"].take(nodes),
                "score": scores,
            }
        )

    group_keys = (*SHARD, "block")
    num_groups = index.shards * num_blocks
    query_blocks = queries.withColumns(
        {
            "dimensions": F.size("vector"),
            "block": F.pmod(F.xxhash64("id", "vector"), num_blocks),
        }
    )
    query_blocks = _repartition_and_group(
        query_blocks.withColumn("shard", explode_range(index.shards)),
        num_groups,
        *group_keys,
    )
    shards = _repartition_and_group(
        index.nodes.withColumn("block", explode_range(num_blocks)),
        num_groups,
        *group_keys,
    )
    schema = f"query_id {dict(queries.dtypes)['id']}, ids {dict(index.nodes.dtypes)['ids']}, score double"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        shards.cogroup(query_blocks)
        .applyInArrow(search_shard, schema)
        .select("query_id", F.explode("ids").alias("id"), "score")
        .filter(F.col("id") != F.col("query_id"))
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score")
        .filter(F.col("rank") <= k)
    )


def _repartition_and_group(rows: DataFrame, num_groups: int, *keys: str):
    """Group rows with a fixed partition count. Spark would coalesce partitions by size, but the work is CPU-bound."""
    return rows.repartition(
        max(2 * num_groups, shuffle_partitions(rows.sparkSession)), *keys
    ).groupBy(*keys)
