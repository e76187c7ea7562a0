"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import run_offsets, union_edges
from lotledger.storage import materialise, stores_result

EDGES_PER_TASK = 500_000


@stores_result
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in the (``node``, ``other``) edge list with its ``component``, the smallest reachable node.

    Each iteration contracts the edges in every partition into stars using union-find, then reattaches each star to
    the smallest parent assigned to its root in any partition. A star is stored as one row, so even a giant component
    contributes only one row per task to each join. The algorithm converges when no two stars share a node, and the
    iteration count is logarithmic in the longest path length. Nodes may be of any orderable type but must not be null.
    """
    node_type = links.schema["node"].dataType.simpleString()
    links = materialise(links.select("node", "other").distinct())
    partition_cols = ["node", "other"]
    while True:
        num_partitions = math.ceil(links.count() / links_per_task)
        partitioned_df = (
            links.repartition(num_partitions, *partition_cols)
            if num_partitions > 1
            else links.coalesce(1)
        )
        stars_df = partitioned_df.mapInArrow(
            _contract_components, f"root {node_type}, members array<{node_type}>"
        )
        if num_partitions <= 1:
            return _stars_to_components(stars_df)
        stars_df = materialise(stars_df)
        members_df = stars_df.select(F.explode("members").alias("node"), "root")
        parents_df = materialise(
            members_df.groupBy("node").agg(
                F.min("root").alias("parent"), F.max("root").alias("last")
            )
        )
        reparented_df = stars_df.join(
            parents_df.select(F.col("node").alias("root"), "parent"), "root", "left"
        )
        if (
            parents_df.filter("parent != last").isEmpty()
            and reparented_df.filter("parent is not null").isEmpty()
        ):
            return _stars_to_components(stars_df).distinct()
        links = reparented_df.select(
            F.explode("members").alias("node"),
            F.coalesce("parent", "root").alias("other"),
        )
        # Each node now has at most one edge per task, so partitioning by node alone is safe from skew.
        links = materialise(links)
        partition_cols = ["node"]


def _stars_to_components(stars_df: DataFrame) -> DataFrame:
    nodes = F.explode(F.array_append("members", F.col("root")))
    return stars_df.select(nodes.alias("node"), F.col("root").alias("component"))


def _contract_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per component in a partition, with its smallest node as ``root`` and the rest as ``members``."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(edges["node"].chunks + edges["other"].chunks)
    nodes = endpoints.unique().sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root_idx = union_edges(np.arange(len(nodes)), left, right)
    member_idx = np.flatnonzero(root_idx != np.arange(len(nodes)))
    member_idx = member_idx[np.argsort(root_idx[member_idx])]
    star_offsets = run_offsets(root_idx[member_idx])
    roots = nodes.take(root_idx[member_idx[star_offsets[:-1]]])
    yield pa.record_batch(
        {
            "root": roots,
            "members": pa.ListArray.from_arrays(star_offsets, nodes.take(member_idx)),
        }
    )
