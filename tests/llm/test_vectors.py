"""Tests for nearest-neighbour search and embedding deduplication against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from lotledger.llm import embedding_dedup, jobs, neighbours
from lotledger.llm.embedding_dedup import group_near_vectors
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_df,
    min_reachable_ids,
    stored_rows,
    with_colliding_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def top_k_by_inner_product(
    vectors: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return {
        (query_id, int(vec_id))
        for query_id in query_ids
        for vec_id in np.argsort(-scores[query_id], kind="stable")[:k]
    }


def test_recall_with_varying_norms_and_near_duplicate_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.02, (1000, 48))
    df = with_colliding_columns(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA), "score"
    )
    index = neighbours.build_index(df, shard_size=100_000)
    queries_df = df.filter("vec_id % 20 = 0")
    approx_df = neighbours.search(index, queries_df)
    exact_df = neighbours.exact_search(index, queries_df)

    assert index.shards == 1 and index.nodes.count() == len(vectors)
    assert set(
        exact_df.select("query_id", "vec_id").collect()
    ) == top_k_by_inner_product(vectors, range(0, 3000, 20), 20)
    assert neighbours.recall(approx_df, exact_df) >= 0.95
    for row in approx_df.collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], 1e-12
        )


def test_recall_on_full_shard(spark):
    vectors = np.random.default_rng(5).normal(size=(16_384, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = neighbours.build_index(df, shard_size=1_000_000)
    queries_df = df.filter("vec_id % 100 = 0")

    assert index.shards == 1
    assert (
        neighbours.recall(
            neighbours.search(index, queries_df),
            neighbours.exact_search(index, queries_df),
        )
        >= 0.99
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 3)
    rows = [(vec_id, [2.0, 0.0]) for vec_id in range(10, 60)] + list(
        enumerate(INVALID_EMBEDDINGS, 100)
    )
    rows += [
        (5, [2.0, 1.0]),
        (5, [2.0, 1.0]),
        (6, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
        (7, [1.0] * 3),
        (8, [2.0] * 3),
    ]
    df = make_df(spark, rows, SCHEMA)
    index = neighbours.build_index(df, max_neighbours=3, shard_size=2)
    result_df = neighbours.search(
        index, df.filter("vec_id in (6, 7, 10, 59) or vec_id >= 100"), neighbours=3
    )
    assert sorted(result_df.collect()) == [
        *[(6, 1, 5, -2.0), (6, 2, 10, -2.0), (6, 3, 11, -2.0), (7, 1, 8, 6.0)],
        *[
            (10, 1, 5, 4.0),
            (10, 2, 11, 4.0),
            (10, 3, 12, 4.0),
            (59, 1, 5, 4.0),
            (59, 2, 10, 4.0),
            (59, 3, 11, 4.0),
        ],
    ]
    with pytest.raises(ValueError):
        neighbours.search(index, df, neighbours=4)


def test_search_job_meets_recall_target(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = top_k_by_inner_product(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 20), 20
    )
    actual = (
        jobs.nearest_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.97 * len(
        expected
    )


@pytest.mark.parametrize("chunk_size", [10_000, 100])
def test_embedding_dedup_matches_brute_force(spark, chunk_size):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 32))
    vectors[::3] = vectors[0] + rng.normal(0, 0.1, (300, 32))
    vectors[1:300:3] = 5 * vectors[301:600:3] + rng.normal(0, 0.8, (100, 32))
    vectors[2:60:3], vectors[62:90:3] = vectors[3], vectors[899]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(900, dtype=bool)
    components = min_reachable_ids(range(900), zip(*np.nonzero(adjacency)))

    df = with_colliding_columns(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA), "kept", "n_links"
    )
    actual = group_near_vectors(
        df, vectors_per_filter=40, chunk_size=chunk_size
    ).collect()
    assert sorted(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in actual
    ) == [
        (row, adjacency[row].sum(), components[row], components[row] == row)
        for row in range(900)
    ]
    assert_colliding_columns_preserved(actual)


@pytest.mark.parametrize(("noise", "rows_per_vector"), [(0.02, 30), (0.2, math.inf)])
def test_dense_cluster_skips_pairwise_comparison_and_sparse_cluster_keeps_all_links(
    spark, monkeypatch, noise, rows_per_vector
):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1200, 32))
    vectors[:1100] = vectors[0] + rng.normal(0, noise, (1100, 32)) * rng.random(
        (1100, 1)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    row_counts = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(*args):
        row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    result_df = group_near_vectors(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA),
        vectors_per_filter=40,
        chunk_size=50,
    )
    assert sorted(result_df.select("vec_id", "n_links").collect()) == list(
        enumerate((unit_vectors @ unit_vectors.T >= 0.9).sum(1) - 1)
    )
    assert row_counts[0] <= rows_per_vector * len(vectors)


def test_links_only_pairs_above_similarity_threshold(spark):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(1000, 64, 2)))[0]
    cosines = np.where(np.arange(1000) < 700, 0.9001, 0.8999)[:, None]
    vectors = np.concatenate(
        [
            basis[..., 0],
            cosines * basis[..., 0] + np.sqrt(1 - cosines**2) * basis[..., 1],
        ]
    )
    result_df = group_near_vectors(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA), vectors_per_filter=20
    )
    links = result_df.filter("not kept").select("component_id", "vec_id").collect()
    assert len(links) >= 693 and set(links) <= {
        (vec_id, vec_id + 1000) for vec_id in range(700)
    }


def test_embedding_dedup_handles_edge_case_rows(spark):
    rows = [
        *enumerate(INVALID_EMBEDDINGS * 2, 100),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
    ]
    rows += [
        (None, [3.0, 0.1]),
        (None, [0.0, 1.0]),
        (3, [1.0, 0.0, 0.0]),
        (4, [2.0]),
        (5, [7.0]),
        (6, [-7.0]),
    ]
    actual = (
        group_near_vectors(make_df(spark, rows, SCHEMA))
        .select("vec_id", "n_links", "component_id")
        .collect()
    )
    assert Counter(actual) == Counter(
        [(vec_id, 0, vec_id) for vec_id in (*range(100, 112), None, 3, 6)]
        + [(1, 3, 1), (2, 3, 1), (2, 3, 1), (None, 3, 1), (4, 1, 4), (5, 1, 4)]
    )


def test_negative_zero_equals_zero(spark):
    result_df = group_near_vectors(
        make_df(spark, [(1, [1.0, 0.0]), (2, [1.0, -0.0])], SCHEMA)
    )
    assert result_df.select("n_links", "component_id").collect() == [(1, 1), (1, 1)]


def test_empty_tables(spark):
    df = make_df(spark, [], SCHEMA)
    assert neighbours.search(neighbours.build_index(df), df).collect() == []
    assert group_near_vectors(df).collect() == []
