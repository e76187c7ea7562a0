"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import pytest

from lotledger.llm import jaccard_join, jobs, jobs_sql
from lotledger.llm.components import connected_components
from lotledger.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    replace_words,
    make_df,
    generate_text,
    min_reachable_ids,
    with_colliding_columns,
)
from tests.llm.sql import run_sql


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> Counter:
    word_sequences = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingle_sets = [
        {
            words[i : i + shingle_size]
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in word_sequences
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = min_reachable_ids([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (*row, len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def make_corpus() -> list[tuple]:
    """Build clusters above and below the similarity threshold, a chain, exact ties, short texts and edge cases."""
    chain = list(
        itertools.accumulate(
            range(25),
            lambda text, seed: replace_words(text, 2, seed),
            initial=generate_text(1, 100),
        )
    )
    template = generate_text(4, 70)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *(replace_words(generate_text(2, 120), seed % 7, seed) for seed in range(160)),
        *(replace_words(generate_text(3, 80), 2, seed) for seed in range(120)),
        *(
            f"{template} {generate_text(1000 + seed // 2, 13)} end{seed}"
            for seed in range(100)
        ),
        *(
            f"{generate_text(40, 70)} {generate_text(2000 + seed, seed % 30)}"
            for seed in range(1, 90)
        ),
        *(
            f"{generate_text(41, 70)} {generate_text(3000 + seed, 15)}"
            for seed in range(5)
        ),
        *(generate_text(seed, 60) for seed in range(10, 30)),
        *[
            "a b c d e f g",
            "A b\tc d e f g h",
            "É b c",
            "é b c",
            "one two",
            "ONE\ntwo",
            "la " * 50,
            "la " * 5,
        ],
        *[generate_text(5, 20_000), replace_words(generate_text(5, 20_000), 300, 6)],
    ]
    random.Random(7).shuffle(texts)
    duplicate_row = (7000, generate_text(8, 50))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (7000, chain[0]),
        (None, chain[9]),
        (None, generate_text(9, 50)),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "chunk_shingles"),
    [(5, 75, 250_000), (5, 75, 500), (2, 90, 2000)],
)
def test_groups_match_brute_force(spark, size, percent, chunk_shingles):
    rows = make_corpus()
    docs_df = with_colliding_columns(make_df(spark, rows), "component_id")
    grouped_df = group_near_duplicates(
        docs_df,
        shingle_words=size,
        threshold=percent / 100,
        chunk_shingles=chunk_shingles,
    )
    actual = grouped_df.collect()
    expected = brute_force_components(rows, size, percent)
    assert (
        Counter(
            (row.doc_id, row.text, row.n_shingles, row.component_id) for row in actual
        )
        == expected
    )
    assert_colliding_columns_preserved(actual)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        ("c", text),
        ("b", replace_words(text, 1, 1)),
        (None, text),
        ("d", other_text),
        ("d", other_text),
        ("e", None),
        ("f", None),
    ]
    docs_df = with_colliding_columns(make_df(spark, rows, "url string, body string"))
    result_df = drop_near_duplicates(docs_df, id_col="url", text_col="body")
    assert sorted(row.url for row in result_df.collect()) == ["b", "d", "e", "f"]
    assert result_df.columns == docs_df.columns


def test_removes_exact_duplicates_when_no_near_duplicates_exist(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (3, generate_text(1, 50).upper()),
        (4, "short one"),
        (5, "Short  one"),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(make_df(spark, rows)).collect()
    ) == [1, 2, 4]


def test_shared_template_below_threshold_keeps_join_input_linear(spark, monkeypatch):
    fillers = [(generate_text(1000 + seed // 2, 19), seed) for seed in range(600)]
    docs_df = make_df(
        spark,
        [
            (seed, f"{generate_text(1, 80)} {filler} end{seed}")
            for filler, seed in fillers
        ],
    )
    join_row_counts = []
    original_join_tiles = jaccard_join._join_tiles

    def spy_join_tiles(tiles_df, *args):
        join_row_counts.append(tiles_df.count())
        return original_join_tiles(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    result_df = group_near_duplicates(docs_df, chunk_shingles=500).select(
        "doc_id", "component_id"
    )
    assert sorted(result_df.collect()) == [
        (seed, seed - seed % 2) for seed in range(600)
    ]
    # Joining the template's 19 chunks pairwise would shuffle 20 rows per text.
    assert sum(join_row_counts) <= 3 * 600


def test_grouping_handles_empty_input(spark):
    assert group_near_duplicates(make_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert sorted(jobs.near_duplicate_groups(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(200), 200)))
    edges += [(499, node) for node in range(200, 499)]
    edges += [tuple(rng.sample(range(500, 900), 2)) for _ in range(250)]
    expected = min_reachable_ids(range(900), edges)
    connected_nodes = set(itertools.chain(*edges))
    result_df = connected_components(
        make_df(spark, edges, "node bigint, other bigint"), links_per_task
    )
    assert sorted(result_df.collect()) == [
        (node, expected[node]) for node in sorted(connected_nodes)
    ]
