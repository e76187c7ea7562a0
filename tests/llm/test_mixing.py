"""Test source mixing: targets against hand-computed values, and sampling thresholds against a per-source sort."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotledger.llm import jobs, mixing
from lotledger.llm.mixing import mix_sources, repeat_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def corpus(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(0, 40), rng.choice(["hot", "hot", "cold", None]))
        for doc_id in range(3000)
    ]
    rows += [(None, text, "cold") for text in EDGE_CASE_TEXTS] + [
        (-1, "w " * 600_000, "long"),
        (-2, None, "empty"),
    ]
    return make_df(spark, rows, SCHEMA)


def test_targets_match_hand_computed_values(spark):
    """Allocate 1500 by weights 5, 2, 1, 5, 2. B is capped at 20, é at 200, then a at 480; z and null split the remaining 800."""
    source_sizes = {"B": 10, "a": 240, "z": 350, "é": 100, None: 300}
    docs_df = make_df(
        spark,
        [
            (doc_id, "w", source)
            for source, size in source_sizes.items()
            for doc_id in range(size)
        ],
        SCHEMA,
    )
    mixed_df = mix_sources(docs_df, **jobs.STANDARD_MIX)
    totals_df = mixed_df.groupBy("source", "source_size", F.round("target", 2)).agg(
        F.sum("taken"), F.max("copies")
    )
    assert set(totals_df.collect()) == {
        ("B", 10, 20, 20, 2),
        ("a", 240, 480, 480, 2),
        ("z", 350, 266.67, 267, 1),
        ("é", 100, 200, 200, 2),
        (None, 300, 533.33, 533, 2),
    }
    assert dict(repeat_rows(mixed_df).groupBy("epoch").count().collect()) == {
        0: 917,
        1: 583,
    }


@pytest.mark.parametrize("bucket_bits", [12, 4])
def test_threshold_sampling_matches_sorting_by_hash(spark, monkeypatch, bucket_bits):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    docs_df = with_colliding_columns(corpus(spark), "size", "copies", "TARGET")
    mixed_df = mix_sources(
        docs_df, {"hot": 3, "cold": 0.5, None: 2, "empty": 1, "absent": 9}, budget=0.1
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), "doc_id", F.coalesce("text", F.lit(""))), 4
    )
    rows_by_source = defaultdict(list)
    for row in mixed_df.orderBy(sampling_hash).collect():
        assert (
            row.size == len(split_words(row.text))
            and row.taken == row.size * row.copies
        )
        rows_by_source[row.source].append(row)
    assert (
        rows_by_source["long"][0].target
        == rows_by_source["empty"][0].target
        == rows_by_source["empty"][0].copies
        == 0
    )
    for rows in rows_by_source.values():
        assert_colliding_columns_preserved(rows)
        copies, target, sampled_size = (
            [row.copies for row in rows],
            rows[0].target,
            sum(row.taken for row in rows),
        )
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
        running_totals = [0]
        for row in rows * 2:
            running_totals.append(running_totals[-1] + row.size)
        assert abs(sampled_size - target) == min(
            abs(total - target) for total in running_totals
        )


def test_sampling_is_monotonic_in_budget_and_independent_of_partitioning(spark):
    def get_copy_counts(docs_df, budget):
        return dict(
            mix_sources(docs_df, [1], budget=budget)
            .filter("doc_id >= 0")
            .select("doc_id", "copies")
            .collect()
        )

    small_sample = get_copy_counts(corpus(spark), 0.05)
    large_sample = get_copy_counts(corpus(spark), 0.12)
    assert small_sample != large_sample and all(
        small_sample[doc_id] <= large_sample[doc_id] for doc_id in small_sample
    )
    assert get_copy_counts(corpus(spark).repartition(7), 0.05) == small_sample


def test_duplicate_rows_are_sampled_together_and_ties_round_up(spark):
    mixed_df = mix_sources(
        make_df(spark, [(1, "a b", "s")] * 2, SCHEMA), [1], budget=1.5
    )
    assert [row.copies for row in mixed_df.collect()] == [2, 2]


def test_targets_are_capped_when_budget_exceeds_all_source_limits(spark):
    mixed_df = mix_sources(
        make_df(spark, [(1, "a b", "s"), (2, "c", "t"), (3, "", "t")], SCHEMA),
        [1, 9],
        budget=10,
    )
    assert sorted(mixed_df.select("doc_id", "target", "copies").collect()) == [
        (1, 4, 2),
        (2, 2, 2),
        (3, 2, 2),
    ]


def test_mixing_handles_empty_input(spark):
    assert mix_sources(make_df(spark, [], SCHEMA), [1]).collect() == []


def test_job_meets_each_target_within_half_the_longest_document(spark, sample_dir):
    mixed_df = jobs.source_mix(spark, sample_dir)
    source_totals = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for *_, target, sampled_size, max_doc_size in source_totals
    )
