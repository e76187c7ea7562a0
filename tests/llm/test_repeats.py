"""Tests for byte-level and word-window deduplication against a brute-force window count."""

import hashlib
import itertools
import random
from collections import Counter

import pytest

from lotledger.llm import jobs, jobs_sql
from lotledger.llm.substring_dedup import remove_repeated_windows
from lotledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    replace_words,
    make_df,
    generate_text,
    stored_rows,
    with_colliding_columns,
    split_words,
)
from tests.llm.sql import run_sql


def repeated_window_masks(sequences: list, size: int) -> list[list[bool]]:
    """Return a mask per sequence marking the items in any window that occurs more than once."""
    counts = Counter(
        hash(items[i : i + size])
        for items in sequences
        for i in range(len(items) - size + 1)
    )
    masks = [[False] * len(items) for items in sequences]
    for items, mask in zip(sequences, masks):
        for i in range(len(items) - size + 1):
            if counts[hash(items[i : i + size])] > 1:
                mask[i : i + size] = [True] * size
    return masks


def mask_to_spans(mask: list[bool]) -> tuple:
    boundaries = [
        i
        for i, pair in enumerate(itertools.pairwise([False, *mask, False]))
        if pair[0] != pair[1]
    ]
    return tuple(zip(boundaries[::2], boundaries[1::2]))


def kept(items, mask: list[bool]) -> list:
    return [item for item, is_removed in zip(items, mask) if not is_removed]


def make_corpus() -> list[tuple]:
    """Build a corpus with exact and near duplicates, a shared passage, repetitive texts and edge cases."""
    passage = generate_text(1, 90)
    base_text = generate_text(2, 300)
    pair_text = generate_text(3, 200)
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 150) for seed in range(10, 20)),
        *(
            f"{generate_text(seed, seed % 40)} {passage} {generate_text(-seed, seed % 30)}"
            for seed in range(100, 160)
        ),
        *(replace_words(base_text, 3, seed) for seed in range(30)),
        *[generate_text(5, 100)] * 20,
        *(
            f"{marker}{pair_text[:400]}{marker}{pair_text[500:899]}{marker}"
            for marker in "<>"
        ),
        *(f"{marker}{generate_text(6, 120, 'éèñ漢')}{marker}" for marker in "éĩè"),
        *(" ".join(rng.choices("ab", k=300)) for _ in range(6)),
        passage.replace(" ", "\n\t"),
        "z" * 401,
        "\0" * 900 + "tail",
        "ha " * 2000,
        f"{generate_text(7, 100)} {generate_text(8, 30_000)} {generate_text(7, 100)}",
    ]
    duplicate_row = (7000, generate_text(9, 100))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (7000, generate_text(20, 100)),
        (None, passage),
        (None, generate_text(21, 100)),
    ]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"),
    [(400, 1 << 24), (400, 30_000), (24, 100_000), (8, 2_000_000)],
)
def test_byte_dedup_matches_brute_force(spark, length, bucket_bytes):
    rows = make_corpus()
    docs_df = with_colliding_columns(make_df(spark, rows), "removed", "KEPT_TEXT")
    actual = remove_repeated_bytes(
        docs_df, min_length=length, bucket_bytes=bucket_bytes
    ).collect()
    texts = [(text or "").encode() for _, text in rows]
    cases = zip(rows, texts, repeated_window_masks(texts, length))
    expected = Counter(
        (*row, mask_to_spans(mask), bytes(kept(text, mask)))
        for row, text, mask in cases
    )
    assert (
        Counter(
            (row.doc_id, row.text, tuple(row.removed), bytes(row.kept_bytes))
            for row in actual
        )
        == expected
    )
    assert all(not Counter(row.kept_text) - Counter(row.text) for row in actual)
    assert all(row.kept_text == (row.text or "") for row in actual if not row.removed)
    assert_colliding_columns_preserved(actual)


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(35, 1 << 22), (35, 3000), (6, 20_000), (1, 20_000)]
)
def test_window_dedup_matches_brute_force(spark, window, block_bytes):
    rows = make_corpus()
    docs_df = with_colliding_columns(make_df(spark, rows), "removed", "N_WORDS")
    actual = remove_repeated_windows(
        docs_df, window=window, block_bytes=block_bytes
    ).collect()
    texts = [tuple(split_words(text)) for _, text in rows]
    assert Counter(
        (
            row.doc_id,
            row.text,
            row.n_words,
            row.n_removed,
            tuple(row.removed),
            *split_words(row.kept_text),
        )
        for row in actual
    ) == Counter(
        (*row, len(words), sum(mask), mask_to_spans(mask), *kept(words, mask))
        for row, words, mask in zip(rows, texts, repeated_window_masks(texts, window))
    )
    assert_colliding_columns_preserved(actual)


def test_preserves_whitespace_between_retained_words(spark):
    docs_df = make_df(
        spark, [(1, "Title\n\nsame old words\nThe  end"), (2, "same\told   words")]
    )
    assert sorted(
        remove_repeated_windows(docs_df, window=3)
        .select("doc_id", "kept_text")
        .collect()
    ) == [
        (1, "Title\n\nThe  end"),
        (2, ""),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_removes_duplicate_at_end_of_multi_block_text(spark, remove):
    long_text = " ".join(map(str, range(900_000)))
    passage = generate_text(1, 90)
    docs_df = make_df(
        spark,
        [("a", f"{long_text} {passage}"), ("b", passage)],
        "url string, body string",
    )
    actual = (
        remove(docs_df, id_col="url", text_col="body")
        .select("url", "kept_text")
        .collect()
    )
    assert dict(actual) == {"a": f"{long_text} ", "b": ""}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_null_input(spark, remove, rows):
    assert remove(make_df(spark, rows)).select("removed", "kept_text").collect() == [
        ([], "")
    ] * len(rows)


def test_byte_report_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents")
    texts = [row["text"].encode() for row in rows]
    assert sorted(jobs.repeated_byte_report(spark, sample_dir).collect()) == sorted(
        (
            row["doc_id"],
            len(text),
            sum(mask),
            len(mask_to_spans(mask)),
            hashlib.sha256(bytes(kept(text, mask))).hexdigest(),
        )
        for row, text, mask in zip(rows, texts, repeated_window_masks(texts, 400))
    )


def test_window_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.REPEATED_WINDOW_REPORT)
    assert sorted(jobs.repeated_window_report(spark, sample_dir).collect()) == expected
