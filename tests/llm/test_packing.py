"""Test sequence packing: lossless round trips of token ids, and the effect of exchange rounds."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lotledger.llm import jobs
from lotledger.llm.kernels import tokens
from lotledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    stored_rows,
    with_colliding_columns,
)

AWKWARD_TEXTS = [
    "It's I'LL 'S\x1c\x85 3.14",
    "é ́x ΟΔΟΣ İ",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "x" * 3000,
    "a \x01",
]


def tokenizer_path(filename: str = jobs.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts: list[str | None], filename: str = jobs.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(filename)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_valid_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHE_IDS", 1000)
    encoder = tokens.Encoder(tokenizer_path(name).read_text(encoding="utf-8"))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *AWKWARD_TEXTS,
        *(generate_text(seed, 30 * seed, vocabulary=400) for seed in range(20)),
    ]
    actual = []
    for start in range(0, len(texts), 2):
        ids, offsets = encoder.encode(
            pa.array(texts[start : start + 2]).cast(pa.binary())
        )
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(texts, name)


def test_packed_sequences_round_trip_all_documents(spark):
    texts = [*EDGE_CASE_TEXTS, *AWKWARD_TEXTS, "a " * 63, "a " * 64]
    texts += [
        *(generate_text(seed, seed) for seed in range(60)),
        generate_text(1, 5000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = with_colliding_columns(make_df(spark, rows), "ids")
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, jobs.TOKENIZER_FILE, capacity=64), capacity=64
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    pieces = packed_df.collect()
    count_valid_sequences(pieces, 64)
    assert Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ) == Counter(
        (doc_id, start // 64, start, *[*ids, 1][start : start + 64])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 64)
    )


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = make_df(
        spark, [(rng.randint(100, 700),) for _ in range(3000)], "length int"
    )
    without_exchanges, with_exchanges = (
        pack_pieces(
            pieces_df, capacity=1000, pieces_per_partition=150, exchanges=rounds
        ).collect()
        for rounds in (0, 3)
    )
    assert len(with_exchanges) == 3000 and not all(
        row.certified for row in without_exchanges
    )
    assert count_valid_sequences(with_exchanges, 1000) < count_valid_sequences(
        without_exchanges, 1000
    )


def test_underfilled_optimal_packing_is_certified_and_invalid_lengths_are_unassigned(
    spark,
):
    pieces_df = with_colliding_columns(
        make_df(spark, [(34,)] * 30 + [(None,), (-1,), (101,)], "length int"), "offset"
    )
    actual = pack_pieces(pieces_df, capacity=100).collect()
    assert {row.length for row in actual if row.sequence_id is None} == {None, -1, 101}
    assert count_valid_sequences([row for row in actual if row.certified], 100) == 15
    assert_colliding_columns_preserved(actual)


def test_packing_handles_empty_input(spark):
    assert jobs.packing_plan(make_df(spark, [])).collect() == []


def test_job_checksums_match_reference_and_packing_is_near_optimal(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents")
    packed_rows = jobs.packed_pieces(spark, sample_dir).collect()
    assert sorted(
        (row.doc_id, row.start, row.ids_crc32) for row in packed_rows
    ) == sorted(
        (
            row["doc_id"],
            start,
            zlib.crc32(np.array([*ids, 1][start : start + 4096], "<u4")),
        )
        for row, ids in zip(rows, reference_token_ids([row["text"] for row in rows]))
        for start in range(0, len(ids) + 1, 4096)
    )
    assert (
        count_valid_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) / 4096 + 2
    )
