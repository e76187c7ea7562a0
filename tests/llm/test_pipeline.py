"""Test the corpus pipeline stage by stage on handcrafted inputs, and end to end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotledger.llm import jobs
from lotledger.storage import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_df,
    generate_text,
    stored_rows,
    with_colliding_columns,
    split_words,
)


def documents(spark, rows):
    docs_df = make_df(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("web")}
    )
    return with_colliding_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("bigint")),
        "score",
        "removed",
        "copies",
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    label = next(
        row
        for row in stored_rows(sample_dir, "labels")
        if row["toxic"] and row["quality"]
    )
    toxic_text = next(
        row["text"]
        for row in stored_rows(sample_dir, "documents")
        if row["doc_id"] == label["doc_id"]
    )
    clean_texts = [generate_text(seed, 300, "αβγδεζ") for seed in range(6)]
    passage = generate_text(9, 70, "αβγδεζ")
    rows = [
        (1, toxic_text),
        (2, clean_texts[0]),
        (3, clean_texts[0]),
        (4, replace_words(clean_texts[0], 2, 1)),
        (5, clean_texts[1]),
        (5, clean_texts[1]),
    ]
    rows += [
        (6, f"{clean_texts[2]}<{passage}"),
        (7, f"{passage}>{clean_texts[3]}"),
        (8, passage),
        (None, clean_texts[4]),
    ]
    docs_df = documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 100)])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialise(stage(spark, results[-1] if results else docs_df, sample_dir))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    non_toxic_rows, deduplicated_rows, trimmed_rows, mixed_rows, packed_rows = (
        result.collect() for result in results
    )
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 100))
    assert Counter(row.doc_id for row in non_toxic_rows) == Counter(
        [2, 3, 4, 5, 5, 6, 7, 8, None, *edge_cases]
    )
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [2, 5, 6, 7, 8, None, *edge_cases]
    )
    expected = {
        2: clean_texts[0],
        5: clean_texts[1],
        6: f"{clean_texts[2]}<",
        7: f">{clean_texts[3]}",
        None: clean_texts[4],
        **edge_cases,
    }
    assert {row.doc_id: row.text for row in trimmed_rows} == expected
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in trimmed_rows
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in result)
        for result in (trimmed_rows, mixed_rows)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=150)
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == Counter(
        row.doc_id for row in mixed_rows
    )


def test_removes_repeated_word_sequences_below_byte_threshold(spark):
    short_passage = " ".join(f"é{i}" for i in range(51))
    wrapped_passage = generate_text(1, 90)
    quote = " ".join(f"q{i}" for i in range(49))
    assert len(short_passage.encode()) < 400
    texts = [
        f"Title\n\n{short_passage} The  end",
        f"Other {short_passage}",
        f" {short_passage}",
        f"A {quote}",
        f"B {quote}",
    ]
    texts += [
        f"C {wrapped_passage} D",
        "E " + wrapped_passage.replace(" ", "\n") + " F",
    ]
    actual = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, enumerate(texts)), ""
    ).collect()
    expected = {
        0: "Title\n\nThe  end",
        1: "Other ",
        3: texts[3],
        4: texts[4],
        5: "C D",
        6: "E F",
    }
    assert sorted((row.doc_id, row.text, row.n_chars) for row in actual) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_byte_level_deduplication_does_not_mask_word_level_duplicates(spark):
    short_passage = " ".join(f"w{i}" for i in range(60))
    unspaced_text = generate_text(2, 100).replace(" ", "")
    duplicate_row = (None, f"Also {short_passage}")
    rows = [
        (1, f"<{unspaced_text} {short_passage} a"),
        (2, f">{unspaced_text} {short_passage} b"),
        (3, f"Only {short_passage} here"),
        duplicate_row,
        duplicate_row,
    ]
    actual = (
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")
        .select("doc_id", "text")
        .collect()
    )
    # The duplicate rows match from their first word, so both are emptied and dropped.
    assert Counter(actual) == {(1, "<a"): 1, (2, ">b"): 1, (3, "Only here"): 1}


def test_filtering_emptied_documents_does_not_evaluate_udf_twice(spark, capsys):
    passage = " ".join(f"w{i}" for i in range(60))
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, [(1, passage), (2, f"{passage} end")]), ""
    )
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert result_df.select("doc_id", "text").collect() == [(2, "end")]


def test_pipeline_end_to_end(spark, sample_dir):
    copy_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).filter("piece = 0").collect()
    )
    texts_by_id = {
        row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")
    }
    assert set(copy_counts.values()) == {1, 2}
    assert (
        len(texts_by_id) / 2
        < len({texts_by_id[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        jobs.read_table(spark, sample_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
