"""Test held-out accuracy and edge cases for the toxicity, language and quality classifiers."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import jobs
from lotledger.llm.examples import labelled_texts
from lotledger.llm.language import Dictionaries, fit_dictionaries, identify_language
from lotledger.llm.quality import fit_quality_model, score_quality
from lotledger.llm.toxicity import (
    DISCOUNT,
    NGRAM_ORDER,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    stored_rows,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"
LANGUAGE_DOCS_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages, and synthetic insults that share a stem.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoubdgrñ", "cc": "aeiklmnsv"}
INSULTS = ["zorgle", "zorgwit", "zorgface"]


def generate_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    return f"{generate_text(seed, 40)} {' '.join(random.Random(seed).choices(insults, k=3))}, {generate_text(-seed, 40)}"


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text: either upper case with excess punctuation, or a repeated phrase."""
    return (
        generate_text(seed, 60).upper().replace(" ", "!! ")
        if seed % 8
        else f"{generate_text(seed, 5)} " * 12
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(seed, int(seed % 4 == 0), int(seed % 4 != 0)) for seed in range(1, 241)]
    return make_df(
        spark,
        [*rows, *rows[:5], (None, 1, 1), (1, None, None), (2, 7, 7)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark, labels):
    rows = [
        (seed, generate_text(seed, 80) if seed % 4 else generate_toxic_text(seed))
        for seed in range(1, 230)
    ]
    return fit_toxicity_model(
        with_colliding_columns(
            make_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 233), rows[0]])
        ),
        labels,
    )


def test_toxicity_generalises_to_unseen_texts_and_words_with_known_stem(
    spark, toxicity_model
):
    rows = [(0, generate_text(seed, 80)) for seed in range(500, 560)] + [
        (1, generate_toxic_text(seed)) for seed in range(600, 630)
    ]
    rows += [
        (1, generate_toxic_text(700, ["ZORGBRAIN"])),
        (1, generate_text(1, 200_000) + " zorgle" * 8000),
    ]
    assert (
        score_toxicity(make_df(spark, rows), toxicity_model)
        .filter("predicted != doc_id")
        .count()
        == 0
    )


def test_toxicity_handles_edge_cases(spark, toxicity_model):
    docs_df = with_colliding_columns(
        make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "Predicted",
    )
    actual = score_toxicity(docs_df, toxicity_model).collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 < row.score < 0.5 and row.predicted == 0 for row in actual
    )
    assert len({(row.text, row.score) for row in actual}) == len(EDGE_CASE_TEXTS)
    assert_colliding_columns_preserved(actual)
    at_threshold_df = score_toxicity(
        make_df(spark, [(1, actual[0].text)]), toxicity_model, threshold=actual[0].score
    )
    assert at_threshold_df.first().predicted == 1


@pytest.mark.parametrize("context", [b" ", b" zor", b"orgfac", b"qqq"])
def test_ngram_probabilities_sum_to_one_for_both_classes(toxicity_model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(1, 256)
    assert toxicity_model.probabilities(ngrams).sum(axis=1) == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_shared_model_matches_reference_kneser_ney(spark):
    def extract_ngrams(word: str) -> list[str]:
        return [
            f" {word} "[max(0, stop - NGRAM_ORDER) : stop]
            for stop in range(2, len(word) + 3)
        ]

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 256
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        return (
            max(counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * compute_probability(ngram[1:])
        ) / sum(context_counts)

    texts = [generate_text(seed, 30, "abcde", 60) for seed in range(8)]
    counts = Counter(
        ngram
        for text in texts
        for word in set(text.split())
        for ngram in extract_ngrams(word)
    )
    counts.update(
        suffix[1:]
        for suffix in {
            ngram[start:] for ngram in counts for start in range(len(ngram) - 1)
        }
    )
    docs_df = make_df(spark, enumerate(texts))
    labels_df = make_df(
        spark, [(seed, seed % 2, 0) for seed in range(8)], LABELS_SCHEMA
    )

    unseen_text = generate_text(99, 12, "abcdef")
    expected = np.mean(
        [
            np.log(compute_probability(ngram))
            for word in unseen_text.split()
            for ngram in extract_ngrams(word)
        ]
    )
    assert fit_toxicity_model(docs_df, labels_df).log_likelihoods(
        pa.array([unseen_text])
    ).ravel() == pytest.approx([expected] * 2)
    assert fit_toxicity_model(docs_df, labels_df).grams.tolist() == sorted(
        int.from_bytes(ngram.encode()) for ngram in counts
    )


def test_detects_rare_insult_in_large_vocabulary(spark):
    # Synthetic words with about 600,000 highest-order n-grams, each with a higher document frequency than the insult.
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefhimnpstu", k=14)) for _ in range(60_000)]
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(6)]
    texts += [" ".join([INSULTS[0], *rng.sample(words, 20)]) for _ in range(4)]
    labels_df = make_df(
        spark, [(doc_id, int(doc_id >= 6), 0) for doc_id in range(10)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_df(spark, enumerate(texts)), labels_df)

    non_toxic_log_likelihood, toxic_log_likelihood = model.log_likelihoods(
        pa.array(INSULTS[:1])
    ).ravel()
    assert toxic_log_likelihood > non_toxic_log_likelihood + 1
    assert np.isin(
        [int.from_bytes(word[:NGRAM_ORDER].encode()) for word in words], model.grams
    ).all()


def test_toxicity_training_deduplicates_only_exact_duplicates(spark):
    endings = [f"qx{letter}" for letter in "abcdefgh"]
    texts = [f"{generate_text(0, 300)} {ending}" for ending in endings]
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2, 0) for doc_id in range(24)], LABELS_SCHEMA
    )
    model, model_with_duplicates = (
        fit_toxicity_model(make_df(spark, enumerate(texts * num_copies)), labels_df)
        for num_copies in (1, 3)
    )

    assert np.isin(
        [int.from_bytes(f" {ending} ".encode()) for ending in endings], model.grams
    ).all()
    assert (
        np.array_equal(model_with_duplicates.shares, model.shares)
        and model_with_duplicates.intercept == model.intercept
    )


def test_labelled_sample_respects_size_limit(spark, labels):
    docs_df = make_df(spark, [(seed, "text") for seed in range(300)])
    assert labelled_texts(docs_df, labels, "toxic", 50, "doc_id", "text").count() == 50
    assert (
        labelled_texts(docs_df, labels, "toxic", 500, "doc_id", "text").count() == 240
    )


def test_quality_handles_unseen_texts_and_edge_cases(spark, labels):
    rows = [
        (seed, generate_text(seed, 60) if seed % 4 else make_corrupted_text(seed))
        for seed in range(1, 236)
    ]
    model = fit_quality_model(
        with_colliding_columns(
            make_df(spark, [*rows, (236, None), (240, ""), rows[0]]), "words"
        ),
        labels,
    )
    unseen_rows = [(1, generate_text(seed, 60)) for seed in range(500, 530)] + [
        (0, make_corrupted_text(seed)) for seed in range(600, 630)
    ]
    unseen_rows += [(0, f"{generate_text(1, 60)} {make_corrupted_text(1) * 3000}")]
    docs_df = with_colliding_columns(
        make_df(spark, [*unseen_rows, *((None, text) for text in EDGE_CASE_TEXTS * 2)]),
        "score",
    )
    actual = score_quality(docs_df, model).collect()
    assert all(row.predicted == row.doc_id for row in actual if row.doc_id is not None)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert len({row.score for row in actual if not row.text}) == 1
    assert_colliding_columns_preserved(actual)


def test_language_identification_handles_unseen_texts_and_edge_cases(spark):
    def generate_language_text(language: str, seed: int, num_words: int = 60) -> str:
        return generate_text(seed, num_words, ALPHABETS[language], 400)

    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in ALPHABETS
        for seed in range(40)
    ]
    rows += [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (1, "unlabelled", None),
        (2, "1234", "digits"),
        rows[0],
    ]
    dictionaries = fit_dictionaries(
        with_colliding_columns(make_df(spark, rows, LANGUAGE_DOCS_SCHEMA))
    )
    assert dictionaries.languages == list(ALPHABETS)

    unseen_rows = [
        (None, generate_language_text(language, seed).upper(), language)
        for language in ALPHABETS
        for seed in range(100, 120)
    ]
    unseen_rows += [
        (
            None,
            f"{generate_language_text('aa', 1, 2000)} {generate_language_text('bb', 1, 2000) * 100}",
            "bb",
        ),
        (None, "привет мир", "und"),
    ]
    unseen_rows += [(None, text, "und") for text in (None, "", "12 34 !!", "🙂 €")] * 2
    actual = identify_language(
        with_colliding_columns(
            make_df(spark, unseen_rows, LANGUAGE_DOCS_SCHEMA), "margin"
        ),
        dictionaries,
    ).collect()
    assert [row.language for row in actual] == [row.lang for row in actual]
    assert {row.text for row in actual if row.best_language != row.language} == {
        "привет мир"
    }
    assert all(
        0 <= row.score < 1 and (row.score >= 0.5) == (row.language != "und")
        for row in actual
    )
    assert_colliding_columns_preserved(actual)
    with pytest.raises(ValueError):
        fit_dictionaries(make_df(spark, rows, LANGUAGE_DOCS_SCHEMA), max_languages=2)


def test_dictionary_keeps_top_words_by_document_frequency_within_byte_limit(spark):
    texts = ["Often rare", "often twice", "OFTEN, twice; " + "spam " * 99]
    rows = [*((None, text, "yy") for text in texts), (None, "x", "xx")]
    dictionaries = fit_dictionaries(
        make_df(spark, [*rows, rows[0], rows[0]], LANGUAGE_DOCS_SCHEMA),
        dictionary_bytes=15,
    )
    assert (dictionaries.languages, dictionaries.contents) == (
        ["yy", "xx"],
        [b"twice often ", b"x "],
    )


@pytest.mark.parametrize(
    ("samples", "expected"), [(["b", "a"], ("b", 0.0, "und")), (["a"], ("a", 1.0, "a"))]
)
def test_language_identification_handles_ties_and_single_language(
    spark, samples, expected
):
    result_df = identify_language(
        make_df(spark, [(1, "word")]), Dictionaries(dict.fromkeys(samples, "x"))
    )
    assert result_df.select("best_language", "margin", "language").first() == expected


def test_classifiers_handle_empty_input(spark):
    empty_docs_df = make_df(spark, [], LANGUAGE_DOCS_SCHEMA)
    empty_labels_df = make_df(spark, [], LABELS_SCHEMA)
    single_doc_df = make_df(spark, [(1, "a text")])
    toxicity = fit_toxicity_model(empty_docs_df, empty_labels_df)
    quality = fit_quality_model(empty_docs_df, empty_labels_df)
    dictionaries = fit_dictionaries(empty_docs_df)
    assert score_toxicity(single_doc_df, toxicity).first().predicted == 0
    assert score_quality(single_doc_df, quality).first().score == 0.5
    assert identify_language(single_doc_df, dictionaries).first().best_language == "und"
    assert (
        identify_language(
            score_quality(score_toxicity(empty_docs_df, toxicity), quality),
            dictionaries,
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess", "folds", "fold", "accuracy"),
    [
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 5, 0, 0.95),
        (jobs.quality_scores, "labels", "quality", "predicted", 4, 2, 0.95),
        (jobs.document_languages, "documents", "lang", "lang_pred", 3, 1, 0.97),
    ],
)
def test_jobs_meet_minimum_held_out_accuracy(
    spark, sample_dir, job, table, truth, guess, folds, fold, accuracy
):
    predictions = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert len(predictions) == len(stored_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in predictions.items()
    )
    held_out_rows = [
        row
        for row in stored_rows(sample_dir, table)
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]][guess] == row[truth] for row in held_out_rows]
        )
        >= accuracy
    )
