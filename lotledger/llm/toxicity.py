"""Toxicity scoring with two Kneser-Ney language models, one for toxic text and one for ordinary text.

The models are byte-level, so they need no vocabulary, support any script, and generalise across words with the same
stem. Class-specific counts are kept only for n-grams that are significantly more frequent in toxic text. Rare and
neutral n-grams, and all lower-order continuation counts, are shared by both classes, so they cancel out of the
likelihood ratio instead of adding noise.

Each n-gram is packed into a 64-bit integer with its last byte least significant. Spaces mark word boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.examples import labelled_texts
from lotledger.llm.kernels.arrays import (
    segment_unique,
    segment_sums,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from lotledger.llm.kernels.logistic import fit_sigmoid, sigmoid
from lotledger.llm.kernels.words import LEADING_BYTE_MASKS, Words, letters_only
from lotledger.llm.tasks import (
    blockwise_udf,
    broadcast_model,
    struct_array,
    text_blocks,
    text_bytes,
    with_fields,
)
from lotledger.storage import materialise, scratch_scope

NGRAM_ORDER = 7
DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")

# An n-gram gets class-specific counts if its toxic-to-ordinary rate reaches this ratio and a G-test gives p < 0.0001.
MIN_RATE_RATIO = 2.5
MIN_G_STATISTIC = 15.1

NGRAMS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of interpolated n-gram models. In the per-class arrays, row 0 is ordinary and row 1 is toxic.

    Attributes:
        grams: N-grams of all orders, sorted ascending so workers can use binary search instead of a hash table.
        shares: Discounted probability of each n-gram's last byte given its context, plus a final column of zeros.
        contexts: N-gram prefixes (all but the last byte), sorted ascending.
        backoffs: Backoff weight of each context, plus a final column of ones.
        slope: With ``intercept``, maps the signed square root of the log-likelihood ratio to log-odds.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, ngrams: np.ndarray, order: int = NGRAM_ORDER) -> np.ndarray:
        """Return the per-class conditional probability of the last byte of n-grams up to ``order`` bytes long."""
        if order == 0:
            return np.full((len(CLASSES), len(ngrams)), 1 / 256)
        inverse, unique_ngrams = pd.factorize(ngrams, sort=True)
        suffixes = unique_ngrams & int(LEADING_BYTE_MASKS[order - 1])
        probs = self.probabilities(suffixes, order - 1)
        full_order_idx = np.flatnonzero(unique_ngrams != suffixes)
        probs[:, full_order_idx] *= self.backoffs[
            :, _lookup_indices(self.contexts, unique_ngrams[full_order_idx] >> 8)
        ]
        probs[:, full_order_idx] += self.shares[
            :, _lookup_indices(self.grams, unique_ngrams[full_order_idx])
        ]
        return probs[:, inverse]

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-normalised log-likelihood per class, or 0 for texts without letters."""
        words = Words.of(texts, letters_only)
        word_ids, ngrams, offsets = _extract_word_ngrams(words)
        lengths = np.maximum(1, segment_sums(np.diff(offsets)[word_ids], words.offsets))
        word_log_probs = [
            segment_sums(log_probs, offsets)
            for log_probs in np.log(self.probabilities(ngrams))
        ]
        return (
            np.array(
                [
                    segment_sums(log_probs[word_ids], words.offsets)
                    for log_probs in word_log_probs
                ]
            )
            / lengths
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    max_examples: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit both language models in Spark on the full texts of at most ``max_examples`` labelled ids.

    Words are deduplicated within each document, and identical texts within each class, so repetition adds no weight.
    Near-duplicates count separately. Rare n-grams are not pruned, so the model size grows with the training
    vocabulary.

    Null labels and ids are ignored, and an id with both labels is treated as toxic. If there are no toxic examples or
    the inputs are empty, the model gives every text the same score, below 0.5.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialise(
            labelled_texts(
                docs, labels, label_col, max_examples, id_col, text_col
            ).distinct()
        )
        counts = examples.mapInArrow(
            _count_ngrams, "gram bigint, ordinary bigint, toxic bigint"
        )
        counts = materialise(
            counts.groupBy("gram").agg(*(F.sum(name).alias(name) for name in CLASSES))
        )
        model = _estimate_model(
            _class_counts(counts).unionByName(_continuation_counts(counts))
        )

        log_ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
        raw_score = F.round(F.signum(log_ratio) * F.sqrt(F.abs(log_ratio)), 3)
        histogram = (
            score_toxicity(examples, model)
            .groupBy(raw_score, "label")
            .count()
            .collect()
        )
    # Add one ordinary pseudo-example with a raw score of zero as a prior.
    slope, intercept = fit_sigmoid(*np.array([*sorted(histogram), (0, 0, 1)], float).T)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score each document without a shuffle. Scores depend only on the text, so duplicates get the same score.

    Texts that are null, empty or have no letters are scored with a log-likelihood ratio of zero. Long texts are not
    truncated. Scores at or above ``threshold`` are classified as toxic. Empty input produces an empty result.

    Returns:
        ``docs`` with these columns added or replaced: ``ordinary_log_likelihood`` and
        ``toxic_log_likelihood`` (per byte), ``score`` (0 to 1) and ``predicted`` (1 for toxic).
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        ordinary, toxic = model_broadcast.value.log_likelihoods(texts)
        raw_score = np.sign(toxic - ordinary) * np.sqrt(np.abs(toxic - ordinary))
        score = sigmoid(
            model_broadcast.value.slope * raw_score + model_broadcast.value.intercept
        )
        return struct_array(
            ordinary_log_likelihood=ordinary, toxic_log_likelihood=toxic, score=score
        )

    schema = "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
    scored = with_fields(docs, blockwise_udf(score_batch, schema)(text_bytes(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _class_counts(counts: DataFrame) -> DataFrame:
    """Return highest-order counts: per class at the pooled scale for distinctively toxic n-grams, otherwise pooled."""
    totals = dict(
        zip(CLASSES, (total or 0 for total in counts.agg(*map(F.sum, CLASSES)).first()))
    )
    pooled = F.col("ordinary") + F.col("toxic")
    if not all(totals.values()):
        return counts.select("gram", *_alias_per_class(pooled))
    scaled = {
        name: F.col(name) * (sum(totals.values()) / totals[name]) for name in CLASSES
    }
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(scaled[name] / pooled)) for name in CLASSES
    )
    is_distinctive = (g_statistic > MIN_G_STATISTIC) & (
        scaled["toxic"] >= MIN_RATE_RATIO * scaled["ordinary"]
    )
    count_cols = (
        F.when(is_distinctive, scaled[name]).otherwise(pooled).alias(name)
        for name in CLASSES
    )
    return counts.select("gram", *count_cols)


def _continuation_counts(counts: DataFrame) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""
    masks = F.array(
        *(F.lit(int(mask)).cast("bigint") for mask in LEADING_BYTE_MASKS[1:NGRAM_ORDER])
    )
    ngram, mask = F.col("gram"), F.col("mask")
    suffixes = counts.select("gram", F.explode(masks).alias("mask")).where(ngram > mask)
    extensions = suffixes.select(
        ngram.bitwiseAND(mask).alias("gram"), ngram.bitwiseAND(mask * 256 + 255)
    ).distinct()
    return extensions.groupBy("gram").agg(*_alias_per_class(F.count("*")))


def _alias_per_class(count: Column) -> list[Column]:
    return [count.alias(name) for name in CLASSES]


def _estimate_model(counts: DataFrame) -> ToxicityModel:
    """Apply absolute discounting per context (at most 256 n-grams each) and collect the model to the driver."""
    window = Window.partitionBy(F.shiftright("gram", 8))
    discounted = {
        name: F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) for name in CLASSES
    }
    probs = {
        name: F.zeroifnull(F.try_divide(discounted[name], F.sum(name).over(window)))
        for name in CLASSES
    }
    table = counts.withColumns(probs).toArrow().sort_by("gram")

    ngrams, probs = table["gram"].to_numpy(), np.array(
        [table[name].to_numpy() for name in CLASSES]
    )
    context_ids, contexts = pd.factorize(ngrams >> 8)
    backoffs = 1 - np.array(
        [np.bincount(context_ids, row, len(contexts) + 1) for row in probs], float
    )
    return ToxicityModel(ngrams, np.pad(probs, ((0, 0), (0, 1))), contexts, backoffs)


def _lookup_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_keys, queries)
    return np.where(sorted_keys.take(indices, mode="clip") == queries, indices, -1)


def _extract_word_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign ids to distinct words and extract the n-gram ending at each byte, including the end-of-word marker."""
    word_ids, unique_hashes = pd.factorize(words.hashes())
    representative_idx = np.empty(len(unique_hashes), np.int64)
    representative_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representative_idx]
    lengths = (words.stops - words.starts)[representative_idx]
    offsets = lengths_to_offsets(lengths + 1)
    padded_bytes = np.full(7 + offsets[-1], ord(" "), np.uint8)
    padded_bytes[7 + concat_ranges(offsets[:-1], lengths)] = words.data[
        concat_ranges(starts, lengths)
    ]
    byte_windows = np.ndarray(offsets[-1], ">u8", padded_bytes, strides=(1,))
    return (
        word_ids,
        (
            byte_windows
            & LEADING_BYTE_MASKS[np.minimum(concat_ranges(2, lengths + 1), NGRAM_ORDER)]
        ).view(np.int64),
        offsets,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per class, pre-aggregating within each task and flushing when the buffer exceeds its limit."""
    tables = []

    def merge_counts() -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("gram", use_threads=False)
            .aggregate([(c, "sum") for c in CLASSES])
        )
        return sums.rename_columns(["gram", *CLASSES])

    for block in text_blocks(batches):
        words = Words.of(block["text"], letters_only)
        word_ids, ngrams, offsets = _extract_word_ngrams(words)
        word_ids, word_offsets = segment_unique(word_ids, words.offsets)
        labels = block["label"].to_numpy()[segment_ids(word_offsets)]
        doc_freqs = (
            np.bincount(word_ids[labels == label], minlength=len(offsets) - 1)
            for label in (0, 1)
        )
        tables.append(
            pa.table(
                [ngrams, *(np.repeat(n, np.diff(offsets)) for n in doc_freqs)],
                ["gram", *CLASSES],
            )
        )
        if sum(map(len, tables)) > 2 * NGRAMS_PER_TASK:
            tables = [merge_counts()]
            if len(tables[0]) > NGRAMS_PER_TASK:
                yield from tables.pop().to_batches()
    if tables:
        yield from merge_counts().to_batches()
