"""Weighted source mixing using hash-threshold sampling, without sorting any source."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.kernels.words import Words
from lotledger.llm.tasks import blockwise_udf, text_bytes, join_results
from lotledger.operators.ordered import with_surrogate_ids
from lotledger.operators.skew import join_lookup
from lotledger.storage import materialise, stores_result

DRAW_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute how many times to sample each document so that every source meets its target word count.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources. ``weights`` is either
    a mapping by source, defaulting to 0, or a sequence cycled over the sources in code-point order, nulls last.

    Each source is repeated for as many full epochs as fit its target. The remainder is filled by sampling one more copy
    of each document whose hash is below a threshold. The threshold is found from a histogram of word counts by hash
    bucket, refining only the boundary bucket until it holds one document. That document is included unless it moves the
    source further from its target. Each source is therefore within half a document of its target, results are
    deterministic, and a larger budget selects a superset of what a smaller one selects.

    Null is treated as a separate source. Null or empty texts have size 0, and a source of size 0 has target 0 and is
    not sampled. Texts are counted in full and never truncated. Ids may be null; rows with the same id and text get the
    same hash and are sampled together as one document. Empty input produces an empty result.

    Returns:
        ``docs`` with these columns added or replaced: ``size`` in words; the ``source_size`` and ``target`` of the
        document's source; ``copies``, the number of times it is sampled; and ``taken``, equal to ``size * copies``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, budget or number of epochs"
        )
    # Wrap the source in a struct for a null-safe join key: structs with null fields compare equal.
    source_key = F.struct(F.col(source_col).cast("string").alias("name"))
    text = text_bytes(text_col)
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col, text), 64 - DRAW_BITS
    )
    size = blockwise_udf(_count_words, "bigint")(text)

    sizes = docs.select(
        source_key.alias("key"), sample_hash.alias("draw"), size.alias("size")
    )
    plan_df = _build_sampling_plan(sizes, weights, budget, max_epochs)
    rule = F.struct("epochs", "threshold").alias("copies")
    mixed_df = join_results(
        docs,
        source_key,
        plan_df.select("key", "source_size", "target", rule),
        hot_keys=True,
    )
    copies = F.col("copies.epochs") + (sample_hash < F.col("copies.threshold")).cast(
        "bigint"
    )
    return mixed_df.withColumns({"size": size, "copies": copies}).withColumn(
        "taken", F.col("size") * F.col("copies")
    )


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a zero-based ``epoch`` column."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


@stores_result
def _build_sampling_plan(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and hash ``threshold`` for an extra copy."""
    sizes = materialise(sizes)
    sources_df = _with_weights(
        materialise(sizes.groupBy("key").agg(F.sum("size").alias("source_size"))),
        weights,
    )
    sources_df = sources_df.withColumn(
        "target", _target_word_count(sources_df, budget, max_epochs)
    )
    sources_df = sources_df.withColumn(
        "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    remainders_df = sources_df.select(
        "key", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")
    )
    thresholds_df = _sampling_thresholds(
        sizes.filter("size > 0"), remainders_df.filter("rest > 0")
    )
    return sources_df.join(thresholds_df, "key", "left").fillna(0, ["threshold"])


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    name = F.col("key.name")
    if isinstance(weights, Mapping):
        rows = [((source,), float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "key struct<name: string>, weight double"
        )
        return materialise(
            sources_df.join(weights_df, "key", "left").fillna(0, ["weight"])
        )
    ranked_df = with_surrogate_ids(sources_df, [name.isNull(), name], "rank")
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )


def _target_word_count(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> Column:
    """Allocate target word counts by water-filling: scale up the weights until uncapped sources absorb the excess."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while words_per_weight < math.inf:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining = F.sum("source_size") * float(budget) - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        num_capped, words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped), remaining, F.sum(F.when(~is_capped, weight))
        ).first()
        if num_capped <= prev_num_capped:
            break
        words_per_weight = words / uncapped_weight if uncapped_weight else math.inf
        prev_num_capped = num_capped
    return F.when(weight > 0, F.least(weight * words_per_weight, cap)).otherwise(0.0)


def _sampling_thresholds(sizes: DataFrame, remainders_df: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` for each source that gives a sampled word count closest to ``rest``."""
    remainder = F.col("rest")
    bucket_words = F.col("words")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds_df = remainders_df.withColumns(
        {"low": F.lit(0), "high": F.lit(1 << DRAW_BITS)}
    )
    result_df = None
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bounds_df = materialise(
            join_lookup(sizes, bounds_df.select("key", "rest", "low", "high"), ["key"])
            .filter(F.col("draw").between(F.col("low"), F.col("high")))
            .groupBy("key", "rest", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "rest", remainder - F.zeroifnull(F.sum("words").over(preceding_window))
            )
            .filter((remainder >= 0) & (remainder < bucket_words))
        )
        threshold = F.col("low") + (2 * remainder >= bucket_words).cast("bigint")
        resolved_df = bounds_df.filter("low = high").select(
            "key", threshold.alias("threshold")
        )
        result_df = result_df.union(resolved_df) if result_df else resolved_df
        bounds_df = bounds_df.filter("low < high")
        if bounds_df.isEmpty():
            break
    return result_df


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(Words.of(texts).counts)
