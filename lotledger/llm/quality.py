"""Score document quality with gradient-boosted trees trained on surface-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.examples import labelled_texts
from lotledger.llm.kernels.boosting import BoostedTrees, fit_boosted_trees
from lotledger.llm.kernels.statistics import text_statistics
from lotledger.llm.tasks import blockwise_udf, struct_array, text_bytes, with_fields
from lotledger.storage import materialise, scratch_scope

STATISTICS = list(text_statistics(pa.array([b""])))


def with_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add a column for each feature in ``STATISTICS``: ratios of byte, word and line types, and of repetition."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return struct_array(
            **{
                name: values.astype(float)
                for name, values in text_statistics(texts).items()
            }
        )

    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return with_fields(
        docs, blockwise_udf(compute_statistics, schema)(text_bytes(text_col))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    max_examples: int = 50_000,
    trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> BoostedTrees:
    """Train a quality model on a hash-based sample of at most ``max_examples`` labelled documents.

    Spark computes features from the full texts, and the trees are fitted on the resulting bounded feature matrix.
    Duplicate texts count once. Null labels and ids are ignored, and an id with both labels is treated as good. With no
    training examples, the model scores every text 0.5.
    """
    with scratch_scope(docs.sparkSession):
        examples = labelled_texts(
            docs, labels, label_col, max_examples, id_col, text_col
        )
        features = materialise(
            with_statistics(examples).select("label", *STATISTICS).distinct()
        )
        if features.count() > max_examples:
            features = features.orderBy(F.xxhash64(*features.columns)).limit(
                max_examples
            )
        training_data = np.column_stack(
            [column.to_numpy() for column in features.toArrow().columns]
        )
    training_data = training_data[np.lexsort(training_data.T)]
    return fit_boosted_trees(
        training_data[:, 1:], training_data[:, 0], trees, depth, learning_rate
    )


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    *,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Score each document without a shuffle. Only the text is used, so duplicate texts get the same score.

    Null text is treated as empty, with all statistics 0. Texts are never truncated. A score at or above ``threshold``
    is classified as good. Empty input produces an empty result.

    Returns:
        ``docs`` with these columns added or replaced: ``score``, from 0 to 1, and ``predicted``, which is 1 for good
        documents.
    """

    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.predict(np.column_stack(list(text_statistics(texts).values())))
        )

    scored = docs.withColumn(
        "score", blockwise_udf(predict_scores, "double")(text_bytes(text_col))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
