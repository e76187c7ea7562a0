"""Training example selection for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.tasks import text_bytes


def fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic, zero-based fold from the CRC-32 of the id string. Null ids hash as empty strings."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % num_folds


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Join documents to their labels and return binary ``text`` and ``label`` for at most ``max_examples`` ids.

    Null ids and labels other than 0 or 1 are ignored, and an id with both labels resolves to 1. Above the limit, the
    ids with the smallest hashes are sampled. This bounds the size of the broadcast used to avoid shuffling the texts.
    """
    valid_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    valid_df = (
        valid_df.filter(F.isnotnull("id") & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    num_labelled = valid_df.count()
    if num_labelled > max_examples:
        # Pre-filter by hash to keep the final sort small regardless of the number of labels.
        sample_key = F.pmod(F.xxhash64("id"), F.lit(num_labelled))
        valid_df = (
            valid_df.filter(sample_key < 2 * max_examples)
            .orderBy(sample_key, "id")
            .limit(max_examples)
        )
    texts_df = docs.select(
        F.col(id_col).alias("id"), text_bytes(text_col).alias("text")
    )
    return texts_df.join(F.broadcast(valid_df), "id").select("text", "label")
