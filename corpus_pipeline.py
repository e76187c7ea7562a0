"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import jobs
from lotledger.llm.jaccard_join import drop_near_duplicates
from lotledger.llm.mixing import mix_sources, repeat_rows
from lotledger.llm.passages import remove_repeated_passages
from lotledger.llm.toxicity import score_toxicity
from lotledger.storage import materialise, stores_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are also scored."""
    scored_df = score_toxicity(
        _select_with_row_struct(docs, "text"), jobs.toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("predicted") == 0).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate group. Texts with no words are retained."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.75)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 50 words and recompute ``n_chars``.

    Documents left empty by the removal are dropped. Documents with no repeated passages, including null and empty
    texts, pass through unchanged.
    """
    deduped_df = remove_repeated_passages(
        _select_with_row_struct(docs, "doc_id", "text"), min_length=400, window=50
    )
    kept_text = F.col("kept_text")
    updated_row = F.col("row").withField("text", kept_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(kept_text).cast(docs.schema["n_chars"].dataType)
        )
    first_span = F.get("removed", 0)
    is_fully_removed = first_span["stop"] - first_span["start"] == F.octet_length(
        "row.text"
    )
    output_row = F.when(first_span.isNull(), F.col("row")).otherwise(updated_row)
    return (
        deduped_df.filter(first_span.isNull() | ~is_fully_removed)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix. Each document appears zero, one or two times."""
    return repeat_rows(
        mix_sources(
            _select_with_row_struct(docs, "doc_id", "text", "source"),
            **jobs.STANDARD_MIX
        )
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. A document sampled twice is packed twice."""
    return jobs.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materialising each stage's output to shared storage.

    An empty table produces an empty plan. Only the final output is retained after the run.
    """
    return _run_stages(jobs.read_table(spark, sf_dir, "documents"), sf_dir)


@stores_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialise(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input columns from being overwritten by an operator."""
    return docs.select(*columns, F.struct("*").alias("row"))
