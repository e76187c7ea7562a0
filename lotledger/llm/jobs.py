"""Jobs that run the corpus operators on a directory of Parquet tables: ``documents``, ``labels`` and ``embeddings``.

Each job applies one operator to a full table and returns one row of metrics and checksums per item, so runs can be
audited and compared without storing another copy of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import neighbours
from lotledger.llm.embedding_dedup import group_near_vectors
from lotledger.llm.examples import fold
from lotledger.llm.jaccard_join import group_near_duplicates
from lotledger.llm.language import fit_dictionaries, identify_language
from lotledger.llm.mixing import mix_sources
from lotledger.llm.packing import tokenize_and_split, pack_pieces
from lotledger.llm.quality import fit_quality_model, score_quality
from lotledger.llm.substring_dedup import remove_repeated_windows
from lotledger.llm.suffix_dedup import remove_repeated_bytes
from lotledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Weights cycle over the sources in order. The budget is 150% of the total word count, capped at two epochs per source.
STANDARD_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, holding out one fifth of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
        threshold=0.5,
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts for duplicate 400-byte substrings, with a hash of the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    num_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        num_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=5, threshold=0.75
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the graph index for the approximate top 20 inner-product neighbours of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings, max_neighbours=20)
    return neighbours.search(
        index, embeddings.filter(F.col("vec_id") % 20 == 0), neighbours=20
    )


def repeated_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts for duplicate 35-word windows, with a hash of the space-joined kept words."""
    deduped = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed 4096-token sequences, with a checksum instead of its ids."""
    pieces = tokenize_and_split(
        docs,
        TOKENIZER_FILE,
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT_ID,
        keep_ids=False,
        tokenizer_dir=tokenizer_dir,
    )
    return pack_pieces(pieces, capacity=SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for the full ``documents`` table."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count at cosine similarity >= 0.9, its component, and whether it is retained."""
    grouped = group_near_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), **STANDARD_MIX)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions, holding out one third from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = fold("doc_id", 3) == 1
    return identify_language(docs, fit_dictionaries(docs.filter(~is_holdout))).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("best_language")).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out one quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = fold("doc_id", 4) == 2
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_quality(docs, model, threshold=0.7).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def _is_toxicity_holdout() -> Column:
    return fold("doc_id", 5) == 0
