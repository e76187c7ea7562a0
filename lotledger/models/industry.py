"""Predict industry groups with naive Bayes, using a security's name tokens and the accounts that trade it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.rows import first_per_key, union_all
from lotledger.operators.skew import join_lookup, join_salted, detect_hot_keys
from lotledger.schemas import UNKNOWN_INDUSTRY
from lotledger.storage import materialise

# Pseudo-counts per feature kind, distributed by class prior. A trader is a weaker signal than a word.
SMOOTHING = {"code": 0.01, "word": 0.5, "trader": 10.0}


def predict_industry_groups(companies: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the most likely ``predicted_group`` for each listed or traded code with an unknown industry group."""
    labels = companies.filter(F.col("industry_group") != UNKNOWN_INDUSTRY).select(
        "code", "industry_group"
    )
    features = materialise(
        join_lookup(_extract_features(companies, trades), labels, ["code"], "left")
    )
    labelled = features.filter("industry_group IS NOT NULL")
    unlabelled = features.filter("industry_group IS NULL")

    class_counts = labels.groupBy("industry_group").agg(F.count("*").alias("members"))
    total, most_common_group = labels.agg(
        F.count("*"), F.mode("industry_group", deterministic=True)
    ).first()
    priors = class_counts.select(
        "industry_group", (F.col("members") / (total or 1)).alias("prior")
    )

    # Each feature multiplies a group's odds by (seen + smoothing * prior) / (smoothing * prior). The factor is 1 for
    # unobserved feature-group pairs, so only observed pairs need a weight.
    smoothing = F.create_map(
        *(F.lit(item) for pair in SMOOTHING.items() for item in pair)
    )[F.col("kind")]
    feature_counts = labelled.groupBy("kind", "clue", "industry_group").agg(
        F.count("*").alias("seen")
    )
    weights = join_lookup(feature_counts, priors, ["industry_group"]).withColumn(
        "weight",
        F.log1p(F.col("seen") / (smoothing * F.col("prior"))).cast("decimal(18,9)"),
    )
    predictions = (
        join_salted(
            unlabelled.drop("industry_group"),
            weights,
            detect_hot_keys(unlabelled, ["kind", "clue"]),
        )
        .groupBy("code", "industry_group", "prior")
        .agg((F.ln("prior") + F.sum("weight")).alias("score"))
        .groupBy("code")
        .agg(
            F.max_by("industry_group", F.struct("score", "industry_group")).alias(
                "predicted_group"
            )
        )
    )
    return (
        unlabelled.filter("kind = 'code'")
        .join(predictions, "code", "left")
        .select(
            "code",
            F.coalesce("predicted_group", F.lit(most_common_group)).alias(
                "predicted_group"
            ),
        )
    )


def latest_listed_groups(listing_rows: DataFrame) -> DataFrame:
    """Return each code's latest ``listed_group`` from the exchange listings, for evaluating predictions."""
    listed_groups = listing_rows.filter(
        "line_no > 1 AND industry_group <> ''"
    ).selectExpr(
        "code",
        "industry_group AS listed_group",
        "-unix_date(published_on) AS age",
        "line_no",
    )
    return first_per_key(listed_groups, ["code"], ["age", "line_no"]).select(
        "code", "listed_group"
    )


def _extract_features(companies: DataFrame, trades: DataFrame) -> DataFrame:
    """Return distinct (``code``, ``kind``, ``clue``) features, including the normalised code to link its variants."""
    names = union_all(
        df.select("code", "company") for df in (companies, trades)
    ).distinct()
    words = F.explode(F.regexp_extract_all(F.upper("company"), F.lit(r"[\p{L}\d]+"), 0))
    traders = trades.select("code", "account_id").distinct()
    name_features = [
        names.select(
            "code", F.lit("code").alias("kind"), F.upper(F.trim("code")).alias("clue")
        ),
        names.select("code", F.lit("word").alias("kind"), words.alias("clue")),
    ]
    return (
        union_all(name_features)
        .distinct()
        .union(traders.selectExpr("code", "'trader'", "string(account_id)"))
    )
