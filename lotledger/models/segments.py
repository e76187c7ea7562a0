"""Segment taxpayers by trading behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.trades import is_purchase_or_sale, is_sale
from lotledger.models.training import repartition_deterministically
from lotledger.storage import cached, materialise

# k-means converges to a local optimum, so fit once per seed and keep the model with the lowest training cost.
SEEDS = (1, 2, 3)

# Round summary statistics to this precision so results do not depend on floating-point summation order.
DECIMAL_PLACES = 9


def build_trading_profiles(trades: DataFrame) -> DataFrame:
    """Compute each account's trade count, distinct security count, proportion of sales and mean trade value."""
    return (
        trades.filter(is_purchase_or_sale())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("code").alias("securities"),
            (F.count_if(is_sale()) / F.count("*")).alias("sale_share"),
            (F.sum(F.abs("trade_value")).cast("double") / F.count("*")).alias(
                "mean_value"
            ),
        )
    )


def with_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add each profile's cluster as ``segment``, after log-scaling counts and values and standardising all features."""
    profiles = materialise(profiles)
    features = [
        F.col("sale_share"),
        F.ln("trades"),
        F.ln("securities"),
        F.log1p("mean_value"),
    ]
    stat_exprs = (
        F.struct(
            F.round(F.avg(col), DECIMAL_PLACES),
            F.round(F.stddev_pop(col), DECIMAL_PLACES),
        )
        for col in features
    )
    num_rows, *stats = profiles.agg(F.count("*"), *stat_exprs).first()
    if not num_rows:
        return profiles.withColumn("segment", F.lit(0))

    standardised = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    )
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    with cached(
        repartition_deterministically(
            points.select("account_id", "features"), num_rows, ["account_id"]
        )
    ) as train_df:
        kmeans = KMeans(
            k=num_segments, initSteps=5, maxIter=100, tol=0.01, predictionCol="segment"
        )
        models = [kmeans.setSeed(seed).fit(train_df) for seed in SEEDS]
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / num_rows, DECIMAL_PLACES),
    )
    return best_model.transform(points).drop("features")
