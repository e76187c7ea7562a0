"""Sketches and sampling that use bounded memory to avoid the shuffle cost of exact aggregation."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.money import to_money
from lotledger.functions.trades import is_purchase_or_sale, is_sale, turnover
from lotledger.operators.ledger import with_financial_year
from lotledger.operators.skew import join_lookup
from lotledger.schemas import HOLDING
from lotledger.storage import materialise

ALL_YEARS = 0

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

SAMPLE_BUCKET_BITS = 14


def traders_per_security(trades: DataFrame) -> DataFrame:
    """Count trades and approximate distinct accounts per security and ``fy``.

    The ``ALL_YEARS`` rollup is computed by merging the yearly HyperLogLog sketches.
    """
    yearly_sketches = (
        with_financial_year(trades.filter(is_purchase_or_sale()))
        .groupBy("code", "fy")
        .agg(
            F.count("*").alias("trades"),
            F.hll_sketch_agg("account_id", HLL_PRECISION).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn("fy", F.explode(F.array("fy", F.lit(ALL_YEARS))))
        .groupBy("code", "fy")
        .agg(
            F.sum("trades").alias("trades"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("traders"),
        )
    )


def holding_quantiles(gains: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of ``days_held`` and ``gain`` over each financial year's matches.

    The sketch stores doubles, so each estimated gain is replaced by the nearest exact gain in the data.
    """
    gains = materialise(gains.select("fy", "days_held", "gain"))
    fractions = [percentile / 100 for percentile in percentiles]
    gain_double = F.col("gain").cast("double")
    estimates = gains.groupBy("fy").agg(
        F.percentile_approx("days_held", fractions, PERCENTILE_ACCURACY).alias("days"),
        F.percentile_approx(gain_double, fractions, PERCENTILE_ACCURACY).alias("gains"),
    )
    quantiles = (
        F.struct(
            F.lit(percentile).alias("percent"),
            F.count("*").alias("matches"),
            F.max(F.get("days", i)).alias("days_held"),
            F.min_by("gain", F.abs(gain_double - F.get("gains", i))).alias("gain"),
        )
        for i, percentile in enumerate(percentiles)
    )
    by_year = (
        join_lookup(gains, estimates, ["fy"])
        .groupBy("fy")
        .agg(F.array(*quantiles).alias("quantiles"))
    )
    return by_year.select("fy", F.inline("quantiles"))


def find_heavy_hitter_holdings(trades: DataFrame, k: int) -> DataFrame:
    """Find holdings that account for at least ``1 / k`` of the ledger's rows.

    A frequent-items sketch selects at most ``2 * k`` candidates. Its count error is well under half the threshold,
    so there are no false negatives. Only the candidates are counted exactly, which avoids shuffling the full ledger.
    """
    holdings = trades.select(*HOLDING, F.xxhash64(*HOLDING).alias("holding"))
    row_count = holdings.count()
    # A single task merges all sketches, so balance the number of sketches against the rows per sketch.
    num_sketches = max(1, math.isqrt(row_count // (10 * k)))
    top_items = holdings.coalesce(num_sketches).selectExpr(
        f"approx_top_k(holding, {2 * k}, {10 * k}) AS top"
    )
    candidates = F.broadcast(top_items.select(F.explode("top.item").alias("holding")))
    return (
        holdings.join(candidates, "holding", "left_semi")
        .groupBy(HOLDING)
        .agg(F.count("*").alias("trades"))
        .withColumn("ledger_rows", F.lit(row_count).cast("bigint"))
        .filter(F.col("trades") * k >= F.col("ledger_rows"))
    )


def stratified_sales_sample(
    trades: DataFrame, large_threshold: Decimal, percent: int, seed: int
) -> DataFrame:
    """Sample all large sales and exactly ``percent`` percent (rounded up) of each year's other sales, with weights.

    Sales with the lowest ``trade_id`` hashes are selected, so the sample is independent of row order. A histogram
    of hash buckets locates the cutoff, so only candidate rows are shuffled.
    """
    sales = with_financial_year(trades.filter(is_sale())).select(
        "trade_id",
        "account_id",
        "fy",
        F.when(turnover() >= large_threshold, "large")
        .otherwise("regular")
        .alias("stratum"),
        to_money(turnover()).alias("proceeds"),
    )
    sample_hash = F.xxhash64(F.lit(seed), "trade_id")
    bucketed = sales.withColumn(
        "bucket", F.shiftright(sample_hash, 64 - SAMPLE_BUCKET_BITS)
    )
    stratum_window = Window.partitionBy("fy", "stratum")
    bucket_keys = ["fy", "stratum", "bucket"]
    quotas = (
        bucketed.groupBy(bucket_keys)
        .agg(F.count("*").alias("sales"))
        .withColumn("stratum_size", F.sum("sales").over(stratum_window))
        .withColumn(
            "before",
            F.sum("sales").over(stratum_window.orderBy("bucket")) - F.col("sales"),
        )
        .withColumn(
            "quota",
            F.expr(
                f"if(stratum = 'large', stratum_size, (stratum_size * {percent} + 99) DIV 100)"
            ),
        )
        .filter("before < quota")
        .selectExpr(
            *bucket_keys,
            "stratum_size",
            "stratum_size / quota AS weight",
            "quota - before AS wanted",
        )
    )
    return (
        join_lookup(bucketed, quotas, bucket_keys)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(bucket_keys).orderBy(sample_hash, "trade_id")
            ),
        )
        .filter("place <= wanted")
        .select(*sales.columns, "stratum_size", "weight")
    )
