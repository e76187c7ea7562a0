"""Estimate brokerage fee schedules.

Fees are a step function of trade value, with a percentage rate above the top tier, and some accounts have a custom
plan. The model is therefore a lookup table of median fees by plan and value band. Medians are robust to waived fees
and data entry errors, and computing them exactly makes the result independent of row order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import join_lookup
from lotledger.storage import materialise

STANDARD_PLAN = 0

# Relative tolerance for treating a fee as matching the market schedule.
TOLERANCE = 0.1

# Fee lookup keys in fallback order, most specific first.
SCHEDULE_KEYS = (("plan", "band"), ("plan", "wide_band"), ("wide_band",))


@dataclass(frozen=True)
class FeeModel:
    """Custom account plans, a fee lookup table for each entry in ``SCHEDULE_KEYS``, and a fallback fee."""

    plans: DataFrame
    schedules: list[DataFrame]
    usual_fee: float

    @classmethod
    def fit(cls, trades: DataFrame) -> "FeeModel":
        """Fit the model on trades with known fees."""
        fee_counts = materialise(
            _with_bands(trades.filter("brokerage_gst >= 0"))
            .groupBy(
                "account_id", "wide_band", "band", F.col("brokerage_gst").alias("fee")
            )
            .agg(F.count("*").alias("trades"))
        )
        plans = materialise(_infer_account_plans(fee_counts))
        counts_with_plans = _with_plans(fee_counts, plans)
        schedules = [
            counts_with_plans.groupBy(*keys).agg(_median_fee().alias("fee"))
            for keys in SCHEDULE_KEYS
        ]
        return cls(plans, schedules, fee_counts.agg(_median_fee()).first()[0] or 0.0)

    def predict(self, trades: DataFrame) -> DataFrame:
        """Add ``predicted_fee``, based only on the account and trade value."""
        df = _with_plans(_with_bands(trades), self.plans).withColumn(
            "predicted_fee", F.lit(None).cast("double")
        )
        for keys, schedule in zip(SCHEDULE_KEYS, self.schedules):
            df = join_lookup(df, schedule, keys, "left")
            df = df.withColumn(
                "predicted_fee", F.coalesce("predicted_fee", "fee")
            ).drop("fee")
        return df.select(*trades.columns, "predicted_fee").fillna(
            {"predicted_fee": self.usual_fee}
        )


def _infer_account_plans(fee_counts: DataFrame) -> DataFrame:
    """Find accounts that mostly pay non-market fees, using the most frequent non-market fee as the ``plan``."""
    market_fees = fee_counts.groupBy("wide_band").agg(_median_fee().alias("market_fee"))
    deviates = F.abs(F.col("fee") - F.col("market_fee")) > TOLERANCE * F.col(
        "market_fee"
    )
    return (
        join_lookup(fee_counts.filter("fee > 0"), market_fees, ["wide_band"])
        .groupBy("account_id", "fee")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum(F.col("trades") * deviates.cast("int")).alias("deviating"),
        )
        .groupBy("account_id")
        .agg(
            F.max_by("fee", F.struct("deviating", "fee")).alias("plan"),
            (2 * F.sum("deviating") > F.sum("trades")).alias("mostly_deviates"),
        )
        .filter("mostly_deviates")
        .select("account_id", "plan")
    )


def _median_fee() -> Column:
    """Return the median fee weighted by trade count. Memory use scales with distinct fees, not trades."""
    return F.percentile("fee", 0.5, F.col("trades"))


def _with_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    return join_lookup(df, plans, ["account_id"], "left").fillna(
        {"plan": STANDARD_PLAN}
    )


def _with_bands(trades: DataFrame) -> DataFrame:
    return trades.withColumns(
        {"band": _value_band(digits=2), "wide_band": _value_band(digits=1)}
    )


def _value_band(digits: int) -> Column:
    """Round trade value up to ``digits`` significant digits. Fee tiers end at round amounts, so no band spans two."""
    dollars = F.greatest(F.ceil(F.abs("trade_value")).cast("bigint"), F.lit(1))
    band_width = F.pow(
        F.lit(10), F.greatest(F.length(dollars.cast("string")) - digits, F.lit(0))
    )
    return (F.ceil(dollars / band_width) * band_width).cast("bigint")
