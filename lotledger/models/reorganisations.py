"""Infer share consolidations and splits from prices, and restate gains to account for them.

The ledger does not record these events. After a 10-to-1 consolidation, new shares are matched against old shares
bought at a tenth of the price, which reports a spurious gain and leaves 90% of the lot open indefinitely.
"""

import math
from fractions import Fraction
from itertools import accumulate
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import financial_year, year_end
from lotledger.functions.money import to_money, money_sum, pro_rata, taxable
from lotledger.operators.matching import allocate, is_open, movements
from lotledger.operators.positions import (
    compute_daily_positions,
    filter_trades_by_securities,
)
from lotledger.operators.prices import compute_daily_prices
from lotledger.operators.rows import union_all
from lotledger.operators.skew import join_lookup, detect_hot_keys
from lotledger.rules import TaxRules
from lotledger.schemas import HOLDING
from lotledger.storage import materialise

# Commonly used consolidation and split ratios.
COMMON_RATIOS = (2, 3, 4, 5, 8, 10, 15, 20, 25, 30, 40, 50, 100, 200, 500, 1000)

# To rule out normal market movement, a jump must reach both this price ratio and this log change per sqrt(day).
MIN_JUMP_RATIO = 1.8
DRIFT_PER_SQRT_DAY = 0.125

# A sale's implied ratio must be within this factor of the price jump, to distinguish a liquidation from a 50% sale.
RATIO_TOLERANCE = 1.4

# Flag securities whose cumulative adjustment varies by more than this factor, as their prices are probably erratic.
MAX_COMBINED_RATIO = 1_000_000

MAX_BIGINT = 2**63 - 1

METRIC_COLUMNS = ["gain", "taxable_gain", "closing_shares", "closing_cost"]


def infer_reorganisations(trades: DataFrame) -> DataFrame:
    """Infer the ``kind``, ``effective_date`` and ``ratio`` of each consolidation or split from price jumps.

    ``ratio_basis`` records whether the exact ratio came from positions liquidated just after the event, or is only
    the common ratio nearest to the price jump. ``is_erratic`` flags all events for a security whose combined ratio is
    implausibly large.
    """
    jumps = materialise(_detect_level_shifts(compute_daily_prices(trades)))

    def distance_to_jump(ratio: Column) -> Column:
        return F.struct(F.abs(F.ln(ratio) - F.abs("jump")), ratio.alias("ratio"))

    nearest_common_ratio = F.array_min(
        F.transform(F.lit(list(COMMON_RATIOS)), distance_to_jump)
    )["ratio"]
    window = Window.partitionBy("code")
    log_size = F.sum(F.signum("jump") * F.ln("ratio")).over(
        window.orderBy("effective_date")
    )
    max_log_size = F.max("log_size").over(window)
    min_log_size = F.min("log_size").over(window)
    log_range = F.greatest(max_log_size, F.lit(0)) - F.least(min_log_size, F.lit(0))
    return (
        jumps.join(
            _infer_ratios_from_liquidations(trades, jumps),
            ["code", "effective_date"],
            "left",
        )
        .withColumn(
            "ratio_basis", F.when(F.isnull("ratio"), "prices").otherwise("sell_outs")
        )
        .withColumn("ratio", F.coalesce("ratio", nearest_common_ratio))
        .withColumn("log_size", log_size)
        .withColumn("is_erratic", F.round(F.exp(log_range)) > MAX_COMBINED_RATIO)
        .withColumn(
            "kind", F.when(F.col("jump") > 0, "consolidation").otherwise("split")
        )
        .select(
            "code",
            "effective_date",
            "kind",
            "ratio",
            "ratio_basis",
            "price_before",
            "price_after",
            "is_erratic",
        )
    )


def restate_gains(
    trades: DataFrame, reorganisations: DataFrame, last_fy: int, rules: TaxRules
) -> DataFrame:
    """Compute recorded and adjusted gains and closing balances per holding and financial year.

    Trades in a reorganised security are converted to *units* (share fractions small enough to make every quantity an
    integer) and rematched. Adjusted closing shares use the share basis in effect at each year end. If a security's
    units would overflow a bigint, ``is_restated`` and the adjusted metrics are null for its rows.
    """
    trades = trades.filter(financial_year("trade_date") <= last_fy)
    recorded = movements(trades, paid="unit_price", units=F.lit(1).cast("bigint"))
    factors = materialise(_compute_unit_factors(reorganisations, recorded))
    hot_keys = detect_hot_keys(recorded, HOLDING)
    # Matching depends only on price order, and a log scale keeps prices distinct even for very small units.
    price_rank = F.asinh(
        (F.col("price") * 100_000).cast("double") / F.col("units") * 2.0**63
    ).cast("decimal(18,15)")
    adjusted = (
        join_lookup(recorded, factors.filter("sizes IS NOT NULL"), ["code"])
        .withColumn("units", _units_per_share(F.col("date")))
        .withColumns({"shares": F.expr("shares * units"), "price": price_rank})
        .select(recorded.columns)
    )

    versions = {"recorded": recorded, "adjusted": adjusted}
    output_cols = [
        f"{version}_{metric}" for version in versions for metric in METRIC_COLUMNS
    ]
    yearly_metrics = (
        union_all(
            _compute_yearly_metrics(
                allocate(share_movements, rules=rules, holdings=hot_keys),
                version,
                last_fy,
                rules,
            )
            for version, share_movements in versions.items()
        )
        .groupBy(*HOLDING, "fy")
        .agg(*(money_sum(name).alias(name) for name in output_cols))
    )
    closing_shares = to_money(
        F.col("adjusted_closing_shares") / _units_per_share(year_end("fy"))
    )
    is_restated = F.when(F.isnull("days"), False).when(F.isnotnull("sizes"), True)
    case_template = (
        "CASE is_restated WHEN true THEN adjusted_{0} WHEN false THEN recorded_{0} END"
    )
    return (
        join_lookup(yearly_metrics, factors, ["code"], "left")
        .withColumns(
            {"is_restated": is_restated, "adjusted_closing_shares": closing_shares}
        )
        .withColumns(
            {
                f"adjusted_{metric}": F.expr(case_template.format(metric))
                for metric in METRIC_COLUMNS
            }
        )
        .select(*HOLDING, "fy", "is_restated", *output_cols)
    )


def _compute_unit_factors(
    reorganisations: DataFrame, share_movements: DataFrame
) -> DataFrame:
    """Return each security's event dates (``days``) and units per share (``sizes``), initially and after each event.

    Uses the largest unit that makes all factors integers, so splits and consolidations cancel instead of compounding.
    """

    def compute_factors(events: list[dict], volume: int) -> list[int] | None:
        ratios = (
            Fraction(event["ratio"]) ** (1 if event["kind"] == "consolidation" else -1)
            for event in events
        )
        factors = list(accumulate(ratios, mul, initial=Fraction(1)))
        scale = math.lcm(*(f.denominator for f in factors))
        return (
            [int(f * scale) for f in factors]
            if max(factors) * scale * max(volume, 1) <= MAX_BIGINT
            else None
        )

    @F.arrow_udf("array<bigint>")
    def factors_udf(events: pa.Array, volumes: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_factors, events.to_pylist(), map(int, volumes.to_pylist())),
            pa.list_(pa.int64()),
        )

    events = F.sort_array(
        F.collect_list(F.struct("effective_date", "kind", "ratio"))
    ).alias("events")
    holding_volumes = share_movements.groupBy(HOLDING).agg(
        F.sum(F.col("shares").cast("decimal(28,0)")).alias("volume")
    )
    return (
        reorganisations.groupBy("code")
        .agg(events)
        .join(
            holding_volumes.groupBy("code").agg(F.max("volume").alias("volume")), "code"
        )
        .select(
            "code",
            F.col("events.effective_date").alias("days"),
            factors_udf("events", "volume").alias("sizes"),
        )
    )


def _detect_level_shifts(daily_prices: DataFrame) -> DataFrame:
    """Detect level shifts in the median price that exceed normal drift. ``jump`` is the log price change.

    Each level must persist for two daily observations, which rules out a single data entry error.
    """
    window = Window.partitionBy("code").orderBy("trade_date")
    log_price = F.ln("median_price")
    before = [F.lag(log_price, lag).over(window) for lag in (1, 2)]
    after = [log_price, F.lead(log_price).over(window)]
    gap_days = F.datediff("trade_date", F.lag("trade_date").over(window))
    min_shift = F.greatest(
        F.least(*after) - F.greatest(*before), F.least(*before) - F.greatest(*after)
    )
    return daily_prices.select(
        "code",
        F.col("trade_date").alias("effective_date"),
        F.lag("median_price").over(window).alias("price_before"),
        F.col("median_price").alias("price_after"),
        (after[0] - before[0]).alias("jump"),
        F.when(before[1].isNotNull() & after[1].isNotNull(), min_shift).alias("move"),
        F.greatest(
            F.lit(math.log(MIN_JUMP_RATIO)), DRIFT_PER_SQRT_DAY * F.sqrt(gap_days)
        ).alias("drift"),
    ).filter("move >= drift")


def _infer_ratios_from_liquidations(trades: DataFrame, jumps: DataFrame) -> DataFrame:
    """Return the most frequent integer ``ratio`` between shares held before each jump and the first sale after it."""
    window = Window.partitionBy(HOLDING).orderBy("trade_date")
    daily_sales = (
        compute_daily_positions(filter_trades_by_securities(jumps, trades))
        .withColumns(
            {
                "held_before": F.lag("held").over(window),
                "day_before": F.lag("trade_date").over(window),
            }
        )
        .filter("held_before > 0 AND bought = 0 AND sold > 0")
        .select(*HOLDING, "day_before", "trade_date", "held_before", "sold")
    )
    numerator, denominator = (
        F.expr(f"if(jump > 0, {a}, {b})")
        for a, b in (("held_before", "sold"), ("sold", "held_before"))
    )
    ratio = F.col("ratio")
    return (
        join_lookup(daily_sales, jumps, ["code"])
        .filter("day_before < effective_date AND effective_date <= trade_date")
        .withColumn("ratio", F.round(numerator / denominator).cast("bigint"))
        .filter(F.abs(numerator - ratio * denominator) < ratio)
        .filter(F.abs(F.ln(ratio) - F.abs("jump")) < math.log(RATIO_TOLERANCE))
        .groupBy("code", "effective_date")
        .agg(F.mode("ratio", deterministic=True).alias("ratio"))
    )


def _units_per_share(as_of_date: Column) -> Column:
    return F.get(
        "sizes",
        F.size(F.filter("days", lambda effective_date: effective_date <= as_of_date)),
    )


def _compute_yearly_metrics(
    allocations: DataFrame, version: str, last_fy: int, rules: TaxRules
) -> DataFrame:
    """Explode allocations by financial year, reporting closing balances while held and gains in the year of sale."""
    cost, proceeds = (
        pro_rata(f"{side}_paid", "quantity", f"{side}_units")
        for side in ("buy", "sell")
    )
    first_year = financial_year(F.coalesce("buy_date", "sell_date"))
    last_year = F.when(is_open(), last_fy).otherwise(financial_year("sell_date"))
    is_held = is_open() | (F.col("fy") < financial_year("sell_date"))
    return (
        allocations.withColumns({"cost": cost, "gain": proceeds - cost})
        .withColumn(
            "taxable_gain", taxable("gain", F.datediff("sell_date", "buy_date"), rules)
        )
        .withColumn("fy", F.explode(F.sequence(first_year, last_year)))
        .select(
            *HOLDING,
            "fy",
            *(
                F.when(~is_held, F.col(name)).alias(f"{version}_{name}")
                for name in ("gain", "taxable_gain")
            ),
            F.when(is_held, F.col("quantity")).alias(f"{version}_closing_shares"),
            F.when(is_held, F.col("cost")).alias(f"{version}_closing_cost"),
        )
    )
