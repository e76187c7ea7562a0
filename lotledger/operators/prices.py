"""Market prices derived from trades across all accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.money import to_money
from lotledger.functions.trades import is_purchase_or_sale, shares
from lotledger.operators.skew import join_lookup


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return purchases and sales with a non-zero quantity and a positive price."""
    return trades.filter(is_purchase_or_sale()).filter(
        "quantity <> 0 AND unit_price > 0"
    )


def summarise_prices(priced_trades: DataFrame, keys: list[str]) -> DataFrame:
    """Compute volume and the low, high, exact median and volume-weighted average price, grouped by ``keys``.

    Trades are pre-aggregated by price, so the median window runs over distinct prices rather than individual trades.
    For an even number of trades, the median is the lower of the two middle prices.
    """
    window = Window.partitionBy(keys).orderBy("unit_price")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = F.col("unit_price")
    return (
        priced_trades.groupBy(*keys, "unit_price")
        .agg(F.count("*").alias("trades"), F.sum(shares()).alias("shares"))
        .withColumn(
            "past_middle",
            2 * F.sum("trades").over(window) >= F.sum("trades").over(unbounded_window),
        )
        .groupBy(keys)
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("shares").alias("shares"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
            F.min(F.when(F.col("past_middle"), price)).alias("median_price"),
            to_money(
                F.round(F.sum(F.col("shares") * price) / F.sum("shares"), 6)
            ).alias("average_price"),
        )
    )


def compute_daily_prices(trades: DataFrame) -> DataFrame:
    """Apply :func:`summarise_prices` per security and trade date."""
    return summarise_prices(filter_priced_trades(trades), ["code", "trade_date"])


def get_latest_prices(trades: DataFrame) -> DataFrame:
    """Return the latest positive price for each security."""
    return (
        trades.filter(is_purchase_or_sale() & (F.col("unit_price") > 0))
        .groupBy("code")
        .agg(
            F.max_by("unit_price", F.struct("trade_date", "trade_id")).alias(
                "mark_price"
            )
        )
    )


def find_sustained_price_jumps(daily_prices: DataFrame, factor: int) -> DataFrame:
    """Find days whose median price, and the next priced day's, are at least ``factor`` times the previous median."""
    window = Window.partitionBy("code").orderBy("trade_date")
    return (
        daily_prices.select(
            "code",
            F.col("trade_date").alias("jump_date"),
            F.lag("trade_date").over(window).alias("previous_date"),
            F.lag("median_price").over(window).alias("price_before"),
            F.col("median_price").alias("price_after"),
            F.lead("median_price").over(window).alias("price_next"),
        )
        .filter(
            f"price_after >= {factor} * price_before AND price_next >= {factor} * price_before"
        )
        .drop("price_next")
    )


def find_price_outliers(trades: DataFrame, factor: int, min_peers: int) -> DataFrame:
    """Find trades priced more than ``factor`` times above or below their security's monthly median."""
    trades = trades.filter(is_purchase_or_sale()).withColumn(
        "month", F.trunc("trade_date", "month")
    )
    join_keys = ["code", "month"]
    medians = summarise_prices(filter_priced_trades(trades), join_keys).selectExpr(
        *join_keys, "median_price", "trades AS peers"
    )
    trade_columns = ["trade_id", "account_id", "code", "trade_date", "unit_price"]
    return (
        join_lookup(
            trades.select(*trade_columns, "month"),
            medians.filter(F.col("peers") >= min_peers),
            join_keys,
        )
        .filter(
            f"unit_price > {factor} * median_price OR {factor} * unit_price < median_price"
        )
        .select(*trade_columns, "median_price", "peers")
    )
