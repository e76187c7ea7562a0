"""Share balances over time.

Trades are aggregated by holding and day before any window runs, so window size depends on days rather than trades.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotledger.functions.columns import sum_or_zero
from lotledger.functions.money import money_sum
from lotledger.functions.trades import (
    is_purchase,
    is_purchase_or_sale,
    is_sale,
    shares,
    turnover,
)
from lotledger.operators.rows import union_all
from lotledger.operators.skew import join_lookup
from lotledger.schemas import HOLDING
from lotledger.storage import materialise


def current_positions(trades: DataFrame) -> DataFrame:
    """Aggregate all trades into totals per holding. Supports both batch and streaming DataFrames."""
    bought = sum_or_zero(F.when(is_purchase(), shares()))
    sold = sum_or_zero(F.when(is_sale(), shares()))
    return (
        trades.filter(is_purchase_or_sale())
        .groupBy(HOLDING)
        .agg(
            F.count("*").alias("trades"),
            bought.alias("bought"),
            sold.alias("sold"),
            (bought - sold).alias("position"),
            money_sum("brokerage_gst").alias("fees_paid"),
            F.max("trade_date").alias("last_trade_date"),
        )
    )


def compute_daily_positions(trades: DataFrame) -> DataFrame:
    """Compute daily trade totals and two end-of-day balances for each holding.

    ``position`` is cumulative shares bought minus sold. ``held`` is the position plus the largest shortfall to date. It
    never drops below zero, because later purchases do not cover earlier overselling.
    """
    return (
        trades.filter(is_purchase_or_sale())
        .groupBy(*HOLDING, "trade_date")
        .agg(
            F.count("*").alias("trades"),
            sum_or_zero(F.when(is_purchase(), shares())).alias("bought"),
            sum_or_zero(F.when(is_sale(), shares())).alias("sold"),
            money_sum(F.when(is_purchase(), turnover())).alias("spent"),
            money_sum(F.when(is_sale(), turnover())).alias("received"),
        )
        .withColumn(
            "position", F.sum(F.col("bought") - F.col("sold")).over(_holding_window())
        )
        .withColumn(
            "held",
            F.col("position")
            - F.least(F.min("position").over(_holding_window()), F.lit(0)),
        )
    )


def find_holding_episodes(daily_positions: DataFrame) -> DataFrame:
    """Group the output of :func:`compute_daily_positions` into round trips, from opening a position to closing it."""
    open_date = F.when(F.col("held_before") == 0, F.col("trade_date"))
    return (
        daily_positions.withColumn(
            "held_before", F.lag("held", default=0).over(_holding_window())
        )
        .filter("held_before > 0 OR bought > 0")
        .withColumn("opened", F.max(open_date).over(_holding_window()))
        .groupBy(*HOLDING, "opened")
        .agg(
            F.max(F.when(F.col("held") == 0, F.col("trade_date"))).alias("closed"),
            F.sum("trades").alias("trades"),
            money_sum("spent").alias("spent"),
            money_sum("received").alias("received"),
            F.max("held").alias("peak_shares"),
        )
    )


def filter_trades_by_securities(securities: DataFrame, trades: DataFrame) -> DataFrame:
    """Return trades whose code appears in ``securities``, with only the columns needed to compute positions."""
    trades = trades.select(
        *HOLDING, "contract_note", "trade_date", "side", "quantity", "unit_price"
    )
    return join_lookup(
        trades, securities.select("code").distinct(), ["code"], "left_semi"
    )


def with_holder_counts(
    events: DataFrame, trades: DataFrame, as_of: Column
) -> DataFrame:
    """Add ``holders`` to security events: the number of accounts with a positive position at the end of day ``as_of``.

    To avoid joining events to accounts, this computes the daily net change in holders per security and takes its
    running total as of each event.
    """
    events = materialise(events)
    is_holder = (F.col("position") > 0).cast("int")
    holder_deltas = (
        compute_daily_positions(filter_trades_by_securities(events, trades))
        .withColumn(
            "joined", is_holder - F.lag(is_holder, default=0).over(_holding_window())
        )
        .groupBy("code", F.col("trade_date").alias("as_of"))
        .agg(F.sum("joined").alias("joined"))
    )
    return (
        union_all([events.withColumn("as_of", as_of), holder_deltas])
        .withColumn(
            "holders",
            F.zeroifnull(
                F.sum("joined").over(Window.partitionBy("code").orderBy("as_of"))
            ),
        )
        .filter("joined IS NULL")
        .select(*events.columns, "holders")
    )


def _holding_window() -> WindowSpec:
    return Window.partitionBy(HOLDING).orderBy("trade_date")
