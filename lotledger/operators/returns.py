"""Compute each taxpayer's investment returns across sold shares and open holdings."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import to_money, money_sum, share_value
from lotledger.operators.matching import allocate, is_open, is_unmatched, movements
from lotledger.operators.prices import get_latest_prices
from lotledger.operators.rows import with_pushdown_barrier
from lotledger.operators.skew import join_lookup
from lotledger.rules import TaxRules

AMOUNT_COLUMNS = ("invested", "returned", "market_value")
DAYS_PER_YEAR = 365

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
RATE_TOLERANCE = 1e-7


def compute_account_returns(
    trades: DataFrame, as_of_date: date, rules: TaxRules
) -> DataFrame:
    """Compute each account's amount invested, sale proceeds, market value, profit and money-weighted return.

    Fees and unmatched sold shares are excluded. Cash flows are aggregated by day before ``collect_list``, so each
    account's array has at most one element per calendar day.
    """
    trades = trades.filter(F.col("trade_date") <= as_of_date)
    allocations = allocate(movements(trades), rules=rules).filter(~is_unmatched())

    def build_cash_flow(day: Column, **amounts: Column) -> Column:
        return F.struct(
            day.alias("day"),
            *(
                to_money(amounts.get(name, F.lit(0))).alias(name)
                for name in AMOUNT_COLUMNS
            )
        )

    outflow = build_cash_flow(
        F.col("buy_date"), invested=share_value("quantity", "buy_price")
    )
    inflow = build_cash_flow(
        F.coalesce("sell_date", F.lit(as_of_date)),
        returned=share_value("quantity", "sell_price"),
        market_value=F.when(is_open(), share_value("quantity", "mark_price")),
    )
    sum_exprs = [money_sum(name).alias(name) for name in AMOUNT_COLUMNS]
    net = F.expr("returned + market_value - invested")
    years_ago = F.datediff(F.lit(as_of_date), "day") / DAYS_PER_YEAR
    cash_flow = F.struct(years_ago.alias("years"), net.cast("double").alias("amount"))
    accounts = (
        join_lookup(allocations, get_latest_prices(trades), ["code"], "left")
        .select("account_id", F.inline(F.array(outflow, inflow)))
        .groupBy("account_id", "day")
        .agg(*sum_exprs)
        .groupBy("account_id")
        .agg(
            *sum_exprs,
            F.sort_array(F.collect_list(F.when(net != 0, cash_flow))).alias("flows")
        )
    )
    return _with_annual_return(accounts.withColumn("profit", to_money(net))).drop(
        "flows"
    )


def _with_annual_return(accounts: DataFrame) -> DataFrame:
    """Add ``annual_return``, the internal rate of return of ``flows``, found by bisection.

    The result is null unless the net present value (NPV) changes sign between the rate bounds.
    """

    def npv_sign(rate: Column) -> Column:
        # Measuring time from the most heavily weighted cash flow preserves the sign and keeps every power at most 1.
        origin = F.try_element_at("flows", F.when(rate > 0, -1).otherwise(1))["years"]

        def add_discounted_flow(acc: Column, cash_flow: Column) -> Column:
            return acc + cash_flow["amount"] * F.pow(
                1 + rate, cash_flow["years"] - origin
            )

        return F.signum(F.aggregate("flows", F.lit(0.0), add_discounted_flow))

    def update_lower_bound(rate: Column, step: Column) -> Column:
        return F.when(
            npv_sign(rate + step) == F.col("first_sign"), rate + step
        ).otherwise(rate)

    rate_range = HIGHEST_RATE - LOWEST_RATE
    steps = F.lit(
        [
            rate_range / 2**i
            for i in range(1, math.ceil(math.log2(rate_range / RATE_TOLERANCE)) + 1)
        ]
    )
    has_root = F.col("first_sign") * npv_sign(F.lit(HIGHEST_RATE)) < 0
    return (
        with_pushdown_barrier(
            accounts.withColumn("first_sign", npv_sign(F.lit(LOWEST_RATE))),
            ["flows", "first_sign"],
        )
        .withColumn(
            "annual_return",
            F.when(
                has_root, F.aggregate(steps, F.lit(LOWEST_RATE), update_lower_bound)
            ),
        )
        .drop("first_sign")
    )
