"""Estimate purchase dates and costs for sold shares that have no matching purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.money import share_value
from lotledger.operators.gains import with_gains
from lotledger.operators.matching import allocate, is_open, movements
from lotledger.operators.prices import compute_daily_prices
from lotledger.operators.rows import union_all
from lotledger.operators.skew import join_lookup
from lotledger.rules import TaxRules
from lotledger.schemas import HOLDING
from lotledger.storage import materialise

# Prior weight of the ledger-wide holding period, expressed as an equivalent number of matches for a security.
LEDGER_WEIGHT = 5


def estimate_missing_lots(trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Impute a lot for the unmatched part of each sale and estimate the resulting gain.

    The purchase date is based on the security's typical holding period, and the price is the median market price as
    of that date. ``period_basis`` and ``price_basis`` record the source of each estimate.
    """
    sales = materialise(
        allocate(movements(trades), rules=rules)
        .filter(~is_open())
        .withColumn("held", F.datediff("sell_date", "buy_date"))
        .select(*HOLDING, "sell_note", "sell_date", "sell_price", "quantity", "held")
    )
    unmatched_sales = sales.filter("held IS NULL")
    purchases = _with_market_price(
        _estimate_purchase_dates(sales, unmatched_sales), compute_daily_prices(trades)
    )
    lots = join_lookup(unmatched_sales, purchases, ["code", "sell_date"])
    lots = lots.withColumn("buy_price", F.coalesce("buy_price", "sell_price"))
    return with_gains(lots, rules).select(
        *HOLDING,
        "sell_note",
        "sell_date",
        "sell_price",
        F.col("quantity").alias("unmatched"),
        F.col("buy_date").alias("estimated_buy_date"),
        F.col("buy_price").alias("estimated_price"),
        share_value("quantity", "buy_price").alias("estimated_cost"),
        F.col("gain").alias("estimated_gain"),
        F.col("taxable_gain").alias("estimated_taxable_gain"),
        "period_basis",
        "price_basis",
    )


def _estimate_purchase_dates(sales: DataFrame, unmatched_sales: DataFrame) -> DataFrame:
    """Estimate ``buy_date`` for each security and date with an unmatched sale.

    The security's median holding period is shrunk towards the ledger-wide median, with less shrinkage as its match
    count grows. An exact median is safe here because it stores only one counter per distinct holding period.
    """
    global_median = sales.agg(F.median("held")).first()[0]
    n = F.count("held")
    smoothed = (
        n * F.zeroifnull(F.median("held")) + LEDGER_WEIGHT * (global_median or 0)
    ) / (n + LEDGER_WEIGHT)
    basis = F.when(n > 0, "security").otherwise(
        "none" if global_median is None else "ledger"
    )
    periods = sales.groupBy("code").agg(
        F.floor(smoothed).cast("int").alias("days"), basis.alias("period_basis")
    )
    sale_dates = join_lookup(
        unmatched_sales.select("code", "sell_date").distinct(), periods, ["code"]
    )
    return sale_dates.select(
        "code",
        "sell_date",
        F.date_sub("sell_date", "days").alias("buy_date"),
        "period_basis",
    )


def _with_market_price(purchases: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Add the daily price as of each ``buy_date``, falling back to the earliest available price."""
    window = Window.partitionBy("code").orderBy("buy_date", F.desc("median_price"))
    as_of = F.last("median_price", ignorenulls=True).over(window)
    earliest = F.first("median_price", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    basis = (
        F.when(as_of.isNotNull(), "earlier_trades")
        .when(earliest.isNotNull(), "later_trades")
        .otherwise("sale")
    )
    return (
        union_all(
            [
                purchases,
                daily_prices.selectExpr(
                    "code", "trade_date AS buy_date", "median_price"
                ),
            ]
        )
        .select(
            *purchases.columns,
            F.coalesce(as_of, earliest).alias("buy_price"),
            basis.alias("price_basis"),
        )
        .filter("sell_date IS NOT NULL")
    )
