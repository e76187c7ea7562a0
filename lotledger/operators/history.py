"""Trade history related to a tax year's sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.money import money_sum, share_value
from lotledger.functions.trades import is_purchase, is_sale, signed_shares
from lotledger.operators.ledger import sales_in
from lotledger.operators.ordered import with_bisect_index
from lotledger.operators.skew import join_salted, detect_hot_keys
from lotledger.rules import TaxRules, TaxYear
from lotledger.schemas import HOLDING

AMOUNTS = ["unit_price", "trade_value", "brokerage_gst", "gst", "total_value"]
DAYS_PER_YEAR = 366


def related_trades(trades: DataFrame, year: TaxYear, rules: TaxRules) -> DataFrame:
    """Return the tax year's sales, plus preceding purchases and earlier years' sales in the same holdings.

    Each trade has one row per distinct ``year_diff``, its age in calendar years at a related sale, and ``sales``
    counts the sales at that age. Sales are pre-aggregated by day to avoid joining each trade to every sale.
    """
    trades = trades.select(
        *HOLDING, "contract_note", "trade_date", "side", "quantity", *AMOUNTS
    )
    trade_date = F.col("trade_date")
    sales = sales_in(trades, year)
    prior_trades = trades.filter(
        (is_purchase() & (trade_date <= year.last_day))
        | (is_sale() & (trade_date < year.first_day))
    )

    date_desc_window = Window.partitionBy(*HOLDING, "sale_year").orderBy(
        trade_date.desc()
    )
    sale_counts = (
        sales.groupBy(*HOLDING, F.year(trade_date).alias("sale_year"), "trade_date")
        .count()
        .withColumn("sales", F.sum("count").over(date_desc_window))
        .groupBy(*HOLDING, "sale_year")
        .agg(
            F.sort_array(F.collect_list(F.struct("trade_date", "sales"))).alias("days")
        )
        .selectExpr(
            *HOLDING,
            "sale_year",
            "days.trade_date AS sale_days",
            "days.sales AS sales_from_then",
        )
    )
    joined = join_salted(
        prior_trades, sale_counts, detect_hot_keys(prior_trades, HOLDING)
    )
    cutoff_date = F.date_sub(trade_date, 1 if rules.same_day else 0)
    trades_with_age = with_bisect_index(
        joined, "days_missed", cutoff_date, "sale_days", DAYS_PER_YEAR
    ).select(
        *trades.columns,
        (F.col("sale_year") - F.year(trade_date)).alias("year_diff"),
        F.get("sales_from_then", "days_missed").alias("sales"),
    )
    return (
        trades_with_age.filter("sales > 0")
        .unionByName(sales.withColumns({"year_diff": F.lit(0), "sales": F.lit(1)}))
        .select(
            *HOLDING,
            "contract_note",
            "year_diff",
            "sales",
            "trade_date",
            F.year(trade_date).alias("trade_year"),
            "side",
            signed_shares().alias("quantity"),
            *AMOUNTS,
        )
    )


def totals_by_age(history: DataFrame, *, per_sale: bool = False) -> DataFrame:
    """Sum the quantity and value of :func:`related_trades` by holding, side and age.

    Each trade is counted once per age, or once per related sale if ``per_sale`` is set.
    """
    quantity = F.col("quantity") * F.col("sales") if per_sale else F.col("quantity")
    return history.groupBy(*HOLDING, "side", "year_diff").agg(
        F.sum(quantity).alias("quantity"),
        money_sum(share_value(quantity, "unit_price")).alias("value"),
    )
