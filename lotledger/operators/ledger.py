"""Trade ledger queries that need no lot matching, and transforms that prepare rows for loading."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import financial_year
from lotledger.functions.money import to_money, money_sum, reported_fee
from lotledger.functions.trades import (
    is_purchase,
    is_purchase_or_sale,
    is_sale,
    shares,
    turnover,
)
from lotledger.operators.matching.methods import (
    lots_by_cost,
    sales_by_date,
    sales_by_price,
)
from lotledger.operators.ordered import with_row_number
from lotledger.operators.skew import join_salted, detect_hot_keys
from lotledger.rules import TaxRules, TaxYear
from lotledger.schemas import EXPORT_FIELDS, HOLDING, LEDGER_KEY, PRICE

# Columns compared for change detection. A different company name from the broker is not an amendment.
TERMS = [name for name in EXPORT_FIELDS if name not in ("company", "contract_note")]

ORDERING_COLUMNS = ("trade_date", "unit_price", "contract_note")


def with_financial_year(trades: DataFrame) -> DataFrame:
    """Add each trade's financial year as ``fy``."""
    return trades.withColumn("fy", financial_year("trade_date"))


def with_load_metadata(trades: DataFrame, load_date: date) -> DataFrame:
    """Prepare trades for storage by adding ``fy`` and ``loaded_at`` (midnight UTC on ``load_date``)."""
    return with_financial_year(trades).withColumn(
        "loaded_at", F.lit(f"{load_date} 00:00:00Z").cast("timestamp")
    )


def with_absolute_amounts(trades: DataFrame, *, whole_dollars: bool) -> DataFrame:
    """Convert quantities and amounts to absolute values, optionally truncating amounts to whole dollars."""
    amounts = {name: F.abs(name) for name in ("trade_value", "total_value")}
    if whole_dollars:
        amounts = {
            name: F.floor(amount).cast(PRICE) for name, amount in amounts.items()
        }
    return trades.withColumns({"quantity": shares(), **amounts})


def build_upserts(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the new or changed trades to upsert into the ledger, each with its ``action``.

    Updated trades keep their original ``trade_id`` and ``file_id``. ``amended_by`` records the amending upload.
    """
    existing = ledger.select(
        *LEDGER_KEY,
        "trade_id",
        F.struct(F.struct(TERMS).alias("terms"), "file_id").alias("stored"),
    )
    is_new = F.isnull("stored")
    return (
        incoming.join(existing, LEDGER_KEY, "left")
        .filter(~F.struct(TERMS).eqNullSafe(F.col("stored.terms")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
        .withColumn("amended_by", F.when(~is_new, F.col("file_id")))
        .withColumn(
            "file_id",
            F.when(is_new, F.col("file_id")).otherwise(F.col("stored.file_id")),
        )
        .drop("stored")
    )


def filter_insertable(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep incoming trades that are not in the ledger or were already inserted by the same upload."""
    existing = ledger.select(*LEDGER_KEY, F.struct("file_id").alias("stored"))
    return (
        incoming.join(existing, LEDGER_KEY, "left")
        .filter("stored IS NULL OR stored.file_id = file_id")
        .drop("stored")
    )


def purchases_before_sales(trades: DataFrame) -> DataFrame:
    """Return purchases dated strictly before at least one sale in the same holding."""
    purchases = trades.filter(is_purchase())
    last_sales = (
        trades.filter(is_sale())
        .groupBy(HOLDING)
        .agg(F.max("trade_date").alias("last_sale"))
    )
    joined = join_salted(purchases, last_sales, detect_hot_keys(purchases, HOLDING))
    return joined.filter("trade_date < last_sale").select(trades.columns)


def sales_and_prior_purchases(trades: DataFrame) -> DataFrame:
    """Return all sales, plus the purchases that precede a sale in the same holding."""
    return trades.filter(is_sale()).unionByName(purchases_before_sales(trades))


def sales_in(trades: DataFrame, year: TaxYear) -> DataFrame:
    """Return the sales within the tax year's reporting period."""
    return trades.filter(is_sale() & year.covers("trade_date"))


def rank_sales(sales: DataFrame, rules: TaxRules) -> DataFrame:
    """Rank sales by date and by price within each holding, and add their amount and expenses."""
    by_holding = detect_hot_keys(sales, HOLDING)
    sales = sales.select(
        *HOLDING,
        "contract_note",
        "trade_date",
        (-shares()).alias("quantity"),
        "unit_price",
        to_money(-turnover()).alias("amount"),
        to_money(reported_fee(rules)).alias("expenses"),
    )
    for rank_col, order_fn in (
        ("date_rank", sales_by_date),
        ("price_rank", sales_by_price),
    ):
        sales = with_row_number(
            sales, by_holding, order_fn(*ORDERING_COLUMNS), rank_col, data_type="int"
        )
    return sales


def rank_purchases(trades: DataFrame) -> DataFrame:
    """Rank purchases within each holding by descending unit price, as ``cost_rank``."""
    purchases = trades.filter(is_purchase()).select(
        *HOLDING, *ORDERING_COLUMNS, shares().alias("shares")
    )
    return with_row_number(
        purchases,
        detect_hot_keys(purchases, HOLDING),
        lots_by_cost(*ORDERING_COLUMNS),
        "cost_rank",
    )


def yearly_activity(trades: DataFrame) -> DataFrame:
    """Aggregate trade counts, turnover and fees per account and financial year."""
    return (
        with_financial_year(trades.filter(is_purchase_or_sale()))
        .groupBy("account_id", "fy")
        .agg(
            F.count_if(is_purchase()).alias("purchases"),
            F.count_if(is_sale()).alias("sales"),
            F.count_distinct("code").alias("securities"),
            money_sum(F.when(is_purchase(), turnover())).alias("spent"),
            money_sum(F.when(is_sale(), turnover())).alias("received"),
            money_sum("brokerage_gst").alias("fees_paid"),
            money_sum("gst").alias("gst_paid"),
        )
    )


def control_totals(ledger: DataFrame) -> DataFrame:
    """Compute counts, date range and signed sums per ``fy`` to reconcile a stored ledger with its source."""
    return ledger.groupBy("fy").agg(
        F.count("*").alias("trades"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sum("quantity").alias("quantity"),
        money_sum("trade_value").alias("trade_value"),
    )
