"""Jobs that query or rewrite the trade ledger without lot matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import ledger, positions
from lotledger.plans.defaults import TAX_YEAR
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.schemas import HOLDING, TRADE_COLUMNS, TRADES
from lotledger.sources.warehouse import Warehouse

BRIEF_COLUMNS = [
    "trade_id",
    "account_id",
    "code",
    "trade_date",
    "side",
    "quantity",
    "total_value",
]


def account_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    account_id: int = 1,
) -> DataFrame:
    """Return all trades for one taxpayer, exactly as stored."""
    trades = Warehouse(spark, data_dir, warehouse).read(TRADES, stored_schema=True)
    return trades.filter(F.col("account_id") == account_id).select(*TRADE_COLUMNS)


def preview_trades(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None, rows: int = 10
) -> DataFrame:
    """Return the first ledger rows by trade ID, as a quick check after a load."""
    return (
        Warehouse(spark, data_dir, warehouse)
        .trades()
        .select(*TRADE_COLUMNS)
        .orderBy("trade_id")
        .limit(rows)
    )


def replace_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Overwrite the ledger, partitioned by financial year, and return control totals for the written table.

    Rows are read from the Parquet table at ``source``. By default the ledger's current rows are used instead,
    which compacts the initial rows and all appends and amendments into a single snapshot.
    """
    store = Warehouse(spark, data_dir, warehouse)
    source_trades = (
        spark.read.schema(TRADES.ddl).parquet(source) if source else store.trades()
    )
    store.table(TRADES).replace(ledger.with_financial_year(source_trades))
    return ledger.control_totals(store.read(TRADES.name, stored_schema=True))


def sales_with_prior_buys(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    account_id: int | None = None,
) -> DataFrame:
    """List sales and the purchases that precede any sale of the same holding, optionally filtered to one taxpayer."""
    trades = Warehouse(spark, data_dir, warehouse).trades().select(BRIEF_COLUMNS)
    if account_id is not None:
        trades = trades.filter(F.col("account_id") == account_id)
    return ledger.sales_and_prior_purchases(trades)


def unsigned_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    whole_dollars: bool = False,
) -> DataFrame:
    """Export the ledger with absolute quantities and values, for systems that derive trade direction from ``side``."""
    trades = Warehouse(spark, data_dir, warehouse).trades().select(*TRADE_COLUMNS)
    return ledger.with_absolute_amounts(trades, whole_dollars=whole_dollars)


def year_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """List a tax year's sales with amounts, expenses and their matching order by date and by price."""
    tax_year = rules.tax_year(year)
    trades = Warehouse(spark, data_dir, warehouse).trades(
        tax_year.first_day, tax_year.last_day
    )
    return ledger.rank_sales(ledger.sales_in(trades, tax_year), rules)


def purchases_by_cost(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rank each holding's purchases by descending unit price, the default lot selection order."""
    return ledger.rank_purchases(Warehouse(spark, data_dir, warehouse).trades())


def financial_year_activity(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Summarise each taxpayer's trades, turnover and fees per financial year."""
    return ledger.yearly_activity(Warehouse(spark, data_dir, warehouse).trades())


def running_positions(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return each holding's running share balance at the end of each day it was traded."""
    daily_positions = positions.compute_daily_positions(
        Warehouse(spark, data_dir, warehouse).trades()
    )
    return daily_positions.select(
        *HOLDING, "trade_date", "bought", "sold", "position", "held"
    )


def holding_episodes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Split each holding's history into round trips, from the opening purchase until the position is closed."""
    return positions.find_holding_episodes(
        positions.compute_daily_positions(
            Warehouse(spark, data_dir, warehouse).trades()
        )
    )
