"""Jobs that compute approximate statistics over the whole ledger, or draw a sample from it."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import estimates
from lotledger.operators.gains import matched_gains
from lotledger.operators.matching import movements
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.sources.warehouse import Warehouse


def approx_traders_per_security(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate the distinct taxpayers who traded each security per financial year. Year 0 covers all years."""
    return estimates.traders_per_security(
        Warehouse(spark, data_dir, warehouse).trades()
    )


def approx_holding_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Estimate yearly percentiles of holding periods and gains over all matches."""
    movements_df = movements(Warehouse(spark, data_dir, warehouse).trades())
    return estimates.holding_quantiles(matched_gains(movements_df, rules), percents)


def approx_heavy_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    one_in: int = 1000,
) -> DataFrame:
    """Find heavy hitters: holdings that each account for at least ``1 / one_in`` of the ledger's rows."""
    return estimates.find_heavy_hitter_holdings(
        Warehouse(spark, data_dir, warehouse).trades(), one_in
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    large_from: Decimal = Decimal(100_000),
    percent: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, weighted sample of sales for manual review, covering every year and all large sales."""
    trades = Warehouse(spark, data_dir, warehouse).trades()
    return estimates.stratified_sales_sample(trades, large_from, percent, seed)
