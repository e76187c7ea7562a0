"""Tax advice jobs: portfolio valuation and returns, tax-loss harvesting, holding discounts and wash sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import advice
from lotledger.operators.returns import compute_account_returns
from lotledger.plans.defaults import HARVEST_DATE, VALUATION_DATE
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.sources.warehouse import Warehouse


def unrealised_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    today: date = VALUATION_DATE,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Value each open holding at the last traded price, and compute the taxable gain if it were sold today."""
    return advice.value_open_holdings(
        Warehouse(spark, data_dir, warehouse).trades(until=today), today, rules
    )


def portfolio_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    today: date = VALUATION_DATE,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Compute each taxpayer's total profit and money-weighted annual return across sold shares and open holdings."""
    return compute_account_returns(
        Warehouse(spark, data_dir, warehouse).trades(until=today), today, rules
    )


def loss_harvest_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    today: date = HARVEST_DATE,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """List the lots that each taxpayer could sell at a loss before year end to offset the year's taxable gain."""
    return advice.find_losses_to_harvest(
        Warehouse(spark, data_dir, warehouse).trades(until=today), today, rules
    )


def discount_countdown(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    today: date = VALUATION_DATE,
    within_days: int = 60,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """List profitable open lots that will soon qualify for the holding discount, and the taxable gain saved."""
    trades = Warehouse(spark, data_dir, warehouse).trades(until=today)
    return advice.find_lots_nearing_discount(trades, today, within_days, rules)


def missed_discounts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    within_days: int = 30,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Find sales that missed the holding discount by at most ``within_days``, and the extra taxable gain incurred."""
    return advice.find_missed_discounts(
        Warehouse(spark, data_dir, warehouse).trades(), within_days, rules
    )


def wash_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    within_days: int = 30,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Flag sales at a loss where the same taxpayer repurchased the security at most ``within_days`` later."""
    return advice.find_wash_sales(
        Warehouse(spark, data_dir, warehouse).trades(), within_days, rules
    )
