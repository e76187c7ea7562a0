"""Jobs that compute realised gains across all years. Lots are matched highest cost first unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import gains, lots
from lotledger.operators.accounts import group_linked_accounts
from lotledger.operators.matching import (
    FIFO,
    HIGHEST_COST,
    LIFO,
    LOWEST_TAX,
    LOWEST_TOTAL_TAX,
    match_sales_by_each,
    movements,
)
from lotledger.operators.skew import detect_hot_keys
from lotledger.plans.defaults import TAX_YEAR
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.schemas import (
    ACCOUNTS,
    COMPANIES,
    HOLDING,
    OPTIMAL_ALLOCATIONS,
    REALISED_GAINS,
)
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import materialise, releases_scratch


@releases_scratch
def realised_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite the gains table with each match's buy and sell trades, holding period, gain and taxable gain."""
    store = Warehouse(spark, data_dir, warehouse)
    share_movements = movements(
        store.trades(), trade_id="trade_id", value=F.abs("trade_value")
    )
    return store.table(REALISED_GAINS).replace(
        gains.matched_gains(share_movements, rules)
    )


def taxable_gain_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Return each taxpayer's capital-gains schedule: proceeds, cost, discounted gains, other gains and losses."""
    return gains.yearly_schedule(Warehouse(spark, data_dir, warehouse).trades(), rules)


def loss_carry_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Carry forward each taxpayer's net losses and offset them against taxable gains in later years."""
    return gains.carry_losses_forward(
        taxable_gain_by_year(spark, data_dir, warehouse=warehouse, rules=rules)
    )


def linked_taxpayer_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate yearly gains across each person's linked accounts. Lots are still matched per account."""
    store = Warehouse(spark, data_dir, warehouse)
    return gains.schedule_by_group(
        gains.yearly_schedule(store.trades(), rules),
        group_linked_accounts(store.read(ACCOUNTS)),
    )


def net_gains_after_fees(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Compute yearly gains with actual brokerage fees included in the cost of each match."""
    return gains.gains_after_fees(Warehouse(spark, data_dir, warehouse).trades(), rules)


def year_boundary_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """List sales that are double-counted when adjacent reporting periods each run from 30 June to 1 July."""
    return gains.boundary_sales(Warehouse(spark, data_dir, warehouse).trades(), rules)


def industry_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Roll up realised gains by financial year and industry group, with yearly totals."""
    store = Warehouse(spark, data_dir, warehouse)
    return gains.gains_by_industry(
        gains.matched_gains(movements(store.trades()), rules), store.read(COMPANIES)
    )


def top_gains_and_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    places: int = 3,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """List the securities with the largest taxable gains and losses per taxpayer and year."""
    share_movements = movements(Warehouse(spark, data_dir, warehouse).trades())
    return gains.rank_gains_and_losses(
        gains.matched_gains(share_movements, rules), places
    )


def compare_lot_methods(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Compare each taxpayer's yearly taxable gain under four lot selection methods."""
    trades = Warehouse(spark, data_dir, warehouse).trades()
    return gains.gains_by_method(trades, [HIGHEST_COST, FIFO, LIFO, LOWEST_TAX], rules)


def optimal_lot_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Write the lot allocations that minimise a tax year's taxable gain, and return the saving per holding.

    Earlier sales keep their highest-cost-first allocations, and later sales are ignored.
    """
    store = Warehouse(spark, data_dir, warehouse)
    tax_year = rules.tax_year(year)
    share_movements = movements(store.trades(until=tax_year.last_day))
    hot_keys = detect_hot_keys(share_movements, HOLDING)
    adjusted_movements = lots.deduct_earlier_sales(
        share_movements, tax_year, rules, hot_keys
    )
    matches = materialise(
        match_sales_by_each(
            adjusted_movements, [HIGHEST_COST, LOWEST_TOTAL_TAX], rules, hot_keys
        )
    )
    store.table(OPTIMAL_ALLOCATIONS).replace_partition(
        year, matches.filter(F.col("method") == LOWEST_TOTAL_TAX.name)
    )
    return gains.saving_by_holding(
        gains.with_gains(matches, rules), HIGHEST_COST, LOWEST_TOTAL_TAX
    )
