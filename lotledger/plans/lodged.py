"""Jobs that query and audit the allocations lodged in earlier tax returns."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import lodged, lots
from lotledger.operators.matching import movements
from lotledger.plans.defaults import LAST_LODGED_YEAR
from lotledger.plans.steps import lodged_allocations
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.schemas import HOLDING
from lotledger.sources.warehouse import Warehouse


def lodged_lot_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Compute each purchase lot's remaining balance after deducting lodged allocations."""
    store = Warehouse(spark, data_dir, warehouse)
    balances = lots.compute_lot_balances(
        movements(store.trades()), lodged_allocations(store, rules)
    )
    purchase_exprs = [
        "note AS buy_note",
        "date AS buy_date",
        "price AS buy_price",
        "shares AS bought",
    ]
    return balances.selectExpr(*HOLDING, *purchase_exprs, "consumed", "remaining")


def lodged_year_allocations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = LAST_LODGED_YEAR,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Return the lodged allocations whose sale date in the ledger falls within a tax year."""
    store = Warehouse(spark, data_dir, warehouse)
    tax_year = rules.tax_year(year)
    return lodged.filter_by_tax_year(
        lodged_allocations(store, rules),
        store.trades(tax_year.first_day, tax_year.last_day),
        tax_year,
    )


def lodged_year_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = LAST_LODGED_YEAR,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Recompute an earlier year's per-lot gains and prorated fees from its lodged allocations without rematching."""
    store = Warehouse(spark, data_dir, warehouse)
    return lodged.year_gains(
        lodged_allocations(store, rules), store.trades(), rules.tax_year(year), rules
    )


def lodged_versus_matched(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Compare lodged taxable gains with those computed by highest-cost matching for the same sales."""
    store = Warehouse(spark, data_dir, warehouse)
    return lodged.compare_with_matched_gains(
        lodged_allocations(store, rules), store.trades(), rules
    )


def audit_lodged_allocations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Check lodged allocations against the ledger for over-allocated lots or sales and invalid sale-to-lot links."""
    store = Warehouse(spark, data_dir, warehouse)
    return lodged.find_discrepancies(lodged_allocations(store, rules), store.trades())
