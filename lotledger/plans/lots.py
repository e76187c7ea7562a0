"""Jobs that match sales to lots and report the remaining open lots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import taxable
from lotledger.operators import lots
from lotledger.operators.matching import (
    DEAREST_SALE_FIRST,
    FIFO,
    LIFO,
    LOWEST_TAX,
    match_sales,
    movements,
)
from lotledger.plans import steps
from lotledger.plans.defaults import FIRST_YEAR_END, LAST_YEAR_END, LOAD_DATE, TAX_YEAR
from lotledger.rules import STANDARD_RULES, TaxRules, TaxYear
from lotledger.schemas import ALLOCATION_COLUMNS, TRADE_LINKS
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import releases_scratch


@releases_scratch
def match_lots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match every sale to its purchase lots, highest cost first, and store the allocations by financial year."""
    return lots.to_allocations(
        steps.store_all_allocations(Warehouse(spark, data_dir, warehouse), rules)
    )


def match_lots_by_price(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match one tax year's sales, highest price first, to the highest-cost lots, ignoring sales in other years."""
    tax_year = rules.tax_year(year)
    trades = Warehouse(spark, data_dir, warehouse).trades(until=tax_year.last_day)
    share_movements = lots.filter_movements_for_year(movements(trades), tax_year)
    return lots.to_allocations(
        match_sales(share_movements, DEAREST_SALE_FIRST, rules, sold_on=tax_year.covers)
    )


def match_lots_fifo(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match every sale to its oldest lots first (FIFO)."""
    return lots.to_allocations(
        match_sales(
            movements(Warehouse(spark, data_dir, warehouse).trades()), FIFO, rules
        )
    )


def match_lots_lifo(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match every sale to its newest lots first (LIFO)."""
    return lots.to_allocations(
        match_sales(
            movements(Warehouse(spark, data_dir, warehouse).trades()), LIFO, rules
        )
    )


def match_lots_lowest_tax(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match every sale to the lots with the lowest taxable gain per share after the holding-period discount."""
    matches = match_sales(
        movements(Warehouse(spark, data_dir, warehouse).trades()), LOWEST_TAX, rules
    )
    taxable_per_share = taxable(
        F.col("sell_price") - F.col("buy_price"),
        F.datediff("sell_date", "buy_date"),
        rules,
    )
    return matches.select(
        *ALLOCATION_COLUMNS, taxable_per_share.alias("taxable_per_share")
    )


@releases_scratch
def trade_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    load_date: date = LOAD_DATE,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite the link table that maps sales to lots by trade ID. Link IDs are unique but not consecutive."""
    store = Warehouse(spark, data_dir, warehouse)
    matches = match_sales(movements(store.trades(), trade_id="trade_id"), rules=rules)
    links = matches.withColumns(
        {"link_id": F.monotonically_increasing_id() + 1, "load_date": F.lit(load_date)}
    )
    return store.table(TRADE_LINKS).replace(links)


def candidate_lots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    places: int = 5,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """List the highest-cost candidate lots for each sale in a tax year, with days held and taxable gain per share."""
    tax_year = rules.tax_year(year)
    trades = Warehouse(spark, data_dir, warehouse).trades(until=tax_year.last_day)
    return lots.find_highest_cost_candidates(trades, tax_year, places, rules)


def open_lots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """List the lots still open after all sales, ranked in matching order for the next sale."""
    return lots.rank_open_lots(Warehouse(spark, data_dir, warehouse).trades(), rules)


def unmatched_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Find sales with shares that match no recorded purchase. Reports show no gain for these shares."""
    return lots.find_shortfalls(Warehouse(spark, data_dir, warehouse).trades(), rules)


def year_end_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = FIRST_YEAR_END,
    last_year: int = LAST_YEAR_END,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Return each taxpayer's closing holdings and their remaining cost at every financial year end."""
    trades = Warehouse(spark, data_dir, warehouse).trades(
        until=TaxYear.july_to_june(last_year).last_day
    )
    return lots.compute_closing_holdings(trades, first_year, last_year, rules)
