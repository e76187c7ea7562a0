"""Compute gains for allocations lodged in tax returns and validate them against the ledger.

Lodged allocations are taxpayers' own choices and are used as is. All operators expect input without exact duplicates.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.columns import all_matching_labels
from lotledger.functions.money import to_money, money_sum, pro_rata, share_value
from lotledger.operators.gains import matched_gains, with_gains
from lotledger.operators.ledger import sales_in
from lotledger.operators.lots import to_allocations
from lotledger.operators.matching import movements
from lotledger.operators.reports import build_report_movements
from lotledger.operators.rows import union_all
from lotledger.operators.skew import join_salted, detect_hot_keys
from lotledger.rules import TaxRules, TaxYear
from lotledger.schemas import HOLDING
from lotledger.storage import materialise, materialise

SIDES = ("sell", "buy")


def get_effective_allocations(
    allocations: DataFrame, run_years: Iterable[TaxYear]
) -> DataFrame:
    """Return the stored allocations that have not been superseded by a tax year run.

    A run allocates lots to every sale in its date range. It overrides manually lodged allocations for those sales and,
    where two date ranges overlap, the previous year's run.
    """
    for tax_year in run_years:
        allocations = allocations.filter(
            ~tax_year.covers("sell_date") | (F.col("tax_year") >= tax_year.year)
        )
    return to_allocations(allocations)


def filter_by_tax_year(
    lodged: DataFrame, trades: DataFrame, year: TaxYear
) -> DataFrame:
    """Return the allocations whose sale falls in the tax year according to the ledger."""
    sales = sales_in(trades, year).selectExpr(
        "account_id", "contract_note AS sell_note"
    )
    return join_salted(
        lodged, sales, detect_hot_keys(lodged, sales.columns), "left_semi"
    ).select(lodged.columns)


def year_gains(
    lodged: DataFrame, trades: DataFrame, year: TaxYear, rules: TaxRules
) -> DataFrame:
    """Compute a tax year's lot-level gains from its allocations, using the lodged sale date and price."""
    lodged = materialise(lodged)
    lots = _select_side(
        build_report_movements(trades, rules).filter("shares > 0"), "buy"
    )
    priced = join_salted(
        filter_by_tax_year(lodged, trades, year),
        lots,
        detect_hot_keys(lodged, [*HOLDING, "buy_note"]),
    )
    return with_gains(priced, rules).select(
        *HOLDING,
        "sell_note",
        "buy_note",
        "quantity",
        "buy_date",
        "buy_price",
        "days_held",
        share_value("quantity", "buy_price").alias("amount"),
        "gain",
        pro_rata("buy_fee", "quantity", "buy_traded").alias("expenses"),
        "taxable_gain",
    )


def compare_with_matched_gains(
    lodged: DataFrame, trades: DataFrame, rules: TaxRules
) -> DataFrame:
    """Compare lodged taxable gains with highest-cost matching of the same sales, per account and financial year."""
    lodged = materialise(lodged)
    moves = movements(trades)
    enriched = lodged.select(
        *HOLDING, "sell_note", "buy_note", F.abs("quantity").alias("quantity")
    )
    for side in SIDES:
        enriched = join_salted(
            enriched,
            _select_side(moves, side),
            detect_hot_keys(lodged, [*HOLDING, f"{side}_note"]),
        )
    sale_keys = ["account_id", "fy", "sell_note"]
    gain_dfs = {
        "lodged_taxable": with_gains(enriched, rules),
        "computed_taxable": matched_gains(moves, rules),
    }
    return (
        union_all(
            gains.select(*sale_keys, F.col("taxable_gain").alias(name))
            for name, gains in gain_dfs.items()
        )
        .groupBy(sale_keys)
        .agg(*(F.sum(name).alias(name) for name in gain_dfs))
        .filter("lodged_taxable IS NOT NULL")
        .groupBy("account_id", "fy")
        .agg(
            F.count("*").alias("sales"),
            *(money_sum(name).alias(name) for name in gain_dfs),
        )
        .withColumn(
            "difference", to_money(F.col("lodged_taxable") - F.col("computed_taxable"))
        )
    )


def find_discrepancies(lodged: DataFrame, trades: DataFrame) -> DataFrame:
    """Validate lodged allocations against the ledger, returning one row per sale-lot pair and failed check."""
    moves = movements(trades).drop("price")
    pair_keys = [*HOLDING, "sell_note", "buy_note"]
    pairs = materialise(
        lodged.groupBy(pair_keys).agg(F.sum("quantity").alias("quantity"))
    )
    enriched = pairs.select(pair_keys)
    for side in SIDES:
        trade_keys = [*HOLDING, f"{side}_note"]
        totals = pairs.groupBy(trade_keys).agg(
            F.sum("quantity").alias(f"{side}_lodged")
        )
        matched_totals = totals.join(_select_side(moves, side), trade_keys)
        enriched = join_salted(
            enriched, matched_totals, detect_hot_keys(pairs, trade_keys), "left"
        )
    failure_conditions = {
        "no_sale": "sell_date IS NULL",
        "no_lot": "buy_date IS NULL",
        "lot_after_sale": "buy_date > sell_date",
        "lot_overdrawn": "buy_lodged > buy_shares",
        "sale_overfilled": "sell_lodged > sell_shares",
    }
    findings = all_matching_labels(failure_conditions)
    return enriched.select(*pair_keys, F.explode(findings).alias("finding"))


def _select_side(moves: DataFrame, side: str) -> DataFrame:
    """Select the sales or the purchases, prefixing their non-key columns with ``side``."""
    detail_columns = [
        name for name in moves.columns if name not in (*HOLDING, "is_sale")
    ]
    return moves.filter(F.col("is_sale") == (side == "sell")).select(
        *HOLDING, *(F.col(name).alias(f"{side}_{name}") for name in detail_columns)
    )
