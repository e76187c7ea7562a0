"""Convert ledger trades into allocations of lots to sales."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.columns import ColumnOrName, as_column
from lotledger.functions.trades import is_purchase_or_sale, is_sale, shares
from lotledger.operators.matching.large_holdings import allocate_large_holdings
from lotledger.operators.matching.methods import HIGHEST_COST, Method
from lotledger.operators.matching.sweep import sweep
from lotledger.operators.skew import Groups, detect_hot_keys
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.schemas import HOLDING

# Builds a filter condition from the name of a date column.
DayFilter = Callable[[str], Column]


def movements(trades: DataFrame, **carried: ColumnOrName) -> DataFrame:
    """Select purchases and sales for matching. ``carried`` columns pass through to both sides of each allocation."""
    return trades.filter(is_purchase_or_sale()).select(
        *HOLDING,
        is_sale().alias("is_sale"),
        F.col("trade_date").alias("date"),
        F.col("unit_price").alias("price"),
        F.col("contract_note").alias("note"),
        shares().alias("shares"),
        *(as_column(value).alias(name) for name, value in carried.items()),
    )


def allocate(
    movements_df: DataFrame,
    method: Method = HIGHEST_COST,
    rules: TaxRules = STANDARD_RULES,
    holdings: Groups | None = None,
) -> DataFrame:
    """Allocate lots to sales, accounting for every share of every movement exactly once.

    Besides the matches, the result has a row with a null buy side for the part of a sale that no earlier purchase
    covers, and a row with a null sell side for the part of a lot that is still held. Pass ``holdings`` if the holding
    sizes are already known, or are cheaper to compute from another table.
    """
    return _match_pieces(movements_df, [method], rules, holdings, remainders=True).drop(
        "method"
    )


def match_sales(
    movements_df: DataFrame,
    method: Method = HIGHEST_COST,
    rules: TaxRules = STANDARD_RULES,
    holdings: Groups | None = None,
    sold_on: DayFilter | None = None,
) -> DataFrame:
    """Return only the matched rows of :func:`allocate`, one per (sale, lot) pair.

    ``sold_on`` filters the returned sales by date. Excluded sales still consume their lots, but a non-skewed holding
    with no selected sales is skipped entirely.
    """
    matches = _match_pieces(
        movements_df, [method], rules, holdings, remainders=False, sold_on=sold_on
    ).drop("method")
    return matches.filter(sold_on("sell_date")) if sold_on else matches


def match_sales_by_each(
    movements_df: DataFrame,
    methods: Sequence[Method],
    rules: TaxRules = STANDARD_RULES,
    holdings: Groups | None = None,
) -> DataFrame:
    """Match sales under several methods in a single shuffle. The ``method`` column identifies each row's method."""
    return _match_pieces(movements_df, methods, rules, holdings, remainders=False)


def is_unmatched() -> Column:
    """Return whether an allocation is the unmatched remainder of a sale."""
    return F.isnull("buy_note")


def is_open() -> Column:
    """Return whether an allocation is the unsold remainder of a lot."""
    return F.isnull("sell_note")


def _match_pieces(
    movements_df: DataFrame,
    methods: Sequence[Method],
    rules: TaxRules,
    holdings: Groups | None,
    *,
    remainders: bool,
    sold_on: DayFilter | None = None,
) -> DataFrame:
    def match_non_skewed(df: DataFrame) -> DataFrame:
        sale_filter = F.col("is_sale") & sold_on("date") if sold_on else None
        return sweep(
            df,
            HOLDING,
            methods,
            rules,
            remainders=remainders,
            only_groups_with=sale_filter,
        )

    holdings = holdings or detect_hot_keys(movements_df, HOLDING)
    if holdings.hot is None:
        return match_non_skewed(movements_df.filter("shares > 0"))
    skewed, non_skewed = (
        df.filter("shares > 0") for df in holdings.split(movements_df)
    )
    return match_non_skewed(non_skewed).unionByName(
        allocate_large_holdings(skewed, methods, rules, remainders=remainders)
    )
