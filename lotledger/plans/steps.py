"""Steps shared by several jobs. Each is idempotent, so an interrupted job can safely be rerun."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import financial_year
from lotledger.operators import exports, ledger, lodged, lots, reports
from lotledger.operators.matching import match_sales, movements
from lotledger.operators.ordered import Order, surrogate_ids
from lotledger.operators.rows import prefilter_by_keys, filter_new_rows
from lotledger.operators.skew import detect_hot_keys
from lotledger.rules import TaxRules, TaxYear
from lotledger.schemas import (
    ALLOCATIONS,
    EXPORT_REJECTS,
    HOLDING,
    LEDGER_KEY,
    LODGED_ALLOCATIONS,
    TRADES,
)
from lotledger.sources.report_files import Report
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import materialise, scratch_scope


def parse_and_quarantine(
    store: Warehouse, uploads: exports.Uploads, *, numbered: bool = False
) -> DataFrame:
    """Parse uploads once, quarantine the rejected lines, and return all parsed lines."""
    parsed = materialise(exports.parse_exports(uploads, numbered=numbered))
    store.table(EXPORT_REJECTS).append_unseen(exports.rejected(parsed))
    return parsed


def load_trades_for_comparison(store: Warehouse, parsed: DataFrame) -> DataFrame:
    """Return ledger trades prefiltered by the keys of the accepted lines. The result may include other trades."""
    return prefilter_by_keys(
        store.trades(), exports.filter_accepted(parsed), LEDGER_KEY
    )


def new_trades(store: Warehouse, parsed: DataFrame) -> DataFrame:
    """Return the first version of each parsed trade that is not yet in the ledger."""
    return filter_new_rows(
        exports.first_versions(exports.filter_accepted(parsed)),
        load_trades_for_comparison(store, parsed),
        LEDGER_KEY,
    )


def append_trades(
    store: Warehouse,
    trades: DataFrame,
    load_date: date,
    order: Order = exports.ARRIVAL_ORDER,
) -> DataFrame:
    """Append new trades to the ledger, assigning the next surrogate ids in ``order``, and return the stored rows."""
    with surrogate_ids(trades, order, "trade_id", store.trades()) as trades_with_ids:
        return store.table(TRADES).append(
            ledger.with_load_metadata(trades_with_ids, load_date)
        )


def store_all_allocations(store: Warehouse, rules: TaxRules) -> DataFrame:
    """Match the whole ledger highest cost first, overwrite the allocation table, and return the stored rows."""
    matches = match_sales(movements(store.trades()), rules=rules)
    return store.table(ALLOCATIONS).replace(
        matches.withColumn("fy", financial_year("sell_date"))
    )


def lodged_allocations(
    store: Warehouse, rules: TaxRules, before: TaxYear | None = None
) -> DataFrame:
    """Return the distinct effective lodged allocations, optionally limited to sales ``before`` a tax year."""
    table = store.table(LODGED_ALLOCATIONS)
    allocations = lodged.get_effective_allocations(
        table.read(), map(rules.tax_year, sorted(table.partitions()))
    )
    return (
        allocations.filter(F.col("sell_date") < before.first_day)
        if before
        else allocations
    ).distinct()


def match_against_lodged(
    store: Warehouse, movements_df: DataFrame, tax_year: TaxYear, rules: TaxRules
) -> DataFrame:
    """Match a tax year's sales to the lots remaining after deducting earlier years' lodged allocations."""
    movements_df = lots.filter_movements_for_year(movements_df, tax_year)
    open_movements = lots.deduct_allocations(
        movements_df, lodged_allocations(store, rules, before=tax_year)
    )
    return match_sales(
        open_movements,
        rules=rules,
        holdings=detect_hot_keys(movements_df, HOLDING),
        sold_on=tax_year.covers,
    )


def write_report(report: Report, df: DataFrame, order: Order) -> DataFrame:
    """Write the report with rows indexed in ``order`` within each account, and read it back."""
    with scratch_scope(df.sparkSession):
        df = materialise(df)
        indexed = reports.sort_and_index_rows(
            df, detect_hot_keys(df, ["account_id"]), order
        )
        return report.write(indexed).select(df.columns)
