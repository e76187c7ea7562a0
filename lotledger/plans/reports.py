"""Tax year reports, computed solely from the ledger by replaying all earlier sales.

Each report covers all taxpayers by default. If ``account_id`` is given, only that account's trades are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import history, reports
from lotledger.plans import steps
from lotledger.plans.defaults import TAX_YEAR
from lotledger.rules import STANDARD_RULES, TaxRules, TaxYear
from lotledger.sources.report_files import Report
from lotledger.sources.taxpayer_files import write_taxpayer_files
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import cached, materialise, releases_scratch


def profit_loss_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Return one line per sale in a tax year and one per matched lot, with gain, expenses and taxable gain."""
    return _load_report_lines(
        Warehouse(spark, data_dir, warehouse), year, account_id, rules
    )


def security_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Return each taxpayer's gain, taxable gain, expenses and unmatched shares per security for a tax year."""
    return reports.totals_by_security(
        _load_report_lines(
            Warehouse(spark, data_dir, warehouse), year, account_id, rules
        )
    )


def side_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate a tax year's sale lines and lot lines separately for each holding, to compare proceeds with cost."""
    return reports.totals_by_side(
        _load_report_lines(
            Warehouse(spark, data_dir, warehouse), year, account_id, rules
        )
    )


def grand_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Return each taxpayer's totals across all securities for a tax year."""
    lines = _load_report_lines(
        Warehouse(spark, data_dir, warehouse), year, account_id, rules
    )
    return reports.totals_by_account(reports.totals_by_security(lines))


@releases_scratch
def profit_loss_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Write the ``<year>_ProfitLoss`` report of sale lines, lot lines and a total per security, and read it back."""
    store = Warehouse(spark, data_dir, warehouse)
    rows = reports.drop_grand_totals(
        reports.report_rows(_load_report_lines(store, year, account_id, rules))
    )
    return Report(store, year, "ProfitLoss", account_id).write(rows)


@releases_scratch
def grand_total_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Write the ``<year>_GrandTotalProfitLoss`` report, which adds a grand total per taxpayer, and read it back."""
    store = Warehouse(spark, data_dir, warehouse)
    rows = reports.report_rows(_load_report_lines(store, year, account_id, rules))
    return Report(store, year, "GrandTotalProfitLoss", account_id).write(rows)


def taxpayer_report_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Write both profit and loss reports for each taxpayer with a sale in a tax year, and return control totals.

    The files are ``<year>_ProfitLoss.csv`` and ``<year>_GrandTotalProfitLoss.csv`` in the warehouse directory
    ``taxpayers/<account id>``. A rerun overwrites the files for the year and taxpayers it covers.
    """
    store = Warehouse(spark, data_dir, warehouse)
    with cached(
        reports.report_rows(_load_report_lines(store, year, account_id, rules))
    ) as rows:
        reports_by_filename = {
            f"{year}_ProfitLoss.csv": reports.drop_grand_totals(rows),
            f"{year}_GrandTotalProfitLoss.csv": rows,
        }
        written_df = write_taxpayer_files(
            reports_by_filename, f"{store.folder}/taxpayers", reports.CONTROL_COLUMNS
        )
        return materialise(reports.compute_control_totals(written_df))


def sale_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Write the ``<year>_Match`` report of trades related to a year's sales, with their age, and read it back."""
    store = Warehouse(spark, data_dir, warehouse)
    sort_columns = ["code", "trade_date", "contract_note", "year_diff"]
    return steps.write_report(
        Report(store, year, "Match", account_id),
        _load_sale_history(store, year, account_id, rules),
        sort_columns,
    )


def history_by_age(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    account_id: int | None = None,
    per_sale: bool = False,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Write the ``<year>_GroupMatch`` report of sale history aggregated by security, side and age, and read it back."""
    store = Warehouse(spark, data_dir, warehouse)
    totals = history.totals_by_age(
        _load_sale_history(store, year, account_id, rules), per_sale=per_sale
    )
    return steps.write_report(
        Report(store, year, "GroupMatch", account_id),
        totals,
        ["code", "side", "year_diff"],
    )


def _load_report_lines(
    store: Warehouse, year: int, account_id: int | None, rules: TaxRules
) -> DataFrame:
    tax_year = rules.tax_year(year)
    return reports.build_year_lines(
        _load_trades(store, tax_year, account_id), tax_year, rules
    )


def _load_sale_history(
    store: Warehouse, year: int, account_id: int | None, rules: TaxRules
) -> DataFrame:
    tax_year = rules.tax_year(year)
    return history.related_trades(
        _load_trades(store, tax_year, account_id), tax_year, rules
    )


def _load_trades(store: Warehouse, year: TaxYear, account_id: int | None) -> DataFrame:
    trades = store.trades(until=year.last_day)
    return (
        trades
        if account_id is None
        else trades.filter(F.col("account_id") == account_id)
    )
