"""Data quality jobs that validate or repair stored and staged data before tax reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import exports, quality, repairs
from lotledger.operators.ledger import with_financial_year
from lotledger.operators.rows import union_all
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.schemas import (
    ACCOUNTS,
    COMPANIES,
    CORRECTED_TRADES,
    EXPORT_FIELDS,
    EXPORT_FILES,
    EXPORT_LINES,
    FILE_LOADS,
    LEDGER_KEY,
    LISTING_FIELDS,
    LISTING_ROWS,
    LODGED_ALLOCATIONS,
    REALISED_GAINS,
    REPAIR_LOG,
    TRADE_LINKS,
    TRADE_REJECTS,
    TRADES,
)
from lotledger.sources.files import ingest_export_files
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import materialise


def constraint_violations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Validate trades, accounts and listings against not-null, non-negative and maximum-length constraints."""
    store = Warehouse(spark, data_dir, warehouse)
    return quality.find_schema_violations(
        store.trades(), store.read(ACCOUNTS), store.read(LISTING_ROWS)
    )


def orphan_rows(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Check every foreign key and return the rows that reference an unknown account, security or trade."""
    store = Warehouse(spark, data_dir, warehouse)
    tables = (TRADES, LODGED_ALLOCATIONS, FILE_LOADS, EXPORT_FILES, ACCOUNTS, COMPANIES)
    return quality.find_orphan_references(
        {table.name: store.read(table) for table in tables}
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find keys that would violate a unique constraint on load, distinguishing exact duplicates from conflicts."""
    store = Warehouse(spark, data_dir, warehouse)
    export_rows = exports.filter_accepted(
        exports.parse_exports(ingest_export_files(store, None))
    )
    listing_rows = (
        store.read(LISTING_ROWS)
        .withColumn("code", F.trim("code"))
        .filter("line_no > 1 AND code <> ''")
    )
    manual_allocations = store.read(LODGED_ALLOCATIONS).filter("tax_year IS NULL")
    uniqueness_checks = [
        (
            export_rows.select("account_id", *EXPORT_FIELDS),
            EXPORT_LINES.name,
            LEDGER_KEY,
        ),
        (
            listing_rows.select("published_on", *LISTING_FIELDS),
            LISTING_ROWS.name,
            ["published_on", "code"],
        ),
        (
            manual_allocations,
            LODGED_ALLOCATIONS.name,
            ["account_id", "sell_note", "buy_note"],
        ),
    ]
    return union_all(
        quality.find_duplicate_keys(df, table, key_cols)
        for df, table, key_cols in uniqueness_checks
    )


def trade_arithmetic_checks(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find the ledger rows whose side, sign or amounts are inconsistent."""
    return quality.check_trade_arithmetic(
        Warehouse(spark, data_dir, warehouse).trades()
    )


def reconcile_load_audit(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the load audit log against the ledger for each source file."""
    store = Warehouse(spark, data_dir, warehouse)
    return quality.reconcile_load_log(store.read(FILE_LOADS), store.trades())


def missing_export_years(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find missing years within each taxpayer's trade history. These gaps may affect lot matching for later sales."""
    return quality.find_missing_years(Warehouse(spark, data_dir, warehouse).trades())


def swapped_date_suspects(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Use contract note order to find trades whose day and month were probably swapped on load."""
    return quality.find_swapped_dates(Warehouse(spark, data_dir, warehouse).trades())


def repair_ledger(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write a corrected copy of the ledger, a change log, and a quarantine table of unrepairable trades.

    Fixes malformed sides and codes, missing signs, prices entered in cents and swapped dates, which would otherwise
    exclude trades from matching or distort it. The stored ledger is unchanged. Returns each trade's repair status.
    """
    store = Warehouse(spark, data_dir, warehouse)
    trades = materialise(repairs.repaired(store.trades()))
    store.table(CORRECTED_TRADES).replace(
        with_financial_year(trades.filter("reason IS NULL"))
    )
    store.table(REPAIR_LOG).replace(repairs.build_change_log(trades))
    store.table(TRADE_REJECTS).replace(trades.filter("reason IS NOT NULL"))
    return trades.select(
        "trade_id", *LEDGER_KEY, *repairs.REPAIRED_COLUMNS, "status", "repairs"
    )


def repair_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES
) -> DataFrame:
    """Report the taxpayers whose taxable gains and unmatched shares would change under the corrected ledger."""
    trades = (
        Warehouse(spark, data_dir, warehouse)
        .trades()
        .select(*LEDGER_KEY, *repairs.REPAIRED_COLUMNS)
    )
    return repairs.compute_repair_impact(materialise(repairs.repaired(trades)), rules)


def audit_stored_gains(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Check the stored link and gains tables against the current ledger for broken references and stale values.

    Run after amending or replacing the ledger to determine whether ``trade_mapping`` and ``realised_gains`` need to
    be rerun. This job is read-only and performs no lot matching.
    """
    store = Warehouse(spark, data_dir, warehouse)
    return quality.find_stale_matches(
        *map(store.read, (TRADE_LINKS, REALISED_GAINS, TRADES, ACCOUNTS, COMPANIES))
    )
