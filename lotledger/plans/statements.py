"""Cash statement jobs. Jobs that accept ``statements``, a list of CSV files, ingest those files first."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.rows import prefilter_by_keys, filter_new_rows
from lotledger.operators.statements import (
    to_ledger_trades,
    cash_flow_by_month,
    parse_entries,
    reconcile_with_ledger,
    get_rejected_entries,
    statement_trades,
)
from lotledger.plans import steps
from lotledger.plans.defaults import LOAD_DATE
from lotledger.schemas import (
    CASH_ENTRIES,
    EXPORT_FIELDS,
    LEDGER_KEY,
    STATEMENT_REJECTS,
    STATEMENT_TRADES,
)
from lotledger.sources.files import StatementFile, ingest_statement_files
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import materialise, releases_scratch

STATEMENT_SOURCE = "cash statement"


@releases_scratch
def load_cash_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    statements: Sequence[StatementFile] | None = None,
) -> DataFrame:
    """Extract trades from free-text cash statement entries into a table, and quarantine unparseable entries."""
    store = Warehouse(spark, data_dir, warehouse)
    parsed = materialise(parse_entries(ingest_statement_files(store, statements)))
    store.table(STATEMENT_REJECTS).append_unseen(get_rejected_entries(parsed))
    store.table(STATEMENT_TRADES).append_unseen(statement_trades(parsed))
    return store.read(STATEMENT_TRADES)


def statement_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    statements: Sequence[StatementFile] | None = None,
) -> DataFrame:
    """Quarantine entries that look like trades but fail to parse, and return the quarantine table."""
    store = Warehouse(spark, data_dir, warehouse)
    store.table(STATEMENT_REJECTS).append_unseen(
        get_rejected_entries(parse_entries(ingest_statement_files(store, statements)))
    )
    return store.read(STATEMENT_REJECTS)


@releases_scratch
def append_statement_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    statements: Sequence[StatementFile] | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Append cash statement trades that are missing from the ledger, and return the appended trades."""
    store = Warehouse(spark, data_dir, warehouse)
    parsed_trades = materialise(
        statement_trades(parse_entries(ingest_statement_files(store, statements)))
    )
    new_trades = to_ledger_trades(
        filter_new_rows(
            parsed_trades,
            prefilter_by_keys(store.trades(), parsed_trades, LEDGER_KEY),
            LEDGER_KEY,
        )
    )
    appended = steps.append_trades(
        store,
        new_trades.withColumn("source_file", F.lit(STATEMENT_SOURCE)),
        load_date,
        ["entry_id"],
    )
    return appended.select(
        "account_id", *(name for name in EXPORT_FIELDS if name != "company")
    )


def reconcile_statement(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Reconcile cash statement trades with the ledger by contract note."""
    store = Warehouse(spark, data_dir, warehouse)
    return reconcile_with_ledger(
        materialise(statement_trades(parse_entries(store.read(CASH_ENTRIES)))),
        store.trades(),
    )


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Summarise each cash account by month: net trade cash flow, other net cash flow and the running total."""
    return cash_flow_by_month(Warehouse(spark, data_dir, warehouse).read(CASH_ENTRIES))
