"""Jobs that parse uploaded broker exports, load them into the ledger and audit the row counts.

Each takes ``exports``, a list of CSV files. If omitted, the job processes all uploads ingested so far.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import companies, ledger
from lotledger.operators.exports import (
    ARRIVAL_ORDER,
    Uploads,
    filter_accepted,
    first_versions,
    latest_versions,
    parse_exports,
    rejected,
    find_duplicate_uploads,
    validate_uploads,
    count_upload_rows,
    in_file_id_range,
)
from lotledger.operators.ordered import surrogate_ids
from lotledger.operators.skew import join_salted, detect_hot_keys
from lotledger.plans import steps
from lotledger.plans.defaults import LOAD_DATE
from lotledger.schemas import (
    ACCOUNTS,
    COMPANIES,
    EXPORT_FIELDS,
    EXPORT_REJECTS,
    FILE_LOADS,
    LOAD_AUDIT,
    TRADES,
    UPLOAD_REJECTS,
)
from lotledger.sources.files import ExportFile, ingest_export_files
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import list_files, materialise, releases_scratch


class DuplicateNoteError(ValueError):
    """Raised when an upload contains a duplicate contract note and ``on_duplicate="error"``."""


def screen_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
) -> DataFrame:
    """Validate headers by column name and quarantine uploads that are unreadable, malformed or have no valid rows.

    Columns are loaded by position, so the load would not detect two swapped numeric columns. A file that is missing or
    cannot be opened is marked ``unreadable`` and does not block the others. Returns the status of every upload.
    """
    store = Warehouse(spark, data_dir, warehouse)
    listing = list_files(spark, (export.path for export in exports or []))
    statuses = materialise(
        validate_uploads(ingest_export_files(store, exports, listing))
    )
    store.table(UPLOAD_REJECTS).append_unseen(
        statuses.filter("status <> 'ok'").withColumnRenamed("status", "reason")
    )
    return statuses


def read_broker_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
) -> DataFrame:
    """Parse exports of every dialect into typed trades with their file and position, quarantining invalid lines."""
    store = Warehouse(spark, data_dir, warehouse)
    parsed = steps.parse_and_quarantine(
        store, ingest_export_files(store, exports), numbered=True
    )
    return filter_accepted(parsed).select(
        "file_id", "line_no", "row_index", "account_id", "source_file", *EXPORT_FIELDS
    )


@releases_scratch
def export_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
) -> DataFrame:
    """Quarantine invalid export lines with their rejection reason and return the full quarantine table."""
    store = Warehouse(spark, data_dir, warehouse)
    store.table(EXPORT_REJECTS).append_unseen(
        rejected(parse_exports(ingest_export_files(store, exports)))
    )
    return store.read(EXPORT_REJECTS)


@releases_scratch
def append_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
    load_date: date = LOAD_DATE,
    on_duplicate: Literal["skip", "error"] = "skip",
) -> DataFrame:
    """Append uploaded trades and return the full ledger, with ``is_new`` flagging the rows inserted by this run.

    Existing trades are never updated. A line whose contract note is already in the ledger or on an earlier line is
    skipped; with ``on_duplicate="error"`` it raises :class:`DuplicateNoteError` before any trade is appended.
    """
    if on_duplicate not in ("skip", "error"):
        raise ValueError(
            f"on_duplicate must be 'skip' or 'error', not {on_duplicate!r}"
        )
    store = Warehouse(spark, data_dir, warehouse)
    parsed = steps.parse_and_quarantine(store, ingest_export_files(store, exports))
    existing_trades = store.trades()
    new_trades = steps.new_trades(store, parsed)
    if on_duplicate == "error" and (
        duplicate_count := filter_accepted(parsed).count() - new_trades.count()
    ):
        raise DuplicateNoteError(
            f"{duplicate_count} uploaded lines repeat a contract note"
        )
    inserted = steps.append_trades(store, new_trades, load_date)
    columns = ["account_id", *EXPORT_FIELDS, "source_file"]
    return existing_trades.select(*columns, F.lit(False).alias("is_new")).union(
        inserted.select(*columns, F.lit(True))
    )


@releases_scratch
def upsert_amended_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Upsert the latest uploaded version of each contract note into the ledger and return the changes.

    An amended trade keeps its id. Only the changed rows are written.
    """
    store = Warehouse(spark, data_dir, warehouse)
    parsed = steps.parse_and_quarantine(store, ingest_export_files(store, exports))
    changes = materialise(
        ledger.build_upserts(
            latest_versions(filter_accepted(parsed)),
            steps.load_trades_for_comparison(store, parsed),
        )
    )
    table = store.table(TRADES)
    updates = changes.filter("action = 'updated'")
    with surrogate_ids(
        changes.filter("action = 'inserted'"), ARRIVAL_ORDER, "trade_id", store.trades()
    ) as inserts:
        upserted = table.upsert(
            ledger.with_load_metadata(updates.unionByName(inserts), load_date)
        )
    table.compact_if_due()
    action = (
        F.when(F.isnull("amended_by"), "inserted").otherwise("updated").alias("action")
    )
    return upserted.select(
        "account_id",
        action,
        F.coalesce("amended_by", "file_id").alias("file_id"),
        *EXPORT_FIELDS,
    )


@releases_scratch
def load_account_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
    load_date: date = LOAD_DATE,
    whole_dollars: bool = True,
) -> DataFrame:
    """Load registered taxpayers' uploads as unsigned trades, register their securities, and log each upload.

    Uploads for unknown accounts are quarantined and can be loaded once the account exists. Companies are written
    first and the load log last, so a failure never leaves a trade without its company and a rerun completes the load.
    Returns the trades inserted by this run.
    """
    store = Warehouse(spark, data_dir, warehouse)
    uploads = ingest_export_files(store, exports)
    accounts = store.read(ACCOUNTS).select("account_id", F.lit(True).alias("is_known"))
    files = materialise(
        join_salted(
            uploads.files,
            accounts,
            detect_hot_keys(uploads.files, ["account_id"]),
            "left",
        )
    )
    matched_files = files.filter("is_known")
    unmatched_files = files.filter("is_known IS NULL")
    store.table(UPLOAD_REJECTS).append_unseen(
        unmatched_files.withColumn("reason", F.lit("unknown_account"))
    )

    parsed = steps.parse_and_quarantine(store, Uploads(matched_files, uploads.lines))
    with surrogate_ids(
        steps.new_trades(store, parsed), ARRIVAL_ORDER, "trade_id", store.trades()
    ) as new_trades:
        store.table(COMPANIES).append(
            companies.build_placeholder_companies(
                new_trades, store.read(COMPANIES), load_date, ARRIVAL_ORDER
            )
        )
        unsigned_trades = ledger.with_absolute_amounts(
            new_trades, whole_dollars=whole_dollars
        )
        inserted = store.table(TRADES).append(
            ledger.with_load_metadata(unsigned_trades, load_date)
        )

    row_counts = count_upload_rows(
        matched_files, parsed, store.trades().filter(in_file_id_range(matched_files))
    )
    store.table(FILE_LOADS).append_unseen(
        row_counts.withColumn("load_date", F.lit(load_date))
    )

    value_columns = [name for name in EXPORT_FIELDS if name != "company"]
    return inserted.select(
        "trade_id",
        "account_id",
        *value_columns,
        "source_file",
        F.lit(load_date).alias("load_date"),
    )


@releases_scratch
def load_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Write one audit record per upload with its read, rejected, duplicate and inserted row counts.

    The counts are the same before and after the uploads are appended to the ledger. Returns the full audit log.
    """
    store = Warehouse(spark, data_dir, warehouse)
    uploads = ingest_export_files(store, exports)
    parsed = materialise(
        parse_exports(uploads).select(
            "account_id", "contract_note", *ARRIVAL_ORDER, "reason"
        )
    )
    insertable = ledger.filter_insertable(
        first_versions(filter_accepted(parsed)),
        steps.load_trades_for_comparison(store, parsed),
    )
    row_counts = count_upload_rows(uploads.files, parsed, insertable).withColumn(
        "load_date", F.lit(load_date)
    )
    store.table(LOAD_AUDIT).append_unseen(row_counts)
    return store.read(LOAD_AUDIT)


def duplicate_uploads(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find exports that were uploaded more than once, including under a different file name or account."""
    return find_duplicate_uploads(
        ingest_export_files(Warehouse(spark, data_dir, warehouse), None)
    )
