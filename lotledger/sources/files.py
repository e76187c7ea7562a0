"""CSV ingestion for broker exports, cash statements and exchange listings.

Files are first stored as text in the shared raw tables. Parsing is a separate step, so every line can be traced to
its source and reprocessed after a parser fix. Ingestion is idempotent: a file ingested twice is stored once.

Paths are treated as literals, never as globs. A non-empty file that yields no lines is quarantined in
``file_rejects`` with a reason. That includes file names starting with ``_`` or ``.``, which Spark's readers skip.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from lotledger import storage
from lotledger.functions.columns import first_matching_label
from lotledger.operators.exports import Uploads, in_file_id_range
from lotledger.operators.ordered import surrogate_ids, with_row_number
from lotledger.operators.rows import filter_new_rows
from lotledger.operators.skew import join_lookup, detect_hot_keys
from lotledger.schemas import (
    CASH_ENTRIES,
    EXPORT_FILES,
    EXPORT_LINES,
    FILE_REJECTS,
    LISTING_FIELDS,
    LISTING_ROWS,
    STATEMENT_FIELDS,
)
from lotledger.sources.warehouse import Warehouse

Listing = Mapping[str, storage.FileDetails]

# Maximum bytes stripped by the text reader: a line ending per line and a byte-order mark per file.
LINE_ENDING_BYTES = 2
BYTE_ORDER_MARK_BYTES = 3


@dataclass(frozen=True)
class ExportFile:
    """A broker export for one account. Dates are parsed day first unless a strftime ``date_format`` is given."""

    account_id: int
    path: str
    date_format: str | None = None


@dataclass(frozen=True)
class StatementFile:
    """A statement for one cash account: date, reference, details, debit and credit, with an optional header."""

    account_id: int
    path: str


@dataclass(frozen=True)
class ListingFile:
    """An exchange listing: a header, then code, company, listing date, industry group and market cap."""

    published_on: date
    path: str


def read_exports(
    store: Warehouse, exports: Sequence[ExportFile], listing: Listing | None = None
) -> Uploads:
    """Read exports as uploads without storing them, using their 1-based list position as ``file_id``.

    A missing or unreadable file raises an error unless the caller supplies a file ``listing``. In that case the
    file is quarantined and returned as an upload with no lines.
    """
    ignore_errors = listing is not None
    listing = listing or _list_existing_files(store, exports)
    files = _build_file_metadata(
        store, exports, listing, "account_id bigint, path string, date_format string"
    )
    files = files.withColumnsRenamed(
        {"position": "file_id", "modified_at": "uploaded_at"}
    )
    reader = store.spark.read.format("text").options(
        ignoreCorruptFiles=ignore_errors, ignoreMissingFiles=ignore_errors
    )
    raw_lines = _scan(reader, listing)

    byte_counts = raw_lines.groupBy("path").agg(
        F.sum(F.octet_length("value") + LINE_ENDING_BYTES).alias("bytes_read")
    )
    is_complete = (
        F.col("bytes_read") + BYTE_ORDER_MARK_BYTES >= F.col("size")
        if ignore_errors
        else F.lit(True)
    )
    complete_files = storage.materialise(
        files.join(byte_counts, "path").filter(is_complete).select("path", "file_id")
    )
    _quarantine_unread_files(store, files, complete_files)
    lines = join_lookup(
        _with_line_numbers(raw_lines), complete_files, ["path"]
    ).selectExpr("file_id", "line_no", "value AS line")
    return Uploads(files, lines)


def ingest_export_files(
    store: Warehouse,
    exports: Sequence[ExportFile] | None,
    listing: Listing | None = None,
) -> Uploads:
    """Store the output of :func:`read_exports` with stable ids. Without exports, return all ingested uploads.

    Uploads are deduplicated on account, path, modification time and declared date format.
    """
    files_table = store.table(EXPORT_FILES)
    lines_table = store.table(EXPORT_LINES)
    if not exports:
        return Uploads(files_table.read(), lines_table.read())

    def with_dedup_key(uploads: DataFrame) -> DataFrame:
        return uploads.withColumn(
            "identity", F.struct("account_id", "path", "uploaded_at", "date_format")
        )

    incoming = read_exports(store, exports, listing)
    incoming_files = (
        with_dedup_key(incoming.files)
        .withColumnRenamed("file_id", "position")
        .dropDuplicates(["identity"])
    )
    new_files = filter_new_rows(
        incoming_files, with_dedup_key(files_table.read()), ["identity"]
    )
    with surrogate_ids(
        new_files, ["position"], "file_id", files_table.read()
    ) as files_with_ids:
        files_table.append(files_with_ids)

    # Lines are written second, so after a failure the upload keeps its id and a rerun only needs to add its lines.
    ingested_files = with_dedup_key(files_table.read()).join(
        incoming_files.select("identity", "position"), "identity"
    )
    ingested_files = storage.materialise(ingested_files.drop("identity"))
    file_id_filter = in_file_id_range(ingested_files)
    pending_files = filter_new_rows(
        ingested_files,
        lines_table.read().filter(file_id_filter).select("file_id").distinct(),
        ["file_id"],
    )
    incoming_lines = incoming.lines.withColumnRenamed("file_id", "position")
    lines_table.append(
        join_lookup(
            incoming_lines, pending_files.select("position", "file_id"), ["position"]
        )
    )
    ingested_lines = join_lookup(
        lines_table.read().filter(file_id_filter),
        ingested_files.select("file_id"),
        ["file_id"],
        "left_semi",
    )
    return Uploads(ingested_files.drop("position"), ingested_lines)


def ingest_statement_files(
    store: Warehouse, statements: Sequence[StatementFile] | None
) -> DataFrame:
    """Append the rows of new statements as cash entries, with ids in file order, and return all ingested entries."""
    entries_table = store.table(CASH_ENTRIES)
    if statements:
        with storage.scratch_scope(store.spark):
            incoming_files, rows = _read_fields(
                store, statements, "account_id bigint, path string", STATEMENT_FIELDS
            )
            dedup_key = ["account_id", "path", "received_at"]
            existing_keys = entries_table.read().select(dedup_key).distinct()
            new_files = filter_new_rows(
                incoming_files.withColumnRenamed("modified_at", "received_at"),
                existing_keys,
                dedup_key,
            )
            rows = join_lookup(rows, new_files, ["path"])
            with surrogate_ids(
                rows, ["position", "line_no"], "entry_id", entries_table.read()
            ) as entries_with_ids:
                entries_table.append(entries_with_ids)
    return entries_table.read()


def ingest_listing_files(
    store: Warehouse, listings: Sequence[ListingFile] | None
) -> DataFrame:
    """Append listing rows, skipping publication dates that are already stored, and return all ingested rows."""
    table = store.table(LISTING_ROWS)
    if listings:
        if len({listing.published_on for listing in listings}) < len(set(listings)):
            raise ValueError("two listings cannot be published on the same day")
        with storage.scratch_scope(store.spark):
            incoming_files, rows = _read_fields(
                store, listings, "published_on date, path string", LISTING_FIELDS
            )
            new_files = filter_new_rows(
                incoming_files,
                table.read().select("published_on").distinct(),
                ["published_on"],
            )
            table.append(
                join_lookup(rows, new_files, ["path"]).withColumnRenamed(
                    "file_name", "listing_file"
                )
            )
    return table.read()


def _read_fields(
    store: Warehouse, files: Sequence, schema: str, fields: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files and return their metadata and their rows, as string fields with line numbers."""
    listing = _list_existing_files(store, files)
    reader = (
        store.spark.read.format("csv")
        .schema(", ".join(f"{name} string" for name in fields))
        .option("escape", '"')
    )
    file_metadata = _build_file_metadata(store, files, listing, schema)
    rows = _scan(reader, listing)
    _quarantine_unread_files(store, file_metadata, rows.select("path").distinct())
    return file_metadata, _with_line_numbers(rows)


def _list_existing_files(store: Warehouse, files: Sequence) -> Listing:
    listing = storage.list_files(store.spark, (file.path for file in files))
    if missing := sorted(
        location for location, details in listing.items() if details.size is None
    ):
        raise FileNotFoundError(f"no such file: {', '.join(missing)}")
    return listing


def _build_file_metadata(
    store: Warehouse, files: Sequence, listing: Listing, schema: str
) -> DataFrame:
    """Combine caller-supplied and file system metadata for each distinct file, with its ``position`` in the list."""
    rows = [
        asdict(file) | listing[file.path]._asdict() | {"position": position}
        for position, file in enumerate(dict.fromkeys(files), 1)
    ]
    details_schema = (
        "file_name string, modified_at timestamp, size bigint, position bigint"
    )
    return store.spark.createDataFrame(rows, f"{schema}, {details_schema}").coalesce(1)


def _scan(reader: DataFrameReader, listing: Listing) -> DataFrame:
    """Read the listed files, adding ``path`` and the ordering columns required by :func:`_with_line_numbers`."""
    escaped_paths = {
        details.path: storage.escape_glob(location)
        for location, details in listing.items()
        if details.size
    }
    return storage.materialise(
        reader.load(sorted(escaped_paths.values())).select(
            "*",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("scanned"),
        )
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file, ordered by split byte offset and then by scan order within each split."""
    hot_keys = detect_hot_keys(df, ["path"])
    return with_row_number(
        df, hot_keys, ["split", "scanned"], "line_no", data_type="int"
    ).drop("split", "scanned")


def _quarantine_unread_files(
    store: Warehouse, files: DataFrame, read_files: DataFrame
) -> None:
    reject_rules = {
        "missing": "size IS NULL",
        "hidden_name": "file_name RLIKE '^[_.]'",
        "unreadable": "size > 0",
    }
    rejected_files = (
        filter_new_rows(files, read_files, ["path"])
        .withColumn("reason", first_matching_label(reject_rules))
        .filter("reason IS NOT NULL")
    )
    store.table(FILE_REJECTS).append_unseen(
        rejected_files.select(*FILE_REJECTS.columns).distinct()
    )
