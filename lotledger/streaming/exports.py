"""Streaming ingestion of broker exports into the ledger."""

import math
import re
from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import storage
from lotledger.operators.exports import Uploads
from lotledger.plans import steps
from lotledger.plans.defaults import LOAD_DATE
from lotledger.schemas import EXPORT_FIELDS, EXPORT_FILES, EXPORT_LINES, FILE_REJECTS
from lotledger.sources.files import ExportFile, ingest_export_files
from lotledger.sources.warehouse import Warehouse
from lotledger.streaming.inbox import (
    DEFAULT_BATCH_BYTES,
    Feed,
    StreamJob,
    file_stream_reader,
)

FILES_PER_BATCH = 10_000
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
QUANTILE_ERROR = 0.0001


def ingest_exports_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Ingest exports received since the last run into the ledger, as whole files in arrival order.

    The source is the warehouse's uploads or, if ``inbox`` is set, the CSV files at ``<inbox>/<account id>/<name>``.
    Other files in the inbox and unreadable files are quarantined. Each load processes about ``batch_bytes`` of text
    and appends only contract notes not already in the ledger, so replays are idempotent.
    Returns all ledger trades that came from an upload.
    """
    store = Warehouse(spark, data_dir, warehouse)

    def load(uploads: Uploads) -> None:
        with storage.scratch_scope(spark):
            steps.append_trades(
                store,
                steps.new_trades(store, steps.parse_and_quarantine(store, uploads)),
                load_date,
            )

    if inbox:
        _stream_folder(store, storage.qualify_path(spark, inbox), batch_bytes, load)
    else:
        _stream_uploads(store, batch_bytes, load)
    return (
        store.trades()
        .filter("file_id IS NOT NULL")
        .select("account_id", *EXPORT_FIELDS, "file_id", "source_file")
    )


def _stream_uploads(
    store: Warehouse, batch_bytes: int, load: Callable[[Uploads], None]
) -> None:
    """Read all new data files at once and load by file ID, since data files are unordered and can split uploads."""

    def load_in_order(batch_df: DataFrame, _batch_id: int) -> None:
        for id_filter in _id_ranges(batch_df, batch_bytes):
            load(
                Uploads(
                    store.read(EXPORT_FILES).filter(id_filter),
                    store.read(EXPORT_LINES).filter(id_filter),
                )
            )

    line_feed = Feed(store.table(EXPORT_LINES), ["file_id", "line"])
    StreamJob(store, "uploads", line_feed).catch_up(line_feed.stream(), load_in_order)


def _id_ranges(lines_df: DataFrame, batch_bytes: int) -> list[Column]:
    """Return filters for consecutive ``file_id`` ranges, each covering about ``batch_bytes`` of text."""
    min_id, max_id, num_bytes = lines_df.agg(
        F.min("file_id"), F.max("file_id"), F.sum(F.octet_length("line"))
    ).first()
    if not num_bytes:
        return []
    num_ranges = math.ceil(num_bytes / batch_bytes)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        map(int, lines_df.approxQuantile("file_id", probabilities, QUANTILE_ERROR))
        if probabilities
        else []
    )
    return [
        F.col("file_id").between(low + 1, high)
        for low, high in pairwise(sorted({min_id - 1, *bounds, max_id}))
    ]


def _stream_folder(
    store: Warehouse, folder: str, batch_bytes: int, load: Callable[[Uploads], None]
) -> None:
    """Ingest new files. The stream only lists them; each load reads them as text so large files can be split."""
    spark = store.spark
    match_account_path = re.compile(
        rf"{re.escape(folder)}/([0-9]{{1,18}})/[^/]+"
    ).fullmatch

    def quarantine(paths: list[str], reason: str) -> None:
        if paths:
            rows = [(path, path.rpartition("/")[2], reason) for path in paths]
            store.table(FILE_REJECTS).append_unseen(
                spark.createDataFrame(rows, FILE_REJECTS.ddl)
            )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        sorted_files = sorted(
            batch_df.collect(), key=lambda file: (file.modificationTime, file.path)
        )
        listing = {
            path: storage.FileDetails(*details) for path, *details in sorted_files
        }
        quarantine(
            [path for path in listing if not match_account_path(path)], "no_account"
        )
        export_batches, total_bytes = {}, 0
        for match in filter(None, map(match_account_path, listing)):
            export_batches.setdefault(total_bytes // batch_bytes, []).append(
                ExportFile(int(match[1]), match[0])
            )
            total_bytes += listing[match[0]].size
        for exports in export_batches.values():
            load(
                ingest_export_files(
                    store,
                    exports,
                    {export.path: listing[export.path] for export in exports},
                )
            )

    reader = file_stream_reader(spark).options(
        maxFilesPerTrigger=FILES_PER_BATCH, recursiveFileLookup=True
    )
    files_df = reader.load(
        f"{storage.escape_glob(folder)}/*", "binaryFile", BINARY_FILE_SCHEMA
    )
    metadata_cols = (
        "_metadata.file_path",
        F.substring_index("path", "/", -1),
        "modificationTime",
        "length",
    )
    StreamJob(store, "export_folder").catch_up(
        files_df.select("path", *metadata_cols), process_batch
    )
    quarantine(
        storage.glob_paths(spark, f"{storage.escape_glob(folder)}/*/[_.]*"),
        "hidden_name",
    )
