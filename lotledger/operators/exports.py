"""Parse and validate broker CSV exports, producing typed trades, rejected rows and per-upload metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import parsing
from lotledger.functions.columns import first_matching_label
from lotledger.functions.trades import is_purchase_or_sale
from lotledger.operators.ordered import with_row_number
from lotledger.operators.rows import with_pushdown_barrier, first_per_key, last_per_key
from lotledger.operators.skew import Groups, join_salted, detect_hot_keys
from lotledger.schemas import EXPORT_FIELDS, EXPORT_HEADER, EXPORT_REJECTS, LEDGER_KEY
from lotledger.storage import materialise

OPTIONAL_FIELDS = ("company", "gst", "total_value")
NUMBER_FIELDS = [
    name
    for name, data_type in EXPORT_FIELDS.items()
    if data_type not in ("string", "date")
]
ARRIVAL_ORDER = ("file_id", "line_no")

# A three-level Merkle tree with this fan-out covers every line number that fits in an int.
DIGESTS_PER_NODE = 2048
DIGEST_LEVELS = 3


@dataclass(frozen=True)
class Uploads:
    """Uploaded exports: one row per upload in ``files``, and one row per line of text in ``lines``."""

    files: DataFrame
    lines: DataFrame


def in_file_id_range(files: DataFrame) -> Column:
    """Build a predicate for the ``file_id`` range of ``files``, so scans can skip data written by other uploads."""
    return F.col("file_id").between(
        *files.agg(F.min("file_id"), F.max("file_id")).first()
    )


def parse_exports(uploads: Uploads, *, numbered: bool = False) -> DataFrame:
    """Parse each non-header, non-blank line into the eleven export fields and attach its upload metadata.

    ``reason`` holds the rejection reason and is null for valid rows. Only rejected rows keep the raw ``line`` text.
    If ``numbered`` is set, add a zero-based ``row_index`` over each upload's parsed lines.
    """
    by_file = detect_hot_keys(uploads.lines, ["file_id"])
    lines = (
        _number_data_lines(uploads.lines, by_file)
        if numbered
        else _filter_data_lines(uploads.lines)
    )
    files = uploads.files.select(
        "file_id",
        "account_id",
        F.col("file_name").alias("source_file"),
        "uploaded_at",
        parsing.declared_date_layout("date_format").alias("date_layout"),
    )
    raw_fields = (
        join_salted(lines, files, by_file)
        .withColumn("fields", parsing.split_csv("line", len(EXPORT_FIELDS)))
        .withColumns(
            {
                f"{name}_text": parsing.csv_field("fields", i)
                for i, name in enumerate(EXPORT_FIELDS)
            }
        )
        .withColumn(
            "date_parts", parsing.date_parts("trade_date_text", F.col("date_layout"))
        )
    )
    typed = raw_fields.withColumns(
        {
            name: _parse_field(name, data_type)
            for name, data_type in EXPORT_FIELDS.items()
        }
    )
    validated = typed.withColumn("reason", _rejection_reason()).withColumn(
        "line", F.when(F.isnotnull("reason"), F.col("line"))
    )
    return with_pushdown_barrier(
        validated.select(
            *lines.columns,
            "account_id",
            "source_file",
            "uploaded_at",
            *EXPORT_FIELDS,
            "reason",
        )
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed.filter("reason IS NULL").drop("reason", "line")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that failed validation and should be quarantined."""
    return parsed.filter("reason IS NOT NULL").select(*EXPORT_REJECTS.columns)


def first_versions(trades: DataFrame) -> DataFrame:
    """Deduplicate accepted trades by ledger key, keeping the first row to arrive."""
    return first_per_key(trades, LEDGER_KEY, ARRIVAL_ORDER)


def latest_versions(trades: DataFrame) -> DataFrame:
    """Deduplicate accepted trades by ledger key, keeping the most recently uploaded row."""
    return last_per_key(trades, LEDGER_KEY, ["uploaded_at", *ARRIVAL_ORDER])


def count_upload_rows(
    files: DataFrame, parsed: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Count the rows read, rejected, skipped as duplicates and inserted for each upload."""
    read_counts = parsed.groupBy("file_id").agg(
        F.count("*").alias("rows_read"), F.count("reason").alias("rows_rejected")
    )
    insert_counts = inserted.groupBy("file_id").agg(F.count("*").alias("rows_inserted"))
    return (
        files.select("file_id", "account_id", "file_name")
        .join(read_counts, "file_id", "left")
        .join(insert_counts, "file_id", "left")
        .fillna(0, ["rows_read", "rows_rejected", "rows_inserted"])
        .withColumn(
            "rows_repeated", F.expr("rows_read - rows_rejected - rows_inserted")
        )
    )


def validate_uploads(uploads: Uploads) -> DataFrame:
    """Return each upload's ``status``, with counts of missing and misplaced columns and of rows read and accepted."""
    line_without_bom = F.regexp_replace("line", "^\ufeff", "")
    headers = uploads.lines.filter("line_no = 1 AND trim(line) <> ''")
    headers = headers.select(
        "file_id",
        F.coalesce(parsing.split_any_csv(line_without_bom), F.array()).alias("names"),
    )
    counts = F.count("*").alias("rows_read"), F.count_if(F.isnull("reason")).alias(
        "rows_accepted"
    )
    expected = F.lit(EXPORT_HEADER)
    actual = F.coalesce("names", F.array())
    misplaced = F.filter(
        expected,
        lambda name, i: F.array_contains(actual, name)
        & ~name.eqNullSafe(F.get(actual, i)),
    )
    status_conditions = {
        "unreadable": "names IS NULL AND rows_read = 0",
        "wrong_columns": f"missing_columns > 0 OR size(names) > {len(EXPORT_HEADER)}",
        "wrong_order": "moved_columns > 0",
        "no_rows": "rows_read = 0",
        "all_rejected": "rows_accepted = 0",
        "ok": "true",
    }
    metric_cols = ["missing_columns", "moved_columns", "rows_read", "rows_accepted"]
    return (
        uploads.files.join(headers, "file_id", "left")
        .join(parse_exports(uploads).groupBy("file_id").agg(*counts), "file_id", "left")
        .fillna(0, ["rows_read", "rows_accepted"])
        .withColumns(
            {
                "missing_columns": F.size(F.array_except(expected, actual)),
                "moved_columns": F.size(misplaced),
            }
        )
        .select(
            "file_id",
            "account_id",
            "file_name",
            first_matching_label(status_conditions).alias("status"),
            *metric_cols,
        )
    )


def find_duplicate_uploads(uploads: Uploads) -> DataFrame:
    """Find uploads whose content, excluding the header, duplicates an upload with a lower ``file_id``."""
    file_accounts = uploads.files.select("file_id", "account_id")
    digests = materialise(
        _content_digests(uploads.lines).join(file_accounts, "file_id")
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.min_by("account_id", "file_id").alias("first_account_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_salted(digests, originals, detect_hot_keys(digests, ["digest"]))
        .filter("file_id > first_file_id")
        .selectExpr(
            "file_id",
            "account_id",
            "first_file_id",
            "account_id = first_account_id AS same_account",
            "lines",
        )
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no > 1 AND trim(line) <> ''")


def _number_data_lines(lines: DataFrame, by_file: Groups) -> DataFrame:
    return with_row_number(
        _filter_data_lines(lines),
        by_file,
        ["line_no"],
        "row_index",
        start=0,
        data_type="int",
    )


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute a SHA-256 Merkle root over each upload's data lines, so no task has to hold an entire upload."""
    nodes = _number_data_lines(lines, detect_hot_keys(lines, ["file_id"])).select(
        "file_id",
        F.col("row_index").alias("place"),
        F.sha2("line", 256).alias("digest"),
        F.lit(1).alias("lines"),
    )
    child_digests = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
    for _ in range(DIGEST_LEVELS):
        nodes = (
            nodes.groupBy(
                "file_id", F.expr(f"place DIV {DIGESTS_PER_NODE}").alias("parent")
            )
            .agg(
                F.sha2(F.array_join(child_digests, ""), 256).alias("digest"),
                F.sum("lines").alias("lines"),
            )
            .withColumnRenamed("parent", "place")
        )
    return nodes.drop("place")


def _parse_field(name: str, data_type: str) -> Column:
    if data_type == "string":
        return F.col(f"{name}_text")
    if data_type == "date":
        return parsing.date_from_parts("date_parts")
    if data_type == "bigint":
        return parsing.parse_integer(f"{name}_text")
    return parsing.parse_decimal(f"{name}_text", data_type)


def _rejection_reason() -> Column:
    missing = " OR ".join(
        f"{name}_text IS NULL" for name in EXPORT_FIELDS if name not in OPTIONAL_FIELDS
    )
    unparseable = " OR ".join(
        f"{name}_text IS NOT NULL AND {name} IS NULL" for name in NUMBER_FIELDS
    )
    return first_matching_label(
        {
            "field_count": F.isnull("fields"),
            "missing_value": missing,
            "bad_date": F.isnull("trade_date"),
            "bad_number": unparseable,
            "bad_side": ~is_purchase_or_sale(),
            "zero_quantity": F.col("quantity") == 0,
        }
    )
