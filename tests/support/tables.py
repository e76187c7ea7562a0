"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotledger.schemas import EXPORT_HEADER, TABLES

HEADER = ",".join(EXPORT_HEADER)

INPUT_TABLES = (
    "trades",
    "export_files",
    "export_lines",
    "cash_entries",
    "lodged_allocations",
    "file_loads",
    "accounts",
    "account_signups",
    "companies",
    "listing_rows",
)

# Columns added by the jobs, and therefore absent from the input tables.
ADDED_COLUMNS = {
    "trades": ("file_id", "amended_by", "fy"),
    "export_files": ("path",),
    "cash_entries": ("path",),
    "lodged_allocations": ("tax_year",),
    "file_loads": ("file_id",),
    "accounts": ("signup_id",),
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(16,5)": pa.decimal128(16, 5),
    "decimal(16,4)": pa.decimal128(16, 4),
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_trade(
    code: str,
    day: str | date,
    quantity: int,
    price: str | int | Decimal,
    note: int,
    **overrides,
) -> dict:
    """Build an internally consistent ledger row for account 1. A negative quantity makes it a sale."""
    trade_value = quantity * Decimal(price)
    return {
        "account_id": 1,
        "code": code,
        "company": f"{code} LTD",
        "trade_date": date.fromisoformat(str(day)),
        "side": "Sell" if quantity < 0 else "Buy",
        "quantity": quantity,
        "unit_price": Decimal(price),
        "trade_value": trade_value,
        "brokerage_gst": Decimal(11),
        "gst": Decimal(1),
        "contract_note": note,
        "total_value": trade_value + 11,
        "source_file": "ledger.csv",
        "loaded_at": parse_utc_timestamp("2023-08-01"),
    } | overrides


def make_export_line(code: str, day: str, quantity: int, price: int, note: int) -> str:
    side = "Sell" if quantity < 0 else "Buy"
    return f"{code},{code} LTD,{day},{side},{quantity},{price},{quantity * price},11,1,{note},{quantity * price + 11}"


def uploads(
    *files: tuple[int, list[str | None]], date_format: str | None = None
) -> dict[str, list[dict]]:
    """Build both upload tables from (account_id, lines) pairs. Each file gets a sequential ID and a header."""
    return {
        "export_files": [
            {
                "file_id": file_id,
                "account_id": account_id,
                "file_name": f"upload{file_id}.csv",
                "uploaded_at": parse_utc_timestamp(f"2023-11-{file_id:02}"),
                "date_format": date_format,
            }
            for file_id, (account_id, _) in enumerate(files, 1)
        ],
        "export_lines": [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for file_id, (_, lines) in enumerate(files, 1)
            for line_no, line in enumerate([HEADER, *lines], 1)
        ],
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow input table. Missing values are null, and ``trade_id`` defaults to the row number."""
    if name == "trades":
        rows = [{"trade_id": trade_id} | row for trade_id, row in enumerate(rows, 1)]
    columns = TABLES[name].columns.items()
    added_columns = ADDED_COLUMNS.get(name, ())
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in columns
            if column not in added_columns
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return their directory. Omitted tables are written empty."""
    output_dir = output_dir / "tables"
    output_dir.mkdir(parents=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def repartition_tables(data_dir: str, output_dir: Path, num_files: int) -> str:
    """Copy the input tables, distributing each table's rows round-robin across ``num_files`` files."""
    for name in INPUT_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            pq.write_table(
                table[part::num_files],
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, optionally limited to ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        to_multiset(df, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
