"""The set of tables that a job reads and writes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import storage
from lotledger.functions.dates import financial_year
from lotledger.schemas import TABLES, TRADES, TableSpec
from lotledger.sources.tables import Table


class Warehouse:
    """The opening tables in ``data_dir``, combined with all subsequent writes to ``folder``.

    ``data_dir`` holds one ``<table>.parquet`` file or folder per table. It is read in place and never modified.
    If ``folder`` is omitted, writes go to a new folder on shared storage, making the job a dry run whose output is
    not visible to later jobs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        if not storage.exists(spark, data_dir):
            raise FileNotFoundError(f"no such data folder: {data_dir}")
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._folder = folder.rstrip("/") if folder else None

    @property
    def folder(self) -> str:
        """The root folder for this warehouse's writes."""
        if self._folder is None:
            self._folder = storage.new_folder(self.spark, "warehouse")
        return self._folder

    def table(self, table: TableSpec | str) -> Table:
        """Return the table with the given spec or name."""
        spec = TABLES[table] if isinstance(table, str) else table
        opening_path = f"{self.data_dir}/{spec.name}.parquet"
        has_opening = storage.exists(self.spark, opening_path)
        return Table(
            self.spark,
            spec,
            f"{self.folder}/{spec.name}",
            opening_path if has_opening else None,
        )

    def read(self, table: TableSpec | str, *, stored_schema: bool = False) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if it does not exist."""
        return self.table(table).read(stored_schema=stored_schema)

    def trades(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Return ledger trades in an optional inclusive date range, pruning financial year partitions outside it."""
        trades = self.read(TRADES)
        trade_date, fy = F.col("trade_date"), F.col("fy")
        if since:
            trades = trades.filter(
                (trade_date >= since)
                & (fy.isNull() | (fy >= financial_year(F.lit(since))))
            )
        if until:
            trades = trades.filter(
                (trade_date <= until)
                & (fy.isNull() | (fy <= financial_year(F.lit(until))))
            )
        return trades.drop("fy")
