"""Write reports as CSV and read them back."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger import storage
from lotledger.sources.warehouse import Warehouse

# The CSV headers that report consumers expect. Unmapped columns keep their names.
COLUMN_HEADERS = {
    "row_index": "index",
    "account_id": "Account",
    "code": "Code",
    "line_date": "Date",
    "trade_date": "Date",
    "line_type": "Type",
    "side": "Type",
    "type_order": "Typeord",
    "net_quantity": "Qty",
    "quantity": "Quantity",
    "sell_quantity": "SellQuantity",
    "buy_quantity": "BuyQuantity",
    "unit_price": "UnitPrice",
    "amount": "Amount",
    "contract_note": "ContractNote",
    "sell_note": "SellContractNote",
    "days_held": "Dtdifference",
    "gain": "GainAmount",
    "expenses": "Expenses",
    "taxable_gain": "Taxable_GainLoss",
    "total_expenses": "SubTotalExpenses",
    "total_gain": "SubTotalGainAmount",
    "total_taxable_gain": "SubTotalTaxable_GainLoss",
    "year_diff": "YearDiff",
    "trade_year": "Year",
    "sales": "Sales",
    "trade_value": "TradeValue",
    "brokerage_gst": "Brokerage_GST",
    "gst": "GST",
    "total_value": "TotalValue",
    "value": "Value",
}

# Escape quotes by doubling them, format dates as YYYY-MM-DD, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may span lines, so report files are not splittable. This limit keeps each file small enough for one task.
ROWS_PER_FILE = 1_000_000


def select_file_columns(df: DataFrame) -> DataFrame:
    """Select a report's columns in file order, with ``row_index`` first."""
    return df.select("row_index", *(name for name in df.columns if name != "row_index"))


@dataclass(frozen=True)
class Report:
    """An annual report, such as ``2022_ProfitLoss``. Each run adds a numbered edition and keeps the earlier ones."""

    store: Warehouse
    year: int
    title: str
    account_id: int | None = None

    @property
    def folder(self) -> str:
        """The folder containing all editions. Single-account and all-account reports are stored separately."""
        parent = (
            "reports" if self.account_id is None else f"taxpayers/{self.account_id}"
        )
        return f"{self.store.folder}/{parent}/{self.year}_{self.title}"

    def latest_edition(self) -> str | None:
        """Return the folder of the latest fully written edition, or ``None`` if there is none."""
        completed_folders = storage.find_completed_folders(
            self.store.spark, f"{self.folder}/edition=*"
        )
        return max(completed_folders, key=storage.folder_number, default=None)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new edition and return the data read back from its files.

        ``df`` must already be in report order. Sorting the output files by name preserves its partition order.
        """
        spark = self.store.spark
        edition_path = storage.next_numbered_folder(spark, self.folder, "edition")
        output_df = select_file_columns(df).withColumnsRenamed(COLUMN_HEADERS)
        storage.writer_with_success_marker(output_df).options(
            maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS
        ).csv(edition_path)

        written_df = (
            spark.read.schema(output_df.schema)
            .options(multiLine="true", **CSV_OPTIONS)
            .csv(edition_path)
        )
        # The CSV reader turns empty strings into nulls. Reports have no null strings, so it is safe to restore them.
        return (
            written_df.toDF(*select_file_columns(df).columns)
            .fillna("")
            .select(df.columns)
        )
