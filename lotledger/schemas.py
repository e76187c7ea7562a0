"""Column types, keys and schemas for every stored table."""

from dataclasses import dataclass

PRICE = "decimal(16,5)"
FEE = "decimal(16,4)"
MONEY = "decimal(38,6)"

BUY = "Buy"
SELL = "Sell"

UNKNOWN_INDUSTRY = "Unknown"

# Key for one taxpayer's trades in one security. Sales are matched to purchases within a holding.
HOLDING = ["account_id", "code"]

# A broker's contract note is only unique within an account.
LEDGER_KEY = ["account_id", "contract_note"]

# The fields of a broker export, in file order.
EXPORT_FIELDS = {
    "code": "string",
    "company": "string",
    "trade_date": "date",
    "side": "string",
    "quantity": "bigint",
    "unit_price": PRICE,
    "trade_value": PRICE,
    "brokerage_gst": FEE,
    "gst": FEE,
    "contract_note": "bigint",
    "total_value": PRICE,
}

# The CSV header names corresponding to EXPORT_FIELDS.
EXPORT_HEADER = [
    "Code",
    "Company",
    "Date",
    "Type",
    "Quantity",
    "Unit Price ($)",
    "Trade Value ($)",
    "Brokerage+GST ($)",
    "GST ($)",
    "Contract Note",
    "Total Value ($)",
]

# The raw string fields of a cash statement and of an exchange listing, in file order.
STATEMENT_FIELDS = ["entry_date", "reference", "details", "debit", "credit"]
LISTING_FIELDS = ["code", "company", "listing_date", "industry_group", "market_cap"]

TRADE_COLUMNS = {
    "trade_id": "bigint",
    "account_id": "bigint",
    **EXPORT_FIELDS,
    "source_file": "string",
    "loaded_at": "timestamp",
}

ALLOCATION_COLUMNS = {
    "account_id": "bigint",
    "code": "string",
    "sell_note": "bigint",
    "buy_note": "bigint",
    "quantity": "bigint",
    "sell_date": "date",
    "sell_price": PRICE,
}

PERSON_COLUMNS = {
    "name": "string",
    "postcode": "string",
    "country": "string",
    "email": "string",
    "dob": "date",
}

# Maximum string length in characters, by table and column.
MAX_LENGTHS = {
    "trades": {"code": 25, "side": 10, "company": 2000, "source_file": 2000},
    "accounts": {"name": 512, "postcode": 512, "country": 512, "email": 2012},
    "listing_rows": {"code": 25, "company": 2000, "industry_group": 512},
}


def ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its schema, merge key and optional integer partition column.

    A table with ``shared_keys`` may have multiple rows per key, and a merge replaces all rows for a matching key.
    """

    name: str
    columns: dict[str, str]
    key: list[str]
    partition: str | None = None
    shared_keys: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ddl(self.columns)


# Raw ingestion tables.

EXPORT_FILES = TableSpec(
    "export_files",
    {
        "file_id": "bigint",
        "account_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp",
        "date_format": "string",
        "path": "string",
    },
    key=["file_id"],
)
EXPORT_LINES = TableSpec(
    "export_lines",
    {"file_id": "bigint", "line_no": "int", "line": "string"},
    key=["file_id", "line_no"],
)
CASH_ENTRIES = TableSpec(
    "cash_entries",
    {
        "entry_id": "bigint",
        "account_id": "bigint",
        "received_at": "timestamp",
        **dict.fromkeys(STATEMENT_FIELDS, "string"),
        "path": "string",
    },
    key=["entry_id"],
)
LISTING_ROWS = TableSpec(
    "listing_rows",
    {
        "published_on": "date",
        "line_no": "int",
        "listing_file": "string",
        **dict.fromkeys(LISTING_FIELDS, "string"),
    },
    key=["published_on", "line_no"],
)
ACCOUNT_SIGNUPS = TableSpec(
    "account_signups",
    {"signup_id": "bigint", "submitted_at": "timestamp", **PERSON_COLUMNS},
    key=["signup_id"],
)

# Core tables maintained by the jobs.

# file_id references the upload that inserted a trade, and amended_by the last one that updated it. Both are nullable.
TRADES = TableSpec(
    "trades",
    {**TRADE_COLUMNS, "file_id": "bigint", "amended_by": "bigint", "fy": "int"},
    key=LEDGER_KEY,
    partition="fy",
)
ACCOUNTS = TableSpec(
    "accounts",
    {"account_id": "bigint", "signup_id": "bigint", **PERSON_COLUMNS},
    key=["account_id"],
)
COMPANIES = TableSpec(
    "companies",
    {
        "code": "string",
        "company": "string",
        "listing_date": "date",
        "industry_group": "string",
        "market_cap": "bigint",
        "load_date": "date",
        "source_file": "string",
    },
    key=["code"],
)
FILE_LOADS = TableSpec(
    "file_loads",
    {
        "account_id": "bigint",
        "file_name": "string",
        "rows_read": "int",
        "rows_inserted": "int",
        "load_date": "date",
        "file_id": "bigint",
    },
    key=["file_id"],
)
LOAD_AUDIT = TableSpec(
    "load_audit",
    {
        "file_id": "bigint",
        "account_id": "bigint",
        "file_name": "string",
        "rows_read": "bigint",
        "rows_rejected": "bigint",
        "rows_repeated": "bigint",
        "rows_inserted": "bigint",
        "load_date": "date",
    },
    key=["file_id"],
)
# Lots reported in tax returns. tax_year identifies the run that wrote a row, and is null for taxpayer-selected lots.
LODGED_ALLOCATIONS = TableSpec(
    "lodged_allocations",
    {**ALLOCATION_COLUMNS, "tax_year": "int"},
    key=HOLDING,
    partition="tax_year",
)

# Quarantine tables.

EXPORT_REJECTS = TableSpec(
    "export_rejects",
    {
        "file_id": "bigint",
        "line_no": "int",
        "account_id": "bigint",
        "reason": "string",
        "line": "string",
    },
    key=["file_id", "line_no"],
)
UPLOAD_REJECTS = TableSpec(
    "upload_rejects",
    {
        "file_id": "bigint",
        "account_id": "bigint",
        "file_name": "string",
        "reason": "string",
    },
    key=["file_id", "reason"],
)
FILE_REJECTS = TableSpec(
    "file_rejects",
    {"path": "string", "file_name": "string", "reason": "string"},
    key=["path", "reason"],
)
STATEMENT_REJECTS = TableSpec(
    "statement_rejects",
    {
        "entry_id": "bigint",
        "account_id": "bigint",
        "reason": "string",
        "reference": "string",
        "details": "string",
    },
    key=["entry_id"],
)
LISTING_REJECTS = TableSpec(
    "listing_rejects",
    {**LISTING_ROWS.columns, "reason": "string"},
    key=LISTING_ROWS.key,
)
TRADE_REJECTS = TableSpec(
    "trade_rejects", {**TRADE_COLUMNS, "reason": "string"}, key=["trade_id"]
)

# Output tables.

CORRECTED_TRADES = TableSpec(
    "corrected_trades", TRADES.columns, key=LEDGER_KEY, partition="fy"
)
REPAIR_LOG = TableSpec(
    "repair_log",
    {
        "trade_id": "bigint",
        "column_name": "string",
        "old_value": "string",
        "new_value": "string",
    },
    key=["trade_id", "column_name"],
)
STATEMENT_TRADES = TableSpec(
    "statement_trades",
    {
        "account_id": "bigint",
        "contract_note": "bigint",
        "entry_id": "bigint",
        "trade_date": "date",
        "side": "string",
        "code": "string",
        "quantity": "bigint",
        "unit_price": PRICE,
        "trade_value": PRICE,
    },
    key=LEDGER_KEY,
)
ALLOCATIONS = TableSpec(
    "allocations",
    {"fy": "int", **ALLOCATION_COLUMNS},
    key=HOLDING,
    partition="fy",
    shared_keys=True,
)
OPTIMAL_ALLOCATIONS = TableSpec(
    "optimal_allocations", LODGED_ALLOCATIONS.columns, key=HOLDING, partition="tax_year"
)
TRADE_LINKS = TableSpec(
    "trade_links",
    {
        "link_id": "bigint",
        "account_id": "bigint",
        "code": "string",
        "sell_trade_id": "bigint",
        "buy_trade_id": "bigint",
        "sell_date": "date",
        "buy_date": "date",
        "load_date": "date",
    },
    key=["link_id"],
)
REALISED_GAINS = TableSpec(
    "realised_gains",
    {
        "account_id": "bigint",
        "code": "string",
        "sell_trade_id": "bigint",
        "buy_trade_id": "bigint",
        "sell_date": "date",
        "buy_date": "date",
        "sell_shares": "bigint",
        "buy_shares": "bigint",
        "sell_price": PRICE,
        "buy_price": PRICE,
        "sell_value": PRICE,
        "buy_value": PRICE,
        "quantity": "bigint",
        "days_held": "int",
        "gain": MONEY,
        "taxable_gain": MONEY,
    },
    key=["sell_trade_id", "buy_trade_id"],
)
# ledger_version is the version of the ledger used to compute the *_before columns.
RESTATEMENTS = TableSpec(
    "restatements",
    {
        "account_id": "bigint",
        "code": "string",
        "fy": "int",
        "matched_before": "bigint",
        "matched_after": "bigint",
        "taxable_before": MONEY,
        "taxable_after": MONEY,
        "taxable_change": MONEY,
        "ledger_version": "int",
    },
    key=[*HOLDING, "fy", "ledger_version"],
    partition="ledger_version",
)

# The one-off tax job overwrites its tables on every run, so they are separate from the persistent tables.
ONE_OFF_REJECTS = TableSpec(
    "one_off_rejects", EXPORT_REJECTS.columns, key=EXPORT_REJECTS.key
)
ONE_OFF_TRADES = TableSpec(
    "one_off_trades",
    {"account_id": "bigint", **EXPORT_FIELDS, "source_file": "string"},
    key=LEDGER_KEY,
)
ONE_OFF_ALLOCATIONS = TableSpec("one_off_allocations", ALLOCATION_COLUMNS, key=HOLDING)

# Tables maintained by the streaming jobs.

POSITIONS = TableSpec(
    "positions",
    {
        "account_id": "bigint",
        "code": "string",
        "trades": "bigint",
        "bought": "bigint",
        "sold": "bigint",
        "position": "bigint",
        "fees_paid": MONEY,
        "last_trade_date": "date",
    },
    key=HOLDING,
)
STREAMED_MOVEMENTS = TableSpec(
    "streamed_movements",
    {
        "account_id": "bigint",
        "code": "string",
        "is_sale": "boolean",
        "date": "date",
        "price": PRICE,
        "note": "bigint",
        "shares": "bigint",
        "bucket": "int",
    },
    key=["account_id", "note"],
    partition="bucket",
)
HOLDING_GAINS = TableSpec(
    "holding_gains",
    {
        "account_id": "bigint",
        "code": "string",
        "fy": "int",
        "sold_shares": "bigint",
        "matched_shares": "bigint",
        "gain": MONEY,
        "taxable_gain": MONEY,
    },
    key=[*HOLDING, "fy"],
)
DAILY_LOADS = TableSpec(
    "daily_loads",
    {
        "load_date": "date",
        "trades": "bigint",
        "files": "bigint",
        "late_trades": "bigint",
        "oldest_trade_date": "date",
    },
    key=["load_date"],
)
CONFIRMATIONS = TableSpec(
    "confirmations",
    {
        "account_id": "bigint",
        "contract_note": "bigint",
        "trade_id": "bigint",
        "entry_id": "bigint",
        "entries": "bigint",
        "confirmed_at": "timestamp",
        "statement_first": "boolean",
    },
    key=LEDGER_KEY,
)

TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
