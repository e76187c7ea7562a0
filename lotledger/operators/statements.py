"""Cash statement operators: parse trades from free text, summarise cash flow, and reconcile with the ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import parsing
from lotledger.functions.columns import first_matching_label
from lotledger.functions.money import to_money, money_sum
from lotledger.functions.trades import is_sale, shares
from lotledger.operators.rows import with_pushdown_barrier, first_per_key
from lotledger.operators.skew import join_salted, detect_hot_keys
from lotledger.schemas import (
    BUY,
    FEE,
    LEDGER_KEY,
    PRICE,
    SELL,
    STATEMENT_FIELDS,
    STATEMENT_REJECTS,
    STATEMENT_TRADES,
)

# A trade reference is this prefix followed by the contract note number.
TRADE_PREFIX = "C"

# Token positions in a trade's details, which have the format "B 100 ABC @ 1.25".
SIDE_WORD = 0
QUANTITY_WORD = 1
CODE_WORD = 2
PRICE_WORD = 4


def is_trade_entry() -> Column:
    """Return whether an entry's reference has the trade prefix."""
    return F.trim("reference").startswith(TRADE_PREFIX)


def extract_contract_note() -> Column:
    """Extract the contract note number from an entry's reference, or null if it has none."""
    return F.when(
        is_trade_entry(), parsing.parse_digits(F.substr(F.trim("reference"), F.lit(2)))
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse entries that have a trade reference, or no reference, into signed trades.

    ``reason`` holds the rejection reason and is null for valid entries. The trade value is the credit or debit
    amount, falling back to quantity times price if that cannot be parsed.
    """
    missing_reference = F.isnull(parsing.blank_to_null("reference"))
    side = F.get("words", SIDE_WORD)
    parsed_df = (
        entries.filter(is_trade_entry() | missing_reference)
        .withColumns(
            {
                "words": F.regexp_extract_all("details", F.lit(r"[^ \t]+"), 0),
                "date_parts": parsing.date_parts(
                    F.trim("entry_date"), parsing.DAY_FIRST_DIGITS
                ),
            }
        )
        .withColumns(
            {
                "contract_note": extract_contract_note(),
                "trade_date": parsing.date_from_parts("date_parts"),
                "side": F.when(side == "B", BUY).when(side == "S", SELL),
                "code": F.get("words", CODE_WORD),
                "quantity": parsing.parse_digits(F.get("words", QUANTITY_WORD)),
                "unit_price": parsing.parse_decimal(F.get("words", PRICE_WORD), PRICE),
            }
        )
    )
    rejection_reason = first_matching_label(
        {
            "no_reference": missing_reference,
            "bad_note": F.isnull("contract_note"),
            "short_details": F.isnull(F.get("words", PRICE_WORD)),
            "bad_side": F.isnull("side"),
            "bad_number": "quantity IS NULL OR quantity = 0 OR unit_price IS NULL",
            "bad_date": F.isnull("trade_date"),
        }
    )
    cash_amount = parsing.parse_decimal(
        F.trim(F.when(is_sale(), F.col("credit")).otherwise(F.col("debit"))), PRICE
    )
    trades = parsed_df.withColumn(
        "trade_value",
        F.coalesce(cash_amount, F.expr("quantity * unit_price").try_cast(PRICE)),
    )
    signed_cols = {
        name: F.when(is_sale(), -F.col(name)).otherwise(F.col(name))
        for name in ("quantity", "trade_value")
    }
    validated_df = trades.withColumns({"reason": rejection_reason, **signed_cols})
    return with_pushdown_barrier(
        validated_df.select(*STATEMENT_TRADES.columns, "reason", "reference", "details")
    )


def statement_trades(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid trades by account and contract note, keeping the first entry."""
    valid_df = parsed_df.filter("reason IS NULL").select(*STATEMENT_TRADES.columns)
    return first_per_key(valid_df, LEDGER_KEY, ["entry_id"])


def get_rejected_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the entries to quarantine, deduplicated across repeated deliveries."""
    return (
        parsed_df.filter("reason IS NOT NULL")
        .select(*STATEMENT_REJECTS.columns)
        .distinct()
    )


def to_ledger_trades(trades: DataFrame) -> DataFrame:
    """Add the ledger's fee and total columns to statement trades. Fees are zero, as statements do not itemise them."""
    zero_fee = F.lit(0).cast(FEE)
    return trades.withColumns(
        {
            "brokerage_gst": zero_fee,
            "gst": zero_fee,
            "total_value": F.col("trade_value"),
        }
    )


def reconcile_with_ledger(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile statement trades with the ledger by account and contract note.

    A ledger-only trade is reported only if it falls within the period covered by its account's statements.
    """

    def select_comparison_columns(
        trades: DataFrame, prefix: str, amount_col: str
    ) -> DataFrame:
        return trades.select(
            *LEDGER_KEY,
            F.struct("code", "side", shares().alias("shares"), "unit_price").alias(
                f"{prefix}_terms"
            ),
            F.col("trade_date").alias(f"{prefix}_date"),
            F.abs(amount_col).alias(f"{prefix}_amount"),
        )

    trade_date = F.col("trade_date")
    periods = statement.groupBy("account_id").agg(
        F.min(trade_date).alias("since"), F.max(trade_date).alias("until")
    )
    ledger_trades = join_salted(
        select_comparison_columns(ledger, "ledger", "total_value"),
        periods,
        detect_hot_keys(ledger, ["account_id"]),
    )
    status_conditions = {
        "statement_only": "ledger_date IS NULL",
        "ledger_only": "statement_date IS NULL",
        "terms_differ": "statement_terms <> ledger_terms",
        "date_differs": "statement_date <> ledger_date",
        "amount_differs": "statement_amount <> ledger_amount",
        "agreed": "true",
    }
    return (
        select_comparison_columns(statement, "statement", "trade_value")
        .join(ledger_trades, LEDGER_KEY, "full")
        .filter("statement_date IS NOT NULL OR ledger_date BETWEEN since AND until")
        .withColumn("status", first_matching_label(status_conditions))
        .select(
            *LEDGER_KEY,
            "status",
            "statement_date",
            "ledger_date",
            "statement_amount",
            "ledger_amount",
        )
    )


def cash_flow_by_month(entries: DataFrame) -> DataFrame:
    """Compute each account's monthly net cash flow from trade and non-trade entries, with a running total.

    A later statement may repeat an entry under a new id, so entries are deduplicated by content.
    """

    def parse_amount(name: str) -> Column:
        return F.coalesce(
            parsing.parse_decimal(name, "decimal(17,5)", max_digits=11), F.lit(0)
        )

    net = F.col("net")
    is_trade = F.coalesce(is_trade_entry(), F.lit(False))
    cash_flows = with_pushdown_barrier(
        entries.select(
            "account_id",
            *(parsing.blank_to_null(name).alias(name) for name in STATEMENT_FIELDS),
        )
        .distinct()
        .withColumn(
            "date_parts", parsing.date_parts("entry_date", parsing.DAY_FIRST_DIGITS)
        )
        .select(
            "account_id",
            F.trunc(parsing.date_from_parts("date_parts"), "month").alias(
                "month_start"
            ),
            is_trade.alias("from_trade"),
            (parse_amount("credit") - parse_amount("debit")).alias("net"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    return (
        cash_flows.filter("month_start IS NOT NULL")
        .groupBy("account_id", "month_start")
        .agg(
            F.count("*").alias("entries"),
            money_sum(F.when(F.col("from_trade"), net)).alias("trade_net"),
            money_sum(F.when(~F.col("from_trade"), net)).alias("other_net"),
        )
        .withColumn(
            "running_net",
            to_money(
                F.sum(F.col("trade_net") + F.col("other_net")).over(account_window)
            ),
        )
    )
