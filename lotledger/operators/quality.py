"""Data quality checks for database-style constraints, and for errors that such constraints would not catch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.columns import all_matching_labels, first_matching_label
from lotledger.functions.dates import financial_year, swap_day_and_month
from lotledger.functions.trades import is_purchase, is_purchase_or_sale, is_sale, shares
from lotledger.operators.ledger import with_financial_year
from lotledger.operators.ordered import with_lag_and_lead
from lotledger.operators.rows import union_all
from lotledger.operators.skew import join_lookup, join_salted, detect_hot_keys
from lotledger.schemas import BUY, HOLDING, LEDGER_KEY, MAX_LENGTHS, SELL

# Maps (column, rule) to the condition under which a row violates the rule.
ViolationConditions = dict[tuple[str, str], Column]

# Foreign key references, as (table, column) pairs.
ACCOUNT_REFERENCES = [
    (table, "account_id")
    for table in ("trades", "lodged_allocations", "file_loads", "export_files")
]
CODE_REFERENCES = [("trades", "code"), ("lodged_allocations", "code")]
NOTE_REFERENCES = [
    ("lodged_allocations", "sell_note"),
    ("lodged_allocations", "buy_note"),
]


def find_violations(
    df: DataFrame, table: str, keys: Sequence[str], conditions: ViolationConditions
) -> DataFrame:
    """Return one row per input row and violated rule, using a single scan."""
    violations = all_matching_labels(
        {
            f"{column}:{rule}": condition
            for (column, rule), condition in conditions.items()
        }
    )
    return df.select(
        _concat_key(keys).alias("row_key"), F.explode(violations).alias("breach")
    ).select(
        F.lit(table).alias("table_name"),
        "row_key",
        F.substring_index("breach", ":", 1).alias("column_name"),
        F.substring_index("breach", ":", -1).alias("rule"),
    )


def find_schema_violations(
    trades: DataFrame, accounts: DataFrame, listing_rows: DataFrame
) -> DataFrame:
    """Find values that violate maximum-length, non-negative or required-field constraints."""

    def build_length_checks(table: str) -> ViolationConditions:
        return {
            (name, "too_long"): F.length(name) > limit
            for name, limit in MAX_LENGTHS[table].items()
        }

    sign_checks = {
        (name, "negative"): F.col(name) < 0
        for name in ("unit_price", "brokerage_gst", "gst")
    }
    listing_checks = {
        (name, "missing"): F.ifnull(name, F.lit("")) == ""
        for name in ("code", "company")
    }
    listing_checks["market_cap", "negative"] = F.col("market_cap").rlike(r"^-\d+\z")
    listings = listing_rows.filter("line_no > 1")
    return union_all(
        [
            find_violations(
                trades,
                "trades",
                ["trade_id"],
                build_length_checks("trades") | sign_checks,
            ),
            find_violations(
                accounts, "accounts", ["account_id"], build_length_checks("accounts")
            ),
            find_violations(
                listings,
                "listing_rows",
                ["published_on", "line_no"],
                build_length_checks("listing_rows") | listing_checks,
            ),
        ]
    )


def find_orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find references to unknown accounts, codes and contract notes, with row counts per referencing account.

    References are aggregated before the anti-joins, so a value shared by many rows is looked up only once.
    """

    def count_references(
        references: list[tuple[str, str]], key_alias: str
    ) -> DataFrame:
        return union_all(
            tables[table]
            .groupBy(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "account_id",
                F.col(column).alias(key_alias),
            )
            .agg(F.count("*").alias("row_count"))
            .withColumn("missing_value", F.col(key_alias).cast("string"))
            for table, column in references
        )

    orphans = [
        count_references(ACCOUNT_REFERENCES, "account").join(
            tables["accounts"], "account_id", "left_anti"
        ),
        join_lookup(
            count_references(CODE_REFERENCES, "code"),
            tables["companies"].select("code"),
            ["code"],
            "left_anti",
        ),
        count_references(NOTE_REFERENCES, "contract_note").join(
            tables["trades"], LEDGER_KEY, "left_anti"
        ),
    ]
    return union_all(orphans).select(
        "table_name", "column_name", "account_id", "missing_value", "row_count"
    )


def find_duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Find duplicate keys. ``versions`` is the number of distinct rows that share the key."""
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .select(
            F.lit(table).alias("table_name"),
            _concat_key(keys).alias("key_value"),
            "row_count",
            "versions",
        )
    )


def check_trade_arithmetic(trades: DataFrame) -> DataFrame:
    """Validate each trade's side, sign and amounts, returning one row per failed check.

    The tolerance on trade value is one cent, plus $0.00005 per share to allow for a rounded average price. GST must be
    one eleventh of the fee, to within a cent.
    """
    quantity = F.col("quantity")
    findings = all_matching_labels(
        {
            "unknown_side": ~is_purchase_or_sale(),
            "zero_quantity": quantity == 0,
            "wrong_sign": (is_purchase() & (quantity < 0))
            | (is_sale() & (quantity > 0)),
            "no_price": "unit_price <= 0",
            "value_mismatch": "abs(trade_value - quantity * unit_price) > 0.01 + abs(0.00005 * quantity)",
            "gst_mismatch": "abs(11 * gst - brokerage_gst) > 0.11",
            "total_mismatch": "total_value <> trade_value + brokerage_gst",
        }
    )
    return trades.select("trade_id", "account_id", F.explode(findings).alias("finding"))


def reconcile_load_log(file_loads: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile the load log's row counts against the ledger for each account and file."""
    join_keys = ["account_id", "file_name"]
    logged_counts = (
        file_loads.filter("file_name IS NOT NULL")
        .distinct()
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("loads"),
            *(F.sum(name).alias(name) for name in ("rows_read", "rows_inserted")),
        )
    )
    ledger_counts = trades.groupBy(
        "account_id", F.col("source_file").alias("file_name")
    ).agg(F.count("*").alias("ledger_rows"))
    status_conditions = {
        "not_logged": "loads = 0",
        "no_count": "rows_inserted IS NULL",
        "agreed": "ledger_rows = rows_inserted",
        "rows_missing": "ledger_rows < rows_inserted",
        "rows_extra": "ledger_rows > rows_inserted",
    }
    status = first_matching_label(status_conditions)
    return (
        logged_counts.join(ledger_counts, join_keys, "full")
        .fillna(0, ["loads", "ledger_rows"])
        .withColumn("status", status)
    )


def find_missing_years(trades: DataFrame) -> DataFrame:
    """Find financial years with no trades between an account's first and last, and count the sales after each."""
    window = Window.partitionBy("account_id").orderBy("fy")
    return (
        with_financial_year(trades)
        .groupBy("account_id", "fy")
        .agg(F.count_if(is_sale()).alias("sales"))
        .select(
            "account_id",
            F.col("fy").alias("previous_fy"),
            F.lead("fy").over(window).alias("next_fy"),
            F.sum("sales")
            .over(window.rowsBetween(1, Window.unboundedFollowing))
            .alias("later_sales"),
        )
        .filter("next_fy > previous_fy + 1")
        .withColumn(
            "fy", F.explode(F.sequence(F.col("previous_fy") + 1, F.col("next_fy") - 1))
        )
        .select("account_id", "fy", "previous_fy", "next_fy", "later_sales")
    )


def with_proposed_dates(trades: DataFrame) -> DataFrame:
    """Add ``proposed_date`` for trades whose day and month appear to be swapped.

    A date is proposed when the trade date is out of sequence with the account's adjacent contract notes, and the
    swapped date falls between theirs.
    """
    with_adjacent_dates = with_lag_and_lead(
        trades, detect_hot_keys(trades, ["account_id"]), ["contract_note"], "trade_date"
    )
    bounds = (F.col("previous_trade_date"), F.col("next_trade_date"))
    swapped_date = swap_day_and_month("trade_date")
    is_suspect = ~F.col("trade_date").between(*bounds) & swapped_date.between(*bounds)
    return with_adjacent_dates.select(
        *trades.columns, F.when(is_suspect, swapped_date).alias("proposed_date")
    )


def find_swapped_dates(trades: DataFrame) -> DataFrame:
    """Return trades flagged by :func:`with_proposed_dates`, and whether the correction changes their financial year."""
    flagged = with_proposed_dates(
        trades.select(*LEDGER_KEY, "code", "trade_date")
    ).filter("proposed_date IS NOT NULL")
    return flagged.withColumn(
        "changes_year", financial_year("trade_date") != financial_year("proposed_date")
    )


def find_stale_matches(
    mappings: DataFrame,
    gains: DataFrame,
    trades: DataFrame,
    accounts: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Check stored trade mappings and gains against the ledger and reference tables, returning one row per mismatch.

    Each stored row is exploded into a sell leg and a buy leg, so both tables and both sides share a single join with
    the ledger. That join is salted for trades referenced by a very large number of matches.
    """
    match_keys = ["sell_trade_id", "buy_trade_id"]

    def explode_legs(df: DataFrame, table: str, fields: Sequence[str]) -> DataFrame:
        leg_structs = (
            F.struct(
                F.lit(side).alias("side"),
                *(F.col(f"{prefix}_{field}").alias(field) for field in fields),
            )
            for prefix, side in (("sell", SELL), ("buy", BUY))
        )
        return df.select(
            F.lit(table).alias("table_name"),
            *match_keys,
            *HOLDING,
            F.inline(F.array(*leg_structs)),
        )

    mapping_legs = explode_legs(mappings, "trade_mapping", ["trade_id", "date"])
    stored_legs = union_all(
        [
            mapping_legs,
            explode_legs(
                gains,
                "realised_gains",
                ["trade_id", "date", "shares", "price", "value"],
            ),
        ]
    )
    amounts = (
        shares().alias("shares"),
        F.col("unit_price").alias("price"),
        F.abs("trade_value").alias("value"),
    )
    current_trades = trades.select(
        "trade_id", *HOLDING, "side", "trade_date", F.struct(*amounts).alias("amounts")
    )
    joined = join_lookup(
        stored_legs, companies.selectExpr("code", "true AS is_listed"), ["code"], "left"
    )
    registered_accounts = accounts.selectExpr("account_id", "true AS is_registered")
    joined = join_salted(
        joined,
        registered_accounts,
        detect_hot_keys(stored_legs, ["account_id"]),
        "left",
    )
    joined = join_salted(
        joined,
        current_trades,
        detect_hot_keys(stored_legs, ["trade_id"]),
        "left",
        also_on=[*HOLDING, "side"],
    )

    is_mapping = F.col("table_name") == "trade_mapping"
    is_trade_missing = F.isnull("amounts")
    has_changed = F.expr("date <> trade_date") | (
        ~is_mapping & (F.struct("shares", "price", "value") != F.col("amounts"))
    )
    checks = {
        "unknown_account": is_sale() & F.isnull("is_registered"),
        "unknown_code": is_sale() & is_mapping & F.isnull("is_listed"),
        "no_sale": is_sale() & is_trade_missing,
        "sale_changed": is_sale() & has_changed,
        "no_lot": is_purchase() & is_trade_missing,
        "lot_changed": is_purchase() & has_changed,
    }
    return joined.select(
        "table_name",
        *match_keys,
        F.explode(all_matching_labels(checks)).alias("finding"),
        *HOLDING,
    )


def _concat_key(keys: Sequence[str]) -> Column:
    return F.concat_ws("|", *(F.col(name).cast("string") for name in keys))
