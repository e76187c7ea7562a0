"""Build the rows of the annual profit-and-loss reports. Sold quantities and losses are negative."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.columns import sum_or_zero
from lotledger.functions.money import (
    to_money,
    money_sum,
    pro_rata,
    reported_fee,
    share_value,
)
from lotledger.functions.trades import shares
from lotledger.operators.gains import with_gains
from lotledger.operators.matching import match_sales, movements
from lotledger.operators.ordered import Order, descending_date_key, with_row_number
from lotledger.operators.rows import union_all
from lotledger.operators.skew import Groups, detect_hot_keys
from lotledger.rules import TaxRules, TaxYear
from lotledger.schemas import BUY, HOLDING, SELL
from lotledger.storage import materialise

# Labels for the total rows, and the sort order of each line type within a security.
TOTALS = "Totals"
GRAND_TOTALS = "Grand Totals"
GRAND_TOTAL_CODE = "ZZZ_Total"
TYPE_ORDER = {SELL: 0, BUY: 1, TOTALS: 3, GRAND_TOTALS: 4}

QUANTITIES = ["sell_quantity", "buy_quantity", "net_quantity"]
SUMMED_COLUMNS = ["expenses", "gain", "taxable_gain"]
CONTROL_COLUMNS = ["line_type", *(f"total_{name}" for name in SUMMED_COLUMNS)]
REPORT_NUMERIC_COLUMNS = [
    "net_quantity",
    "sell_quantity",
    "buy_quantity",
    "unit_price",
    "amount",
    "contract_note",
    "sell_note",
    "days_held",
    "gain",
    "expenses",
    "taxable_gain",
    "total_expenses",
    "total_gain",
    "total_taxable_gain",
]


def build_report_movements(trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Build movements with each trade's ``fee`` and the ``traded`` share count used to prorate it."""
    return movements(trades, fee=reported_fee(rules), traded=shares())


def build_year_lines(trades: DataFrame, year: TaxYear, rules: TaxRules) -> DataFrame:
    """Build the detail lines for one tax year, replaying all earlier sales to determine the remaining lots."""
    movements_df = build_report_movements(
        trades.filter(F.col("trade_date") <= year.last_day), rules
    )
    return build_detail_lines(
        movements_df,
        match_sales(movements_df, rules=rules, sold_on=year.covers),
        year,
        rules,
    )


def build_detail_lines(
    movements_df: DataFrame, matches: DataFrame, year: TaxYear, rules: TaxRules
) -> DataFrame:
    """Build one line for each sale in the tax year and one for each of those sales' ``matches``."""
    sales = sale_lines(movements_df.filter(F.col("is_sale") & year.covers("date")))
    return sales.unionByName(lot_lines(matches, rules))


def sale_lines(sales: DataFrame) -> DataFrame:
    """Return one line per sale, with its full fee and zero gain."""
    return sales.select(
        *HOLDING,
        F.col("note").alias("sell_note"),
        F.lit(SELL).alias("line_type"),
        F.col("date").alias("line_date"),
        F.col("note").alias("contract_note"),
        (-F.col("shares")).alias("quantity"),
        F.col("price").alias("unit_price"),
        share_value(-F.col("shares"), "price").alias("amount"),
        F.lit(0).alias("days_held"),
        to_money(F.lit(0)).alias("gain"),
        to_money("fee").alias("expenses"),
        to_money(F.lit(0)).alias("taxable_gain"),
    )


def lot_lines(matches: DataFrame, rules: TaxRules) -> DataFrame:
    """Return one line per match, with its gain and prorated purchase fee.

    ``sell_note`` distinguishes otherwise identical lines.
    """
    return with_gains(matches, rules).select(
        *HOLDING,
        "sell_note",
        F.lit(BUY).alias("line_type"),
        F.col("buy_date").alias("line_date"),
        F.col("buy_note").alias("contract_note"),
        "quantity",
        F.col("buy_price").alias("unit_price"),
        share_value("quantity", "buy_price").alias("amount"),
        "days_held",
        "gain",
        pro_rata("buy_fee", "quantity", "buy_traded").alias("expenses"),
        "taxable_gain",
    )


def totals_by_side(lines: DataFrame) -> DataFrame:
    """Aggregate each holding's sale lines and lot lines separately."""
    return lines.groupBy(*HOLDING, "line_type").agg(
        F.sum("quantity").alias("quantity"),
        *(
            money_sum(name).alias(name)
            for name in ("amount", "gain", "expenses", "taxable_gain")
        ),
    )


def totals_by_security(lines: DataFrame) -> DataFrame:
    """Aggregate lines by holding. A negative ``net_quantity`` gives the number of unmatched shares."""
    return lines.groupBy(HOLDING).agg(
        F.min("line_date").alias("first_date"),
        sum_or_zero(_quantity_for_line_type(SELL)).alias("sell_quantity"),
        sum_or_zero(_quantity_for_line_type(BUY)).alias("buy_quantity"),
        F.sum("quantity").alias("net_quantity"),
        *(money_sum(name).alias(f"total_{name}") for name in SUMMED_COLUMNS),
    )


def totals_by_account(security_totals: DataFrame) -> DataFrame:
    """Roll up the output of :func:`totals_by_security` by account."""
    return security_totals.groupBy("account_id").agg(
        F.count("*").alias("securities"), *_total_aggregations()
    )


def report_rows(lines: DataFrame) -> DataFrame:
    """Combine detail lines, security totals and account grand totals, ordered by :func:`sort_and_index_rows`."""
    lines = materialise(lines)
    is_grand_total = F.isnull("code")
    totals = (
        totals_by_security(lines)
        .groupingSets([HOLDING, ["account_id"]], *HOLDING)
        .agg(*_total_aggregations())
        .withColumns(
            {
                name: F.when(is_grand_total, F.col(f"total_{name}"))
                for name in SUMMED_COLUMNS
            }
        )
        .withColumn("line_type", F.when(is_grand_total, GRAND_TOTALS).otherwise(TOTALS))
        .fillna({"code": GRAND_TOTAL_CODE})
    )
    details = lines.withColumns(
        {
            "sell_quantity": _quantity_for_line_type(SELL),
            "buy_quantity": _quantity_for_line_type(BUY),
        }
    )
    type_order = F.create_map(
        *(F.lit(item) for pair in TYPE_ORDER.items() for item in pair)
    )[F.col("line_type")]
    report = union_all(
        [details, totals.withColumnRenamed("first_date", "line_date")]
    ).select(
        *HOLDING,
        "line_date",
        "line_type",
        type_order.alias("type_order"),
        *(F.zeroifnull(name).alias(name) for name in REPORT_NUMERIC_COLUMNS),
    )
    order_by = [
        "code",
        "type_order",
        descending_date_key("line_date"),
        "contract_note",
        "sell_note",
    ]
    return sort_and_index_rows(report, detect_hot_keys(lines, ["account_id"]), order_by)


def drop_grand_totals(report: DataFrame) -> DataFrame:
    """Drop the grand totals from :func:`report_rows`, decrementing later row indexes to avoid another sort."""
    follows_grand_total = (F.col("code") > GRAND_TOTAL_CODE).cast("int")
    filtered_df = report.filter(F.col("line_type") != GRAND_TOTALS)
    return filtered_df.withColumn("row_index", F.col("row_index") - follows_grand_total)


def select_total_rows(report: DataFrame) -> DataFrame:
    """Select the totals and grand totals from :func:`report_rows`, without the detail-only columns."""
    return report.filter(F.col("line_type").isin(TOTALS, GRAND_TOTALS)).select(
        *HOLDING,
        "line_type",
        "line_date",
        *QUANTITIES,
        *(f"total_{name}" for name in SUMMED_COLUMNS),
    )


def compute_control_totals(written_reports: DataFrame) -> DataFrame:
    """Count rows and sum security totals per account and ``file_name``, using the reports' ``CONTROL_COLUMNS``."""
    type_col = F.col("line_type")
    count_types = {"sale_lines": SELL, "lot_lines": BUY, "securities": TOTALS}
    return written_reports.groupBy("account_id", "file_name").agg(
        F.count("*").alias("report_rows"),
        *(
            F.count_if(type_col == line_type).alias(name)
            for name, line_type in count_types.items()
        ),
        *(
            money_sum(F.when(type_col == TOTALS, F.col(f"total_{name}"))).alias(
                f"total_{name}"
            )
            for name in SUMMED_COLUMNS
        ),
    )


def sort_and_index_rows(
    df: DataFrame, account_groups: Groups, order_by: Order
) -> DataFrame:
    """Add a zero-based ``row_index`` within each account, and sort by account and that index.

    Range partitioning by account lets both steps share one shuffle. A hot account is numbered in blocks and sorted
    afterwards, so it spans consecutive partitions instead of being processed by a single task.
    """
    sort_keys = ["account_id", "row_index"]
    columns = [*sort_keys, *(name for name in df.columns if name not in sort_keys)]
    if account_groups.hot is None:
        df = df.repartitionByRange("account_id")
    indexed_df = with_row_number(
        df, account_groups, order_by, "row_index", start=0
    ).select(columns)
    return (
        indexed_df.sortWithinPartitions(sort_keys)
        if account_groups.hot is None
        else indexed_df.orderBy(sort_keys)
    )


def _total_aggregations() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        *(F.sum(name).alias(name) for name in QUANTITIES),
        *(money_sum(f"total_{name}").alias(f"total_{name}") for name in SUMMED_COLUMNS),
    ]


def _quantity_for_line_type(line_type: str) -> Column:
    return F.when(F.col("line_type") == line_type, F.col("quantity"))
