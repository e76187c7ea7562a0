"""Tax planning and review: unrealised gains, discount eligibility, tax-loss harvesting and wash sales."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import financial_year
from lotledger.functions.money import (
    discount_amount,
    to_money,
    money_sum,
    taxable,
    share_value,
)
from lotledger.operators.gains import matched_gains, with_gains
from lotledger.operators.matching import allocate, is_open, movements
from lotledger.operators.ordered import with_running_sums
from lotledger.operators.prices import get_latest_prices
from lotledger.operators.skew import join_lookup, join_salted, detect_hot_keys
from lotledger.rules import TaxRules
from lotledger.schemas import HOLDING
from lotledger.storage import materialise


def value_open_holdings(trades: DataFrame, as_of: date, rules: TaxRules) -> DataFrame:
    """Value each open holding at its latest price and compute the taxable gain if sold in full on ``as_of``."""
    return (
        _open_lots_as_of(trades, as_of, rules)
        .groupBy(HOLDING)
        .agg(
            F.sum("remaining").alias("shares"),
            money_sum(share_value("remaining", "buy_price")).alias("cost"),
            F.max("mark_price").alias("mark_price"),
            to_money(F.sum(share_value("remaining", "mark_price"))).alias(
                "market_value"
            ),
            to_money(F.sum("paper_gain")).alias("unrealised_gain"),
            to_money(
                F.sum(
                    taxable("paper_gain", F.datediff(F.lit(as_of), "buy_date"), rules)
                )
            ).alias("taxable_if_sold"),
        )
    )


def find_lots_nearing_discount(
    trades: DataFrame, as_of: date, within_days: int, rules: TaxRules
) -> DataFrame:
    """Find profitable open lots that become discount-eligible within ``within_days``, and the taxable gain saved."""
    return (
        _open_lots_as_of(trades, as_of, rules)
        .withColumn(
            "discount_date", F.date_add("buy_date", rules.discount_after_days + 1)
        )
        .withColumn("days_to_wait", F.datediff("discount_date", F.lit(as_of)))
        .filter(
            F.col("days_to_wait").between(1, within_days)
            & (F.col("buy_price") < F.col("mark_price"))
        )
        .select(
            *HOLDING,
            "buy_note",
            "buy_date",
            "discount_date",
            "days_to_wait",
            "remaining",
            "mark_price",
            discount_amount("paper_gain", rules).alias("taxable_saving"),
        )
    )


def find_losses_to_harvest(
    trades: DataFrame, as_of: date, rules: TaxRules
) -> DataFrame:
    """Select the fewest open lots, largest loss first, to sell to offset each account's year-to-date taxable gain."""
    trades = trades.filter(F.col("trade_date") <= as_of)
    allocations = materialise(
        with_gains(allocate(movements(trades), rules=rules), rules)
        .filter(is_open() | (F.col("fy") == financial_year(F.lit(as_of))))
        .select(
            *HOLDING,
            "sell_note",
            "buy_note",
            "buy_date",
            "buy_price",
            "quantity",
            "taxable_gain",
        )
    )
    year_gains = (
        allocations.filter(~is_open())
        .groupBy("account_id")
        .agg(money_sum("taxable_gain").alias("year_gain"))
    )
    loss_lots = (
        _mark_lots_to_market(allocations, trades)
        .filter("buy_price > mark_price")
        .withColumn("loss", -F.col("paper_gain"))
    )

    by_account = detect_hot_keys(allocations, ["account_id"])
    candidates = join_salted(loss_lots, year_gains.filter("year_gain > 0"), by_account)
    return (
        with_running_sums(
            candidates,
            by_account,
            ["paper_gain", "buy_note"],
            pick_rank=F.lit(1),
            running_loss="loss",
        )
        .filter("running_loss - loss < year_gain")
        .select(
            "account_id",
            F.col("pick_rank").cast("int"),
            "code",
            "buy_note",
            "remaining",
            "mark_price",
            "loss",
            "running_loss",
            "year_gain",
        )
    )


def find_missed_discounts(
    trades: DataFrame, within_days: int, rules: TaxRules
) -> DataFrame:
    """Find sales that missed the discount by at most ``within_days``, with the resulting extra taxable gain."""
    required_days = rules.discount_after_days + 1
    return (
        matched_gains(movements(trades), rules)
        .filter(
            F.col("days_held").between(required_days - within_days, required_days - 1)
            & (F.col("gain") > 0)
        )
        .groupBy(*HOLDING, "sell_note", "sell_date")
        .agg(
            F.count("*").alias("lots"),
            F.sum("quantity").alias("shares"),
            discount_amount(F.sum("gain"), rules).alias("extra_taxable"),
            (required_days - F.min("days_held")).alias("days_short"),
        )
    )


def find_wash_sales(trades: DataFrame, within_days: int, rules: TaxRules) -> DataFrame:
    """Find sales at a loss followed by a repurchase of the same security within ``within_days``.

    A forward-looking range window over daily purchase totals avoids a range join between sales and purchases.
    """
    moves = movements(trades).filter("shares > 0")
    by_holding = detect_hot_keys(moves, HOLDING)
    loss_sales = (
        matched_gains(moves, rules, by_holding)
        .groupBy(*HOLDING, "sell_note", "sell_date", F.col("sell_shares").alias("sold"))
        .agg(money_sum("gain").alias("gain"))
        .filter("gain < 0")
    )
    bought = F.when(~F.col("is_sale"), F.col("shares"))
    lookahead_window = (
        Window.partitionBy(HOLDING)
        .orderBy(F.unix_date("date"))
        .rangeBetween(1, within_days)
    )
    repurchase_cols = {
        "repurchases": F.sum("purchases").over(lookahead_window),
        "repurchased_shares": F.sum("bought").over(lookahead_window),
        "first_repurchase": F.min(F.when(F.col("purchases") > 0, F.col("date"))).over(
            lookahead_window
        ),
    }
    repurchases = (
        moves.groupBy(*HOLDING, "date")
        .agg(
            F.count(bought).alias("purchases"),
            F.sum(bought).alias("bought"),
            F.max("is_sale").alias("has_sale"),
        )
        .withColumns(repurchase_cols)
        .filter("has_sale AND repurchases > 0")
        .select(*HOLDING, F.col("date").alias("sell_date"), *repurchase_cols)
    )
    return join_salted(
        loss_sales, repurchases, by_holding, also_on=["sell_date"]
    ).select(*loss_sales.columns, *repurchase_cols)


def _open_lots_as_of(trades: DataFrame, as_of: date, rules: TaxRules) -> DataFrame:
    trades = trades.filter(F.col("trade_date") <= as_of)
    return _mark_lots_to_market(allocate(movements(trades), rules=rules), trades)


def _mark_lots_to_market(allocations: DataFrame, trades: DataFrame) -> DataFrame:
    """Return open lots with ``mark_price`` and ``paper_gain``. Both are null if the security has no price."""
    lots = allocations.filter(is_open()).selectExpr(
        *HOLDING, "buy_note", "buy_date", "buy_price", "quantity AS remaining"
    )
    return join_lookup(lots, get_latest_prices(trades), ["code"], "left").withColumn(
        "paper_gain", share_value("remaining", F.col("mark_price") - F.col("buy_price"))
    )
