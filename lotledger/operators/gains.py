"""Compute gains on matched sales and aggregate them by year, security and industry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.columns import sum_or_zero
from lotledger.functions.dates import financial_year
from lotledger.functions.money import (
    is_discounted,
    to_money,
    money_sum,
    pro_rata,
    taxable,
    share_value,
)
from lotledger.operators.matching import (
    Method,
    match_sales,
    match_sales_by_each,
    movements,
)
from lotledger.operators.rows import union_all
from lotledger.operators.skew import Groups, join_lookup
from lotledger.rules import TaxRules
from lotledger.schemas import HOLDING, UNKNOWN_INDUSTRY

# Leaves enough precision headroom for decimal multiplication to stay exact.
WIDE_MONEY_TYPE = "decimal(32,6)"


def with_gains(matches: DataFrame, rules: TaxRules) -> DataFrame:
    """Add the sale's ``fy``, ``days_held``, ``gain`` and ``taxable_gain`` to each lot match. Fees are excluded."""
    return matches.withColumns(
        {
            "fy": financial_year("sell_date"),
            "days_held": F.datediff("sell_date", "buy_date"),
            "gain": share_value("quantity", F.col("sell_price") - F.col("buy_price")),
        }
    ).withColumn("taxable_gain", taxable("gain", "days_held", rules))


def matched_gains(
    moves: DataFrame, rules: TaxRules, by_holding: Groups | None = None
) -> DataFrame:
    """Match all sales to lots, highest cost first, and compute the gain on each match."""
    return with_gains(match_sales(moves, rules=rules, holdings=by_holding), rules)


def with_sale_rows(gains: DataFrame, moves: DataFrame) -> DataFrame:
    """Union matched gains with one row per sale in ``moves``. Only the sale rows populate ``sold`` and ``proceeds``.

    This lets an aggregation count each sale once and retain unmatched sales without a join.
    """
    sales = moves.filter("is_sale").select(
        *HOLDING,
        F.col("note").alias("sell_note"),
        F.col("date").alias("sell_date"),
        financial_year("date").alias("fy"),
        F.col("shares").alias("sold"),
        share_value("shares", "price").alias("proceeds"),
    )
    return union_all([gains, sales])


def holding_year_gains(
    moves: DataFrame, rules: TaxRules, by_holding: Groups | None = None
) -> DataFrame:
    """Aggregate sold shares, matched shares, gain and taxable gain for each holding and financial year with a sale."""
    return (
        with_sale_rows(matched_gains(moves, rules, by_holding), moves)
        .groupBy(*HOLDING, "fy")
        .agg(
            F.sum("sold").alias("sold_shares"),
            sum_or_zero("quantity").alias("matched_shares"),
            money_sum("gain").alias("gain"),
            money_sum("taxable_gain").alias("taxable_gain"),
        )
    )


def find_restated_gains(totals_before: DataFrame, gains_after: DataFrame) -> DataFrame:
    """Find :func:`holding_year_gains` rows whose matched shares or taxable gain differ in ``gains_after``."""
    join_keys = [*HOLDING, "fy"]
    totals_after = gains_after.groupBy(join_keys).agg(
        F.sum("quantity").alias("matched"), F.sum("taxable_gain").alias("taxable")
    )
    return (
        totals_before.join(totals_after, join_keys, "left")
        .select(
            *join_keys,
            F.col("matched_shares").alias("matched_before"),
            F.zeroifnull("matched").alias("matched_after"),
            F.col("taxable_gain").alias("taxable_before"),
            to_money(F.zeroifnull("taxable")).alias("taxable_after"),
        )
        .filter("matched_before <> matched_after OR taxable_before <> taxable_after")
        .withColumn(
            "taxable_change", to_money(F.col("taxable_after") - F.col("taxable_before"))
        )
    )


def yearly_schedule(trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Aggregate proceeds, cost, discounted gains, other gains and losses per account and financial year."""
    moves = movements(trades)
    gain = F.col("gain")
    discounted = is_discounted("gain", "days_held", rules)
    return (
        with_sale_rows(matched_gains(moves, rules), moves)
        .groupBy("account_id", "fy")
        .agg(
            F.count("sold").alias("sales"),
            money_sum("proceeds").alias("proceeds"),
            money_sum(share_value("quantity", "buy_price")).alias("cost"),
            (F.sum("sold") - sum_or_zero("quantity")).alias("unmatched_shares"),
            money_sum(F.when(discounted, gain)).alias("discounted_gains"),
            money_sum(F.when(~discounted & (gain > 0), gain)).alias("other_gains"),
            money_sum(F.when(gain < 0, gain)).alias("losses"),
            money_sum("taxable_gain").alias("taxable_gain"),
        )
    )


def schedule_by_group(schedule: DataFrame, account_groups: DataFrame) -> DataFrame:
    """Roll up :func:`yearly_schedule` by ``group_id``, falling back to ``account_id`` for ungrouped accounts."""
    amount_cols = (
        "proceeds",
        "cost",
        "discounted_gains",
        "other_gains",
        "losses",
        "taxable_gain",
    )
    return (
        schedule.join(account_groups, "account_id", "left")
        .groupBy(F.coalesce("group_id", "account_id").alias("group_id"), "fy")
        .agg(
            F.count("*").alias("accounts"),
            *(money_sum(name).alias(name) for name in amount_cols),
        )
    )


def gains_after_fees(trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Compute yearly gains net of brokerage, allocating purchase and sale fees pro rata to each match.

    Halving a net gain raises its scale from six to seven, so the discount is applied to the sum and rounded once.
    """
    discounted = is_discounted("net_gain", "days_held", rules)
    non_discount_sum, discount_sum = (
        sum_or_zero(F.when(cond, F.col("net_gain")))
        for cond in (~discounted, discounted)
    )
    net_taxable = (
        non_discount_sum.cast(WIDE_MONEY_TYPE)
        + discount_sum.cast(WIDE_MONEY_TYPE) * rules.taxed_part
    )
    return (
        matched_gains(movements(trades, fee="brokerage_gst"), rules)
        .withColumn("buy_fees", pro_rata("buy_fee", "quantity", "buy_shares"))
        .withColumn("sell_fees", pro_rata("sell_fee", "quantity", "sell_shares"))
        .withColumn("net_gain", F.expr("gain - buy_fees - sell_fees"))
        .groupBy("account_id", "fy")
        .agg(
            money_sum("gain").alias("gross_gain"),
            *(
                money_sum(name).alias(name)
                for name in ("buy_fees", "sell_fees", "net_gain")
            ),
            to_money(net_taxable).alias("net_taxable_gain"),
        )
    )


def carry_losses_forward(yearly_gains: DataFrame) -> DataFrame:
    """Offset each account's yearly ``taxable_gain`` by unused losses from earlier years, filling in missing years.

    The cumulative taxed amount is the high-water mark of the running total, and the loss carried forward is the
    difference between the two. Each account has one row per year, so window partitions stay small.
    """
    year_window = Window.partitionBy("account_id").orderBy("fy")
    gap_filled = yearly_gains.withColumn(
        "until", F.coalesce(F.lead("fy").over(year_window) - 1, "fy")
    ).select(
        "account_id",
        "taxable_gain",
        F.posexplode(F.sequence("fy", "until")).alias("gap", "fy"),
    )
    return (
        gap_filled.withColumn(
            "taxable_gain",
            to_money(F.when(F.col("gap") == 0, F.col("taxable_gain")).otherwise(0)),
        )
        .withColumn("total", F.sum("taxable_gain").over(year_window))
        .withColumn("taxed", F.greatest(F.max("total").over(year_window), F.lit(0)))
        .withColumn("carried_forward", to_money(F.col("taxed") - F.col("total")))
        .select(
            "account_id",
            "fy",
            "taxable_gain",
            to_money(F.lag("carried_forward", default=0).over(year_window)).alias(
                "brought_forward"
            ),
            to_money(
                F.col("taxed") - F.lag("taxed", default=0).over(year_window)
            ).alias("net_taxable"),
            "carried_forward",
        )
    )


def boundary_sales(trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Return sales on 30 June or 1 July, with their financial year and the adjacent year that also reports them."""

    def is_fy_boundary(date_col: str) -> Column:
        return (100 * F.month(date_col) + F.dayofmonth(date_col)).isin(630, 701)

    moves = movements(trades)
    gains = with_gains(match_sales(moves, rules=rules, sold_on=is_fy_boundary), rules)
    return (
        with_sale_rows(gains, moves.filter(is_fy_boundary("date")))
        .withColumn(
            "also_in_fy",
            F.col("fy") + F.when(F.month("sell_date") == 6, 1).otherwise(-1),
        )
        .groupBy(*HOLDING, "sell_note", "sell_date", "fy", "also_in_fy")
        .agg(
            *(
                money_sum(name).alias(name)
                for name in ("proceeds", "gain", "taxable_gain")
            )
        )
    )


def gains_by_industry(gains: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate matched gains by financial year and industry group, with a total row for each year."""
    sum_exprs = [money_sum(name).alias(name) for name in ("gain", "taxable_gain")]
    holding_totals = gains.groupBy("fy", *HOLDING).agg(*sum_exprs)
    return (
        join_lookup(
            holding_totals, companies.select("code", "industry_group"), ["code"], "left"
        )
        .fillna({"industry_group": UNKNOWN_INDUSTRY})
        .groupingSets([["fy", "industry_group"], ["fy"]], "fy", "industry_group")
        .agg(
            (F.grouping("industry_group") == 1).alias("is_total"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct("code").alias("securities"),
            *sum_exprs,
        )
        .fillna({"industry_group": "All"})
    )


def rank_gains_and_losses(gains: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` securities by taxable gain, and by loss, per account and financial year.

    Spark applies the rank limit within each task before the window shuffle.
    """
    rank_window = Window.partitionBy("account_id", "fy", "direction").orderBy(
        F.abs("taxable_gain").desc(), "code"
    )
    return (
        gains.groupBy(*HOLDING, "fy")
        .agg(money_sum("taxable_gain").alias("taxable_gain"))
        .filter("taxable_gain <> 0")
        .withColumn(
            "direction", F.when(F.col("taxable_gain") > 0, "gain").otherwise("loss")
        )
        .select(
            "account_id",
            "fy",
            "direction",
            F.row_number().over(rank_window).alias("place"),
            "code",
            "taxable_gain",
        )
        .filter(F.col("place") <= top_n)
    )


def gains_by_method(
    trades: DataFrame, methods: Sequence[Method], rules: TaxRules
) -> DataFrame:
    """Compute each account's yearly gains per matching method, ranking methods by ascending taxable gain."""
    return (
        with_gains(match_sales_by_each(movements(trades), methods, rules), rules)
        .groupBy("account_id", "fy", "method")
        .agg(
            F.sum("quantity").alias("matched_shares"),
            money_sum("gain").alias("gain"),
            money_sum("taxable_gain").alias("taxable_gain"),
        )
        .withColumn(
            "method_rank",
            F.rank().over(
                Window.partitionBy("account_id", "fy").orderBy("taxable_gain")
            ),
        )
    )


def saving_by_holding(gains: DataFrame, standard: Method, best: Method) -> DataFrame:
    """Compute each holding's reduction in taxable gain under ``best``, given matched gains for both methods."""
    is_standard = F.col("method") == standard.name
    taxable_gain = F.col("taxable_gain")
    return (
        gains.groupBy(HOLDING)
        .agg(
            F.sum(F.when(is_standard, F.col("quantity"))).alias("matched_shares"),
            money_sum(F.when(is_standard, taxable_gain)).alias("standard_taxable"),
            money_sum(F.when(F.col("method") == best.name, taxable_gain)).alias(
                "best_taxable"
            ),
        )
        .withColumn(
            "saving", to_money(F.col("standard_taxable") - F.col("best_taxable"))
        )
    )
