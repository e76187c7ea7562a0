"""Purchase lot operators: remaining balances, candidate lots for a sale, and sale shortfalls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.columns import sum_or_zero
from lotledger.functions.dates import financial_year, year_end
from lotledger.functions.money import money_sum, taxable, share_value
from lotledger.operators.matching import allocate, is_open, is_unmatched, movements
from lotledger.operators.matching.methods import lots_by_cost
from lotledger.operators.ordered import sort_key, with_row_number
from lotledger.operators.rows import union_all
from lotledger.operators.skew import Groups, join_salted, detect_hot_keys
from lotledger.rules import TaxRules, TaxYear
from lotledger.schemas import ALLOCATION_COLUMNS, HOLDING


def to_allocations(matches: DataFrame) -> DataFrame:
    """Project matches onto the schema used to store and lodge allocations."""
    return matches.select(*ALLOCATION_COLUMNS)


def filter_movements_for_year(moves: DataFrame, year: TaxYear) -> DataFrame:
    """Return a tax year's sales and all purchases up to its last day, ignoring sales in other years."""
    return moves.filter(
        (F.col("date") <= year.last_day) & (~F.col("is_sale") | year.covers("date"))
    )


def compute_yearly_checksums(moves: DataFrame) -> DataFrame:
    """Compute each financial year's ``sales`` count and a ``checksum`` of its movements for change detection."""
    checksum = F.sum(F.xxhash64(*moves.columns).cast("decimal(28,0)"))
    return moves.groupBy(financial_year("date").alias("fy")).agg(
        F.count_if("is_sale").alias("sales"), checksum.alias("checksum")
    )


def sum_consumed_by_lot(allocations: DataFrame) -> DataFrame:
    """Sum the shares ``consumed`` from each lot referenced by the allocations."""
    return allocations.groupBy(*HOLDING, "buy_note").agg(
        F.abs(F.sum("quantity")).alias("consumed")
    )


def compute_lot_balances(moves: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the lots still open after the allocations, with their ``consumed`` and ``remaining`` shares."""
    consumed = sum_consumed_by_lot(allocations).withColumnRenamed("buy_note", "note")
    return (
        moves.filter("NOT is_sale")
        .join(consumed, [*HOLDING, "note"], "left")
        .fillna({"consumed": 0})
        .withColumn("remaining", F.col("shares") - F.col("consumed"))
        .filter("remaining > 0")
    )


def deduct_allocations(moves: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the movements with each purchase reduced to its unallocated shares."""
    lots = (
        compute_lot_balances(moves, allocations)
        .withColumn("shares", F.col("remaining"))
        .select(moves.columns)
    )
    return lots.unionByName(moves.filter("is_sale"))


def deduct_earlier_sales(
    moves: DataFrame, year: TaxYear, rules: TaxRules, holdings: Groups
) -> DataFrame:
    """Return a tax year's movements plus the lot balances left after highest-cost matching of all earlier sales."""
    prior_matches = allocate(
        moves.filter(F.col("date") < year.first_day), rules=rules, holdings=holdings
    )
    brought_forward = prior_matches.filter(is_open()).selectExpr(
        *HOLDING,
        "false AS is_sale",
        "buy_date AS date",
        "buy_price AS price",
        "buy_note AS note",
        "quantity AS shares",
    )
    return brought_forward.unionByName(moves.filter(year.covers("date")))


def rank_open_lots(trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Rank the lots still open after all sales in the order the next sale would consume them."""
    moves = movements(trades)
    holdings = detect_hot_keys(moves, HOLDING)
    lots = (
        allocate(moves, rules=rules, holdings=holdings)
        .filter(is_open())
        .select(
            *HOLDING,
            "buy_note",
            "buy_date",
            "buy_price",
            F.col("buy_shares").alias("bought"),
            (F.col("buy_shares") - F.col("quantity")).alias("consumed"),
            F.col("quantity").alias("remaining"),
            share_value("quantity", "buy_price").alias("cost"),
        )
    )
    order = lots_by_cost("buy_date", "buy_price", "buy_note")
    return with_row_number(lots, holdings, order, "lot_rank", data_type="int")


def find_shortfalls(trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Find sales not fully covered by purchases, labelled by whether any shares were bought by the sale date."""
    moves = movements(trades)
    holdings = detect_hot_keys(moves, HOLDING)
    unmatched = allocate(moves, rules=rules, holdings=holdings).filter(is_unmatched())
    first_bought = (
        moves.filter("NOT is_sale AND shares > 0")
        .groupBy(HOLDING)
        .agg(F.min("date").alias("first_bought"))
    )
    return join_salted(unmatched, first_bought, holdings, "left").select(
        *HOLDING,
        "sell_note",
        "sell_date",
        F.col("sell_shares").alias("sold"),
        (F.col("sell_shares") - F.col("quantity")).alias("matched"),
        F.col("quantity").alias("unmatched"),
        share_value("quantity", "sell_price").alias("unmatched_proceeds"),
        F.when(F.col("first_bought") <= F.col("sell_date"), "oversold")
        .otherwise("never_bought")
        .alias("cause"),
    )


def compute_closing_holdings(
    trades: DataFrame, first_fy: int, last_fy: int, rules: TaxRules
) -> DataFrame:
    """Compute each holding's open position at the end of every financial year in a range.

    Shares are open at each year end between their purchase and their sale, so one matching pass covers all years.
    """
    open_periods = (
        allocate(movements(trades), rules=rules)
        .filter(~is_unmatched())
        .withColumn(
            "open_from", F.greatest(financial_year("buy_date"), F.lit(first_fy))
        )
        .withColumn(
            "open_until", F.least(financial_year("sell_date") - 1, F.lit(last_fy))
        )
        .filter("open_from <= open_until")
    )
    is_discountable = F.datediff(year_end("fy"), "buy_date") > rules.discount_after_days
    return (
        open_periods.withColumn("fy", F.explode(F.sequence("open_from", "open_until")))
        .groupBy(*HOLDING, "fy")
        .agg(
            F.count_distinct("buy_note").alias("lots"),
            F.sum("quantity").alias("shares"),
            money_sum(share_value("quantity", "buy_price")).alias("cost"),
            F.min("buy_date").alias("oldest_date"),
            sum_or_zero(F.when(is_discountable, F.col("quantity"))).alias(
                "discountable_shares"
            ),
        )
    )


def find_highest_cost_candidates(
    trades: DataFrame, year: TaxYear, top_n: int, rules: TaxRules
) -> DataFrame:
    """Return the ``top_n`` highest-cost eligible lots for each sale in a tax year, with its total eligible lot count.

    Candidates depend only on the holding and the day, which avoids joining each sale to all of its lots.
    """
    moves = filter_movements_for_year(movements(trades), year)
    sales = moves.filter("is_sale").selectExpr(
        *HOLDING, "date AS day", "note AS sell_note", "price AS sell_price"
    )
    top_lots = _top_lots_per_day(moves, year, top_n, rules)
    days_held = F.datediff("day", "lot.date")
    return (
        join_salted(sales, top_lots, detect_hot_keys(sales, [*HOLDING, "day"]))
        .select("*", F.posexplode("best").alias("position", "lot"))
        .select(
            *HOLDING,
            "sell_note",
            (F.col("position") + 1).alias("lot_rank"),
            F.col("lot.note").alias("buy_note"),
            F.col("lot.date").alias("buy_date"),
            F.col("lot.price").alias("buy_price"),
            F.col("lot.shares").alias("lot_shares"),
            days_held.alias("days_held"),
            taxable(F.col("sell_price") - F.col("lot.price"), days_held, rules).alias(
                "taxable_per_share"
            ),
            "candidates",
        )
    )


def _top_lots_per_day(
    moves: DataFrame, year: TaxYear, top_n: int, rules: TaxRules
) -> DataFrame:
    """Return the eligible lot count and an array of the top lots (``best``) for each holding and sale ``day``.

    The cumulative top N is a subset of the daily top Ns, so each holding keeps at most ``top_n`` lots per day of the
    year. Purchases from earlier years are assigned to the first day.
    """
    eligible_from = F.greatest(
        F.date_add("date", 0 if rules.same_day else 1), F.lit(year.first_day)
    )
    moves = moves.withColumn(
        "day", F.when(F.col("is_sale"), F.col("date")).otherwise(eligible_from)
    )
    is_lot = F.expr("NOT is_sale AND shares > 0")
    lot = F.struct(
        sort_key(lots_by_cost()).alias("order"),
        "day",
        "note",
        "date",
        "price",
        "shares",
    )
    daily_top_lots = (
        moves.filter(is_lot)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*HOLDING, "day").orderBy(lots_by_cost())
            ),
        )
        .filter(F.col("place") <= top_n)
        .select(*HOLDING, "day", lot.alias("lot"))
    )
    days = moves.groupBy(*HOLDING, "day").agg(
        F.count_if(is_lot).alias("bought"), F.max("is_sale").alias("has_sale")
    )

    def with_top_lots(sale_day: Column) -> Column:
        eligible_lots = F.filter("lots", lambda lot: lot["day"] <= sale_day["day"])
        return sale_day.withField("best", F.slice(eligible_lots, 1, top_n))

    return (
        union_all([days, daily_top_lots])
        .withColumn(
            "candidates",
            F.sum("bought").over(Window.partitionBy(HOLDING).orderBy("day")),
        )
        .groupBy(HOLDING)
        .agg(
            F.sort_array(F.collect_list("lot")).alias("lots"),
            F.collect_list(
                F.when(F.col("has_sale"), F.struct("day", "candidates"))
            ).alias("sale_days"),
        )
        .select(*HOLDING, F.inline(F.transform("sale_days", with_top_lots)))
    )
