"""Repair ledger errors that have an unambiguous correction."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.columns import (
    all_matching_labels,
    first_matching_label,
    sum_or_zero,
)
from lotledger.functions.money import to_money, money_sum
from lotledger.functions.trades import is_sale, signed_shares, turnover
from lotledger.operators.gains import holding_year_gains
from lotledger.operators.matching import movements
from lotledger.operators.quality import with_proposed_dates
from lotledger.operators.rows import union_all
from lotledger.operators.skew import join_lookup
from lotledger.rules import TaxRules
from lotledger.schemas import BUY, HOLDING, PRICE, SELL
from lotledger.storage import materialise

REPAIRED_COLUMNS = [
    "code",
    "trade_date",
    "side",
    "quantity",
    "unit_price",
    "trade_value",
    "total_value",
]

# A price is treated as entered in cents if the ratio of computed to broker-reported trade value is in this range.
CENTS_FACTORS = (90, 110)


def repaired(trades: DataFrame) -> DataFrame:
    """Return all trades with side, code, signs, price and date corrected, and the original values in ``stored``.

    A trade with zero quantity or an unrecognised side is left unchanged and given a ``reason``. ``repairs`` lists the
    changed columns, and ``status`` is ``quarantined``, ``repaired`` or ``clean``.
    """
    side = first_matching_label(
        {name: F.lower(F.trim("side")) == name.lower() for name in (BUY, SELL)}
    )
    reason = first_matching_label(
        {"zero_quantity": "quantity = 0", "unknown_side": F.isnull(side)}
    )
    value = F.abs("trade_value")
    total = F.col("total_value")
    price = F.col("unit_price")
    is_in_cents = (value > 0) & turnover().between(
        *(factor * value for factor in CENTS_FACTORS)
    )
    ordered_corrections = {
        "side": side,
        "code": F.translate(F.trim("code"), ascii_lowercase, ascii_uppercase),
        "quantity": signed_shares(),
        "trade_value": F.when(is_sale(), -value).otherwise(value),
        "total_value": F.when(_has_changed("trade_value"), -total).otherwise(total),
        "unit_price": F.when(is_in_cents, (price / 100).cast(PRICE)).otherwise(price),
        "trade_date": F.coalesce("proposed_date", "trade_date"),
    }
    df = with_proposed_dates(trades).withColumns(
        {"stored": F.struct(REPAIRED_COLUMNS), "reason": reason}
    )
    for name, corrected in ordered_corrections.items():
        df = df.withColumn(
            name, F.when(F.isnull("reason"), corrected).otherwise(F.col(name))
        )
    repairs = F.array_join(
        all_matching_labels(
            {name: _has_changed(name) for name in sorted(REPAIRED_COLUMNS)}
        ),
        ",",
    )
    status = first_matching_label(
        {
            "quarantined": "reason IS NOT NULL",
            "repaired": "repairs <> ''",
            "clean": "true",
        }
    )
    return (
        df.drop("proposed_date")
        .withColumn("repairs", repairs)
        .withColumn("status", status)
    )


def build_change_log(repaired_trades: DataFrame) -> DataFrame:
    """Return one row per trade and column changed by :func:`repaired`, with the old and new values as strings."""
    changes = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("stored")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in REPAIRED_COLUMNS
    )
    unpivoted = repaired_trades.filter("status = 'repaired'").select(
        "trade_id", F.inline(F.array(*changes))
    )
    return unpivoted.filter("old_value <> new_value")


def compute_repair_impact(repaired_trades: DataFrame, rules: TaxRules) -> DataFrame:
    """Return each holding's yearly unmatched shares and taxable gain where :func:`repaired` changes them.

    Lot matching runs only for accounts with a repair. A corrected code or date moves amounts between output rows.
    """
    affected_accounts = (
        repaired_trades.filter("status = 'repaired'").select("account_id").distinct()
    )
    after = materialise(
        join_lookup(repaired_trades, affected_accounts, ["account_id"], "left_semi")
    )
    before = after.withColumns(
        {name: F.col("stored")[name] for name in REPAIRED_COLUMNS}
    )
    yearly_totals = [
        holding_year_gains(movements(trades), rules).selectExpr(
            *HOLDING,
            "fy",
            f"sold_shares - matched_shares AS unmatched_{version}",
            f"taxable_gain AS taxable_{version}",
        )
        for version, trades in (("before", before), ("after", after))
    ]
    return (
        union_all(yearly_totals)
        .groupBy(*HOLDING, "fy")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("unmatched_before", "unmatched_after")
            ),
            *(
                money_sum(name).alias(name)
                for name in ("taxable_before", "taxable_after")
            ),
        )
        .filter(
            "unmatched_before <> unmatched_after OR taxable_before <> taxable_after"
        )
        .withColumn(
            "taxable_change", to_money(F.col("taxable_after") - F.col("taxable_before"))
        )
    )


def _has_changed(name: str) -> Column:
    return F.col(name) != F.col("stored")[name]
