"""Exact decimal arithmetic for amounts, fees and gains. Only pro-rata allocations are rounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.columns import ColumnOrName, as_column, sum_or_zero
from lotledger.rules import TaxRules
from lotledger.schemas import MONEY


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY``, the decimal type used in all results."""
    return as_column(amount).cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum an amount as ``MONEY``, returning 0 for empty or all-null input."""
    return to_money(sum_or_zero(amount))


def share_value(shares: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the share quantity multiplied by the price."""
    return to_money(as_column(shares) * as_column(price))


def pro_rata(
    amount: ColumnOrName, shares: ColumnOrName, total_shares: ColumnOrName
) -> Column:
    """Prorate an amount by ``shares / total_shares``, rounding half-up to six decimal places."""
    return to_money(
        F.round(as_column(amount) * as_column(shares) / as_column(total_shares), 6)
    )


def reported_fee(rules: TaxRules) -> Column:
    """Return the trade fee shown in reports, adding ``gst`` if ``rules.add_gst`` is set."""
    return (
        F.col("brokerage_gst") + F.zeroifnull("gst")
        if rules.add_gst
        else F.col("brokerage_gst")
    )


def is_discounted(
    gain: ColumnOrName, days_held: ColumnOrName, rules: TaxRules
) -> Column:
    """Return whether a gain qualifies for the holding-period discount. Losses never qualify."""
    return (as_column(days_held) > rules.discount_after_days) & (as_column(gain) > 0)


def taxable(gain: ColumnOrName, days_held: ColumnOrName, rules: TaxRules) -> Column:
    """Return the taxable portion of a gain."""
    gain = as_column(gain)
    return to_money(
        F.when(
            is_discounted(gain, days_held, rules), gain * rules.taxed_part
        ).otherwise(gain)
    )


def discount_amount(gain: ColumnOrName, rules: TaxRules) -> Column:
    """Return the holding-period discount on a qualifying gain."""
    return to_money(as_column(gain) * (1 - rules.taxed_part))
