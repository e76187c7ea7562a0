"""Column expressions for ledger trades. ``side`` is matched exactly, and the stored sign of ``quantity`` is ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.schemas import BUY, SELL


def is_purchase() -> Column:
    """Return whether the row is a purchase."""
    return F.col("side") == BUY


def is_sale() -> Column:
    """Return whether the row is a sale."""
    return F.col("side") == SELL


def is_purchase_or_sale() -> Column:
    """Return whether the row is a purchase or sale. Transfers and misspelt sides do not count towards holdings."""
    return F.col("side").isin(BUY, SELL)


def shares() -> Column:
    """Return the absolute number of shares traded."""
    return F.abs("quantity")


def signed_shares() -> Column:
    """Return the number of shares traded, negated for sales."""
    return F.when(is_sale(), -shares()).otherwise(shares())


def turnover() -> Column:
    """Compute turnover as shares times unit price, since the broker's trade value is rounded and may be wrong."""
    return shares() * F.col("unit_price")
