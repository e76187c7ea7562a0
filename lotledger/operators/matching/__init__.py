"""Match sales to the purchase lots they consume.

The input is :func:`movements`: one row per purchase or sale. The output is one row per match (a *piece*): a
``quantity`` of shares with the ``sell_`` columns of the sale and the ``buy_`` columns of the lot. Both sides have
``note``, ``date``, ``price`` and ``shares`` (of the whole trade), plus any additional movement columns.

Holdings are matched independently. A typical holding is matched in one task after a single shuffle. One that is too
large for a task is split first, with identical results (see :mod:`lotledger.operators.matching.large_holdings`).
"""

from lotledger.operators.matching.methods import (
    DEAREST_SALE_FIRST,
    FIFO,
    HIGHEST_COST,
    LIFO,
    LOWEST_TAX,
    LOWEST_TOTAL_TAX,
    Method,
)
from lotledger.operators.matching.pieces import (
    allocate,
    is_open,
    is_unmatched,
    match_sales,
    match_sales_by_each,
    movements,
)

__all__ = [
    "DEAREST_SALE_FIRST",
    "FIFO",
    "HIGHEST_COST",
    "LIFO",
    "LOWEST_TAX",
    "LOWEST_TOTAL_TAX",
    "Method",
    "allocate",
    "is_open",
    "is_unmatched",
    "match_sales",
    "match_sales_by_each",
    "movements",
]
