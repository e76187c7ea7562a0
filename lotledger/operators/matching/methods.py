"""Lot selection methods and their sort orders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.operators.matching import bundles, greedy, optimal
from lotledger.operators.matching.book import LotBook
from lotledger.operators.ordered import descending_date_key


def sales_by_date(
    date: str = "date", price: str = "price", note: str = "note"
) -> list[Column]:
    """Return the default sale sort keys: date, price and note, all ascending."""
    return [F.col(date), F.col(price), F.col(note)]


def sales_by_price(
    date: str = "date", price: str = "price", note: str = "note"
) -> list[Column]:
    """Return sale sort keys: price descending, date descending, note ascending."""
    return [-F.col(price), descending_date_key(date), F.col(note)]


def dearest_sales_of_each_day() -> list[Column]:
    """Return sale sort keys: date ascending, price descending, note ascending."""
    return [F.col("date"), -F.col("price"), F.col("note")]


def lots_by_cost(
    date: str = "date", price: str = "price", note: str = "note"
) -> list[Column]:
    """Return lot sort keys: price, date and note, all descending."""
    return [-F.col(price), descending_date_key(date), F.bitwise_not(note)]


def oldest_lots_first() -> list[Column]:
    """Return FIFO lot sort keys: date and note, both ascending."""
    return [F.col("date"), F.col("note")]


def newest_lots_first() -> list[Column]:
    """Return LIFO lot sort keys: date and note, both descending."""
    return [descending_date_key("date"), F.bitwise_not("note")]


@dataclass(frozen=True)
class Method:
    """A lot selection method.

    Attributes:
        name: Label that identifies the method in results.
        choose: Matches one task's holdings in memory.
        lot_order: Lot sort order, if it is the same for every sale and sales are matched in date order.
        sale_order: Sale sort order: by day, then by matching priority within the day.
        choose_roughly: Runs one refinement round for a very large holding with no ``lot_order`` to partition by.
    """

    name: str
    choose: Callable[[LotBook], None]
    lot_order: Callable[[], list[Column]] | None = None
    sale_order: Callable[[], list[Column]] = sales_by_date
    choose_roughly: bundles.MatchRound = bundles.settle_first_choices


HIGHEST_COST = Method("highest_cost", greedy.dearest_lots, lots_by_cost)
FIFO = Method("fifo", greedy.oldest_lots, oldest_lots_first)
LIFO = Method("lifo", greedy.newest_lots, newest_lots_first)
LOWEST_TAX = Method("lowest_tax", greedy.least_taxed_lots)
DEAREST_SALE_FIRST = Method(
    "dearest_sale_first",
    greedy.dearest_lots_to_dearest_sales,
    sale_order=dearest_sales_of_each_day,
)
LOWEST_TOTAL_TAX = Method(
    "lowest_total_tax",
    optimal.least_taxed_assignment,
    sale_order=dearest_sales_of_each_day,
    choose_roughly=bundles.close_in_on_margins,
)
