"""Assign lots to sales to minimise the total taxable gain, by solving a minimum-cost flow problem.

A share sold at ``P`` from a lot bought at ``p`` adds ``P - p`` to the taxable gain, or only the taxable fraction of
that if it was held long enough and the discount is claimed. Either way the cost separates into a sale term and a lot
term, so the network needs no arc per (sale, lot) pair. Shares flow along one of two timelines of sale days instead::

    source -> lots in an age bucket -> full-rate timeline -> sales on a day
                                    -> discount timeline  -> sales on a day

The network has a few nodes per sale day, regardless of the number of trades. Claiming the discount on a loss would
cost more than not claiming it, so the minimum-cost flow never does.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from lotledger.operators.matching.book import LotBook
from lotledger.operators.matching.flow import Arc, solve_min_cost_flow

# (row index, share quantity) pairs that refer to the rows of a LotBook.
RowQuantities = list[tuple[int, int]]

# Indices of the first sale day on which a lot is available and the first on which it qualifies for the discount.
AgeBucket = tuple[int, int]

SOURCE = 0


def least_taxed_assignment(book: LotBook) -> None:
    """Match sales to the lots that minimise the total taxable gain.

    Each sale is matched to as many shares as it would be if sales were processed in date order.
    """
    day = book.day.tolist()
    price = book.price.tolist()
    for rows in book.holdings:
        daily_sales, lots_by_bucket = _group_sales_and_lots(book, rows, day)
        for members in (*daily_sales, *lots_by_bucket.values()):
            members.sort(key=lambda member: -price[member[0]])
        if daily_sales:
            for pair, quantity in _find_min_cost_pairs(
                book, daily_sales, lots_by_bucket, price
            ).items():
                book.take(*pair, quantity)


def _group_sales_and_lots(
    book: LotBook, rows: range, day: list[int]
) -> tuple[list[RowQuantities], dict[AgeBucket, RowQuantities]]:
    """Group matchable sale quantities by day, and the lots available to at least one sale by age bucket."""
    balance = 0
    sales_by_day = defaultdict(list)
    lots = []
    for row in rows:
        if not book.is_sale[row]:
            balance += book.left[row]
            lots.append((row, len(sales_by_day)))
        elif matchable := min(book.left[row], balance):
            balance -= matchable
            sales_by_day[day[row]].append((row, matchable))
    sale_days = list(sales_by_day)
    lots_by_bucket = defaultdict(list)
    for row, first_day in lots:
        if first_day < len(sale_days):
            lots_by_bucket[
                first_day, bisect_right(sale_days, day[row] + book.discount_after_days)
            ].append((row, book.left[row]))
    return list(sales_by_day.values()), lots_by_bucket


def _find_min_cost_pairs(
    book: LotBook,
    days: list[RowQuantities],
    buckets: dict[AgeBucket, RowQuantities],
    price: list[int],
) -> Counter:
    """Return the optimal quantity per (sale, lot) pair. Each day and bucket must be sorted by descending price."""
    discount_weight, full_weight = book.taxed_part.as_integer_ratio()

    def build_tiers(members: RowQuantities, weight: int) -> list[tuple[int, int]]:
        return [(shares, -weight * price[row]) for row, shares in members]

    demands = [sum(shares for _, shares in sales) for sales in days]
    zero_cost_tiers = [(sum(demands), 0)]
    full_rate = range(1, 1 + len(days))
    discount = range(1 + len(days), 1 + 2 * len(days))
    nodes = {age: node for node, age in enumerate(buckets, discount.stop)}
    source_arcs = {
        age: Arc(SOURCE, nodes[age], build_tiers(lots, discount_weight))
        for age, lots in buckets.items()
    }
    full_rate_arcs = {
        age: Arc(
            nodes[age],
            full_rate[age[0]],
            build_tiers(lots, full_weight - discount_weight),
        )
        for age, lots in buckets.items()
    }
    discount_arcs = [
        Arc(nodes[age], discount[age[1]], zero_cost_tiers)
        for age in buckets
        if age[1] < len(days)
    ]
    holdover_arcs = [
        Arc(tail, head, zero_cost_tiers)
        for timeline in (full_rate, discount)
        for tail, head in pairwise(timeline)
    ]
    claim_arcs = [
        Arc(tail, head, build_tiers(sales, full_weight - discount_weight))
        for tail, head, sales in zip(discount, full_rate, days)
    ]
    supply = [
        sum(demands),
        *(-demand for demand in demands),
        *[0] * (len(days) + len(buckets)),
    ]
    solve_min_cost_flow(
        [
            *source_arcs.values(),
            *full_rate_arcs.values(),
            *discount_arcs,
            *holdover_arcs,
            *claim_arcs,
        ],
        supply,
    )

    # The highest-priced matched shares in a bucket take the full rate; a day's highest-priced sales claim the discount.
    inflows, outflows = defaultdict(list), {}
    for age, lots in buckets.items():
        inflows[full_rate[age[0]]] += _slice_shares(lots, 0, full_rate_arcs[age].flow)
        if age[1] < len(days):
            inflows[discount[age[1]]] += _slice_shares(
                lots, full_rate_arcs[age].flow, source_arcs[age].flow
            )
    for sales, arc, demand in zip(days, claim_arcs, demands):
        outflows[arc.tail], outflows[arc.head] = _slice_shares(
            sales, 0, arc.flow
        ), _slice_shares(sales, arc.flow, demand)
    for row_quantities in (
        *(inflows[node] for node in full_rate),
        *(outflows[node] for node in discount),
    ):
        book.top_grade.update(row for row, _ in row_quantities)
    return _pair_sales_with_lots(full_rate, inflows, outflows) + _pair_sales_with_lots(
        discount, inflows, outflows
    )


def _pair_sales_with_lots(
    timeline: range,
    inflows: dict[int, RowQuantities],
    outflows: dict[int, RowQuantities],
) -> Counter:
    """Return the quantity per (sale, lot) pair, matching each sale to any lots already available on the timeline."""
    pairs, available_lots = Counter(), []
    for node in timeline:
        available_lots += inflows[node]
        for sale, demand in outflows[node]:
            while demand:
                lot, supply = available_lots.pop()
                pairs[sale, lot] += min(demand, supply)
                if supply > demand:
                    available_lots.append((lot, supply - demand))
                demand = max(demand - supply, 0)
    return pairs


def _slice_shares(members: RowQuantities, start: int, end: int) -> RowQuantities:
    """Return each row's overlap with the cumulative share range ``[start, end)``, omitting rows outside it."""
    intervals = pairwise(accumulate((shares for _, shares in members), initial=0))
    overlaps = (
        (row, min(high, end) - max(low, start))
        for (row, _), (low, high) in zip(members, intervals)
    )
    return [(row, overlap) for row, overlap in overlaps if overlap > 0]
