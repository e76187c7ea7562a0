"""Brute-force reference implementations for verifying lot matching."""

from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache

from lotledger import TaxRules


def taxable_per_share(sale: dict, lot: dict, rules: TaxRules) -> Decimal:
    gain = sale["unit_price"] - lot["unit_price"]
    is_long_term = (
        sale["trade_date"] - lot["trade_date"]
    ).days > rules.discount_after_days
    return gain * rules.taxed_part if gain > 0 and is_long_term else gain


def is_eligible(sale: dict, lot: dict, rules: TaxRules) -> bool:
    return (sale["trade_date"] - lot["trade_date"]).days >= (0 if rules.same_day else 1)


def group_by_holding(trades: list[dict]) -> dict[tuple, tuple[list[dict], list[dict]]]:
    """Return the sales and purchases of each holding, keyed by (account_id, code)."""
    holdings = defaultdict(lambda: ([], []))
    for row in trades:
        if row["side"] in ("Sell", "Buy"):
            holdings[row["account_id"], row["code"]][row["side"] == "Buy"].append(row)
    return holdings


def pieces(trades: list[dict], method: str, rules: TaxRules) -> Counter:
    """Return a multiset of (account, sale note, lot note, quantity) allocations, re-sorting the lots for each sale."""

    def highest_cost_key(row: dict) -> tuple:
        return -row["unit_price"], -row["trade_date"].toordinal(), -row["contract_note"]

    def sale_sort_key(sale: dict) -> tuple:
        if method == "dearest_sale_first":
            return *highest_cost_key(sale)[:2], sale["contract_note"]
        return sale["trade_date"], sale["unit_price"], sale["contract_note"]

    def lot_sort_key(sale: dict, lot: dict) -> tuple:
        return {
            "fifo": (lot["trade_date"], lot["contract_note"]),
            "lifo": highest_cost_key(lot)[1:],
            "lowest_tax": (taxable_per_share(sale, lot, rules), *highest_cost_key(lot)),
        }.get(method, highest_cost_key(lot))

    allocations = []
    for (account_id, _), (sales, lots) in group_by_holding(trades).items():
        remaining = {lot["contract_note"]: abs(lot["quantity"]) for lot in lots}
        for sale in sorted(sales, key=sale_sort_key):
            unmatched_qty, eligible_lots = abs(sale["quantity"]), [
                lot for lot in lots if is_eligible(sale, lot, rules)
            ]
            for _, note in sorted(
                (lot_sort_key(sale, lot), lot["contract_note"]) for lot in eligible_lots
            ):
                matched_qty = min(unmatched_qty, remaining[note])
                allocations.append(
                    (account_id, sale["contract_note"], note, matched_qty)
                )
                unmatched_qty, remaining[note] = (
                    unmatched_qty - matched_qty,
                    remaining[note] - matched_qty,
                )
            allocations.append((account_id, sale["contract_note"], None, unmatched_qty))
        allocations += [
            (account_id, None, note, quantity) for note, quantity in remaining.items()
        ]
    return Counter(allocation for allocation in allocations if allocation[-1])


def min_taxable_total(
    sales: list[tuple[dict, int]], lots: list[tuple[dict, int]], rules: TaxRules
) -> Decimal:
    """Return the minimum taxable total by exhaustively trying every lot for each share sold."""
    sale_by_share = [sale for sale, shares in sales for _ in range(shares)]

    @cache
    def min_total_from(share_idx: int, remaining: tuple[int, ...]) -> Decimal:
        if share_idx == len(sale_by_share):
            return Decimal(0)
        totals = (
            taxable_per_share(sale_by_share[share_idx], lot, rules)
            + min_total_from(
                share_idx + 1, (*remaining[:i], remaining[i] - 1, *remaining[i + 1 :])
            )
            for i, (lot, _) in enumerate(lots)
            if remaining[i] and is_eligible(sale_by_share[share_idx], lot, rules)
        )
        return min(totals, default=Decimal("Infinity"))

    return min_total_from(0, tuple(shares for _, shares in lots))


def has_negative_cycle(
    sales: list[dict],
    lots: list[tuple[dict, int]],
    allocations: Counter,
    rules: TaxRules,
) -> bool:
    """Return whether a cycle of reallocations lowers the taxable total of ``allocations`` (shares by (sale, lot) note).

    Runs Bellman-Ford negative cycle detection on the residual graph of all eligible sale and lot pairs.
    """
    edges = []
    for lot, shares in lots:
        note = lot["contract_note"]
        allocated_qty = sum(allocations[sale["contract_note"], note] for sale in sales)
        edges += [("unused", note, 0)] * (allocated_qty < shares) + [
            (note, "unused", 0)
        ] * (allocated_qty > 0)
        for sale in sales:
            if is_eligible(sale, lot, rules):
                cost = taxable_per_share(sale, lot, rules)
                edges.append((note, sale["contract_note"], cost))
                edges += [(sale["contract_note"], note, -cost)] * (
                    allocations[sale["contract_note"], note] > 0
                )
    distance = defaultdict(int)
    for _ in range(len(sales) + len(lots) + 2):
        changed = False
        for src, dst, cost in edges:
            if distance[src] + cost < distance[dst]:
                distance[dst], changed = distance[src] + cost, True
        if not changed:
            return False
    return True
