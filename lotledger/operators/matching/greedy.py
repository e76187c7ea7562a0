"""Greedy matching, in which each sale in turn consumes its best-ranked lots.

Each allocation depends on what earlier sales consumed, so it cannot be expressed as a window function.
"""

from heapq import heappop, heappush

import numpy as np

from lotledger.operators.matching.book import LotBook


def dearest_lots(book: LotBook) -> None:
    """Match each sale to the highest-cost lots."""
    _allocate_by_rank(book, *_rank_by_cost(book))


def oldest_lots(book: LotBook) -> None:
    """Match each sale to the oldest lots (FIFO)."""
    _allocate_by_rank(book, *_rank_rows(book.day, book.note))


def newest_lots(book: LotBook) -> None:
    """Match each sale to the newest lots (LIFO)."""
    _allocate_by_rank(book, *_rank_rows(~book.day, ~book.note))


def least_taxed_lots(book: LotBook) -> None:
    """Match each sale to the lots with the lowest taxable gain per share.

    The best lot is either the highest-cost long-term (discount-eligible) lot or the highest-cost short-term lot, so two
    heaps suffice.
    """
    rank, row_by_rank = _rank_by_cost(book)
    is_sale = book.is_sale
    remaining = book.left
    day = book.day.tolist()
    price = book.price.tolist()
    discounted_weight, full_weight = book.taxed_part.as_integer_ratio()
    for rows in book.holdings:
        short_term = []
        long_term = []
        short_term_start = rows.start
        for row in rows:
            if not is_sale[row]:
                heappush(short_term, rank[row])
                continue
            while day[row] - day[short_term_start] > book.discount_after_days:
                if not is_sale[short_term_start] and remaining[short_term_start]:
                    heappush(long_term, rank[short_term_start])
                short_term_start += 1
            while remaining[row]:
                while short_term and row_by_rank[short_term[0]] < short_term_start:
                    heappop(short_term)
                candidates = []
                for heap, weight in (
                    (short_term, full_weight),
                    (long_term, discounted_weight),
                ):
                    if heap:
                        gain = price[row] - price[row_by_rank[heap[0]]]
                        candidates.append(
                            (
                                gain * (weight if gain > 0 else full_weight),
                                heap[0],
                                heap,
                            )
                        )
                if not candidates:
                    break
                _, best_rank, heap = min(candidates)
                book.take(row, row_by_rank[best_rank])
                if not remaining[row_by_rank[best_rank]]:
                    heappop(heap)


def dearest_lots_to_dearest_sales(book: LotBook) -> None:
    """Match sales in descending price order, rather than date order, to the highest-cost lots bought before them.

    The lots bought between two sale days form a stack with the highest cost on top. Each sale only compares the tops of
    the stacks that precede it.
    """
    rank, row_by_rank = _rank_by_cost(book)
    sale_rank, _ = _rank_rows(~book.price, ~book.day, book.note)
    is_sale = book.is_sale
    remaining = book.left
    sentinel = len(rank)
    for rows in book.holdings:
        stacks, pending_lots, sales = [], [], []
        for row in rows:
            if not is_sale[row]:
                pending_lots.append(rank[row])
                continue
            if pending_lots:
                stacks.append([sentinel, *sorted(pending_lots, reverse=True)])
                pending_lots = []
            sales.append((sale_rank[row], row, len(stacks)))
        tops = [stack.pop() for stack in stacks]
        for _, sale, num_stacks in sorted(sales):
            while (
                remaining[sale]
                and (best_rank := min(tops[:num_stacks], default=sentinel)) != sentinel
            ):
                book.take(sale, row_by_rank[best_rank])
                if not remaining[row_by_rank[best_rank]]:
                    stack = tops.index(best_rank)
                    tops[stack] = stacks[stack].pop()


def _allocate_by_rank(book: LotBook, rank: list[int], row_by_rank: list[int]) -> None:
    is_sale = book.is_sale
    remaining = book.left
    take = book.take
    for rows in book.holdings:
        open_lots = []
        for row in rows:
            if not is_sale[row]:
                heappush(open_lots, rank[row])
                continue
            while open_lots and remaining[row]:
                lot = row_by_rank[open_lots[0]]
                take(row, lot)
                if not remaining[lot]:
                    heappop(open_lots)


def _rank_by_cost(book: LotBook) -> tuple[list[int], list[int]]:
    return _rank_rows(~book.price, ~book.day, ~book.note)


def _rank_rows(*keys: np.ndarray) -> tuple[list[int], list[int]]:
    """Rank rows by ascending ``keys`` and return the row-to-rank and rank-to-row mappings."""
    row_by_rank = np.lexsort(keys[::-1])
    rank = np.empty_like(row_by_rank)
    rank[row_by_rank] = np.arange(len(row_by_rank))
    return rank.tolist(), row_by_rank.tolist()
