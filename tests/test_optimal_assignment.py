"""Check the lowest-total-tax assignment against exhaustive search and an independent optimality test."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from lotledger import STANDARD_RULES, TaxRules, Warehouse
from lotledger.operators.matching import LOWEST_TOTAL_TAX, match_sales, movements
from lotledger.plans.gains import optimal_lot_assignment
from tests.support import brute_force
from tests.support.tables import (
    to_multiset,
    make_dataframe,
    read_table,
    rows,
    make_trade,
    write_tables,
)

OTHER_RULES = TaxRules(
    discount_after_days=100, discount_rate=Decimal("0.3"), same_day=False
)
ALLOCATION_COLUMNS = ("account_id", "sell_note", "buy_note", "quantity")


def make_random_ledger(
    holdings: int, size: int, most_shares: int, days: int
) -> list[dict]:
    rng = Random(size)
    return [
        make_trade(
            "AAA",
            date(2020, 7, 1) + timedelta(days=730 * rng.randint(0, days) // days),
            rng.randint(1, most_shares) * rng.choice([1, 1, -1]),
            rng.randint(0, 4 * most_shares),
            note,
            account_id=account_id,
        )
        for account_id in range(holdings)
        for note in range(size)
    ]


def matched_quantity_by_sale(allocations) -> Counter:
    """Return the total matched quantity for each sale."""
    totals = Counter()
    for account_id, sell_note, buy_note, quantity in allocations:
        if None not in (sell_note, buy_note):
            totals[account_id, sell_note] += quantity
    return totals


def totals_by_holding(
    trades: list[dict], allocations, rules: TaxRules
) -> tuple[Counter, Counter]:
    """Return the matched quantity and taxable gain for each holding."""
    trades_by_note = {(row["account_id"], row["contract_note"]): row for row in trades}
    quantities, taxable_gains = Counter(), Counter()
    for account_id, sell_note, buy_note, quantity in allocations:
        sale = trades_by_note[account_id, sell_note]
        lot = trades_by_note[account_id, buy_note]
        quantities[account_id, sale["code"]] += quantity
        taxable_gains[
            account_id, sale["code"]
        ] += quantity * brute_force.taxable_per_share(sale, lot, rules)
    return quantities, taxable_gains


def assert_optimal(
    trades: list[dict], allocations, rules: TaxRules, prior_usage: Counter | None = None
) -> None:
    allocated, prior_usage = defaultdict(Counter), prior_usage or Counter()
    for account_id, sale, lot, quantity in allocations:
        assert quantity > 0 and (sale, lot) not in allocated[account_id]
        allocated[account_id][sale, lot] = quantity
    for (account_id, _), (sales, lots) in brute_force.group_by_holding(trades).items():
        opening_lots = [
            (lot, abs(lot["quantity"]) - prior_usage[account_id, lot["contract_note"]])
            for lot in lots
        ]
        for lot, available in opening_lots:
            matched_sales = [
                sale
                for sale in sales
                if allocated[account_id][sale["contract_note"], lot["contract_note"]]
            ]
            assert all(
                brute_force.is_eligible(sale, lot, rules) for sale in matched_sales
            )
            assert (
                sum(
                    allocated[account_id][sale["contract_note"], lot["contract_note"]]
                    for sale in matched_sales
                )
                <= available
            )
        assert not brute_force.has_negative_cycle(
            sales, opening_lots, allocated[account_id], rules
        )


def test_reserves_older_lot_for_higher_priced_sale(spark, tmp_path):
    trades = [
        make_trade("AAA", "2020-01-01", 10, 10, 1),
        make_trade("AAA", "2021-08-01", 10, 9, 2),
        make_trade("AAA", "2021-09-01", -10, 11, 3),
        make_trade("AAA", "2021-10-01", -10, 30, 4),
    ]
    # Highest-cost-first gives a taxable gain of 5 + 210. Swapping the lots gives 20 + 100.
    assert rows(
        optimal_lot_assignment(spark, write_tables(tmp_path, trades=trades))
    ) == [(1, "AAA", 20, 215, 120, 95)]


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, OTHER_RULES], ids=["standard", "other"]
)
def test_matches_exhaustive_search(spark, rules):
    trades = make_random_ledger(holdings=400, size=8, most_shares=3, days=8)
    allocations = rows(
        match_sales(
            movements(make_dataframe(spark, "trades", trades)), LOWEST_TOTAL_TAX, rules
        ),
        *ALLOCATION_COLUMNS
    )
    expected_quantities = matched_quantity_by_sale(
        brute_force.pieces(trades, "highest_cost", rules)
    )
    assert matched_quantity_by_sale(allocations) == expected_quantities

    _, taxable_gains = totals_by_holding(trades, allocations, rules)
    for (account_id, code), (sales, lots) in brute_force.group_by_holding(
        trades
    ).items():
        demand = [
            (sale, expected_quantities[account_id, sale["contract_note"]])
            for sale in sales
        ]
        supply = [(lot, lot["quantity"]) for lot in lots]
        assert taxable_gains[account_id, code] == brute_force.min_taxable_total(
            demand, supply, rules
        )
    assert_optimal(trades, allocations, rules)


@pytest.mark.parametrize("days", [4, 60])
def test_assignment_is_optimal_for_large_holdings(spark, days):
    trades = make_random_ledger(holdings=6, size=200, most_shares=50, days=days)
    allocations = rows(
        match_sales(
            movements(make_dataframe(spark, "trades", trades)), LOWEST_TOTAL_TAX
        ),
        *ALLOCATION_COLUMNS
    )
    assert matched_quantity_by_sale(allocations) == matched_quantity_by_sale(
        brute_force.pieces(trades, "highest_cost", STANDARD_RULES)
    )
    assert_optimal(trades, allocations, STANDARD_RULES)


def test_assignment_is_optimal_for_split_holdings(spark, tiny_tasks):
    trades = make_random_ledger(holdings=3, size=150, most_shares=2, days=4)
    allocations = rows(
        match_sales(
            movements(make_dataframe(spark, "trades", trades)), LOWEST_TOTAL_TAX
        ),
        *ALLOCATION_COLUMNS
    )
    assert matched_quantity_by_sale(allocations) == matched_quantity_by_sale(
        brute_force.pieces(trades, "highest_cost", STANDARD_RULES)
    )
    assert_optimal(trades, allocations, STANDARD_RULES)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stored_allocations_reconcile_with_job_totals(
    spark, request, warehouse, tables
):
    data_dir = request.getfixturevalue(tables)
    tax_year = STANDARD_RULES.tax_year(2022)
    result_df = optimal_lot_assignment(spark, data_dir, warehouse=warehouse)
    stored_allocations = rows(
        Warehouse(spark, data_dir, warehouse).read("optimal_allocations"),
        *ALLOCATION_COLUMNS
    )

    trades = [
        row
        for row in read_table(data_dir, "trades")
        if row["trade_date"] <= tax_year.last_day
    ]
    trades_by_note = {(row["account_id"], row["contract_note"]): row for row in trades}
    baseline_allocations, prior_usage = [], Counter()
    for account_id, sell_note, buy_note, quantity in brute_force.pieces(
        trades, "highest_cost", STANDARD_RULES
    ):
        if None in (sell_note, buy_note):
            continue
        if trades_by_note[account_id, sell_note]["trade_date"] < tax_year.first_day:
            prior_usage[account_id, buy_note] += quantity
        else:
            baseline_allocations.append((account_id, sell_note, buy_note, quantity))
    assert matched_quantity_by_sale(stored_allocations) == matched_quantity_by_sale(
        baseline_allocations
    )
    in_scope_trades = [
        row
        for row in trades
        if row["side"] == "Buy" or row["trade_date"] >= tax_year.first_day
    ]
    assert_optimal(in_scope_trades, stored_allocations, STANDARD_RULES, prior_usage)

    quantities, baseline_gains = totals_by_holding(
        trades, baseline_allocations, STANDARD_RULES
    )
    _, optimal_gains = totals_by_holding(trades, stored_allocations, STANDARD_RULES)
    assert to_multiset(result_df) == Counter(
        (
            *key,
            quantities[key],
            baseline_gains[key],
            optimal_gains[key],
            baseline_gains[key] - optimal_gains[key],
        )
        for key in quantities
    )
