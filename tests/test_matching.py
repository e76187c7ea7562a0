"""Check lot matching against hand-calculated and brute-force results, with and without splitting holdings."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from lotledger import STANDARD_RULES, TaxRules
from lotledger.operators.gains import with_gains
from lotledger.operators.matching import (
    DEAREST_SALE_FIRST,
    FIFO,
    HIGHEST_COST,
    LIFO,
    LOWEST_TAX,
    LOWEST_TOTAL_TAX,
    allocate,
    large_holdings,
    match_sales,
    match_sales_by_each,
    movements,
)
from lotledger.operators.skew import ROWS_PER_TASK_SETTING
from lotledger.plans import lots
from tests.support import brute_force
from tests.support.tables import (
    to_multiset,
    make_dataframe,
    read_table,
    rows,
    settings,
    make_trade,
    write_tables,
)
from tests.support.worked_example import LEDGER

GREEDY_METHODS = [HIGHEST_COST, FIFO, LIFO, LOWEST_TAX, DEAREST_SALE_FIRST]
OTHER_RULES = TaxRules(
    discount_after_days=182, discount_rate=Decimal("0.25"), same_day=False
)
ALLOCATION_COLUMNS = ("account_id", "sell_note", "buy_note", "quantity")


def make_random_ledger(seed: int) -> list[dict]:
    """Generate many small holdings and a few large ones: balanced, oversold, buy-only, sell-only, and with outsized trades."""
    rng, trades = Random(seed), []
    holding_specs = [(rng.randint(1, 12), 0.4) for _ in range(150)] + [
        (300, 0.4),
        (200, 0.7),
        (60, 0),
        (60, 1),
    ]
    for account_id, (num_trades, sell_probability) in enumerate(holding_specs):
        for note in rng.sample(range(-5, 1000), num_trades):
            trade_date = date(2020, 1, 1) + timedelta(
                days=91 * rng.randrange(9) + rng.randrange(2)
            )
            quantity = rng.choice([0, 1, 2, 3, 5, 8] * 5 + [400]) * (
                -1 if rng.random() < sell_probability else 1
            )
            trades.append(
                make_trade(
                    "AAA",
                    trade_date,
                    quantity,
                    rng.randrange(-1, 7),
                    note,
                    account_id=account_id,
                )
            )
    rng.shuffle(trades)
    return trades


def test_worked_example(spark):
    assert rows(
        match_sales(movements(make_dataframe(spark, "trades", LEDGER))),
        "sell_note",
        "buy_note",
        "quantity",
    ) == [
        (104, 101, 70),
        (104, 102, 50),
        (203, 201, 10),
        (203, 202, 10),
        (302, 301, 10),
        (403, 401, 10),
        (404, 402, 10),
        (503, 501, 2),
        (503, 502, 10),
        (602, 601, 10),
        (603, 601, 10),
        (703, 701, 8),
        (704, 701, 2),
        (704, 702, 6),
        *((sell_note, 801, 10) for sell_note in (802, 803, 804, 805)),
    ]


def test_matching_by_price_fills_highest_priced_sales_first_and_ignores_other_years(
    spark, tmp_path
):
    matches_df = lots.match_lots_by_price(
        spark, write_tables(tmp_path, trades=LEDGER)
    ).filter("code IN ('DDD', 'GGG')")
    expected = [(404, 401, 10), (703, 701, 2), (703, 702, 6), (704, 701, 8)]
    assert rows(matches_df, "sell_note", "buy_note", "quantity") == expected


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, OTHER_RULES], ids=["standard", "other"]
)
@pytest.mark.parametrize("method", GREEDY_METHODS, ids=lambda method: method.name)
def test_matches_brute_force(spark, method, rules):
    trades = make_random_ledger(1)
    allocations_df = allocate(
        movements(make_dataframe(spark, "trades", trades)), method, rules
    )
    assert to_multiset(allocations_df, *ALLOCATION_COLUMNS) == brute_force.pieces(
        trades, method.name, rules
    )


@pytest.mark.parametrize(
    ("method", "rules"),
    [
        *((method, STANDARD_RULES) for method in GREEDY_METHODS),
        (HIGHEST_COST, OTHER_RULES),
        (LOWEST_TAX, OTHER_RULES),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_split_holdings_match_brute_force(spark, tiny_tasks, method, rules):
    trades = make_random_ledger(2)
    allocations_df = allocate(
        movements(make_dataframe(spark, "trades", trades)), method, rules
    )
    assert to_multiset(allocations_df, *ALLOCATION_COLUMNS) == brute_force.pieces(
        trades, method.name, rules
    )


def test_skewed_holding_respects_task_row_limit(spark, monkeypatch):
    trades_df = spark.range(30_000).selectExpr(
        "1 AS account_id",
        "'AAA' AS code",
        "date_add(DATE '2021-01-01', int(id % 7)) AS trade_date",
        "if(id % 3 = 0, 'Sell', 'Buy') AS side",
        "1 + id % 11 AS quantity",
        "CAST(id % 2 AS decimal(16,5)) AS unit_price",
        "id AS contract_note",
    )
    max_group_sizes = []
    original_sweep = large_holdings.sweep

    def sweep_spy(movements_df, keys, *args, **kwargs):
        max_group_sizes.append(
            movements_df.groupBy(keys).count().agg(F.max("count")).first()[0]
        )
        return original_sweep(movements_df, keys, *args, **kwargs)

    unsplit_result = to_multiset(match_sales(movements(trades_df)))
    monkeypatch.setattr(large_holdings, "sweep", sweep_spy)
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        assert to_multiset(match_sales(movements(trades_df))) == unsplit_result
    assert 0 < max(max_group_sizes) <= 1000


@pytest.mark.parametrize(
    "method", [*GREEDY_METHODS, LOWEST_TOTAL_TAX], ids=lambda method: method.name
)
def test_skewed_holding_with_distinct_prices_respects_task_row_limit(spark, method):
    trades_df = spark.range(6000).selectExpr(
        "1L AS account_id",
        "'AAA' AS code",
        "date_add(DATE '2020-01-01', 130 * int(id % 7)) AS trade_date",
        "if(id % 3 = 0, 'Sell', 'Buy') AS side",
        "1 + id % 11 AS quantity",
        "CAST(id * 7919 % 10007 / 100 AS decimal(16,5)) AS unit_price",
        "id AS contract_note",
    )
    original_choose = method.choose

    def choose_with_row_limit(book) -> None:
        if max(map(len, book.holdings)) > 1000:
            raise MemoryError
        original_choose(book)

    def summarise_matches(matches_df):
        if method is not LOWEST_TOTAL_TAX:
            return to_multiset(matches_df)
        taxable_total_df = with_gains(matches_df, STANDARD_RULES).agg(
            F.sum("taxable_gain")
        )
        return to_multiset(taxable_total_df), to_multiset(
            matches_df.groupBy("sell_note").sum("quantity")
        )

    unsplit_result = summarise_matches(match_sales(movements(trades_df), method))
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        assert (
            summarise_matches(
                match_sales(
                    movements(trades_df), replace(method, choose=choose_with_row_limit)
                )
            )
            == unsplit_result
        )


@pytest.mark.parametrize("batch_size", ["1", "7"])
def test_allocations_are_independent_of_arrow_batch_size(spark, batch_size):
    trades = make_random_ledger(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        allocations = to_multiset(
            allocate(movements(make_dataframe(spark, "trades", trades))),
            *ALLOCATION_COLUMNS,
        )
    assert allocations == brute_force.pieces(trades, "highest_cost", STANDARD_RULES)


def test_date_ordered_methods_match_same_quantity_per_sale(spark):
    methods = [HIGHEST_COST, FIFO, LIFO, LOWEST_TAX]
    matches_df = match_sales_by_each(
        movements(make_dataframe(spark, "trades", make_random_ledger(4))), methods
    )
    sale_totals = to_multiset(
        matches_df.groupBy("method", "account_id", "sell_note")
        .sum("quantity")
        .drop("method")
    )
    assert set(sale_totals.values()) == {len(methods)}


def test_preserves_precision_for_extreme_prices_and_quantities(spark):
    large_quantity = 2**62
    value_overrides = {"trade_value": Decimal(0), "total_value": None}
    trades = [
        make_trade(
            "AAA",
            "2021-01-01",
            large_quantity,
            "99999999999.99998",
            2**63 - 1,
            **value_overrides,
        ),
        make_trade(
            "AAA", "2021-01-01", 1, "99999999999.99999", -(2**63), **value_overrides
        ),
        make_trade(
            "AAA", "2021-01-02", -large_quantity, "0.00001", 0, **value_overrides
        ),
    ]
    matches_df = match_sales(movements(make_dataframe(spark, "trades", trades)))
    assert rows(matches_df, "buy_note", "quantity") == [
        (-(2**63), 1),
        (2**63 - 1, large_quantity - 1),
    ]


def test_links_reference_matched_trade_ids(spark, awkward_dir):
    links = lots.trade_mapping(spark, awkward_dir).collect()
    trades_by_id = {row["trade_id"]: row for row in read_table(awkward_dir, "trades")}
    assert len({link.link_id for link in links if link.link_id > 0}) == len(links)

    link_counts = Counter()
    for link in links:
        sale = trades_by_id[link.sell_trade_id]
        lot = trades_by_id[link.buy_trade_id]
        assert (link.code, link.sell_date, link.buy_date) == (
            sale["code"],
            sale["trade_date"],
            lot["trade_date"],
        )
        link_counts[link.account_id, sale["contract_note"], lot["contract_note"]] += 1
    expected = brute_force.pieces(
        list(trades_by_id.values()), "highest_cost", STANDARD_RULES
    )
    assert link_counts == Counter(
        allocation[:3] for allocation in expected if None not in allocation
    )
