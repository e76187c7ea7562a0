"""Tests for gains, advice and returns against hand-calculated results. Brokerage is 11 per trade unless overridden."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from lotledger import STANDARD_RULES
from lotledger.plans import advice, gains, ledger, lodged, reports
from lotledger.schemas import ALLOCATION_COLUMNS
from tests.support import brute_force
from tests.support.tables import read_table, rows, make_trade, write_tables


def make_numbered_trades(*trade_specs: tuple, **overrides) -> list[dict]:
    """Build trades from (code, date, quantity, price) tuples, numbering contract notes from 1."""
    return [
        make_trade(*spec, note, **overrides) for note, spec in enumerate(trade_specs, 1)
    ]


def test_gain_can_be_taxed_as_loss_and_latest_lot_breaks_ties(spark, tmp_path):
    trades = make_numbered_trades(
        ("MIX", "2020-01-06", 100, 1),
        ("MIX", "2020-02-03", 100, 1),
        ("MIX", "2021-09-01", 100, 6),
        ("MIX", "2022-01-10", -200, 4),
        *[("TIE", "2021-08-02", 10, 2)] * 3,
        *(("TIE", f"2021-10-0{day}", -4, 3) for day in (1, 2, 3)),
    )
    data_dir = write_tables(tmp_path, trades=trades)
    lots_df = reports.profit_loss_lines(spark, data_dir).filter("line_type = 'Buy'")
    assert rows(lots_df, "sell_note", "contract_note", "quantity", "taxable_gain") == [
        (4, 2, 100, 150),
        (4, 3, 100, -200),
        (8, 7, 4, 4),
        (9, 7, 4, 4),
        (10, 6, 2, 2),
        (10, 7, 2, 2),
    ]
    totals_df = reports.security_totals(spark, data_dir)
    assert rows(totals_df, "code", "total_gain", "total_taxable_gain") == [
        ("MIX", 100, -50),
        ("TIE", 12, 12),
    ]


def test_discounted_net_gains_are_not_rounded_per_sale(spark, tmp_path):
    trades = make_numbered_trades(
        ("AAA", "2019-01-01", 3, 1),
        *[("AAA", "2021-01-01", -1, 4)] * 2,
        brokerage_gst=Decimal(1),
    )
    # Each sale nets 3 - 0.333333 - 1 = 1.666667, so after the 50% discount the two gains sum to exactly 1.666667.
    result_df = gains.net_gains_after_fees(spark, write_tables(tmp_path, trades=trades))
    assert rows(result_df) == [
        (1, 2021, 6, Decimal("0.666666"), 2, Decimal("3.333334"), Decimal("1.666667"))
    ]


def test_losses_carry_forward_across_inactive_years_but_not_back(spark, tmp_path):
    sell_prices = {2019: 13, 2020: 2, 2022: 15, 2023: 17}
    trade_specs = (
        (f"Y{fy}", f"{fy}-01-01", *leg)
        for fy in sell_prices
        for leg in ((10, 10), (-10, sell_prices[fy]))
    )
    assert rows(
        gains.loss_carry_forward(
            spark, write_tables(tmp_path, trades=make_numbered_trades(*trade_specs))
        )
    ) == [
        (1, 2019, 30, 0, 30, 0),
        (1, 2020, -80, 0, 0, 80),
        (1, 2021, 0, 80, 0, 80),
        (1, 2022, 50, 80, 0, 30),
        (1, 2023, 70, 30, 40, 0),
    ]


def test_groups_trades_into_holding_episodes(spark, tmp_path):
    trade_specs = [
        (1, -5, 1),
        (2, 10, 2),
        (3, 5, 4),
        (4, -20, 3),
        (5, -1, 3),
        (6, 7, 1),
        (6, -7, 2),
        (7, 4, 5),
    ]
    trades = make_numbered_trades(
        *(
            ("AAA", date(2021, 1, day), shares, price)
            for day, shares, price in trade_specs
        )
    )
    assert [
        row[2:]
        for row in rows(
            ledger.holding_episodes(spark, write_tables(tmp_path, trades=trades))
        )
    ] == [
        (date(2021, 1, 2), date(2021, 1, 4), 3, 40, 60, 15),
        (date(2021, 1, 6), date(2021, 1, 6), 2, 7, 14, 0),
        (date(2021, 1, 7), None, 1, 20, 0, 4),
    ]


def test_compares_lodged_and_computed_allocations(spark, tmp_path):
    trades = make_numbered_trades(
        ("AAA", "2019-01-01", 10, 1),
        ("AAA", "2021-01-01", 10, 4),
        *[("AAA", "2021-03-01", -10, 5)] * 2,
    )
    allocations = [
        dict(
            zip(
                ALLOCATION_COLUMNS, (1, "AAA", 3, buy_note, -10, date(2020, 1, 1), None)
            )
        )
        for buy_note in (1, 1, 404)
    ]
    result_df = lodged.lodged_versus_matched(
        spark, write_tables(tmp_path, trades=trades, lodged_allocations=allocations)
    )
    assert rows(result_df) == [(1, 2021, 1, 20, 10, 10)]


def test_loss_harvesting_stops_once_gain_is_offset(spark, tmp_path):
    trades = make_numbered_trades(
        ("WIN", "2022-08-01", 10, 1),
        ("WIN", "2023-01-01", -10, 6),
        *(("DIP", "2022-09-01", 10, price) for price in (3, 5, 4)),
        ("DIP", "2023-05-31", 1, 2),
        ("DIP", "2023-06-01", 1, 1),
    )
    result_df = advice.loss_harvest_candidates(
        spark, write_tables(tmp_path, trades=trades)
    )
    assert rows(result_df) == [
        (1, 1, "DIP", 4, 10, 2, 30, 30, 50),
        (1, 2, "DIP", 5, 10, 2, 20, 50, 50),
    ]


def test_wash_sale_window_covers_days_1_to_30_after_sale(spark, tmp_path):
    repurchases = (
        ("AAA", day, shares, 1)
        for day, shares in (("2021-03-01", 1), ("2021-03-31", 2), ("2021-04-01", 4))
    )
    trades = make_numbered_trades(
        ("AAA", "2021-01-01", 10, 5), ("AAA", "2021-03-01", -10, 3), *repurchases
    )
    result_df = advice.wash_sales(spark, write_tables(tmp_path, trades=trades))
    assert rows(result_df) == [
        (1, "AAA", 2, date(2021, 3, 1), 10, -20, 1, 2, date(2021, 3, 31))
    ]


def test_reports_narrowly_missed_and_upcoming_discounts(spark, tmp_path):
    trades = make_numbered_trades(
        *(
            ("OUT", day, 10, 1)
            for day in ("2021-01-01", "2021-01-02", "2021-01-31", "2021-02-01")
        ),
        ("OUT", "2022-01-01", -40, 3),
        *(("HLD", day, 10, 1) for day in ("2022-06-30", "2022-08-29", "2022-08-30")),
        ("HLD", "2023-06-30", 1, 4),
    )
    data_dir = write_tables(tmp_path, trades=trades)
    assert rows(advice.missed_discounts(spark, data_dir)) == [
        (1, "OUT", 5, date(2022, 1, 1), 2, 20, 20, 30)
    ]
    upcoming_df = advice.discount_countdown(spark, data_dir)
    assert rows(upcoming_df, "buy_note", "days_to_wait", "taxable_saving") == [
        (7, 60, 15)
    ]


def test_portfolio_returns_include_sold_and_held_shares(spark, tmp_path):
    trades = [
        *make_numbered_trades(
            ("AAA", "2021-06-30", 20, 10),
            ("AAA", "2022-06-30", -10, 11),
            ("ZZZ", "2022-06-30", -9, 9),
        ),
        *make_numbered_trades(
            ("AAA", "2023-06-30", 1, "12.1"), ("AAA", "2023-07-01", 1, 99), account_id=2
        ),
        *make_numbered_trades(("ZZZ", "2022-06-30", -9, 9), account_id=3),
    ]
    # 200 grows to 220, 110 is withdrawn, and the remainder grows to 121: a 10% annual return.
    assert rows(
        advice.portfolio_returns(spark, write_tables(tmp_path, trades=trades))
    ) == [
        (1, 200, 110, 121, 31, pytest.approx(0.1, abs=1e-6)),
        (2, Decimal("12.1"), 0, Decimal("12.1"), 0, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_annual_return_is_irr_of_cash_flows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    as_of = date(2023, 6, 30)
    trades = [
        row for row in read_table(data_dir, "trades") if row["trade_date"] <= as_of
    ]
    trades_by_note = {(row["account_id"], row["contract_note"]): row for row in trades}
    cash_flows = defaultdict(dict)

    def add_cash_flow(account: int, day: date, amount: Decimal) -> None:
        cash_flows[account][day] = cash_flows[account].get(day, 0) + amount

    for account, sell_note, buy_note, quantity in brute_force.pieces(
        trades, "highest_cost", STANDARD_RULES
    ):
        for note, sign in ((buy_note, -1), (sell_note, 1)):
            if None not in (buy_note, note):
                row = trades_by_note[account, note]
                add_cash_flow(
                    account, row["trade_date"], sign * quantity * row["unit_price"]
                )
    for account, market_value in rows(
        advice.unrealised_gains(spark, data_dir), "account_id", "market_value"
    ):
        add_cash_flow(account, as_of, market_value or 0)

    def net_future_value(account: int, rate: float) -> float:
        return sum(
            float(amount) * (1 + rate) ** ((as_of - day).days / 365)
            for day, amount in cash_flows[account].items()
        )

    result_rows = rows(
        advice.portfolio_returns(spark, data_dir),
        "account_id",
        "profit",
        "annual_return",
    )
    assert [row[:2] for row in result_rows] == sorted(
        (account, sum(flows.values())) for account, flows in cash_flows.items()
    )
    for account, _, rate in result_rows:
        assert (rate is not None) == (
            net_future_value(account, -0.99) * net_future_value(account, 10) < 0
        )
        assert (
            rate is None
            or net_future_value(account, rate - 1e-6)
            * net_future_value(account, rate + 1e-6)
            <= 0
        )
