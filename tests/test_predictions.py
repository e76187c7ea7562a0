"""Check that models are accurate on held-out data and free of data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import cycle
from statistics import mean, median

import numpy as np
import pytest

from lotledger.plans import gains, lots, predictions
from tests.support.tables import (
    to_multiset,
    read_table,
    rows,
    run_sql,
    make_trade,
    write_tables,
)

LAST_TRAINING_DAY = date(2022, 6, 30)


def test_fee_model_beats_median_baseline_without_leakage(spark, sample_dir, tmp_path):
    trades = [
        row
        for row in read_table(sample_dir, "trades")
        if row["side"] in ("Buy", "Sell")
    ]
    median_fee = median(
        row["brokerage_gst"] for row in trades if row["trade_date"] <= LAST_TRAINING_DAY
    )
    fees = rows(
        predictions.learn_brokerage(spark, sample_dir),
        "trade_id",
        "predicted_fee",
        "brokerage_gst",
    )
    holdout_ids = [
        row["trade_id"] for row in trades if row["trade_date"] > LAST_TRAINING_DAY
    ]
    assert [row[0] for row in fees] == sorted(holdout_ids)
    baseline_mae = float(mean(abs(median_fee - fee) for *_, fee in fees))
    assert (
        mean(abs(predicted_fee - float(fee)) for _, predicted_fee, fee in fees)
        < 0.25 * baseline_mae
    )

    masked_fields = {"brokerage_gst": Decimal(999), "gst": None, "total_value": None}
    masked_trades = [
        row | masked_fields if row["trade_date"] > LAST_TRAINING_DAY else row
        for row in reversed(trades)
    ]
    masked_result_df = predictions.learn_brokerage(
        spark, write_tables(tmp_path, trades=masked_trades)
    )
    assert rows(masked_result_df, "trade_id", "predicted_fee") == [
        row[:2] for row in fees
    ]


def test_predicted_fee_is_zero_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, trades=[make_trade("AAA", "2022-07-01", 1, 1, 1)])
    assert rows(predictions.learn_brokerage(spark, data_dir), "predicted_fee") == [
        (0.0,)
    ]


def test_segments_have_low_inertia_and_are_independent_of_row_order(
    spark, sample_dir, tmp_path
):
    segmented = rows(predictions.investor_segments(spark, sample_dir))
    _, num_trades, num_securities, sale_share, mean_value, labels = np.array(
        segmented
    ).T
    features = np.column_stack(
        [sale_share, np.log(num_trades), np.log(num_securities), np.log1p(mean_value)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), labels.astype(int)].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98

    reversed_dir = write_tables(tmp_path, trades=read_table(sample_dir, "trades")[::-1])
    assert rows(predictions.investor_segments(spark, reversed_dir)) == segmented


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_each_account_profile_gets_own_segment_even_if_rare(spark, tmp_path, kinds):
    quantities = [*range(1, kinds + 1), *[1] * 200]
    trades = [
        make_trade("AAA", "2021-01-01", quantity, 1, 1, account_id=account_id)
        for account_id, quantity in enumerate(quantities)
    ]
    assert (
        len(
            to_multiset(
                predictions.investor_segments(
                    spark, write_tables(tmp_path, trades=trades)
                ),
                "segment",
            )
        )
        == kinds
    )


def test_sale_propensity_meets_auc_threshold_without_leakage(
    spark, sample_dir, tmp_path
):
    scored = rows(predictions.sale_propensity(spark, sample_dir))
    sold_scores, unsold_scores = (
        np.array([row[4] for row in scored if row[3] == label])
        for label in (True, False)
    )
    assert (np.sign(sold_scores[:, None] - unsold_scores).mean() + 1) / 2 >= 0.72

    holdings_sql = """SELECT account_id, code,
                     sum(if(side = 'Buy', 1, -1) * abs(quantity) * (trade_date < '2022-07-01')::INT) AS held,
                     bool_or(side = 'Sell' AND trade_date BETWEEN '2022-07-01' AND '2023-06-30')
              FROM trades WHERE side IN ('Buy', 'Sell') GROUP BY ALL HAVING held > 0"""
    assert Counter(row[:4] for row in scored) == to_multiset(
        run_sql(sample_dir, holdings_sql)
    )

    training_trades = [
        row
        for row in read_table(sample_dir, "trades")
        if row["trade_date"] <= LAST_TRAINING_DAY
    ]
    training_only_df = predictions.sale_propensity(
        spark, write_tables(tmp_path, trades=training_trades[::-1])
    )
    assert [row[4] for row in rows(training_only_df)] == [row[4] for row in scored]


def test_inferred_industry_groups_agree_with_held_out_listings(
    spark, sample_dir, tmp_path
):
    inferred_groups = rows(predictions.infer_industry_group(spark, sample_dir))
    assert (
        mean(predicted == listed for _, predicted, listed in inferred_groups if listed)
        >= 0.55
    )

    input_tables = {
        name: read_table(sample_dir, name) for name in ("companies", "trades")
    }
    labelled_codes = {
        row["code"]
        for row in input_tables["companies"]
        if row["industry_group"] not in (None, "Unknown")
    }
    assert [row[0] for row in inferred_groups] == sorted(
        {row["code"] for table in input_tables.values() for row in table}
        - labelled_codes
    )
    without_listings_df = predictions.infer_industry_group(
        spark, write_tables(tmp_path, **input_tables)
    )
    assert rows(without_listings_df) == [
        (code, predicted, None) for code, predicted, _ in inferred_groups
    ]


def test_estimated_costs_are_close_to_held_out_buy_prices(spark, sample_dir, tmp_path):
    trades = read_table(sample_dir, "trades")
    matches = (
        gains.realised_gains(spark, sample_dir)
        .filter("account_id % 5 = 0 AND quantity = sell_shares")
        .collect()
    )
    notes_by_trade_id = {row["trade_id"]: row["contract_note"] for row in trades}
    actual_prices = {
        (row.account_id, notes_by_trade_id[row.sell_trade_id]): row.buy_price
        for row in matches
        if row.buy_price
    }

    data_dir = write_tables(
        tmp_path,
        trades=[row for row in trades if row["account_id"] % 5 or row["side"] != "Buy"],
    )
    estimates_df = predictions.estimate_missing_cost(spark, data_dir)
    shortfall_columns = ("account_id", "sell_note", "unmatched")
    assert to_multiset(estimates_df, *shortfall_columns) == to_multiset(
        lots.unmatched_sales(spark, data_dir), *shortfall_columns
    )
    estimated_prices = {
        (row.account_id, row.sell_note): row.estimated_price
        for row in estimates_df.collect()
    }
    assert len(actual_prices) > 100
    assert (
        median(
            abs(estimated_prices[sale_key] / price - 1)
            for sale_key, price in actual_prices.items()
        )
        < 0.2
    )


def test_imputes_missing_lot_from_typical_holding_period_and_as_of_price(
    spark, tmp_path
):
    other_account_trades = [
        make_trade("AAA", trade_date, quantity, price, note, account_id=account_id)
        for account_id in range(2, 7)
        for note, (trade_date, quantity, price) in enumerate(
            [("2020-01-01", 10, 4), ("2021-02-04", -10, 9)]
        )
    ]
    unmatched_sales = [
        make_trade("AAA", "2021-03-01", -10, 10, 1),
        make_trade("ZZZ", "2021-03-01", -5, 3, 2),
    ]
    estimates_df = predictions.estimate_missing_cost(
        spark, write_tables(tmp_path, trades=other_account_trades + unmatched_sales)
    )
    assert [row[6:] for row in rows(estimates_df)] == [
        (date(2020, 1, 26), 4, 40, 60, 30, "security", "earlier_trades"),
        (date(2020, 1, 26), 3, 15, 0, 0, "ledger", "later_trades"),
    ]


def test_holding_period_shrinks_towards_ledger_prior_with_few_matches(spark, tmp_path):
    typical_holdings = [("AAA", "2020-01-01", "2020-04-10")] * 9
    trades = [
        make_trade(code, trade_date, quantity, 1, quantity + 2, account_id=account_id)
        for account_id, (code, *trade_dates) in enumerate(
            [*typical_holdings, ("ZZZ", "2019-01-01", "2020-12-01")], 2
        )
        for trade_date, quantity in zip(trade_dates, (1, -1))
    ]
    data_dir = write_tables(
        tmp_path, trades=[*trades, make_trade("ZZZ", "2021-07-20", -1, 1, 1)]
    )
    # The weighted mean of one 700-day match and the ledger-wide prior of 100 days (weight 5) is 200 days.
    assert rows(
        predictions.estimate_missing_cost(spark, data_dir), "estimated_buy_date"
    ) == [(date(2021, 1, 1),)]


def make_market_trades(code: str, *prices: str) -> list[dict]:
    """Build one purchase per price for a separate account, on consecutive days from 1 September 2021."""
    trade_dates = (
        date(2021, 9, 1) + timedelta(days=offset) for offset in range(len(prices))
    )
    return [
        make_trade(
            code,
            trade_date,
            1,
            price,
            trade_date.day + 100 * ord(code[0]),
            account_id=2,
        )
        for trade_date, price in zip(trade_dates, prices)
    ]


def test_adjusts_for_consolidations_and_splits_but_not_price_outliers(spark, tmp_path):
    trades = [
        *make_market_trades("CON", "1", "1.02", "10.4", "10.1"),
        make_trade("CON", "2021-01-01", 1000, 1, 1),
        make_trade("CON", "2021-10-01", -60, 11, 2),
        *make_market_trades("SPL", "30", "31", "10", "10.2"),
        make_trade("SPL", "2020-01-01", 10, 24, 3),
        make_trade("SPL", "2021-10-01", -30, 10, 4),
        *make_market_trades("ERR", "2", "2", "200", "2", "2"),
        make_trade("ERR", "2021-08-01", 10, 2, 5),
        make_trade("ERR", "2021-10-01", -10, 3, 6),
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    assert rows(
        predictions.share_reorganisations(spark, data_dir),
        "code",
        "effective_date",
        "kind",
        "ratio",
    ) == [
        ("CON", date(2021, 9, 3), "consolidation", 10),
        ("SPL", date(2021, 9, 3), "split", 3),
    ]
    restated_df = predictions.consolidation_adjusted_gains(
        spark, data_dir, last_year=2022
    ).filter("account_id = 1")
    assert rows(restated_df.drop("account_id")) == [
        ("CON", 2021, True, 0, 0, 1000, 1000, 0, 0, 1000, 1000),
        ("CON", 2022, True, 600, 600, 940, 940, 60, 60, 40, 400),
        ("ERR", 2022, False, 10, 10, 0, 0, 10, 10, 0, 0),
        ("SPL", 2020, True, 0, 0, 10, 240, 0, 0, 10, 240),
        ("SPL", 2021, True, 0, 0, 10, 240, 0, 0, 10, 240),
        ("SPL", 2022, True, -140, -140, 0, 0, 60, 30, 0, 0),
    ]


def test_retains_repeated_large_reorganisations_and_restates_latest_year(
    spark, tmp_path
):
    trades = [
        *make_market_trades("BIG", *["1", "1", "100", "100"] * 2, "1", "1"),
        make_trade("BIG", "2021-09-03", 3, 100, 1),
        make_trade("BIG", "2023-09-01", -300, 2, 2),
        *make_market_trades(
            "WILD",
            *(price for power in range(5) for price in [f"1E{3 * power - 4}"] * 2),
        ),
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    detected_events = to_multiset(
        predictions.share_reorganisations(spark, data_dir),
        "code",
        "ratio",
        "is_erratic",
    )
    assert detected_events == {("BIG", 100, False): 4, ("WILD", 1000, True): 4}
    restated_df = predictions.consolidation_adjusted_gains(spark, data_dir).filter(
        "account_id = 1 AND fy = 2024"
    )
    assert rows(restated_df, "is_restated", "recorded_gain", "adjusted_gain") == [
        (True, -294, 300)
    ]


def test_detects_reorganisations_injected_into_sample_ledger(
    spark, sample_dir, tmp_path
):
    trades = read_table(sample_dir, "trades")
    codes_with_events = {
        code
        for (code,) in rows(
            predictions.share_reorganisations(spark, sample_dir), "code"
        )
    }
    dates_by_code = defaultdict(set)
    for row in trades:
        dates_by_code[row["code"]].add(row["trade_date"])
    codes = sorted(
        code
        for code in dates_by_code
        if len(dates_by_code[code]) >= 20 and code not in codes_with_events
    )
    factors = cycle(map(Decimal, ["5", "10", "20", "50", "100", "0.25", "0.2", "0.1"]))
    injected = {
        code: (
            sorted(dates_by_code[code])[len(dates_by_code[code]) // 2],
            next(factors),
        )
        for code in codes
    }
    for row in trades:
        effective_date, factor = injected.get(row["code"], (date.max, 1))
        if row["trade_date"] >= effective_date:
            row |= {
                "unit_price": round(row["unit_price"] * factor, 5),
                "quantity": int(row["quantity"] / factor),
            }

    detected_events = predictions.share_reorganisations(
        spark, write_tables(tmp_path, trades=trades)
    ).collect()
    detected_events = [
        event for event in detected_events if event.code not in codes_with_events
    ]
    true_positives = [
        event
        for event in detected_events
        if event.effective_date == injected[event.code][0]
    ]
    ratio_matches = [
        event
        for event in true_positives
        if event.ratio == max(injected[event.code][1], 1 / injected[event.code][1])
    ]
    assert len(injected) >= 50
    assert len(true_positives) >= 0.9 * len(injected), "recall"
    assert len(detected_events) - len(true_positives) <= 0.05 * len(
        injected
    ), "false alarms"
    assert len(ratio_matches) >= 0.7 * len(true_positives), "exact ratios"


def test_infers_nonstandard_ratio_from_closed_positions(spark, tmp_path):
    trades = make_market_trades("ODD", "1", "1", "7.8", "7.9")
    for account_id, buy_quantity, sell_quantity in (
        (3, 7003, 1000),
        (4, 1400, 200),
        (5, 1400, 100),
    ):
        trades.append(
            make_trade("ODD", "2021-08-01", buy_quantity, 1, 1, account_id=account_id)
        )
        trades.append(
            make_trade("ODD", "2021-10-01", -sell_quantity, 8, 2, account_id=account_id)
        )
    events_df = predictions.share_reorganisations(
        spark, write_tables(tmp_path, trades=trades)
    )
    assert rows(events_df, "ratio", "ratio_basis") == [(7, "sell_outs")]


def test_recorded_values_reconcile_with_holdings_and_gains_jobs(spark, awkward_dir):
    restated_df = predictions.consolidation_adjusted_gains(
        spark, awkward_dir, last_year=2024
    )
    closing_df = restated_df.filter("recorded_closing_shares > 0")
    holdings_df = lots.year_end_holdings(spark, awkward_dir, last_year=2024)
    key_columns = ("account_id", "code", "fy")
    assert to_multiset(
        closing_df, *key_columns, "recorded_closing_shares", "recorded_closing_cost"
    ) == to_multiset(holdings_df, *key_columns, "shares", "cost")
    yearly_gains_df = gains.taxable_gain_by_year(spark, awkward_dir)
    assert rows(restated_df.groupBy().sum("recorded_taxable_gain")) == rows(
        yearly_gains_df.groupBy().sum("taxable_gain")
    )


@pytest.mark.parametrize(
    ("job", "sound"),
    [
        (predictions.learn_brokerage, "predicted_fee BETWEEN 0 AND 20"),
        (predictions.investor_segments, "segment BETWEEN 0 AND 3"),
        (predictions.sale_propensity, "probability BETWEEN 0 AND 1"),
        (
            predictions.infer_industry_group,
            "predicted_group IN ('Mining', 'All', 'Shops')",
        ),
        (
            predictions.estimate_missing_cost,
            "estimated_buy_date <= sell_date AND estimated_cost >= 0",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_predictions_are_valid_on_edge_cases(spark, awkward_dir, job, sound):
    assert set(to_multiset(job(spark, awkward_dir).selectExpr(sound))) == {(True,)}
