"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import mean, pstdev

import pytest
from pyspark.sql import functions as F

from lotledger.operators import estimates as operators
from lotledger.plans import common_sql, estimates
from tests.support.tables import to_multiset, rows, run_sql, make_trade, write_tables


@pytest.fixture
def many_sales(spark):
    """Generate 300,000 sales over three years, with up to 100,000 accounts per security."""
    return spark.range(300_000).selectExpr(
        "id AS trade_id",
        "if(id % 4 = 0, 0, id % 100003) AS account_id",
        "string(floor(log2(id + 1))) AS code",
        "make_date(2020 + id % 3, 1, 1) AS trade_date",
        "'Sell' AS side",
        "-(id % 1000) AS quantity",
        "CAST(id % 103 AS decimal(16,5)) AS unit_price",
    )


def test_trader_counts_are_within_five_percent(many_sales):
    fy = F.year("trade_date").alias("fy")
    exact_df = many_sales.rollup("code", fy).agg(
        F.count("*"), F.count_distinct("account_id")
    )
    expected = rows(exact_df.filter("code IS NOT NULL").fillna({"fy": 0}))
    estimated = rows(operators.traders_per_security(many_sales))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for (*_, approx_count), (*_, exact_count) in zip(estimated, expected):
        assert approx_count >= 1 and abs(approx_count - exact_count) <= max(
            2, 0.05 * exact_count
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_percentiles_are_observed_values_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matches_by_fy = defaultdict(list)
    for match in run_sql(
        data_dir, f"WITH RECURSIVE {common_sql.MATCHES} FROM matches"
    ).to_pylist():
        matches_by_fy[match["fy"]].append(match)
    quantiles = estimates.approx_holding_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(matches_by_fy)
    for row in quantiles:
        match_count = len(matches_by_fy[row.fy])
        target_rank, tolerance = match_count * row.percent / 100, match_count / 100 + 1
        assert row.matches == match_count
        for column in ("days_held", "gain"):
            ranked = enumerate(
                sorted(match[column] for match in matches_by_fy[row.fy]), 1
            )
            assert row[column] in {
                value for rank, value in ranked if abs(rank - target_rank) <= tolerance
            }


def test_percentiles_preserve_decimal_precision(spark, tmp_path):
    value_overrides = {"trade_value": Decimal(0), "total_value": None}
    trades = [
        make_trade("AAA", "2021-01-01", 999_999_999, 0, 1),
        make_trade(
            "AAA", "2021-01-02", -999_999_999, "98765.43211", 2, **value_overrides
        ),
    ]
    quantiles_df = estimates.approx_holding_quantiles(
        spark, write_tables(tmp_path, trades=trades)
    )
    assert set(rows(quantiles_df, "gain")) == {(999_999_999 * Decimal("98765.43211"),)}


def test_finds_all_heavy_hitters_in_skewed_data(many_sales):
    exact_df = many_sales.groupBy("account_id", "code").count().filter("count >= 300")
    assert (
        rows(
            operators.find_heavy_hitter_holdings(many_sales, 1000),
            "account_id",
            "code",
            "trades",
        )
        == rows(exact_df)
        != []
    )


def test_stratified_sample_is_exactly_sized_unbiased_and_order_independent(many_sales):
    def sample_sales(sales_df, seed: int = 0):
        return operators.stratified_sales_sample(sales_df, Decimal(100_000), 2, seed)

    strata = defaultdict(list)
    samples = defaultdict(list)
    for fy, proceeds in to_multiset(
        many_sales.selectExpr("year(trade_date)", "double(-quantity * unit_price)")
    ).elements():
        strata[fy, "large" if proceeds >= 100_000 else "regular"].append(proceeds)
    for row in sample_sales(many_sales).collect():
        samples[row.fy, row.stratum].append(row)

    assert samples.keys() == strata.keys() and len(strata) == 6
    for (fy, stratum), sample in samples.items():
        population = strata[fy, stratum]
        expected_size = (
            len(population) if stratum == "large" else math.ceil(len(population) / 50)
        )
        assert len({row.trade_id for row in sample}) == len(sample) == expected_size
        assert {(row.stratum_size, row.weight) for row in sample} == {
            (len(population), len(population) / expected_size)
        }
        error = abs(mean(float(row.proceeds) for row in sample) - mean(population))
        assert error <= 4 * pstdev(population) / math.sqrt(expected_size)
    assert (
        to_multiset(sample_sales(many_sales))
        == to_multiset(sample_sales(many_sales.repartition(7)))
        != to_multiset(sample_sales(many_sales, seed=1))
    )
