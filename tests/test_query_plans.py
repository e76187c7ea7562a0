"""Tests that physical query plans limit shuffles and keep pushdown and pruning optimisations."""

import re
from datetime import date

import pytest

from lotledger import Warehouse
from lotledger.catalog import JOBS
from tests.support.tables import settings

# Maximum number of (shuffles, lot-matching passes) allowed for each job.
PLAN_BUDGETS = {
    "account_trades": (0, 0),
    "constraint_violations": (0, 0),
    "trade_arithmetic_checks": (0, 0),
    "year_sales": (1, 0),
    "swapped_date_suspects": (1, 0),
    "running_positions": (2, 0),
    "holding_episodes": (2, 0),
    "daily_security_prices": (2, 0),
    "candidate_lots": (5, 0),
    "match_lots_fifo": (1, 1),
    "match_lots_by_price": (1, 1),
    "profit_loss_lines": (1, 1),
    "security_totals": (2, 1),
    "taxable_gain_by_year": (2, 1),
    "open_lots": (2, 1),
    "compare_lot_methods": (3, 1),
    "loss_carry_forward": (3, 1),
}


@pytest.fixture
def plan_of(spark, capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_formatted_plan


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_shuffles_stay_within_budget(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    max_shuffles, max_passes = PLAN_BUDGETS[name]
    assert len(re.findall(r"\) Exchange", plan)) <= max_shuffles
    assert len(re.findall(r"\) MapInArrow", plan)) <= max_passes
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_predicate_pushdown_and_column_pruning_apply_below_matcher(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["security_totals"](spark, sample_dir))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        "LessThanOrEqual(trade_date,2022-07-01)" in filters
        for filters in pushed_filters
    )
    assert not re.search("ReadSchema: .*(company|source_file|total_value)", plan)


@pytest.mark.parametrize(
    "name", ["account_trades", "profit_loss_lines", "grand_totals"]
)
def test_account_filter_is_pushed_down(spark, sample_dir, plan_of, name):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(JOBS[name](spark, sample_dir, account_id=7))
    )
    assert pushed_filters and all(
        "EqualTo(account_id,7)" in filters for filters in pushed_filters
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    for name in ("top_gains_and_losses", "candidate_lots"):
        assert re.search(
            r"row_number\(\), \d, Partial", plan_of(JOBS[name](spark, sample_dir))
        )


def test_ledger_scan_prunes_year_partitions(spark, awkward_dir, warehouse, plan_of):
    JOBS["replace_ledger"](spark, awkward_dir, warehouse=warehouse)
    year_trades_df = Warehouse(spark, awkward_dir, warehouse).trades(
        date(2021, 7, 1), date(2022, 6, 30)
    )
    assert re.search(r"PartitionFilters: .*>= 2022.*<= 2022", plan_of(year_trades_df))
