"""Tests for annual report metrics under each tax rule, and for the CSV report output."""

import csv
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from lotledger import TaxRules, Warehouse
from lotledger.operators.skew import ROWS_PER_TASK_SETTING
from lotledger.plans import lots, reports, tax_year
from lotledger.sources.report_files import Report
from tests.support.tables import rows, settings, make_trade, write_tables
from tests.support.worked_example import LEDGER

EXACT_YEAR = TaxRules(pad_days=0)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
METRIC_COLUMNS = (
    "sell_quantity",
    "buy_quantity",
    "net_quantity",
    "total_expenses",
    "total_gain",
    "total_taxable_gain",
)


@pytest.fixture
def example(tmp_path) -> str:
    return write_tables(tmp_path, trades=LEDGER)


def test_totals_match_worked_example(spark, example):
    assert rows(
        reports.security_totals(spark, example, rules=EXACT_YEAR),
        "code",
        *METRIC_COLUMNS,
    ) == [
        ("AAA", -120, 120, 0, Decimal("32.4"), 40, -30),
        ("BBB", -20, 20, 0, 36, 40, 30),
        ("CCC", -15, 10, -5, 24, 0, 0),
        ("DDD", -10, 10, 0, 24, 20, 10),
        ("EEE", -12, 12, 0, Decimal("26.4"), 12, 12),
        ("FFF", -20, 20, 0, Decimal("26.4"), 20, 20),
        ("GGG", -16, 16, 0, Decimal("43.2"), 6, 6),
        ("HHH", -20, 20, 0, 30, 20, 15),
    ]
    grand_total = rows(
        reports.grand_totals(spark, example, rules=EXACT_YEAR), *METRIC_COLUMNS
    )
    assert grand_total == [(-233, 228, -5, Decimal("242.4"), 158, 63)]


@pytest.mark.parametrize(
    ("rules", "code", "figure", "expected"),
    [
        (TaxRules(), "HHH", "total_taxable_gain", 30),
        (TaxRules(same_day=False), "CCC", "net_quantity", -15),
        (TaxRules(add_gst=False), "DDD", "total_expenses", 22),
        (TaxRules(discount_after_days=363), "BBB", "total_taxable_gain", 20),
        (TaxRules(discount_rate=Decimal("0.25")), "DDD", "total_taxable_gain", 15),
    ],
)
def test_security_totals_apply_each_tax_rule(
    spark, example, rules, code, figure, expected
):
    assert (
        dict(
            rows(reports.security_totals(spark, example, rules=rules), "code", figure)
        )[code]
        == expected
    )


def test_same_day_purchases_can_be_excluded_from_candidates_and_history(spark, example):
    rules = TaxRules(same_day=False)
    assert (
        lots.candidate_lots(spark, example, rules=rules)
        .filter("code = 'CCC'")
        .isEmpty()
    )
    assert rows(
        reports.sale_history(spark, example, rules=rules).filter("code = 'CCC'"),
        "contract_note",
    ) == [(302,)]


def test_rejects_invalid_discount_rate():
    with pytest.raises(ValueError, match="discount_rate"):
        TaxRules(discount_rate=Decimal(2))


def test_history_can_count_purchase_once_per_sale(spark, example):
    for per_sale, expected_quantity in ((False, 100), (True, 200)):
        history_df = reports.history_by_age(spark, example, per_sale=per_sale).filter(
            "code = 'FFF' AND side = 'Buy'"
        )
        assert rows(history_df, "quantity") == [(expected_quantity,)]


def read_report_rows(warehouse: str, title: str) -> list[tuple]:
    """Return (account, index, code, date) for each report row, in part-file order."""
    part_files = sorted(
        Path(warehouse, f"reports/2022_{title}/edition=1").glob("part-*.csv")
    )
    assert len(part_files) > 1
    report_rows = []
    for file in part_files:
        header, *lines = csv.reader(file.read_text().splitlines())
        assert header[:7] == [
            "index",
            "Account",
            "Code",
            "Date",
            "Type",
            "Typeord",
            "Qty",
        ]
        report_rows += [
            (int(account), int(index), code, day)
            for index, account, code, day, *_ in lines
        ]
    return report_rows


@pytest.mark.parametrize("rows_per_task", ["200000", "100"])
def test_report_files_are_sorted_by_account_and_index(
    spark, sample_dir, warehouse, rows_per_task
):
    with settings(spark, NO_COALESCE_CONF | {ROWS_PER_TASK_SETTING: rows_per_task}):
        report_df = reports.grand_total_report(spark, sample_dir, warehouse=warehouse)
    actual = read_report_rows(warehouse, "GrandTotalProfitLoss")
    assert actual == [
        (*key, str(day))
        for *key, day in rows(report_df, "account_id", "row_index", "code", "line_date")
    ]


def test_tax_year_reports_differ_only_in_grand_totals(spark, awkward_dir, warehouse):
    with settings(spark, NO_COALESCE_CONF):
        tax_year.tax_year_run(spark, awkward_dir, warehouse=warehouse)
    full_rows, base_rows = (
        read_report_rows(warehouse, title)
        for title in ("GrandTotalProfitLoss", "ProfitLoss")
    )
    assert full_rows == sorted(full_rows)
    by_account = groupby(
        (row for row in full_rows if row[2] != "ZZZ_Total"), key=lambda row: row[0]
    )
    assert base_rows == [
        (account, index, *row[2:])
        for account, lines in by_account
        for index, row in enumerate(lines)
    ]


def test_special_character_codes_round_trip_through_csv(spark, tmp_path, warehouse):
    # Synthetic codes that cover CSV quoting, escaping and parsing edge cases.
    codes = ["", " ", " A ", "\tA", "#A", "null", "7E21", "A,B"]
    codes += ['A"B', '"', '""', "A\\", '\\"', "A\nB", "A\r\nB", "A\rB"]
    sales = [
        make_trade(code, "2022-01-01", -1, 1, note) for note, code in enumerate(codes)
    ]
    data_dir = write_tables(tmp_path, trades=sales)
    for edition in (1, 2):
        report_df = reports.profit_loss_report(spark, data_dir, warehouse=warehouse)
        assert rows(
            report_df.filter("line_type = 'Sell'"), "contract_note", "code"
        ) == list(enumerate(codes))
        latest_path = Report(
            Warehouse(spark, data_dir, warehouse), 2022, "ProfitLoss"
        ).latest_edition()
        assert latest_path.endswith(f"2022_ProfitLoss/edition={edition}")
    assert any(
        '"A""B"' in file.read_text() for file in Path(warehouse).rglob("part-*.csv")
    )


def test_taxpayer_files_split_both_reports_by_account(
    spark, awkward_dir, warehouse, tiny_tasks
):
    reports.taxpayer_report_files(spark, awkward_dir, warehouse=warehouse)
    report_jobs = {
        "ProfitLoss": reports.profit_loss_report,
        "GrandTotalProfitLoss": reports.grand_total_report,
    }
    for title, job in report_jobs.items():
        all_rows = rows(job(spark, awkward_dir))
        expected = [
            [str(index), str(account), *map(str, rest)]
            for account, index, *rest in all_rows
        ]
        for account, account_rows in groupby(expected, key=lambda row: row[1]):
            with Path(warehouse, "taxpayers", account, f"2022_{title}.csv").open(
                newline="", encoding="utf-8"
            ) as file:
                header, *lines = csv.reader(file)
            assert header[:4] == ["index", "Account", "Code", "Date"] and lines == list(
                account_rows
            )


def test_single_taxpayer_run_overwrites_only_their_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trades=[*LEDGER, *(row | {"account_id": 2} for row in LEDGER[:4])]
    )
    warehouse = str(tmp_path / "a warehouse")

    def read_files() -> dict[Path, str]:
        return {
            file: file.read_text() for file in Path(warehouse, "taxpayers").glob("*/*")
        }

    summaries = rows(
        reports.taxpayer_report_files(spark, data_dir, warehouse=warehouse)
    )
    original = read_files()
    for file in original:
        file.write_text("outdated")
    assert (
        rows(
            reports.taxpayer_report_files(
                spark, data_dir, warehouse=warehouse, account_id=2
            )
        )
        == summaries[2:]
    )
    assert summaries[3] == (
        2,
        "2022_ProfitLoss.csv",
        4,
        1,
        2,
        1,
        Decimal("32.4"),
        40,
        -30,
    )
    assert read_files() == {
        file: text if file.parent.name == "2" else "outdated"
        for file, text in original.items()
    }
