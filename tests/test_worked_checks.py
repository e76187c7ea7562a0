"""Tests for data quality checks and repairs against hand-calculated results. All rows and defects are synthetic."""

from datetime import date
from decimal import Decimal

from lotledger import Warehouse
from lotledger.plans import gains, ledger, lots, quality, statements, uploads
from lotledger.schemas import ALLOCATION_COLUMNS
from tests.support import tables
from tests.support.tables import (
    to_multiset,
    make_export_line,
    parse_utc_timestamp,
    rows,
    make_trade,
    write_tables,
)

LISTED_ON = date(2023, 1, 2)


def lodged(
    code: str, sell_note: int, buy_note: int, quantity: int, account: int = 1
) -> dict:
    return dict(
        zip(
            ALLOCATION_COLUMNS,
            (account, code, sell_note, buy_note, quantity, date(2021, 3, 1), None),
        )
    )


def listing(*lines: dict) -> list[dict]:
    return [
        {"published_on": LISTED_ON, "line_no": line_no, **line}
        for line_no, line in enumerate([{}, *lines], 1)
    ]


def test_detects_constraint_violations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trades=[
            make_trade("É" * 25, "2021-01-01", -1, 0, 1, gst=None),
            make_trade("A" * 26, "2021-01-01", 1, "-0.00001", 2),
        ],
        accounts=[{"account_id": 7, "name": "n" * 512, "postcode": " " * 513}],
        listing_rows=listing(
            {"code": " ", "company": "", "market_cap": "-1"},
            {"company": "x", "market_cap": "-1.5"},
        ),
    )
    assert rows(quality.constraint_violations(spark, data_dir)) == [
        ("accounts", "7", "postcode", "too_long"),
        ("listing_rows", "2023-01-02|2", "company", "missing"),
        ("listing_rows", "2023-01-02|2", "market_cap", "negative"),
        ("listing_rows", "2023-01-02|3", "code", "missing"),
        ("trades", "2", "code", "too_long"),
        ("trades", "2", "unit_price", "negative"),
    ]


def test_detects_orphan_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trades=[
            make_trade("AAA", "2021-01-01", 1, 1, 1),
            make_trade("aaa", "2021-01-01", 1, 1, 2, account_id=2),
        ],
        lodged_allocations=[lodged("AAA", 2, 1, 5)] * 2,
        file_loads=[{"account_id": 1}, {"account_id": 3}],
        accounts=[{"account_id": 1}],
        companies=[{"code": "AAA"}],
    )
    assert rows(quality.orphan_rows(spark, data_dir)) == [
        ("file_loads", "account_id", 3, "3", 1),
        ("lodged_allocations", "sell_note", 1, "2", 2),
        ("trades", "account_id", 2, "2", 1),
        ("trades", "code", 2, "aaa", 1),
    ]


def test_distinguishes_duplicates_from_key_conflicts(spark, tmp_path):
    duplicate_lines = [
        make_export_line("AAA", day, 5, 2, 1) for day in ("1/2/21", "01-02-2021")
    ]
    conflicting_lines = [
        make_export_line("AAA", "1/2/21", shares, 2, 2) for shares in (5, 5, 6)
    ]
    data_dir = write_tables(
        tmp_path,
        **tables.uploads(
            (1, duplicate_lines + conflicting_lines), (2, duplicate_lines[:1])
        ),
        listing_rows=listing(
            {"code": "AAA"},
            {"code": " AAA"},
            {"code": "aaa"},
            {"code": ""},
            {"code": ""},
        ),
        lodged_allocations=[
            lodged("AAA", 2, 1, 5),
            lodged("BBB", 2, 1, 5),
            lodged("AAA", 2, 1, 5, account=2),
        ],
    )
    assert rows(quality.duplicate_keys(spark, data_dir)) == [
        ("export_lines", "1|1", 2, 1),
        ("export_lines", "1|2", 3, 2),
        ("listing_rows", "2023-01-02|AAA", 2, 1),
        ("lodged_allocations", "1|2|1", 2, 2),
    ]


def test_arithmetic_checks_at_tolerance_boundaries(spark, tmp_path):
    trades = [
        make_trade(
            "AAA",
            "2021-01-01",
            1000,
            1,
            1,
            trade_value=Decimal("1000.06"),
            gst=Decimal("1.01"),
            total_value=None,
        ),
        make_trade(
            "AAA",
            "2021-01-01",
            1000,
            1,
            2,
            trade_value=Decimal("1000.06001"),
            gst=Decimal("1.0101"),
        ),
        make_trade("AAA", "2021-01-01", 5, 1, 3, side="Sell"),
        make_trade("AAA", "2021-01-01", 0, 0, 4, side="buy"),
    ]
    result_df = quality.trade_arithmetic_checks(
        spark, write_tables(tmp_path, trades=trades)
    )
    assert rows(result_df, "trade_id", "finding") == [
        *((2, f"{name}_mismatch") for name in ("gst", "total", "value")),
        (3, "wrong_sign"),
        *((4, finding) for finding in ("no_price", "unknown_side", "zero_quantity")),
    ]


def test_reconciles_load_audit_with_ledger(spark, tmp_path):
    trades = [
        make_trade("AAA", "2021-01-01", 1, 1, note, source_file=name)
        for note, name in enumerate("aabbcd")
    ]
    logged_counts = [
        ("a", 2),
        ("a", 2),
        ("b", 1),
        ("c", None),
        ("D", 1),
        ("D", 3),
        (None, 9),
    ]
    file_loads = [
        {"account_id": 1, "file_name": name, "rows_inserted": inserted}
        for name, inserted in logged_counts
    ]
    result_df = quality.reconcile_load_audit(
        spark, write_tables(tmp_path, trades=trades, file_loads=file_loads)
    )
    assert rows(
        result_df, "file_name", "loads", "rows_inserted", "ledger_rows", "status"
    ) == [
        ("D", 2, 4, 0, "rows_missing"),
        ("a", 1, 2, 2, "agreed"),
        ("b", 1, 1, 2, "rows_extra"),
        ("c", 1, None, 1, "no_count"),
        ("d", 0, None, 1, "not_logged"),
    ]


def test_detects_missing_export_years_between_active_years(spark, tmp_path):
    shares_by_date = {
        "2019-06-30": -1,
        "2021-07-01": -1,
        "2022-06-30": 1,
        "2023-07-01": -1,
    }
    trades = [
        make_trade("AAA", day, shares, 1, note)
        for note, (day, shares) in enumerate(shares_by_date.items())
    ]
    result_df = quality.missing_export_years(
        spark, write_tables(tmp_path, trades=trades)
    )
    assert rows(result_df) == [
        (1, 2020, 2019, 2022, 2),
        (1, 2021, 2019, 2022, 2),
        (1, 2023, 2022, 2024, 1),
    ]


def test_detects_swapped_day_and_month_from_contract_note_order(spark, tmp_path):
    dates = {
        9: "2022-05-01",
        10: "2022-11-05",
        11: "2022-05-11",
        12: "2022-12-07",
        100: "2022-06-01",
        101: "2022-02-06",
    }
    trades = [make_trade("AAA", day, 1, 1, note) for note, day in dates.items()]
    result_df = quality.swapped_date_suspects(
        spark, write_tables(tmp_path, trades=trades)
    )
    # Both swapped dates equal an adjacent note's date. Note 100 is between out-of-order dates, and 101 has no next note.
    november = date(2022, 11, 5)
    may = date(2022, 5, 11)
    assert rows(result_df) == [
        (1, 10, "AAA", november, may, True),
        (1, 11, "AAA", may, november, True),
    ]


def test_reconciles_statement_with_ledger(spark, tmp_path):
    statement_values = {
        1: (1, 10, "31"),
        2: (2, 11, "31"),
        3: (4, 10, "31"),
        4: (4, 10, "30"),
        9: (5, 10, ""),
    }
    entries = [
        {
            "entry_id": note,
            "account_id": 1,
            "received_at": parse_utc_timestamp("2021-04-01"),
            "entry_date": f"{day}/3/2021",
        }
        | {"reference": f"C{note}", "details": f"B {shares} AAA @ 2", "debit": debit}
        for note, (day, shares, debit) in statement_values.items()
    ]
    trades = [
        make_trade("AAA", date(2021, 3, note), 10, 2, note) for note in range(1, 7)
    ]
    result_df = statements.reconcile_statement(
        spark, write_tables(tmp_path, trades=trades, cash_entries=entries)
    )
    assert rows(
        result_df, "contract_note", "status", "statement_amount", "ledger_amount"
    ) == [
        (1, "agreed", 31, 31),
        (2, "terms_differ", 31, 31),
        (3, "date_differs", 31, 31),
        (4, "amount_differs", 30, 31),
        (5, "ledger_only", None, 31),
        (9, "statement_only", 20, None),
    ]


def test_applies_and_logs_each_repair_type(spark, tmp_path, warehouse):
    trades = [
        make_trade("AAA", "2022-05-01", 10, 2, 1),
        make_trade(" aé1", "2022-11-05", 10, 2, 2, side="SELL "),
        make_trade("AAA", "2022-05-20", 10, "200.0005", 3, trade_value=Decimal(20)),
        make_trade("AAA", "2022-05-20", 10, "179.99999", 4, trade_value=Decimal(20)),
        make_trade("aaa", "2022-05-20", 0, 2, 5),
        make_trade("aaa", "2022-05-20", 1, 2, 6, side="Transfer"),
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    result_df = quality.repair_ledger(spark, data_dir, warehouse=warehouse)
    store = Warehouse(spark, data_dir, warehouse)
    assert rows(result_df, "trade_id", "code", "status", "repairs") == [
        (1, "AAA", "clean", ""),
        (2, "Aé1", "repaired", "code,quantity,side,total_value,trade_date,trade_value"),
        (3, "AAA", "repaired", "unit_price"),
        (4, "AAA", "clean", ""),
        (5, "aaa", "quarantined", ""),
        (6, "aaa", "quarantined", ""),
    ]
    assert rows(store.read("repair_log")) == [
        (2, "code", " aé1", "Aé1"),
        (2, "quantity", "10", "-10"),
        (2, "side", "SELL ", "Sell"),
        (2, "total_value", "31.00000", "-31.00000"),
        (2, "trade_date", "2022-11-05", "2022-05-11"),
        (2, "trade_value", "20.00000", "-20.00000"),
        (3, "unit_price", "200.00050", "2.00001"),
    ]
    assert rows(store.read("corrected_trades"), "trade_id", "fy") == [
        (trade_id, 2022) for trade_id in range(1, 5)
    ]
    assert rows(store.read("trade_rejects"), "trade_id", "reason") == [
        (5, "zero_quantity"),
        (6, "unknown_side"),
    ]
    assert store.table("trades").version() == 0


def test_repaired_purchase_is_matched_to_sale(spark, tmp_path):
    trades = [
        make_trade("aaa ", "2021-01-13", 10, 2, 1, side="buy"),
        make_trade("AAA", "2021-03-13", -12, 5, 2),
        make_trade("BBB", "2021-03-13", 7, 5, 3, side="Sell"),
    ]
    result_df = quality.repair_impact(spark, write_tables(tmp_path, trades=trades))
    assert rows(result_df) == [(1, "AAA", 2021, 12, 2, 0, 30, 30)]


def test_detects_stale_gains_after_ledger_changes(spark, tmp_path, warehouse):
    trade_specs = [
        ("2021-01-01", 10, 2),
        ("2021-01-02", 10, 1),
        ("2021-03-01", -10, 5),
        ("2021-03-02", -10, 5),
    ]
    trades = [
        make_trade("AAA", *spec, note) for note, spec in enumerate(trade_specs, 1)
    ]
    amended_lines = [
        make_export_line("AAA", "1/1/21", 10, 3, 1),
        make_export_line("AAA", "2/1/21", 10, 1, 2).replace(",11,1,", ",22,2,"),
        make_export_line("AAA", "5/3/21", -10, 5, 3),
        make_export_line("BBB", "2/3/21", -10, 5, 4),
        make_export_line("AAA", "1/1/20", 10, 9, 5),
    ]
    reference_tables = {"accounts": [{"account_id": 1}], "companies": [{"code": "AAA"}]}
    data_dir = write_tables(
        tmp_path,
        trades=trades,
        **reference_tables,
        **tables.uploads((1, amended_lines)),
    )
    for job in (lots.trade_mapping, gains.realised_gains):
        job(spark, data_dir, warehouse=warehouse)
    assert quality.audit_stored_gains(spark, data_dir, warehouse=warehouse).isEmpty()

    uploads.upsert_amended_trades(spark, data_dir, warehouse=warehouse)
    assert [
        row[:4]
        for row in rows(
            quality.audit_stored_gains(spark, data_dir, warehouse=warehouse)
        )
    ] == [
        ("realised_gains", 3, 1, "lot_changed"),
        ("realised_gains", 3, 1, "sale_changed"),
        ("realised_gains", 4, 2, "no_sale"),
        ("trade_mapping", 3, 1, "sale_changed"),
        ("trade_mapping", 4, 2, "no_sale"),
    ]

    empty_data_dir = write_tables(tmp_path / "nothing")
    ledger.replace_ledger(
        spark,
        empty_data_dir,
        warehouse=warehouse,
        source=f"{empty_data_dir}/trades.parquet",
    )
    findings = to_multiset(
        quality.audit_stored_gains(spark, empty_data_dir, warehouse=warehouse),
        "finding",
    )
    assert findings == {
        ("no_sale",): 4,
        ("no_lot",): 4,
        ("unknown_account",): 4,
        ("unknown_code",): 2,
    }
