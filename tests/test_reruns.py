"""Tests that write jobs are idempotent across reruns and restarts after a failure."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from lotledger import Warehouse, storage
from lotledger.catalog import JOBS
from lotledger.plans import ledger, lodged, lots, registers, tax_year, uploads
from lotledger.schemas import ALLOCATION_COLUMNS, TABLES
from lotledger.streaming.exports import ingest_exports_stream
from tests.support import tables
from tests.support.ahead import precompute_results
from tests.support.stops import Stopped
from tests.support.tables import (
    to_multiset,
    make_export_line,
    parse_utc_timestamp,
    rows,
    make_trade,
    write_tables,
)

# The number of table writes in one run of each job.
WRITE_COUNTS = {
    "tax_year_run": 3,
    "tax_year_run_stateless": 3,
    "match_incremental": 1,
    "tax_years_backfill": 6,
    "late_trade_restatement": 5,
    "append_ledger": 2,
    "upsert_amended_trades": 2,
    "load_account_trades": 5,
    "load_audit": 1,
    "load_cash_statement": 2,
    "append_statement_trades": 1,
    "merge_company_listing": 2,
    "register_companies": 1,
    "register_accounts": 1,
}


def contents(spark, data_dir: str, warehouse: str) -> dict[str, Counter]:
    store = Warehouse(spark, data_dir, warehouse)
    return {
        name: to_multiset(store.read(name))
        for name in TABLES
        if Path(warehouse, name).exists()
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory, writes_left):
    """Provide each job's table contents after an uninterrupted run and after a failure and restart at each write."""
    base_dir = tmp_path_factory.mktemp("reruns")

    def run_with_injected_failures(name: str) -> list[dict[str, Counter]]:
        snapshots = []
        for write_limit in (WRITE_COUNTS[name] + 1, *range(1, WRITE_COUNTS[name] + 1)):
            warehouse = str(base_dir / f"{name}{write_limit}")
            writes_left[warehouse] = write_limit
            if write_limit <= WRITE_COUNTS[name]:
                with pytest.raises(Stopped):
                    JOBS[name](spark, awkward_dir, warehouse=warehouse)
            JOBS[name](spark, awkward_dir, warehouse=warehouse)
            snapshots.append(contents(spark, awkward_dir, warehouse))
        return snapshots

    yield from precompute_results(request, run_with_injected_failures)


@pytest.mark.parametrize("name", WRITE_COUNTS)
def test_restart_after_any_write_matches_uninterrupted_run(outcomes, name):
    baseline, *resumed = outcomes[name].result()
    assert baseline and resumed == [baseline] * WRITE_COUNTS[name]


def test_duplicate_contract_note_raises_in_error_mode(spark, tmp_path, warehouse):
    lines = [make_export_line("AAA", "1/2/21", 5, 2, note) for note in (1, 2)]
    data_dir = write_tables(tmp_path, **tables.uploads((1, lines)))
    assert (
        uploads.append_ledger(
            spark, data_dir, warehouse=warehouse, on_duplicate="error"
        ).count()
        == 2
    )
    with pytest.raises(uploads.DuplicateNoteError, match="2 uploaded lines"):
        uploads.append_ledger(
            spark, data_dir, warehouse=warehouse, on_duplicate="error"
        )
    assert rows(
        uploads.append_ledger(spark, data_dir, warehouse=warehouse), "is_new"
    ) == [(False,), (False,)]


def test_upsert_preserves_trade_id_and_unamended_trades(spark, tmp_path, warehouse):
    existing_trades = [
        make_trade("AAA", "2021-02-01", 5, 2, note) for note in (1, 2, 3)
    ]
    lines = [
        make_export_line("AAA", day, 5, 2, note)
        for note, day in ((1, "1/2/21"), (2, "1/9/21"), (4, "1/2/21"))
    ]
    data_dir = write_tables(
        tmp_path, trades=existing_trades, **tables.uploads((1, lines))
    )
    changes_df = uploads.upsert_amended_trades(spark, data_dir, warehouse=warehouse)
    assert rows(changes_df, "contract_note", "action") == [
        (2, "updated"),
        (4, "inserted"),
    ]
    merged_df = ledger.account_trades(spark, data_dir, warehouse=warehouse)
    assert rows(merged_df, "trade_id", "contract_note", "source_file") == [
        (1, 1, "ledger.csv"),
        (2, 2, "upload1.csv"),
        (3, 3, "ledger.csv"),
        (4, 4, "upload1.csv"),
    ]
    first_year_df = Warehouse(spark, data_dir, warehouse).trades(
        until=date(2021, 6, 30)
    )
    assert rows(first_year_df, "contract_note") == [(1,), (3,), (4,)]


def test_upload_is_quarantined_until_account_is_registered(spark, tmp_path, warehouse):
    files = [
        (account, [make_export_line(f"NEW{account}", "1/2/21", -5, 2, 1), "footer"])
        for account in (1, 2)
    ]
    signup = {"signup_id": 1, "submitted_at": parse_utc_timestamp("2023-11-01")}
    data_dir = write_tables(
        tmp_path,
        accounts=[{"account_id": 1}],
        account_signups=[signup],
        **tables.uploads(*files),
    )
    store = Warehouse(spark, data_dir, warehouse)

    assert rows(
        uploads.load_account_trades(spark, data_dir, warehouse=warehouse),
        "account_id",
        "quantity",
    ) == [(1, 5)]
    assert rows(store.read("upload_rejects"), "file_id", "reason") == [
        (2, "unknown_account")
    ]
    registers.register_accounts(spark, data_dir, warehouse=warehouse)
    assert rows(
        uploads.load_account_trades(spark, data_dir, warehouse=warehouse),
        "account_id",
        "trade_id",
    ) == [(2, 2)]
    assert rows(store.read("companies"), "code", "source_file") == [
        ("NEW1", "ByUser"),
        ("NEW2", "ByUser"),
    ]
    assert rows(store.read("file_loads"), "file_id", "rows_read", "rows_inserted") == [
        (1, 2, 1),
        (2, 2, 1),
    ]


def test_audit_is_identical_before_and_after_load(spark, awkward_dir, warehouse):
    before_df = uploads.load_audit(spark, awkward_dir)
    inserted_count = (
        uploads.append_ledger(spark, awkward_dir, warehouse=warehouse)
        .filter("is_new")
        .count()
    )
    assert to_multiset(
        uploads.load_audit(spark, awkward_dir, warehouse=warehouse)
    ) == to_multiset(before_df)
    assert before_df.groupBy().sum("rows_inserted").first()[0] == inserted_count


def test_amendment_is_not_counted_as_insert(spark, tmp_path, warehouse):
    upload_tables = tables.uploads((1, [make_export_line("AAA", "1/2/21", 5, 3, 1)]))
    existing_tables = {
        "trades": [make_trade("AAA", "2021-02-01", 5, 2, 1)],
        "accounts": [{"account_id": 1}],
    }
    data_dir = write_tables(tmp_path, **existing_tables, **upload_tables)
    changes_df = uploads.upsert_amended_trades(spark, data_dir, warehouse=warehouse)
    assert rows(changes_df, "action", "file_id") == [("updated", 1)]

    assert rows(
        uploads.load_audit(spark, data_dir, warehouse=warehouse),
        "rows_repeated",
        "rows_inserted",
    ) == [(1, 0)]
    assert uploads.load_account_trades(spark, data_dir, warehouse=warehouse).isEmpty()
    assert rows(
        Warehouse(spark, data_dir, warehouse).read("file_loads"),
        "rows_read",
        "rows_inserted",
    ) == [(1, 0)]
    assert ingest_exports_stream(spark, data_dir, warehouse=warehouse).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["tax_year_run", "load_account_trades", "ingest_exports_stream", "sale_history"],
)
def test_job_cleans_up_intermediate_tables(spark, awkward_dir, warehouse, name):
    def list_scratch_dirs() -> set[str]:
        return set(
            storage.glob_paths(
                spark, f"{storage.shared_folder(spark)}/lotledger-scratch-*"
            )
        )

    dirs_before = list_scratch_dirs()
    assert JOBS[name](spark, awkward_dir, warehouse=warehouse).count() > 0
    assert list_scratch_dirs() <= dirs_before


def test_replace_ledger_drops_years_missing_from_source(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        trades=[
            make_trade("AAA", f"{year}-02-01", 5, 2, year) for year in (2020, 2021)
        ],
    )
    source_dir = write_tables(
        tmp_path / "fresh", trades=[make_trade("BBB", "2021-07-01", 7, 2, 1)]
    )
    assert rows(ledger.replace_ledger(spark, data_dir, warehouse=warehouse), "fy") == [
        (2020,),
        (2021,),
    ]
    totals_df = ledger.replace_ledger(
        spark, data_dir, warehouse=warehouse, source=f"{source_dir}/trades.parquet"
    )
    assert rows(totals_df, "fy", "quantity") == [(2022, 7)]


def test_sale_in_two_tax_years_reduces_lot_balance_once(spark, tmp_path, warehouse):
    trades = [
        make_trade("AAA", "2020-01-01", 30, 1, 1),
        make_trade("AAA", "2020-09-01", -5, 2, 2),
        make_trade("AAA", "2021-06-30", -10, 2, 3),
        make_trade("AAA", "2022-07-01", -10, 2, 4),
        make_trade("AAA", "2024-01-01", -10, 2, 5),
    ]
    manual_allocations = [
        dict(
            zip(
                ALLOCATION_COLUMNS,
                (
                    1,
                    "AAA",
                    sale["contract_note"],
                    1,
                    -sale["quantity"],
                    sale["trade_date"],
                    None,
                ),
            )
        )
        for sale in trades[1:3]
    ]
    data_dir = write_tables(
        tmp_path, trades=trades, lodged_allocations=manual_allocations
    )
    for year in (2022, 2023):
        tax_year.match_incremental(spark, data_dir, warehouse=warehouse, year=year)
    assert rows(
        lodged.lodged_lot_balances(spark, data_dir, warehouse=warehouse), "remaining"
    ) == [(5,)]
    assert rows(
        tax_year.match_incremental(spark, data_dir, warehouse=warehouse, year=2024),
        "quantity",
    ) == [(5,)]
    lodged_df = Warehouse(spark, data_dir, warehouse).read("lodged_allocations")
    assert rows(lodged_df, "tax_year", "sell_note") == [
        (None, 2),
        (None, 3),
        (2022, 3),
        (2022, 4),
        (2023, 4),
        (2024, 5),
    ]


def test_backfill_resumes_and_reprocesses_requested_years(
    spark, awkward_dir, warehouse
):
    table = Warehouse(spark, awkward_dir, warehouse).table("allocations")
    tax_year.tax_years_backfill(spark, awkward_dir, warehouse=warehouse, last_year=2020)
    assert table.partitions() == {2019, 2020}
    allocations_df = tax_year.tax_years_backfill(
        spark, awkward_dir, warehouse=warehouse, redo=[2020]
    )
    assert [batch.partition for batch in table.batches()] == [
        2019,
        2020,
        2020,
        2021,
        2022,
        2023,
        2024,
    ]
    assert to_multiset(allocations_df.drop("fy")) == to_multiset(
        lots.match_lots(spark, awkward_dir)
    )


def test_backfill_resumes_from_earliest_year_affected_by_load(
    spark, tmp_path, warehouse
):
    existing_trades = [make_trade("AAA", "2019-01-01", 30, 1, 1)]
    existing_trades += [
        make_trade("AAA", f"{fy}-02-01", -5, 4, fy) for fy in (2020, 2021, 2022)
    ]
    late_lines = [
        make_export_line("AAA", "1/1/21", 8, 3, 2),
        make_export_line("AAA", "1/3/21", -1, 4, 3),
    ]
    data_dir = write_tables(
        tmp_path, trades=existing_trades, **tables.uploads((1, late_lines))
    )
    tax_year.tax_years_backfill(spark, data_dir, warehouse=warehouse)
    uploads.append_ledger(spark, data_dir, warehouse=warehouse)
    allocations_df = tax_year.tax_years_backfill(spark, data_dir, warehouse=warehouse)
    expected = [(3, 2, 1), (2020, 1, 5), (2021, 2, 5), (2022, 1, 3), (2022, 2, 2)]
    assert rows(allocations_df, "sell_note", "buy_note", "quantity") == expected
    batches = Warehouse(spark, data_dir, warehouse).table("allocations").batches()
    assert [batch.partition for batch in batches] == [2020, 2021, 2022, 2021, 2022]


def test_incremental_restatement_matches_full_recompute(spark, sample_dir, warehouse):
    tax_year.late_trade_restatement(spark, sample_dir, warehouse=warehouse)
    table = Warehouse(spark, sample_dir, warehouse).table("allocations")
    restated_rows = to_multiset(table.read().drop("fy"))
    assert (
        spark.read.parquet(table.batches()[-1].folder).count()
        < restated_rows.total() / 2
    )
    assert restated_rows == to_multiset(
        lots.match_lots(spark, sample_dir, warehouse=warehouse)
    )
