"""Tests that streaming jobs produce the same output regardless of micro-batch boundaries or restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotledger import Warehouse
from lotledger.catalog import JOBS
from lotledger.plans import uploads
from lotledger.plans.ledger import replace_ledger
from lotledger.streaming import exports, exports_sql, inbox, ledger, ledger_sql
from tests.support import tables
from tests.support.ahead import precompute_results
from tests.support.tables import (
    make_arrow_table,
    to_multiset,
    make_export_line,
    parse_utc_timestamp,
    read_table,
    rows,
    run_sql,
    make_trade,
    write_tables,
)

LEDGER_STREAMS = {
    "stream_positions": ledger_sql.STREAM_POSITIONS,
    "stream_realised_gains": ledger_sql.STREAM_REALISED_GAINS,
    "stream_load_monitor": ledger_sql.STREAM_LOAD_MONITOR,
    "stream_statement_confirmations": ledger_sql.STREAM_STATEMENT_CONFIRMATIONS,
}
STREAMS = {"ingest_exports_stream": exports_sql.INGEST_EXPORTS_STREAM, **LEDGER_STREAMS}


def write_stream_batches(inbox_dir: Path, table_name: str, *records: dict) -> str:
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet",
    )
    return str(inbox_dir)


@pytest.fixture(scope="module")
def after_a_stop(request, spark, awkward_dir, tmp_path_factory, writes_left):
    """Provide each stream's output when it fails after the last write of its second micro-batch and is restarted."""

    def fail_and_restart(name: str):
        base_dir = tmp_path_factory.mktemp(name)
        data_dir = tables.repartition_tables(awkward_dir, base_dir / "tables", 4)
        warehouse = str(base_dir / "warehouse")
        writes_left[warehouse] = 4 if name == "ingest_exports_stream" else 2
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[name](spark, data_dir, warehouse=warehouse, batch_bytes=1000)
        return to_multiset(JOBS[name](spark, data_dir, warehouse=warehouse))

    yield from precompute_results(request, fail_and_restart)


@pytest.mark.parametrize("name", STREAMS)
def test_replaying_uncommitted_batch_is_idempotent(after_a_stop, awkward_dir, name):
    assert after_a_stop[name].result() == to_multiset(
        run_sql(awkward_dir, STREAMS[name])
    )


@pytest.fixture(scope="module")
def through_changes(request, spark, awkward_dir, tmp_path_factory):
    """Provide each stream's (actual, expected) rows after the initial load, late data, amendments and an overwrite."""
    trades = read_table(awkward_dir, "trades")
    entries = read_table(awkward_dir, "cash_entries")

    def run_with_ledger_changes(name: str):
        base_dir = tmp_path_factory.mktemp(name)
        data_dir = tables.repartition_tables(awkward_dir, base_dir / "tables", 1)
        warehouse = str(base_dir / "warehouse")
        late_file = Path(data_dir, "trades.parquet", "late.parquet")
        pq.write_table(
            make_arrow_table("trades", trades[100:]), late_file.with_stem("0")
        )

        def get_actual_and_expected(step: str):
            snapshot = (
                Warehouse(spark, data_dir, warehouse).trades().toArrow().to_pylist()
            )
            expected = run_sql(
                write_tables(base_dir / step, trades=snapshot, cash_entries=entries),
                STREAMS[name],
            )
            return to_multiset(
                JOBS[name](spark, data_dir, warehouse=warehouse)
            ), to_multiset(expected)

        results = [get_actual_and_expected("first")]
        pq.write_table(make_arrow_table("trades", trades[:100]), late_file)
        os.utime(late_file, (1e9, 1e9))
        results.append(get_actual_and_expected("late"))
        uploads.upsert_amended_trades(spark, data_dir, warehouse=warehouse)
        results.append(get_actual_and_expected("amended"))
        replace_ledger(spark, data_dir, warehouse=warehouse, source=str(late_file))
        return [*results, get_actual_and_expected("replaced")]

    yield from precompute_results(request, run_with_ledger_changes)


@pytest.mark.parametrize("name", LEDGER_STREAMS)
def test_stream_handles_late_data_amendments_and_ledger_overwrite(
    through_changes, name
):
    actual, expected = zip(*through_changes[name].result())
    assert actual == expected and all(
        before != after for before, after in zip(expected, expected[1:])
    )


def test_inbox_exports_are_ingested_exactly_once(spark, tmp_path, warehouse):
    def ingest_export(account_id: int, file_name: str, *notes: int) -> list[tuple]:
        file = tmp_path / "inbox" / str(account_id) / file_name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "\n".join(
                [
                    tables.HEADER,
                    *(make_export_line("AAA", "1/2/21", 5, 2, note) for note in notes),
                ]
            )
        )
        loaded_df = exports.ingest_exports_stream(
            spark, str(tmp_path), warehouse=warehouse, inbox=str(tmp_path / "inbox")
        )
        return rows(loaded_df, "account_id", "contract_note", "source_file")

    first_file_rows = [(7, 1, "first one.csv"), (7, 2, "first one.csv")]
    assert ingest_export(7, "first one.csv", 1, 2) == first_file_rows
    assert ingest_export(7, "second.csv", 2, 3) == [
        *first_file_rows,
        (7, 3, "second.csv"),
    ]
    assert Warehouse(spark, str(tmp_path), warehouse).read("export_files").count() == 2


def test_invalid_files_are_rejected_without_failing_stream(spark, tmp_path, warehouse):
    # The contents are synthetic. The last file has a .gz extension but is not valid gzip.
    paths = [
        "7/trades[1].csv",
        "7a/stray.csv",
        "loose.csv",
        "7/old/deep.csv",
        "7/_hidden.csv",
        "7/broken.csv.gz",
    ]
    for note, path in enumerate(paths):
        file = tmp_path / "inbox" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            f"{tables.HEADER}\n{make_export_line('AAA', '1/2/21', 5, 2, note)}"
        )
    loaded_df = exports.ingest_exports_stream(
        spark, str(tmp_path), warehouse=warehouse, inbox=str(tmp_path / "inbox")
    )
    assert rows(loaded_df, "source_file") == [("trades[1].csv",)]
    assert rows(
        Warehouse(spark, str(tmp_path), warehouse).read("file_rejects"),
        "file_name",
        "reason",
    ) == [
        ("_hidden.csv", "hidden_name"),
        ("broken.csv.gz", "unreadable"),
        ("deep.csv", "no_account"),
        ("loose.csv", "no_account"),
        ("stray.csv", "no_account"),
    ]


def test_positions_update_after_ledger_append(spark, tmp_path, warehouse):
    trades = [make_trade("AAA", "2021-02-01", 10, 2, note) for note in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path,
        trades=trades,
        **tables.uploads((1, [make_export_line("AAA", "1/1/19", -4, 2, 9)])),
    )
    assert rows(
        ledger.stream_positions(spark, data_dir, warehouse=warehouse),
        "trades",
        "position",
    ) == [(3, 30)]
    assert not list(Path(warehouse, "streams").rglob("*.parquet"))

    uploads.append_ledger(spark, data_dir, warehouse=warehouse)
    for _ in range(2):
        assert rows(
            ledger.stream_positions(spark, data_dir, warehouse=warehouse),
            "trades",
            "position",
        ) == [(4, 26)]


def test_backdated_purchase_recomputes_only_affected_holding(
    spark, tmp_path, warehouse
):
    def run_batch(*trades: dict) -> list[tuple]:
        inbox_dir = write_stream_batches(tmp_path / "inbox", "trades", *trades)
        gains_df = ledger.stream_realised_gains(
            spark, str(tmp_path), warehouse=warehouse, inbox=inbox_dir
        )
        return rows(gains_df, "code", "gain")

    assert run_batch(
        make_trade("AAA", "2021-02-01", 10, 2, 1),
        make_trade("AAA", "2021-03-01", -10, 5, 2),
        make_trade("BBB", "2021-03-01", -10, 5, 3),
    ) == [("AAA", 30), ("BBB", 0)]
    assert run_batch(make_trade("AAA", "2019-01-01", 10, 6, 4)) == [
        ("AAA", -10),
        ("BBB", 0),
    ]
    last_batch = (
        Warehouse(spark, str(tmp_path), warehouse).table("holding_gains").batches()[-1]
    )
    assert rows(spark.read.parquet(last_batch.folder), "code") == [("AAA",)]


def test_batch_reads_history_only_for_affected_buckets(spark, tmp_path, warehouse):
    def run_batch(*trades: dict) -> list[tuple]:
        inbox_dir = write_stream_batches(tmp_path / "inbox", "trades", *trades)
        return rows(
            ledger.stream_realised_gains(
                spark, str(tmp_path), warehouse=warehouse, inbox=inbox_dir
            ),
            "gain",
        )

    assert (
        run_batch(
            *(
                make_trade("AAA", "2021-02-01", 10, 2, 1, account_id=account)
                for account in range(1, 40)
            )
        )
        == []
    )
    history_files = Path(warehouse, "streams").rglob("bucket=*/*.parquet")
    unaffected_files = [
        file
        for file in history_files
        if 1 not in pq.ParquetFile(file).read()["account_id"].to_pylist()
    ]
    for file in unaffected_files:
        file.write_text("deliberately unreadable")
    assert unaffected_files and run_batch(
        make_trade("AAA", "2021-03-01", -10, 5, 2)
    ) == [(30,)]


def test_confirmation_is_emitted_on_trade_arrival_and_updated_by_later_entries(
    spark, tmp_path, warehouse
):
    def make_entry(entry_id: int, received: str) -> dict:
        return {
            "entry_id": entry_id,
            "account_id": 1,
            "received_at": parse_utc_timestamp(received),
            "reference": " C007",
        }

    def run_batch(trades: list[dict], entries: list[dict]) -> list[tuple]:
        inboxes = {
            "inbox": write_stream_batches(tmp_path / "trades", "trades", *trades),
            "entry_inbox": write_stream_batches(
                tmp_path / "entries", "cash_entries", *entries
            ),
        }
        confirmed_df = ledger.stream_statement_confirmations(
            spark, str(tmp_path), warehouse=warehouse, **inboxes
        )
        return rows(confirmed_df, "entry_id", "entries", "statement_first")

    assert run_batch([], [make_entry(5, "2019-01-01")]) == []
    assert run_batch(
        [make_trade("AAA", "2018-12-01", 1, 1, 7)], [make_entry(5, "2019-01-01")]
    ) == [(5, 1, True)]
    assert run_batch([], [make_entry(2, "2024-01-01")]) == [(2, 2, False)]


def test_state_partitions_scale_with_input_bytes_when_shuffle_partitions_unset(
    spark, tmp_path, warehouse, monkeypatch
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    data_dir = write_tables(
        tmp_path, trades=[make_trade("AAA", "2021-02-01", 10, 2, 1)]
    )
    monkeypatch.setattr(
        inbox,
        "INPUT_BYTES_PER_PARTITION",
        Path(data_dir, "trades.parquet").stat().st_size / 10.5,
    )
    assert rows(
        ledger.stream_positions(session, data_dir, warehouse=warehouse), "position"
    ) == [(10,)]
    assert (
        len(
            list(
                Path(warehouse, "streams/positions").glob("*/checkpoint/state/0/[0-9]*")
            )
        )
        == 11
    )
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


@pytest.fixture
def confirmed_dir(tmp_path: Path) -> str:
    """Write 30 trades, each with one matching cash entry, and return the data directory."""
    notes = range(1, 31)
    entry_fields = {"account_id": 1, "received_at": parse_utc_timestamp("2021-03-01")}
    return write_tables(
        tmp_path,
        trades=[make_trade("AAA", "2021-02-01", 10, 2, note) for note in notes],
        cash_entries=[
            {"entry_id": note, "reference": f"C{note}", **entry_fields}
            for note in notes
        ],
    )


@pytest.mark.parametrize(("named", "parts"), [(None, 10), ("2", 10), ("12", 12)])
def test_row_count_sets_minimum_state_partitions_for_small_files(
    spark, confirmed_dir, warehouse, monkeypatch, named, parts
):
    session = spark.newSession()
    session.conf.unset(inbox.SHUFFLE_PARTITIONS)
    if named:
        session.conf.set(inbox.SHUFFLE_PARTITIONS, named)
    monkeypatch.setattr(inbox, "INPUT_ROWS_PER_PARTITION", 6)
    confirmed_df = ledger.stream_statement_confirmations(
        session, confirmed_dir, warehouse=warehouse
    )
    assert rows(confirmed_df, "contract_note", "entries") == [
        (note, 1) for note in range(1, 31)
    ]
    assert (
        len(list(Path(warehouse, "streams").rglob("checkpoint/state/0/[0-9]*")))
        == parts
    )
    assert session.conf.get(inbox.SHUFFLE_PARTITIONS, None) == named


@pytest.mark.parametrize(
    "named",
    [
        None,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    ],
)
def test_state_store_uses_rocksdb_unless_started_with_another_provider(
    spark, confirmed_dir, warehouse, named
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    if named:
        session.conf.set(provider_key, named)
    ledger.stream_statement_confirmations(session, confirmed_dir, warehouse=warehouse)
    assert session.conf.get(provider_key, None) == named

    entries = Warehouse(spark, confirmed_dir, warehouse).table("cash_entries")
    entries.append(
        entries.read().selectExpr(
            "entry_id + 100 AS entry_id", "account_id", "received_at", "reference"
        )
    )
    confirmed_df = ledger.stream_statement_confirmations(
        spark, confirmed_dir, warehouse=warehouse
    )
    assert rows(confirmed_df, "contract_note", "entries") == [
        (note, 2) for note in range(1, 31)
    ]
    state_files = Path(warehouse, "streams").rglob("checkpoint/state/*/*/[0-9]*")
    assert {file.suffixes[0] for file in state_files} == {".delta" if named else ".zip"}
