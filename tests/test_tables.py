"""Tests for warehouse table operations and the shared directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lotledger import Warehouse, storage
from lotledger.operators.skew import detect_hot_keys
from lotledger.schemas import TableSpec
from lotledger.sources.tables import COMPACT_AFTER_BATCHES, Table
from tests.support.tables import rows

NOTES_SPEC = TableSpec(
    "notes",
    {"id": "bigint", "text": "string", "year": "int"},
    ["id"],
    "year",
    shared_keys=True,
)


@pytest.fixture
def notes(spark):
    return lambda *records: spark.createDataFrame(
        list(records), NOTES_SPEC.ddl
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, notes) -> Table:
    notes((1, "opening", 2020), (2, "opening", 2021)).write.parquet(
        str(tmp_path / "notes.parquet")
    )
    return Warehouse(spark, str(tmp_path), str(tmp_path / "a warehouse")).table(
        NOTES_SPEC
    )


def test_missing_table_reads_as_empty_until_first_append(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path)).table(NOTES_SPEC)
    assert (
        not table.exists()
        and table.read().schema.names == list(NOTES_SPEC.columns)
        and rows(table.read()) == []
    )
    table.append(notes((1, "first", 2020)))
    assert rows(table.read()) == [(1, "first", 2020)]


def test_append_unseen_inserts_new_keys_once(table, notes):
    for _ in range(2):
        table.append_unseen(notes((2, "changed", 2021), (3, "new", 2021)))
    assert rows(table.read(), "id", "text") == [
        (1, "opening"),
        (2, "opening"),
        (3, "new"),
    ]


def test_upsert_keeps_latest_record_across_partitions(table, notes):
    table.upsert(notes((2, "first", 2022), (3, "first", 2022)))
    table.upsert(notes((3, "second", 2020)))
    expected = [(1, "opening", 2020), (2, "first", 2022), (3, "second", 2020)]
    assert rows(table.read()) == rows(table.read(stored_schema=True)) == expected
    table.compact()
    assert rows(table.read()) == expected and len(table.batches()) == 1


def test_upsert_batches_are_compacted_at_threshold(table, notes):
    for version in range(COMPACT_AFTER_BATCHES):
        assert len(table.batches()) == version
        table.upsert(notes((2, f"edition {version}", 2021)))
        table.compact_if_due()
    assert len(table.batches()) == 1 and rows(table.read(), "text") == [
        (f"edition {version}",),
        ("opening",),
    ]


def test_upsert_replaces_all_rows_of_hot_key(table, notes, tiny_tasks):
    table.append(
        notes(*((key, f"copy {i}", 2020) for key in (1, 2) for i in range(50)))
    )
    table.upsert(notes((1, "merged", 2020)))
    assert rows(table.read().groupBy("id").count()) == [(1, 1), (2, 51)]


def test_replace_partition_preserves_other_partitions(table, notes):
    table.replace_partition(2021, notes((5, "replaced", None)))
    table.replace_partition(2022, notes((6, "dropped", None)))
    table.replace_partition(2022, notes())
    assert rows(table.read()) == [(1, "opening", 2020), (5, "replaced", 2021)]
    assert table.partitions() == {2021, 2022}


def test_replace_overwrites_table_but_preserves_earlier_snapshots(table, notes):
    table.append(notes((3, "appended", 2019)))
    snapshot_df = table.read()
    table.replace(notes((9, "only", 2023)))
    assert rows(table.read()) == [(9, "only", 2023)]
    assert snapshot_df.count() == 3


def test_uncommitted_write_is_ignored_and_does_not_block_next_write(table, notes):
    notes((7, "half written", 2020)).write.partitionBy("year").parquet(
        f"{table.folder}/batch=1/change=replace"
    )
    Path(table.folder, "batch=1/change=replace/_SUCCESS").unlink()
    table.append(notes((3, "new", 2020)))
    assert rows(table.read(), "id") == [(1,), (2,), (3,)]


def test_missing_data_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "missing"))


def test_split_materialises_computed_input_but_not_simple_scans(
    table, notes, tiny_tasks
):
    table.append(notes(*[(3, "appended", 2020)] * 50))
    scan_df = table.read().filter("id > 1")
    hot_keys = detect_hot_keys(scan_df, ["id"])
    assert set(hot_keys.split(scan_df)[1].inputFiles()) == set(scan_df.inputFiles())
    assert set(hot_keys.split(scan_df.distinct())[1].inputFiles()).isdisjoint(
        scan_df.inputFiles()
    )


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert (
        storage.shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    files = storage.materialise(spark.range(3)).inputFiles()
    assert files and all(
        storage.shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(mock_cluster_session({}))
