"""Parquet tables that support append, upsert and overwrite without modifying existing files."""

import re
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lotledger import storage
from lotledger.operators.rows import union_all, filter_new_rows
from lotledger.operators.skew import Groups, join_salted, detect_hot_keys
from lotledger.schemas import TableSpec, ddl

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
PARTITION = "partition"

# Partition columns that Spark discovers from a table's folder names.
BATCH_PARTITION_COLUMNS = {"batch": "int", "change": "string"}

# Compact a table once it has this many batches and the incremental ones reach this fraction of the base data's size.
COMPACT_AFTER_BATCHES = 8
COMPACT_AFTER_GROWTH = 0.25


class Batch(NamedTuple):
    """A committed write, with the ``partition`` value it overwrites and its writer's ``tag``, if any."""

    number: int
    change: str
    partition: int | None
    tag: str | None
    folder: str


class Table:
    """A table made of optional opening data, read in place, and one folder for each subsequent write.

    Each write goes to ``<folder>/batch=<number>/change=<type>`` and is committed by Spark's ``_SUCCESS`` marker, so a
    failed write leaves the table unchanged. Nothing is deleted: superseded rows are filtered out on read, and old
    folders remain as an audit trail. Concurrent writers are not supported.

    A write may have an alphanumeric ``tag``, which later runs can use to identify its source.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        opening: str | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.opening = opening

    def read(self, *, stored_schema: bool = False) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        With ``stored_schema``, infer the schema from the files instead of using the table spec.
        """
        batches = self.batches()
        return self._without_superseded(
            self._all_versions(batches, stored_schema), batches
        ).drop(*BATCH_PARTITION_COLUMNS)

    def amended(self) -> DataFrame | None:
        """Return all current and superseded rows for upserted keys, or None if there are no upserts."""
        batches, key = self.batches(), self.spec.key
        if not any(batch.change == UPSERT for batch in batches):
            return None
        versions_df = self._all_versions(batches)
        return versions_df.join(self._merged_keys(batches), key, "left_semi").drop(
            *BATCH_PARTITION_COLUMNS
        )

    def generation(self) -> int:
        """Return the batch number of the latest full overwrite, or 0 if there is none."""
        return max(
            (batch.number for batch in self.batches() if batch.change == REPLACE),
            default=0,
        )

    def exists(self) -> bool:
        """Return whether the table has opening data or a committed write."""
        return bool(self.opening or self.batches())

    def version(self) -> int:
        """Return the latest committed batch number, or 0 if there is none."""
        return max((batch.number for batch in self.batches()), default=0)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows, creating the table if needed. Like all writes, this reads back and returns the written rows."""
        return self._write(df, APPEND, tag)

    def append_unseen(self, df: DataFrame) -> DataFrame:
        """Append only rows whose key is not already in the table, making the call idempotent."""
        return self.append(
            filter_new_rows(df, self.read(), self.spec.key) if self.exists() else df
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert rows, replacing all existing rows with the same key."""
        return self._write(df, UPSERT)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        return self._write(df, REPLACE, tag)

    def replace_partition(
        self, value: int, df: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Overwrite one partition with ``df``, which may be empty, leaving other partitions unchanged."""
        return self._write(
            df.withColumn(self.spec.partition, F.lit(value)),
            f"{PARTITION}-{value}",
            tag,
        )

    def partitions(self) -> set[int]:
        """Return the partition values written in full by a table or partition overwrite."""
        values = set()
        for batch in self.batches():
            if batch.change == PARTITION:
                values.add(batch.partition)
            elif batch.change == REPLACE:
                folders = storage.glob_paths(
                    self.spark, f"{batch.folder}/{self.spec.partition}=[0-9]*"
                )
                values.update(map(storage.folder_number, folders))
        return values

    def compact(self) -> None:
        """Rewrite the current rows as one batch, so reads no longer have to resolve earlier upserts."""
        self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact once incremental writes are large enough to justify it, which keeps the total cost linear."""
        batches = self.batches()
        if len(batches) >= COMPACT_AFTER_BATCHES:
            base, *deltas = filter(
                None, [self._opening_of(batches), *(batch.folder for batch in batches)]
            )
            base_bytes, delta_bytes = (
                storage.stored_bytes(self.spark, folders)
                for folders in ([base], deltas)
            )
            if delta_bytes >= COMPACT_AFTER_GROWTH * base_bytes:
                self.compact()

    def batches(self) -> list[Batch]:
        """Return the committed batches from the latest full overwrite onwards, oldest first."""
        committed = []
        path_pattern = r"/batch=(\d+)/change=([a-z]+)(?:-(\d+))?(?:_(\w+))?$"
        for folder in storage.find_completed_folders(
            self.spark, f"{self.folder}/batch=*/change=*"
        ):
            number, change, value, tag = re.search(path_pattern, folder).groups()
            committed.append(
                Batch(int(number), change, int(value) if value else None, tag, folder)
            )
        last_overwrite = max(
            (batch.number for batch in committed if batch.change == REPLACE), default=0
        )
        return sorted(batch for batch in committed if batch.number >= last_overwrite)

    def _write(self, df: DataFrame, change: str, tag: str | None = None) -> DataFrame:
        change += f"_{tag}" if tag else ""
        folder = f"{storage.next_numbered_folder(self.spark, self.folder, 'batch')}/change={change}"
        storage.writer_with_success_marker(self._conform(df)).parquet(
            folder, partitionBy=self.spec.partition
        )
        return self.spark.read.schema(self.spec.ddl).parquet(folder)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        quoted = {name: f"`{name}`" for name in df.columns}
        columns = self.spec.columns.items()
        return df.selectExpr(
            *(
                f"CAST({quoted.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in columns
            )
        )

    def _opening_of(self, batches: list[Batch]) -> str | None:
        return (
            None if any(batch.change == REPLACE for batch in batches) else self.opening
        )

    def _all_versions(
        self, batches: list[Batch], stored_schema: bool = False
    ) -> DataFrame:
        dfs = [self._scan_batches(batches, stored_schema)] if batches else []
        if opening_path := self._opening_of(batches):
            opening_df = _scan(
                self.spark.read, [opening_path], self.spec.columns, stored_schema
            )
            dfs.insert(
                0, opening_df.withColumn("batch", F.lit(0)) if batches else opening_df
            )
        return union_all(dfs) if dfs else self._conform(self.spark.range(0).select())

    def _scan_batches(
        self, batches: list[Batch], stored_schema: bool = False
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", self.folder)
        columns = self.spec.columns | BATCH_PARTITION_COLUMNS
        return _scan(
            reader, [batch.folder for batch in batches], columns, stored_schema
        )

    def _merged_keys(self, batches: list[Batch]) -> DataFrame:
        upserts_df = self._scan_batches(
            [batch for batch in batches if batch.change == UPSERT]
        )
        return upserts_df.groupBy(self.spec.key).agg(F.max("batch").alias("merged_in"))

    def _without_superseded(self, df: DataFrame, batches: list[Batch]) -> DataFrame:
        if any(batch.change == UPSERT for batch in batches):
            join_keys = (
                detect_hot_keys(df, self.spec.key)
                if self.spec.shared_keys
                else Groups(self.spec.key)
            )
            joined_df = join_salted(df, self._merged_keys(batches), join_keys, "left")
            df = joined_df.filter("merged_in IS NULL OR batch >= merged_in").select(
                df.columns
            )
        batch_by_partition = {
            batch.partition: batch.number
            for batch in batches
            if batch.change == PARTITION
        }
        if batch_by_partition:
            cases = " ".join(
                f"WHEN {value} THEN {number}"
                for value, number in batch_by_partition.items()
            )
            df = df.filter(f"batch >= CASE {self.spec.partition} {cases} ELSE 0 END")
        return df


def _scan(
    reader: DataFrameReader,
    paths: list[str],
    columns: dict[str, str],
    stored_schema: bool,
) -> DataFrame:
    if stored_schema:
        try:
            return reader.parquet(*paths)
        except AnalysisException as error:
            # An empty partitioned write produces no files to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return reader.schema(ddl(columns)).parquet(*paths).selectExpr(*columns)
