"""Streaming file sources, and a job runner that processes all available data."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lotledger import storage
from lotledger.operators.rows import union_all
from lotledger.schemas import ddl
from lotledger.session import overridden_settings
from lotledger.sources.tables import APPEND, REPLACE, Table
from lotledger.sources.warehouse import Warehouse

DEFAULT_BATCH_BYTES = 64 << 30

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 1 << 30
INPUT_ROWS_PER_PARTITION = 400_000
MIN_PARTITIONS = 8

# State never expires, and Spark's default state store holds all of it on the heap. RocksDB keeps it on the executors'
# disks, with one fixed-size cache per executor. Values set on the session take precedence.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count requires a read before every write.
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates megabytes of disk, however small its state is.
    f"{STATE_STORE}.rocksdb.allowFAllocate": "false",
}

# Prevents streams that start concurrently from mistaking each other's temporary overrides for session settings.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source of selected ``columns`` from appends to a ``table`` or Parquet files in an ``inbox``.

    Files are read in place. The stream tracks which files it has processed, so rows may arrive in any order.
    """

    table: Table
    columns: Sequence[str]
    inbox: str | None = None

    @property
    def name(self) -> str:
        """The feed's identifier. It changes when the table is overwritten, since all rows must be reprocessed."""
        return (
            "inbox"
            if self.inbox
            else f"{self.table.spec.name}{self.table.generation()}"
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Return a streaming DataFrame. Each micro-batch reads whole files up to ``batch_bytes``, but at least one."""

        def read_stream(pattern: str, recursive: bool) -> DataFrame:
            reader = (
                file_stream_reader(self.table.spark)
                .schema(self._schema)
                .option("recursiveFileLookup", recursive)
            )
            return (
                reader.option("maxBytesPerTrigger", batch_bytes)
                if batch_bytes
                else reader
            ).parquet(pattern)

        if self.inbox:
            return read_stream(self.inbox, recursive=True)
        ids = ",".join(["0", *(str(batch.number) for batch in self.table.batches())])
        streams = [
            read_stream(
                f"{self.table.folder}/batch={{{ids}}}/change={{{APPEND},{REPLACE}}}*",
                recursive=True,
            )
        ]
        if self._opening:
            # A file stream source accepts a glob pattern or a folder, but not a single file.
            folder, _, name = self._opening.rpartition("/")
            streams.append(read_stream(f"{folder}/{{{name}}}", recursive=False))
        return union_all(streams)

    def rows(self) -> DataFrame:
        """Return the current rows, including amendments, as a batch DataFrame."""
        if self.inbox:
            return self.table.spark.read.schema(self._schema).parquet(
                self.inbox, recursiveFileLookup=True
            )
        return self.table.read().select(*self.columns)

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the source files."""
        return storage.stored_bytes(self.table.spark, self._folders())

    def stored_rows(self) -> int:
        """Count the rows in the source files, reading only the Parquet footers."""
        reader = self.table.spark.read.schema(self._schema)
        folders = self._folders()
        return (
            reader.parquet(*folders, recursiveFileLookup=True).count() if folders else 0
        )

    def _folders(self) -> list[str]:
        folders = (
            [self.inbox]
            if self.inbox
            else [self._opening, *(batch.folder for batch in self.table.batches())]
        )
        return list(filter(None, folders))

    @property
    def _opening(self) -> str | None:
        return None if self.table.generation() else self.table.opening

    @property
    def _schema(self) -> str:
        return ddl({name: self.table.spec.columns[name] for name in self.columns})


class StreamJob:
    """A named streaming job that resumes from a warehouse checkpoint specific to its feeds."""

    def __init__(self, store: Warehouse, name: str, *feeds: Feed) -> None:
        self.spark = store.spark
        self.feeds = feeds
        self.folder = "/".join(
            [store.folder, "streams", name, *(feed.name for feed in feeds)]
        )

    def has_begun(self) -> bool:
        """Return whether the stream has run on these feeds before."""
        return storage.exists(self.spark, self.folder)

    def partitions(self) -> int:
        """Return the number of state partitions, from the session setting if present or else from the feed size.

        Either value is increased if partitions would get too many rows. A task holds every key in its partition of a
        micro-batch, however small those rows are on disk.
        """
        min_required = math.ceil(
            sum(feed.stored_rows() for feed in self.feeds) / INPUT_ROWS_PER_PARTITION
        )
        if configured := self.spark.conf.get(SHUFFLE_PARTITIONS, None):
            return max(min_required, int(configured))
        total_bytes = sum(feed.stored_bytes() for feed in self.feeds)
        return max(
            min_required,
            MIN_PARTITIONS,
            math.ceil(total_bytes / INPUT_BYTES_PER_PARTITION),
        )

    def catch_up(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Process all available data, calling ``process_batch`` with each micro-batch's new or updated rows and ID.

        The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with storage.scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        state_settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        settings = {SHUFFLE_PARTITIONS: self.partitions(), **state_settings}
        # A query copies the session settings at start. Its checkpoint pins the partition count and state store.
        with _start_lock, overridden_settings(self.spark, settings):
            query = (
                writer.foreachBatch(process_with_cleanup)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming deduplication has no map-side step and would send all copies of a row to one task, so every Arrow batch
    is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    if not df.isStreaming:
        return df.distinct()
    nullable_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return df.mapInArrow(deduplicate_batches, nullable_schema).dropDuplicates()
