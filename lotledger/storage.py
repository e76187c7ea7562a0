"""Utilities for managing paths and materialising intermediate results on the cluster's shared storage."""

import functools
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lotledger.session import session_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a query's shuffle files stay on disk until the JVM garbage-collects its plan.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

LISTING_THREADS = 32

# Scratch folders created within this thread's innermost `scratch_scope`.
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


class FileDetails(NamedTuple):
    """File metadata, with ``path`` as Spark's file sources report it. A missing file has no timestamp or size."""

    path: str
    file_name: str
    modified_at: datetime | None = None
    size: int | None = None


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotledger-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{shared_folder(spark)}/lotledger-{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder and read it back, so it is computed only once.

    The result survives executor loss and gives downstream steps column pruning and accurate size statistics. Upstream
    shuffle files are freed immediately. The table is deleted when the enclosing :func:`scratch_scope` exits or, if
    there is none, when the application ends.
    """
    return _materialise_in_scope(rows, _scratch_scope.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables materialised within a ``with`` block and delete them on exit."""
    scratch_folders: list[str] = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            file_system, path = _get_filesystem_and_path(spark, folder)
            file_system.delete(path, True)


def stores_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame transformation to materialise its result and delete its intermediate tables."""

    @functools.wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_scope = _scratch_scope.get()
        with scratch_scope(rows.sparkSession):
            return _materialise_in_scope(step(rows, *args, **kwargs), outer_scope)

    return wrapper


def releases_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete its scratch tables on exit. Its result must read only from permanent storage."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _materialise_in_scope(rows: DataFrame, scope: list[str] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = new_folder(spark, "scratch")
    if scope is not None:
        scope.append(folder)
    with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(folder)
    if scope is None:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, preserving partitioning and sort order."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def stored_bytes(spark: SparkSession, locations: Iterable[str]) -> int:
    """Return the total size in bytes of the given files and folders."""
    resolved_paths = (
        _get_filesystem_and_path(spark, location) for location in locations
    )
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in resolved_paths
    )


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker on commit, regardless of the cluster's default."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def find_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders matching a glob pattern that were committed by a :func:`writer_with_success_marker`."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def next_numbered_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Return ``<parent>/<label>=<n>``, numbered after all existing folders, including uncommitted ones."""
    existing_numbers = map(folder_number, glob_paths(spark, f"{parent}/{label}=*"))
    return f"{parent}/{label}={1 + max(existing_numbers, default=0)}"


def folder_number(folder: str) -> int:
    """Parse the number from a path in the format of :func:`next_numbered_folder`."""
    return int(folder.rpartition("=")[2])


def list_files(spark: SparkSession, locations: Iterable[str]) -> dict[str, FileDetails]:
    """Fetch metadata for the given files by listing their parent folders in parallel, once each."""
    metadata = {}
    by_folder = defaultdict(lambda: defaultdict(list))
    for location in set(locations):
        _, path = _get_filesystem_and_path(spark, qualify_path(spark, location))
        metadata[location] = FileDetails(path.toUri().toString(), path.getName())
        by_folder[path.getParent().toString()][path.getName()].append(location)

    def list_folder(folder: str) -> None:
        file_system, path = _get_filesystem_and_path(spark, folder)
        for status in file_system.listStatus(path) if file_system.exists(path) else []:
            for location in (
                by_folder[folder].get(status.getPath().getName(), [])
                if status.isFile()
                else []
            ):
                modified_at = datetime.fromtimestamp(
                    status.getModificationTime() / 1000, UTC
                )
                metadata[location] = metadata[location]._replace(
                    modified_at=modified_at, size=status.getLen()
                )

    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        list(pool.map(list_folder, list(by_folder)))
    return metadata


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
