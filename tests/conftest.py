"""Shared pytest fixtures: the Spark session and test data directories."""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lotledger import build_session
from lotledger.operators.skew import ROWS_PER_TASK_SETTING
from tests.support.awkward import make_edge_case_tables
from tests.support.stops import stoppable
from tests.support.tables import settings, write_tables

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable the optimising JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which has a few hundred accounts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with ties, nulls, duplicates and malformed text, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def warehouse(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="module")
def writes_left() -> Iterator[Counter]:
    """Yield per-warehouse counters. Set one to N to interrupt that warehouse's next job after N table writes."""
    with stoppable() as remaining_writes:
        yield remaining_writes


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that any key with more than 12 rows is a hot key."""
    with settings(spark, {ROWS_PER_TASK_SETTING: "12"}):
        yield
