"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future
from importlib import import_module
from importlib.util import find_spec

import pytest

from lotledger.catalog import JOBS
from lotledger.operators.skew import ROWS_PER_TASK_SETTING
from tests.support.ahead import precompute_results
from tests.support.tables import to_multiset, run_sql, write_tables


def _find_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _find_reference_sql(name))}

# Together, these jobs cover every strategy for splitting hot keys.
SPLITTING_JOBS = [
    "read_broker_exports",
    "load_account_trades",
    "duplicate_uploads",
    "reconcile_statement",
    "linked_accounts",
    "listing_changes",
    "sales_with_prior_buys",
    "year_sales",
    "candidate_lots",
    "open_lots",
    "unmatched_sales",
    "lodged_year_gains",
    "audit_lodged_allocations",
    "tax_year_run",
    "sale_history",
    "loss_harvest_candidates",
    "wash_sales",
    "orphan_rows",
    "swapped_date_suspects",
    "price_outliers",
    "repair_ledger",
]


def submit_jobs(
    request, data_dir: str, spark_conf: dict[str, str]
) -> Iterator[dict[str, Future]]:
    session = request.getfixturevalue("spark").newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    yield from precompute_results(
        request, lambda job_name: JOBS[job_name](session, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_sample(request, sample_dir):
    yield from submit_jobs(request, sample_dir, {})


@pytest.fixture(scope="module")
def in_sydney(request, awkward_dir):
    yield from submit_jobs(
        request, awkward_dir, {"spark.sql.session.timeZone": "Australia/Sydney"}
    )


@pytest.fixture(scope="module")
def when_split(request, awkward_dir):
    yield from submit_jobs(request, awkward_dir, {ROWS_PER_TASK_SETTING: "12"})


@pytest.fixture(scope="module")
def without_ansi(request, awkward_dir):
    yield from submit_jobs(request, awkward_dir, {"spark.sql.ansi.enabled": "false"})


@pytest.fixture(scope="module")
def on_empty(request, tmp_path_factory):
    yield from submit_jobs(request, write_tables(tmp_path_factory.mktemp("empty")), {})


def assert_equals_sql(futures: dict[str, Future], job_name: str, data_dir: str) -> None:
    actual = futures[job_name].result()
    expected = run_sql(data_dir, REFERENCE_SQL[job_name])
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(on_sample, sample_dir, name):
    assert_equals_sql(on_sample, name, sample_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_in_sydney_time_zone(in_sydney, awkward_dir, name):
    assert_equals_sql(in_sydney, name, awkward_dir)


@pytest.mark.parametrize("name", SPLITTING_JOBS)
def test_matches_sql_with_hot_keys_split(when_split, awkward_dir, name):
    assert_equals_sql(when_split, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["export_rejects", "load_cash_statement", "swapped_date_suspects", "grand_totals"],
)
def test_matches_sql_with_ansi_mode_disabled(without_ansi, awkward_dir, name):
    assert_equals_sql(without_ansi, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_empty, name):
    assert on_empty[name].result().num_rows == 0
