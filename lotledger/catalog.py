"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotledger.plans import (
    advice,
    estimates,
    gains,
    ledger,
    lodged,
    lots,
    market,
    predictions,
    quality,
    registers,
    reports,
    statements,
    tax_year,
    uploads,
)
from lotledger.streaming import exports as export_streams
from lotledger.streaming import ledger as ledger_streams

JOB_MODULES = (
    tax_year,
    uploads,
    statements,
    registers,
    ledger,
    lots,
    lodged,
    gains,
    reports,
    advice,
    quality,
    market,
    estimates,
    predictions,
    export_streams,
    ledger_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job) and "data_dir" in inspect.signature(job).parameters
}
