"""CLI: ``python -m lotledger JOB DATA_DIR [options]``. Each job's keyword-only parameters are exposed as options."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from lotledger.catalog import JOBS
from lotledger.rules import TaxRules
from lotledger.session import build_session
from lotledger.sources.files import ExportFile, ListingFile, StatementFile


def export_file(text: str) -> ExportFile:
    """Parse an ``ACCOUNT=PATH`` or ``ACCOUNT:DATE_FORMAT=PATH`` argument."""
    account_spec, path = text.split("=", 1)
    account, _, date_format = account_spec.partition(":")
    return ExportFile(int(account), path, date_format or None)


def statement_file(text: str) -> StatementFile:
    """Parse an ``ACCOUNT=PATH`` argument."""
    account, path = text.split("=", 1)
    return StatementFile(int(account), path)


def listing_file(text: str) -> ListingFile:
    """Parse a ``YYYY-MM-DD=PATH`` argument."""
    date_str, path = text.split("=", 1)
    return ListingFile(date.fromisoformat(date_str), path)


# Options whose type cannot be inferred from their default value.
OPTION_TYPES = {
    "exports": {
        "type": export_file,
        "nargs": "+",
        "metavar": "ACCOUNT[:DATE_FORMAT]=PATH",
    },
    "statements": {"type": statement_file, "nargs": "+", "metavar": "ACCOUNT=PATH"},
    "listings": {"type": listing_file, "nargs": "+", "metavar": "YYYY-MM-DD=PATH"},
    "account_id": {"type": int},
    "last_year": {"type": int},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lotledger", description="Capital gains on share trades, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of opening tables")
        subparser.add_argument(
            "--output",
            help="a new folder to save the result in as Parquet, instead of showing it",
        )
        defaults = dict(inspect.unwrap(job).__kwdefaults__)
        if "rules" in defaults:
            defaults |= vars(defaults.pop("rules"))
        for option, default in defaults.items():
            flag = "--" + option.replace("_", "-")
            kwargs = OPTION_TYPES.get(option) or _infer_option_type(default)
            subparser.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its result or write it to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    if "rules" in inspect.signature(job).parameters:
        options["rules"] = TaxRules(
            **{rule.name: options.pop(rule.name) for rule in fields(TaxRules)}
        )
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def _infer_option_type(default: Any) -> dict[str, Any]:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, date):
        return {"type": date.fromisoformat}
    if isinstance(default, tuple):
        return {"type": int, "nargs": "+"}
    return {"type": str if default is None else type(default)}
