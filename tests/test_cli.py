"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from lotledger import ExportFile, ListingFile
from lotledger.cli import build_parser, main
from tests.support.tables import rows, write_tables
from tests.support.worked_example import LEDGER


def test_parses_options_into_job_parameter_types():
    parse_args = build_parser().parse_args
    exports = "--exports 1=a.csv 2:%m/%d/%Y=s3a://b/c=1.csv"
    options = parse_args(
        f"tax_year_run data --year 2020 {exports} --discount-rate 0.4".split()
    )
    assert options.exports == [
        ExportFile(1, "a.csv"),
        ExportFile(2, "s3a://b/c=1.csv", "%m/%d/%Y"),
    ]
    assert (options.year, options.discount_rate, options.same_day) == (
        2020,
        Decimal("0.4"),
        True,
    )
    options = parse_args(
        "load_company_listing data --listings 2023-01-02=l.csv --load-date 2024-01-31".split()
    )
    assert (options.listings, options.load_date) == (
        [ListingFile(date(2023, 1, 2), "l.csv")],
        date(2024, 1, 31),
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "wash_sales" in capsys.readouterr().out


def test_writes_result_to_parquet_or_stdout(spark, tmp_path, capsys):
    args = [
        "grand_totals",
        write_tables(tmp_path, trades=LEDGER),
        "--pad-days",
        "0",
        "--no-add-gst",
    ]
    main([*args, "--output", str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert rows(output_df, "total_expenses", "total_taxable_gain") == [
        (Decimal("222.2"), 63)
    ]
    main(args)
    assert "222.200000" in capsys.readouterr().out
