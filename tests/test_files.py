"""Tests for jobs that ingest CSV files. All file contents are synthetic."""

from datetime import date
from operator import itemgetter

import pytest

from lotledger import ExportFile, ListingFile, StatementFile, Warehouse
from lotledger.plans import registers, statements, tax_year, uploads
from tests.support.tables import HEADER, make_export_line, rows, settings, write_tables
from tests.support.worked_example import LEDGER


def write_lines(path, *lines: str, ending: str = "\r\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(ending.join(lines).encode())
    return str(path)


def test_combines_exports_across_accounts_and_formats(spark, tmp_path):
    quoted_line = '"BBB","Beta, ""B"" Inc.",2021-02-01,"Sell","-5","2.0000","-10.0000","11.0000","1.0000","7","1.0000"'
    unquoted_line = make_export_line("AAA", "1/2/21", 5, 2, 7)
    exports = [
        ExportFile(
            1,
            write_lines(
                tmp_path / "a" / "my 100%+.csv", "\ufeff" + HEADER, "", unquoted_line
            ),
        ),
        ExportFile(
            2,
            write_lines(
                tmp_path / "b" / "b.csv", HEADER, "footer", quoted_line, "", ending="\n"
            ),
            "%Y-%m-%d",
        ),
        ExportFile(3, write_lines(tmp_path / "b" / "empty.csv")),
    ]
    trades_df = uploads.read_broker_exports(spark, str(tmp_path), exports=exports)
    assert rows(
        trades_df,
        "file_id",
        "line_no",
        "row_index",
        "account_id",
        "source_file",
        "company",
        "trade_date",
    ) == [
        (1, 3, 0, 1, "my 100%+.csv", "AAA LTD", date(2021, 2, 1)),
        (2, 3, 1, 2, "b.csv", 'Beta, "B" Inc.', date(2021, 2, 1)),
    ]


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    path = write_lines(
        tmp_path / "big.csv",
        HEADER,
        *(make_export_line("AAA", "1/2/21", 5, 2, note) for note in range(2, 3000)),
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.lotledger.rowsPerTask": "200",
        },
    ):
        trades_df = uploads.read_broker_exports(
            spark, str(tmp_path), exports=[ExportFile(1, path)]
        )
        assert rows(trades_df, "line_no", "contract_note") == [
            (note, note) for note in range(2, 3000)
        ]


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        uploads.append_ledger(
            spark, str(tmp_path), exports=[ExportFile(1, str(tmp_path / "missing.csv"))]
        )


def test_treats_glob_characters_literally_and_quarantines_hidden_files(
    spark, tmp_path, warehouse
):
    file_names = [
        "trades[1].csv",
        "{a,b}.csv",
        "all*.csv",
        "who?.csv",
        "_2022.csv",
        ".2023.csv",
    ]
    write_lines(
        tmp_path / "in" / "allowed.csv",
        HEADER,
        make_export_line("AAA", "1/2/21", 5, 2, 99),
    )
    exports = [
        ExportFile(
            1,
            write_lines(
                tmp_path / "in" / name,
                HEADER,
                make_export_line("AAA", "1/2/21", 5, 2, note),
            ),
        )
        for note, name in enumerate(file_names)
    ]
    ledger_df = uploads.append_ledger(
        spark, str(tmp_path), warehouse=warehouse, exports=exports
    )
    assert rows(ledger_df, "contract_note", "source_file") == list(
        enumerate(file_names[:4])
    )
    rejects_df = Warehouse(spark, str(tmp_path), warehouse).read("file_rejects")
    assert rows(rejects_df, "file_name", "reason") == [
        (".2023.csv", "hidden_name"),
        ("_2022.csv", "hidden_name"),
    ]


def test_screen_uploads_validates_each_file_independently(spark, tmp_path, warehouse):
    valid_line = make_export_line("AAA", "1/2/21", 5, 2, 1)
    columns = HEADER.split(",")
    swapped_header = ",".join([*columns[:4], columns[5], columns[4], *columns[6:]])
    lines_by_result = {
        ("ok", 0, 0, 2, 1): [
            "\ufeff" + ",".join(f'" {name}"' for name in columns),
            valid_line,
            "",
            "footer",
        ],
        ("wrong_order", 0, 2, 1, 1): [swapped_header, valid_line],
        ("wrong_columns", 1, 0, 1, 1): [HEADER.replace("Code", "code"), valid_line],
        ("wrong_columns", 0, 0, 0, 0): [HEADER + ","],
        ("wrong_columns", 11, 0, 1, 1): [HEADER + '"', valid_line],
        ("no_rows", 0, 0, 0, 0): [HEADER, " "],
        ("all_rejected", 0, 0, 1, 0): [HEADER, "footer"],
        ("unreadable", 11, 0, 0, 0): [" ", ""],
    }
    paths = [
        write_lines(tmp_path / f"{index}.csv", *lines)
        for index, lines in enumerate(lines_by_result.values())
    ]
    paths += [
        str(tmp_path / "gone" / "missing.csv"),
        write_lines(tmp_path / "not_compressed.csv.gz", HEADER, valid_line),
    ]
    exports = [ExportFile(1, path) for path in paths]
    expected = list(
        enumerate([*lines_by_result, *[("unreadable", 11, 0, 0, 0)] * 2], 1)
    )
    for _ in range(2):
        statuses_df = uploads.screen_uploads(
            spark, str(tmp_path), warehouse=warehouse, exports=exports
        )
        assert [(row[0], row[3:]) for row in rows(statuses_df)] == expected
    rejects_df = Warehouse(spark, str(tmp_path), warehouse).read("upload_rejects")
    assert rows(rejects_df, "file_id", "reason") == [
        (file_id, row[0]) for file_id, row in expected[1:]
    ]


def test_screen_uploads_marks_single_missing_file_unreadable(spark, tmp_path):
    exports = [ExportFile(1, str(tmp_path / "missing.csv"))]
    assert rows(
        uploads.screen_uploads(spark, str(tmp_path), exports=exports), "status"
    ) == [("unreadable",)]


def test_stateless_run_is_independent_of_previous_runs(spark, tmp_path, warehouse):
    def write_export(file_name: str, sell_price: int) -> ExportFile:
        lines = make_export_line("AAA", "1/8/21", 10, 2, 1), make_export_line(
            "AAA", "1/9/21", -10, sell_price, 2
        )
        return ExportFile(1, write_lines(tmp_path / file_name, HEADER, *lines))

    def compute_gains(*exports: ExportFile) -> list[tuple]:
        summary_df = tax_year.tax_year_run_stateless(
            spark, str(tmp_path), warehouse=warehouse, exports=exports
        )
        return rows(summary_df.filter("line_type = 'Buy'"), "gain")

    low_price_export = write_export("cheap.csv", 3)
    high_price_export = write_export("dear.csv", 9)
    assert (
        compute_gains(low_price_export),
        compute_gains(high_price_export, low_price_export),
    ) == ([(10,)], [(70,)])
    assert not Warehouse(spark, str(tmp_path), warehouse).table("export_files").exists()


def test_yearly_runs_from_files_carry_lots_forward(spark, tmp_path, warehouse):
    def write_year_exports(year: int) -> list[ExportFile]:
        get_fields = itemgetter(
            "code", "trade_date", "quantity", "unit_price", "contract_note"
        )
        lines = [
            make_export_line(code, f"{trade_date:%d/%m/%Y}", *numeric_fields)
            for code, trade_date, *numeric_fields in map(get_fields, LEDGER)
            if (trade_date > date(2021, 7, 1)) == (year == 2022)
        ]
        return [ExportFile(1, write_lines(tmp_path / f"{year}.csv", HEADER, *lines))]

    tax_year.tax_year_run(
        spark,
        str(tmp_path),
        warehouse=warehouse,
        year=2021,
        exports=write_year_exports(2021),
    )
    exports = write_year_exports(2022)
    for _ in range(2):
        totals_df = tax_year.tax_year_run(
            spark, str(tmp_path), warehouse=warehouse, year=2022, exports=exports
        )
        assert rows(
            totals_df.filter("code IN ('DDD', 'HHH')"),
            "total_gain",
            "total_taxable_gain",
        ) == [(20, 10), (40, 30)]
    store = Warehouse(spark, str(tmp_path), warehouse)
    assert (store.read("export_files").count(), store.trades().count()) == (
        2,
        len(LEDGER),
    )


def test_statement_load_is_idempotent(spark, tmp_path, warehouse):
    lines = [
        "Date,Reference,Details,Debit,Credit,Balance",
        '03/08/2020,C101,B 100 AAA @ 10.000000,"1011.00",,5',
        '05/08/2020,R900,"Transfer, direct",,1011.00,6',
        "06/08/2020,C105,X 1 AAA @ 1.0",
    ]
    files = [StatementFile(4, write_lines(tmp_path / "statement.csv", *lines))]
    for _ in range(2):
        trades_df = statements.load_cash_statement(
            spark, str(tmp_path), warehouse=warehouse, statements=files
        )
        assert rows(
            trades_df, "account_id", "contract_note", "entry_id", "trade_value"
        ) == [(4, 101, 2, 1011)]
    store = Warehouse(spark, str(tmp_path), warehouse)
    assert store.read("cash_entries").count() == 4
    assert rows(store.read("statement_rejects"), "entry_id", "reason") == [
        (4, "bad_side")
    ]


def test_loads_all_rows_of_headerless_statement(spark, tmp_path):
    lines = [
        "03/08/2020,C101,B 100 AAA @ 10,1011,",
        "04/08/2020,C102,S 40 AAA @ 11,,429",
    ]
    files = [StatementFile(4, write_lines(tmp_path / "statement.csv", *lines))]
    trades_df = statements.load_cash_statement(spark, str(tmp_path), statements=files)
    assert rows(trades_df, "contract_note", "quantity") == [(101, 100), (102, -40)]


def test_listing_load_overwrites_company_table(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, companies=[{"code": "OLD", "company": "Gone"}])
    lines = [
        '"Code","Company","Listing date","Industry group","Market cap"',
        '"AAA","Alpha, ""A"" Ltd","03/02/2001","Mining","1200"',
        '"AAA","Again","03/02/2001","Mining","1"',
        '"","Nameless","03/02/2001","Mining","1"',
        '" BBB ","Beta","pending","","SUSPENDED"',
    ]
    files = [
        ListingFile(date(2023, 1, 2), write_lines(tmp_path / "listing.csv", *lines))
    ]
    for _ in range(2):
        companies_df = registers.load_company_listing(
            spark, data_dir, warehouse=warehouse, listings=files
        )
        assert rows(companies_df.drop("load_date")) == [
            ("AAA", 'Alpha, "A" Ltd', date(2001, 2, 3), "Mining", 1200, "listing.csv"),
            ("BBB", "Beta", None, None, None, "listing.csv"),
        ]
    rejects_df = Warehouse(spark, data_dir, warehouse).read("listing_rejects")
    assert rows(rejects_df, "line_no", "reason") == [
        (3, "repeated_code"),
        (4, "missing_code"),
    ]
