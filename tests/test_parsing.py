"""Tests for parsing export lines and statement entries. The malformed inputs are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.functions import parsing
from lotledger.operators import statements
from lotledger.operators.exports import Uploads, parse_exports, find_duplicate_uploads
from lotledger.schemas import EXPORT_FIELDS
from tests.support.tables import HEADER, make_dataframe, rows, uploads

VALID_FIELDS = dict(
    zip(EXPORT_FIELDS, "AAA,ALPHA,03/08/2020,Buy,100,10,1000,11,1,101,1011".split(","))
)


def line(**overrides: str) -> str:
    return ",".join((VALID_FIELDS | overrides).values())


def make_uploads(spark, *files: list[str | None]) -> Uploads:
    tables = uploads(*((1, lines) for lines in files))
    return Uploads(
        *(
            make_dataframe(spark, name, tables[name])
            for name in ("export_files", "export_lines")
        )
    )


def parse_lines(spark, lines: list[str | None], *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in rows(
            parse_exports(make_uploads(spark, lines), numbered=True),
            "line_no",
            *columns,
        )
    ]


def test_quoted_and_unquoted_lines_parse_to_same_trade(spark):
    quoted_line = '"AAA","ALPHA",03/08/2020,"Buy","100","10.0000","1000.0000","11.0000","1.0000","101","1011.0000"'
    expected = (
        "AAA",
        "ALPHA",
        date(2020, 8, 3),
        "Buy",
        100,
        10,
        1000,
        11,
        1,
        101,
        1011,
    )
    assert parse_lines(
        spark, [quoted_line, line(trade_date="03-08-2020")], *EXPORT_FIELDS
    ) == [expected, expected]


def test_reject_reason_is_first_failed_validation(spark):
    reason_by_line = {
        line(company="", gst=" ", total_value='""'): None,
        line(company='"' + 'x"",' * 50_000 + '"'): None,
        line() + ",": "field_count",
        line().rpartition(",")[0]: "field_count",
        line(company='"ALPHA'): "field_count",
        line(company='AL"PHA'): "field_count",
        line(company='"AL"PHA'): "field_count",
        "\t": "field_count",
        line(code='" "', trade_date="never"): "missing_value",
        HEADER: "bad_date",
        line(trade_date="31/02/2021", quantity="abc"): "bad_date",
        line(quantity="1.0"): "bad_number",
        line(unit_price="$1.20", side="Hold"): "bad_number",
        line(trade_value='"12,480.00"'): "bad_number",
        line(contract_note="2.41E+09"): "bad_number",
        line(contract_note=str(2**63)): "bad_number",
        line(unit_price="99999999999.999995"): "bad_number",
        line(total_value="1011\n"): "bad_number",
        line(gst="١"): "bad_number",
        line(side="buy", quantity="0"): "bad_side",
        line(quantity="-0"): "zero_quantity",
    }
    assert parse_lines(spark, list(reason_by_line), "reason") == [
        (reason,) for reason in reason_by_line.values()
    ]


def test_numbers_round_half_away_from_zero(spark):
    text = line(
        unit_price="0.000005",
        trade_value="-1.0000049" + "9" * 40,
        brokerage_gst="-0.00005",
        quantity="007",
    )
    expected = (Decimal("0.00001"), Decimal("-1.00000"), Decimal("-0.0001"), 7)
    assert parse_lines(
        spark, [text], "unit_price", "trade_value", "brokerage_gst", "quantity"
    ) == [expected]


def test_row_index_counts_rejected_lines_and_skips_blank_lines(spark):
    lines = [line(), None, "", "  ", "footer", line()]
    assert parse_lines(spark, lines, "row_index", "reason") == [
        (0, None),
        (1, "field_count"),
        (2, None),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('ab ,"\\\n\té😀', max_size=8), min_size=60, max_size=60))
def test_company_names_round_trip_through_csv(spark, names):
    lines = []
    for index, name in enumerate(names):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if index % 2 else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting).writerow(
            (VALID_FIELDS | {"company": name}).values()
        )
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert parse_lines(spark, lines, "company", "reason") == [
        (name.strip(" ") or None, None) for name in names
    ]


def test_dates_use_declared_format_or_default_to_day_first(spark):
    third_of_august = date(2020, 8, 3)
    cases = [
        *(
            (None, text, third_of_august)
            for text in ("03/08/2020", "3-8-20", "3/aUG/2020", "03/August/20")
        ),
        *(
            (None, text, None)
            for text in (
                "2020-08-03",
                "3.8.2020",
                "3/Augu/2020",
                "3/8/202",
                "3/8/0000",
                "3/13/2020",
            )
        ),
        (None, "29/02/2020", date(2020, 2, 29)),
        (None, "29/02/2021", None),
        (None, "1/1/98", date(2098, 1, 1)),
        ("%m/%d/%Y", "8/03/2020", third_of_august),
        ("%m/%d/%Y", "08/03/20", None),
        ("%Y-%m-%d", "2020-08-03", third_of_august),
        ("%Y-%m-%d", "03/08/2020", None),
        ("%Y.%m.%d", "2020.08.03", third_of_august),
        ("%Y.%m.%d", "2020x08x03", None),
        ("%Y%m%d", "20200803", third_of_august),
        ("%d %b (%y)", "3 Aug (20)", third_of_august),
        *(
            (invalid_format, "03/08/2020", None)
            for invalid_format in ("", "%d/%d/%Y", "%d/%m", r"%d\E(%m%Y")
        ),
    ]
    cases_df = spark.createDataFrame(
        cases, "date_format string, text string, expected date"
    )
    parts = parsing.date_parts("text", parsing.declared_date_layout("date_format"))
    parsed_df = cases_df.withColumn("parts", parts).withColumn(
        "read", parsing.date_from_parts("parts")
    )
    assert (
        parsed_df.filter(~F.col("read").eqNullSafe(F.col("expected"))).collect() == []
    )


def test_parses_statement_entries_into_signed_trades(spark):
    fields = ("entry_date", "reference", "details", "debit", "credit")
    entries = [
        ("03/08/2020", "C101", "B 100 AAA @ 10.000000", "1011.00", None),
        ("01-02-2022", " C104 ", " S\t120  AAA @ 12 part fill", "7", "1429.00"),
        ("01/09/2021", "C102", "B 50 AAA @ 14.000000", "1,000", None),
        ("01/09/2021", "C103", "B 99999999999 AAA @ 14", None, None),
        ("05/08/2020", "R900", "Direct transfer", None, "1011.00"),
        ("06/08/2020", "C105", "X 1 AAA @ 1.0", "1.00", None),
        ("06/08/2020", "CHQ1", "Cheque", None, "5"),
        ("06/08/2020", None, "B 1 AAA @ 1", None, None),
        ("09/09/2020", "C101", "B 1 ZZZ @ 1", None, None),
    ]
    records = [
        {"entry_id": entry_id, "account_id": 1, **dict(zip(fields, entry))}
        for entry_id, entry in enumerate(entries)
    ]
    parsed_df = statements.parse_entries(make_dataframe(spark, "cash_entries", records))
    assert rows(
        statements.statement_trades(parsed_df),
        "contract_note",
        "side",
        "quantity",
        "trade_value",
    ) == [
        (101, "Buy", 100, 1011),
        (102, "Buy", 50, 700),
        (103, "Buy", 99999999999, None),
        (104, "Sell", -120, -1429),
    ]
    expected = [(5, "bad_side"), (6, "bad_note"), (7, "no_reference")]
    assert (
        rows(statements.get_rejected_entries(parsed_df), "entry_id", "reason")
        == expected
    )


def test_large_uploads_are_duplicates_only_if_all_lines_match_in_order(spark):
    lines = [f"line {index}" for index in range(5_000)]
    swapped = [*lines[:2047], lines[2048], lines[2047], *lines[2049:]]
    padded = ["", *lines, None]
    altered = [*lines[:-1], "other"]
    files = make_uploads(
        spark, lines, swapped, altered, lines[:-1], padded, ["ab", "c"], ["a", "bc"]
    )
    assert rows(find_duplicate_uploads(files), "file_id", "first_file_id", "lines") == [
        (5, 1, 5_000)
    ]
