"""Generate a small dataset of edge cases covering every input table.

All names, addresses and malformed lines are synthetic. Values are drawn from short lists so that ties, duplicates
and boundary dates are common. The data is skewed: a third of the trades belong to one holding.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import HEADER, parse_utc_timestamp, make_trade

CODES = ["AAA", "AAA", "aaa", "AAA ", "0420", 'Q"T', "C,D", "", "zzz", "ÉTÉ", "L" * 26]
ACCOUNTS = [1, 2, 3, 99]
PRICES = ["0", "0.00001", "0.5", "1", "1", "2", "2.00001", "3", "9.99999", "40"]
DAYS = [
    date(year, month, day)
    for year in (2019, 2021, 2022, 2023)
    for month, day in (
        (1, 2),
        (2, 1),
        (5, 31),
        (6, 29),
        (6, 30),
        (7, 1),
        (7, 2),
        (7, 30),
        (12, 31),
    )
]
NAMES = ["ALPHA LTD", "ALPHA LTD", "Beta, Inc.", 'The "Gamma" Co', None, "N" * 2001]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    trades = _make_trades(rng)
    return {
        "trades": trades,
        **_make_uploads(rng, trades),
        "cash_entries": _make_cash_entries(rng, trades),
        "lodged_allocations": _make_lodged_allocations(rng, trades),
        "file_loads": _make_file_loads(rng),
        "accounts": [
            {"account_id": account_id, **_make_person(rng)}
            for account_id in (1, 2, 3, *range(10, 50))
        ],
        "account_signups": _make_signups(rng),
        "companies": _make_companies(rng),
        "listing_rows": _make_listing_rows(rng),
    }


def _make_trades(rng: Random) -> list[dict]:
    choice, trades = rng.choice, []
    for note in rng.sample(range(99_900, 100_500), 420):
        account_id, code = (
            (1, "AAA") if rng.random() < 1 / 3 else (choice(ACCOUNTS), choice(CODES))
        )
        row = make_trade(
            code,
            choice(DAYS),
            choice([0, 1, 3, 7, 10, 10, 300, -1, -7, -10, -10, -200]),
            choice(PRICES),
            note,
        )
        row |= {
            "account_id": account_id,
            "company": choice(NAMES),
            "side": choice(
                [row["side"]] * 12 + ["Sell", "buy", "Sell ", "Reinvestment"]
            ),
            "brokerage_gst": Decimal(
                choice(["11", "11", "0", "-11", "0.0001", "19.95"])
            ),
            "gst": choice([Decimal(1), Decimal(1), Decimal("0.0002"), None]),
            "total_value": choice([row["total_value"]] * 5 + [None]),
            "source_file": choice(["a.csv", "A.csv", "b.csv"]),
            "loaded_at": parse_utc_timestamp(
                choice(
                    [
                        "2021-10-31 23:59:59",
                        "2021-11-01 00:00:00",
                        "2022-10-31 14:00:00",
                    ]
                )
            ),
        }
        trades.append(row)
    # One security with a sustained price jump, and one that only trades at a price of zero.
    for note, (day, price) in enumerate(zip(DAYS[9:], [1, 1, 4, 4, 5]), 1):
        trades.append(make_trade("JMP", day, 10, price, note, account_id=2 + note % 2))
    trades.append(make_trade("NIL", DAYS[0], 5, 0, 7))
    # An account that is inactive for three years, and whose gain is exactly offset by two of its three equal losses.
    trades += [
        make_trade("WIN", DAYS[0], 10, 1, 1, account_id=5),
        make_trade("WIN", "2023-01-02", -10, 5, 2, account_id=5),
    ]
    trades += [
        make_trade("DIP", "2023-02-01", 5, 3, note, account_id=5) for note in (5, 4, 3)
    ]
    return [*trades, make_trade("DIP", "2023-02-01", 0, 1, 6, account_id=5)]


def _make_uploads(rng: Random, trades: list[dict]) -> dict[str, list[dict]]:
    choice, files, lines = rng.choice, [], []
    for file_id in range(1, 15):
        date_format = choice([None, None, None, "%Y-%m-%d", "%m/%d/%Y"])
        files.append(
            {
                "file_id": file_id,
                "account_id": choice(ACCOUNTS),
                "file_name": choice(["a.csv", "c.csv"]),
                "uploaded_at": parse_utc_timestamp(
                    choice(["2023-11-01", "2023-11-02"])
                ),
                "date_format": date_format,
            }
        )
        csv_lines = [
            _make_export_line(rng, choice(trades), date_format)
            for _ in range({1: 120, 2: 0}.get(file_id, 18))
        ]
        if file_id in (9, 12):
            csv_lines = [
                "",
                *(
                    row["line"]
                    for row in lines
                    if row["file_id"] == 3 and row["line_no"] > 1
                ),
            ]
        if file_id != 4:
            lines += [
                {"file_id": file_id, "line_no": n, "line": text}
                for n, text in enumerate([HEADER, *csv_lines], 1)
            ]
    return {"export_files": files[:-1], "export_lines": lines}


def _make_export_line(rng: Random, row: dict, date_format: str | None) -> str | None:
    choice = rng.choice
    date_str = row["trade_date"].strftime(
        date_format
        or choice(["%d/%m/%Y", "%d-%m-%Y", "%d/%m/%y", "%d/%b/%Y", "%d-%B-%y"])
    )
    values = [
        row[name]
        for name in (
            "side",
            "quantity",
            "unit_price",
            "trade_value",
            "brokerage_gst",
            "gst",
        )
    ]
    fields = [
        row["code"],
        row["company"],
        date_str,
        *values,
        row["contract_note"],
        row["total_value"],
    ]
    fields = [
        (
            ""
            if field is None
            else f"{field:f}" if isinstance(field, Decimal) else str(field)
        )
        for field in fields
    ]
    if rng.random() < 0.25:
        corrupt_values = [
            "",
            " ",
            "abc",
            "1e3",
            "1,000",
            "+1",
            "1.",
            "0.123455",
            "-0",
            "9" * 12,
            "9" * 20,
            "31/02/2021",
            " 7 ",
        ]
        fields[rng.randrange(len(fields))] = choice(corrupt_values)
    quote_all = rng.random() < 0.5
    line = ",".join(
        '"' + f.replace('"', '""') + '"' if quote_all or set(f) & set('",') else f
        for f in fields
    )
    return choice(
        [line] * 40
        + [
            None,
            "",
            "  ",
            "\t",
            HEADER,
            line + ",",
            line[:9],
            line.replace(",", ',x"', 1),
        ]
    )


def _make_cash_entries(rng: Random, trades: list[dict]) -> list[dict]:
    choice, entries = rng.choice, []
    for entry_id in range(1, 220):
        row = choice(trades[:150])
        note = row["contract_note"]
        date_str = f"{row['trade_date']:%d/%m/%Y}"
        amount = f"{abs(row['total_value'] or 0):f}"
        description = f"{row['side'][0]} {abs(row['quantity'])} {row['code']} @ {row['unit_price']}"
        references = [f"C{note}"] * 14 + [
            f" C0{note} ",
            f"c{note}",
            "CHQ1",
            "C",
            "C" + "9" * 20,
            "R1",
            " ",
            None,
        ]
        details = [description] * 12 + [
            description.replace(" ", " \t") + " extra",
            "B 1 X",
            "S 9999999999 X @ 999",
            None,
        ]
        amounts = [amount] * 5 + [
            None,
            "",
            " 1.000005 ",
            "1,000",
            "-3",
            "0" * 12,
            "9" * 12,
        ]
        entries.append(
            {
                "entry_id": entry_id,
                "account_id": choice([row["account_id"]] * 6 + [2]),
                "received_at": parse_utc_timestamp(
                    choice(["2021-11-01", "2020-01-01", "2023-01-01"])
                ),
                "entry_date": choice(
                    [date_str] * 12 + [" 1-2-2021 ", "30/02/2021", "1/2/21", None]
                ),
                "reference": choice(references),
                "details": choice(details),
                "debit": choice(amounts),
                "credit": choice(amounts),
            }
        )
    duplicates_with_new_ids = [
        entry | {"entry_id": entry["entry_id"] + 1000} for entry in entries[:20]
    ]
    return entries + duplicates_with_new_ids + entries[10:40] + entries[:1] * 30


def _make_lodged_allocations(rng: Random, trades: list[dict]) -> list[dict]:
    choice, allocations = rng.choice, []
    sales = [
        row
        for row in trades
        if row["side"] == "Sell" and row["trade_date"] <= date(2021, 7, 2)
    ]
    for _ in range(120):
        sale = choice(sales)
        lots = [
            row
            for row in trades
            if (row["account_id"], row["code"]) == (sale["account_id"], sale["code"])
        ]
        allocations.append(
            {
                "account_id": sale["account_id"],
                "code": choice([sale["code"]] * 9 + ["AAA"]),
                "sell_note": choice([sale["contract_note"]] * 9 + [404]),
                "buy_note": choice(
                    [lot["contract_note"] for lot in lots[:3] + lots[:1]] * 3 + [404]
                ),
                "quantity": choice([1, 1, 2, 5, 50, 0, -2]),
                "sell_date": sale["trade_date"] - timedelta(days=choice([0, 0, 0, 1])),
                "sell_price": choice([sale["unit_price"]] * 4 + [Decimal(7), None]),
            }
        )
    return allocations + allocations[:15]


def _make_file_loads(rng: Random) -> list[dict]:
    choice = rng.choice
    loads = [
        {
            "account_id": choice(ACCOUNTS),
            "file_name": choice(["a.csv", "A.csv", "gone.csv", None]),
            "rows_read": choice([None, 5, 30]),
            "rows_inserted": choice([None, 0, 25]),
            "load_date": choice([None, date(2022, 8, 1)]),
        }
        for _ in range(16)
    ]
    return loads + loads[:4]


def _make_person(rng: Random) -> dict:
    choice = rng.choice
    return {
        "name": choice(
            [
                "Ana Bel",
                " ANA BEL ",
                "Ána Bel",
                "Ana  Bel",
                "Cy Dee",
                "",
                None,
                "N" * 513,
            ]
        ),
        "postcode": choice(["2000", None]),
        "country": choice(["Australia", "", None]),
        "email": choice(
            [
                "",
                None,
                " A@EXAMPLE.TEST",
                "a@example.test",
                f"{rng.randrange(9)}@example.test",
            ]
        ),
        "dob": choice([None, date(1970, 1, 1), date(1980, 2, 29)]),
    }


def _make_signups(rng: Random) -> list[dict]:
    signups = [
        {
            "signup_id": signup_id,
            "submitted_at": parse_utc_timestamp(
                rng.choice(["2023-11-01", "2023-11-02"])
            ),
            **_make_person(rng),
        }
        for signup_id in rng.sample(range(100), 20)
    ]
    return signups + signups[:5]


def _make_companies(rng: Random) -> list[dict]:
    return [
        {
            "code": code,
            "company": f"{code} LTD",
            "listing_date": rng.choice([None, date(2001, 2, 3)]),
            "industry_group": group,
            "market_cap": rng.choice([None, 5]),
            "load_date": date(2021, 3, 15),
            "source_file": "old.csv",
        }
        for code, group in (
            ("AAA", "Mining"),
            ("0420", None),
            ("zzz", "Unknown"),
            ("aaa", "All"),
            ("OLD", "Shops"),
        )
    ]


def _make_listing_rows(rng: Random) -> list[dict]:
    choice = rng.choice
    row_counts = {
        date(2019, 1, 1): 1,
        date(2021, 6, 30): 30,
        date(2021, 7, 1): 30,
        date(2023, 1, 2): 30,
    }
    return [
        {
            "published_on": published_on,
            "line_no": line_no,
            "listing_file": f"{published_on}.csv",
            "code": choice([*CODES, None, "JMP"]),
            "company": choice([*NAMES, " ALPHA LTD ", "", " "]),
            "listing_date": choice(
                [
                    "03/02/2001",
                    " 29/02/2020",
                    "29/02/2021",
                    "03-02-2001",
                    "pending",
                    None,
                ]
            ),
            "industry_group": choice(
                ["Mining", "Shops", " Shops", "", None, "G" * 513]
            ),
            "market_cap": choice(
                ["12", " 007 ", "-1", " -1", "--", "1,000", "9" * 20, None]
            ),
        }
        for published_on, row_count in row_counts.items()
        for line_no in range(1, row_count + 1)
    ]
