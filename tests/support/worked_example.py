"""A single-account ledger with hand-calculated expected results. Brokerage is 11 per trade, of which 1 is GST."""

from tests.support.tables import make_trade

LEDGER = [
    # The highest-cost lot is matched first, a lot is split, and the discount is applied before losses are netted.
    make_trade("AAA", "2020-08-03", 100, 10, 101),
    make_trade("AAA", "2021-09-01", 50, 14, 102),
    make_trade("AAA", "2021-10-01", 80, 8, 103),
    make_trade("AAA", "2022-02-01", -120, 12, 104),
    # A lot held for 365 days qualifies for the discount; one held for 364 does not. The lots cover the sale exactly.
    make_trade("BBB", "2021-03-01", 10, 5, 201),
    make_trade("BBB", "2021-03-02", 10, 5, 202),
    make_trade("BBB", "2022-03-01", -20, 7, 203),
    # A same-day lot, zero gain, and a shortfall that the next day's purchase does not cover.
    make_trade("CCC", "2022-01-10", 10, 3, 301),
    make_trade("CCC", "2022-01-10", -15, 3, 302),
    make_trade("CCC", "2022-01-11", 10, 9, 303),
    # The higher-cost lot was fully allocated in the previous financial year.
    make_trade("DDD", "2020-09-01", 10, 20, 401),
    make_trade("DDD", "2020-10-01", 10, 6, 402),
    make_trade("DDD", "2021-02-01", -10, 15, 403),
    make_trade("DDD", "2021-12-01", -10, 8, 404),
    # Lots tied on price and date.
    make_trade("EEE", "2021-08-02", 10, 2, 501),
    make_trade("EEE", "2021-08-02", 10, 2, 502),
    make_trade("EEE", "2021-11-01", -12, 3, 503),
    # Two identical sales.
    make_trade("FFF", "2021-08-02", 100, 1, 601),
    make_trade("FFF", "2021-09-01", -10, 2, 602),
    make_trade("FFF", "2021-09-01", -10, 2, 603),
    # The result depends on the order in which sales are matched.
    make_trade("GGG", "2021-07-05", 10, 9, 701),
    make_trade("GGG", "2021-07-06", 10, 4, 702),
    make_trade("GGG", "2021-08-02", -8, 5, 703),
    make_trade("GGG", "2021-09-01", -8, 10, 704),
    # Sales on either side of both financial year boundaries.
    make_trade("HHH", "2021-01-04", 40, 1, 801),
    make_trade("HHH", "2021-06-30", -10, 2, 802),
    make_trade("HHH", "2021-07-01", -10, 2, 803),
    make_trade("HHH", "2022-06-30", -10, 2, 804),
    make_trade("HHH", "2022-07-01", -10, 2, 805),
]
