"""DuckDB SQL equivalents of the market-price jobs, using their default parameters."""

from lotledger.plans import common_sql as sql

PRICED = "priced AS (FROM trades WHERE side IN ('Buy', 'Sell') AND quantity <> 0 AND unit_price > 0)"
MEDIAN_PRICE = "list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2]"

DAILY_SECURITY_PRICES = f"""
WITH {PRICED}
SELECT code, trade_date, count(*) AS trades, {sql.integer_sum("abs(quantity)")} AS shares, min(unit_price) AS low_price,
       max(unit_price) AS high_price, {MEDIAN_PRICE} AS median_price,
       {sql.divide_half_up("sum(abs(quantity) * unit_price)", "sum(abs(quantity))")} AS average_price
FROM priced GROUP BY code, trade_date"""

SUSPECTED_CONSOLIDATIONS = f"""
WITH {PRICED},
daily AS (SELECT code, trade_date, {MEDIAN_PRICE} AS price FROM priced GROUP BY code, trade_date),
jumps AS (
    SELECT code, trade_date AS jump_date, lag(trade_date) OVER days AS previous_date,
           lag(price) OVER days AS price_before, price AS price_after
    FROM daily WINDOW days AS (PARTITION BY code ORDER BY trade_date)
    QUALIFY price >= 4 * price_before AND lead(price) OVER days >= 4 * price_before)
SELECT *, {sql.holders("j.code", "j.jump_date - 1")} AS holders FROM jumps j"""

PRICE_OUTLIERS = f"""
WITH {PRICED},
monthly AS (
    SELECT code, date_trunc('month', trade_date) AS month, {MEDIAN_PRICE} AS median_price, count(*) AS peers
    FROM priced GROUP BY code, month HAVING peers >= 3)
SELECT trade_id, account_id, t.code, trade_date, unit_price, median_price, peers
FROM trades t JOIN monthly m ON m.code = t.code AND month = date_trunc('month', trade_date)
WHERE side IN ('Buy', 'Sell') AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)"""
