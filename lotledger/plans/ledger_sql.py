"""DuckDB SQL equivalents of the ledger jobs, using their default parameters."""

from lotledger.plans import common_sql as sql

ACCOUNT_TRADES = "SELECT * FROM trades WHERE account_id = 1"

PREVIEW_TRADES = "SELECT * FROM trades ORDER BY trade_id LIMIT 10"

REPLACE_LEDGER = f"""
SELECT {sql.fy("trade_date")} AS fy, count(*) AS trades, count(DISTINCT account_id) AS accounts,
       min(trade_date) AS first_date, max(trade_date) AS last_date, {sql.integer_sum("quantity")} AS quantity,
       {sql.total("trade_value")} AS trade_value
FROM trades GROUP BY ALL"""

SALES_WITH_PRIOR_BUYS = """
SELECT trade_id, account_id, code, trade_date, side, quantity, total_value FROM trades t
WHERE side = 'Sell' OR side = 'Buy' AND EXISTS (
    FROM trades s WHERE s.side = 'Sell' AND s.account_id = t.account_id AND s.code = t.code
                        AND s.trade_date > t.trade_date)"""

UNSIGNED_TRADES = """
SELECT * REPLACE (abs(quantity) AS quantity, abs(trade_value) AS trade_value, abs(total_value) AS total_value)
FROM trades"""

YEAR_SALES = f"""
SELECT account_id, code, contract_note, trade_date, -abs(quantity) AS quantity, unit_price,
       {sql.cast_money("-abs(quantity) * unit_price")} AS amount,
       {sql.cast_money("brokerage_gst + coalesce(gst, 0)")} AS expenses,
       (row_number() OVER (PARTITION BY account_id, code ORDER BY {sql.SALES_BY_DATE}))::INT AS date_rank,
       (row_number() OVER (PARTITION BY account_id, code ORDER BY {sql.SALES_BY_PRICE}))::INT AS price_rank
FROM trades WHERE side = 'Sell' AND trade_date {sql.TAX_YEAR}"""

PURCHASES_BY_COST = """
SELECT account_id, code, trade_date, unit_price, contract_note, abs(quantity) AS shares,
       row_number() OVER (PARTITION BY account_id, code
                          ORDER BY unit_price DESC, trade_date DESC, contract_note DESC) AS cost_rank
FROM trades WHERE side = 'Buy'"""

TURNOVER = f"""
    {sql.total("if(side = 'Buy', abs(quantity) * unit_price, 0)")} AS spent,
    {sql.total("if(side = 'Sell', abs(quantity) * unit_price, 0)")} AS received"""

FINANCIAL_YEAR_ACTIVITY = f"""
SELECT account_id, {sql.fy("trade_date")} AS fy, count(*) FILTER (side = 'Buy') AS purchases,
       count(*) FILTER (side = 'Sell') AS sales, count(DISTINCT code) AS securities, {TURNOVER},
       {sql.total("brokerage_gst")} AS fees_paid, {sql.total("gst")} AS gst_paid
FROM trades WHERE side IN ('Buy', 'Sell') GROUP BY ALL"""

DAILY_POSITIONS = f"""
days AS (
    SELECT account_id, code, trade_date, count(*) AS trades,
           {sql.integer_sum("if(side = 'Buy', abs(quantity), 0)")} AS bought,
           {sql.integer_sum("if(side = 'Sell', abs(quantity), 0)")} AS sold, {TURNOVER},
           row_number() OVER (PARTITION BY account_id, code ORDER BY trade_date) AS step
    FROM trades WHERE side IN ('Buy', 'Sell') GROUP BY account_id, code, trade_date),
balances (account_id, code, step, position, held, opened) AS (
    SELECT account_id, code, 0::BIGINT, 0::BIGINT, 0::BIGINT, NULL::DATE FROM days WHERE step = 1
    UNION ALL
    SELECT d.account_id, d.code, d.step, position + bought - sold, greatest(0, held + bought - sold),
           CASE WHEN held > 0 THEN opened WHEN bought > 0 THEN trade_date END
    FROM balances b JOIN days d ON d.account_id = b.account_id AND d.code = b.code AND d.step = b.step + 1)"""

RUNNING_POSITIONS = f"""
WITH RECURSIVE {DAILY_POSITIONS}
SELECT account_id, code, trade_date, bought, sold, position, held
FROM days JOIN balances USING (account_id, code, step)"""

HOLDING_EPISODES = f"""
WITH RECURSIVE {DAILY_POSITIONS}
SELECT account_id, code, opened, min(trade_date) FILTER (held = 0) AS closed, {sql.integer_sum("trades")} AS trades,
       {sql.total("spent")} AS spent, {sql.total("received")} AS received, max(held) AS peak_shares
FROM days JOIN balances USING (account_id, code, step) WHERE opened IS NOT NULL GROUP BY ALL"""
