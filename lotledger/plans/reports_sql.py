"""DuckDB SQL equivalents of the report jobs, using their default parameters."""

from lotledger.plans import common_sql as sql

WITH_LINES = f"WITH RECURSIVE {sql.MATCHES}, {sql.LINES}"

PROFIT_LOSS_LINES = f"{WITH_LINES} SELECT * FROM lines"

SECURITY_TOTALS = f"""
{WITH_LINES} SELECT account_id, code, min(line_date) AS first_date, {sql.LINE_TOTALS} FROM lines GROUP BY ALL"""

SIDE_TOTALS = f"{WITH_LINES} {sql.LINES_BY_SIDE}"

GRAND_TOTALS = f"""
{WITH_LINES}
SELECT account_id, count(DISTINCT code) AS securities, min(line_date) AS first_date, {sql.LINE_TOTALS}
FROM lines GROUP BY ALL"""

NUMBERED_REPORT = f"""
{WITH_LINES},
report AS (
    SELECT * EXCLUDE (quantity), (line_type = 'Buy')::INT AS type_order, least(quantity, 0) AS sell_quantity,
           greatest(quantity, 0) AS buy_quantity
    FROM lines
    UNION ALL BY NAME
    SELECT account_id, code, min(line_date) AS line_date, 'Totals' AS line_type, 3 AS type_order, {sql.LINE_TOTALS}
    FROM lines GROUP BY account_id, code
    UNION ALL BY NAME
    SELECT account_id, 'ZZZ_Total' AS code, min(line_date) AS line_date, 'Grand Totals' AS line_type, 4 AS type_order,
           {sql.LINE_TOTALS}, sum(gain) AS gain, sum(expenses) AS expenses, sum(taxable_gain) AS taxable_gain
    FROM lines GROUP BY account_id)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY code, type_order, line_date DESC, contract_note, sell_note) - 1 AS row_index,
       code, line_date, line_type, type_order, coalesce(net_quantity, 0) AS net_quantity, sell_quantity, buy_quantity,
       coalesce(unit_price, 0) AS unit_price, coalesce(amount, 0) AS amount,
       coalesce(contract_note, 0) AS contract_note, coalesce(sell_note, 0) AS sell_note,
       coalesce(days_held, 0) AS days_held, coalesce(gain, 0) AS gain, coalesce(expenses, 0) AS expenses,
       coalesce(taxable_gain, 0) AS taxable_gain, coalesce(total_expenses, 0) AS total_expenses,
       coalesce(total_gain, 0) AS total_gain, coalesce(total_taxable_gain, 0) AS total_taxable_gain
FROM report"""

PROFIT_LOSS_REPORT = f"{NUMBERED_REPORT} WHERE line_type <> 'Grand Totals'"

GRAND_TOTAL_REPORT = NUMBERED_REPORT

TAXPAYER_REPORT_FILES = f"""
{WITH_LINES}
SELECT account_id, file_name, count(*) + count(DISTINCT code) + grand_totals AS report_rows,
       count(*) FILTER (line_type = 'Sell') AS sale_lines, count(*) FILTER (line_type = 'Buy') AS lot_lines,
       count(DISTINCT code) AS securities, {sql.total("expenses")} AS total_expenses, {sql.total("gain")} AS total_gain,
       {sql.total("taxable_gain")} AS total_taxable_gain
FROM lines, (VALUES ('2022_ProfitLoss.csv', 0), ('2022_GrandTotalProfitLoss.csv', 1)) files (file_name, grand_totals)
GROUP BY account_id, file_name, grand_totals"""

HISTORY = f"""
history AS (
    SELECT t.account_id, t.code, t.contract_note, (year(s.trade_date) - year(t.trade_date))::INT AS year_diff,
           count(*) AS sales, t.trade_date, year(t.trade_date)::INT AS trade_year, t.side,
           if(t.side = 'Sell', -1, 1) * abs(t.quantity) AS quantity, t.unit_price, t.trade_value, t.brokerage_gst,
           t.gst, t.total_value
    FROM trades s JOIN trades t ON t.account_id = s.account_id AND t.code = s.code
    WHERE s.side = 'Sell' AND s.trade_date {sql.TAX_YEAR}
          AND (t.trade_id = s.trade_id OR t.side = 'Buy' AND t.trade_date <= s.trade_date
               OR t.side = 'Sell' AND t.trade_date < DATE '2021-06-30')
    GROUP BY ALL)"""

SALE_HISTORY = f"WITH {HISTORY} SELECT * FROM history"

HISTORY_BY_AGE = f"""
WITH {HISTORY}
SELECT account_id, code, side, year_diff, {sql.integer_sum("quantity")} AS quantity,
       {sql.total("quantity * unit_price")} AS value
FROM history GROUP BY ALL"""
