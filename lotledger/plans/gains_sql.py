"""DuckDB SQL equivalents of the gains jobs, using their default parameters."""

from lotledger.plans import common_sql as sql
from lotledger.plans.registers_sql import LINKED_ACCOUNTS

REALISED_GAINS = f"""
WITH RECURSIVE {sql.MATCHES}
SELECT m.account_id, m.code, s.trade_id AS sell_trade_id, b.trade_id AS buy_trade_id, sell_date, buy_date,
       sold AS sell_shares, bought AS buy_shares, sell_price, buy_price, abs(s.trade_value) AS sell_value,
       abs(b.trade_value) AS buy_value, m.quantity, days_held, gain, taxable_gain
FROM matches m
JOIN trades s ON s.account_id = m.account_id AND s.contract_note = sell_note
JOIN trades b ON b.account_id = m.account_id AND b.contract_note = buy_note"""

TAXABLE_GAIN_BY_YEAR = f"""
WITH RECURSIVE {sql.MATCHES},
years AS (
    SELECT account_id, fy, count(*) AS sales, {sql.total("sold * sell_price")} AS proceeds, sum(sold) AS all_sold
    FROM sales GROUP BY ALL)
SELECT account_id, fy, y.sales, proceeds, {sql.total("quantity * buy_price")} AS cost,
       max(all_sold)::BIGINT - {sql.integer_sum("quantity")} AS unmatched_shares,
       {sql.total("if(gain > 0 AND days_held > 364, gain, 0)")} AS discounted_gains,
       {sql.total("if(gain > 0 AND days_held <= 364, gain, 0)")} AS other_gains,
       {sql.total("least(gain, 0)")} AS losses, {sql.total("taxable_gain")} AS taxable_gain
FROM years y LEFT JOIN matches USING (account_id, fy) GROUP BY ALL"""

LINKED_TAXPAYER_GAINS = f"""
SELECT coalesce(group_id, account_id) AS group_id, fy, count(*) AS accounts,
       sum(COLUMNS(['proceeds', 'cost', 'discounted_gains', 'other_gains', 'losses', 'taxable_gain']))
FROM ({TAXABLE_GAIN_BY_YEAR}) LEFT JOIN ({LINKED_ACCOUNTS}) USING (account_id) GROUP BY ALL"""

LOSS_CARRY_FORWARD = f"""
WITH RECURSIVE {sql.MATCHES}, {sql.SALE_TOTALS},
yearly AS (SELECT account_id, fy, sum(taxable_gain) AS gain FROM sale_totals GROUP BY ALL),
carried (account_id, fy, last_fy, taxable_gain, brought_forward, net_taxable, carried_forward) AS (
    SELECT account_id, min(fy) - 1, max(fy), {sql.cast_money("NULL")}, {sql.cast_money("0")}, {sql.cast_money("0")}, {sql.cast_money("0")}
    FROM yearly GROUP BY account_id
    UNION ALL
    SELECT c.account_id, c.fy + 1, last_fy, coalesce(gain, 0), carried_forward,
           greatest(0, coalesce(gain, 0) - carried_forward), greatest(0, carried_forward - coalesce(gain, 0))
    FROM carried c LEFT JOIN yearly y ON y.account_id = c.account_id AND y.fy = c.fy + 1 WHERE c.fy < last_fy)
SELECT * EXCLUDE (last_fy) FROM carried WHERE taxable_gain IS NOT NULL"""

NET_GAINS_AFTER_FEES = f"""
WITH RECURSIVE {sql.MATCHES},
borne AS (
    SELECT *, {sql.divide_half_up("buy_brokerage * quantity", "bought")} AS on_lot,
           {sql.divide_half_up("sell_brokerage * quantity", "sold")} AS on_sale, gain - on_lot - on_sale AS net
    FROM matches)
SELECT account_id, fy, {sql.total("gain")} AS gross_gain, {sql.total("on_lot")} AS buy_fees,
       {sql.total("on_sale")} AS sell_fees, {sql.total("net")} AS net_gain,
       {sql.half("sum(if(net > 0 AND days_held > 364, net, net + net))")} AS net_taxable_gain
FROM borne GROUP BY ALL"""

YEAR_BOUNDARY_SALES = f"""
WITH RECURSIVE {sql.MATCHES}, {sql.SALE_TOTALS}
SELECT account_id, code, sell_note, sell_date, fy, if(month(sell_date) = 6, fy + 1, fy - 1) AS also_in_fy,
       {sql.cast_money("sold * sell_price")} AS proceeds, gain, taxable_gain
FROM sale_totals WHERE strftime(sell_date, '%m-%d') IN ('06-30', '07-01')"""

INDUSTRY_AGGREGATES = f"""
    count(DISTINCT account_id) AS accounts, count(DISTINCT code) AS securities, {sql.total("gain")} AS gain,
    {sql.total("taxable_gain")} AS taxable_gain"""

INDUSTRY_GAINS = f"""
WITH RECURSIVE {sql.MATCHES}
SELECT fy, coalesce(industry_group, 'Unknown') AS industry_group, false AS is_total, {INDUSTRY_AGGREGATES}
FROM matches LEFT JOIN companies USING (code) GROUP BY ALL
UNION ALL
SELECT fy, 'All', true, {INDUSTRY_AGGREGATES} FROM matches GROUP BY ALL"""

TOP_GAINS_AND_LOSSES = f"""
WITH RECURSIVE {sql.MATCHES},
yearly AS (SELECT account_id, fy, code, {sql.total("taxable_gain")} AS taxable_gain FROM matches GROUP BY ALL)
SELECT account_id, fy, if(taxable_gain > 0, 'gain', 'loss') AS direction,
       (row_number() OVER (PARTITION BY account_id, fy, direction ORDER BY abs(taxable_gain) DESC, code))::INT AS place,
       code, taxable_gain
FROM yearly WHERE taxable_gain <> 0 QUALIFY place <= 3"""

LOT_ORDERS = {
    "highest_cost": sql.HIGHEST_COST,
    "fifo": sql.FIFO,
    "lifo": sql.LIFO,
    "lowest_tax": sql.LOWEST_TAX,
}

COMPARE_LOT_METHODS = f"""
WITH RECURSIVE {sql.sales_and_lots_ctes()}, {",".join(sql.matching_cte(method, lot_order=order) for method, order in LOT_ORDERS.items())},
yearly AS (
    SELECT account_id, fy, method, {sql.integer_sum("quantity")} AS matched_shares, {sql.total("gain")} AS gain,
           {sql.total("taxable_gain")} AS taxable_gain
    FROM ({" UNION ALL ".join(f"SELECT '{method}' AS method, * FROM {method}" for method in LOT_ORDERS)}) GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY account_id, fy ORDER BY taxable_gain))::INT AS method_rank FROM yearly"""
