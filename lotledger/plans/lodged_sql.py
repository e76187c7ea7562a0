"""DuckDB SQL equivalents of the lodged-allocation jobs, using their default parameters."""

from lotledger.plans import common_sql as sql

LODGED_LOT_BALANCES = f"""
WITH {sql.sales_and_lots_ctes()}, {sql.LODGED}
SELECT account_id, code, buy_note, buy_date, buy_price, bought, abs({sql.integer_sum("quantity")}) AS consumed,
       bought - consumed AS remaining
FROM lots LEFT JOIN lodged USING (account_id, code, buy_note)
GROUP BY account_id, code, buy_note, buy_date, buy_price, bought HAVING remaining > 0"""

LODGED_FOR_YEAR = f"""
{sql.sales_and_lots_ctes()}, {sql.LODGED},
lodged_for_year AS (
    FROM lodged SEMI JOIN (FROM sales WHERE sell_date BETWEEN DATE '2020-06-30' AND DATE '2021-07-01')
    USING (account_id, sell_note))"""

LODGED_YEAR_ALLOCATIONS = (
    f"WITH {LODGED_FOR_YEAR} SELECT {sql.ALLOCATION_COLUMNS} FROM lodged_for_year"
)

LODGED_YEAR_GAINS = f"""
WITH {LODGED_FOR_YEAR}
SELECT account_id, code, sell_note, buy_note, quantity, buy_date, buy_price, (sell_date - buy_date)::INT AS days_held,
       {sql.cast_money("quantity * buy_price")} AS amount, {sql.cast_money("quantity * (sell_price - buy_price)")} AS gain,
       {sql.divide_half_up("buy_fee * quantity", "bought")} AS expenses, {sql.taxable("gain", "days_held")} AS taxable_gain
FROM lodged_for_year JOIN lots USING (account_id, code, buy_note) WHERE bought > 0"""

LODGED_VERSUS_MATCHED = f"""
WITH RECURSIVE {sql.MATCHES}, {sql.SALE_TOTALS}, {sql.LODGED},
lodged_sales AS (
    SELECT account_id, fy, sell_note, s.taxable_gain AS computed,
           sum({sql.taxable("abs(quantity) * (s.sell_price - buy_price)", "s.sell_date - buy_date")}) AS as_lodged
    FROM lodged JOIN sale_totals s USING (account_id, code, sell_note) JOIN lots USING (account_id, code, buy_note)
    GROUP BY ALL)
SELECT account_id, fy, count(*) AS sales, {sql.total("as_lodged")} AS lodged_taxable,
       {sql.total("computed")} AS computed_taxable, {sql.total("as_lodged - computed")} AS difference
FROM lodged_sales GROUP BY ALL"""

AUDIT_LODGED_ALLOCATIONS = f"""
WITH {sql.sales_and_lots_ctes()}, {sql.LODGED},
checked AS (
    SELECT account_id, code, sell_note, buy_note,
           [if(sold IS NULL, 'no_sale', NULL),
            if(bought IS NULL, 'no_lot', NULL),
            if(buy_date > s.sell_date, 'lot_after_sale', NULL),
            if(sum(quantity) OVER (PARTITION BY account_id, code, buy_note) > bought, 'lot_overdrawn', NULL),
            if(sum(quantity) OVER (PARTITION BY account_id, code, sell_note) > sold, 'sale_overfilled', NULL)] AS found
    FROM lodged LEFT JOIN sales s USING (account_id, code, sell_note) LEFT JOIN lots USING (account_id, code, buy_note))
SELECT DISTINCT * FROM (SELECT * EXCLUDE (found), unnest(found) AS finding FROM checked) WHERE finding IS NOT NULL"""
