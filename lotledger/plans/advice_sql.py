"""DuckDB reference queries for the advice jobs, using their default parameters."""

from lotledger.plans import common_sql as sql


def _marked_lots_ctes(as_of_date: str) -> str:
    return f"""
known AS (FROM trades WHERE trade_date <= {as_of_date}), {sql.sales_and_lots_ctes("known")}, {sql.matching_cte()}, {sql.OPEN_LOTS},
marks AS (
    SELECT code, last(unit_price ORDER BY trade_date, trade_id) AS mark_price
    FROM known WHERE side IN ('Buy', 'Sell') AND unit_price > 0 GROUP BY code),
marked AS (SELECT *, remaining * (mark_price - buy_price) AS paper_gain FROM open_lots LEFT JOIN marks USING (code))"""


TODAY = "DATE '2023-06-30'"

UNREALISED_GAINS = f"""
WITH RECURSIVE {_marked_lots_ctes(TODAY)}
SELECT account_id, code, {sql.integer_sum("remaining")} AS shares, {sql.total("remaining * buy_price")} AS cost,
       mark_price, {sql.cast_money("shares * mark_price")} AS market_value, market_value - cost AS unrealised_gain,
       sum({sql.taxable("paper_gain", f"{TODAY} - buy_date")}) AS taxable_if_sold
FROM marked GROUP BY account_id, code, mark_price"""

LOSS_HARVEST_CANDIDATES = f"""
WITH RECURSIVE {_marked_lots_ctes("DATE '2023-05-31'")},
year_gains AS (
    SELECT account_id, sum(taxable_gain) AS year_gain FROM matches WHERE sell_date >= DATE '2022-07-01' GROUP BY ALL)
SELECT account_id, (row_number() OVER picks)::INT AS pick_rank, code, buy_note, remaining, mark_price,
       {sql.cast_money("-paper_gain")} AS loss, {sql.cast_money("-sum(paper_gain) OVER picks")} AS running_loss, year_gain
FROM marked JOIN year_gains USING (account_id) WHERE paper_gain < 0
WINDOW picks AS (PARTITION BY account_id ORDER BY paper_gain, buy_note) QUALIFY running_loss - loss < year_gain"""

DISCOUNT_COUNTDOWN = f"""
WITH RECURSIVE {_marked_lots_ctes(TODAY)}
SELECT account_id, code, buy_note, buy_date, buy_date + 365 AS discount_date,
       (discount_date - {TODAY})::INT AS days_to_wait, remaining, mark_price, {sql.half("paper_gain")} AS taxable_saving
FROM marked WHERE paper_gain > 0 AND days_to_wait BETWEEN 1 AND 60"""

MISSED_DISCOUNTS = f"""
WITH RECURSIVE {sql.MATCHES}
SELECT account_id, code, sell_note, sell_date, count(*) AS lots, {sql.integer_sum("quantity")} AS shares,
       {sql.half("sum(gain)")} AS extra_taxable, 365 - min(days_held) AS days_short
FROM matches WHERE gain > 0 AND days_held BETWEEN 335 AND 364 GROUP BY ALL"""

WASH_SALES = f"""
WITH RECURSIVE {sql.MATCHES}, {sql.SALE_TOTALS}
SELECT account_id, code, sell_note, sell_date, sold, gain, count(*) AS repurchases,
       {sql.integer_sum("bought")} AS repurchased_shares, min(buy_date) AS first_repurchase
FROM sale_totals JOIN lots USING (account_id, code)
WHERE gain < 0 AND bought > 0 AND buy_date - sell_date BETWEEN 1 AND 30 GROUP BY ALL"""
