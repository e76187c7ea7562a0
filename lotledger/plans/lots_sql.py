"""DuckDB SQL equivalents of the lot jobs, using their default parameters."""

from lotledger.plans import common_sql as sql

MATCH_LOTS = (
    f"WITH RECURSIVE {sql.MATCHES} SELECT {sql.ALLOCATION_COLUMNS} FROM matches"
)

MATCH_LOTS_BY_PRICE = f"""
WITH RECURSIVE {sql.sales_and_lots_ctes(sql.exclude_other_year_sales("trades"), sale_order=sql.SALES_BY_PRICE)}, {sql.matching_cte()}
SELECT {sql.ALLOCATION_COLUMNS} FROM matches"""

MATCH_LOTS_FIFO = f"""
WITH RECURSIVE {sql.sales_and_lots_ctes()}, {sql.matching_cte(lot_order=sql.FIFO)} SELECT {sql.ALLOCATION_COLUMNS} FROM matches"""

MATCH_LOTS_LIFO = f"""
WITH RECURSIVE {sql.sales_and_lots_ctes()}, {sql.matching_cte(lot_order=sql.LIFO)} SELECT {sql.ALLOCATION_COLUMNS} FROM matches"""

MATCH_LOTS_LOWEST_TAX = f"""
WITH RECURSIVE {sql.sales_and_lots_ctes()}, {sql.matching_cte(lot_order=sql.LOWEST_TAX)}
SELECT {sql.ALLOCATION_COLUMNS}, {sql.taxable("sell_price - buy_price", "days_held")} AS taxable_per_share FROM matches"""

CANDIDATE_LOTS = f"""
WITH {sql.sales_and_lots_ctes()}
SELECT account_id, code, sell_note,
       (row_number() OVER (PARTITION BY account_id, sell_note ORDER BY {sql.HIGHEST_COST}))::INT AS lot_rank,
       buy_note, buy_date, buy_price, bought AS lot_shares, (sell_date - buy_date)::INT AS days_held,
       {sql.taxable("sell_price - buy_price", "days_held")} AS taxable_per_share,
       count(*) OVER (PARTITION BY account_id, sell_note) AS candidates
FROM sales JOIN lots USING (account_id, code)
WHERE sell_date {sql.TAX_YEAR} AND buy_date <= sell_date AND bought > 0 QUALIFY lot_rank <= 5"""

OPEN_LOTS = f"""
WITH RECURSIVE {sql.MATCHES}, {sql.OPEN_LOTS}
SELECT account_id, code, buy_note, buy_date, buy_price, bought, bought - remaining AS consumed, remaining,
       {sql.cast_money("remaining * buy_price")} AS cost,
       (row_number() OVER (PARTITION BY account_id, code ORDER BY {sql.HIGHEST_COST}))::INT AS lot_rank
FROM open_lots"""

UNMATCHED_SALES = f"""
WITH RECURSIVE {sql.MATCHES}, {sql.SALE_TOTALS}
SELECT account_id, code, sell_note, sell_date, sold, s.matched, sold - s.matched AS unmatched,
       {sql.cast_money("unmatched * sell_price")} AS unmatched_proceeds,
       if(EXISTS (FROM lots l WHERE l.account_id = s.account_id AND l.code = s.code AND bought > 0
                                    AND buy_date <= sell_date), 'oversold', 'never_bought') AS cause
FROM sale_totals s WHERE s.matched < sold"""

YEAR_END_HOLDINGS = f"""
WITH RECURSIVE {sql.MATCHES},
year_ends AS (SELECT year::INT AS fy, make_date(year, 6, 30) AS year_end FROM range(2019, 2024) years(year)),
balances AS (
    SELECT l.*, y.*, bought - (SELECT coalesce(sum(quantity), 0) FROM matches m
                               WHERE m.account_id = l.account_id AND m.buy_note = l.buy_note
                                     AND m.sell_date <= year_end)::BIGINT AS remaining
    FROM lots l JOIN year_ends y ON buy_date <= year_end)
SELECT account_id, code, fy, count(*) AS lots, {sql.integer_sum("remaining")} AS shares,
       {sql.total("remaining * buy_price")} AS cost, min(buy_date) AS oldest_date,
       {sql.integer_sum("if(year_end - buy_date > 364, remaining, 0)")} AS discountable_shares
FROM balances WHERE remaining > 0 GROUP BY ALL"""
