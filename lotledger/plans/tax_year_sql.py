"""DuckDB SQL equivalents of the tax year jobs, using their default parameters."""

from lotledger.plans import common_sql as sql

TAX_YEAR_RUN = f"""
WITH RECURSIVE {sql.EXPORTS}, {sql.sales_and_lots_ctes(sql.exclude_other_year_sales("appended"))}, {sql.LOTS_AFTER_LODGED},
{sql.matching_cte(lots="lots_after_lodged")}, {sql.LINES}
SELECT account_id, code, 'Totals' AS line_type, min(line_date) AS line_date, {sql.LINE_TOTALS} FROM lines GROUP BY ALL
UNION ALL
SELECT account_id, 'ZZZ_Total', 'Grand Totals', min(line_date), {sql.LINE_TOTALS} FROM lines GROUP BY ALL"""

TAX_YEAR_RUN_STATELESS = f"""
WITH RECURSIVE {sql.EXPORTS}, {sql.sales_and_lots_ctes(sql.exclude_other_year_sales("first_versions"), sale_order=sql.SALES_BY_PRICE)},
{sql.matching_cte()}, {sql.LINES}
{sql.LINES_BY_SIDE}"""

MATCH_INCREMENTAL = f"""
WITH RECURSIVE {sql.sales_and_lots_ctes(sql.exclude_other_year_sales("trades"))}, {sql.LOTS_AFTER_LODGED}, {sql.matching_cte(lots="lots_after_lodged")}
SELECT {sql.ALLOCATION_COLUMNS} FROM matches"""

TAX_YEARS_BACKFILL = (
    f"WITH RECURSIVE {sql.MATCHES} SELECT fy, {sql.ALLOCATION_COLUMNS} FROM matches"
)

LATE_TRADE_RESTATEMENT = f"""
WITH RECURSIVE {sql.EXPORTS}, {sql.MATCHES}, {sql.sales_and_lots_ctes("appended", "new_")},
{sql.matching_cte("new_matches", "new_sales", "new_lots")},
versions AS (SELECT false AS is_after, * FROM matches UNION ALL SELECT true, * FROM new_matches),
figures AS (
    SELECT account_id, code, fy,
           {sql.integer_sum("if(is_after, 0, quantity)")} AS matched_before,
           {sql.integer_sum("if(is_after, quantity, 0)")} AS matched_after,
           {sql.total("if(is_after, 0, taxable_gain)")} AS taxable_before,
           {sql.total("if(is_after, taxable_gain, 0)")} AS taxable_after
    FROM versions SEMI JOIN sales USING (account_id, code, fy) GROUP BY ALL)
SELECT *, taxable_after - taxable_before AS taxable_change
FROM figures WHERE matched_before <> matched_after OR taxable_before <> taxable_after"""
