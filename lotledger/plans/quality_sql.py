"""DuckDB SQL equivalents of the data quality checks."""

from lotledger.plans import common_sql as sql

ROW_KEYS = {
    "trades": "trade_id",
    "accounts": "account_id",
    "listing_rows": "published_on || '|' || line_no",
}
RULES = [
    ("trades", "code", "too_long", "length(code) > 25"),
    ("trades", "side", "too_long", "length(side) > 10"),
    ("trades", "company", "too_long", "length(company) > 2000"),
    ("trades", "source_file", "too_long", "length(source_file) > 2000"),
    ("trades", "unit_price", "negative", "unit_price < 0"),
    ("trades", "brokerage_gst", "negative", "brokerage_gst < 0"),
    ("trades", "gst", "negative", "gst < 0"),
    ("accounts", "name", "too_long", "length(name) > 512"),
    ("accounts", "postcode", "too_long", "length(postcode) > 512"),
    ("accounts", "country", "too_long", "length(country) > 512"),
    ("accounts", "email", "too_long", "length(email) > 2012"),
    ("listing_rows", "code", "too_long", "line_no > 1 AND length(code) > 25"),
    ("listing_rows", "company", "too_long", "line_no > 1 AND length(company) > 2000"),
    (
        "listing_rows",
        "industry_group",
        "too_long",
        "line_no > 1 AND length(industry_group) > 512",
    ),
    (
        "listing_rows",
        "market_cap",
        "negative",
        "line_no > 1 AND regexp_full_match(market_cap, '-[0-9]+')",
    ),
    ("listing_rows", "code", "missing", "line_no > 1 AND coalesce(code, '') = ''"),
    (
        "listing_rows",
        "company",
        "missing",
        "line_no > 1 AND coalesce(company, '') = ''",
    ),
]

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, ({ROW_KEYS[table]})::VARCHAR AS row_key, '{column}' AS column_name,
               '{rule}' AS rule FROM {table} WHERE {condition}"""
    for table, column, rule, condition in RULES
)

KNOWN_ACCOUNT = "accounts p WHERE p.account_id = c.account_id"
KNOWN_CODE = "companies p WHERE p.code = c.code"
FOREIGN_KEYS = [
    ("trades", "account_id", KNOWN_ACCOUNT),
    ("lodged_allocations", "account_id", KNOWN_ACCOUNT),
    ("file_loads", "account_id", KNOWN_ACCOUNT),
    ("export_files", "account_id", KNOWN_ACCOUNT),
    ("trades", "code", KNOWN_CODE),
    ("lodged_allocations", "code", KNOWN_CODE),
    (
        "lodged_allocations",
        "sell_note",
        "trades p WHERE p.account_id = c.account_id AND contract_note = sell_note",
    ),
    (
        "lodged_allocations",
        "buy_note",
        "trades p WHERE p.account_id = c.account_id AND contract_note = buy_note",
    ),
]

ORPHAN_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, account_id, {column}::VARCHAR AS missing_value,
               count(*) AS row_count FROM {table} c WHERE NOT EXISTS (FROM {parent}) GROUP BY ALL"""
    for table, column, parent in FOREIGN_KEYS
)

DUPLICATE_KEYS = f"""
WITH {sql.EXPORTS},
keyed AS (
    SELECT 'export_lines' AS table_name, concat_ws('|', account_id, contract_note) AS key_value, count(*) AS row_count,
           count(DISTINCT ({sql.EXPORT_FIELDS})) AS versions
    FROM accepted GROUP BY ALL
    UNION ALL
    SELECT 'listing_rows', concat_ws('|', published_on, trim(code, ' ')), count(*),
           count(DISTINCT (company, listing_date, industry_group, market_cap))
    FROM listing_rows WHERE line_no > 1 AND trim(code, ' ') <> '' GROUP BY ALL
    UNION ALL
    SELECT 'lodged_allocations', concat_ws('|', account_id, sell_note, buy_note), count(*),
           count(DISTINCT ({sql.ALLOCATION_COLUMNS}))
    FROM lodged_allocations GROUP BY ALL)
SELECT * FROM keyed WHERE row_count > 1"""

FINDINGS = {
    "unknown_side": "side NOT IN ('Buy', 'Sell')",
    "zero_quantity": "quantity = 0",
    "wrong_sign": "side = 'Buy' AND quantity < 0 OR side = 'Sell' AND quantity > 0",
    "no_price": "unit_price <= 0",
    "value_mismatch": "abs(trade_value - quantity * unit_price) > 0.01 + 0.00005 * abs(quantity)",
    "gst_mismatch": "abs(11 * gst - brokerage_gst) > 0.11",
    "total_mismatch": "total_value <> trade_value + brokerage_gst",
}

TRADE_ARITHMETIC_CHECKS = "\nUNION ALL\n".join(
    f"SELECT trade_id, account_id, '{finding}' AS finding FROM trades WHERE {condition}"
    for finding, condition in FINDINGS.items()
)

RECONCILE_LOAD_AUDIT = """
WITH logged AS (
    SELECT account_id, file_name, count(*) AS logs, sum(rows_read)::BIGINT AS rows_read,
           sum(rows_inserted)::BIGINT AS rows_inserted
    FROM (SELECT DISTINCT * FROM file_loads) WHERE file_name IS NOT NULL GROUP BY ALL),
held AS (SELECT account_id, source_file AS file_name, count(*) AS found FROM trades GROUP BY ALL)
SELECT account_id, file_name, coalesce(logs, 0) AS loads, rows_read, rows_inserted, coalesce(found, 0) AS ledger_rows,
       CASE WHEN loads = 0 THEN 'not_logged' WHEN rows_inserted IS NULL THEN 'no_count'
            WHEN rows_inserted = ledger_rows THEN 'agreed' WHEN ledger_rows < rows_inserted THEN 'rows_missing'
            ELSE 'rows_extra' END AS status
FROM logged FULL JOIN held USING (account_id, file_name)"""

MISSING_EXPORT_YEARS = f"""
WITH covered AS (
    SELECT account_id, {sql.fy("trade_date")} AS year, count(*) FILTER (side = 'Sell') AS sales
    FROM trades GROUP BY ALL),
spans AS (SELECT account_id, unnest(range(min(year), max(year)))::INT AS fy FROM covered GROUP BY account_id)
SELECT account_id, fy, max(year) FILTER (year < fy) AS previous_fy, min(year) FILTER (year > fy) AS next_fy,
       {sql.integer_sum("if(year > fy, sales, 0)")} AS later_sales
FROM spans JOIN covered USING (account_id) GROUP BY account_id, fy HAVING NOT bool_or(year = fy)"""

SWAPPED_DATE_SUSPECTS = f"""
SELECT account_id, contract_note, code, trade_date,
       try_strptime(strftime(trade_date, '%Y-%d-%m'), '%Y-%m-%d')::DATE AS proposed_date,
       {sql.fy("trade_date")} <> {sql.fy("proposed_date")} AS changes_year
FROM trades WINDOW notes AS (PARTITION BY account_id ORDER BY contract_note)
QUALIFY trade_date NOT BETWEEN lag(trade_date) OVER notes AND lead(trade_date) OVER notes
        AND proposed_date BETWEEN lag(trade_date) OVER notes AND lead(trade_date) OVER notes"""

REPAIRABLE_COLUMNS = [
    "code",
    "trade_date",
    "side",
    "quantity",
    "unit_price",
    "trade_value",
    "total_value",
]

REPAIR_LEDGER = f"""
WITH corrected AS (
    SELECT trade_id, if(lower(trim(t.side, ' ')) = 'buy', 1, -1) AS sign, if(sign = 1, 'Buy', 'Sell') AS side,
           translate(trim(t.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
           sign * abs(t.quantity) AS quantity, (sign * abs(t.trade_value))::DECIMAL(16,5) AS trade_value,
           if(sign * t.trade_value < 0, -t.total_value, t.total_value) AS total_value,
           if(t.trade_value <> 0
              AND abs(t.quantity) * t.unit_price BETWEEN 90 * abs(t.trade_value) AND 110 * abs(t.trade_value),
              round(t.unit_price * 0.01, 5), t.unit_price)::DECIMAL(16,5) AS unit_price,
           coalesce(s.proposed_date, t.trade_date) AS trade_date
    FROM trades t LEFT JOIN ({SWAPPED_DATE_SUSPECTS}) s USING (account_id, contract_note)
    WHERE t.quantity <> 0 AND lower(trim(t.side, ' ')) IN ('buy', 'sell')),
compared AS (
    SELECT c.*, account_id, contract_note,
           concat_ws(',', {", ".join(f"if(c.{x} <> t.{x}, '{x}', NULL)" for x in sorted(REPAIRABLE_COLUMNS))}) AS repairs
    FROM corrected c JOIN trades t USING (trade_id))
SELECT trade_id, account_id, contract_note, {", ".join(REPAIRABLE_COLUMNS)}, if(repairs = '', 'clean', 'repaired') AS status,
       repairs
FROM compared
UNION ALL
SELECT trade_id, account_id, contract_note, {", ".join(REPAIRABLE_COLUMNS)}, 'quarantined', ''
FROM trades ANTI JOIN corrected USING (trade_id)"""

REPAIR_IMPACT = f"""
WITH RECURSIVE repaired AS (SELECT *, 0 AS brokerage_gst, 0 AS gst FROM ({REPAIR_LEDGER})), {sql.MATCHES},
{sql.sales_and_lots_ctes("repaired", "new_")}, {sql.matching_cte("new_matches", "new_sales", "new_lots")},
parts AS (
    SELECT account_id, code, fy, sold AS old_shares FROM sales
    UNION ALL BY NAME SELECT account_id, code, fy, -quantity AS old_shares, taxable_gain AS old_gain FROM matches
    UNION ALL BY NAME SELECT account_id, code, fy, sold AS new_shares FROM new_sales
    UNION ALL BY NAME SELECT account_id, code, fy, -quantity AS new_shares, taxable_gain AS new_gain FROM new_matches)
SELECT account_id, code, fy, {sql.integer_sum("old_shares")} AS unmatched_before,
       {sql.integer_sum("new_shares")} AS unmatched_after, {sql.total("old_gain")} AS taxable_before,
       {sql.total("new_gain")} AS taxable_after, taxable_after - taxable_before AS taxable_change
FROM parts GROUP BY account_id, code, fy HAVING unmatched_before <> unmatched_after OR taxable_change <> 0"""
