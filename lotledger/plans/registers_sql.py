"""DuckDB SQL equivalents of the company and account register jobs, using their default parameters."""

from lotledger.plans import common_sql as sql

LISTINGS = f"""
trimmed AS (
    SELECT published_on, line_no, listing_file,
           nullif(trim(COLUMNS(['code', 'company', 'listing_date', 'industry_group', 'market_cap']), ' '), '')
    FROM listing_rows WHERE line_no > 1),
listings AS (
    SELECT published_on, code, company,
           if(listing_date LIKE '%-%', NULL, {sql.parse_day_first_date("listing_date")}) AS listing_date, industry_group,
           {sql.number("market_cap", "BIGINT", sql.DIGITS)} AS market_cap, listing_file
    FROM trimmed WHERE length(code) <= 25 AND length(company) <= 2000 AND coalesce(length(industry_group), 0) <= 512
    QUALIFY row_number() OVER (PARTITION BY published_on, code ORDER BY line_no) = 1)"""

LOAD_COMPANY_LISTING = f"""
WITH {LISTINGS}
SELECT code, company, listing_date, industry_group, market_cap, DATE '2023-12-01' AS load_date,
       listing_file AS source_file
FROM listings WHERE published_on = (SELECT max(published_on) FROM listing_rows)"""

MERGE_COMPANY_LISTING = f"""
WITH {LISTINGS},
newest AS (FROM listings QUALIFY row_number() OVER (PARTITION BY code ORDER BY published_on DESC) = 1)
SELECT code, CASE WHEN c.code IS NULL THEN 'inserted' WHEN n.code IS NULL THEN 'kept' ELSE 'updated' END AS action,
       coalesce(n.company, c.company) AS company, coalesce(n.listing_date, c.listing_date) AS listing_date,
       coalesce(n.industry_group, c.industry_group) AS industry_group,
       coalesce(n.market_cap, c.market_cap) AS market_cap, coalesce(n.published_on, c.load_date) AS load_date,
       coalesce(n.listing_file, c.source_file) AS source_file
FROM companies c FULL JOIN newest n USING (code)"""

REGISTER_COMPANIES = """
SELECT * FROM companies
UNION ALL
SELECT code, coalesce(first(company ORDER BY trade_id) FILTER (company IS NOT NULL), ''), DATE '1980-01-01', 'Unknown',
       0, DATE '2023-12-01', 'ByUser'
FROM trades ANTI JOIN companies USING (code) GROUP BY code"""

LISTING_CHANGES = f"""
WITH {LISTINGS},
days AS (
    SELECT published_on AS later, lag(published_on) OVER (ORDER BY published_on) AS earlier
    FROM (SELECT DISTINCT published_on FROM listing_rows) QUALIFY earlier IS NOT NULL),
pairs AS (
    SELECT later AS published_on, code, o.company AS old_name, n.company AS new_name,
           o.industry_group AS old_group, n.industry_group AS new_group
    FROM (FROM listings JOIN days ON published_on = earlier) o
    FULL JOIN (FROM listings JOIN days ON published_on = later) n USING (later, code)),
changes AS (
    SELECT published_on, code,
           CASE WHEN old_name IS NULL THEN 'listed' WHEN new_name IS NULL THEN 'delisted' ELSE 'renamed' END AS change,
           old_name AS old_value, new_name AS new_value
    FROM pairs WHERE old_name IS DISTINCT FROM new_name
    UNION ALL
    SELECT published_on, code, 'reclassified', old_group, new_group FROM pairs WHERE old_group <> new_group)
SELECT *, {sql.holders("c.code", "c.published_on")} AS holders FROM changes c"""

COMPANY_NAME_HISTORY = """
WITH named_days AS (
    SELECT code, trade_date, company FROM trades WHERE company IS NOT NULL GROUP BY code, trade_date, company
    QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY count(*) DESC, company) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date)
              - row_number() OVER (PARTITION BY code, company ORDER BY trade_date) AS run
    FROM named_days),
periods AS (SELECT code, company, run, min(trade_date) AS valid_from, count(*) AS traded_days FROM runs GROUP BY ALL)
SELECT code, (row_number() OVER by_date)::INT AS version, company, valid_from,
       lead(valid_from) OVER by_date AS valid_to, traded_days
FROM periods WINDOW by_date AS (PARTITION BY code ORDER BY valid_from)"""

REGISTER_ACCOUNTS = """
SELECT account_id, NULL::BIGINT AS signup_id, name, postcode, country, email, dob FROM accounts
UNION ALL
SELECT (SELECT coalesce(max(account_id), 0) FROM accounts) + row_number() OVER (ORDER BY submitted_at, signup_id),
       signup_id, name, postcode, country, email, dob
FROM (SELECT DISTINCT * FROM account_signups)"""

LINKED_ACCOUNTS = """
WITH RECURSIVE people AS (
    SELECT account_id, nullif(lower(trim(email, ' ')), '') AS email, nullif(lower(trim(name, ' ')), '') AS name, dob
    FROM accounts),
links AS (
    SELECT a.account_id AS one, b.account_id AS other FROM people a JOIN people b USING (email)
    UNION
    SELECT a.account_id, b.account_id FROM people a JOIN people b USING (name, dob)),
reach (account_id, reached) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT account_id, other FROM reach JOIN links ON one = reached)
SELECT account_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
