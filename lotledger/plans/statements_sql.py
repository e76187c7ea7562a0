"""DuckDB SQL equivalents of the cash statement jobs."""

from lotledger.plans import common_sql as sql

STATEMENT = rf"""
entries AS (
    SELECT *, trim(reference, ' ') AS mark, regexp_extract_all(details, '[^ \t]+') AS words,
           {sql.number("mark[2:]", "BIGINT", sql.DIGITS)} AS contract_note,
           {sql.parse_day_first_date("trim(entry_date, ' ')")} AS trade_date,
           {sql.number("words[2]", "BIGINT", sql.DIGITS)} AS shares,
           {sql.number("words[5]", "DECIMAL(16,5)")} AS unit_price,
           {sql.number("trim(if(words[1] = 'B', debit, credit), ' ')", "DECIMAL(16,5)")} AS moved,
           CASE WHEN coalesce(mark, '') = '' THEN 'no_reference'
                WHEN contract_note IS NULL THEN 'bad_note'
                WHEN coalesce(len(words), 0) < 5 THEN 'short_details'
                WHEN words[1] NOT IN ('B', 'S') THEN 'bad_side'
                WHEN coalesce(shares, 0) = 0 OR unit_price IS NULL THEN 'bad_number'
                WHEN trade_date IS NULL THEN 'bad_date' END AS reason
    FROM (SELECT DISTINCT * FROM cash_entries) WHERE coalesce(mark, '') = '' OR mark LIKE 'C%'),
stated AS (
    SELECT account_id, contract_note, entry_id, trade_date, if(words[1] = 'B', 'Buy', 'Sell') AS side, words[3] AS code,
           if(side = 'Buy', 1, -1) * shares AS quantity, unit_price,
           (if(side = 'Buy', 1, -1) * coalesce(moved, try_cast(shares * unit_price AS DECIMAL(16,5))))::DECIMAL(16,5)
               AS trade_value
    FROM entries WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, contract_note ORDER BY entry_id) = 1)"""

LOAD_CASH_STATEMENT = f"WITH {STATEMENT} SELECT * FROM stated"

STATEMENT_REJECTS = f"""
WITH {STATEMENT} SELECT entry_id, account_id, reason, reference, details FROM entries WHERE reason IS NOT NULL"""

APPEND_STATEMENT_TRADES = f"""
WITH {STATEMENT}
SELECT account_id, code, trade_date, side, quantity, unit_price, trade_value, 0::DECIMAL(16,4) AS brokerage_gst,
       0::DECIMAL(16,4) AS gst, contract_note, trade_value AS total_value
FROM stated ANTI JOIN trades USING (account_id, contract_note)"""

RECONCILE_STATEMENT = f"""
WITH {STATEMENT},
periods AS (SELECT account_id, min(trade_date) AS since, max(trade_date) AS until FROM stated GROUP BY ALL)
SELECT account_id, contract_note,
       CASE WHEN t.trade_id IS NULL THEN 'statement_only'
            WHEN s.entry_id IS NULL THEN 'ledger_only'
            WHEN s.code <> t.code OR s.side <> t.side OR abs(s.quantity) <> abs(t.quantity)
                 OR s.unit_price <> t.unit_price THEN 'terms_differ'
            WHEN s.trade_date <> t.trade_date THEN 'date_differs'
            WHEN abs(s.trade_value) <> abs(t.total_value) THEN 'amount_differs'
            ELSE 'agreed' END AS status,
       s.trade_date AS statement_date, t.trade_date AS ledger_date,
       abs(s.trade_value) AS statement_amount, abs(t.total_value) AS ledger_amount
FROM stated s FULL JOIN trades t USING (account_id, contract_note) JOIN periods USING (account_id)
WHERE s.entry_id IS NOT NULL OR t.trade_date BETWEEN since AND until"""

AMOUNT = r"-?\d{1,11}(\.\d+)?"

MONTHLY_CASH_FLOW = f"""
WITH entries AS (
    SELECT DISTINCT account_id,
           nullif(trim(COLUMNS(['entry_date', 'reference', 'details', 'debit', 'credit']), ' '), '')
    FROM cash_entries),
nets AS (
    SELECT account_id, date_trunc('month', {sql.parse_day_first_date("entry_date")})::DATE AS month_start, reference,
           coalesce({sql.number("credit", "DECIMAL(17,5)", AMOUNT)}, 0)
           - coalesce({sql.number("debit", "DECIMAL(17,5)", AMOUNT)}, 0) AS net
    FROM entries WHERE month_start IS NOT NULL),
months AS (
    SELECT account_id, month_start, count(*) AS entries, {sql.total("if(reference LIKE 'C%', net, 0)")} AS trade_net,
           {sql.total("if(reference LIKE 'C%', 0, net)")} AS other_net
    FROM nets GROUP BY ALL)
SELECT *, sum(trade_net + other_net) OVER (PARTITION BY account_id ORDER BY month_start) AS running_net FROM months"""
