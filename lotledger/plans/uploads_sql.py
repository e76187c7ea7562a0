"""DuckDB SQL equivalents of the upload jobs with their default parameters."""

from lotledger.plans import common_sql as sql
from lotledger.schemas import EXPORT_HEADER

SCREEN_UPLOADS = f"""
WITH {sql.EXPORTS},
headers AS (
    SELECT file_id, if(line[1] = chr(65279), line[2:], line) || ',' AS header,
           if(regexp_full_match(header, '(?:{sql.CSV_FIELD})+'),
              [trim(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ' ')
               FOR x IN regexp_extract_all(header, '{sql.CSV_FIELD}', 1)], []) AS names
    FROM export_files LEFT JOIN (FROM export_lines WHERE line_no = 1) USING (file_id)),
counted AS (
    SELECT *, len([x FOR x IN {EXPORT_HEADER} IF NOT list_contains(names, x)])::INT AS missing_columns,
           len([i FOR i IN range(1, 12) IF names[i] = {EXPORT_HEADER}[i]]) AS in_place,
           (11 - missing_columns - in_place)::INT AS moved_columns,
           (SELECT count(*) FROM parsed p WHERE p.file_id = u.file_id) AS rows_read,
           (SELECT count(*) FROM accepted a WHERE a.file_id = u.file_id) AS rows_accepted
    FROM export_files u JOIN headers USING (file_id))
SELECT file_id, account_id, file_name,
       CASE WHEN file_id NOT IN (SELECT file_id FROM export_lines WHERE trim(line, ' ') <> '') THEN 'unreadable'
            WHEN missing_columns > 0 OR len(names) > 11 THEN 'wrong_columns' WHEN moved_columns > 0 THEN 'wrong_order'
            WHEN rows_read = 0 THEN 'no_rows' WHEN rows_accepted = 0 THEN 'all_rejected' ELSE 'ok' END AS status,
       missing_columns, moved_columns, rows_read, rows_accepted
FROM counted"""

READ_BROKER_EXPORTS = f"""
WITH {sql.EXPORTS} SELECT file_id, line_no, row_index, account_id, source_file, {sql.EXPORT_FIELDS} FROM accepted"""

EXPORT_REJECTS = f"""
WITH {sql.EXPORTS} SELECT file_id, line_no, account_id, reason, line FROM parsed WHERE reason IS NOT NULL"""

APPEND_LEDGER = f"WITH {sql.EXPORTS} SELECT * FROM appended"

UPSERT_AMENDED_TRADES = f"""
WITH {sql.EXPORTS},
latest AS (
    SELECT account_id, file_id, {sql.EXPORT_FIELDS} FROM accepted
    QUALIFY row_number() OVER (PARTITION BY account_id, contract_note
                               ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1)
SELECT n.account_id, if(t.trade_id IS NULL, 'inserted', 'updated') AS action, n.* EXCLUDE (account_id)
FROM latest n LEFT JOIN trades t ON t.account_id = n.account_id AND t.contract_note = n.contract_note
WHERE (n.code, n.trade_date, n.side, n.quantity, n.unit_price, n.trade_value, n.brokerage_gst, n.gst, n.total_value)
      IS DISTINCT FROM
      (t.code, t.trade_date, t.side, t.quantity, t.unit_price, t.trade_value, t.brokerage_gst, t.gst, t.total_value)"""

LOAD_ACCOUNT_TRADES = f"""
WITH {sql.EXPORTS}
SELECT (SELECT coalesce(max(trade_id), 0) FROM trades) + row_number() OVER (ORDER BY file_id, line_no) AS trade_id,
       account_id, code, trade_date, side, abs(quantity) AS quantity, unit_price,
       floor(abs(trade_value))::DECIMAL(16,5) AS trade_value, brokerage_gst, gst, contract_note,
       floor(abs(total_value))::DECIMAL(16,5) AS total_value, source_file, DATE '2023-12-01' AS load_date
FROM new_trades SEMI JOIN accounts USING (account_id)"""

LOAD_AUDIT = f"""
WITH {sql.EXPORTS}
SELECT u.file_id, u.account_id, u.file_name, count(p.line_no) AS rows_read, count(p.reason) AS rows_rejected,
       count(p.line_no) FILTER (p.reason IS NULL AND n.line_no IS NULL) AS rows_repeated,
       count(n.line_no) AS rows_inserted, DATE '2023-12-01' AS load_date
FROM export_files u
LEFT JOIN parsed p ON p.file_id = u.file_id
LEFT JOIN new_trades n ON n.file_id = p.file_id AND n.line_no = p.line_no
GROUP BY ALL"""

DUPLICATE_UPLOADS = """
WITH contents AS (
    SELECT file_id, account_id, list(line ORDER BY line_no) AS content
    FROM export_lines JOIN export_files USING (file_id) WHERE line_no > 1 AND trim(line, ' ') <> '' GROUP BY ALL)
SELECT file_id, account_id, first(file_id) OVER copies AS first_file_id,
       account_id = first(account_id) OVER copies AS same_account, len(content) AS lines
FROM contents WINDOW copies AS (PARTITION BY content ORDER BY file_id) QUALIFY file_id > first_file_id"""
