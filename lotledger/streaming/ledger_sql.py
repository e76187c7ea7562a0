"""DuckDB SQL equivalents of the ledger streams' final results."""

from lotledger.plans import common_sql as sql

STREAM_POSITIONS = f"""
SELECT account_id, code, count(*) AS trades, {sql.integer_sum("if(side = 'Buy', abs(quantity), 0)")} AS bought,
       {sql.integer_sum("if(side = 'Sell', abs(quantity), 0)")} AS sold, bought - sold AS position,
       {sql.total("brokerage_gst")} AS fees_paid, max(trade_date) AS last_trade_date
FROM trades WHERE side IN ('Buy', 'Sell') GROUP BY account_id, code"""

STREAM_REALISED_GAINS = f"""
WITH RECURSIVE {sql.MATCHES}, {sql.SALE_TOTALS}
SELECT account_id, code, fy, {sql.integer_sum("sold")} AS sold_shares, {sql.integer_sum("s.matched")} AS matched_shares,
       {sql.total("gain")} AS gain, {sql.total("taxable_gain")} AS taxable_gain
FROM sale_totals s GROUP BY ALL"""

STREAM_LOAD_MONITOR = f"""
WITH loaded AS (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM trades)
SELECT load_date, count(*) AS trades, count(DISTINCT (account_id, source_file)) AS files,
       count(*) FILTER (load_date > make_date({sql.fy("trade_date")}, 10, 31)) AS late_trades,
       min(trade_date) AS oldest_trade_date
FROM loaded GROUP BY load_date"""

STREAM_STATEMENT_CONFIRMATIONS = r"""
WITH noted AS (
    SELECT account_id, try_cast(regexp_extract(trim(reference, ' '), '^C(\d+)$', 1) AS BIGINT) AS contract_note,
           min(entry_id) AS entry_id, count(DISTINCT entry_id) AS entries, arg_min(received_at, entry_id) AS received_at
    FROM cash_entries GROUP BY ALL)
SELECT account_id, contract_note, trade_id, entry_id, entries, greatest(loaded_at, received_at) AS confirmed_at,
       received_at < loaded_at AS statement_first
FROM trades JOIN noted USING (account_id, contract_note)"""
