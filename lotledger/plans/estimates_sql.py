"""DuckDB reference query for the only estimation job with an exact result, using its default parameters."""

APPROX_HEAVY_HOLDINGS = """
SELECT account_id, code, count(*) AS trades, (SELECT count(*) FROM trades) AS ledger_rows
FROM trades GROUP BY account_id, code HAVING 1000 * count(*) >= (SELECT count(*) FROM trades)"""
