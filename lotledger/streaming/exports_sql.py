"""DuckDB SQL equivalent of the export stream's final result."""

from lotledger.plans import common_sql as sql

INGEST_EXPORTS_STREAM = f"""
WITH {sql.EXPORTS} SELECT account_id, {sql.EXPORT_FIELDS}, file_id, source_file FROM new_trades"""
