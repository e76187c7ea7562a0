"""Run DuckDB queries against the documents table in a data directory."""

import duckdb


def run_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(query).fetchall())
