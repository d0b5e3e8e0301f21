from pathlib import Path

import duckdb


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the documents and benchmark tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).fetchall()
