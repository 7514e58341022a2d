"""Compare Spark results with DuckDB reference queries over the same Parquet tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = (
            table_path if table_path.is_file() else table_path / "**" / "*.parquet"
        )
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{pattern}')")
    return conn


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` exactly matches the query's column names, types and rows, including duplicates."""
    with connect_duckdb(data_dir) as conn:
        conn.register("spark_rows", actual_df.toArrow())
        conn.execute("CREATE TABLE found AS FROM spark_rows")
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [column[:2] for column in conn.sql(f"DESCRIBE {name}").fetchall()]
            for name in ("found", "expected")
        )
        assert actual_schema == expected_schema
        extra_rows = conn.sql(
            "FROM found EXCEPT ALL FROM expected ORDER BY ALL LIMIT 3"
        ).fetchall()
        missing_rows = conn.sql(
            "FROM expected EXCEPT ALL FROM found ORDER BY ALL LIMIT 3"
        ).fetchall()
        assert (
            not extra_rows and not missing_rows
        ), f"only in Spark: {extra_rows}\nonly in SQL: {missing_rows}"
