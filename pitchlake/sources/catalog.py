"""Expose the six warehouse tables as a Spark SQL catalog database so they can be queried by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchlake.schemas import TABLES, Table
from pitchlake.sources.parquet import ParquetTable
from pitchlake.sources.warehouse import table_path


def _partition_columns(table: Table) -> list[str]:
    """Return the partition column only if it is declared last, since the catalog moves partition columns to the end."""
    last_column = list(table.columns)[-1:]
    return last_column if last_column == list(table.partition_by) else []


def _column_definition(table: Table, name: str) -> str:
    default_clause = (
        f" DEFAULT {table.defaults[name]}" if name in table.defaults else ""
    )
    return f"`{name}` {table.columns[name]}{default_clause}"


@dataclass(frozen=True)
class CatalogDatabase:
    """A catalog database of external tables stored under ``location``."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> "CatalogDatabase":
        """Look up an existing database in the catalog."""
        return cls(spark, name, spark.catalog.getDatabase(name).locationUri)

    def _qualified(self, table_name: str) -> str:
        return f"{self.name}.{table_name}"

    def create_tables(self) -> None:
        """Drop the six tables, child tables first, and recreate them empty with their declared types and defaults."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :folder",
            {"folder": self.location},
        )
        for name in reversed(TABLES):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
        for table in TABLES.values():
            self._create(table)

    def _create(self, table: Table) -> None:
        partition_columns = _partition_columns(table)
        # Dropping an external table keeps its files, so truncate it or the new table would pick up the old data.
        parquet_table = ParquetTable(
            self.spark,
            table_path(self.location, table.name),
            table.columns,
            partition_columns,
        )
        if parquet_table.exists():
            parquet_table.write(parquet_table.empty(), "replace")
        columns_ddl = ", ".join(
            _column_definition(table, name) for name in table.columns
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table.name)} ({columns_ddl}) USING parquet {partition_clause} LOCATION :folder",
            {"folder": parquet_table.path},
        )

    def insert(self, df: DataFrame, name: str) -> None:
        """Append rows by column name, using the table's defaults for missing columns."""
        partition_columns = [
            column
            for column in _partition_columns(TABLES[name])
            if column in df.columns
        ]
        df = df.hint("rebalance", *partition_columns) if partition_columns else df
        self.spark.sql(
            f"INSERT INTO {self._qualified(name)} BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )

    def read(self, name: str) -> DataFrame:
        """Read a catalog table, refreshing it first to pick up files added by other sessions."""
        self.spark.catalog.refreshTable(self._qualified(name))
        return self.spark.table(self._qualified(name))
