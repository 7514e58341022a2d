"""A directory of tables, each stored at ``<root>/<name>.parquet``.

Instead of being indexed, fact tables are partitioned by date and sorted by game:
each date can be overwritten independently, and scans use metadata to prune dates and skip games.
"""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.keys import fill_missing_ids, get_next_available_id
from pitchlake.operators.relational import (
    conform_to_schema,
    count_table_rows,
    collect_distinct_dates,
    filter_by_dates,
)
from pitchlake.schemas import RECORD_SOURCES, TABLES
from pitchlake.session import run_in_parallel, small_splits
from pitchlake.sources.csv_files import read_csv
from pitchlake.sources.parquet import ParquetTable
from pitchlake.sources.storage import Location

log = logging.getLogger(__name__)

INPUT_FORMATS = ("parquet", "csv")


def require_format(fmt: str) -> None:
    """Raise if ``fmt`` is not a supported input format."""
    if fmt not in INPUT_FORMATS:
        raise ValueError(f"fmt must be one of {', '.join(INPUT_FORMATS)}, not {fmt!r}")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Return the path of the table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


@dataclass(frozen=True)
class Warehouse:
    """Access to the six warehouse tables, their source records, and the jobs' auxiliary tables."""

    spark: SparkSession
    root: str

    @classmethod
    def for_writing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse for writing, first completing any interrupted rewrites."""
        warehouse = cls(spark, root)
        for name in TABLES:
            warehouse.table(name).finish_rewrites()
        return warehouse

    def table(self, name: str) -> ParquetTable:
        """Return a warehouse table with its declared schema, partitioning and sort order."""
        table = TABLES[name]
        return ParquetTable(
            self.spark,
            table_path(self.root, name),
            table.columns,
            table.partition_by,
            table.sort_by,
        )

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table."""
        return self.table(name).read()

    def current_rows(self, name: str, source_root: str | None) -> DataFrame:
        """Read the merge target from ``source_root``, where it must exist, or else in place (empty on first load)."""
        return (
            scan_table(self.spark, source_root, name)
            if source_root
            else self.table(name).read_or_empty()
        )

    def read_records(self, name: str, fmt: str = "parquet") -> DataFrame:
        """Read the unvalidated source records for the dimension ``name``."""
        require_format(fmt)
        columns = {"record_no": "bigint", **TABLES[name].columns}
        path = table_path(self.root, RECORD_SOURCES[name], fmt)
        if fmt == "csv":
            return read_csv(
                self.spark, path, columns, required=["record_no", TABLES[name].key]
            ).select(*columns)
        return ParquetTable(self.spark, path, columns).read()

    def write_table(
        self, df: DataFrame, name: str, mode: str = "append", grouped: bool = False
    ) -> int:
        """Write rows by column name in ``append``, ``replace`` or ``fail`` mode, and return the row count.

        Missing columns take their defaults, and a missing serial key is filled with unused ids.
        Here and in the other write methods, ``grouped`` skips the shuffle for rows already clustered by date.
        """
        return self.table(name).write(self._prepare(df, name, grouped=grouped), mode)

    def replace_dates(
        self,
        df: DataFrame,
        name: str,
        dates: Collection[date] = (),
        first_free_id: int | None = None,
        grouped: bool = False,
    ) -> int:
        """Overwrite a fact table's partitions for the dates in ``df``, and truncate any others listed in ``dates``."""
        return (
            self.table(name)
            .replace_partitions(self._prepare(df, name, first_free_id, grouped), dates)
            .rows
        )

    def rewrite(
        self,
        df: DataFrame,
        name: str,
        changed_df: DataFrame | None = None,
        first_free_id: int | None = None,
        grouped: bool = False,
    ) -> int:
        """Overwrite a table with rows that may be derived from it, filling null ids starting at ``first_free_id``.

        If ``df`` differs from the table only on the dates in ``changed_df``, only those partitions are written.
        """
        table, dates = self.table(name), None
        if changed_df is not None and table.has_declared_layout():
            dates = collect_distinct_dates(changed_df)
            df = filter_by_dates(df, dates)
        return table.rewrite(self._prepare(df, name, first_free_id, grouped), dates)

    def copy_from(self, source: "Warehouse", names: Iterable[str]) -> dict[str, int]:
        """Copy tables from ``source``, converting them to this warehouse's layout. Fail if a target table exists."""

        def copy_table(name: str) -> tuple[str, int]:
            df = self.table(name).regroup_if_scattered(source.read(name))
            return name, self.write_table(df, name, mode="fail", grouped=True)

        with small_splits(self.spark):
            return dict(run_in_parallel(self.spark, copy_table, names))

    def side_table(self, name: str, template_df: DataFrame) -> ParquetTable:
        """Return a job's auxiliary table with the schema of ``template_df``."""
        return ParquetTable(
            self.spark, table_path(self.root, name), dict(template_df.dtypes)
        )

    def write_side_table(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite an auxiliary table for a job's latest run, such as its rejected records, and read it back."""
        table = self.side_table(name, df)
        table.write(df, "replace")
        return table.read()

    def extend_side_table(self, df: DataFrame, name: str) -> DataFrame:
        """Append only new rows to an auxiliary table that persists across runs, and read it back."""
        table = self.side_table(name, df)
        table.write(df.subtract(table.read_or_empty()))
        return table.read()

    def first_free_id(self, name: str) -> int:
        """Return a positive id greater than every key in the table.

        The result is saved as a high-water mark, so the next call can skip older data using Parquet statistics.
        """
        table = self.table(name)
        if not table.exists():
            return 1
        high_water_mark = Location(self.spark, f"{self.root}/_ids/{name}")
        next_id = get_next_available_id(
            table.read(), TABLES[name].key, high_water_mark.read_number(default=1)
        )
        high_water_mark.write_number(next_id)
        return next_id

    def count(self, names: Iterable[str]) -> dict[str, int]:
        """Log and return the current on-disk row count of each table."""
        counts = dict(
            count_table_rows(
                {name: self.table(name).read_or_empty() for name in names}
            ).collect()
        )
        log.info("%s holds %s", self.root, counts)
        return counts

    def _prepare(
        self,
        df: DataFrame,
        name: str,
        first_free_id: int | None = None,
        grouped: bool = False,
    ) -> DataFrame:
        table = TABLES[name]
        if first_free_id is None and table.serial_key and table.key not in df.columns:
            first_free_id = self.first_free_id(name)
        df = conform_to_schema(df, table)
        df = df if grouped else self.table(name).regroup(df)
        return (
            df
            if first_free_id is None
            else fill_missing_ids(df, table.key, first_free_id)
        )


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from the warehouse at ``root``."""
    return Warehouse(spark, root).read(name)


def scan_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables from the warehouse at ``root``."""
    return [scan_table(spark, root, name) for name in names]
