"""Parquet tables with a declared schema and restart-safe write operations."""

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    spark_partition_id,
    struct,
)

from pitchlake.operators.relational import empty_table
from pitchlake.schemas import to_ddl
from pitchlake.session import get_shared_dir
from pitchlake.sources.storage import Location, ManagedFolder

log = logging.getLogger(__name__)

# Maps each load mode to its Spark save mode.
SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}

_COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGED, _PUBLISHED = "_staged", "_published"
# File limit for writing without a shuffle: a fixed number per partition, plus one extra file per N rows.
_FILES_PER_PARTITION = 2
_ROWS_PER_FURTHER_FILE = 10_000


class WriteResult(NamedTuple):
    """The number of rows written and the partitions they were written to."""

    rows: int
    partitions: set


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at ``path``. Here, a *partition* is a value of the first ``partition_by`` column.

    Concurrent writers are not supported. Write methods return the number of rows written.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return Location(self.spark, self.path).exists()

    def has_declared_layout(self) -> bool:
        """Return False if another tool wrote the table without its partitions; it can then only be read or replaced."""
        entries = Location(self.spark, self.path).names() if self.partition_by else []
        return not any(entry.endswith(".parquet") for entry in entries)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_table(self.spark, self.columns)

    def read(self) -> DataFrame:
        """Read the table in its declared column order."""
        return self._in_order(self._reader().parquet(self.path))

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else self.empty()

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        partition_paths = [
            f"{self.path}/{self._folder_of(value)}"
            for value in self._stored(partitions)
        ]
        if not partition_paths:
            return self.empty()
        return self._in_order(
            self._reader().option("basePath", self.path).parquet(*partition_paths)
        )

    def regroup(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns to avoid small files. AQE splits skewed partitions."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def regroup_if_scattered(
        self, rows: DataFrame, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Rebalance with ``regroup`` only if the write would otherwise produce many small files.

        The check scans the partition column of ``rows``, or of the ``source_df`` they were filtered from, if given.
        """
        if not self.partition_by:
            return rows
        column = self.partition_by[0]
        tasks_df = (
            (rows if source_df is None else source_df)
            .select(column)
            .withColumn("task", spark_partition_id())
        )
        counts_df = tasks_df.groupBy(column, "task").count()
        num_files, num_partitions, num_rows = counts_df.agg(
            count("*"), count_distinct(struct(column)), F.sum("count")
        ).first()
        max_files = (
            _FILES_PER_PARTITION * num_partitions
            + (num_rows or 0) // _ROWS_PER_FURTHER_FILE
        )
        return rows if num_files <= max_files else self.regroup(rows)

    def write(self, rows: DataFrame, mode: str = "append") -> int:
        """Write rows in the given mode: ``append``, ``replace`` the whole table, or ``fail`` if it exists."""
        if mode not in SAVE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        if mode == "append":
            self._require_declared_layout()
        return self._save(rows, SAVE_MODES[mode], "static")["rows"]

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection = ()
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows``, and truncate any of ``partitions`` that receive no rows."""
        self._require_declared_layout()
        metrics = self._save(rows, "overwrite", "dynamic")
        written_partitions = {row[0] for row in metrics["partitions"]}
        for value in self._stored(set(partitions) - written_partitions):
            self._empty_partition(value)
        return WriteResult(metrics["rows"], written_partitions)

    def rewrite(self, rows: DataFrame, partitions: Collection | None = None) -> int:
        """Overwrite the table, or the given partitions, with rows that may be derived from the table itself.

        The new rows are fully staged before the table is modified. If the job is interrupted after that,
        ``finish_rewrites`` completes the rewrite from the staged copy.
        """
        if not self.exists():
            return self.write(rows)
        staging_dir = ManagedFolder(
            self.spark, self._staging, "table" if partitions is None else "partitions"
        )
        replace(self, path=staging_dir.path).write(rows)
        marker = ManagedFolder(self.spark, staging_dir.path, _STAGED)
        rows_written = self._publish(staging_dir.path, partitions)
        marker.remove()
        staging_dir.remove()
        return rows_written

    def finish_rewrites(self) -> None:
        """Complete any ``rewrite`` that a previous run staged but did not publish."""
        for name in Location(self.spark, self._staging).names():
            staging_path = f"{self._staging}/{name}"
            entries = Location(self.spark, staging_path).names()
            if _PUBLISHED not in entries and any(
                entry.startswith(_STAGED) for entry in entries
            ):
                log.warning(
                    "finishing an interrupted rewrite of %s from %s",
                    self.path,
                    staging_path,
                )
                self._publish(staging_path, None if name.startswith("table") else ())
                Location(self.spark, f"{staging_path}/{_PUBLISHED}").touch()

    @property
    def _staging(self) -> str:
        parent_dir, _, name = self.path.rpartition("/")
        return f"{parent_dir}/_staging/{name}"

    def _publish(self, staging_path: str, partitions: Collection | None) -> int:
        staged_df = replace(self, path=staging_path).read()
        if partitions is None:
            return self.write(staged_df, "replace")
        return self.replace_partitions(staged_df, partitions).rows

    def _save(self, rows: DataFrame, save_mode: str, overwrite_mode: str) -> dict:
        metric_exprs = [count("*").alias("rows")]
        if overwrite_mode == "dynamic":
            metric_exprs.append(
                collect_set(struct(self.partition_by[0])).alias("partitions")
            )
        observation = Observation()
        rows = self._in_order(rows).observe(observation, *metric_exprs)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.mode(save_mode).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(
            self.path, compression=self.spark.conf.get(_COMPRESSION_CODEC_KEY, "zstd")
        )
        metrics = observation.get
        log.info("wrote %d rows to %s", metrics["rows"], self.path)
        return metrics

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.columns))

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*(f"`{name}`" for name in self.columns))

    def _folder_of(self, value: object) -> str:
        return f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"

    def _stored(self, partitions: Collection) -> list:
        entries = set(Location(self.spark, self.path).names()) if partitions else set()
        return [value for value in partitions if self._folder_of(value) in entries]

    def _empty_partition(self, value: object) -> None:
        """Truncate a partition with a static overwrite, since a dynamic overwrite skips partitions with no new rows."""
        view_name = f"emptied_{uuid.uuid4().hex}"
        column = self.partition_by[0]
        literal = "NULL" if value is None else f"'{value}'"
        self._reader().option("partitionOverwriteMode", "static").parquet(
            self.path
        ).createTempView(view_name)
        partition_spec = ", ".join([f"{column} = {literal}", *self.partition_by[1:]])
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view_name} PARTITION ({partition_spec}) BY NAME SELECT * FROM {{nothing}}",
                nothing=self.empty().drop(column),
            )
        finally:
            self.spark.catalog.dropTempView(view_name)

    def _require_declared_layout(self) -> None:
        if not self.has_declared_layout():
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_by[0]}; copy it into a warehouse"
            )


@contextmanager
def held_as_parquet(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet until the block exits. Unlike a checkpoint, it is compressed and columnar."""
    spark = rows.sparkSession
    temp_dir = ManagedFolder(spark, f"{get_shared_dir(spark)}/pitchlake", "rows")
    table = ParquetTable(spark, temp_dir.path, dict(rows.dtypes))
    try:
        table.write(rows)
        yield table.read()
    finally:
        temp_dir.remove()
