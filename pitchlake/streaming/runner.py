"""Run file-source streaming queries and maintain running aggregates across micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from pitchlake.operators.relational import union_by_name
from pitchlake.schemas import to_ddl
from pitchlake.sources.parquet import ParquetTable
from pitchlake.sources.storage import Location
from pitchlake.sources.warehouse import table_path

STATE_BUCKETS = 32


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over Parquet files, with its landing, target and checkpoint locations.

    By default a run processes the files that have landed since the last run and then stops. With a trigger
    ``interval`` such as ``"5 minutes"`` it keeps running. Spark replays an interrupted batch with the same id and
    files, so every sink in this package is idempotent. The tables are tied to their checkpoint: to start over,
    use a new directory for both.

    Per-game and per-batter state is hash-partitioned into ``buckets`` partitions, and a batch reads only those
    it touches. The count is fixed per checkpoint, so start with more buckets if you expect a long history.
    """

    spark: SparkSession
    landing: str
    target: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    buckets: int = STATE_BUCKETS

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError("buckets must be at least 1")

    def for_stream(self, name: str) -> "StreamJob":
        """Return a copy with a per-stream checkpoint subdirectory, so that several streams can share directories."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def read(self, columns: Mapping[str, str] | StructType) -> DataFrame:
        """Read newly landed files as a streaming DataFrame, using ``columns`` as the schema."""
        reader = self.spark.readStream.schema(
            columns if isinstance(columns, StructType) else to_ddl(columns)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source expects a directory or glob, so pass a single file as a glob that matches only its name.
        parent_dir, separator, file_name = self.landing.rpartition("/")
        pattern = (
            f"{parent_dir}{separator}{{{file_name}}}"
            if Location(self.spark, self.landing).is_file()
            else self.landing
        )
        return reader.parquet(pattern)

    def table(
        self, name: str, columns: Mapping[str, str], partition_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Return a table in the target directory."""
        return ParquetTable(
            self.spark, table_path(self.target, name), columns, partition_by
        )

    def private_table(
        self, name: str, columns: Mapping[str, str], partition_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Return an internal table, stored under the checkpoint because it depends on that checkpoint's batch ids."""
        return ParquetTable(
            self.spark,
            table_path(f"{self.checkpoint}/tables", name),
            columns,
            partition_by,
        )

    def bucket_of(self, key: str) -> Column:
        """Return the ``bucket`` partition column for a key. The bucket count is fixed per checkpoint on first use."""
        bucket_count_file = Location(self.spark, f"{self.checkpoint}/buckets")
        if not bucket_count_file.read_number(default=0):
            bucket_count_file.write_number(self.buckets)
        return pmod(
            F.hash(key), lit(bucket_count_file.read_number(default=self.buckets))
        ).alias("bucket")

    def run(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Run the query until it terminates, calling ``sink`` on each micro-batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(sink)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        writer.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        ).start().awaitTermination()

    def is_repeated(self, batch_id: int) -> bool:
        """Mark the batch as started and return whether it is a replay."""
        start_marker = Location(self.spark, f"{self.checkpoint}/last_begun")
        # Treat an unreadable marker as a replay, since an earlier attempt at this batch may have written it.
        is_replay = (
            start_marker.exists()
            and start_marker.read_number(default=batch_id) == batch_id
        )
        start_marker.write_number(batch_id)
        return is_replay

    def accumulate(
        self,
        batch_id: int,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge ``updates_df`` into the previous batch's result exactly once, and return the new result.

        Results alternate between two state tables. A batch never writes the one it reads, so replays are safe.
        """
        columns = dict(updates_df.dtypes)
        previous, current = (
            self.private_table(f"slot_{n % 2}", columns)
            for n in (batch_id - 1, batch_id)
        )
        current.write(
            combine(
                union_by_name([previous.read(), updates_df]) if batch_id else updates_df
            ),
            "replace",
        )
        return current.read()
