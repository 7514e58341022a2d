"""Streaming state stored in partitioned tables, so that per-batch work scales with batch size rather than history."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pitchlake.operators.relational import (
    collect_distinct_dates,
    collect_partition_values,
    union_by_name,
)
from pitchlake.session import materialize
from pitchlake.sources.parquet import ParquetTable
from pitchlake.streaming.runner import StreamJob


class GamePartitionIndex:
    """Index of the dates each game has appeared under, used for partition pruning."""

    def __init__(self, job: StreamJob):
        columns = {"game_id": "bigint", "game_date": "date", "bucket": "int"}
        self._table = job.private_table("game_index", columns, ["bucket"])
        self._bucket = job.bucket_of("game_id")

    def note(self, df: DataFrame) -> list[date | None]:
        """Add new (game, date) pairs to the index and return every date recorded for the games in ``df``."""
        games_df = materialize(
            df.select("game_id", "game_date", self._bucket).distinct()
        )
        indexed_df = self._table.read_partitions(
            collect_partition_values(games_df, "bucket")
        ).join(games_df, "game_id", "left_semi")
        dates = collect_distinct_dates(union_by_name([indexed_df, games_df]))
        self._table.write(self._table.regroup(games_df.subtract(indexed_df)))
        return dates


def merge_batch_into(
    table: ParquetTable,
    batch_id: int,
    updates_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> list:
    """Merge ``updates_df`` into the affected partitions exactly once, and return their partition values.

    Rows store the ``batch_id`` that wrote them, so a replayed batch skips the partitions it has already merged.
    """
    partition_column = table.partition_by[0]
    table.finish_rewrites()
    affected = collect_partition_values(updates_df, partition_column)
    committed = collect_partition_values(
        table.read_partitions(affected).filter(col("batch_id") == batch_id),
        partition_column,
    )
    if pending := [partition for partition in affected if partition not in committed]:
        merged_df = combine(
            union_by_name(
                [
                    table.read_partitions(pending),
                    updates_df.filter(col(partition_column).isin(pending)),
                ]
            )
        )
        table.rewrite(
            table.regroup(
                merged_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            ),
            pending,
        )
    return affected
