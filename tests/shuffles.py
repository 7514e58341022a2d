"""Count the full rows a job shuffles, using metrics from its executed plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.skew import HOT_KEY_SETTING
from pitchlake.sources.parquet import ParquetTable
from tests.builders import session_settings

LARGE_DATA_CONFIG = {HOT_KEY_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}


def _count_shuffled_rows(node, column: str) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffled_rows(node.executedPlan(), column)
    if node.nodeName().endswith("QueryStage"):
        return _count_shuffled_rows(node.plan(), column)
    shuffles_column = (
        node.nodeName() == "Exchange" and column in node.schema().catalogString()
    )
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    children = node.children()
    return records_written + sum(
        _count_shuffled_rows(children.apply(index), column)
        for index in range(children.size())
    )


@contextmanager
def shuffled_rows(spark: SparkSession, column: str) -> Iterator[list[int]]:
    """Record the number of shuffled rows containing ``column`` for each write and checkpoint in the block."""
    counts, dataframe_cls = [], type(spark.range(0))
    original_save = ParquetTable._save
    original_checkpoint = dataframe_cls.checkpoint

    def record_shuffle_count(df: DataFrame) -> DataFrame:
        probe_df = df.select("*")
        probe_df.collect()
        counts.append(
            _count_shuffled_rows(probe_df._jdf.queryExecution().executedPlan(), column)
        )
        return df

    with (
        session_settings(spark, LARGE_DATA_CONFIG),
        patch.object(
            ParquetTable,
            "_save",
            lambda table, df, *modes: original_save(
                table, record_shuffle_count(df), *modes
            ),
        ),
        patch.object(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(record_shuffle_count(df)),
        ),
    ):
        yield counts
