"""Helpers for Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; results are identical in a session created without these settings.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pitchlake").config(
        map={**TUNING_CONFIG, **(extra_config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pitchlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/pitchlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that executor loss cannot change the result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_full_parallelism(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy stages whose small partitions AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size so that tasks can sort in memory, unless it is already configured.

    A fact row is about 25 times larger in memory than in Parquet, so Spark's default split size spills to disk.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, "8m")
    try:
        yield
    finally:
        spark.conf.unset(_MAX_PARTITION_BYTES_KEY)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few items concurrently so that one job's straggler tasks do not leave cores idle.

    Wait for all calls to finish, then raise the first exception or return the results in input order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
