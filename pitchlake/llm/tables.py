"""Shared table helpers for the corpus operators: intermediate tables, deduplication by id and sampling."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, max_by, pmod, struct, xxhash64

from pitchlake.session import new_scratch_path, get_shared_dir
from pitchlake.sources.storage import ManagedFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table, by default in the shared directory, and read it back.

    The table survives executor loss, so its shuffle files are cleaned up immediately. Spark also gets size
    statistics: a join broadcasts the table only if it is small, and can otherwise split skewed join keys, which
    is not possible against an aggregate that is still part of the query plan.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Context manager for temporary tables in the shared directory, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(
            spark, f"{get_shared_dir(spark)}/pitchlake", "scratch"
        )
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like the module-level ``store``, but only for the duration of the ``with`` block."""
        self._tables += 1
        return store(df, f"{self._folder.path}/{self._tables}")


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep one row per key, with the greatest ``order_col``.

    Uniqueness is checked first to avoid shuffling full rows when there are no duplicate keys.
    """
    df = df.filter(col(key_col).isNotNull())
    max_rows_per_key = (
        df.groupBy(key_col)
        .agg(count("*").alias("copies"))
        .agg(F.max("copies"))
        .first()[0]
    )
    if max_rows_per_key in (None, 1):
        return df
    return (
        df.groupBy(key_col)
        .agg(max_by(struct("*"), struct(order_col)).alias("row"))
        .select("row.*")
    )


def sample_per_label(
    examples: DataFrame, label_col: str, rows_per_label: int
) -> DataFrame:
    """Take a stratified sample of about ``rows_per_label`` rows per non-null label, by hashing ``doc_id``.

    Labels with fewer rows are kept in full. Labels are classifier classes, so their counts are small enough to
    broadcast.
    """
    label_counts = examples.groupBy(label_col).agg(count("*").alias("label_rows"))
    is_sampled = pmod(xxhash64("doc_id"), col("label_rows")) < rows_per_label
    return (
        examples.join(broadcast(label_counts), label_col)
        .filter(is_sampled)
        .drop("label_rows")
    )
