"""I/O for the raw pitch feed: landed Parquet or CSV files, downloaded chunks, and the CSV backup."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from pitchlake.operators.cleaning import parse_game_date
from pitchlake.operators.deliveries import tag_chunks
from pitchlake.schemas import (
    FEED_COLUMNS,
    FEED_FILE_COLUMNS,
    REQUIRED_FEED_COLUMNS,
    to_ddl,
)
from pitchlake.sources.csv_files import read_csv, read_csv_backup, write_csv
from pitchlake.sources.parquet import ParquetTable
from pitchlake.sources.storage import uri_to_literal_path
from pitchlake.sources.warehouse import require_format, table_path

CHUNK_DAYS = 7

# Sentinels returned when a Parquet file is missing a required column. They are outside the range of real feed data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": f"{-(2**63)}L",
    "int": str(-(2**31)),
    "string": "'\U0010ffff'",
}


def feed_path(root: str, fmt: str = "parquet") -> str:
    """Return the path of the landed feed under ``root``."""
    return table_path(root, "pitch_feed", fmt)


def build_sentinel_schema() -> StructType:
    """Build the feed schema with sentinel defaults so ``require_feed_columns`` can tell missing columns from nulls."""
    schema = StructType.fromDDL(to_ddl(FEED_COLUMNS))
    for name in REQUIRED_FEED_COLUMNS:
        schema[name].metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[FEED_COLUMNS[name]]
        }
    return schema


def _require_columns(actual_columns: Sequence[str], source: str) -> None:
    if missing_columns := [
        name for name in REQUIRED_FEED_COLUMNS if name not in actual_columns
    ]:
        raise ValueError(f"{source} lacks {', '.join(missing_columns)}")


def require_feed_columns(df: DataFrame, file_column: str) -> None:
    """Raise if any source file of ``df``, read with ``build_sentinel_schema``, is missing a required column.

    Parquet statistics rule out the sentinels in a valid file, so the executors only read its footer.
    """
    sentinel_df = df.filter(
        " OR ".join(
            f"{name} = {_MISSING_COLUMN_SENTINELS[FEED_COLUMNS[name]]}"
            for name in REQUIRED_FEED_COLUMNS
        )
    )
    for (file_uri,) in sentinel_df.select(file_column).distinct().collect():
        _require_columns(
            df.sparkSession.read.parquet(uri_to_literal_path(file_uri)).columns,
            file_uri,
        )


def _read_parquet(
    spark: SparkSession, path: str, all_columns: bool, options: dict
) -> DataFrame:
    _require_columns(
        spark.read.options(**options).parquet(path).columns, f"the first file at {path}"
    )
    # Ignore corrupt files during validation so they only fail the scans that need their rows.
    validation_df = (
        spark.read.schema(build_sentinel_schema())
        .option("ignoreCorruptFiles", True)
        .parquet(path)
    )
    require_feed_columns(validation_df, "_metadata.file_path")
    schema = StructType.fromDDL(to_ddl(FEED_COLUMNS))
    if all_columns:
        merged_schema = (
            spark.read.options(**options, mergeSchema=True).parquet(path).schema
        )
        schema = StructType(
            [
                *schema,
                *(field for field in merged_schema if field.name not in FEED_COLUMNS),
            ]
        )
    return spark.read.options(**options).schema(schema).parquet(path)


def scan_pitch_feed(
    spark: SparkSession,
    path: str,
    start: date | None = None,
    end: date | None = None,
    fmt: str = "parquet",
    all_columns: bool = False,
    skip_corrupt_files: bool = False,
) -> DataFrame:
    """Read the feed with its declared schema, optionally filtered to the dates ``start`` to ``end``, inclusive.

    Columns are resolved per file. Raise if a file is missing an id or ordering column. Other missing columns
    are null, except that a missing or null revision defaults to 1. ``all_columns`` includes undeclared columns.
    """
    require_format(fmt)
    if start is not None and end is not None and end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    options = {"ignoreCorruptFiles": skip_corrupt_files}
    if fmt == "parquet":
        feed_df = _read_parquet(spark, path, all_columns, options)
    else:
        csv_columns = {**FEED_COLUMNS, "game_date": "string"}
        feed_df = parse_game_date(
            read_csv(spark, path, csv_columns, REQUIRED_FEED_COLUMNS, **options)
        )
    feed_df = feed_df.withColumn("revision", coalesce("revision", lit(1)))
    if start is not None:
        feed_df = feed_df.filter(col("game_date") >= start)
    if end is not None:
        feed_df = feed_df.filter(col("game_date") <= end)
    return feed_df if all_columns else feed_df.selectExpr(*FEED_COLUMNS)


def scan_feed(spark: SparkSession, root: str, all_columns: bool = False) -> DataFrame:
    """Read the entire landed feed under ``root``."""
    return scan_pitch_feed(spark, feed_path(root), all_columns=all_columns)


def scan_feed_chunks(
    spark: SparkSession,
    path: str,
    start: date | None,
    end: date | None,
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Read a date range of the feed in a single scan, tagging each row with ``chunk_start`` and ``chunk_end``."""
    return tag_chunks(scan_pitch_feed(spark, path), start, end, chunk_days)


def scan_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``feed_files`` table under ``root``, which has one row per downloaded CSV chunk."""
    return ParquetTable(spark, table_path(root, "feed_files"), FEED_FILE_COLUMNS).read()


def scan_feed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of downloaded ``*.csv`` chunks into the ``feed_files`` schema."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(folder)
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def write_raw_csv(feed_df: DataFrame, folder: str) -> None:
    """Back up all columns of the raw feed to ``pitch_feed.csv`` in ``folder``, overwriting any previous backup."""
    write_csv(feed_df, feed_path(folder, "csv"))


def read_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the backup in ``folder`` losslessly, with undeclared columns as strings. Fail on malformed records."""
    return read_csv_backup(spark, feed_path(folder, "csv"), FEED_COLUMNS)
