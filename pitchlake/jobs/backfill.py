"""Resumable backfill that loads a long date range in chunks."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchlake.operators.cleaning import clean_pitches
from pitchlake.operators.keys import allocate_id_ranges
from pitchlake.operators.relational import filter_by_dates
from pitchlake.session import run_in_parallel, get_shared_dir
from pitchlake.sources.feed import CHUNK_DAYS, scan_pitch_feed
from pitchlake.sources.parquet import ParquetTable
from pitchlake.sources.storage import Location, ManagedFolder
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SPARK_FAILURES = (PySparkException, Py4JJavaError)


class Chunk(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date

    @property
    def dates(self) -> list[date]:
        """All dates in the range."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]


@dataclass
class BackfillReport:
    """Results of a backfill run: loaded chunks, previously completed chunks, and failed chunks with their errors."""

    loaded: set[Chunk] = field(default_factory=set)
    finished_earlier: set[Chunk] = field(default_factory=set)
    failed: dict[Chunk, str] = field(default_factory=dict)

    def require_complete(self) -> None:
        """Raise a ``RuntimeError`` listing the failed chunks, if any."""
        if self.failed:
            failed_ranges = ", ".join(
                f"{start} to {end}" for start, end in sorted(self.failed)
            )
            raise RuntimeError(f"the backfill has to be run again for {failed_ranges}")


def plan_chunks(start: date, end: date, chunk_days: int = CHUNK_DAYS) -> list[Chunk]:
    """Split a date range into chunks that each end ``chunk_days`` after they start, capped at ``end``."""
    if chunk_days < 0:
        raise ValueError("chunk_days must not be negative")
    starts = (
        start + timedelta(offset)
        for offset in range(0, (end - start).days + 1, chunk_days + 1)
    )
    return [
        Chunk(chunk_start, chunk_start + min(timedelta(chunk_days), end - chunk_start))
        for chunk_start in starts
    ]


@contextmanager
def _stage_by_date(
    pitches: DataFrame, chunks: list[Chunk]
) -> Iterator[tuple[DataFrame, list[Chunk]]]:
    """Stage the chunks' pitches, partitioned by date, in one feed scan and yield them with the non-empty chunks.

    If part of the feed is unreadable, fall back to reading it per chunk so that only the affected chunks fail.
    """
    spark = pitches.sparkSession
    staging_dir = ManagedFolder(spark, get_shared_dir(spark), "backfill")
    table = ParquetTable(spark, staging_dir.path, dict(pitches.dtypes), ["game_date"])
    try:
        filtered_pitches = filter_by_dates(
            pitches, [day for chunk in chunks for day in chunk.dates]
        )
        staged_dates = table.replace_partitions(
            table.regroup(filtered_pitches)
        ).partitions
        pitches, chunks = table.read(), [
            chunk for chunk in chunks if not staged_dates.isdisjoint(chunk.dates)
        ]
    except _SPARK_FAILURES:
        log.warning("part of the feed is unreadable; trying every chunk on its own")
    try:
        yield pitches, chunks
    finally:
        staging_dir.remove()


def backfill_feed(
    spark: SparkSession,
    source: str,
    target: str,
    start: date,
    end: date,
    chunk_days: int = CHUNK_DAYS,
    parallelism: int = 8,
    fmt: str = "parquet",
) -> BackfillReport:
    """Load the cleaned pitches of all revisions from ``start`` to ``end`` into the pitches table.

    Each chunk overwrites its date partitions and then writes a completion marker so that later runs skip it.
    Failed and empty chunks are retried on the next run and do not block the remaining chunks.
    """
    feed = scan_pitch_feed(spark, source, start, end, fmt)
    warehouse = Warehouse.for_writing(spark, target)
    report = BackfillReport()

    def get_marker(chunk: Chunk) -> Location:
        return Location(spark, f"{target}/_backfill/{chunk.start}_{chunk.end}.done")

    def load_chunk(pitches: DataFrame, chunk: Chunk, first_free_id: int) -> None:
        try:
            chunk_pitches = pitches.filter(col("game_date").between(*chunk))
            row_count = warehouse.replace_dates(
                chunk_pitches, "pitches", first_free_id=first_free_id
            )
        except _SPARK_FAILURES as error:
            report.failed[chunk] = str(error)
            log.error("chunk %s to %s failed: %s", *chunk, error)
            return
        log.info("chunk %s to %s: %d pitches", *chunk, row_count)
        if row_count:
            get_marker(chunk).touch()
            report.loaded.add(chunk)

    chunks = plan_chunks(start, end, chunk_days)
    report.finished_earlier.update(
        chunk for chunk in chunks if get_marker(chunk).exists()
    )
    unfinished = [chunk for chunk in chunks if chunk not in report.finished_earlier]
    with _stage_by_date(clean_pitches(feed), unfinished) as (pitches, pending):
        for i in range(0, len(pending), parallelism):
            start_ids = allocate_id_ranges(
                warehouse.first_free_id("pitches"), parallelism
            )
            run_in_parallel(
                spark,
                lambda args: load_chunk(pitches, *args),
                zip(pending[i : i + parallelism], start_ids),
            )
    return report
