"""Streaming jobs that start from a fresh checkpoint and run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pitchlake.operators.reconciliation import summarize_games
from pitchlake.session import new_scratch_path
from pitchlake.sources.warehouse import table_path
from pitchlake.streaming import dashboards, feed
from pitchlake.streaming.runner import StreamJob


def _create_stream_job(spark: SparkSession, data_dir: str, table: str) -> StreamJob:
    scratch_dir = new_scratch_path(spark, "stream")
    return StreamJob(
        spark,
        table_path(data_dir, table),
        f"{scratch_dir}/tables",
        f"{scratch_dir}/checkpoint",
    )


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into empty fact tables and return control totals per game."""
    warehouse = feed.ingest_incremental(
        _create_stream_job(spark, data_dir, "pitch_feed")
    )
    return summarize_games(
        *(warehouse.table(name).read_or_empty() for name in ("pitches", "at_bats"))
    )


def stream_dedupe_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed feed and count the distinct deliveries per game and revision."""
    deduped_df = feed.dedupe_deliveries(
        _create_stream_job(spark, data_dir, "pitch_feed")
    )
    return deduped_df.groupBy("game_pk", "revision").agg(
        count("*").alias("deliveries"), count("events").alias("with_event")
    )


def stream_plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble plate appearances from the streamed feed and flag the complete ones."""
    return feed.assemble_plate_appearances(
        _create_stream_job(spark, data_dir, "pitch_feed")
    ).drop("game_date")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late rows, missing ids and unknown players per hour of the streamed feed."""
    return feed.watch_feed_health(
        _create_stream_job(spark, data_dir, "pitch_feed"), stored=data_dir
    )


def stream_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed plate appearances into season batting lines, deduplicating reloaded games."""
    return dashboards.keep_season_totals(_create_stream_job(spark, data_dir, "at_bats"))


def stream_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's latest 15-game form from the streamed plate appearances."""
    return dashboards.keep_rolling_form(_create_stream_job(spark, data_dir, "at_bats"))


def stream_pitch_mix_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pitch count, average velocity and whiff rate per pitch type over seven-day sliding windows."""
    return dashboards.keep_pitch_mix(_create_stream_job(spark, data_dir, "pitches"))
