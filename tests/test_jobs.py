"""Tests for batch job output tables, including after interruptions and reruns."""

from collections import Counter
from datetime import timedelta
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, substring_index

from pitchlake.jobs import backfill, downloads
from pitchlake.operators.sampling import sample_games
from pitchlake.schemas import TABLES
from pitchlake.sources.feed import feed_path, read_raw_csv, scan_feed_downloads
from pitchlake.sources.storage import Location
from pitchlake.sources.warehouse import Warehouse
from tests import builders
from tests.builders import GAME_DATE, values, write_parquet_file
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.failures import Stopped, stop_at


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def assert_unique_keys(warehouse: Warehouse, *table_names: str) -> None:
    for name in table_names:
        row_count, key_count = (
            warehouse.read(name)
            .agg(F.count("*"), count_distinct(TABLES[name].key))
            .first()
        )
        assert row_count == key_count


def assert_matches_sql_columns(df, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result, comparing only the columns the query returns."""
    with connect_duckdb(data_dir) as conn:
        assert_matches_sql(df.select(*conn.sql(sql).columns), sql, data_dir)


class TestBackfill:
    DAYS = [GAME_DATE + timedelta(offset) for offset in (0, 1, 2, 6)]

    @pytest.fixture
    def landing(self, spark, tmp_path):
        for day in self.DAYS:
            df = builders.feed(spark, [{}, {}]).drop("game_date")
            write_parquet_file(df, tmp_path / "feed" / f"game_date={day}" / "0.parquet")
        return tmp_path / "feed"

    def run(self, spark, landing, target, chunks_at_once: int = 3) -> list[list[int]]:
        report = backfill.backfill_feed(
            spark,
            str(landing),
            target.root,
            GAME_DATE,
            self.DAYS[-1],
            1,
            chunks_at_once,
        )
        outcomes = report.loaded, report.finished_earlier, report.failed
        return [sorted(chunk.start.day for chunk in chunks) for chunks in outcomes]

    def test_resumes_from_interrupted_chunk(self, spark, landing, target):
        with stop_at(Location, "touch", call=2), pytest.raises(Stopped):
            self.run(spark, landing, target, chunks_at_once=1)
        assert self.run(spark, landing, target) == [[3, 7], [1], []]
        assert values(target.read("pitches"), "game_date") == sorted(
            [(day,) for day in self.DAYS] * 2
        )
        assert_unique_keys(target, "pitches")

    def test_continues_after_failed_chunk(self, spark, landing, target):
        file = landing / f"game_date={self.DAYS[2]}" / "0.parquet"
        original_bytes = file.read_bytes()
        file.write_bytes(original_bytes[:100])
        assert self.run(spark, landing, target) == [[1, 7], [], [3]]
        file.write_bytes(original_bytes)
        assert self.run(spark, landing, target) == [[3], [1, 7], []]
        assert target.count(["pitches"]) == {"pitches": 8}
        assert_unique_keys(target, "pitches")

    def test_concurrent_chunks_get_unique_ids(self, spark, landing, target):
        assert self.run(spark, landing, target) == [[1, 3, 7], [], []]
        assert_unique_keys(target, "pitches")


def test_downloaded_files_are_loaded_or_quarantined(spark, tmp_path, target):
    # Simulate a truncated download and an error page.
    (tmp_path / "cut.csv").write_text(
        "pitcher,batter,game_pk,pitch_number,at_bat_number\n3,2,1,1,1\n3,2"
    )
    (tmp_path / "failed.csv").write_text("error\ntry again")
    (tmp_path / "nothing.csv").write_text("")
    downloads.load_downloads(scan_feed_downloads(spark, str(tmp_path)), target.root)
    assert values(target.read("pitches"), "game_id", "batter_id", "pitcher_id") == [
        (1, 2, 3)
    ]
    skipped_df = spark.read.parquet(f"{target.root}/skipped_files.parquet")
    assert values(skipped_df, substring_index("file_name", "/", -1), "status") == [
        ("failed.csv", "missing_columns")
    ]
    assert values(
        spark.read.parquet(f"{target.root}/malformed_records.parquet"),
        "line_no",
        "raw_line",
    ) == [(2, "3,2")]


class TestSample:

    def test_sampling_is_deterministic_per_seed_and_uniform(
        self, spark, either_key_size
    ):
        games = spark.range(70_000).select(
            col("id").alias("game_id"), lit(2023).alias("season_year")
        )
        sampled = values(sample_games(games, 0.07), "game_id")
        assert len(sampled) == 4900
        assert all(
            600 < count < 800
            for count in Counter(game_id // 10_000 for (game_id,) in sampled).values()
        )
        assert values(sample_games(games.repartition(3), 0.07), "game_id") == sampled
        assert (
            250
            < len(
                set(values(sample_games(games, 0.07, seed=1), "game_id")) & set(sampled)
            )
            < 450
        )
