"""Tests that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pitchlake.sources.parquet import ParquetTable
from pitchlake.streaming import dashboards, feed
from pitchlake.streaming.runner import StreamJob
from pitchlake.streaming.state import GamePartitionIndex
from tests import builders
from tests.builders import GAME_DATE, values, write_parquet_file
from tests.failures import Stopped, stop_at
from tests.shuffles import shuffled_rows


def run_dedupe_deliveries(job: StreamJob):
    return feed.dedupe_deliveries(job).drop("landed_at", "batch_id")


def plate_appearances(job: StreamJob):
    return feed.assemble_plate_appearances(job).drop("game_date")


class FailBeforeCommitJob(StreamJob):
    """Stream job that fails after processing a micro-batch but before committing it, so Spark replays the batch."""

    def run(self, stream, sink, **options):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise Stopped

        super().run(stream, failing_sink, **options)


def make_stream_job(spark, folder: Path, job_class: type = StreamJob) -> StreamJob:
    return job_class(
        spark,
        *(str(folder / name) for name in ("landing", "tables", "checkpoint")),
        files_per_batch=1,
    )


def test_ingest_keeps_latest_revision_per_date(spark, tmp_path):
    def write_and_ingest(file_index: int, rows: list[dict]):
        write_parquet_file(
            builders.feed(spark, rows), tmp_path / "landing" / f"{file_index}.parquet"
        )
        warehouse = feed.ingest_incremental(make_stream_job(spark, tmp_path))
        return [
            values(warehouse.read(name), "batter_id") for name in ("pitches", "at_bats")
        ]

    assert write_and_ingest(0, [{"revision": 2, "batter": 1}]) == [[(1,)], [(1,)]]
    initial_files = set((tmp_path / "tables").rglob("*.parquet"))
    assert write_and_ingest(1, [{"revision": 1, "batter": 2}]) == [[(1,)], [(1,)]]
    feed.ingest_incremental(make_stream_job(spark, tmp_path))
    assert set((tmp_path / "tables").rglob("*.parquet")) == initial_files
    assert write_and_ingest(2, [{"revision": 2, "batter": 3, "pitch_number": "2"}]) == [
        [(1,), (3,)],
        [(3,)],
    ]
    assert write_and_ingest(3, [{"revision": 3, "batter": None}]) == [[], []]


def test_late_pitch_completes_plate_appearance_and_updates_date(spark, tmp_path):
    next_day = GAME_DATE + timedelta(1)
    write_parquet_file(
        builders.feed(spark, [{"game_date": None}, {"at_bat_number": 2}]),
        tmp_path / "landing" / "0.parquet",
    )
    assert values(
        feed.assemble_plate_appearances(make_stream_job(spark, tmp_path)), "complete"
    ) == [(False,), (False,)]

    late_pitch = {"pitch_number": "2", "events": "walk", "game_date": next_day}
    write_parquet_file(
        builders.feed(spark, [late_pitch]), tmp_path / "landing" / "1.parquet"
    )
    with stop_at(ParquetTable, "_publish"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        feed.assemble_plate_appearances(make_stream_job(spark, tmp_path))
    result_df = feed.assemble_plate_appearances(make_stream_job(spark, tmp_path))
    assert values(
        result_df, "at_bat_number", "result", "complete", F.day("game_date")
    ) == [
        (1, "walk", True, 2),
        (2, "other", False, 1),
    ]


def test_reloaded_play_is_attributed_to_latest_batter(spark, tmp_path):
    for file_index, (at_bat_id, batter_id, expected_batter_id) in enumerate(
        [(5, 1, 1), (9, 2, 2), (7, 3, 2)]
    ):
        play = {"at_bat_id": at_bat_id, "batter_id": batter_id, "result": "single"}
        write_parquet_file(
            builders.at_bats(spark, [play]),
            tmp_path / "landing" / f"{file_index}.parquet",
        )
        totals_df = dashboards.keep_season_totals(make_stream_job(spark, tmp_path))
        assert values(totals_df, "batter_id", "plate_appearances", "hits") == [
            (expected_batter_id, 1, 1)
        ]


def test_game_index_deduplicates_dates_and_keeps_initial_bucket_count(spark, tmp_path):
    def update_index(num_buckets: int, games: list[tuple]) -> set:
        plays_df = builders.at_bats(
            spark, [{"game_id": game_id, "game_date": day} for game_id, day in games]
        )
        return set(
            GamePartitionIndex(
                replace(make_stream_job(spark, tmp_path), buckets=num_buckets)
            ).note(plays_df)
        )

    next_day = GAME_DATE + timedelta(1)
    assert update_index(3, [(1, None), (2, GAME_DATE)]) == {None, GAME_DATE}
    assert (
        update_index(1_000, [(1, next_day)])
        == update_index(1_000, [(1, None)])
        == {None, next_day}
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "checkpoint" / "tables" / "game_index.parquet")
        ).count()
        == 3
    )


def test_streams_can_share_directories(spark, tmp_path):
    write_parquet_file(
        builders.at_bats(spark, [{"result": "single"}]),
        tmp_path / "landing" / "0.parquet",
    )
    job = make_stream_job(spark, tmp_path)
    assert values(dashboards.keep_rolling_form(job, games=1), "label") == [("hot",)]
    assert values(dashboards.keep_season_totals(job), "hits") == [(1,)]


def test_ingest_fails_on_missing_id_column(spark, tmp_path):
    write_parquet_file(builders.feed(spark, [{}]), tmp_path / "landing" / "0.parquet")
    warehouse = feed.ingest_incremental(make_stream_job(spark, tmp_path))
    write_parquet_file(
        builders.feed(spark, [{"revision": 2}]).drop("pitcher"),
        tmp_path / "landing" / "1.parquet",
    )
    with pytest.raises(StreamingQueryException, match="lacks pitcher"):
        feed.ingest_incremental(make_stream_job(spark, tmp_path))
    assert warehouse.count(["pitches", "at_bats"]) == {"pitches": 1, "at_bats": 1}


def test_late_pitch_preserves_other_plays_in_date_partition(spark, tmp_path):
    write_parquet_file(
        builders.feed(spark, [{}, {"at_bat_number": 2}]),
        tmp_path / "landing" / "0.parquet",
    )
    other_play = values(
        feed.ingest_incremental(make_stream_job(spark, tmp_path))
        .read("at_bats")
        .filter("at_bat_number = 2")
    )
    write_parquet_file(
        builders.feed(spark, [{"pitch_number": "2", "events": "walk"}]),
        tmp_path / "landing" / "1.parquet",
    )
    at_bats_df = feed.ingest_incremental(make_stream_job(spark, tmp_path)).read(
        "at_bats"
    )
    assert (
        values(at_bats_df.filter("result != 'walk'")) == other_play
        and at_bats_df.count() == 2
    )


@pytest.mark.parametrize(
    ("stream", "rows", "partitions"),
    [
        (feed.assemble_plate_appearances, builders.feed, 1),
        (dashboards.keep_season_totals, builders.at_bats, 2),
        (lambda job: dashboards.keep_rolling_form(job, games=1), builders.at_bats, 2),
    ],
    ids=["plate_appearances", "season_totals", "form"],
)
def test_small_batch_writes_at_most_one_partition_per_table(
    spark, tmp_path, stream, rows, partitions
):
    def make_play(index: int) -> dict:
        ids = dict.fromkeys(("game_pk", "game_id", "batter", "batter_id"), index)
        return {**ids, "game_date": GAME_DATE - timedelta(200 * index)}

    def list_partition_files() -> set[Path]:
        return {
            file for file in tmp_path.rglob("part-*.parquet") if "=" in file.parent.name
        }

    write_parquet_file(
        rows(spark, map(make_play, range(20))), tmp_path / "landing" / "0.parquet"
    )
    initial_rows = values(stream(make_stream_job(spark, tmp_path)))
    initial_files = list_partition_files()
    late_play = {**make_play(19), "at_bat_id": 99, "at_bat_number": 77}
    write_parquet_file(rows(spark, [late_play]), tmp_path / "landing" / "1.parquet")
    assert (
        len(set(values(stream(make_stream_job(spark, tmp_path)))) - set(initial_rows))
        == 1
    )
    assert (
        len({file.parent for file in list_partition_files() ^ initial_files})
        == partitions
    )


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(
    spark, tmp_path
):
    deliveries = [{"at_bat_number": i} for i in range(2, 1002)]
    # Hashing skips nulls, so these two distinct rows have the same hash.
    hash_collision_rows = [{"home_team": "A"}, {"away_team": "A"}]
    special_float_rows = [
        {"pfx_x": value} for value in (0.0, -0.0, float("nan"), float("nan"), None)
    ]
    for file_index, rows in enumerate(
        (
            [
                *deliveries[:500],
                *deliveries[:30],
                *hash_collision_rows,
                *special_float_rows,
            ],
            [*deliveries[470:], *special_float_rows],
        )
    ):
        write_parquet_file(
            builders.feed(spark, rows), tmp_path / "landing" / f"{file_index}.parquet"
        )
    with shuffled_rows(spark, "release_speed") as shuffle_row_counts:
        deduplicated_df = run_dedupe_deliveries(make_stream_job(spark, tmp_path))
    assert sum(shuffle_row_counts) < len(deliveries) / 2
    assert values(deduplicated_df, "at_bat_number") == 5 * [(1,)] + [
        (i,) for i in range(2, 1002)
    ]
