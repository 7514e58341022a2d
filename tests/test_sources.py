"""Tests for reader and writer round trips and recovery from interrupted writes."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pitchlake.operators.relational import create_local_df
from pitchlake.schemas import AT_BATS, FEED_COLUMNS, TABLES
from pitchlake.sources import feed
from pitchlake.sources.catalog import CatalogDatabase
from pitchlake.sources.parquet import ParquetTable
from pitchlake.sources.warehouse import Warehouse
from tests import builders
from tests.builders import GAME_DATE, session_settings, values, write_parquet_file
from tests.failures import Stopped, stop_at

NEXT_DAY = GAME_DATE + timedelta(1)


def stringify_rows(df) -> list[str]:
    """Return rows as sorted strings, so that NaN compares equal to NaN but not to null."""
    return sorted(map(repr, df.toArrow().to_pylist()))


class TestBackup:
    @staticmethod
    def assert_restores(spark, rows, folder: Path) -> None:
        original_df = builders.feed(spark, rows)
        feed.write_raw_csv(original_df, str(folder))
        assert stringify_rows(feed.read_raw_csv(spark, str(folder))) == stringify_rows(
            original_df
        )

    def test_edge_case_values_round_trip(self, spark, tmp_path):
        # Synthetic strings chosen to exercise CSV edge cases.
        strings = [
            None,
            "",
            " ",
            "null",
            "NaN",
            '""',
            '"',
            "\\",
            '\\"',
            "\\N",
            ",",
            "#",
            "a\r\nb",
            "\r",
            "\n",
        ]
        strings += ["\x00", '"\x00', "再" * 99_999]
        floats = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            -0.0,
            5e-324,
            0.1 + 0.2,
        ]
        timestamps = [
            datetime(2023, 11, 5, hour, 30, 0, 1, tzinfo=UTC) for hour in (5, 6)
        ]
        rows = [
            *({"des": value, "pitch_number": value} for value in strings),
            *({"on_1b": value} for value in floats),
            *({"landed_at": value, "game_date": date(1, 1, 1)} for value in timestamps),
            *[dict.fromkeys(FEED_COLUMNS)] * 2,
        ]
        with session_settings(
            spark, {"spark.sql.session.timeZone": "America/New_York"}
        ):
            self.assert_restores(spark, rows, tmp_path)

    @settings(
        max_examples=5,
        deadline=None,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.lists(st.text(' \t\r\n",\\a\x00\x85') | st.text(), min_size=80, max_size=100)
    )
    def test_arbitrary_text_round_trips(self, spark, tmp_path, texts):
        self.assert_restores(
            spark, [{"des": text, "stand": text[::-1]} for text in texts], tmp_path
        )

    def test_backup_overwrites_only_previous_backup(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep")
        self.assert_restores(spark, [{}, {}], tmp_path)
        self.assert_restores(spark, [{"batter": 5}], tmp_path)
        assert (tmp_path / "notes.txt").exists()


class TestFeedScan:
    def test_only_missing_id_columns_raise(self, spark, tmp_path):
        feed_df = builders.feed(spark, [{"zone": 5}])
        partial_schema_path = write_parquet_file(
            feed_df.drop("zone", "revision"), tmp_path / "thin.parquet"
        )
        assert values(
            feed.scan_pitch_feed(spark, partial_schema_path), "zone", "revision"
        ) == [(None, 1)]
        with pytest.raises(ValueError, match="lacks pitcher"):
            feed.scan_pitch_feed(
                spark,
                write_parquet_file(feed_df.drop("pitcher"), tmp_path / "bad.parquet"),
            )

    def test_csv_is_cast_to_schema_and_filtered_by_date_range(self, spark, tmp_path):
        lines = [f"2023-08-0{day},7.0,2,3,1,4.0,NaN,x" for day in (1, 2, 3, 4)]
        header = (
            "game_date,game_pk,batter,pitcher,at_bat_number,pitch_number,on_1b,unknown"
        )
        (tmp_path / "feed.csv").write_text("\r\n".join([header, *lines]))
        feed_df = feed.scan_pitch_feed(
            spark, str(tmp_path), date(2023, 8, 2), date(2023, 8, 3), fmt="csv"
        )
        assert feed_df.dtypes == list(FEED_COLUMNS.items())
        assert values(feed_df, F.day("game_date"), "game_pk", "pitch_number") == [
            (2, 7, "4.0"),
            (3, 7, "4.0"),
        ]

    def test_end_date_on_chunk_boundary_starts_new_chunk(self, spark, tmp_path):
        days = [GAME_DATE + timedelta(offset) for offset in range(-1, 10)]
        feed_df = builders.feed(spark, [{"game_date": day} for day in (*days, None)])
        path = write_parquet_file(feed_df, tmp_path / "feed.parquet")
        chunks_df = feed.scan_feed_chunks(spark, path, GAME_DATE, date(2023, 8, 9))
        assert values(chunks_df, F.day("chunk_start"), F.day("chunk_end")) == [
            (1, 8)
        ] * 8 + [(9, 9)]


class TestWarehouse:
    @pytest.fixture
    def warehouse(self, spark, tmp_path) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.write_table(
            builders.at_bats(
                spark, [{"game_date": day} for day in (GAME_DATE, NEXT_DAY, None)]
            ),
            "at_bats",
        )
        return warehouse

    def test_write_modes(self, spark, warehouse):
        new_df = builders.at_bats(spark, [{}] * 20).drop("at_bat_id")
        assert warehouse.write_table(new_df.repartition(3), "at_bats") == 20
        assert warehouse.read("at_bats").dtypes == list(AT_BATS.columns.items())
        ids = values(warehouse.read("at_bats"), "at_bat_id")
        assert len(set(ids)) == 23 and ids[:3] == [(1,), (2,), (3,)]
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            warehouse.write_table(new_df, "at_bats", "fail")
        with pytest.raises(ValueError, match="mode"):
            warehouse.write_table(new_df, "at_bats", "merge")
        warehouse.write_table(new_df, "at_bats", "replace")
        assert warehouse.count(["at_bats", "teams"]) == {"at_bats": 20, "teams": 0}

    @pytest.mark.parametrize("session_mode", ["static", "dynamic"])
    @pytest.mark.parametrize(("emptied", "left"), [(NEXT_DAY, None), (None, NEXT_DAY)])
    def test_replace_dates_clears_partitions_without_new_rows(
        self, spark, warehouse, session_mode, emptied, left
    ):
        with session_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
        ):
            warehouse.replace_dates(
                builders.at_bats(spark, [{"batter_id": 5}]),
                "at_bats",
                [GAME_DATE, emptied],
            )
        assert values(warehouse.read("at_bats"), "batter_id", "game_date") == [
            (5, GAME_DATE),
            (10, left),
        ]

    def test_replace_dates_rejects_unpartitioned_table(self, spark, tmp_path):
        at_bats_df = builders.at_bats(spark, [{}])
        at_bats_df.write.parquet(str(tmp_path / "at_bats.parquet"))
        with pytest.raises(ValueError, match="not partitioned"):
            Warehouse(spark, str(tmp_path)).replace_dates(
                at_bats_df, "at_bats", [GAME_DATE]
            )

    def test_rewrite_can_read_from_target_table(self, warehouse, tmp_path):
        warehouse.rewrite(warehouse.read("at_bats").filter("at_bat_id > 1"), "at_bats")
        assert values(warehouse.read("at_bats"), "at_bat_id") == [(2,), (3,)]
        assert not [
            path for path in (tmp_path / "_staging").rglob("*") if path.is_file()
        ]

    def test_rewrite_interrupted_during_publish_is_recovered_once(
        self, spark, warehouse
    ):
        with stop_at(ParquetTable, "_publish"), pytest.raises(Stopped):
            warehouse.rewrite(
                warehouse.read("at_bats").filter("at_bat_id > 1"), "at_bats"
            )
        warehouse.write_table(builders.at_bats(spark, []), "at_bats", "replace")

        Warehouse.for_writing(spark, warehouse.root).write_table(
            builders.at_bats(spark, [{"at_bat_id": 9}]), "at_bats"
        )
        assert values(
            Warehouse.for_writing(spark, warehouse.root).read("at_bats"), "at_bat_id"
        ) == [(2,), (3,), (9,)]

    def test_rewrite_interrupted_during_staging_leaves_table_unchanged(
        self, spark, warehouse
    ):
        with stop_at(ParquetTable, "write", afterwards=True), pytest.raises(Stopped):
            warehouse.rewrite(warehouse.read("at_bats").limit(1), "at_bats")
        assert Warehouse.for_writing(spark, warehouse.root).count(["at_bats"]) == {
            "at_bats": 3
        }


def test_catalog_tables_start_empty_and_have_defaults(spark, tmp_path):
    catalog = CatalogDatabase(spark, "defaults_test", str(tmp_path))
    game_df = create_local_df(
        spark, [(GAME_DATE, 7)], {"game_date": "date", "game_id": "bigint"}
    )
    for _ in range(2):
        catalog.create_tables()
        catalog.insert(game_df.drop("game_date"), "lineups")
        catalog.insert(game_df, "at_bats")
        catalog.insert(game_df, "pitches")
    assert all(
        catalog.read(name).dtypes == list(table.columns.items())
        for name, table in TABLES.items()
    )
    assert values(catalog.read("lineups"), "game_id", "is_starter") == [(7, True)]
    assert values(
        catalog.read("at_bats"), "game_date", "is_hit", "runs_scored", "result"
    ) == [(GAME_DATE, False, 0, None)]
    assert values(catalog.read("pitches"), "game_date", "runner_on_3b") == [
        (GAME_DATE, False)
    ]
