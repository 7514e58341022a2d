"""Tests for loading feeds with varying file counts, schemas and formats. All test data is synthetic."""

import csv
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchlake.jobs import downloads
from pitchlake.schemas import FEED_FILE_COLUMNS
from pitchlake.sources.feed import feed_path, read_raw_csv, scan_pitch_feed
from pitchlake.sources.warehouse import Warehouse
from tests import builders
from tests.builders import GAME_DATE, values, write_parquet_file

NEXT_DAY = GAME_DATE + timedelta(1)
HEADER = "game_pk,batter,pitcher,at_bat_number,pitch_number,game_date"


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def test_min_int_value_is_not_treated_as_missing_column(spark, landing):
    write_parquet_file(
        builders.feed(spark, [{"at_bat_number": -(2**31), "batter": None}]),
        landing / "[a].parquet",
    )
    assert scan_pitch_feed(spark, str(landing)).count() == 1


def test_each_csv_file_is_parsed_with_its_own_header(spark, landing):
    (landing / "a [1].csv").write_text(
        f'\ufeff{HEADER},des,des\r\n1,2,3,4,5,{GAME_DATE},"",second\r\n'
    )
    (landing / "b%20.csv").write_text(
        'des,wind,pitch_number,at_bat_number,pitcher,batter,game_pk\n"x\n""y""",9,1,2,3,4,5'
    )
    (landing / "nothing.csv").write_text("")
    feed = scan_pitch_feed(spark, str(landing), fmt="csv", all_columns=True)
    actual = values(feed, "game_pk", "batter", "game_date", "des", "wind", "revision")
    assert actual == [(1, 2, GAME_DATE, "", None, 1), (5, 4, None, 'x\n"y"', "9", 1)]


def make_feed_files(spark, files: list[tuple[str, str]]):
    """Build a DataFrame of feed files from (name, body) pairs, with `landed_at` increasing in list order."""
    rows = (
        {
            "file_id": -hour,
            "file_name": name,
            "landed_at": datetime(2023, 8, 2, hour, tzinfo=UTC),
            "body": body,
        }
        for hour, (name, body) in enumerate(files)
    )
    return builders.table(spark, FEED_FILE_COLUMNS, rows)


def test_publish_downloads_is_idempotent(spark, tmp_path, target):
    def to_csv(event: str, at_bat_numbers: range) -> str:
        return "\n".join(
            [
                f"{HEADER},events",
                *(
                    f"9,10,20,{number},1,{NEXT_DAY},{event}"
                    for number in at_bat_numbers
                ),
            ]
        )

    history = Warehouse(spark, str(tmp_path / "history"))
    history.write_table(builders.at_bats(spark, [{}] * 15), "at_bats")
    history.write_table(builders.pitches(spark, [{}]), "pitches")
    files = [
        ("a", to_csv("walk", range(9))),
        ("a", to_csv("single", range(4))),
        ("a", "error"),
        ("b", to_csv("", range(3, 5))),
    ]
    for _ in range(2):
        report = downloads.publish_downloads(
            make_feed_files(spark, files), history.root, target.root
        )
        assert values(
            report["batting_performance"], "plate_appearances", "hits", "walks"
        ) == [(20, 4, 0)]
        assert target.count(["pitches", "at_bats"]) == {"pitches": 7, "at_bats": 20}
    assert values(
        spark.read.parquet(f"{target.root}/skipped_files.parquet"), "status"
    ) == [("empty",), ("superseded",)]


def test_downloads_backup_preserves_arbitrary_column_names_and_values(spark, target):
    files = [
        ("a", 'game_pk,Zone,zone,"a.`b, ""c""",,zone\n1, x ,"\\""",NaN,,2\ncut'),
        ("b", 'game_pk\n""'),
        ("c", "x\n1"),
    ]
    backup_dir = Path(
        downloads.back_up_downloads(make_feed_files(spark, files), target.root)
    )
    rows = [
        row
        for file in backup_dir.glob("part-*")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    expected = {"game_pk": "1", "Zone": " x ", "zone": '\\"', 'a.`b, "c"': "NaN"}
    assert sorted(rows, key=lambda row: row["game_pk"]) == [
        dict.fromkeys(expected, ""),
        expected,
    ]
