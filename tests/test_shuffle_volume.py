"""Incremental updates must not shuffle the entire table, even with too many keys to broadcast."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pitchlake.operators import skew
from pitchlake.session import small_splits
from pitchlake.sources.warehouse import Warehouse
from tests import builders
from tests.builders import GAME_DATE, session_settings, values
from tests.shuffles import LARGE_DATA_CONFIG

PLAYS = [
    {"game_id": i // 10, "at_bat_number": i % 10, "pitch_number": 1}
    for i in range(1000)
]


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize(
    "most_words", [1, 2**20], ids=["overfull_filter", "roomy_filter"]
)
def test_large_key_set_filters_rows_exactly(spark, most_words):
    df = builders.table(
        spark,
        {"key": "bigint"},
        ({"key": key} for key in [*range(900), 0, 1, 2**40, None]),
    )
    keys_df = builders.table(
        spark, {"key": "int"}, ({"key": key} for key in [*range(0, 900, 3), None])
    )
    with session_settings(spark, LARGE_DATA_CONFIG), patch.object(
        skew, "_MOST_WORDS", most_words
    ):
        key_set = skew.KeySet.of(keys_df, ["key"])
        matched, unmatched = (
            [key for (key,) in values(filter_fn(df))]
            for filter_fn in (key_set.members, key_set.others)
        )
    assert matched == [0, *range(0, 900, 3)]
    assert unmatched == [1, *(key for key in range(900) if key % 3), 2**40, None]


def test_unclustered_rows_are_repartitioned_by_date(spark, tmp_path, target):
    at_bats_df = builders.at_bats(
        spark, ({"game_date": GAME_DATE + timedelta(i % 3)} for i in range(300))
    )
    table = target.table("at_bats")
    assert (
        table.write(table.regroup_if_scattered(at_bats_df.repartition(8, "at_bat_id")))
        == 300
    )
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 3


def test_small_splits_preserves_session_config(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    with small_splits(spark):
        assert spark.conf.get(config_key) == "8m"
    assert spark.conf.get(config_key, None) is None
    with session_settings(spark, {config_key: "1g"}), small_splits(spark):
        assert spark.conf.get(config_key) == "1g"
