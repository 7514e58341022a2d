"""Tests that skew-aware operators match unsalted results and distribute hot keys across partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from pitchlake.operators import pitching, runs, sequences, skew
from pitchlake.operators.relational import create_local_df
from pitchlake.sources.warehouse import scan_table
from tests.builders import session_settings, values

NO_COALESCE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONFIG):
        yield


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    """Return skewed (key, time, amount) rows, where key 0 and the null key each account for about a third."""
    rng = random.Random(0)
    times = rng.sample(range(-(10**12), 10**12), 900)
    return [
        (rng.choice([0, None, rng.randrange(1, 80)]), time, rng.randrange(5))
        for time in times
    ]


@pytest.fixture
def rows(spark, history):
    return create_local_df(
        spark, history, {"key": "int", "time": "bigint", "amount": "int"}
    )


def group_history_by_key(history) -> list[list[tuple]]:
    keys = {row[0] for row in history}
    return [
        sorted((row for row in history if row[0] == key), key=lambda row: row[1])
        for key in keys
    ]


def test_row_numbers_and_trailing_sums(rows, history, either_key_size):
    numbered_df = sequences.add_row_numbers(rows, ["key"], ["time"], "position")
    result_df = sequences.add_trailing_sums(
        numbered_df, ["key"], "position", 4, {"recent": "amount"}
    )
    assert values(result_df, "time", "position", "recent") == sorted(
        (row[1], position, sum(window_row[2] for window_row in group[:position][-4:]))
        for group in group_history_by_key(history)
        for position, row in enumerate(group, 1)
    )


def test_running_values(rows, history, either_key_size):
    aggregations = {
        "total": sequences.running_sum("amount"),
        "opening": sequences.first_row("time"),
        "earlier": sequences.previous_row("time"),
    }
    result_df = sequences.add_running_values(
        rows, ["key"], [desc("time")], aggregations
    )
    assert values(result_df, "time", "total", "opening.time", "earlier.time") == sorted(
        (
            row[1],
            sum(window_row[2] for window_row in group[index:]),
            group[-1][1],
            next_row and next_row[1],
        )
        for group in group_history_by_key(history)
        for index, (row, next_row) in enumerate(zip(group, [*group[1:], None]))
    )


@pytest.mark.parametrize(
    "report",
    [
        runs.base_out_transitions,
        pitching.times_through_order,
        pitching.count_splits,
        pitching.pitch_sequence_pairs,
    ],
    ids=lambda report: report.__name__,
)
def test_skew_handling_preserves_results_when_all_rows_share_game_id(
    spark, small_dir, report
):
    single_game_cols = {"game_id": lit(1).cast("bigint")}
    if report in (pitching.count_splits, pitching.pitch_sequence_pairs):
        single_at_bat_cols = {
            "at_bat_number": lit(1),
            "pitch_number": col("pitch_id").cast("int"),
        }
        skewed_df = scan_table(spark, small_dir, "pitches").withColumns(
            {**single_game_cols, **single_at_bat_cols}
        )
    else:
        skewed_df = scan_table(spark, small_dir, "at_bats").withColumns(
            {**single_game_cols, "at_bat_number": col("at_bat_id")}
        )
    expected = values(report(skewed_df))
    with session_settings(spark, {skew.HOT_KEY_SETTING: 100}):
        assert values(report(skewed_df)) == expected


def test_consecutive_runs_are_merged_across_blocks(rows, history, either_key_size):
    positive_df = sequences.add_row_numbers(rows, ["key"], ["time"], "position").where(
        col("amount") > 0
    )
    result_df = sequences.find_consecutive_runs(
        positive_df, ["key"], "position", ["time"]
    )
    expected_runs = [
        list(run)
        for group in group_history_by_key(history)
        for is_positive, run in groupby(group, lambda row: row[2] > 0)
        if is_positive
    ]
    assert max(map(len, expected_runs)) > 14
    assert values(result_df, "min_time", "max_time", "length") == sorted(
        (run[0][1], run[-1][1], len(run)) for run in expected_runs
    )


def test_many_hot_keys_are_all_salted(spark):
    df = spark.range(300 * 30).withColumn("key", floor(col("id") / 30))
    with session_settings(spark, {skew.HOT_KEY_SETTING: 20}):
        salted_df = skew.find_hot_keys(df, ["key"]).salt(df, "id")
        assert (
            salted_df.groupBy("key")
            .agg(count_distinct("_salt").alias("salts"))
            .where("salts > 3")
            .count()
            == 300
        )
        numbered_df = sequences.add_row_numbers(df, ["key"], ["id"], "position")
        joined_df = skew.look_up(df, df.groupBy("key").count(), ["key"], "id")
        assert values(numbered_df, "id", "position") == [
            (i, i % 30 + 1) for i in range(df.count())
        ]
        assert values(joined_df, "id", "count") == [(i, 30) for i in range(df.count())]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_look_up_matches_standard_join(spark, rows, how, either_key_size):
    lookup_rows = [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (999, "e")]
    lookup_df = create_local_df(spark, lookup_rows, {"key": "int", "entry": "string"})
    assert values(skew.look_up(rows, lookup_df, ["key"], "time", how)) == values(
        rows.join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with session_settings(spark, {skew.HOT_KEY_SETTING: 500}):
        numbered_df = sequences.add_row_numbers(skewed_df, ["key"], ["id"], "position")
        for result_df in (
            skew.look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"], "id"),
            numbered_df,
            sequences.add_trailing_sums(
                numbered_df, ["key"], "position", 15, {"recent": "id"}
            ),
        ):
            partition_ids = (
                result_df.withColumn("task", spark_partition_id())
                .toPandas()
                .query("key == 0")
                .task
            )
            assert (
                len(partition_ids) == 20_000
                and partition_ids.value_counts().max() < 12_000
            )
