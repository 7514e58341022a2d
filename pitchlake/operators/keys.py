"""Surrogate key generation without a central sequence."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from pitchlake.operators.relational import union_by_name, union_with_source_label
from pitchlake.operators.sequences import add_row_numbers
from pitchlake.schemas import PITCH_KEY, TABLES

AT_BATS_PER_GAME = 1_000
PITCHES_PER_AT_BAT = 100
# Roughly the largest game id whose derived pitch ids still fit in a bigint.
MAX_GAME_ID = 90_000_000_000_000

_IDS_PER_TASK = 2**33


def _build_child_id(parent_id: Column, position_col: str, capacity: int) -> Column:
    return when(
        col(position_col).between(0, capacity - 1),
        parent_id * capacity + col(position_col),
    )


def assign_keys(df: DataFrame) -> DataFrame:
    """Derive ``at_bat_id``, and ``pitch_id`` for pitches, from the natural key so that ids are stable across reruns.

    To avoid collisions, an id is null if any key component is out of range.
    """
    game_id = when(col("game_id").between(0, MAX_GAME_ID), col("game_id"))
    keyed_df = df.withColumn(
        "at_bat_id", _build_child_id(game_id, "at_bat_number", AT_BATS_PER_GAME)
    )
    if "pitch_number" not in df.columns:
        return keyed_df
    return keyed_df.withColumn(
        "pitch_id",
        _build_child_id(col("at_bat_id"), "pitch_number", PITCHES_PER_AT_BAT),
    )


def assign_pitch_keys(pitches: DataFrame) -> DataFrame:
    """Return the deterministic ids and the feed row count of each distinct pitch."""
    feed_row_counts = pitches.groupBy(*PITCH_KEY).agg(count("*").alias("feed_rows"))
    return assign_keys(feed_row_counts).select(
        *PITCH_KEY, "at_bat_id", "pitch_id", "feed_rows"
    )


def get_next_available_id(df: DataFrame, key_col: str, min_id: int = 1) -> int:
    """Return the smallest id that is at least ``min_id`` and greater than every value in ``key_col``."""
    max_id = df.filter(col(key_col) >= min_id).agg(F.max(key_col)).first()[0]
    return min_id if max_id is None else max_id + 1


def allocate_id_ranges(start_id: int, num_writers: int) -> list[int]:
    """Return one start id per writer for ``fill_missing_ids``, so concurrent writers to a table do not collide.

    The id range that Spark reserves per task is split evenly: about a billion ids each for eight writers.
    """
    return [
        start_id + writer_index * (_IDS_PER_TASK // num_writers)
        for writer_index in range(num_writers)
    ]


def fill_missing_ids(df: DataFrame, key_col: str, start_id: int) -> DataFrame:
    """Fill nulls in ``key_col`` with unique ids starting at ``start_id``, with gaps between partitions.

    Apply this after the last shuffle before a write. Each task then assigns ids only to the rows it
    writes, so a retried task cannot collide with a completed one.
    """
    return df.withColumn(
        key_col, coalesce(key_col, monotonically_increasing_id() + start_id)
    )


def assign_serial_ids(
    incoming_tables: Mapping[str, DataFrame], existing_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Assign consecutive ids to records with a null key, in arrival order, starting above the highest key in use.

    Both arguments map table names to DataFrames. Non-null keys are preserved.
    """

    def union_keys(tables: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
        return union_with_source_label(
            {
                name: df.select(*extra_cols, col(TABLES[name].key).alias("key_value"))
                for name, df in tables.items()
            }
        )

    incoming_keys = union_keys(incoming_tables, "record_no")
    # One row per table, so it is small enough to broadcast.
    max_keys = (
        union_by_name([incoming_keys, union_keys(existing_tables)])
        .groupBy("table_name")
        .agg(coalesce(F.max("key_value"), lit(0)).alias("highest"))
    )
    generated_keys = (
        add_row_numbers(
            incoming_keys.filter(isnull("key_value")),
            ["table_name"],
            ["record_no"],
            "position",
        )
        .join(broadcast(max_keys), "table_name")
        .select(
            "table_name",
            "record_no",
            (col("highest") + col("position")).alias("key_value"),
        )
    )
    provided_keys = incoming_keys.filter(isnotnull("key_value"))
    return union_by_name(
        [
            provided_keys.withColumn("assigned", lit(False)),
            generated_keys.withColumn("assigned", lit(True)),
        ]
    )
