"""Builders for small test DataFrames: each row starts from valid defaults and overrides selected columns."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.relational import create_local_df
from pitchlake.schemas import AT_BATS, FEED_COLUMNS, PITCHES, RUNNER_FLAGS, TABLES

GAME_DATE = date(2023, 8, 1)

_SITUATION_DEFAULTS = {
    "game_id": 1,
    "batter_id": 10,
    "pitcher_id": 20,
    "inning": 1,
    "half_inning": "top",
    "outs_before": 0,
    **dict.fromkeys(RUNNER_FLAGS, False),
    "home_score": 0,
    "away_score": 0,
    "game_date": GAME_DATE,
}
_FEED_ROW_DEFAULTS = {
    "game_pk": 1,
    "game_date": GAME_DATE,
    "at_bat_number": 1,
    "pitch_number": "1",
    "batter": 10,
    "pitcher": 20,
    "revision": 1,
    "landed_at": datetime(2023, 8, 2, 6, tzinfo=UTC),
}


def table(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from row mappings, filling missing columns with null."""

    def coerce_value(value: object, data_type: str) -> object:
        return (
            Decimal(str(value))
            if value is not None and data_type.startswith("decimal")
            else value
        )

    data = [
        [coerce_value(row.get(name), data_type) for name, data_type in columns.items()]
        for row in rows
    ]
    return create_local_df(spark, data, columns)


def at_bats(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    def apply_defaults(row_number: int, row: Mapping) -> dict:
        is_hit = row.get("result") in ("single", "double", "triple", "home_run")
        row_defaults = {
            "at_bat_id": row_number,
            "at_bat_number": row_number,
            "result": "field_out",
            "is_hit": is_hit,
        }
        return {
            **_SITUATION_DEFAULTS,
            **row_defaults,
            "runs_scored": 0,
            "is_rbi": False,
            **row,
        }

    return table(
        spark,
        AT_BATS.columns,
        (apply_defaults(row_number, row) for row_number, row in enumerate(rows, 1)),
    )


def pitches(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    numbered_rows = (
        {
            **_SITUATION_DEFAULTS,
            "pitch_id": row_number,
            "at_bat_number": 1,
            "pitch_number": row_number,
            "pitch_type": "FF",
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    )
    return table(spark, PITCHES.columns, numbered_rows)


def feed(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, FEED_COLUMNS, ({**_FEED_ROW_DEFAULTS, **row} for row in rows))


def records(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    numbered_rows = (
        {"record_no": row_number, **row} for row_number, row in enumerate(rows, 1)
    )
    return table(spark, {"record_no": "bigint", **TABLES[name].columns}, numbered_rows)


def make_results(**counts: int) -> list[dict]:
    """Return the given number of plate appearance rows for each result."""
    return [
        {"result": result} for result, count in counts.items() for _ in range(count)
    ]


def make_runner_flags(base_state: str) -> dict:
    """Return the runner flags for a base state such as ``1_3``."""
    return {flag: base != "_" for flag, base in zip(RUNNER_FLAGS, base_state)}


def write_parquet_file(rows: DataFrame, path: Path) -> str:
    """Write a DataFrame to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.toArrow(), path)
    return str(path)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so use only keys the test session does not set."""
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
