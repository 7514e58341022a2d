"""Dirty and empty variants of the sample tables that preserve only the guaranteed key constraints."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns per table. In every table except the feed, the first column is also unique.
_NON_NULL_COLUMNS = {
    "pitch_feed": {"revision", "landed_at"},
    "feed_files": {"file_id", "file_name", "landed_at"},
    "pitches": {"pitch_id", "game_id", "batter_id", "pitcher_id"},
    "at_bats": {
        "at_bat_id",
        "game_id",
        "at_bat_number",
        "batter_id",
        "pitcher_id",
        "is_hit",
    },
    "teams": {"team_id", "team_name", "abbreviation", "season_year"},
    "players": {"player_id"},
    "games": {"game_id", "game_date", "season_year"},
    "lineups": {"lineup_id"},
    **{
        f"{name}_records": {"record_no"}
        for name in ("team", "player", "game", "lineup")
    },
}

# Synthetic malformed and edge-case values.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "Top\u00a0",
    "top ",
    "SINGLE",
    "ff",
    "\U0001f600" * 6,
    "1e1",
    "-.5",
    "2.5",
    "1e9",
    "٣",
]
_EDGE_CASE_VALUES = {
    "string": _EDGE_CASE_STRINGS,
    "int32": [-1, 0, 3, 10, 1000],
    "int64": [-1, 0, 3, 10, 1000],
    "double": [float("nan"), float("inf"), -0.0, 0.0],
    "bool": [True, False],
    "date32[day]": [date(2023, 6, 30), date(2024, 2, 29)],
}
_EDGE_CASE_DECIMALS = [
    Decimal(text) for text in ("-0.5", "0", "0.5", "999.99", "-999.99")
]
_HOT_KEY_COLUMNS = (
    "batter",
    "pitcher",
    "batter_id",
    "pitcher_id",
    "player_id",
    "team_id",
)


def _inject_dirty_data(table_name: str, table: pa.Table) -> pa.Table:
    rng = random.Random(table_name)
    primary_key = None if table_name == "pitch_feed" else table.column_names[0]
    rows = table.to_pylist()
    rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 4 + 10)]
    corruption_rate = 0.02 if len(rows) > 1000 else 0.06
    for row in rows[1:]:
        for field in table.schema:
            edge_cases = (
                _EDGE_CASE_DECIMALS
                if pa.types.is_decimal(field.type)
                else _EDGE_CASE_VALUES.get(str(field.type))
            )
            if field.name == primary_key:
                continue
            if field.name in _HOT_KEY_COLUMNS and rng.random() < 1 / 3:
                row[field.name] = rows[0][field.name]
            elif (
                field.name not in _NON_NULL_COLUMNS[table_name]
                and rng.random() < corruption_rate
            ):
                row[field.name] = None
            elif edge_cases and rng.random() < corruption_rate / 2:
                row[field.name] = rng.choice(edge_cases)
    rows += [dict(rows[0]) for _ in range(len(rows) // 2)]
    if primary_key:
        max_id = max(table[primary_key].to_pylist())
        for new_id, row in enumerate(rows[len(table) :], max_id + 1):
            row[primary_key] = new_id
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Write shuffled tables with nulls, edge-case values and hot keys; a third of the rows duplicate a single row."""
    for name in _NON_NULL_COLUMNS:
        pq.write_table(
            _inject_dirty_data(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in _NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
