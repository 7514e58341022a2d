"""Clean raw feed rows into typed pitches. Every step is a projection or filter, and skips missing columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from pitchlake.functions.text import (
    lower_sql,
    parse_number_sql,
    parse_iso_date,
    strip_sql,
)
from pitchlake.operators.relational import filter_valid_rows
from pitchlake.schemas import FEED_COLUMNS, FEED_IDS, PITCHES, RUNNER_FLAGS
from pitchlake.vocabulary import FEED_TO_PITCH_COLUMNS

# Numeric feed columns that arrive as strings, mapped to their target types.
NUMERIC_TEXT_COLUMNS = {
    source_col: PITCHES.columns[target_col]
    for source_col, target_col in FEED_TO_PITCH_COLUMNS.items()
    if FEED_COLUMNS[source_col] == "string" and PITCHES.columns[target_col] != "string"
}


def _apply_column_expressions(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    return df.withColumns(
        {name: expr(sql) for name, sql in expressions.items() if name in df.columns}
    )


def select_feed_columns(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the known feed columns renamed to the pitch schema."""
    rename_exprs = (
        f"{source_col} AS {target_col}"
        for source_col, target_col in FEED_TO_PITCH_COLUMNS.items()
        if source_col in raw_df.columns
    )
    return raw_df.selectExpr(*keep, *rename_exprs)


def flag_runners(pitches: DataFrame) -> DataFrame:
    """Convert runner ids to boolean flags; the feed marks an empty base with null or NaN."""
    return _apply_column_expressions(
        pitches,
        {name: f"{name} IS NOT NULL AND NOT isnan({name})" for name in RUNNER_FLAGS},
    )


def normalize_half_inning(pitches: DataFrame) -> DataFrame:
    """Lowercase and trim ``half_inning``; the two common values take a fast path that skips the regex."""
    fallback_sql = strip_sql(lower_sql("half_inning"))
    normalized_sql = f"CASE half_inning WHEN 'Top' THEN 'top' WHEN 'Bot' THEN 'bot' ELSE {fallback_sql} END"
    return _apply_column_expressions(pitches, {"half_inning": normalized_sql})


def coerce_numerics(pitches: DataFrame) -> DataFrame:
    """Cast numeric strings to their target types; unparseable or overflowing values become null."""
    target_types = {
        FEED_TO_PITCH_COLUMNS[source_col]: data_type
        for source_col, data_type in NUMERIC_TEXT_COLUMNS.items()
    }
    return _apply_column_expressions(
        pitches,
        {
            name: parse_number_sql(f"string({name})", data_type)
            for name, data_type in target_types.items()
        },
    )


def parse_game_date(pitches: DataFrame) -> DataFrame:
    """Cast ``game_date`` to a date. It determines partitioning, so a non-empty string not in yyyy-MM-dd fails the job."""
    if dict(pitches.dtypes).get("game_date") != "string":
        return _apply_column_expressions(pitches, {"game_date": "date(game_date)"})
    raise_if_malformed = expr(
        "if(game_date != '', raise_error('malformed game_date: ' || game_date), NULL)"
    )
    return pitches.withColumn(
        "game_date", coalesce(parse_iso_date("game_date"), raise_if_malformed)
    )


def drop_missing_ids(pitches: DataFrame) -> DataFrame:
    """Drop rows with a null game, batter or pitcher id."""
    return filter_valid_rows(
        pitches, not_null=[FEED_TO_PITCH_COLUMNS[name] for name in FEED_IDS]
    )


def clean_pitches(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed pitch per feed row with non-null ids. Duplicates are retained; ``keep`` columns pass through."""
    return (
        select_feed_columns(raw_df, keep)
        .transform(drop_missing_ids)
        .transform(flag_runners)
        .transform(normalize_half_inning)
        .transform(coerce_numerics)
        .transform(parse_game_date)
    )
