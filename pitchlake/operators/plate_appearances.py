"""Aggregate pitches into plate appearances and deduplicate games that were loaded more than once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr

from pitchlake.functions.expressions import (
    to_sql_list,
    alias_expressions,
    pack_struct,
    translate,
)
from pitchlake.operators.cleaning import clean_pitches
from pitchlake.operators.relational import filter_valid_rows, get_latest_per_key
from pitchlake.operators.sequences import (
    transform_latest_in_order,
    previous_row,
    add_running_values,
)
from pitchlake.operators.skew import HotKeys, find_long_sequences, look_up
from pitchlake.schemas import AT_BAT_KEY, AT_BATS, PITCHES
from pitchlake.vocabulary import EVENT_RESULTS, HITS, OTHER_RESULT

# Columns that a plate appearance inherits from its pitches.
INHERITED_COLUMNS = [
    name
    for name in AT_BATS.values
    if name in PITCHES.columns and name not in AT_BAT_KEY
]

_NULL_PITCH_SORT_KEY = 2**31
_SCORE_COLUMNS = ("away_score", "home_score")
_RESULTS_WITHOUT_RBI = ("gdp", OTHER_RESULT)


def last_non_null_entry(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate to a struct of the sort keys and the column's last non-null value. Later entries compare greater."""
    return expr(
        f"max(if({column} IS NULL, NULL, struct({', '.join(order_by)}, {column})))"
    )


def last_non_null_value(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate to the column's last non-null value by ``order_by``, breaking ties by the greater value."""
    return last_non_null_entry(column, order_by)[column].alias(column)


def aggregate_last_non_null(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, taking the last non-null value of each column independently."""
    return (
        filter_valid_rows(df, not_null=keys)
        .groupBy(*keys)
        .agg(*(last_non_null_value(name, order_by) for name in columns))
    )


def get_pitch_order_columns(pitches: DataFrame) -> list[str]:
    """Return the sort keys within a plate appearance: pitch number (nulls last), then revision if present."""
    pitch_number_key = f"coalesce(pitch_number, {_NULL_PITCH_SORT_KEY}) AS place"
    return (
        [pitch_number_key, "revision"]
        if "revision" in pitches.columns
        else [pitch_number_key]
    )


def roll_up_pitches(pitches: DataFrame, keys: Sequence[str] = AT_BAT_KEY) -> DataFrame:
    """Return one row per plate appearance, with the situation and event as of its last pitch."""
    inherited_columns = [
        name
        for name in INHERITED_COLUMNS
        if name in pitches.columns and name not in keys
    ]
    return aggregate_last_non_null(
        pitches, keys, get_pitch_order_columns(pitches), inherited_columns
    )


def classify_result(at_bats: DataFrame) -> DataFrame:
    """Add ``result`` and ``is_hit`` from the raw event in ``hit_type``, if that column exists."""
    if "hit_type" not in at_bats.columns:
        return at_bats
    classified = at_bats.withColumn(
        "result", translate("hit_type", EVENT_RESULTS, OTHER_RESULT)
    )
    return classified.withColumn("is_hit", expr(f"result IN {to_sql_list(HITS)}"))


def derive_at_bats(pitches: DataFrame, keys: Sequence[str] = AT_BAT_KEY) -> DataFrame:
    """Roll cleaned pitches up to classified plate appearances, one per value of ``keys``.

    The feed has no RBI data, so ``runs_scored`` and ``is_rbi`` are set to their defaults;
    ``derive_runs_scored`` computes them from the scores.
    """
    at_bats = classify_result(roll_up_pitches(pitches, keys))
    cast_exprs = (
        f"CAST({name} AS {AT_BATS.columns[name]}) AS {name}" for name in at_bats.columns
    )
    return at_bats.selectExpr(*cast_exprs, "0L AS runs_scored", "false AS is_rbi")


def derive_at_bats_from_feed(raw_feed: DataFrame) -> DataFrame:
    """Clean and roll up raw feed rows, using the latest revision when versions of a pitch conflict."""
    return derive_at_bats(clean_pitches(raw_feed, keep=["revision"]))


def find_oversized_games(at_bats: DataFrame) -> HotKeys:
    """Find any game ids with too many plays to sort in a single task."""
    return find_long_sequences(at_bats, ["game_id"], "at_bat_number")


def add_next_play(
    plays: DataFrame, columns: Sequence[str], hot_games: HotKeys
) -> DataFrame:
    """Add the ``columns`` of the game's next play as the struct ``next_play``, which is null for the last play."""
    reverse_order = [desc("at_bat_number")]
    return add_running_values(
        plays,
        ["game_id"],
        reverse_order,
        {"next_play": previous_row(*columns)},
        hot_games,
    )


def _add_runs_from_next_play(plays: DataFrame) -> DataFrame:
    runs_expr = """CASE half_inning WHEN 'top' THEN next_play.away_score - away_score
                               WHEN 'bot' THEN next_play.home_score - home_score END"""
    return (
        plays.withColumn("runs_scored", expr(runs_expr))
        .withColumn(
            "is_rbi",
            expr(
                f"(runs_scored > 0 AND result NOT IN {to_sql_list(_RESULTS_WITHOUT_RBI)}) IS TRUE"
            ),
        )
        .drop("next_play")
    )


def derive_runs_scored(at_bats: DataFrame) -> DataFrame:
    """Set ``runs_scored`` to the change in the batting team's score between this plate appearance and the next.

    It is null for a game's last plate appearance. Runs count as RBIs unless they scored on a double play or an
    unclassified event. Expects one row per plate appearance.
    """
    return _add_runs_from_next_play(
        add_next_play(at_bats, _SCORE_COLUMNS, find_oversized_games(at_bats))
    )


def deduplicate_at_bats(at_bats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and ``columns`` of the most recently loaded row for each plate appearance."""
    return get_latest_per_key(at_bats, AT_BAT_KEY, AT_BATS.key, columns)


def transform_per_game(
    at_bats: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    backwards: bool = True,
) -> DataFrame:
    """Deduplicate as in ``deduplicate_at_bats`` and apply ``transform`` within each game, in one shuffle."""
    return transform_latest_in_order(
        at_bats,
        ["game_id"],
        "at_bat_number",
        AT_BATS.key,
        columns,
        transform,
        backwards,
    )


def find_games_without_runs(at_bats: DataFrame) -> DataFrame:
    """Return the ids of games with no runs recorded on any play, which is the state of a newly loaded game."""
    scoring_counts = at_bats.groupBy("game_id").agg(
        *alias_expressions(scoring="count_if(runs_scored != 0)")
    )
    return scoring_counts.filter("scoring = 0").select("game_id")


def compute_run_corrections(at_bats: DataFrame, games: DataFrame) -> DataFrame:
    """Return corrected versions of the stored rows whose runs or RBI flag differ from ``derive_runs_scored``.

    Expects whole games. A game's last play is compared with the final score in ``games``. Runs are null when
    they cannot be determined, such as when the final score is missing or the score decreases.
    """
    final_scores = games.select("game_id", pack_struct(_SCORE_COLUMNS).alias("final"))

    def derive_runs(plays: DataFrame, hot_games: HotKeys) -> DataFrame:
        with_next_play = add_next_play(plays, _SCORE_COLUMNS, hot_games)
        with_next_play = look_up(
            with_next_play,
            final_scores,
            ["game_id"],
            spread_by="at_bat_number",
            hot=hot_games,
        )
        return _add_runs_from_next_play(
            with_next_play.withColumn("next_play", coalesce("next_play", "final"))
        )

    derived = transform_per_game(
        at_bats, ["half_inning", *_SCORE_COLUMNS, "result"], derive_runs
    )
    expected_runs = derived.selectExpr(
        *AT_BAT_KEY,
        "if(runs_scored >= 0, runs_scored, NULL) AS _runs",
        "is_rbi AS _rbi",
    )
    return (
        look_up(at_bats, expected_runs, AT_BAT_KEY, spread_by=AT_BATS.key)
        .filter("NOT (runs_scored <=> _runs AND is_rbi <=> _rbi)")
        .withColumns({"runs_scored": col("_runs"), "is_rbi": col("_rbi")})
        .selectExpr(*at_bats.columns)
    )
