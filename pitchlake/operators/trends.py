"""Batter performance over time: game logs, rolling rates and streaks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.outcomes import IS_FREE_PASS, total_bases
from pitchlake.functions.ratios import ratio, ratio_sum
from pitchlake.operators.relational import filter_valid_rows
from pitchlake.operators.sequences import (
    find_consecutive_runs,
    running_count,
    add_trailing_sums,
    add_running_values,
)
from pitchlake.operators.skew import find_hot_keys
from pitchlake.session import materialize

ROLLING_WINDOW_GAMES = 15
HOT_AVERAGE = 0.300
COLD_AVERAGE = 0.200

# The game id is the tiebreaker for games on the same date.
GAME_ORDER = ("game_date", "game_id")

# Maps the suffix of each rolling sum column to the game log column it sums.
_ROLLING_MEASURES = dict(
    pa="pa",
    hits="hits",
    hr="home_runs",
    walks="walks",
    k="strikeouts",
    total_bases="total_bases",
)


def game_batting_lines(at_bats: DataFrame) -> DataFrame:
    """Build the game log: one row per batter and game, excluding null dates. ``walks`` includes hit-by-pitch."""
    counts = alias_expressions(
        pa="count(*)",
        hits="count_if(is_hit)",
        home_runs="count_if(result = 'home_run')",
        walks=f"count_if({IS_FREE_PASS})",
        strikeouts="count_if(result = 'strikeout')",
    )
    return (
        filter_valid_rows(at_bats, not_null=["game_date"])
        .groupBy("batter_id", "game_id", "game_date")
        .agg(*counts, F.sum(total_bases()).alias("total_bases"))
        .withColumn("game_avg", ratio("hits", "pa - walks"))
    )


def transform_game_logs(
    at_bats: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    in_batter_order: bool = False,
) -> DataFrame:
    """Add ``game_seq``, each batter's 1-based game number across seasons, to the game log and apply ``transform``.

    If ``in_batter_order`` is set, the result is sorted by batter and ``game_seq``.
    """
    lines = game_batting_lines(at_bats)
    hot_keys = find_hot_keys(at_bats, ["batter_id"])
    if hot_keys:
        # Hot and non-hot keys are processed in separate branches, so materialize to scan the table only once.
        lines = materialize(lines)
        hot_keys = find_hot_keys(lines, ["batter_id"])
    if in_batter_order and not hot_keys:
        # Range partition by batter so that the final sort needs no additional shuffle.
        lines = lines.repartitionByRange("batter_id")
    result = add_running_values(
        lines,
        ["batter_id"],
        GAME_ORDER,
        {"game_seq": running_count()},
        hot_keys,
        then=transform,
    )
    if not in_batter_order:
        return result
    # A sort that needs a shuffle samples its input first, so materialize to avoid evaluating the windows twice.
    return (materialize(result) if hot_keys else result).orderBy(
        "batter_id", "game_seq"
    )


def rolling_sums(lines: DataFrame, games: int = ROLLING_WINDOW_GAMES) -> DataFrame:
    """Add sums over each batter's last ``games`` games, such as ``rolling_15g_hr``. Requires ``game_seq``."""
    sums = {
        f"rolling_{games}g_{suffix}": measure
        for suffix, measure in _ROLLING_MEASURES.items()
    }
    return add_trailing_sums(lines, ["batter_id"], "game_seq", games, sums)


def filter_full_windows(
    rolling_df: DataFrame, games: int = ROLLING_WINDOW_GAMES
) -> DataFrame:
    """Drop each batter's earliest rows, whose windows cover fewer than ``games`` games."""
    return rolling_df.filter(col("game_seq") >= games)


def add_rolling_rates(
    rolling_df: DataFrame, games: int = ROLLING_WINDOW_GAMES
) -> DataFrame:
    """Add batting average, on-base rate, slugging, OPS and strikeout rate computed from the rolling sums."""
    pa, hits, _, walks, strikeouts, bases = (
        f"rolling_{games}g_{suffix}" for suffix in _ROLLING_MEASURES
    )
    at_bats = f"{pa} - {walks}"
    on_base = (f"{hits} + {walks}", pa)
    slugging = (bases, at_bats)
    return rolling_df.withColumns(
        {
            "rolling_avg": ratio(hits, at_bats),
            "rolling_obp": ratio(*on_base),
            "rolling_slg": ratio(*slugging),
            "rolling_ops": ratio_sum(on_base, slugging),
            "rolling_k_rate": ratio(strikeouts, pa),
        }
    )


def compute_rolling_stats(
    lines: DataFrame, games: int = ROLLING_WINDOW_GAMES
) -> DataFrame:
    """Return the game log rows that have a full window, with rolling sums and rates. Requires ``game_seq``."""
    return add_rolling_rates(
        filter_full_windows(rolling_sums(lines, games), games), games
    )


def rolling_trends(at_bats: DataFrame, games: int = ROLLING_WINDOW_GAMES) -> DataFrame:
    """Build the trend report: one row per batter and game, with rates over the last ``games`` games."""
    return transform_game_logs(
        at_bats, lambda lines: compute_rolling_stats(lines, games), in_batter_order=True
    ).selectExpr(
        "batter_id",
        "game_date",
        "game_seq",
        "pa",
        "hits",
        "game_avg",
        "rolling_avg",
        "rolling_obp",
        "rolling_slg",
        "rolling_ops",
        "rolling_k_rate",
        f"rolling_{games}g_hr",
    )


def streak_label(hot: float = HOT_AVERAGE, cold: float = COLD_AVERAGE) -> Column:
    """Label ``rolling_avg`` as ``hot`` or ``cold``, or null if it is between the two thresholds."""
    average = col("rolling_avg")
    return when(average >= hot, "hot").when(average <= cold, "cold")


def detect_streaks(
    at_bats: DataFrame,
    games: int = ROLLING_WINDOW_GAMES,
    hot: float = HOT_AVERAGE,
    cold: float = COLD_AVERAGE,
) -> DataFrame:
    """Return one row per streak of consecutive games in which a batter's rolling average stayed hot or cold."""

    def find_streaks(lines: DataFrame) -> DataFrame:
        labelled_df = (
            compute_rolling_stats(lines, games)
            .withColumn("label", streak_label(hot, cold))
            .filter("label IS NOT NULL")
        )
        return find_consecutive_runs(
            labelled_df,
            ["batter_id", "label"],
            "game_seq",
            ["game_date", "rolling_avg"],
        )

    return transform_game_logs(at_bats, find_streaks).selectExpr(
        "batter_id",
        "min_game_seq AS first_game_seq",
        "label",
        "min_game_date AS first_date",
        "max_game_date AS last_date",
        "length AS games",
        "if(label = 'hot', max_rolling_avg, min_rolling_avg) AS extreme_avg",
    )


def hitting_streaks(at_bats: DataFrame) -> DataFrame:
    """Return each batter's longest hitting streak (the earliest on ties) and current hitting streak."""
    streak_sort_key = "if(with_hit, struct(length, -min_game_seq), NULL)"
    streak_aggs = alias_expressions(
        games="sum(length)",
        longest_streak="max(if(with_hit, length, 0))",
        longest_from=f"max_by(min_game_date, {streak_sort_key})",
        longest_to=f"max_by(max_game_date, {streak_sort_key})",
        current_streak="max_by(if(with_hit, length, 0), max_game_seq)",
    )

    def summarize_streaks(lines: DataFrame) -> DataFrame:
        flagged_df = lines.selectExpr("*", "hits > 0 AS with_hit")
        streaks_df = find_consecutive_runs(
            flagged_df, ["batter_id", "with_hit"], "game_seq", ["game_date"]
        )
        return streaks_df.groupBy("batter_id").agg(*streak_aggs)

    return transform_game_logs(at_bats, summarize_streaks)
