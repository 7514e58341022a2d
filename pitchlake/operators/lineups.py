"""Batting performance by batting-order slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, rank, struct

from pitchlake.functions.expressions import to_sql_list, alias_expressions, sum_columns
from pitchlake.functions.ratios import rounded_difference
from pitchlake.operators import batting
from pitchlake.operators.relational import filter_valid_rows, filter_min_sample
from pitchlake.vocabulary import BATTING_SLOTS

GAME_BATTER_KEY = ["game_id", "batter_id"]


def _filter_batting_entries(lineups: DataFrame) -> DataFrame:
    return lineups.filter(
        f"batting_order IN {to_sql_list(BATTING_SLOTS)}"
    ).withColumnRenamed("player_id", "batter_id")


def get_batting_slots(lineups: DataFrame) -> DataFrame:
    """Return the lowest ``batting_order`` per game and batter, so that joins on that key do not fan out."""
    return (
        _filter_batting_entries(lineups)
        .groupBy(*GAME_BATTER_KEY)
        .agg(F.min("batting_order").alias("batting_order"))
    )


def get_team_slots(lineups: DataFrame) -> DataFrame:
    """Return one ``team_id`` and ``batting_order`` per game and batter, by lowest slot and then lowest ``lineup_id``."""
    return (
        filter_valid_rows(_filter_batting_entries(lineups), not_null=["team_id"])
        .groupBy(*GAME_BATTER_KEY)
        .agg(F.min(struct("batting_order", "lineup_id", "team_id")).alias("entry"))
        .select(*GAME_BATTER_KEY, "entry.team_id", "entry.batting_order")
    )


def find_shared_batter_ids(lineups: DataFrame) -> DataFrame:
    """Find ``batter_id`` values shared by multiple players: those listed for both teams in at least 10% of their games.

    At least two such games are required, so a single lineup entry error does not cause a false positive.
    """
    batter_games = (
        _filter_batting_entries(lineups)
        .groupBy(*GAME_BATTER_KEY)
        .agg(*alias_expressions(both_sides="min(team_id) != max(team_id)"))
    )
    agg_exprs = alias_expressions(
        shared="count_if(both_sides) >= greatest(2, count(*) / 10)"
    )
    return (
        batter_games.groupBy("batter_id")
        .agg(*agg_exprs)
        .filter("shared")
        .select("batter_id")
    )


def _aggregate_slot_totals(
    at_bats: DataFrame, slots: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    batter_game_totals = batting.aggregate_batting_totals(
        at_bats, GAME_BATTER_KEY, [batting.sum_woba_points()]
    )
    return (
        batter_game_totals.join(slots, GAME_BATTER_KEY)
        .groupBy(*group_cols)
        .agg(*sum_columns(*batting.TOTAL_COLUMNS, "woba_points"))
    )


def lineup_slot_performance(at_bats: DataFrame, lineups: DataFrame) -> DataFrame:
    """Compute the batting line and weighted on-base average for each of the nine slots."""
    totals = _aggregate_slot_totals(
        at_bats, get_batting_slots(lineups), ["batting_order"]
    )
    return batting.add_batting_rates(totals).select(
        "batting_order",
        *batting.COUNTING_STATS,
        *batting.SLASH_LINE,
        batting.woba_rate().alias("woba"),
    )


def weak_lineup_slots(
    at_bats: DataFrame, lineups: DataFrame, min_pa: int = batting.MIN_PLATE_APPEARANCES
) -> DataFrame:
    """Rank each team's slots by how far their OPS falls below the all-team OPS for the same slot."""
    team_slot_totals = _aggregate_slot_totals(
        at_bats, get_team_slots(lineups), ["team_id", "batting_order"]
    )
    # One row per slot, so it is small enough to broadcast.
    slot_baselines = batting.add_batting_rates(
        team_slot_totals.groupBy("batting_order").agg(
            *sum_columns(*batting.TOTAL_COLUMNS)
        )
    )
    rank_window = Window.partitionBy("team_id").orderBy(asc_nulls_last("ops_gap"))
    return (
        batting.add_batting_rates(
            filter_min_sample(team_slot_totals, "plate_appearances", min_pa)
        )
        .join(
            broadcast(
                slot_baselines.select("batting_order", col("ops").alias("slot_ops"))
            ),
            "batting_order",
        )
        .select("team_id", "batting_order", "plate_appearances", "ops", "slot_ops")
        .withColumn("ops_gap", rounded_difference("ops", "slot_ops"))
        .withColumn("weakness_rank", rank().over(rank_window).cast("bigint"))
    )
