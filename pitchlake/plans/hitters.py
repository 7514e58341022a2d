"""Reports on batters, lineup slots and teams."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators import batting, lineups, situations, trends
from pitchlake.sources.warehouse import scan_table, scan_tables


def batting_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting line of each batter with at least 20 plate appearances, sorted by OPS descending."""
    return batting.batting_performance(scan_table(spark, data_dir, "at_bats"))


def official_batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season batting lines under official scoring rules, which count at-bats unlike ``batting_performance``."""
    return batting.official_batting_lines(scan_table(spark, data_dir, "at_bats"))


def result_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plate appearances by result."""
    return batting.result_breakdown(scan_table(spark, data_dir, "at_bats"))


def batter_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted on-base average per batter and season, alongside the league-wide value for that season."""
    return batting.batter_woba(scan_table(spark, data_dir, "at_bats"))


def platoon_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's splits against left- and right-handed pitchers, for setting lineups by opponent."""
    return batting.platoon_splits(*scan_tables(spark, data_dir, "at_bats", "players"))


def team_batting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up batting lines by team, division, league and season."""
    return batting.team_batting_rollup(
        *scan_tables(spark, data_dir, "at_bats", "games", "teams")
    )


def approx_opponents_faced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of pitchers faced and games played for each batter."""
    return batting.estimate_opponents_faced(scan_table(spark, data_dir, "at_bats"))


def clutch_hitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 hitters with runners in scoring position, along with their other pressure splits."""
    return situations.clutch_hitting(scan_table(spark, data_dir, "at_bats"))


def situational_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's average in each of the four pressure situations."""
    return situations.situational_splits(scan_table(spark, data_dir, "at_bats"))


def game_batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game log: one batting line per batter and game."""
    return trends.game_batting_lines(scan_table(spark, data_dir, "at_bats"))


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-game rolling rates for each batter and game."""
    return trends.rolling_trends(scan_table(spark, data_dir, "at_bats"))


def detect_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks in which a batter's 15-game average stayed at or above .300, or at or below .200."""
    return trends.detect_streaks(scan_table(spark, data_dir, "at_bats"))


def hitting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's longest and current hitting streaks."""
    return trends.hitting_streaks(scan_table(spark, data_dir, "at_bats"))


def lineup_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting statistics for each of the nine lineup slots."""
    return lineups.lineup_slot_performance(
        *scan_tables(spark, data_dir, "at_bats", "lineups")
    )


def weak_lineup_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's lineup slots by how far they trail the same slot across all teams."""
    return lineups.weak_lineup_slots(
        *scan_tables(spark, data_dir, "at_bats", "lineups")
    )
