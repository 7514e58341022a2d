"""Reports on run expectancy, win expectancy and the run value of in-game decisions."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators import runs, strategy, wins
from pitchlake.sources.warehouse import scan_table, scan_tables


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average runs scored per plate appearance for each of the 24 base-out states."""
    return runs.run_expectancy(scan_table(spark, data_dir, "at_bats"))


def run_expectancy_to_inning_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected runs from each of the 24 base-out states to the end of the half-inning."""
    return runs.run_expectancy_to_inning_end(scan_table(spark, data_dir, "at_bats"))


def base_out_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between base-out states within a half-inning."""
    return runs.base_out_transitions(scan_table(spark, data_dir, "at_bats"))


def run_contribution_by_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs added above expectation for each batter."""
    return runs.run_contribution_by_batter(scan_table(spark, data_dir, "at_bats"))


def run_contribution_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs added above expectation for each batting-order slot."""
    return runs.run_contribution_by_slot(
        *scan_tables(spark, data_dir, "at_bats", "lineups")
    )


def run_value_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average run value of each plate appearance result."""
    return runs.run_value_by_result(scan_table(spark, data_dir, "at_bats"))


def sacrifice_bunt_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected runs with and without a sacrifice bunt for each base-out state."""
    return strategy.sacrifice_bunt_value(scan_table(spark, data_dir, "at_bats"))


def steal_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even success rate of a steal attempt by base-out state."""
    return strategy.steal_break_even(scan_table(spark, data_dir, "at_bats"))


def intentional_walk_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected run cost of an intentional walk for each base-out state."""
    return strategy.intentional_walk_cost(scan_table(spark, data_dir, "at_bats"))


def win_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home team's win rate by inning, run differential and base-out state."""
    return wins.win_expectancy(*scan_tables(spark, data_dir, "at_bats", "games"))


def win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win probability added (WPA) for each batter."""
    return wins.win_probability_added(*scan_tables(spark, data_dir, "at_bats", "games"))
