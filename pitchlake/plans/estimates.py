"""Plans that fit models. Those with a ``cutoff`` train on earlier dates and predict from that date onward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pitchlake.models import (
    batting_order,
    leverage,
    neighbours,
    ratings,
    repertoires,
    run_models,
    shrinkage,
    swings,
)
from pitchlake.sources.feed import scan_feed
from pitchlake.sources.warehouse import scan_table


def _split_by_date(rows: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return rows.filter(col("game_date") < cutoff), rows.filter(
        col("game_date") >= cutoff
    )


def markov_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run expectancy and scoring probability from base-out state transitions."""
    return run_models.markov_run_expectancy(scan_table(spark, data_dir, "at_bats"))


def fit_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the run value of each on-base event, as a basis for on-base weights."""
    return run_models.fit_linear_weights(scan_table(spark, data_dir, "at_bats"))


def leverage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leverage index of each situation, where 1 is an average plate appearance."""
    return leverage.leverage_index(scan_table(spark, data_dir, "at_bats"))


def optimize_batting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batting order of each team's nine regulars that maximizes expected runs."""
    at_bats = scan_table(spark, data_dir, "at_bats")
    return batting_order.optimize_batting_order(
        at_bats, scan_table(spark, data_dir, "lineups")
    )


def opponent_adjusted_on_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate on-base rates for all batters and pitchers, adjusted for opponent strength."""
    return ratings.opponent_adjusted_on_base(scan_table(spark, data_dir, "at_bats"))


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's five nearest neighbours by batting line."""
    return neighbours.find_similar_batters(scan_table(spark, data_dir, "at_bats"))


def shrunk_risp_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a shrinkage estimate of each batter's average with runners in scoring position."""
    return shrinkage.shrunk_risp_averages(scan_table(spark, data_dir, "at_bats"))


def bootstrap_woba_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for each batter's weighted on-base average."""
    return shrinkage.bootstrap_woba_intervals(
        scan_table(spark, data_dir, "at_bats"), seed=seed
    )


def forecast_matchups(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict on-base and strikeout probabilities for pitcher-batter matchups on or after ``cutoff``."""
    return shrinkage.forecast_matchups(
        *_split_by_date(scan_table(spark, data_dir, "at_bats"), cutoff)
    )


def predict_whiffs(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 25)
) -> DataFrame:
    """Predict the whiff probability of each swing on or after ``cutoff``, using pitch features only."""
    return swings.predict_whiffs(
        *_split_by_date(scan_table(spark, data_dir, "pitches"), cutoff)
    )


def expected_hits_from_contact(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 25)
) -> DataFrame:
    """Predict the hit probability of each batted ball on or after ``cutoff`` from its launch speed and angle."""
    return swings.predict_hits_from_contact(
        *_split_by_date(scan_table(spark, data_dir, "pitches"), cutoff)
    )


def contact_luck(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 25)
) -> DataFrame:
    """Compare each batter's actual hits on or after ``cutoff`` with those expected from launch speed and angle."""
    return swings.contact_luck(expected_hits_from_contact(spark, data_dir, cutoff))


def classify_pitch_types(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 8, 24)
) -> DataFrame:
    """Predict the pitch type of each feed row that has a null type, a null date, or a date on or after ``cutoff``."""
    feed = scan_feed(spark, data_dir)
    is_training_row = (
        (col("game_date") < cutoff) & isnotnull("pitch_type")
    ).eqNullSafe(True)
    predictions_df = repertoires.classify_pitch_types(
        feed.filter(is_training_row), feed.filter(~is_training_row)
    )
    return predictions_df.select(
        "game_pk",
        "at_bat_number",
        "pitch_number",
        "revision",
        "pitch_type",
        "predicted_type",
    )


def cluster_pitcher_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pitchers into six styles by pitch mix."""
    return repertoires.cluster_pitcher_styles(scan_table(spark, data_dir, "pitches"))


def batters_against_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's batting line against each of the six pitcher styles."""
    styles = cluster_pitcher_styles(spark, data_dir)
    return repertoires.batters_against_styles(
        scan_table(spark, data_dir, "at_bats"), styles
    )
