"""Intermediate results of the load pipeline and the five dashboard reports.

Use these to trace an incorrect published metric back to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators import (
    batting,
    cleaning,
    matchups,
    plate_appearances,
    relational,
    runs,
    situations,
    trends,
)
from pitchlake.operators.deliveries import feed_date_range
from pitchlake.plans.loads import DEFAULT_END, DEFAULT_START
from pitchlake.schemas import AT_BAT_KEY, PITCHES, TABLES
from pitchlake.sources import feed
from pitchlake.sources.warehouse import scan_table


def scan_pitch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed rows for the default month."""
    return feed.scan_pitch_feed(
        spark, feed.feed_path(data_dir), DEFAULT_START, DEFAULT_END
    )


def scan_feed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed rows that have a game date, tagged with their backfill chunk."""
    start, end = feed_date_range(feed.scan_feed(spark, data_dir))
    return feed.scan_feed_chunks(spark, feed.feed_path(data_dir), start, end)


def select_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the 25 feed columns used by a load, without cleaning them."""
    return cleaning.select_feed_columns(feed.scan_feed(spark, data_dir))


def flag_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert runner ids to boolean flags, leaving the other selected feed columns raw."""
    return cleaning.flag_runners(select_feed_columns(spark, data_dir))


def normalize_half_inning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the half-inning, leaving the other selected feed columns raw."""
    return cleaning.normalize_half_inning(select_feed_columns(spark, data_dir))


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric strings, leaving the other selected feed columns raw."""
    return cleaning.coerce_numerics(select_feed_columns(spark, data_dir))


def drop_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing a game, batter or pitcher id, leaving the selected feed columns raw."""
    return cleaning.drop_missing_ids(select_feed_columns(spark, data_dir))


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the cleaned feed to the pitches table schema, before ids are assigned."""
    return relational.conform_to_schema(
        cleaning.clean_pitches(feed.scan_feed(spark, data_dir)), PITCHES
    )


def union_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored pitches and the cleaned feed by column name, simulating an append."""
    cleaned_df = cleaning.clean_pitches(feed.scan_feed(spark, data_dir))
    return relational.union_chunks(
        spark, [scan_table(spark, data_dir, "pitches"), cleaned_df]
    )


def last_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null values for each plate appearance in the feed, before classification."""
    raw_df = feed.scan_feed(spark, data_dir)
    return plate_appearances.roll_up_pitches(
        cleaning.clean_pitches(raw_df, keep=["revision"])
    )


def classify_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored plate appearance's raw event to a result, keeping the stored result for comparison."""
    stored_df = scan_table(spark, data_dir, "at_bats").withColumnRenamed(
        "result", "stored_result"
    )
    return plate_appearances.classify_result(
        stored_df.select("at_bat_id", "hit_type", "stored_result")
    )


def count_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six stored tables."""
    return relational.count_table_rows(
        {name: scan_table(spark, data_dir, name) for name in TABLES}
    )


def add_batting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add total bases and an on-base indicator to each plate appearance."""
    return batting.add_batting_values(scan_table(spark, data_dir, "at_bats"))


def batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batting counts per batter, with no minimum number of plate appearances."""
    return batting.aggregate_batting_totals(scan_table(spark, data_dir, "at_bats"))


def batting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates per batter, including batters below the report's minimum."""
    return batting.add_batting_rates(batting_totals(spark, data_dir))


def flag_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the pressure situations that apply to each plate appearance."""
    return situations.flag_situations(scan_table(spark, data_dir, "at_bats"))


def situational_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plate appearances and hits per batter, overall and in each pressure situation."""
    return situations.aggregate_situational_totals(
        scan_table(spark, data_dir, "at_bats")
    )


def situational_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return situational counts and batting averages per batter."""
    return situations.add_situational_rates(situational_totals(spark, data_dir))


def clutch_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter's average with runners in scoring position to their overall average."""
    deltas_df = situations.add_clutch_delta(situational_rates(spark, data_dir))
    return deltas_df.select("batter_id", "overall_avg", "risp_avg", "clutch_delta")


def rank_by_risp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full RISP ranking, before the clutch report's top-N limit."""
    ranked_df = situations.rank_by_risp(
        situations.get_clutch_candidates(scan_table(spark, data_dir, "at_bats"))
    )
    return ranked_df.select("batter_id", "risp_pa", "risp_hits", "risp_rank")


def classify_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the outcome flags used by the matchup reports to each stored pitch."""
    outcomes_df = scan_table(spark, data_dir, "pitches").select(
        "pitch_id", "pitch_result", "hit_type"
    )
    return matchups.classify_pitches(outcomes_df)


def matchup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and means per matchup, with no minimum number of pitches."""
    return matchups.aggregate_matchup_totals(scan_table(spark, data_dir, "pitches"))


def pitch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates per matchup, including matchups below the report's minimum."""
    return matchups.add_pitch_rates(matchup_totals(spark, data_dir))


def rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game logs with 15-game rolling sums, including each batter's initial partial windows."""
    return trends.transform_game_logs(
        scan_table(spark, data_dir, "at_bats"), trends.rolling_sums
    )


def keep_full_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter game logs to rows with a full 15-game window."""
    return trends.filter_full_windows(rolling_sums(spark, data_dir))


def rolling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling rates and their underlying sums, including partial windows."""
    return trends.add_rolling_rates(rolling_sums(spark, data_dir))


def encode_base_out_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the base-out state of each plate appearance with a valid out count."""
    states_df = runs.encode_base_out_state(scan_table(spark, data_dir, "at_bats"))
    return states_df.select("at_bat_id", *AT_BAT_KEY, "base_state", "outs")


def base_out_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs per base-out state, before ranking."""
    return runs.base_out_totals(scan_table(spark, data_dir, "at_bats"))
