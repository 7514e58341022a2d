"""Reports on pitchers, pitch types and matchups."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators import matchups, pitching
from pitchlake.sources.warehouse import scan_table


def pitcher_batter_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pitch outcomes by pitcher, batter and pitch type."""
    return matchups.pitcher_batter_matchups(scan_table(spark, data_dir, "pitches"))


def best_pitch_against_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitch type with the highest strike rate for each pitcher-batter pair."""
    return matchups.best_pitch_against_batter(scan_table(spark, data_dir, "pitches"))


def zone_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pitch outcomes by pitcher, pitch type and zone."""
    return matchups.zone_matchups(scan_table(spark, data_dir, "pitches"))


def batter_zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot whiff rates into one row per batter, with a column for each of the 13 zones."""
    return matchups.batter_zone_grid(scan_table(spark, data_dir, "pitches"))


def plate_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's swing rate, chase rate and whiffs per swing."""
    return matchups.plate_discipline(scan_table(spark, data_dir, "pitches"))


def plate_location_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pitch counts and whiff rates by pitch type and plate location, in half-foot bins."""
    return matchups.plate_location_heat_map(scan_table(spark, data_dir, "pitches"))


def pitch_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pitch count and average velocity per pitch type."""
    return pitching.pitch_type_breakdown(scan_table(spark, data_dir, "pitches"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pitch and exit velocity percentiles per pitch type, for dashboard scales."""
    return pitching.speed_percentiles(scan_table(spark, data_dir, "pitches"))


def pitcher_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pitcher's pitch mix, with each pitch type's velocity percentile among pitchers."""
    return pitching.pitcher_arsenal(scan_table(spark, data_dir, "pitches"))


def count_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pitch type usage and whiff rate for each ball-strike count."""
    return pitching.count_splits(scan_table(spark, data_dir, "pitches"))


def pitch_sequence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and whiff rate of each pair of consecutive pitch types."""
    return pitching.pitch_sequence_pairs(scan_table(spark, data_dir, "pitches"))


def pitcher_velocity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outing's fastball velocity with the pitcher's previous 15 days to detect drops."""
    return pitching.pitcher_velocity_trends(scan_table(spark, data_dir, "pitches"))


def times_through_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent batting stats for each pitcher's first, second and later times through the order."""
    return pitching.times_through_order(scan_table(spark, data_dir, "at_bats"))
