"""Pitch repertoire models: classifying unlabelled pitches and clustering pitchers into styles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, ln, struct

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.text import parse_number_sql
from pitchlake.operators.batting import (
    COUNTING_STATS,
    MIN_PLATE_APPEARANCES,
    RATE_COLUMNS,
    add_batting_rates,
    aggregate_batting_totals,
)
from pitchlake.operators.cleaning import NUMERIC_TEXT_COLUMNS
from pitchlake.operators.relational import filter_valid_rows, filter_min_sample
from pitchlake.operators.skew import find_hot_keys, look_up
from pitchlake.session import run_in_parallel, materialize
from pitchlake.vocabulary import COMMON_PITCH_TYPES

# Classifier features, each scaled by its typical standard deviation within one pitcher and pitch type.
# Horizontal movement is mirrored for left-handers; NaN or out-of-range movement becomes null.
_PITCH_FEATURES = {
    "speed": f"double({parse_number_sql('release_speed', NUMERIC_TEXT_COLUMNS['release_speed'])}) / 1.1",
    "spin": "release_spin_rate / 75",
    "run": "if(abs(pfx_x) < 100, pfx_x, NULL) * CASE p_throws WHEN 'R' THEN -1 WHEN 'L' THEN 1 END / 0.12",
    "rise": "if(abs(pfx_z) < 100, pfx_z, NULL) / 0.12",
}
# A pitch type's standard deviation is twice as large across the league as for a single pitcher.
_LEAGUE_VARIANCE = 4.0
# Pseudo-count of pitches from the league repertoire, added to each pitcher's observed pitches.
_PRIOR_PITCH_COUNT = 3.0
# Cap each feature's squared error so that an outlier counts as at most five standard deviations.
_MAX_FIT_PENALTY = 25.0


def _build_league_repertoire(pitch_type_stats: DataFrame) -> Column:
    """Build an array of all observed pitch types with their league-wide centroids and log weights."""
    centroids = {
        name: f"sum({name} * pitches) / sum(if({name} IS NULL, NULL, pitches))"
        for name in _PITCH_FEATURES
    }
    league_stats = pitch_type_stats.groupBy("pitch_type").agg(
        *alias_expressions(pitches="sum(pitches)", **centroids)
    )
    # Include the Gaussian normalization factor, since a larger variance lowers the peak density.
    scale = (
        pitch_type_stats.agg(F.sum("pitches")).scalar()
        * _LEAGUE_VARIANCE ** (len(_PITCH_FEATURES) / 2)
        / _PRIOR_PITCH_COUNT
    )
    return (
        league_stats.withColumn("log_weight", ln(col("pitches") / scale))
        .agg(collect_list(struct("*")))
        .scalar()
    )


def _most_likely_type_sql(repertoire: str, variance: float) -> str:
    """Build SQL for the ``score`` and ``pitch_type`` of the repertoire's most likely type."""
    diffs = (f"({name} - kind.{name})" for name in _PITCH_FEATURES)
    squared_error = " + ".join(
        f"least(coalesce({diff} * {diff} / {variance}D, 0), {_MAX_FIT_PENALTY}D)"
        for diff in diffs
    )
    score_struct = (
        f"struct(kind.log_weight - ({squared_error}) / 2 AS score, kind.pitch_type)"
    )
    return f"array_max(transform({repertoire}, kind -> {score_struct}))"


def classify_pitch_types(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` to the ``feed`` rows, trained on the labelled feed rows in ``history``.

    A Gaussian naive Bayes classifier chooses among the pitcher's observed types, each centred on that
    pitcher's mean speed, spin and movement, and all league-wide types, which cover new pitchers and
    new pitches. Missing features are ignored when scoring.
    """
    pitch_type_stats = materialize(
        filter_valid_rows(history, not_null=["pitch_type"])
        .groupBy("pitcher", "pitch_type")
        .agg(
            *alias_expressions(
                pitches="count(*)",
                **{name: f"avg({expr})" for name, expr in _PITCH_FEATURES.items()},
            )
        )
    )
    repertoire_agg = alias_expressions(
        repertoire=f"collect_list(struct(pitch_type, ln(pitches) AS log_weight, {', '.join(_PITCH_FEATURES)}))"
    )
    repertoires = (
        filter_valid_rows(pitch_type_stats, not_null=list(_PITCH_FEATURES))
        .groupBy("pitcher")
        .agg(*repertoire_agg)
    )
    # Feed rows have no ID, so salt hot pitcher keys by scan position, which is stable across retries.
    feed_features = feed.select(
        "*",
        *alias_expressions(_place="monotonically_increasing_id()", **_PITCH_FEATURES),
    )
    # League types never score above zero, so skip them when one of the pitcher's own types scores at least zero.
    best_match = f"if(own.score >= 0, own, greatest(own, {_most_likely_type_sql('league', _LEAGUE_VARIANCE)}))"
    return (
        look_up(
            feed_features,
            repertoires,
            ["pitcher"],
            spread_by="_place",
            hot=find_hot_keys(feed, ["pitcher"]),
        )
        .withColumns(
            {
                "own": F.expr(_most_likely_type_sql("repertoire", 1.0)),
                "league": _build_league_repertoire(pitch_type_stats),
            }
        )
        .selectExpr(*feed.columns, f"{best_match}.pitch_type AS predicted_type")
    )


def pitch_mixes(pitches: DataFrame, min_pitches: int = 50) -> DataFrame:
    """Compute each pitcher's ``pitch_mix``: the shares of ``COMMON_PITCH_TYPES`` among all their labelled pitches."""
    shares = ", ".join(
        f"count_if(pitch_type = '{pitch_type}') / count(*)"
        for pitch_type in COMMON_PITCH_TYPES
    )
    labelled_pitches = filter_valid_rows(pitches, not_null=["pitch_type"])
    mixes = labelled_pitches.groupBy("pitcher_id").agg(
        *alias_expressions(typed_pitches="count(*)", pitch_mix=f"array({shares})")
    )
    return filter_min_sample(mixes, "typed_pitches", min_pitches)


def cluster_pitcher_styles(
    pitches: DataFrame, num_styles: int = 6, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster pitchers by pitch mix with k-means, choosing the restart by most non-empty clusters, then lowest cost."""
    mixes = materialize(pitch_mixes(pitches)).withColumn(
        "features", array_to_vector("pitch_mix")
    )
    if mixes.isEmpty():
        return mixes.withColumn("style", lit(0)).drop("features")

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(
            k=num_styles,
            predictionCol="style",
            initSteps=4,
            maxIter=100,
            tol=1e-3,
            seed=seed + restart,
        ).fit(mixes)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return (
        max(
            run_in_parallel(pitches.sparkSession, fit_kmeans, range(restarts)),
            key=score_model,
        )
        .transform(mixes)
        .drop("features")
    )


def batters_against_styles(
    at_bats: DataFrame, styles: DataFrame, min_pa: int = MIN_PLATE_APPEARANCES
) -> DataFrame:
    """Compute each batter's line against each pitcher ``style``, pooling matchups whose own samples are too small."""
    at_bats_with_style = look_up(
        at_bats,
        styles.select("pitcher_id", "style"),
        ["pitcher_id"],
        spread_by="at_bat_id",
        how="inner",
    )
    totals = filter_min_sample(
        aggregate_batting_totals(at_bats_with_style, ["batter_id", "style"]),
        "plate_appearances",
        min_pa,
    )
    return add_batting_rates(totals).select(
        "batter_id", "style", *COUNTING_STATS, *RATE_COLUMNS
    )
