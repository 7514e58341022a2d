"""Swing outcome models: whiff probability per swing and hit probability per batted ball.

Both models train on counts binned to a fixed grid, so the pitches are scanned once regardless of volume.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
)

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.outcomes import ALLOWED_HIT, IS_SWING, IS_WHIFF
from pitchlake.operators.relational import (
    filter_valid_rows,
    create_local_df,
    filter_min_sample,
)
from pitchlake.session import materialize
from pitchlake.vocabulary import CHASE_ZONES, COMMON_PITCH_TYPES, IN_PLAY

_ZONE_CENTRE_FEET = 2.5
_TYPICAL_CENTRE_OFFSET_FEET = 0.8
_TYPICAL_PITCH_SPEED_MPH = 88.0


class _BinAxis(NamedTuple):
    """Equal-width bins from ``low`` to ``high``; out-of-range values are clamped to the first or last bin."""

    low: float
    high: float
    step: float

    @property
    def size(self) -> int:
        return int((self.high - self.low) / self.step) + 1

    def cell(self, value: Column) -> Column:
        bin_index = floor((value.cast("double") - self.low) / self.step)
        return greatest(least(bin_index, lit(self.size - 1)), lit(0)).cast("int")

    def kernel(self, width: float) -> np.ndarray:
        """Return pairwise Gaussian weights between bins, with standard deviation ``width`` in axis units."""
        centres = np.arange(self.size) * self.step
        return np.exp(-0.5 * (np.subtract.outer(centres, centres) / width) ** 2)


_CENTRE_OFFSET_AXIS = _BinAxis(0.0, 3.0, 0.125)
_PITCH_SPEED_AXIS = _BinAxis(60.0, 106.0, 2.0)
_EXIT_SPEED_AXIS = _BinAxis(20.0, 126.0, 2.0)
_LAUNCH_ANGLE_AXIS = _BinAxis(-90.0, 90.0, 2.0)

# Smoothing passes from coarse to fine: kernel bandwidths in mph and degrees, and the prior weight
# (in batted balls) given to the previous pass's estimate.
_SMOOTHING_LEVELS = ((14.0, 10.0, 2.0), (7.0, 5.0, 8.0), (3.0, 2.5, 30.0))


def _select_swings(pitches: DataFrame) -> DataFrame:
    centre_offset_feet = hypot("plate_x", col("plate_z") - _ZONE_CENTRE_FEET)
    return pitches.filter(IS_SWING).select(
        "pitch_id",
        expr(IS_WHIFF).alias("whiff"),
        coalesce(
            array_position(lit(list(COMMON_PITCH_TYPES)), col("pitch_type")), lit(0)
        ).alias("kind"),
        col("zone").isin(*CHASE_ZONES).eqNullSafe(True).alias("chased"),
        _CENTRE_OFFSET_AXIS.cell(
            coalesce(centre_offset_feet, lit(_TYPICAL_CENTRE_OFFSET_FEET))
        ).alias("off_centre"),
        _PITCH_SPEED_AXIS.cell(
            coalesce("velocity_mph", lit(_TYPICAL_PITCH_SPEED_MPH))
        ).alias("speed"),
    )


def _build_swing_features() -> list[Column]:
    pitch_type_flags = [
        col("kind") == index + 1 for index in range(len(COMMON_PITCH_TYPES))
    ]
    centre_offset = (
        col("off_centre") * _CENTRE_OFFSET_AXIS.step - _TYPICAL_CENTRE_OFFSET_FEET
    )
    features = [
        *pitch_type_flags,
        col("chased"),
        col("speed"),
        centre_offset,
        centre_offset * centre_offset,
    ]
    return [feature.cast("double") for feature in features]


def predict_whiffs(history: DataFrame, pitches: DataFrame) -> DataFrame:
    """Predict the whiff probability of each swing in ``pitches`` with a logistic regression fit on ``history``.

    The features are pitch type, speed, distance from the zone centre, and whether the pitch was outside the zone.
    """
    features = _build_swing_features()
    bin_counts = (
        _select_swings(history)
        .groupBy("whiff", "kind", "chased", "off_centre", "speed")
        .count()
    )
    training_df = materialize(
        bin_counts.select(
            col("whiff").cast("double").alias("label"),
            array_to_vector(array(*features)).alias("features"),
            "count",
        )
    )
    log_odds = lit(0.0)
    if not training_df.isEmpty():
        model = LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-3, tol=1e-5
        ).fit(training_df)
        log_odds = model.intercept + sum(
            float(weight) * x
            for weight, x in zip(model.coefficients.toArray(), features)
        )
    return _select_swings(pitches).select(
        "pitch_id", "whiff", (1 / (1 + exp(-log_odds))).alias("whiff_chance")
    )


def _select_batted_balls(pitches: DataFrame) -> DataFrame:
    valid_df = filter_valid_rows(
        pitches.filter(col("pitch_result") == IN_PLAY),
        ["exit_velocity", "launch_angle"],
    )
    bin_index = _EXIT_SPEED_AXIS.cell(
        col("exit_velocity")
    ) * _LAUNCH_ANGLE_AXIS.size + _LAUNCH_ANGLE_AXIS.cell(col("launch_angle"))
    return valid_df.select(
        "pitch_id",
        "batter_id",
        *alias_expressions(is_hit=f"{ALLOWED_HIT} IS TRUE"),
        bin_index.alias("cell"),
    )


def predict_hits_from_contact(history: DataFrame, pitches: DataFrame) -> DataFrame:
    """Predict the hit probability of each batted ball in ``pitches`` from exit speed and launch angle only.

    The estimate is the kernel-smoothed hit rate of similar balls in ``history``. Each pass uses the previous,
    coarser one as its prior, so estimates are detailed where data is dense and stable where it is sparse.
    """
    shape = (_EXIT_SPEED_AXIS.size, _LAUNCH_ANGLE_AXIS.size)
    balls, hits = np.zeros(shape), np.zeros(shape)
    bin_counts = (
        _select_batted_balls(history)
        .groupBy("cell")
        .agg(count("*"), count_if("is_hit"))
    )
    for bin_index, ball_count, hit_count in bin_counts.collect():
        balls.flat[bin_index], hits.flat[bin_index] = ball_count, hit_count
    hit_probs = np.full(shape, (hits.sum() + 1) / (balls.sum() + 2))
    for speed_bandwidth, angle_bandwidth, prior_weight in _SMOOTHING_LEVELS:
        speed_kernel = _EXIT_SPEED_AXIS.kernel(speed_bandwidth)
        angle_kernel = _LAUNCH_ANGLE_AXIS.kernel(angle_bandwidth)
        hit_probs = (speed_kernel @ hits @ angle_kernel + prior_weight * hit_probs) / (
            speed_kernel @ balls @ angle_kernel + prior_weight
        )
    lookup_df = create_local_df(
        pitches.sparkSession,
        list(enumerate(hit_probs.ravel().tolist())),
        {"cell": "int", "hit_chance": "double"},
    )
    return _select_batted_balls(pitches).join(broadcast(lookup_df), "cell").drop("cell")


def contact_luck(batted_balls: DataFrame, min_balls: int = 10) -> DataFrame:
    """Compare each batter's actual and expected hits, given the output of ``predict_hits_from_contact``.

    ``luck`` is the z-score of actual minus expected hits; a magnitude above about 2 is unlikely to persist.
    """
    agg_exprs = alias_expressions(
        batted_balls="count(*)",
        hits="count_if(is_hit)",
        expected_hits="sum(hit_chance)",
        luck="try_divide(count_if(is_hit) - sum(hit_chance), sqrt(sum(hit_chance * (1 - hit_chance))))",
    )
    return filter_min_sample(
        batted_balls.groupBy("batter_id").agg(*agg_exprs), "batted_balls", min_balls
    )
