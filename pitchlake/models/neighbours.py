"""Approximate nearest neighbour search over a few integer features, at a fixed cost per point.

Points are sorted along several randomly shifted Z-order curves, and each point is compared with those just before
and after it on every curve (Liao, Lopez and Leutenegger, 2001). Close points separated by a cell boundary on one
curve tend to be adjacent on another. About 97% of the returned neighbours are true nearest neighbours.
"""

from collections.abc import Sequence
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    conv,
    flatten,
    lit,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    transform,
)

from pitchlake.operators.batting import compute_batting_lines
from pitchlake.operators.relational import filter_valid_rows
from pitchlake.operators.sequences import add_row_numbers, add_window_aggregates
from pitchlake.session import materialize

PROFILE_FEATURES = ("batting_avg", "obp", "slg", "strikeout_rate", "walk_rate")

_NUM_Z_ORDER_CURVES = 12
_ROWS_PER_NEIGHBOUR = 2


def _z_order_key(features: Sequence[str], shifts: Column) -> Column:
    """Interleave the shifted features' bits; parsing binary digits in base ``2 ** n`` spaces them n bits apart."""
    shifted = (
        F.bin(pmod(col(name) + shifts[index], 2 ** (62 // len(features))))
        for index, name in enumerate(features)
    )
    spaced = (conv(digits, 2 ** len(features), 10).cast("bigint") for digits in shifted)
    return sum(shiftleft(bits, offset) for offset, bits in enumerate(spaced))


def find_nearest_neighbours(
    df: DataFrame, id_column: str, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Return each row's approximate ``k`` nearest neighbours: ``rank``, ``neighbour_id`` and exact ``squared_distance``.

    ``features`` names up to five non-null bigint columns. Distance ties are broken by ID.
    """
    rng = Random(seed)
    window_radius = k * _ROWS_PER_NEIGHBOUR
    shifts = lit(
        [[rng.randrange(2**30) for _ in features] for _ in range(_NUM_Z_ORDER_CURVES)]
    )
    curve_points = materialize(df.select(id_column, *features)).select(
        "*", posexplode(shifts).alias("_curve", "_shifts")
    )
    keyed_points = curve_points.withColumn(
        "_z", _z_order_key(features, col("_shifts"))
    ).drop("_shifts")
    numbered_points = add_row_numbers(
        keyed_points, ["_curve"], ["_z", id_column], "_place"
    )
    window_aggregates = {"_nearby": collect_list(struct(id_column, *features))}

    def score_candidate(other: Column) -> Column:
        squared_distance = sum(
            (other[name] - col(name)) * (other[name] - col(name)) for name in features
        )
        return struct(
            squared_distance.alias("squared_distance"),
            other[id_column].alias("neighbour_id"),
        )

    def take_k_nearest(candidates: Column) -> Column:
        return F.slice(sort_array(candidates), 1, k).alias("_nearest")

    window_candidates = F.filter(
        "_nearby", lambda other: other[id_column] != col(id_column)
    )
    return (
        add_window_aggregates(
            numbered_points,
            ["_curve"],
            "_place",
            window_radius,
            window_radius,
            window_aggregates,
        )
        .select(
            id_column, take_k_nearest(transform(window_candidates, score_candidate))
        )
        .groupBy(id_column)
        .agg(take_k_nearest(array_distinct(flatten(collect_list("_nearest")))))
        .select(id_column, posexplode("_nearest"))
        .select(
            id_column,
            (col("pos") + 1).alias("rank"),
            "col.neighbour_id",
            "col.squared_distance",
        )
    )


def find_similar_batters(at_bats: DataFrame, k: int = 5) -> DataFrame:
    """Find each qualified batter's ``k`` closest comparables by Euclidean distance over ``PROFILE_FEATURES``."""
    batting_lines = filter_valid_rows(
        compute_batting_lines(at_bats), not_null=["batting_avg"]
    )
    profiles = batting_lines.withColumns(
        {rate: F.round(col(rate) * 1000).cast("bigint") for rate in PROFILE_FEATURES}
    )
    return find_nearest_neighbours(profiles, "batter_id", PROFILE_FEATURES, k).select(
        "batter_id",
        col("rank").alias("closeness_rank"),
        col("neighbour_id").alias("similar_id"),
        (sqrt("squared_distance") / 1000).alias("distance"),
    )
