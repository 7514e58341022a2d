"""Plate appearance and pitch outcome expressions, derived from ``result``, ``pitch_result`` and ``hit_type``."""

from collections.abc import Mapping

from pyspark.sql import Column

from pitchlake.functions.expressions import to_sql_list, translate
from pitchlake.vocabulary import (
    FREE_PASSES,
    HIT_BASES,
    HITS,
    ON_BASE_RESULTS,
    SWINGS,
    WHIFFS,
    WOBA_WEIGHTS,
)

# SQL predicates on a plate appearance; null when its result is null.
REACHED_BASE = f"(result IN {to_sql_list(ON_BASE_RESULTS)})"
IS_FREE_PASS = f"(result IN {to_sql_list(FREE_PASSES)})"

# SQL predicates on a pitch; null when its outcome is null.
IS_SWING = f"(pitch_result IN {to_sql_list(SWINGS)})"
IS_WHIFF = f"(pitch_result IN {to_sql_list(WHIFFS)})"
ALLOWED_HIT = f"(hit_type IN {to_sql_list(HITS)})"


def total_bases() -> Column:
    """Return the total bases for the result: 1 to 4 for a hit, otherwise 0."""
    return translate("result", HIT_BASES, 0)


def woba_hundredths(weights: Mapping[str, int] = WOBA_WEIGHTS) -> Column:
    """Return the result's weighted on-base average (wOBA) weight, in hundredths."""
    return translate("result", weights, 0)
