"""Pitcher-batter matchup metrics by pitch type, zone and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, lead, row_number

from pitchlake.functions.expressions import to_sql_list, alias_expressions
from pitchlake.functions.outcomes import ALLOWED_HIT, IS_SWING, IS_WHIFF
from pitchlake.functions.ratios import (
    rounded_difference,
    exact_mean,
    ratio,
    share,
    share_within,
)
from pitchlake.operators.relational import (
    filter_valid_rows,
    order_report,
    filter_min_sample,
)
from pitchlake.vocabulary import (
    BALLS,
    CALLED_STRIKE,
    CHASE_ZONES,
    IN_PLAY,
    STRIKE_ZONES,
    ZONES,
)

MIN_PITCHES = 3

MATCHUP_KEY = ("pitcher_id", "batter_id", "pitch_type")
STRIKE_RATE_COLUMNS = ("whiff_rate", "called_strike_rate", "total_strike_rate")
CONTACT_COLUMNS = ("balls_in_play", "hits_allowed", "babip_allowed")

_CELLS_PER_FOOT = 2


def classify_pitches(pitches: DataFrame) -> DataFrame:
    """Add boolean outcome flags to each pitch. All flags are false for a foul or an unknown result."""
    flag_conditions = {
        "is_swinging_strike": IS_WHIFF,
        "is_called_strike": f"pitch_result = '{CALLED_STRIKE}'",
        "is_ball": f"pitch_result IN {to_sql_list(BALLS)}",
        "is_in_play": f"pitch_result = '{IN_PLAY}'",
        "is_hit": ALLOWED_HIT,
        "is_home_run": "hit_type = 'home_run'",
    }
    return pitches.withColumns(
        {
            name: expr(f"({condition}) IS TRUE")
            for name, condition in flag_conditions.items()
        }
    )


def aggregate_matchup_totals(
    pitches: DataFrame, group_cols: Sequence[str] = MATCHUP_KEY
) -> DataFrame:
    """Aggregate outcome counts and mean measurements per group, excluding pitches with a null in ``group_cols``."""
    count_exprs = alias_expressions(
        pitches_thrown="count(*)",
        swinging_strikes="count_if(is_swinging_strike)",
        called_strikes="count_if(is_called_strike)",
        balls="count_if(is_ball)",
        balls_in_play="count_if(is_in_play)",
        hits_allowed="count_if(is_hit)",
        home_runs_allowed="count_if(is_home_run)",
    )
    mean_exprs = (
        exact_mean("velocity_mph").alias("avg_velocity"),
        exact_mean("exit_velocity").alias("avg_exit_velo_allowed"),
        exact_mean("launch_angle").alias("avg_launch_angle"),
    )
    return (
        classify_pitches(filter_valid_rows(pitches, not_null=group_cols))
        .groupBy(*group_cols)
        .agg(*count_exprs, *mean_exprs)
    )


def add_pitch_rates(totals: DataFrame) -> DataFrame:
    """Add strike rates per pitch thrown, and hits per ball in play (including home runs)."""
    return totals.withColumns(
        {
            "whiff_rate": ratio("swinging_strikes", "pitches_thrown"),
            "called_strike_rate": ratio("called_strikes", "pitches_thrown"),
            "total_strike_rate": ratio(
                "swinging_strikes + called_strikes", "pitches_thrown"
            ),
            "babip_allowed": ratio("hits_allowed", "balls_in_play"),
        }
    )


def _compute_qualified_rates(
    pitches: DataFrame, group_cols: Sequence[str], min_pitches: int
) -> DataFrame:
    return add_pitch_rates(
        filter_min_sample(
            aggregate_matchup_totals(pitches, group_cols), "pitches_thrown", min_pitches
        )
    )


def pitcher_batter_matchups(
    pitches: DataFrame, min_pitches: int = MIN_PITCHES
) -> DataFrame:
    """Build the matchup report: one row per pitcher, batter and pitch type with at least ``min_pitches`` pitches."""
    report_df = _compute_qualified_rates(pitches, MATCHUP_KEY, min_pitches).select(
        *MATCHUP_KEY,
        "pitches_thrown",
        "avg_velocity",
        *STRIKE_RATE_COLUMNS,
        *CONTACT_COLUMNS,
        "home_runs_allowed",
        "avg_exit_velo_allowed",
        "avg_launch_angle",
    )
    return order_report(
        report_df, ["pitcher_id", "batter_id", "-pitches_thrown", "pitch_type"]
    )


def best_pitch_against_batter(
    pitches: DataFrame, min_pitches: int = MIN_PITCHES
) -> DataFrame:
    """Return the pitch type with the highest strike rate per pitcher and batter, and its margin over the runner-up.

    Ties are broken by fewest hits allowed, then by most pitches thrown.
    """
    rank_window = Window.partitionBy("pitcher_id", "batter_id").orderBy(
        desc("total_strike_rate"), "hits_allowed", desc("pitches_thrown"), "pitch_type"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = _compute_qualified_rates(pitches, MATCHUP_KEY, min_pitches).withColumns(
        {
            "place": row_number().over(rank_window),
            "types_compared": count("*").over(unbounded_window),
            "runner_up": lead("pitch_type").over(rank_window),
            "runner_up_rate": lead("total_strike_rate").over(rank_window),
        }
    )
    margin = rounded_difference("total_strike_rate", "runner_up_rate").alias("margin")
    return ranked_df.filter("place = 1").select(
        *MATCHUP_KEY,
        "pitches_thrown",
        "total_strike_rate",
        "whiff_rate",
        "types_compared",
        "runner_up",
        margin,
    )


def zone_matchups(
    pitches: DataFrame,
    group_cols: Sequence[str] = ("pitcher_id", "pitch_type"),
    min_pitches: int = MIN_PITCHES,
) -> DataFrame:
    """Compute strike and contact metrics per zone for each group in ``group_cols``."""
    return _compute_qualified_rates(pitches, [*group_cols, "zone"], min_pitches).select(
        *group_cols,
        "zone",
        "pitches_thrown",
        *STRIKE_RATE_COLUMNS,
        *CONTACT_COLUMNS,
        "avg_velocity",
        "avg_exit_velo_allowed",
    )


def batter_zone_grid(pitches: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Pivot whiff rates to one row per batter and one column per zone; zones below ``min_pitches`` are null."""
    zone_rates = (
        pitches.filter(f"zone IN {to_sql_list(ZONES)}")
        .groupBy("batter_id", "zone")
        .agg(*alias_expressions(seen="count(*)"), share(IS_WHIFF).alias("rate"))
    )
    pivot_exprs = {
        f"zone_{zone}": f"max(if(zone = {zone} AND seen >= {min_pitches:d}, rate, NULL))"
        for zone in ZONES
    }
    return zone_rates.groupBy("batter_id").agg(
        *alias_expressions(pitches_seen="sum(seen)", **pivot_exprs)
    )


def plate_discipline(
    pitches: DataFrame,
    group_cols: Sequence[str] = ("batter_id",),
    min_pitches: int = 50,
) -> DataFrame:
    """Compute swing rates and whiffs per swing for each group: overall, inside and outside the strike zone.

    ``whiffs_per_swing`` measures contact only, whereas the per-pitch ``whiff_rate`` also reflects swing frequency.
    """
    in_zone = f"zone IN {to_sql_list(STRIKE_ZONES)}"
    out_of_zone = f"zone IN {to_sql_list(CHASE_ZONES)}"
    rate_conditions = {
        "swing_rate": (IS_SWING, "true"),
        "zone_swing_rate": (IS_SWING, in_zone),
        "chase_rate": (IS_SWING, out_of_zone),
        "whiffs_per_swing": (IS_WHIFF, IS_SWING),
        "whiffs_per_zone_swing": (IS_WHIFF, f"{IS_SWING} AND {in_zone}"),
        "whiffs_per_chase": (IS_WHIFF, f"{IS_SWING} AND {out_of_zone}"),
    }
    rate_exprs = (
        ratio(
            f"count_if({event_filter} AND {base_filter})", f"count_if({base_filter})"
        ).alias(name)
        for name, (event_filter, base_filter) in rate_conditions.items()
    )
    valid_df = filter_valid_rows(pitches, not_null=["pitch_result"])
    totals = valid_df.groupBy(*group_cols).agg(
        *alias_expressions(pitches_seen="count(*)", swings=f"count_if({IS_SWING})"),
        *rate_exprs,
    )
    return filter_min_sample(totals, "pitches_seen", min_pitches)


def plate_location_heat_map(
    pitches: DataFrame, group_cols: Sequence[str] = ("pitch_type",)
) -> DataFrame:
    """Compute pitch counts and strike rates per half-foot grid cell at the plate, for each group in ``group_cols``.

    ``smoothed_whiff_rate`` pools a cell with its eight neighbours. Each cell's totals are exploded across
    its 3x3 neighbourhood and re-aggregated, which avoids a self-join.
    """
    binned_df = pitches.selectExpr(
        "*",
        *(f"int(floor(plate_{axis} * {_CELLS_PER_FOOT})) AS {axis}" for axis in "xz"),
    )
    centre_cell_exprs = {
        name: f"sum(if(cell_x = x AND cell_z = z, {name}, NULL))"
        for name in ("pitches_thrown", "swinging_strikes", "called_strikes")
    }
    cell_totals = (
        aggregate_matchup_totals(binned_df, [*group_cols, "x", "z"])
        .selectExpr("*", "explode(sequence(x - 1, x + 1)) AS cell_x")
        .selectExpr("*", "explode(sequence(z - 1, z + 1)) AS cell_z")
        .groupBy(*group_cols, "cell_x", "cell_z")
        .agg(
            *alias_expressions(**centre_cell_exprs),
            ratio("sum(swinging_strikes)", "sum(pitches_thrown)").alias(
                "smoothed_whiff_rate"
            ),
        )
    )
    return filter_valid_rows(cell_totals, not_null=["pitches_thrown"]).select(
        *group_cols,
        "cell_x",
        "cell_z",
        "pitches_thrown",
        share_within("pitches_thrown", group_cols).alias("share_of_type"),
        ratio("swinging_strikes", "pitches_thrown").alias("whiff_rate"),
        ratio("called_strikes", "pitches_thrown").alias("called_strike_rate"),
        "smoothed_whiff_rate",
    )
