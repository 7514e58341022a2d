"""Pitching reports: arsenals, velocity, count splits, pitch sequencing and fatigue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_date

from pitchlake.functions.expressions import to_sql_list, alias_expressions, sum_columns
from pitchlake.functions.outcomes import IS_WHIFF
from pitchlake.functions.ratios import (
    rounded_difference,
    exact_mean,
    exact_sum,
    ratio,
    share,
    share_within,
)
from pitchlake.operators.batting import (
    SLASH_LINE,
    add_batting_rates,
    aggregate_batting_totals,
)
from pitchlake.operators.matchups import (
    MIN_PITCHES,
    aggregate_matchup_totals,
    add_pitch_rates,
)
from pitchlake.operators.plate_appearances import transform_per_game
from pitchlake.operators.relational import (
    filter_valid_rows,
    order_report,
    filter_min_sample,
)
from pitchlake.operators.sequences import (
    RunningValue,
    transform_latest_in_order,
    previous_row,
    running_count,
    running_sum,
    add_running_values,
)
from pitchlake.operators.skew import HotKeys, look_up
from pitchlake.schemas import AT_BAT_KEY, PITCH_KEY
from pitchlake.session import materialize
from pitchlake.vocabulary import BALLS, BATTING_SLOTS, FASTBALLS, STRIKES


def _build_pitch_sequences(
    pitches: DataFrame, columns: Sequence[str], **running_values: RunningValue
) -> DataFrame:
    """Keep the latest row for each numbered pitch and add running values within its plate appearance."""

    def add_sequence_values(
        latest_pitches: DataFrame, hot_at_bats: HotKeys
    ) -> DataFrame:
        return add_running_values(
            latest_pitches, AT_BAT_KEY, ["pitch_number"], running_values, hot_at_bats
        )

    valid_pitches = filter_valid_rows(pitches, not_null=PITCH_KEY)
    return transform_latest_in_order(
        valid_pitches,
        AT_BAT_KEY,
        "pitch_number",
        "pitch_id",
        columns,
        add_sequence_values,
    )


def pitch_type_breakdown(pitches: DataFrame) -> DataFrame:
    """Return the pitch count and average velocity per pitch type, most frequent first."""
    type_totals = aggregate_matchup_totals(pitches, ["pitch_type"]).select(
        "pitch_type", "pitches_thrown", "avg_velocity"
    )
    return order_report(type_totals, ["-pitches_thrown", "pitch_type"])


def speed_percentiles(
    pitches: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute percentiles of pitch velocity and exit velocity per pitch type.

    Velocities are stored to two decimal places, so an exact histogram is as compact as an approximate sketch.
    """
    histogram = (
        pitches.unpivot(
            "pitch_type", ["velocity_mph", "exit_velocity"], "measure", "speed"
        )
        .transform(filter_valid_rows, not_null=["pitch_type", "speed"])
        .groupBy("pitch_type", "measure", "speed")
        .count()
    )
    measure_window = Window.partitionBy("pitch_type", "measure")
    cumulative_counts = histogram.withColumns(
        {
            "measured": F.sum("count").over(measure_window),
            "at_or_below": F.sum("count").over(measure_window.orderBy("speed")),
        }
    )
    percentiles = {
        f"p{p}": f"double(min(if(at_or_below * 100 >= measured * {p:d}, speed, NULL)))"
        for p in percents
    }
    return cumulative_counts.groupBy("pitch_type", "measure", "measured").agg(
        *alias_expressions(**percentiles)
    )


def pitcher_arsenal(pitches: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Return usage, whiff rate and average velocity for each pitcher and pitch type.

    ``velocity_standing`` is the share of pitchers with the same or a lower velocity for that type. It is computed
    from a histogram of rounded velocities, since a window per type would put most pitchers in one task.
    """
    usage_share = share_within("pitches_thrown", ["pitcher_id"]).alias("usage_share")
    type_stats = add_pitch_rates(
        aggregate_matchup_totals(pitches, ["pitcher_id", "pitch_type"])
    ).select(
        "pitcher_id",
        "pitch_type",
        "pitches_thrown",
        usage_share,
        "whiff_rate",
        "avg_velocity",
    )
    arsenal = materialize(filter_min_sample(type_stats, "pitches_thrown", min_pitches))
    velocity_keys = ["pitch_type", "avg_velocity"]
    type_window = Window.partitionBy("pitch_type")
    percentile_ranks = (
        filter_valid_rows(arsenal, not_null=velocity_keys)
        .groupBy(*velocity_keys)
        .count()
        .withColumn(
            "no_faster", F.sum("count").over(type_window.orderBy("avg_velocity"))
        )
        .withColumn("measured", F.sum("count").over(type_window))
        .select(
            *velocity_keys, ratio("no_faster", "measured").alias("velocity_standing")
        )
    )
    return look_up(
        arsenal, percentile_ranks, velocity_keys, spread_by="pitcher_id"
    ).select(*type_stats.columns, "velocity_standing")


def count_splits(pitches: DataFrame) -> DataFrame:
    """Compute usage and whiff rate per pitch type and ball-strike count, deriving the count from earlier pitches."""
    ball_flag, strike_flag = (
        f"if(pitch_result IN {to_sql_list(results)}, 1, 0)"
        for results in (BALLS, STRIKES)
    )
    count_after = {
        "balls_after": running_sum(ball_flag),
        "strikes_after": running_sum(strike_flag),
    }
    count_before = alias_expressions(
        balls=f"int(least(balls_after - {ball_flag}, 3))",
        strikes=f"int(least(strikes_after - {strike_flag}, 2))",
    )
    totals = (
        _build_pitch_sequences(pitches, ["pitch_type", "pitch_result"], **count_after)
        .transform(filter_valid_rows, not_null=["pitch_type"])
        .groupBy(*count_before, "pitch_type")
        .agg(
            *alias_expressions(pitches_thrown="count(*)"),
            share(IS_WHIFF).alias("whiff_rate"),
        )
    )
    usage_share = share_within("pitches_thrown", ["balls", "strikes"]).alias(
        "usage_share"
    )
    return totals.select(
        "balls", "strikes", "pitch_type", "pitches_thrown", usage_share, "whiff_rate"
    )


def pitch_sequence_pairs(pitches: DataFrame) -> DataFrame:
    """Count consecutive pitch type pairs, with the second pitch's whiff rate and velocity change."""
    previous_pitch = previous_row("pitch_number", "pitch_type", "velocity_mph")
    totals = (
        _build_pitch_sequences(
            pitches,
            ["pitch_type", "pitch_result", "velocity_mph"],
            earlier=previous_pitch,
        )
        .transform(filter_valid_rows, not_null=["earlier.pitch_type", "pitch_type"])
        .filter("earlier.pitch_number + 1 = pitch_number")
        .groupBy(*alias_expressions(previous_type="earlier.pitch_type"), "pitch_type")
        .agg(
            *alias_expressions(pairs="count(*)"),
            share(IS_WHIFF).alias("whiff_rate"),
            exact_mean("velocity_mph - earlier.velocity_mph").alias(
                "avg_velocity_change"
            ),
        )
    )
    follow_share = share_within("pairs", ["previous_type"]).alias("follow_share")
    return totals.select(
        "previous_type",
        "pitch_type",
        "pairs",
        follow_share,
        "whiff_rate",
        "avg_velocity_change",
    )


def pitcher_velocity_trends(pitches: DataFrame, baseline_days: int = 15) -> DataFrame:
    """Compare each outing's average fastball velocity with the pitcher's average over the prior ``baseline_days``.

    The baseline window runs over one row per pitcher and day, so its size is bounded by the number of dates.
    """
    outings = materialize(
        filter_valid_rows(pitches, not_null=["velocity_mph", "game_date"])
        .filter(f"pitch_type IN {to_sql_list(FASTBALLS)}")
        .groupBy("pitcher_id", "game_id", "game_date")
        .agg(
            *alias_expressions(fastballs="count(*)"),
            exact_sum("velocity_mph").alias("velocity_sum"),
        )
    )
    daily_keys = ["pitcher_id", "game_date"]
    baseline_window = (
        Window.partitionBy("pitcher_id")
        .orderBy(unix_date("game_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baselines = (
        outings.groupBy(*daily_keys)
        .agg(*sum_columns("fastballs", "velocity_sum"))
        .select(
            *daily_keys,
            coalesce(F.sum("fastballs").over(baseline_window), lit(0)).alias(
                "baseline_fastballs"
            ),
            F.sum("velocity_sum").over(baseline_window).alias("baseline_sum"),
        )
    )
    trends = look_up(outings, baselines, daily_keys, spread_by="game_id").select(
        "pitcher_id",
        "game_id",
        "game_date",
        "fastballs",
        ratio("velocity_sum", "fastballs", places=1).alias("avg_velocity"),
        "baseline_fastballs",
        ratio("baseline_sum", "baseline_fastballs", places=1).alias(
            "baseline_velocity"
        ),
    )
    return trends.withColumn(
        "velocity_change",
        rounded_difference("avg_velocity", "baseline_velocity", places=1),
    )


def times_through_order(at_bats: DataFrame) -> DataFrame:
    """Aggregate batting stats allowed per pitcher and time through the order (batters 1-9, 10-18 and 19+)."""
    lineup_size = len(BATTING_SLOTS)
    max_times_through = 3

    def number_batters_faced(plays: DataFrame, hot_games: HotKeys) -> DataFrame:
        return add_running_values(
            plays,
            ["game_id", "pitcher_id"],
            ["at_bat_number"],
            {"nth": running_count()},
            hot_games,
        )

    numbered = transform_per_game(
        at_bats,
        ["pitcher_id", "result", "is_hit"],
        number_batters_faced,
        backwards=False,
    )
    batters_faced = numbered.selectExpr(
        "*",
        f"int(least((nth - 1) DIV {lineup_size} + 1, {max_times_through})) AS time_through",
    )
    # Each time through the order has one first batter per game, so counting those rows counts distinct games.
    game_count = alias_expressions(
        games=f"count_if(nth = (time_through - 1) * {lineup_size} + 1)"
    )
    return add_batting_rates(
        aggregate_batting_totals(
            batters_faced, ["pitcher_id", "time_through"], game_count
        )
    ).select(
        "pitcher_id",
        "time_through",
        "games",
        "plate_appearances",
        "hits",
        "home_runs",
        *SLASH_LINE,
        "strikeout_rate",
    )
