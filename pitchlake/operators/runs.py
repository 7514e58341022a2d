"""Run expectancy for the 24 base-out states and the resulting run value of each plate appearance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, desc_nulls_first, rank

from pitchlake.functions.expressions import alias_expressions, pack_struct
from pitchlake.functions.ratios import (
    from_thousandths,
    ratio,
    scaled_ratio,
    share,
    share_within,
)
from pitchlake.functions.states import END_STATE, STATE_NUMBER, state_columns
from pitchlake.operators.lineups import GAME_BATTER_KEY, get_batting_slots
from pitchlake.operators.plate_appearances import transform_per_game
from pitchlake.operators.relational import filter_valid_rows, order_report
from pitchlake.operators.sequences import (
    first_row,
    previous_row,
    running_sum,
    add_running_values,
)
from pitchlake.operators.skew import HotKeys
from pitchlake.session import materialize

HALF_INNING_KEY = ("game_id", "inning", "half_inning")


def encode_base_out_state(at_bats: DataFrame) -> DataFrame:
    """Keep rows with zero to two outs and add the ``state`` number, ``base_state`` and ``outs``."""
    valid_at_bats = filter_valid_rows(at_bats, ranges={"outs_before": (0, 2)})
    return valid_at_bats.selectExpr("*", f"{STATE_NUMBER} AS state").select(
        "*", *state_columns()
    )


def _aggregate_runs_by_state(plays: DataFrame, runs_column: str) -> DataFrame:
    totals = plays.groupBy("state").agg(
        *alias_expressions(situations="count(*)", total_runs=f"sum({runs_column})"),
        ratio(f"sum({runs_column})", f"count({runs_column})").alias(
            "avg_runs_expected"
        ),
        F.max(runs_column).alias("max_runs_scored"),
        share(f"{runs_column} > 0").alias("pct_scored"),
    )
    return totals.select(*state_columns(), "*").drop("state")


def base_out_totals(at_bats: DataFrame) -> DataFrame:
    """Aggregate the runs scored on the plate appearance itself by state. Null runs are excluded from the mean."""
    return _aggregate_runs_by_state(
        encode_base_out_state(at_bats), "runs_scored"
    ).selectExpr(
        "base_state",
        "outs",
        "situations",
        "avg_runs_expected",
        "pct_scored",
        "double(max_runs_scored) AS max_runs_scored",
        "total_runs",
    )


def rank_within_outs(states: DataFrame) -> DataFrame:
    """Rank the eight base states within each out count by rounded mean runs; ties share a rank."""
    rank_window = Window.partitionBy("outs").orderBy(
        desc_nulls_first("avg_runs_expected")
    )
    return states.withColumn(
        "rank_within_outs", rank().over(rank_window).cast("bigint")
    )


def run_expectancy(at_bats: DataFrame) -> DataFrame:
    """Report the runs scored on a single plate appearance from each base-out state."""
    return order_report(
        rank_within_outs(base_out_totals(at_bats)),
        ["outs", "rank_within_outs", "base_state"],
    )


def get_complete_inning_plays(
    at_bats: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per plate appearance in completed half-innings, including ``columns``.

    A game's last half-inning is excluded because it may have ended early. Each play has its ``state``,
    ``next_state``, ``runs``, and ``rest``: the runs scored from that play through the end of the half-inning.
    """
    with_state = at_bats.selectExpr(
        "*", f"{STATE_NUMBER} AS state", "coalesce(runs_scored, 0) AS runs"
    )
    inning_columns = ["inning", "half_inning"]
    reverse_order = [desc("at_bat_number")]
    lookahead_values = {"next_play": previous_row("state"), "rest": running_sum("runs")}

    def add_inning_outcomes(plays: DataFrame, hot_games: HotKeys) -> DataFrame:
        plays = filter_valid_rows(plays, not_null=inning_columns)
        with_last_half = add_running_values(
            plays,
            ["game_id"],
            reverse_order,
            {"last_half": first_row(*inning_columns)},
            hot_games,
        )
        complete_inning_plays = with_last_half.filter(
            pack_struct(inning_columns) != col("last_half")
        )
        return add_running_values(
            complete_inning_plays,
            HALF_INNING_KEY,
            reverse_order,
            lookahead_values,
            hot_games,
        ).selectExpr(
            *plays.columns,
            f"if(next_play IS NULL, {END_STATE}, next_play.state) AS next_state",
            "rest",
        )

    return transform_per_game(
        with_state, [*inning_columns, "state", "runs", *columns], add_inning_outcomes
    )


def get_plays_with_state(at_bats: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the plays in completed half-innings that start from one of the 24 base-out states."""
    return filter_valid_rows(
        get_complete_inning_plays(at_bats, columns), not_null=["state"]
    )


def get_state_transitions(at_bats: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the plays in completed half-innings where both ``state`` and ``next_state`` are non-null."""
    return filter_valid_rows(
        get_plays_with_state(at_bats, columns), not_null=["next_state"]
    )


def run_expectancy_to_inning_end(at_bats: DataFrame) -> DataFrame:
    """Compute the run expectancy matrix: the runs scored from each state through the end of the half-inning."""
    return _aggregate_runs_by_state(get_plays_with_state(at_bats), "rest")


def base_out_transitions(at_bats: DataFrame) -> DataFrame:
    """Compute the count, probability and average runs scored for each base-out state transition."""
    transitions = (
        get_state_transitions(at_bats)
        .groupBy("state", "next_state")
        .agg(*alias_expressions(transitions="count(*)", runs="sum(runs)"))
    )
    return transitions.select(
        *state_columns(),
        *state_columns("next_state", prefix="next_"),
        "transitions",
        share_within("transitions", ["state"]).alias("probability"),
        ratio("runs", "transitions").alias("avg_runs"),
    )


def compute_run_contribution(plays: DataFrame, group_key: str) -> DataFrame:
    """Compute runs added (runs scored plus the change in run expectancy) per ``group_key``.

    Expects the output of ``get_plays_with_state``. Plays are pre-aggregated, and both the matrix and the run
    values use those counts, so games are sorted only once. Expectancies are integer thousandths to keep sums exact.
    """
    grouped_plays = plays.groupBy(group_key, "state", "next_state", "runs")
    transitions = materialize(
        grouped_plays.agg(*alias_expressions(plays="count(*)", rest="sum(rest)"))
    )
    # Small enough to broadcast: one row per state.
    expectancy_matrix = broadcast(
        transitions.groupBy("state").agg(
            scaled_ratio("sum(rest)", "sum(plays)").alias("at_stake")
        )
    )
    run_values = (
        transitions.join(expectancy_matrix, "state", "left")
        .join(expectancy_matrix.toDF("next_state", "left_over"), "next_state", "left")
        .selectExpr(
            "*",
            f"runs * 1000 + if(next_state = {END_STATE}, 0, left_over) - at_stake AS added",
        )
        .transform(filter_valid_rows, not_null=["added"])
    )
    return run_values.groupBy(group_key).agg(
        F.sum("plays").alias("plate_appearances"),
        from_thousandths("sum(added * plays)").alias("runs_added"),
        ratio("sum(added * plays)", "sum(plays) * 1000").alias("runs_added_per_pa"),
        ratio("sum(at_stake * plays)", "sum(plays) * 1000").alias("avg_runs_at_stake"),
        ratio("sum(if(added > 0, plays, 0))", "sum(plays)").alias("pct_positive"),
    )


def run_contribution_by_batter(at_bats: DataFrame) -> DataFrame:
    """Compute the runs added above expectation by each batter."""
    contributions = compute_run_contribution(
        get_plays_with_state(at_bats, ["batter_id"]), "batter_id"
    )
    return contributions.select(
        "batter_id", "plate_appearances", "runs_added", "runs_added_per_pa"
    )


def run_contribution_by_slot(at_bats: DataFrame, lineups: DataFrame) -> DataFrame:
    """Compute the runs added per batting-order slot. Plays without a slot still count toward the expectancy matrix."""
    plays = get_plays_with_state(at_bats, ["batter_id"]).join(
        get_batting_slots(lineups), GAME_BATTER_KEY, "left"
    )
    return filter_valid_rows(
        compute_run_contribution(plays, "batting_order"), not_null=["batting_order"]
    ).select(
        "batting_order",
        "plate_appearances",
        "runs_added",
        "runs_added_per_pa",
        "avg_runs_at_stake",
    )


def run_value_by_result(at_bats: DataFrame) -> DataFrame:
    """Compute the run value of each result type."""
    return compute_run_contribution(
        get_plays_with_state(at_bats, ["result"]), "result"
    ).selectExpr(
        "result",
        "plate_appearances",
        "runs_added",
        "runs_added_per_pa AS avg_run_value",
        "pct_positive",
    )
