"""Run values of in-game decisions: sacrifice bunts, steals and intentional walks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, struct

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.ratios import rounded_difference, ratio, scaled_ratio
from pitchlake.functions.states import (
    END_STATE,
    FIRST_BASE,
    ONE_OUT,
    SECOND_BASE,
    THIRD_BASE,
    base_state_name,
    state_columns,
)
from pitchlake.operators.runs import get_plays_with_state
from pitchlake.vocabulary import INTENTIONAL_WALK

_BASES_LOADED = FIRST_BASE + SECOND_BASE + THIRD_BASE


def _build_states_with_matrix(plays: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each observed state with its run expectancy (``now``) and a ``matrix`` map of all (at most 24) states."""
    states = plays.groupBy("state").agg(
        scaled_ratio("sum(rest)", "count(*)").alias("now"),
        *alias_expressions(**extra_aggs),
    )
    collected_df = states.agg(collect_list(struct("*")).alias("states"))
    return collected_df.selectExpr(
        "inline(states)", "map_from_arrays(states.state, states.now) AS matrix"
    )


def _expected_runs_thousandths_sql(state: str) -> str:
    return f"if({state} >= {END_STATE}, 0, try_element_at(matrix, {state}))"


def sacrifice_bunt_value(at_bats: DataFrame) -> DataFrame:
    """Compare runs scored after sacrifice bunts and after all other plays, for each state with at least one bunt."""
    is_bunt = "result <=> 'sac_bunt'"
    is_not_bunt = "NOT result <=> 'sac_bunt'"

    def mean_if(value: str, condition: str) -> Column:
        return ratio(f"sum(if({condition}, {value}, 0))", f"count_if({condition})")

    states = (
        get_plays_with_state(at_bats, ["result"])
        .groupBy("state")
        .agg(
            *alias_expressions(
                bunts=f"count_if({is_bunt})", other_plays=f"count_if({is_not_bunt})"
            ),
            mean_if("rest", is_bunt).alias("runs_with_bunt"),
            mean_if("rest", is_not_bunt).alias("runs_without"),
            mean_if("int(rest > 0)", is_bunt).alias("scored_with_bunt"),
            mean_if("int(rest > 0)", is_not_bunt).alias("scored_without"),
        )
    )
    bunt_gain = rounded_difference("runs_with_bunt", "runs_without").alias("bunt_gain")
    return (
        states.filter("bunts > 0")
        .select(*state_columns(), "*", bunt_gain)
        .drop("state")
    )


def steal_break_even(at_bats: DataFrame) -> DataFrame:
    """Compute the break-even success rate of a steal for each state and open base."""
    steals_sql = f"stack(2, 2, {FIRST_BASE}, {SECOND_BASE}, 3, {SECOND_BASE}, {THIRD_BASE}) AS (target_base, leaves, takes)"
    outcome_columns = alias_expressions(
        safe=_expected_runs_thousandths_sql("state - leaves + takes"),
        caught=_expected_runs_thousandths_sql(f"state - leaves + {ONE_OUT}"),
    )
    return (
        _build_states_with_matrix(get_plays_with_state(at_bats))
        .selectExpr("*", steals_sql)
        .filter("(state & (leaves + takes)) = leaves")
        .select("*", *outcome_columns)
        .select(
            *state_columns(),
            "target_base",
            *alias_expressions(
                re_now="now / 1000", re_success="safe / 1000", re_caught="caught / 1000"
            ),
            ratio("now - caught", "safe - caught").alias("break_even"),
        )
    )


def intentional_walk_cost(at_bats: DataFrame) -> DataFrame:
    """Compute the expected run cost of an intentional walk and the number issued, for each state."""
    # Only forced runners advance, so a walk fills the lowest empty base, or scores a run if the bases are loaded.
    state_after_walk = f"(state | ((state + 1) & {_BASES_LOADED}))"
    forced_runs = f"int((state & {_BASES_LOADED}) = {_BASES_LOADED})"
    expected_runs_after = _expected_runs_thousandths_sql(state_after_walk)
    cost_columns = alias_expressions(
        state_after=base_state_name(state_after_walk),
        forced_runs=forced_runs,
        re_now="now / 1000",
        re_after=f"{expected_runs_after} / 1000",
        cost=f"({forced_runs} * 1000 + {expected_runs_after} - now) / 1000",
    )
    plays = get_plays_with_state(at_bats, ["hit_type"])
    states = _build_states_with_matrix(
        plays, walks_issued=f"count_if(hit_type = '{INTENTIONAL_WALK}')"
    )
    return states.select(*state_columns(), *cost_columns, "walks_issued")
