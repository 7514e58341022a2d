"""Batting order optimization by local search over expected runs.

Spark selects each team's regulars with their outcome rates, and estimates base-out state transitions
per outcome from all plays. Together these define a Markov chain of a game, whose expected runs are
computed rather than simulated (Bukiet, Harold and Palacios, 1997). Each team and initial order is one
small, independent search, and the searches are distributed across the cluster.
"""

import sys
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from pitchlake.functions.outcomes import IS_FREE_PASS, total_bases
from pitchlake.functions.states import END_STATE, ONE_OUT
from pitchlake.operators.lineups import (
    GAME_BATTER_KEY,
    find_shared_batter_ids,
    get_team_slots,
)
from pitchlake.operators.runs import get_state_transitions
from pitchlake.session import get_full_parallelism
from pitchlake.vocabulary import BATTING_SLOTS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINEUP_SIZE = len(BATTING_SLOTS)
INNINGS = 9

# Outcome codes: 0 is an out in play, 1-4 are hits by total bases, 5 is a free pass and 6 is a strikeout.
OUT_IN_PLAY, FREE_PASS, STRIKEOUT = 0, 5, 6
NUM_OUTCOMES = 7
# In a transition table, the column after the next-state probabilities holds the mean runs.
RUNS_INDEX = END_STATE + 1

_LEAGUE_AVERAGE_PA = 100
_MAX_PLATE_APPEARANCES = 1_000 * LINEUP_SIZE
_NEGLIGIBLE_PROBABILITY = 1e-8
_MIN_GAIN = 1e-6


def _classify_outcome() -> Column:
    is_strikeout = col("result") == "strikeout"
    return (
        when(expr(IS_FREE_PASS), FREE_PASS)
        .when(is_strikeout, STRIKEOUT)
        .otherwise(total_bases())
    )


def build_default_transitions() -> np.ndarray:
    """Build the transition table, indexed by ``[outcome, state]``, assuming runners never take an extra base."""
    transitions = np.zeros((NUM_OUTCOMES, END_STATE, RUNS_INDEX + 1))
    for outcome, state in np.ndindex(NUM_OUTCOMES, END_STATE):
        bases = state % ONE_OUT
        if outcome in (OUT_IN_PLAY, STRIKEOUT):
            transitions[outcome, state, min(state + ONE_OUT, END_STATE)] = 1
        else:
            runners = (
                bases | (bases + 1)
                if outcome == FREE_PASS
                else (2 * bases + 1) << (outcome - 1)
            )
            transitions[outcome, state, state - bases + runners % ONE_OUT] = 1
            transitions[outcome, state, RUNS_INDEX] = (runners // ONE_OUT).bit_count()
    return transitions


def _estimate_transitions(at_bats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed transition table, smoothed with one default transition, and the league outcome rates."""
    plays = get_state_transitions(
        at_bats.withColumn("outcome", _classify_outcome()), ["outcome"]
    )
    transitions = build_default_transitions()
    # Collects at most 7 * 24 * 25 rows. The out count only decreases where plays are missing from the table.
    for outcome, state, next_state, count, runs in (
        plays.groupBy("outcome", "state", "next_state")
        .agg(F.count("*"), F.sum("runs"))
        .collect()
    ):
        if next_state // ONE_OUT >= state // ONE_OUT:
            transitions[outcome, state, [next_state, RUNS_INDEX]] += count, runs
    totals = transitions[:, :, :RUNS_INDEX].sum(axis=2, keepdims=True)
    return transitions / totals, totals.sum(axis=(1, 2)) / totals.sum()


def runs_per_game(batter_transitions: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Compute expected runs in nine innings by ``[order, leadoff slot]``, given one transition table per batter."""
    state_probs = np.zeros((len(orders), LINEUP_SIZE, END_STATE))
    inning_runs = np.zeros((len(orders), LINEUP_SIZE, 1))
    next_leadoff = np.zeros((len(orders), LINEUP_SIZE, LINEUP_SIZE))
    slot_transitions = batter_transitions[orders.T]
    # Evaluate nine innings at once, one per leadoff slot; each starts when its leadoff batter comes up.
    for step in range(_MAX_PLATE_APPEARANCES):
        if step < LINEUP_SIZE:
            state_probs[:, step, 0] = 1
        elif step % 3 == 0 and state_probs.max() < _NEGLIGIBLE_PROBABILITY:
            break
        step_result = state_probs @ slot_transitions[step % LINEUP_SIZE]
        state_probs = step_result[:, :, :END_STATE]
        next_leadoff[:, :, (step + 1) % LINEUP_SIZE] += step_result[:, :, END_STATE]
        inning_runs += step_result[:, :, RUNS_INDEX:]
    else:
        raise ArithmeticError(
            f"these hitters make so few outs that an inning can outlast {_MAX_PLATE_APPEARANCES} turns"
        )
    game_runs = inning_runs
    for _ in range(INNINGS - 1):
        game_runs = inning_runs + next_leadoff @ game_runs
    return game_runs[:, :, 0]


def _generate_neighbour_orders() -> np.ndarray:
    """Return every permutation that swaps two batters or reinserts one, deduplicated up to rotation."""
    slots = list(range(LINEUP_SIZE))
    swaps = [
        [b if slot == a else a if slot == b else slot for slot in slots]
        for a, b in combinations(slots, 2)
    ]
    insertions = [
        np.insert(np.delete(slots, source), target, source)
        for source, target in permutations(slots, 2)
    ]
    return np.unique(
        [
            np.roll(neighbour, -np.argmin(neighbour))
            for neighbour in (*swaps, *insertions)
        ],
        axis=0,
    )


def hill_climb(
    batter_transitions: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, float]:
    """Move to the best neighbouring order until none adds runs; return the final order and its expected runs."""
    neighbours = _generate_neighbour_orders()
    best_runs = runs_per_game(batter_transitions, order[None])[0, 0]
    while True:
        runs = runs_per_game(batter_transitions, order[neighbours])
        best_index, leadoff = np.unravel_index(runs.argmax(), runs.shape)
        if runs[best_index, leadoff] < best_runs + _MIN_GAIN:
            return order, best_runs
        order = np.roll(order[neighbours[best_index]], -leadoff)
        best_runs = runs[best_index, leadoff]


def _select_regulars(at_bats: DataFrame, lineups: DataFrame) -> DataFrame:
    """Select up to nine batters per team with the most plate appearances for it, sorted by mean lineup slot."""
    outcome_columns = [f"outcome_{code}" for code in range(NUM_OUTCOMES)]
    game_outcome_counts = (
        at_bats.withColumn("outcome", _classify_outcome())
        .groupBy(*GAME_BATTER_KEY)
        .agg(
            *(
                count_if(col("outcome") == code).alias(name)
                for code, name in enumerate(outcome_columns)
            )
        )
    )
    pa_rank_window = Window.partitionBy("team_id").orderBy(
        desc("plate_appearances"), "batter_id"
    )
    return (
        get_team_slots(lineups)
        .where(isnotnull("batter_id"))
        .join(game_outcome_counts, GAME_BATTER_KEY, "left")
        .fillna(0, subset=outcome_columns)
        .groupBy("team_id", "batter_id")
        .agg(
            avg("batting_order").alias("mean_slot"),
            sum(map(F.sum, outcome_columns)).alias("plate_appearances"),
            array(*map(F.sum, outcome_columns)).alias("outcomes"),
        )
        .join(find_shared_batter_ids(lineups), "batter_id", "left_anti")
        .withColumn("place", row_number().over(pa_rank_window))
        .where(col("place") <= LINEUP_SIZE)
        .groupBy("team_id")
        .agg(
            sort_array(
                collect_list(
                    struct("mean_slot", "batter_id", "plate_appearances", "outcomes")
                )
            )
        )
        .toDF("team_id", "regulars")
    )


def optimize_batting_order(
    at_bats: DataFrame, lineups: DataFrame, num_starts: int = 2
) -> DataFrame:
    """Return the best order found for each team's regulars, one row per slot, with its gain over the usual order.

    The first of ``num_starts`` searches begins from the usual order, so the result is never worse; the rest
    begin from random orders. Rates are shrunk toward the league's, and a team with fewer than nine batters is
    padded with league-average ones, whose ``batter_id`` is null. IDs shared by several players are excluded.
    """
    transitions, league_rates = _estimate_transitions(at_bats)

    @pandas_udf("expected_runs double, usual_runs double, usual_slots array<int>")
    def search_orders(outcomes: pd.Series, start_indices: pd.Series) -> pd.DataFrame:
        results = []
        for observed_counts, start_index in zip(outcomes, start_indices):
            counts = np.tile(league_rates * _LEAGUE_AVERAGE_PA, (LINEUP_SIZE, 1))
            counts[: len(observed_counts)] += np.stack(observed_counts)
            batter_transitions = np.tensordot(
                counts / counts.sum(axis=1, keepdims=True), transitions, axes=1
            )
            usual_order = np.arange(LINEUP_SIZE)
            order, runs = hill_climb(
                batter_transitions,
                (
                    np.random.default_rng(start_index).permutation(LINEUP_SIZE)
                    if start_index
                    else usual_order
                ),
            )
            results.append(
                (
                    runs,
                    runs_per_game(batter_transitions, usual_order[None])[0, 0],
                    order + 1,
                )
            )
        return pd.DataFrame(
            results, columns=["expected_runs", "usual_runs", "usual_slots"]
        )

    batter = try_element_at("regulars", col("usual_slot"))
    return (
        _select_regulars(at_bats, lineups)
        .withColumn("start", explode(lit(list(range(num_starts)))))
        .repartition(get_full_parallelism(at_bats.sparkSession), "team_id", "start")
        .withColumn("found", search_orders("regulars.outcomes", "start"))
        .groupBy("team_id")
        .agg(F.max("found").alias("best"), first("regulars").alias("regulars"))
        .select("*", posexplode("best.usual_slots").alias("position", "usual_slot"))
        .select(
            "team_id",
            (col("position") + 1).alias("batting_order"),
            batter["batter_id"].alias("batter_id"),
            coalesce(batter["plate_appearances"], lit(0)).alias("plate_appearances"),
            "usual_slot",
            col("best.expected_runs").alias("runs_per_game"),
            col("best.usual_runs").alias("usual_runs_per_game"),
            (col("best.expected_runs") - col("best.usual_runs")).alias("runs_gained"),
        )
    )
