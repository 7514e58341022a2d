"""Run-scoring models. Spark reduces the plays to fixed-size aggregates, and the models are solved on the driver."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.states import END_STATE, state_columns
from pitchlake.operators.relational import create_local_df
from pitchlake.operators.runs import (
    HALF_INNING_KEY,
    get_complete_inning_plays,
    get_state_transitions,
)
from pitchlake.vocabulary import ON_BASE_RESULTS

_NEGLIGIBLE_REWARD = 1e-13


def _compute_limiting_matrix(transitions: np.ndarray) -> np.ndarray:
    """Raise the transition matrix to a very large power that is a multiple of every possible period."""
    power = np.eye(len(transitions))
    exponent = math.lcm(*range(1, len(transitions) + 1)) << 64
    for bit in bin(exponent)[2:]:
        power = power @ power @ transitions if bit == "1" else power @ power
        power /= power.sum(axis=1, keepdims=True)
    return power


def expected_total_reward(
    transitions: np.ndarray, rewards: np.ndarray
) -> list[float | None]:
    """Return the expected total future reward from each state of a Markov chain, or None where it diverges.

    Dirty data can form a cycle that never ends the inning. The sum diverges from states with a nonzero
    long-run reward; that component is subtracted so the remainder can be solved directly.
    """
    limiting_matrix = _compute_limiting_matrix(transitions)
    long_run_rewards = limiting_matrix @ rewards
    totals = np.linalg.solve(
        np.eye(len(transitions)) - transitions + transitions @ limiting_matrix,
        rewards - long_run_rewards,
    )
    diverges = np.zeros(len(transitions), dtype=bool)
    for _ in transitions:
        diverges |= np.abs(long_run_rewards) > _NEGLIGIBLE_REWARD
        long_run_rewards = transitions @ long_run_rewards
    return [
        None if is_divergent else float(total)
        for total, is_divergent in zip(totals, diverges)
    ]


def markov_run_expectancy(at_bats: DataFrame) -> DataFrame:
    """Compute expected runs and scoring probability for each state from the observed transitions.

    Rare states transition into common ones, so their estimates benefit from those larger samples.
    """
    # Collects at most 24 * 25 rows.
    transition_totals = (
        get_state_transitions(at_bats)
        .groupBy("state", "next_state")
        .agg(F.count("*"), F.sum("runs"), count_if(col("runs") > 0))
        .collect()
    )
    transitions, runs, scoring = matrices = np.zeros((3, END_STATE + 1, END_STATE + 1))
    for state, next_state, *totals in transition_totals:
        matrices[:, state, next_state] = totals
    state_counts = transitions.sum(axis=1)
    transitions[state_counts == 0, END_STATE] = 1
    matrices /= np.maximum(state_counts, 1)[:, None]

    # For the scoring probability, redirect every scoring play to the absorbing state.
    until_first_run = transitions - scoring
    until_first_run[:, END_STATE] += scoring.sum(axis=1)
    expected_runs = expected_total_reward(transitions, runs.sum(axis=1))
    score_probs = expected_total_reward(until_first_run, scoring.sum(axis=1))
    rows = [
        (state, int(count), expected_runs[state], score_probs[state])
        for state, count in enumerate(state_counts)
        if count
    ]
    schema = {
        "state": "int",
        "transitions": "bigint",
        "expected_runs": "double",
        "score_chance": "double",
    }
    return (
        create_local_df(at_bats.sparkSession, rows, schema)
        .select(*state_columns(), "*")
        .drop("state")
    )


def _solve_normal_equations(equations: Sequence[Sequence[int]]) -> list[float] | None:
    """Solve ``[X'X | X'y]``, or return None if it is singular; exact fractions make that check reliable."""
    rows = np.array([[Fraction(value) for value in equation] for equation in equations])
    for index in range(len(rows)):
        if rows[index, index] == 0:
            return None
        pivot = rows[index] / rows[index, index]
        rows = rows - np.outer(rows[:, index], pivot)
        rows[index] = pivot
    return [float(equation[-1]) for equation in rows]


def fit_linear_weights(
    at_bats: DataFrame, results: Sequence[str] = ON_BASE_RESULTS
) -> DataFrame:
    """Estimate the runs each on-base result adds to a half-inning, by least squares with an intercept.

    A result that never occurs has a null weight, and all weights are null if the fit is not unique.
    """
    terms = ["intercept", *results]
    half_innings = (
        get_complete_inning_plays(at_bats, ["result"])
        .groupBy(*HALF_INNING_KEY)
        .agg(
            *alias_expressions(
                intercept="1",
                runs="sum(runs)",
                **{name: f"count_if(result = '{name}')" for name in results},
            )
        )
    )
    pairs = [
        *combinations_with_replacement(terms, 2),
        *((term, "runs") for term in terms),
    ]
    sums = half_innings.agg(
        *(expr(f"sum(`{left}` * `{right}`)") for left, right in pairs)
    ).first()
    cross_products = {frozenset(pair): total or 0 for pair, total in zip(pairs, sums)}
    occurrences = {
        term: cross_products[frozenset(("intercept", term))] for term in terms
    }
    observed_terms = [term for term in terms if occurrences[term]]
    equations = [
        [
            cross_products[frozenset((term, other))]
            for other in (*observed_terms, "runs")
        ]
        for term in observed_terms
    ]
    weights = dict(zip(observed_terms, _solve_normal_equations(equations) or ()))
    return create_local_df(
        at_bats.sparkSession,
        [(term, weights.get(term), occurrences[term]) for term in terms],
        {"term": "string", "weight": "double", "occurrences": "bigint"},
    )
