"""Leverage index per game situation, derived from a Markov model of the game.

Most situations are too rare for their empirical win rates to be reliable. Spark therefore aggregates all plays
into one transition table over the 24 base-out states, and win probability is solved backward from the end of the
game. Both teams share the same transition probabilities, and each wins half of the games that go to extra innings.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, try_divide

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.states import END_STATE, ONE_OUT
from pitchlake.models.batting_order import RUNS_INDEX, build_default_transitions
from pitchlake.operators.plate_appearances import deduplicate_at_bats
from pitchlake.operators.relational import filter_valid_rows
from pitchlake.operators.runs import get_state_transitions
from pitchlake.operators.wins import (
    LAST_REGULAR_INNING,
    SITUATION_EXPRESSIONS,
    situation_columns,
)
from pitchlake.session import materialize

# Larger leads are treated as equally safe and clamped to this value.
_MAX_LEAD = 20
_LEADS = np.arange(-_MAX_LEAD, _MAX_LEAD + 1)
_MAX_RUNS_PER_PLAY = 4
# Pseudo-counts totalling 20 plays per state: outs, singles, doubles, triples, home runs, free passes, strikeouts.
_PRIOR_PLAYS = np.array([9.2, 2.8, 0.9, 0.1, 0.6, 1.9, 4.5])


def _estimate_transition_probs(at_bats: DataFrame) -> np.ndarray:
    """Estimate transition probabilities, indexed by ``[state, next state, runs]``."""
    counts = np.zeros((END_STATE, END_STATE + 1, _MAX_RUNS_PER_PLAY + 1))
    for num_plays, defaults in zip(_PRIOR_PLAYS, build_default_transitions()):
        counts[
            np.arange(END_STATE),
            defaults[:, :RUNS_INDEX].argmax(axis=1),
            defaults[:, RUNS_INDEX].astype(int),
        ] += num_plays
    is_valid = f"runs BETWEEN 0 AND {_MAX_RUNS_PER_PLAY} AND next_state DIV {ONE_OUT} >= state DIV {ONE_OUT}"
    for *transition, num_plays in (
        get_state_transitions(at_bats)
        .filter(is_valid)
        .groupBy("state", "next_state", "runs")
        .count()
        .collect()
    ):
        counts[*transition] += num_plays
    return counts / counts.sum(axis=(1, 2), keepdims=True)


def _solve_half_inning(
    transitions: np.ndarray, end_win_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batting team's win probability and mean swing by ``[lead, state]``, given its end-of-half values."""
    win_probs = np.tile(end_win_probs[:, None], END_STATE + 1)
    swings = np.zeros((len(_LEADS), END_STATE))
    coefficients = np.eye(END_STATE) - transitions[:, :END_STATE, 0]
    # The batting team's lead never decreases, so each lead depends only on itself and on larger, already solved ones.
    for lead in reversed(range(len(_LEADS) - 1)):
        next_leads = np.minimum(
            lead + np.arange(_MAX_RUNS_PER_PLAY + 1), len(_LEADS) - 1
        )
        win_probs[lead, :END_STATE] = 0
        win_probs[lead, :END_STATE] = np.linalg.solve(
            coefficients, (transitions * win_probs[next_leads].T).sum(axis=(1, 2))
        )
        swings[lead] = (
            transitions
            * np.abs(win_probs[next_leads].T - win_probs[lead, :END_STATE, None, None])
        ).sum(axis=(1, 2))
    return win_probs, swings


def compute_expected_swings(transitions: np.ndarray) -> np.ndarray:
    """Compute the mean absolute win probability change per play, by ``[inning - 1, home bats, home lead, state]``."""
    swings = np.zeros((LAST_REGULAR_INNING, 2, len(_LEADS), END_STATE))
    home_win_probs = (np.sign(_LEADS) + 1) / 2
    for inning in reversed(range(LAST_REGULAR_INNING)):
        bottom_win_probs, swings[inning, 1] = _solve_half_inning(
            transitions, home_win_probs
        )
        top_win_probs, swings[inning, 0, ::-1] = _solve_half_inning(
            transitions, 1 - bottom_win_probs[::-1, 0]
        )
        home_win_probs = 1 - top_win_probs[::-1, 0]
    return swings


def leverage_index(at_bats: DataFrame) -> DataFrame:
    """Return each observed situation's expected win probability swing and its ratio to the mean over all plays.

    Extra innings count as the ninth. Leads beyond four runs are grouped under four, but each contributes its own swing.
    """
    swings = compute_expected_swings(_estimate_transition_probs(at_bats))
    inning, home_bats, lead, state = np.indices(swings.shape, np.int32).reshape(
        swings.ndim, -1
    )
    key_columns = {
        "inning_group": inning + 1,
        "home_bats": home_bats == 1,
        "lead": _LEADS[lead],
        "state": state,
    }
    swing_lookup = at_bats.sparkSession.createDataFrame(
        pa.table({**key_columns, "swing": swings.ravel()})
    )
    situation_exprs = {
        **SITUATION_EXPRESSIONS,
        "lead": f"least(greatest(home_score - away_score, -{_MAX_LEAD}), {_MAX_LEAD})",
    }
    plays = deduplicate_at_bats(
        at_bats.select("*", *alias_expressions(**situation_exprs)),
        list(situation_exprs),
    )
    situation_counts = (
        filter_valid_rows(plays, not_null=list(SITUATION_EXPRESSIONS))
        .groupBy(*situation_exprs)
        .count()
    )
    aggregates = alias_expressions(
        situations="sum(count)", avg_swing="sum(count * swing) / sum(count)"
    )
    totals = materialize(
        situation_counts.join(broadcast(swing_lookup), list(key_columns))
        .groupBy(*SITUATION_EXPRESSIONS)
        .agg(*aggregates)
    )
    overall_avg_swing = totals.selectExpr(
        "sum(situations * avg_swing) / sum(situations)"
    ).scalar()
    leverage = try_divide("avg_swing", overall_avg_swing).alias("leverage")
    return totals.select(*situation_columns(), "situations", "avg_swing", leverage)
