"""Game state expressions for a plate appearance: runners, outs, inning and score."""

from pyspark.sql import Column

from pitchlake.functions.expressions import to_sql_list, alias_expressions
from pitchlake.vocabulary import BASE_STATES, INNING_OVER

# Base-out state encoding: one bit per occupied base, plus 8 per out. END_STATE is the state after the third out.
FIRST_BASE = 1
SECOND_BASE = 2
THIRD_BASE = 4
ONE_OUT = 8
END_STATE = 3 * ONE_OUT

LATE_INNING = 7
CLOSE_MARGIN = 2

# SQL predicates for pressure situations, which can overlap; null when null inputs leave the result undetermined.
SITUATIONS = {
    "risp": "(runner_on_2b OR runner_on_3b)",
    "late_close": f"(inning >= {LATE_INNING} AND abs(double(try_subtract(home_score, away_score))) <= {CLOSE_MARGIN})",
    "two_out": "(outs_before = 2)",
    "bases_loaded": "(runner_on_1b AND runner_on_2b AND runner_on_3b)",
}

# Rows with a valid out count map to one of 24 base-out states (0-23); all other rows get a null state.
# If any runner flag is null, the bases are treated as empty.
_HAS_VALID_STATE = "(outs_before >= 0 AND outs_before <= 2)"
_RUNNER_BITMASK = f"int(runner_on_1b) * {FIRST_BASE} + int(runner_on_2b) * {SECOND_BASE} + int(runner_on_3b) * {THIRD_BASE}"
STATE_NUMBER = f"if({_HAS_VALID_STATE}, int(outs_before) * {ONE_OUT} + coalesce({_RUNNER_BITMASK}, 0), NULL)"


def base_state_name(state: str) -> str:
    """Return SQL that maps a state number to its base state label, such as ``1_3`` for first and third."""
    return f"if({state} = {END_STATE}, '{INNING_OVER}', array{to_sql_list(BASE_STATES)}[({state}) % {ONE_OUT}])"


def state_columns(state: str = "state", prefix: str = "") -> list[Column]:
    """Decode a state number into ``base_state`` and ``outs`` columns."""
    return alias_expressions(
        **{
            f"{prefix}base_state": base_state_name(state),
            f"{prefix}outs": f"{state} DIV {ONE_OUT}",
        }
    )
