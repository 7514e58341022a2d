"""Opponent-adjusted ratings, fitted jointly for all batters and pitchers.

The model is a ridge regression with one effect per batter and per pitcher. That is too many unknowns
for a coefficient vector on one machine, so the vectors are kept as DataFrames. Given the pitcher effects,
each batter effect has a closed form. The pitcher effects are solved by preconditioned conjugate gradients,
using the variant of Chronopoulos and Gear (1989) that needs one pass over the matchups per iteration.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from pitchlake.functions.expressions import alias_expressions, sum_columns
from pitchlake.functions.outcomes import REACHED_BASE
from pitchlake.operators.relational import union_by_name
from pitchlake.operators.skew import HotKeys, find_hot_keys
from pitchlake.session import get_full_parallelism, materialize

# Per-pitcher state carried between solver iterations.
_SOLVER_STATE_COLUMNS = (
    "meetings",
    "on_base",
    "effect",
    "residual",
    "direction",
    "direction_image",
)


@dataclass(frozen=True)
class _Matchups:
    """Matchup totals, partitioned by one role's salted key and cached so that joins shuffle only the player values."""

    rows: DataFrame
    hot: HotKeys

    @classmethod
    def by(cls, matchups: DataFrame, key_column: str, opponent: str) -> "_Matchups":
        hot_keys = find_hot_keys(matchups, [key_column])
        num_partitions = get_full_parallelism(matchups.sparkSession)
        return cls(
            hot_keys.salt(matchups, opponent)
            .repartition(num_partitions, *hot_keys.join_keys)
            .persist(),
            hot_keys,
        )

    def with_values(self, players: DataFrame, value: Column) -> DataFrame:
        """Join each player's ``value`` onto their matchups."""
        replicated_values = self.hot.repeat(
            players.select(*self.hot.columns, value.alias("value"))
        )
        return self.rows.join(
            replicated_values.hint("shuffle_hash"), self.hot.join_keys
        )


@dataclass(frozen=True)
class _RidgeProblem:
    """Ridge regression of reaching base, centred on ``mean``, on batter and pitcher effects with an L2 ``penalty``."""

    by_pitcher: _Matchups
    by_batter: _Matchups
    mean: float
    penalty: float

    def batter_effects(
        self, pitchers: DataFrame, value: Column, with_outcomes: bool
    ) -> DataFrame:
        """Compute the optimal batter effects given the pitchers' ``value``; without outcomes, only its linear term."""
        centred_on_base = (
            F.sum("on_base") - self.mean * F.sum("meetings") if with_outcomes else 0
        )
        effect = (centred_on_base - F.sum(col("meetings") * col("value"))) / (
            F.sum("meetings") + self.penalty
        )
        grouped_by_batter = self.by_pitcher.with_values(pitchers, value).groupBy(
            "batter_id"
        )
        return grouped_by_batter.agg(
            *sum_columns("meetings", "on_base"), effect.alias("effect")
        )

    def with_opposition(self, pitchers: DataFrame, batters: DataFrame) -> DataFrame:
        """Add ``opposition``: the sum of batter effects over all plate appearances against each pitcher."""
        matchups = self.by_batter.with_values(batters, col("effect"))
        contributions = matchups.select(
            "pitcher_id", (col("meetings") * col("value")).alias("opposition")
        )
        return (
            union_by_name([pitchers, contributions])
            .groupBy("pitcher_id")
            .agg(*sum_columns(*_SOLVER_STATE_COLUMNS, "opposition"))
        )

    def solve(self, pitchers: DataFrame, tolerance: float, max_steps: int) -> DataFrame:
        """Solve for each pitcher's ``effect`` to within ``tolerance`` of the exact solution."""
        diagonal = col("meetings") + self.penalty
        residual = col("residual")
        preconditioned = residual / diagonal
        preconditioned_image = residual + col("opposition")
        metric_columns = [
            F.sum(residual * preconditioned).alias("energy"),
            F.sum(preconditioned_image * preconditioned).alias("curvature"),
            F.max(F.abs(residual)).alias("largest"),
        ]
        state = pitchers.withColumns(
            {
                name: lit(0.0)
                for name in _SOLVER_STATE_COLUMNS
                if name not in pitchers.columns
            }
        )
        state = self.with_opposition(
            state, self.batter_effects(state, col("effect"), with_outcomes=True)
        )
        initial_residual = (
            col("on_base") - self.mean * col("meetings") - col("opposition")
        )
        state = materialize(
            state.withColumn("residual", initial_residual).drop("opposition")
        )
        prev_energy = step_size = None
        for _ in range(max_steps):
            observation = Observation()
            state = self.with_opposition(
                state, self.batter_effects(state, preconditioned, with_outcomes=False)
            )
            state = materialize(state.observe(observation, *metric_columns))
            metrics = observation.get
            # The system is diagonally dominant by a margin of the penalty, so the residual bounds the error.
            if (metrics["largest"] or 0.0) <= tolerance * self.penalty:
                return state
            beta = metrics["energy"] / prev_energy if prev_energy else 0.0
            step_size = 1 / (
                metrics["curvature"] / metrics["energy"]
                - (beta / step_size if prev_energy else 0.0)
            )
            prev_energy = metrics["energy"]
            direction = preconditioned + beta * col("direction")
            direction_image = preconditioned_image + beta * col("direction_image")
            updates = {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_image,
            }
            state = state.withColumns(
                {**updates, "direction": direction, "direction_image": direction_image}
            ).drop("opposition")
        raise ArithmeticError(f"the ratings did not settle within {max_steps} steps")


def opponent_adjusted_on_base(
    at_bats: DataFrame,
    penalty: float = 100.0,
    tolerance: float = 1e-8,
    max_steps: int = 500,
) -> DataFrame:
    """Return each batter's and pitcher's on-base rate, both raw and adjusted for opponent strength."""
    league_observation = Observation()
    matchups = at_bats.groupBy("pitcher_id", "batter_id").agg(
        *alias_expressions(meetings="count(*)", on_base=f"count_if({REACHED_BASE})")
    )
    matchups = materialize(
        matchups.observe(
            league_observation,
            try_divide(F.sum("on_base"), F.sum("meetings")).alias("mean"),
        )
    )
    problem = _RidgeProblem(
        _Matchups.by(matchups, "pitcher_id", opponent="batter_id"),
        _Matchups.by(matchups, "batter_id", opponent="pitcher_id"),
        league_observation.get["mean"] or 0.0,
        penalty,
    )

    def select_ratings(players: DataFrame, role: str) -> DataFrame:
        return players.select(
            lit(role).alias("player_role"),
            col(f"{role}_id").alias("player_id"),
            col("meetings").alias("plate_appearances"),
            (col("on_base") / col("meetings")).alias("raw_obp"),
            (col("effect") + problem.mean).alias("adjusted_obp"),
        )

    try:
        pitchers = matchups.groupBy("pitcher_id").agg(
            *sum_columns("meetings", "on_base")
        )
        pitchers = problem.solve(pitchers, tolerance, max_steps)
        batters = problem.batter_effects(pitchers, col("effect"), with_outcomes=True)
        return materialize(
            union_by_name(
                [select_ratings(batters, "batter"), select_ratings(pitchers, "pitcher")]
            )
        )
    finally:
        problem.by_pitcher.rows.unpersist()
        problem.by_batter.rows.unpersist()
