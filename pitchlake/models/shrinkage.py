"""Small-sample estimation: empirical Bayes priors, matchup forecasts and bootstrap intervals."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pandas_udf,
    posexplode,
)

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.outcomes import REACHED_BASE
from pitchlake.functions.states import SITUATIONS
from pitchlake.operators.batting import sum_woba_points
from pitchlake.operators.relational import filter_min_sample
from pitchlake.operators.skew import find_hot_keys, look_up
from pitchlake.session import get_full_parallelism, run_in_parallel, materialize
from pitchlake.vocabulary import WOBA_WEIGHTS

MEAN_RANGE = (0.001, 0.999)
STRENGTH_RANGE = (1.0, 10_000.0)

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_log_gamma = np.frompyfunc(math.lgamma, 1, 1)

# Maps each forecast outcome's count column to its output probability column.
_FORECAST_COLUMNS = {
    "times_on_base": "on_base_chance",
    "strikeouts": "strikeout_chance",
}


class BetaPrior(NamedTuple):
    """Beta prior on players' true rates, parameterized by ``mean`` and ``strength`` (the prior sample size)."""

    mean: float
    strength: float

    def shrink(self, successes: str, trials: str) -> Column:
        """Shrink a player's observed rate toward the prior mean; fewer trials give more shrinkage."""
        return (col(successes) + self.mean * self.strength) / (
            col(trials) + self.strength
        )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float, steps: int
) -> float:
    """Find the argmax of a unimodal function between ``low`` and ``high`` by golden-section search."""
    best_point = low + _INVERSE_GOLDEN_RATIO * (high - low)
    best_value = objective(best_point)
    for _ in range(steps):
        candidate = low + _INVERSE_GOLDEN_RATIO * (best_point - low)
        if (value := objective(candidate)) > best_value:
            high = best_point
            best_point = candidate
            best_value = value
        else:
            low, high = high, candidate
    return best_point


def fit_beta_prior(players: DataFrame, successes: str, trials: str) -> BetaPrior:
    """Fit a beta prior by maximizing the beta-binomial likelihood of the players' counts.

    The likelihood depends only on the histograms of successes, failures and trials per player, which are
    small enough to collect. It takes m * (m - 1) / 2 trials to produce m distinct values, so each histogram
    stays under 1.5 million rows for a trillion trials, and has a few thousand in practice.
    """
    counts = array(successes, col(trials) - col(successes), trials)
    histograms = (
        players.select(posexplode(counts)).groupBy("pos", "col").count().collect()
    )
    if not histograms:
        return BetaPrior(0.5, STRENGTH_RANGE[0])
    table = np.array(sorted(histograms), dtype=float)
    success_hist, failure_hist, trial_hist = (
        table[table[:, 0] == position, 1:].T for position in range(3)
    )

    def sum_log_rising_factorials(histogram: np.ndarray, start: float) -> float:
        values, frequencies = histogram
        return frequencies @ (
            _log_gamma(values + start).astype(float) - math.lgamma(start)
        )

    def log_likelihood_of_mean(mean: float, strength: float) -> float:
        return sum_log_rising_factorials(
            success_hist, mean * strength
        ) + sum_log_rising_factorials(failure_hist, (1 - mean) * strength)

    def find_best_mean(strength: float) -> float:
        return _golden_section_search(
            lambda mean: log_likelihood_of_mean(mean, strength), *MEAN_RANGE, steps=36
        )

    def profile_log_likelihood(strength: float) -> float:
        return log_likelihood_of_mean(
            find_best_mean(strength), strength
        ) - sum_log_rising_factorials(trial_hist, strength)

    # The log-likelihood is concave in the mean but may be multimodal in the strength, so start with a grid search.
    grid = np.geomspace(*STRENGTH_RANGE, num=17).tolist()
    best_index = int(np.argmax([profile_log_likelihood(strength) for strength in grid]))
    strength = _golden_section_search(
        profile_log_likelihood,
        grid[max(best_index - 1, 0)],
        grid[min(best_index + 1, len(grid) - 1)],
        steps=28,
    )
    return BetaPrior(find_best_mean(strength), strength)


def shrunk_risp_averages(at_bats: DataFrame) -> DataFrame:
    """Return each batter's average with runners in scoring position, shrunk toward a prior fitted on all batters."""
    batters = materialize(
        at_bats.where(SITUATIONS["risp"])
        .groupBy("batter_id")
        .agg(count("*").alias("risp_pa"), count_if("is_hit").alias("risp_hits"))
    )
    prior = fit_beta_prior(batters, "risp_hits", "risp_pa")
    return batters.withColumns(
        {
            "prior_mean": lit(prior.mean),
            "prior_strength": lit(prior.strength),
            "shrunk_avg": prior.shrink("risp_hits", "risp_pa"),
        }
    )


def _count_outcomes(at_bats: DataFrame, *group_keys: str) -> DataFrame:
    outcomes = {
        "times_on_base": f"count_if({REACHED_BASE})",
        "strikeouts": "count_if(result = 'strikeout')",
    }
    return at_bats.groupBy(*group_keys).agg(
        *alias_expressions(plate_appearances="count(*)", **outcomes)
    )


def _to_odds(probability: Column | float) -> Column | float:
    return probability / (1 - probability)


def forecast_matchups(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Forecast on-base and strikeout probabilities for each matchup in ``upcoming``, alongside its actual counts.

    Each player's rate in ``history`` is shrunk toward a fitted prior. The two rates are combined by the odds
    ratio method: batter odds times pitcher odds over league odds. Unseen players default to league average.
    """
    league_totals = _count_outcomes(history).first()
    league_odds = {
        name: _to_odds(
            (league_totals[name] + 1) / (league_totals.plate_appearances + 2)
        )
        for name in _FORECAST_COLUMNS
    }

    def compute_odds_ratios(role: str) -> DataFrame:
        players = materialize(_count_outcomes(history, role))
        rates = {
            name: fit_beta_prior(players, name, "plate_appearances").shrink(
                name, "plate_appearances"
            )
            for name in _FORECAST_COLUMNS
        }
        return players.select(
            role,
            *(
                (_to_odds(rate) / league_odds[name]).alias(f"{role}_{name}")
                for name, rate in rates.items()
            ),
        )

    roles = ("pitcher_id", "batter_id")
    matchups = _count_outcomes(upcoming, *roles)
    enriched_matchups, odds = matchups, dict(league_odds)
    for role, odds_ratios in zip(
        roles, run_in_parallel(history.sparkSession, compute_odds_ratios, roles)
    ):
        opponent = next(other for other in roles if other != role)
        enriched_matchups = look_up(
            enriched_matchups,
            odds_ratios,
            [role],
            spread_by=opponent,
            hot=find_hot_keys(upcoming, [role]),
        )
        odds = {
            name: current_odds * coalesce(f"{role}_{name}", lit(1.0))
            for name, current_odds in odds.items()
        }
    return enriched_matchups.select(
        *matchups.columns,
        *(
            (odds[name] / (1 + odds[name])).alias(_FORECAST_COLUMNS[name])
            for name in odds
        ),
    )


def bootstrap_woba_intervals(
    at_bats: DataFrame, min_pa: int = 50, num_resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Return each batter's weighted on-base average with a 95% percentile bootstrap interval.

    Resampling a batter's rows only changes how often each weight occurs, so a resample is one
    multinomial draw from seven counts. Its cost is independent of the number of rows.
    """
    weights = np.array([*WOBA_WEIGHTS.values(), 0])

    @pandas_udf("woba_low double, woba_high double")
    def bootstrap_interval(
        batter_ids: pd.Series, sample_sizes: pd.Series, result_counts: pd.Series
    ) -> pd.DataFrame:
        means = np.empty((len(sample_sizes), num_resamples))
        for row, (batter_id, sample_size, counts) in enumerate(
            zip(batter_ids, sample_sizes, result_counts)
        ):
            rng = np.random.default_rng([seed, batter_id % 2**64])
            probabilities = np.append(counts, sample_size - counts.sum()) / sample_size
            means[row] = (
                rng.multinomial(sample_size, probabilities, num_resamples)
                @ weights
                / (100 * sample_size)
            )
        return pd.DataFrame(
            np.percentile(means, [2.5, 97.5], axis=1).T,
            columns=["woba_low", "woba_high"],
        )

    batters = at_bats.groupBy("batter_id").agg(
        count("*").alias("plate_appearances"),
        sum_woba_points(),
        array(*(count_if(col("result") == result) for result in WOBA_WEIGHTS)).alias(
            "result_counts"
        ),
    )
    woba = col("woba_points") / (col("plate_appearances") * 100)
    return (
        filter_min_sample(batters, "plate_appearances", min_pa)
        .repartition(get_full_parallelism(at_bats.sparkSession), "batter_id")
        .withColumn(
            "interval",
            bootstrap_interval("batter_id", "plate_appearances", "result_counts"),
        )
        .select("batter_id", "plate_appearances", woba.alias("woba"), "interval.*")
    )
