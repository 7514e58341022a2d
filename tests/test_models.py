"""Tests validating the models against brute-force solutions and held-out data."""

import math
from collections import Counter, defaultdict
from itertools import groupby, permutations

import numpy as np
import pandas as pd
import pytest

from pitchlake.models import (
    batting_order,
    leverage,
    neighbours,
    ratings,
    repertoires,
    run_models,
    shrinkage,
    swings,
)
from pitchlake.operators.relational import create_local_df
from pitchlake.plans import estimates, hitters, hitters_sql, scoring_sql
from pitchlake.sources.feed import scan_feed
from pitchlake.sources.warehouse import scan_table
from tests import builders
from tests.builders import make_runner_flags, values
from tests.comparison import connect_duckdb

ON_BASE = ["walk", "hbp", "single", "double", "triple", "home_run"]
EXPECTED_WOBA_WEIGHTS = dict(zip(ON_BASE, [0.72, 0.75, 0.90, 1.24, 1.56, 1.95]))


@pytest.fixture(params=["medium_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).df()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


class TestMarkovRunExpectancy:
    def test_matches_value_iteration(self, spark, data_dir):
        transitions = query(data_dir, scoring_sql.SINGLE_TRANSITIONS)
        start_states = pd.Series(list(zip(transitions.base_state, transitions.outs)))
        states = {state: index for index, state in enumerate(start_states.unique())}
        source = np.array([states[state] for state in start_states])
        target = np.array(
            [
                states.get(state, -1)
                for state in zip(transitions.next_base_state, transitions.next_outs)
            ]
        )
        state_counts = np.bincount(source)
        runs = transitions.runs.to_numpy()
        expected = score_prob = np.zeros(len(states) + 1)
        for _ in range(400):
            expected = np.append(
                np.bincount(source, runs + expected[target]) / state_counts, 0
            )
            score_prob = np.append(
                np.bincount(source, np.where(runs > 0, 1, score_prob[target]))
                / state_counts,
                0,
            )

        actual = {
            (row[0], row[1]): row[2:]
            for row in estimates.markov_run_expectancy(spark, data_dir).collect()
        }
        assert actual.keys() == states.keys()
        for state, index in states.items():
            assert actual[state] == pytest.approx(
                (state_counts[index], expected[index], score_prob[index]), rel=1e-9
            )

    def test_expectancy_is_null_for_closed_scoring_loop(self, spark):
        scoring_loop = [{"runs_scored": 1}, {}, {"outs_before": None}]
        scoreless_loop = [{"inning": 2, **make_runner_flags("1__")}] * 2 + [
            {"inning": 2, "outs_before": 3}
        ]
        plays = [
            *scoring_loop,
            *scoreless_loop,
            {"inning": 3, "outs_before": 2, "runs_scored": 2},
            {"inning": 4},
        ]
        assert values(
            run_models.markov_run_expectancy(builders.at_bats(spark, plays))
        ) == [
            ("1__", 0, 1, 0.0, 0.0),
            ("___", 0, 1, None, 1.0),
            ("___", 2, 1, 2.0, 1.0),
        ]

    def test_zero_mean_rewards_converge_unless_chain_is_periodic(self):
        periodic = np.array([[0.0, 1], [1, 0]])
        aperiodic = np.full((2, 2), 0.5)
        assert run_models.expected_total_reward(periodic, np.array([1.0, -1])) == [
            None,
            None,
        ]
        assert run_models.expected_total_reward(
            aperiodic, np.array([1.0, -1])
        ) == pytest.approx([1, -1])

    def test_converges_with_tiny_absorption_probability(self):
        transition_matrix = np.array([[1 - 2**-30, 2**-30], [0, 1]])
        assert run_models.expected_total_reward(
            transition_matrix, np.array([1.0, 0])
        ) == pytest.approx([2**30, 0])


class TestLinearWeights:
    def test_matches_least_squares_on_all_half_innings(self, spark, data_dir):
        plays = query(data_dir, scoring_sql.HALF_INNING_PLAYS)
        plays = plays.assign(**{result: plays.result == result for result in ON_BASE})
        innings = (
            plays.groupby(["game_id", "inning", "half_inning"])[["runs", *ON_BASE]]
            .sum()
            .assign(intercept=1)
        )
        terms = ["intercept", *ON_BASE]
        weights = np.linalg.lstsq(
            innings[terms].to_numpy(float), innings.runs.to_numpy(float)
        )[0]

        actual = estimates.fit_linear_weights(spark, data_dir).toPandas()
        assert actual.term.tolist() == terms
        assert actual.occurrences.tolist() == innings[terms].sum().tolist()
        assert actual.weight.tolist() == pytest.approx(weights, rel=1e-9)

    @pytest.mark.parametrize(
        ("second_result", "fitted"),
        [("field_out", {"intercept": 0.0, "single": 2.0}), ("walk", {})],
    )
    def test_unobserved_and_collinear_results_have_null_weights(
        self, spark, second_result, fitted
    ):
        plays = [
            {"result": "single", "runs_scored": 2},
            {"result": second_result},
            {"inning": 2},
            {"inning": 3},
        ]
        actual = run_models.fit_linear_weights(builders.at_bats(spark, plays)).collect()
        assert len(actual) == 7
        assert {
            row.term: row.weight for row in actual if row.weight is not None
        } == fitted

    def test_large_run_count_does_not_overflow(self, spark):
        plays = [
            {"result": "single", "runs_scored": 2**40},
            {"inning": 2},
            {"inning": 3},
        ]
        weights = run_models.fit_linear_weights(builders.at_bats(spark, plays))
        assert dict(values(weights, "term", "weight"))["single"] == 2**40


class TestOpponentAdjustedOnBase:
    @staticmethod
    def assert_solves_ridge_regression(
        actual: pd.DataFrame, at_bats: pd.DataFrame
    ) -> None:
        design = pd.concat(
            {
                role: pd.get_dummies(at_bats[f"{role}_id"])
                for role in ("batter", "pitcher")
            },
            axis=1,
        )
        features = design.to_numpy(float)
        on_base = at_bats.result.isin(ON_BASE).to_numpy(float)
        regularized_gram = features.T @ features + 100 * np.eye(design.shape[1])
        effects = np.linalg.solve(
            regularized_gram, features.T @ (on_base - on_base.mean())
        )
        assert len(actual) == len(effects)
        actual = actual.set_index(["player_role", "player_id"]).loc[design.columns]
        assert actual.plate_appearances.tolist() == features.sum(axis=0).tolist()
        assert actual.raw_obp.to_numpy() == pytest.approx(
            features.T @ on_base / features.sum(axis=0)
        )
        assert actual.adjusted_obp.to_numpy() == pytest.approx(
            on_base.mean() + effects, abs=1e-8, rel=0
        )

    def test_matches_closed_form_solution(self, spark, rough_dir, either_key_size):
        actual = estimates.opponent_adjusted_on_base(spark, rough_dir).toPandas()
        self.assert_solves_ridge_regression(actual, query(rough_dir, "FROM at_bats"))

    def test_player_in_both_roles_has_two_effects(self, spark):
        plays = [
            {"batter_id": 1, "pitcher_id": 1, "result": "walk"},
            {"batter_id": 2, "pitcher_id": 1, "result": None},
        ]
        at_bats = builders.at_bats(spark, plays * 3)
        self.assert_solves_ridge_regression(
            ratings.opponent_adjusted_on_base(at_bats).toPandas(), at_bats.toPandas()
        )

    def test_raises_if_not_converged_within_max_steps(self, spark, small_dir):
        with pytest.raises(ArithmeticError):
            ratings.opponent_adjusted_on_base(
                scan_table(spark, small_dir, "at_bats"), max_steps=1
            )


class TestNearestNeighbours:
    @staticmethod
    def assert_near_brute_force(
        actual: list[tuple], ids: np.ndarray, points: np.ndarray
    ) -> None:
        """Assert five distinct non-self neighbours per point, ranked by exact distance, with overall recall >= 90%."""
        vectors, num_correct = dict(zip(ids, points)), 0
        assert [row[:2] for row in actual] == [
            (id_, rank) for id_ in sorted(ids) for rank in range(1, 6)
        ]
        for id_, rows in groupby(actual, key=lambda row: row[0]):
            ranked = [(sq_dist, other) for _, _, other, sq_dist in rows]
            expected = {
                (((vectors[id_] - vectors[other]) ** 2).sum(), other)
                for _, other in ranked
                if other != id_
            }
            assert ranked == sorted(expected)
            kth_sq_dist = np.sort(((points - vectors[id_]) ** 2).sum(axis=1))[5]
            num_correct += sum(sq_dist <= kth_sq_dist for sq_dist, _ in ranked)
        assert num_correct >= 0.9 * len(actual)

    @pytest.mark.parametrize("folder", ["large_dir", "rough_dir"])
    def test_similar_batters_meets_recall_threshold(self, request, spark, folder):
        data_dir = request.getfixturevalue(folder)
        batting_stats = query(data_dir, hitters_sql.BATTING_PERFORMANCE).dropna(
            subset="batting_avg"
        )
        points = (
            (batting_stats[list(neighbours.PROFILE_FEATURES)] * 1000)
            .round()
            .to_numpy(int)
        )
        actual = [
            (*row[:3], round((row[3] * 1000) ** 2))
            for row in values(estimates.similar_batters(spark, data_dir))
        ]
        self.assert_near_brute_force(actual, batting_stats.batter_id.to_numpy(), points)

    def test_handles_dense_clusters_duplicates_and_outliers(
        self, spark, either_key_size
    ):
        rng = np.random.default_rng(1)
        cluster = rng.integers(500, 504, (300, 5))
        duplicates = np.full((200, 5), 502)
        points = np.vstack(
            [
                cluster,
                duplicates,
                rng.integers(0, 1000, (100, 5)),
                [[0] * 5, [90_000, 0, 0, 0, 7]],
            ]
        )
        ids = rng.permutation(len(points))
        features = list("abcde")
        df = create_local_df(
            spark,
            np.column_stack([ids, points]).tolist(),
            dict.fromkeys(["id", *features], "bigint"),
        )
        self.assert_near_brute_force(
            values(neighbours.find_nearest_neighbours(df, "id", features, 5)),
            ids,
            points,
        )

    def test_fewer_rows_than_neighbours(self, spark):
        df = create_local_df(
            spark,
            [(1, 0, 0), (2, 3, 4), (3, 0, 0)],
            dict.fromkeys(["id", "x", "y"], "bigint"),
        )
        expected = [
            (1, 1, 3, 0),
            (1, 2, 2, 25),
            (2, 1, 1, 25),
            (2, 2, 3, 25),
            (3, 1, 1, 0),
            (3, 2, 2, 25),
        ]
        assert (
            values(neighbours.find_nearest_neighbours(df, "id", ["x", "y"], 5))
            == expected
        )


class TestShrinkage:
    @staticmethod
    def assert_most_likely(
        counts: list[tuple[int, int]], mean: float, strength: float
    ) -> None:
        def log_beta(a: float, b: float) -> float:
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        def log_likelihood(mean: float, strength: float) -> float:
            a, b = mean * strength, (1 - mean) * strength
            return sum(
                log_beta(a + hits, b + trials - hits) - log_beta(a, b)
                for hits, trials in counts
            )

        means = np.clip(
            [*np.linspace(0, 1, 51), *(mean + np.linspace(-0.01, 0.01, 21))],
            0.001,
            0.999,
        )
        assert 0.001 <= mean <= 0.999 and 1 <= strength <= 10_000
        best_on_grid = max(
            log_likelihood(m, s) for m in means for s in np.geomspace(1, 1e4, 60)
        )
        assert log_likelihood(mean, strength) > best_on_grid - 1e-3

    def test_risp_prior_maximizes_likelihood(self, spark, data_dir):
        actual = (
            estimates.shrunk_risp_averages(spark, data_dir)
            .toPandas()
            .sort_values("batter_id")
        )
        expected = query(
            data_dir,
            "SELECT batter_id, count(*), sum(is_hit::INT) FROM at_bats WHERE runner_on_2b OR runner_on_3b "
            "GROUP BY 1 ORDER BY 1",
        )
        assert actual.iloc[:, :3].to_numpy().tolist() == expected.to_numpy().tolist()
        [(mean, strength)] = set(zip(actual.prior_mean, actual.prior_strength))
        self.assert_most_likely(
            list(zip(actual.risp_hits, actual.risp_pa)), mean, strength
        )
        assert np.allclose(
            actual.shrunk_avg,
            (actual.risp_hits + mean * strength) / (actual.risp_pa + strength),
        )

    @pytest.mark.parametrize(
        "counts",
        [
            [(0, 9)] * 3,
            [(4, 4)],
            [(0, 50), (50, 50)],
            [(25, 100)] * 9,
            [(1, 9), (7, 9), (3 * 10**7, 10**8), (2, 30)],
        ],
        ids=["no_hits", "only_hits", "opposites", "all_alike", "one_giant"],
    )
    def test_extreme_counts(self, spark, counts):
        players = create_local_df(spark, counts, {"hits": "bigint", "tries": "bigint"})
        self.assert_most_likely(
            counts, *shrinkage.fit_beta_prior(players, "hits", "tries")
        )

    def test_forecasts_have_lower_log_loss_than_league_baseline(self, spark, large_dir):
        actual = estimates.forecast_matchups(spark, large_dir).toPandas()
        history = query(
            large_dir, "SELECT result FROM at_bats WHERE game_date < '2023-07-01'"
        ).result

        def log_loss(successes: pd.Series, prob: pd.Series | float) -> float:
            return -(
                successes * np.log(prob)
                + (actual.plate_appearances - successes) * np.log1p(-prob)
            ).sum()

        on_base = actual.times_on_base
        strikeouts = actual.strikeouts
        assert log_loss(on_base, actual.on_base_chance) < log_loss(
            on_base, history.isin(ON_BASE).mean()
        )
        assert log_loss(strikeouts, actual.strikeout_chance) < log_loss(
            strikeouts, (history == "strikeout").mean()
        )

    def test_forecasts_every_holdout_matchup(self, spark, rough_dir, either_key_size):
        actual = values(estimates.forecast_matchups(spark, rough_dir))
        expected = query(
            rough_dir,
            f"SELECT pitcher_id, batter_id, count(*), count(*) FILTER (result IN {tuple(ON_BASE)}), "
            "count(*) FILTER (result = 'strikeout') FROM at_bats WHERE game_date >= '2023-07-01' "
            "GROUP BY ALL ORDER BY ALL",
        )
        assert [list(row[:5]) for row in actual] == expected.to_numpy().tolist()
        assert all(0 < prob < 1 for row in actual for prob in row[5:])

    def test_bootstrap_interval_matches_normal_approximation(self, spark, data_dir):
        at_bats = query(data_dir, "FROM at_bats")
        weights = (
            at_bats.result.map(EXPECTED_WOBA_WEIGHTS)
            .fillna(0)
            .groupby(at_bats.batter_id)
        )
        stats = pd.DataFrame(
            {"n": weights.size(), "woba": weights.mean(), "sd": weights.std(ddof=0)}
        ).query("n >= 50")
        actual = (
            estimates.bootstrap_woba_intervals(spark, data_dir)
            .toPandas()
            .set_index("batter_id")
            .sort_index()
        )
        std_error = stats.sd / np.sqrt(stats.n)
        assert actual.plate_appearances.to_dict() == stats.n.to_dict()
        assert np.allclose(actual.woba, stats.woba)
        lower_is_close = (
            actual.woba_low - (stats.woba - 1.96 * std_error)
        ).abs() <= std_error / 2
        upper_is_close = (
            actual.woba_high - (stats.woba + 1.96 * std_error)
        ).abs() <= std_error / 2
        assert (lower_is_close & upper_is_close).mean() >= 0.95

    def test_bootstrap_is_deterministic_per_seed(self, spark):
        plays = builders.make_results(
            single=20, double=7, walk=9, home_run=4, field_out=40
        )
        plays += [{"batter_id": -5, "result": "home_run"}] * 50
        at_bats = builders.at_bats(spark, plays)
        baseline = values(shrinkage.bootstrap_woba_intervals(at_bats))
        assert baseline[0] == (-5, 50, 1.95, 1.95, 1.95)
        assert (
            values(shrinkage.bootstrap_woba_intervals(at_bats.repartition(5)))
            == baseline
        )
        assert values(shrinkage.bootstrap_woba_intervals(at_bats, seed=1)) != baseline


class TestSwings:
    @pytest.fixture(params=["medium_dir", "large_dir"])
    def sample_dir(self, request) -> str:
        return request.getfixturevalue(request.param)

    def test_whiff_model_auc_and_calibration_on_holdout(self, spark, sample_dir):
        predictions = estimates.predict_whiffs(spark, sample_dir).toPandas()
        assert compute_roc_auc(predictions.whiff, predictions.whiff_chance) >= 0.62
        assert predictions.whiff_chance.mean() == pytest.approx(
            predictions.whiff.mean(), abs=0.03
        )

    def test_hit_model_auc_and_calibration_on_holdout(self, spark, sample_dir):
        predictions = estimates.expected_hits_from_contact(spark, sample_dir).toPandas()
        assert compute_roc_auc(predictions.is_hit, predictions.hit_chance) >= 0.76
        assert predictions.hit_chance.mean() == pytest.approx(
            predictions.is_hit.mean(), abs=0.05
        )

    @pytest.mark.parametrize(
        ("plan", "condition"),
        [
            (
                estimates.predict_whiffs,
                "regexp_full_match(pitch_result, 'swinging_strike.*|foul.*|hit_into_play')",
            ),
            (
                estimates.expected_hits_from_contact,
                "pitch_result = 'hit_into_play' AND exit_velocity + launch_angle IS NOT NULL",
            ),
        ],
        ids=["whiffs", "hits"],
    )
    def test_scores_every_eligible_holdout_pitch(
        self, spark, rough_dir, plan, condition
    ):
        actual = values(plan(spark, rough_dir))
        expected = query(
            rough_dir,
            f"SELECT pitch_id FROM pitches WHERE game_date >= '2023-07-25' AND {condition}",
        )
        assert [row[0] for row in actual] == sorted(expected.pitch_id)
        assert all(0 <= row[-1] <= 1 for row in actual)

    @pytest.mark.parametrize(
        ("history", "chance"), [([], 0.5), ([{"pitch_result": "foul"}], 0.0)]
    )
    def test_whiff_model_handles_empty_or_single_class_training_data(
        self, spark, history, chance
    ):
        holdout_df = builders.pitches(
            spark, [{"pitch_result": "swinging_strike", "pitch_type": None}]
        )
        assert values(
            swings.predict_whiffs(builders.pitches(spark, history), holdout_df)
        ) == [(1, True, chance)]

    def test_contact_luck_is_z_score_of_hits(self, spark, data_dir):
        batted_balls = estimates.expected_hits_from_contact(spark, data_dir).toPandas()
        actual = {
            row[0]: row[1:] for row in estimates.contact_luck(spark, data_dir).collect()
        }
        qualified = {
            batter: group
            for batter, group in batted_balls.groupby("batter_id")
            if len(group) >= 10
        }
        assert actual and actual.keys() == qualified.keys()
        for batter, group in qualified.items():
            hits, probs = group.is_hit.sum(), group.hit_chance
            z_score = (hits - probs.sum()) / math.sqrt((probs * (1 - probs)).sum())
            assert actual[batter] == pytest.approx(
                (len(group), hits, probs.sum(), z_score)
            )


@pytest.fixture(scope="module")
def stakes(spark, medium_dir) -> pd.DataFrame:
    """Return the leverage index by game state for the sample plays plus four rare situations added once each."""
    rare = [
        {"inning": 8},
        {"inning": 2, "home_score": 9},
        {"inning": 5, "home_score": 2},
        {"inning": 9},
    ]
    rare_df = builders.at_bats(
        spark,
        [
            {**play, "game_id": -1, "half_inning": "bot", **make_runner_flags("123")}
            for play in rare
        ],
    )
    leverage_df = leverage.leverage_index(
        scan_table(spark, medium_dir, "at_bats").union(rare_df)
    ).toPandas()
    return leverage_df.set_index(
        ["inning_group", "half_inning", "outs", "base_state", "home_lead"]
    ).sort_index()


class TestLeverage:
    def test_late_close_games_have_higher_leverage_than_early_blowouts(self, stakes):
        bases_loaded = stakes.leverage[:, "bot", 0, "123"]
        assert (
            bases_loaded[9, 0] > 1.5
            and bases_loaded[8, 0] > 1.5 > bases_loaded[5, 2] > bases_loaded[2, 4]
        )
        assert 0.7 < stakes.leverage[1, "top", 0, "___", 0] < 1
        assert np.average(stakes.leverage, weights=stakes.situations) == pytest.approx(
            1
        )

    def test_highest_leverage_states_are_late_and_close_with_runners_on(self, stakes):
        top = stakes.nlargest(10, "leverage").reset_index()
        assert (
            (top.inning_group >= 8).all()
            and (top.home_lead.abs() <= 2).all()
            and (top.base_state != "___").all()
        )

    def test_home_run_or_strikeout_game_matches_hand_computed_values(self):
        transitions = np.zeros((24, 25, 5))
        for state in range(24):
            transitions[state, state, 1] = transitions[state, min(state + 8, 24), 0] = (
                0.5
            )
        # Tied with two outs in the bottom of the ninth, the home win probability is 3/4 and moves to 1 or 1/2.
        # When trailing by one run, it is 3/8.
        behind, tied, ahead = leverage.compute_expected_swings(transitions)[
            8, 1, 19:22, 16
        ]
        assert (behind, tied, ahead) == pytest.approx((0.375, 0.25, 0))


class TestRepertoires:
    def test_classifies_many_pitch_types_for_unseen_pitcher(self, spark):
        profiles = [
            {
                "pitch_type": f"T{n}",
                "release_speed": str(50 + 8 * (n % 8)),
                "pfx_z": n // 8 * 1.0,
            }
            for n in range(40)
        ]
        holdout_df = builders.feed(
            spark, [{**profile, "pitcher": 99} for profile in profiles]
        )
        predictions = repertoires.classify_pitch_types(
            builders.feed(spark, profiles * 100), holdout_df
        )
        assert predictions.where("predicted_type = pitch_type").count() == 40

    def test_matchups_are_aggregated_by_pitcher_style(self, spark, either_key_size):
        styles = create_local_df(
            spark, [(1, 0), (2, 0), (3, 1)], {"pitcher_id": "bigint", "style": "int"}
        )
        matchups = [(1, "double"), (2, None), (3, "single"), (4, "single")] * 10
        at_bats = builders.at_bats(
            spark,
            [{"pitcher_id": pitcher, "result": result} for pitcher, result in matchups],
        )
        actual = repertoires.batters_against_styles(at_bats, styles)
        assert values(actual, "style", "plate_appearances", "hits", "slg") == [
            (0, 20, 10, 1.0)
        ]

    @pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "rough_dir"])
    def test_pitch_type_accuracy_on_holdout(self, request, spark, folder):
        data_dir = request.getfixturevalue(folder)
        predictions = estimates.classify_pitch_types(spark, data_dir).toPandas()
        feed = query(
            data_dir,
            "SELECT pitch_type, coalesce(game_date < '2023-08-24', false) AS early FROM pitch_feed",
        )
        train_labels = feed.pitch_type[feed.early].dropna()
        assert len(predictions) == len(feed) - len(train_labels)
        assert set(predictions.predicted_type) <= set(train_labels)
        labelled = predictions.dropna(subset="pitch_type")
        assert (labelled.predicted_type == labelled.pitch_type).mean() >= 0.9

    def test_prediction_ignores_existing_pitch_type_label(
        self, spark, small_dir, either_key_size
    ):
        history = scan_feed(spark, small_dir)
        curveball = {
            "p_throws": "R",
            "release_speed": "77",
            "release_spin_rate": 2550,
            "pfx_x": 0.76,
            "pfx_z": -0.8,
        }
        rows = [
            {**curveball, "pitch_type": "FF"},
            {**curveball, "pitcher": None, "pfx_x": float("nan")},
        ]
        assert (
            values(
                repertoires.classify_pitch_types(
                    history, builders.feed(spark, rows * 8)
                ),
                "predicted_type",
            )
            == [("CU",)] * 16
        )

    @pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "large_dir"])
    def test_style_clusters_are_compact_and_converged(self, request, spark, folder):
        data_dir = request.getfixturevalue(folder)
        actual = (
            estimates.cluster_pitcher_styles(spark, data_dir)
            .toPandas()
            .sort_values("pitcher_id")
        )
        pitches = query(data_dir, "SELECT pitcher_id, pitch_type FROM pitches")
        counts = pd.crosstab(pitches.pitcher_id, pitches.pitch_type)
        counts = counts[counts.sum(axis=1) >= 50]
        shares = counts.div(counts.sum(axis=1), axis=0).reindex(
            columns="FF SI SL CH FC CU ST".split(), fill_value=0
        )
        mixes = np.stack(actual.pitch_mix)
        styles = actual["style"].to_numpy()
        assert actual.typed_pitches.tolist() == counts.sum(axis=1).tolist()
        assert np.array_equal(mixes, shares)

        assert set(styles) == set(range(6))
        distances = np.stack(
            [
                ((mixes - mixes[styles == style].mean(axis=0)) ** 2).sum(axis=1)
                for style in range(6)
            ]
        )
        assigned_distances = distances[styles, np.arange(len(styles))]
        assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.95
        assert (
            assigned_distances.sum() <= 0.62 * ((mixes - mixes.mean(axis=0)) ** 2).sum()
        )

    @pytest.mark.parametrize("kinds", [1, 3, 6])
    def test_assigns_one_style_per_distinct_pitch_mix(self, spark, kinds):
        pitch_types = ["FF"] * 40 + ["FF", "SI", "SL", "CH", "FC", "KN"][:kinds]
        rows = [
            {"pitcher_id": pitcher, "pitch_type": code}
            for pitcher, code in enumerate(pitch_types)
        ] * 50
        actual = repertoires.cluster_pitcher_styles(
            builders.pitches(spark, rows)
        ).collect()
        assert (
            len({row.style for row in actual})
            == len({(tuple(row.pitch_mix), row.style) for row in actual})
            == kinds
        )


class TestBattingOrder:
    @staticmethod
    def hitters_of(seed: int) -> tuple[np.ndarray, np.ndarray]:
        rates = np.random.default_rng(seed).dirichlet([45, 14, 4, 1, 3, 9, 22], size=9)
        return rates, np.tensordot(
            rates, batting_order.build_default_transitions(), axes=1
        )

    def test_expected_runs_match_monte_carlo_simulation(self):
        rates, transitions = self.hitters_of(0)
        num_games = 20_000
        rng = np.random.default_rng(0)
        runs = 0
        batter_index = 0
        outcomes = [
            iter(rng.choice(7, size=6 * num_games, p=batter_rates))
            for batter_rates in rates
        ]
        for _ in range(num_games):
            batter_index = 0
            for _ in range(9):
                outs, bases = 0, set()
                while outs < 3:
                    outcome, batter_index = (
                        next(outcomes[batter_index % 9]),
                        batter_index + 1,
                    )
                    if outcome == batting_order.FREE_PASS:
                        bases.add(min({1, 2, 3, 4} - bases))
                    elif 1 <= outcome <= 4:
                        bases = {base + outcome for base in {0, *bases}}
                    else:
                        outs += 1
                    runs, bases = runs + sum(base > 3 for base in bases), {
                        base for base in bases if base <= 3
                    }
        expected_runs = batting_order.runs_per_game(transitions, np.arange(9)[None])[
            0, 0
        ]
        assert expected_runs == pytest.approx(runs / num_games, abs=0.06)

    def test_hill_climb_finds_near_optimal_order(self):
        _, transitions = self.hitters_of(1)
        cycles = np.array([(0, *others) for others in permutations(range(1, 9))])
        best_runs = max(
            batting_order.runs_per_game(transitions, batch).max()
            for batch in np.array_split(cycles, 200)
        )
        order, runs = batting_order.hill_climb(transitions, np.arange(9))
        assert sorted(order) == list(range(9))
        assert runs == pytest.approx(
            batting_order.runs_per_game(transitions, order[None])[0, 0]
        )
        assert best_runs - 0.002 <= runs <= best_runs + 1e-6

    def test_converges_for_low_out_rate_and_raises_for_zero(self):
        def compute_runs(p_out: float) -> float:
            transitions = np.tensordot(
                np.tile([p_out, 0, 0, 0, 1 - p_out, 0, 0], (9, 1)),
                batting_order.build_default_transitions(),
                1,
            )
            return batting_order.runs_per_game(transitions, np.arange(9)[None])[0, 0]

        assert compute_runs(0.01) == pytest.approx(27 * 99)
        with pytest.raises(ArithmeticError):
            compute_runs(0)

    def test_lineups_exclude_placeholder_batter(self, spark, medium_dir):
        placeholder_id = query(
            medium_dir, "SELECT mode(batter_id) AS id FROM at_bats"
        ).id[0]
        selected_ids = {
            row.batter_id
            for row in estimates.optimize_batting_order(spark, medium_dir).collect()
        }
        assert len(selected_ids) > 9 and placeholder_id not in selected_ids

    def test_selects_most_frequent_batters_and_does_not_reduce_expected_runs(
        self, spark, data_dir
    ):
        appearances = query(
            data_dir,
            """SELECT team_id, player_id, count(at_bat_id) AS batted
               FROM (FROM lineups WHERE team_id IS NOT NULL AND player_id IS NOT NULL AND batting_order BETWEEN 1 AND 9
                     QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY batting_order, lineup_id) = 1
                    ) AS entry
               LEFT JOIN at_bats ON at_bats.game_id = entry.game_id AND batter_id = player_id
               WHERE player_id NOT IN (
                   SELECT player_id FROM (SELECT player_id, count(DISTINCT team_id) > 1 AS both_sides FROM lineups
                                          WHERE player_id IS NOT NULL AND batting_order BETWEEN 1 AND 9
                                          GROUP BY player_id, game_id)
                   GROUP BY 1 HAVING sum(both_sides::INT) >= 2 AND 10 * sum(both_sides::INT) >= count(*))
               GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY batted DESC, player_id) <= 9""",
        )
        teams = defaultdict(list)
        for row in estimates.optimize_batting_order(spark, data_dir).collect():
            teams[row.team_id].append(row)
        selected = [
            (row.team_id, row.batter_id, row.plate_appearances)
            for rows in teams.values()
            for row in rows
        ]
        assert Counter(row for row in selected if row[1] is not None) == Counter(
            appearances.itertuples(False, None)
        )
        for rows in teams.values():
            assert sorted(row.batting_order for row in rows) == list(range(1, 10))
            assert sorted(row.usual_slot for row in rows) == list(range(1, 10))
            assert rows[0].runs_per_game >= rows[0].usual_runs_per_game > 0


def test_approx_opponent_counts_are_within_tolerance(spark, large_dir, rough_dir):
    for data_dir in (large_dir, rough_dir):
        expected = query(
            data_dir,
            """SELECT batter_id, period, count(*), count(DISTINCT pitcher_id), count(DISTINCT game_id)
               FROM (SELECT *, unnest([strftime(game_date, '%Y-%m'), 'all']) AS period
                     FROM at_bats WHERE game_date IS NOT NULL)
               GROUP BY ALL ORDER BY ALL""",
        ).to_numpy()
        actual = np.array(
            values(hitters.approx_opponents_faced(spark, data_dir)), dtype=object
        )
        assert np.array_equal(actual[:, :3], expected[:, :3])
        assert (
            abs(actual[:, 3:] - expected[:, 3:])
            <= np.maximum(1, expected[:, 3:] * 0.05)
        ).all()
