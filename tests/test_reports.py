"""Report tests with hand-calculated results, to catch logic errors shared by the Spark code and the SQL."""

from datetime import timedelta
from decimal import Decimal

import pytest

from pitchlake.operators import (
    batting,
    lineups,
    matchups,
    pitching,
    runs,
    situations,
    strategy,
    trends,
    wins,
)
from pitchlake.schemas import GAMES, LINEUPS
from tests import builders
from tests.builders import GAME_DATE, make_results, make_runner_flags, values


def make_batter_plays(batter_id: int, plays: list[dict], **shared) -> list[dict]:
    return [{"batter_id": batter_id, **shared, **play} for play in plays]


def make_daily_games(*hits_per_game: int, plate_appearances: int = 4) -> list[dict]:
    """Build plays for one game per day, with game IDs decreasing as dates increase."""
    return [
        {**play, "game_id": 1000 - day, "game_date": GAME_DATE + timedelta(day)}
        for day, hits in enumerate(hits_per_game)
        for play in make_results(single=hits, field_out=plate_appearances - hits)
    ]


def test_batting_line(spark):
    results = make_results(
        single=3,
        double=1,
        triple=1,
        home_run=1,
        walk=2,
        hbp=1,
        strikeout=4,
        sac_fly=1,
        field_out=6,
    )
    plays = (
        make_batter_plays(1, results)
        + make_batter_plays(2, results[:19])
        + make_batter_plays(3, make_results(walk=20))
    )
    assert list(
        map(
            tuple, batting.batting_performance(builders.at_bats(spark, plays)).collect()
        )
    ) == [
        (3, 20, 0, 0, 20, 0, None, 1.0, None, None, 0.0, 1.0),
        (1, 20, 6, 1, 2, 4, 0.333, 0.45, 0.667, 1.117, 0.2, 0.1),
    ]


def test_season_woba_includes_batters_below_the_minimum(spark):
    plays = make_batter_plays(
        1, make_results(walk=5, field_out=15)
    ) + make_batter_plays(2, make_results(home_run=4))
    assert values(batting.batter_woba(builders.at_bats(spark, plays))) == [
        (1, 2023, 20, 0.18, 0.475)
    ]


def test_clutch_delta_subtracts_rounded_averages(spark):
    bases_empty_plays = make_results(single=7, walk=4, hbp=1, field_out=26)
    risp_plays = [
        {**play, **make_runner_flags("_2_")}
        for play in make_results(single=8, field_out=4)
    ]
    plays = make_batter_plays(1, bases_empty_plays + risp_plays) + make_batter_plays(
        2, bases_empty_plays * 2 + risp_plays[:9]
    )
    actual = values(situations.clutch_hitting(builders.at_bats(spark, plays)))
    assert actual == [(1, 1, 50, 0.333, 12, 0.667, 0, None, 0, None, 0, None, 0.334)]


def test_ranks_compare_unrounded_averages(spark, either_key_size):
    plays = [
        play
        for batter_id, (hits, at_bats) in enumerate([(333, 1000), (5, 15), (4, 12)])
        for play in make_batter_plays(
            batter_id,
            make_results(single=hits, field_out=at_bats - hits),
            **make_runner_flags("__3")
        )
    ]
    at_bats_df = builders.at_bats(spark, plays)
    leaders_df = situations.clutch_hitting(at_bats_df, min_pa=1)
    assert values(leaders_df, "risp_rank", "batter_id", "risp_avg") == [
        (1, 1, 0.333),
        (1, 2, 0.333),
        (3, 0, 0.333),
    ]
    ranked_df = situations.rank_by_risp(
        situations.aggregate_situational_totals(at_bats_df)
    )
    assert values(ranked_df, "risp_rank", "batter_id") == [(1, 1), (1, 2), (3, 0)]
    assert values(
        situations.clutch_hitting(at_bats_df, min_pa=1, k=1), "batter_id"
    ) == [(1,)]


def test_matchup_rates_are_per_pitch(spark):
    pitches = [
        {"pitch_result": "swinging_strike"},
        {"pitch_result": "swinging_strike_blocked"},
        {"pitch_result": "called_strike"},
        {"pitch_result": "foul", "launch_angle": -30.5},
        {"pitch_result": "hit_into_play", "hit_type": "home_run", "launch_angle": 30},
        *[{"pitch_type": "SL"}] * 2,
        *[{"pitch_type": None}] * 3,
    ]
    actual = values(matchups.pitcher_batter_matchups(builders.pitches(spark, pitches)))
    assert actual == [(20, 10, "FF", 5, None, 0.4, 0.2, 0.6, 1, 1, 1.0, 1, None, -0.3)]


def test_heat_map_smooths_over_adjacent_cells_only(spark):
    samples = [
        (-0.001, "swinging_strike"),
        (0.0, "ball"),
        (0.499, "ball"),
        (0.5, "ball"),
    ]
    pitches_df = builders.pitches(
        spark,
        [{"plate_x": x, "plate_z": 2, "pitch_result": result} for x, result in samples],
    )
    actual = values(
        matchups.plate_location_heat_map(pitches_df),
        "cell_x",
        "share_of_type",
        "smoothed_whiff_rate",
    )
    assert actual == [(-1, 0.25, 0.333), (0, 0.5, 0.25), (1, 0.25, 0.0)]


def test_fouls_stop_counting_at_two_strikes(spark):
    pitches = [
        {"pitch_result": result}
        for result in ("ball", "foul", "foul", "foul", "swinging_strike")
    ]
    pitches[0]["pitch_type"] = None
    splits_df = pitching.count_splits(builders.pitches(spark, pitches))
    actual = values(splits_df, "balls", "strikes", "pitches_thrown", "whiff_rate")
    assert actual == [(1, 0, 1, 0.0), (1, 1, 1, 0.0), (1, 2, 2, 0.5)]


def test_velocity_baseline_covers_previous_fifteen_days(spark, either_key_size):
    outings = [(1, 0, 80), (2, 1, 90), (2, 1, 93), (3, 16, 95), (4, 16, 99)]
    pitches = [
        {
            "game_id": game_id,
            "game_date": GAME_DATE + timedelta(day),
            "velocity_mph": mph,
        }
        for game_id, day, mph in outings
    ]
    trend_df = pitching.pitcher_velocity_trends(builders.pitches(spark, pitches))
    actual = values(trend_df, "game_id", "baseline_fastballs", "velocity_change")
    assert actual == [(1, 0, None), (2, 1, 11.5), (3, 2, 3.5), (4, 2, 7.5)]


def test_rolling_window_counts_games_not_days(spark, either_key_size):
    plays = [
        {
            **play,
            "game_id": game_id,
            "game_date": GAME_DATE + timedelta(min(game_id, 15) * 9),
        }
        for game_id in range(1, 17)
        for play in (
            make_results(home_run=4)
            if game_id == 1
            else make_results(single=1, field_out=3)
        )
    ]
    report_df = trends.rolling_trends(builders.at_bats(spark, plays))
    assert values(
        report_df,
        "game_seq",
        "rolling_avg",
        "rolling_slg",
        "rolling_ops",
        "rolling_15g_hr",
    ) == [
        (15, 0.3, 0.5, 0.8, 4),
        (16, 0.25, 0.25, 0.5, 0),
    ]


def test_neutral_game_ends_hot_or_cold_streak(spark, either_key_size):
    at_bats_df = builders.at_bats(spark, make_daily_games(2, 4, 1, 3, *[0] * 12, 2))
    assert values(
        trends.detect_streaks(at_bats_df, games=1),
        "first_game_seq",
        "label",
        "games",
        "extreme_avg",
    ) == [
        (1, "hot", 2, 1.0),
        (4, "hot", 1, 0.75),
        (5, "cold", 12, 0.0),
        (17, "hot", 1, 0.5),
    ]


def test_longest_hitting_streak_breaks_ties_by_earliest_start(spark, either_key_size):
    plays = make_batter_plays(
        1, make_daily_games(0, 1, 1, 0, 2, 3, 0, 1)
    ) + make_batter_plays(2, make_daily_games(0, 0))
    assert values(trends.hitting_streaks(builders.at_bats(spark, plays))) == [
        (1, 8, 2, GAME_DATE + timedelta(1), GAME_DATE + timedelta(2), 1),
        (2, 2, 0, None, None, 0),
    ]


def test_duplicate_lineup_entries_count_once_in_lowest_slot(spark):
    entries = [
        {"game_id": 1, "player_id": 10, "batting_order": slot}
        for slot in (0, 4, 4, 7, None)
    ]
    lineups_df = builders.table(spark, LINEUPS.columns, entries)
    at_bats_df = builders.at_bats(
        spark, [*make_results(double=1, field_out=1), {"batter_id": 11}]
    )
    result_df = lineups.lineup_slot_performance(at_bats_df, lineups_df)
    assert values(result_df, "batting_order", "plate_appearances", "ops", "woba") == [
        (4, 2, 1.5, 0.62)
    ]


def test_run_expectancy_by_base_out_state(spark):
    plays = [
        *(
            {**make_runner_flags("123"), "runs_scored": runs_scored}
            for runs_scored in (4, 0, 1)
        ),
        make_runner_flags("1__"),
        {"runner_on_1b": True, "runner_on_2b": None},
        {"outs_before": 3},
    ]
    assert values(runs.run_expectancy(builders.at_bats(spark, plays))) == [
        ("123", 0, 3, 1.667, 0.667, 4.0, 5, 1),
        ("1__", 0, 1, 0.0, 0.0, 0.0, 0, 2),
        ("___", 0, 1, 0.0, 0.0, 0.0, 0, 2),
    ]


@pytest.fixture
def two_innings(spark):
    """Return at-bats for a two-run inning, a one-run inning and a final half-inning, with every play duplicated."""
    plays = [
        {"result": "single"},
        {"result": "home_run", "runs_scored": 2, **make_runner_flags("1__")},
        {},
        {"outs_before": 1, "result": "double"},
        {"inning": 2, "result": "double"},
        {
            "inning": 2,
            "runs_scored": 1,
            "result": "sac_bunt",
            **make_runner_flags("_2_"),
        },
        {"inning": 3, "runs_scored": 9},
    ]
    return builders.at_bats(
        spark, [{**play, "at_bat_number": i} for i, play in enumerate(plays)] * 2
    )


def test_run_expectancy_to_inning_end(two_innings):
    matrix_df = runs.run_expectancy_to_inning_end(two_innings)
    actual = values(matrix_df, "base_state", "outs", "situations", "avg_runs_expected")
    assert actual == [
        ("1__", 0, 1, 2.0),
        ("_2_", 0, 1, 1.0),
        ("___", 0, 3, 1.0),
        ("___", 1, 1, 0.0),
    ]


def test_run_values(two_innings):
    actual = dict(values(runs.run_value_by_result(two_innings), "result", "runs_added"))
    assert actual == {
        "single": 1,
        "home_run": 1,
        "field_out": -1,
        "double": 0,
        "sac_bunt": 0,
    }


def test_strategy_metrics_are_null_for_unobserved_states(two_innings):
    assert values(strategy.steal_break_even(two_innings)) == [
        ("1__", 0, 2, 2.0, 1.0, 0.0, 2.0),
        ("_2_", 0, 3, 1.0, None, 0.0, None),
    ]
    assert values(
        strategy.intentional_walk_cost(two_innings),
        "base_state",
        "outs",
        "state_after",
        "cost",
    ) == [
        ("1__", 0, "12_", None),
        ("_2_", 0, "12_", None),
        ("___", 0, "1__", 1.0),
        ("___", 1, "1__", None),
    ]


def test_win_probability_is_credited_to_batting_team(spark):
    final_scores = [
        {"game_id": game_id, "home_score": home_score, "away_score": 2}
        for game_id, home_score in enumerate((3, 1, 1, 2))
    ]
    at_bats_df = builders.at_bats(
        spark, [{"game_id": game_id, "batter_id": game_id} for game_id in range(4)]
    )
    result_df = wins.win_probability_added(
        at_bats_df, builders.table(spark, GAMES.columns, final_scores)
    )
    assert values(result_df, "batter_id", "wins_added") == list(
        enumerate(map(Decimal, ["-0.667", "0.333", "0.333"]))
    )
