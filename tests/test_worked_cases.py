"""Query tests on small synthetic datasets with hand-calculated expected values."""

from datetime import timedelta

import pytest

from pitchlake.plans import audits, hitters, pitchers, scoring
from pitchlake.schemas import TABLES
from tests import builders
from tests.builders import (
    GAME_DATE,
    make_results,
    make_runner_flags,
    values,
    write_parquet_file,
)

# 20 plate appearances: AVG 4/16, OBP 8/20, SLG 7/16.
BATTING_LINE_RESULTS = make_results(
    single=3, home_run=1, walk=4, strikeout=5, field_out=7
)
EXPECTED_SLASH_LINE = (0.25, 0.4, 0.438, 0.838)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on tables given as lists of rows."""

    def run_plan(plan, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            build_df = getattr(
                builders,
                name,
                lambda spark, rows: builders.table(spark, TABLES[name].columns, rows),
            )
            write_parquet_file(build_df(spark, rows), tmp_path / f"{name}.parquet")
        return values(plan(spark, str(tmp_path)))

    return run_plan


def with_defaults(rows: list[dict], **defaults) -> list[dict]:
    return [{**defaults, **row} for row in rows]


def make_pitch_outcomes(*outcomes: str | None, **columns) -> list[dict]:
    return [{"pitch_result": outcome, **columns} for outcome in outcomes]


def test_official_batting_lines_ignore_duplicate_loads(run):
    special_plays = [
        {"result": "other", "hit_type": event}
        for event in ("intent_walk", "caught_stealing_2b")
    ]
    plays = [
        *BATTING_LINE_RESULTS,
        *make_results(hbp=1, sac_fly=1, sac_bunt=1),
        *special_plays,
    ]
    plays = [{**play, "at_bat_number": i} for i, play in enumerate(plays)]
    # OBP is 10/23: the sacrifice bunt and caught stealing are excluded from the denominator.
    expected = [(10, 2023, 24, 16, 4, 5, 0.25, 0.435, 0.438, 0.872)]
    assert run(hitters.official_batting_lines, at_bats=plays) == expected
    assert run(hitters.official_batting_lines, at_bats=plays * 2) == expected


def test_platoon_splits(run):
    plays = [
        *BATTING_LINE_RESULTS,
        *with_defaults(BATTING_LINE_RESULTS[:9], pitcher_id=21),
        *with_defaults(BATTING_LINE_RESULTS[9:], pitcher_id=22),
        {"pitcher_id": 23},
    ]
    players = [
        {"player_id": player_id, "throws": hand, "bats": "S"}
        for player_id, hand in ((10, "R"), (20, "L"), (21, "l"), (23, "R"))
    ]
    assert run(hitters.platoon_splits, at_bats=plays, players=players) == [
        (10, hand, "S", 20, 4, *EXPECTED_SLASH_LINE, 0.25) for hand in ("L", "unknown")
    ]


def test_team_rollup_distinguishes_null_division_from_subtotal(run):
    plays = [
        {"result": "home_run"},
        {"half_inning": "bot"},
        {"half_inning": "mid"},
        {"game_id": 2},
    ]
    teams = with_defaults(
        [{"team_id": 1, "division": "East"}, {"team_id": 2}],
        league="AL",
        season_year=2023,
    )
    games = [{"game_id": 1, "away_team_id": 1, "home_team_id": 2}]
    away_stats = (1, 1, 1, 1, 1, 4, 5)
    home_stats = (1, 0, 0, 0, 0, 0, 0)
    total_stats = (2, 1, 1, 0.5, 0.5, 2, 2.5)
    assert run(
        hitters.team_batting_rollup, at_bats=plays, teams=teams, games=games
    ) == [
        ("division", 2023, "AL", "East", None, *away_stats),
        ("division", 2023, "AL", None, None, *home_stats),
        ("league", 2023, "AL", None, None, *total_stats),
        ("season", 2023, None, None, None, *total_stats),
        ("team", 2023, "AL", "East", 1, *away_stats),
        ("team", 2023, "AL", None, 2, *home_stats),
    ]


def test_weak_slots_are_measured_against_all_teams(run):
    entries = [(10, 1, 1), (11, 1, 2), (12, 2, 2), (10, 2, 5)]
    lineups = [
        dict(
            zip(("player_id", "team_id", "batting_order"), entry),
            lineup_id=i,
            game_id=1,
        )
        for i, entry in enumerate(entries)
    ]
    plays = [
        *BATTING_LINE_RESULTS,
        *with_defaults(BATTING_LINE_RESULTS, batter_id=11),
        *with_defaults(make_results(single=4), batter_id=12),
    ]
    # Slot 2 across all teams: OBP 12/24, SLG 11/20.
    assert run(hitters.weak_lineup_slots, at_bats=plays, lineups=lineups) == [
        (1, 1, 20, 0.838, 0.838, 0, 2),
        (1, 2, 20, 0.838, 1.05, -0.212, 1),
    ]


def test_zone_matchups(run):
    middle_zone_pitches = [
        *make_pitch_outcomes("swinging_strike_blocked", velocity_mph=90.1),
        *make_pitch_outcomes("called_strike", "foul", None),
        *make_pitch_outcomes(
            "hit_into_play", hit_type="home_run", velocity_mph=90.2, exit_velocity=101
        ),
        *make_pitch_outcomes("hit_into_play", hit_type="field_out", exit_velocity=80),
    ]
    pitches = [
        *with_defaults(middle_zone_pitches, zone=5),
        *make_pitch_outcomes("ball", "ball", zone=11),
        *make_pitch_outcomes("ball", "ball", "ball"),
    ]
    assert run(pitchers.zone_matchups, pitches=pitches) == [
        (20, "FF", 5, 6, 0.167, 0.167, 0.333, 2, 1, 0.5, 90.2, 90.5)
    ]


def test_zone_grid_requires_three_pitches_per_zone(run):
    pitches = [
        *make_pitch_outcomes("swinging_strike", "ball", None, zone=1),
        *make_pitch_outcomes("swinging_strike", "swinging_strike", zone=2),
        *make_pitch_outcomes("ball", "ball", "ball", zone=14, pitch_type=None),
        *make_pitch_outcomes("ball", zone=10),
    ]
    assert run(pitchers.batter_zone_grid, pitches=pitches) == [
        (10, 8, 0.333, *[None] * 11, 0)
    ]


def test_plate_discipline(run):
    in_zone_pitches = make_pitch_outcomes(
        *["swinging_strike"] * 3, *["foul"] * 15, *["called_strike"] * 12, None, zone=5
    )
    out_of_zone_pitches = make_pitch_outcomes(
        *["swinging_strike"] * 4, "hit_into_play", *["ball"] * 15, zone=12
    )
    assert run(
        pitchers.plate_discipline, pitches=in_zone_pitches + out_of_zone_pitches
    ) == [(10, 50, 23, 0.46, 0.6, 0.25, 0.304, 0.167, 0.8)]


def test_arsenal_share_denominator_includes_pitch_types_below_minimum(run):
    pitches = [
        *make_pitch_outcomes("swinging_strike", "ball", "ball", velocity_mph=95),
        *make_pitch_outcomes("ball", pitch_type="SL"),
        *make_pitch_outcomes("ball", pitch_type=None),
        *make_pitch_outcomes("ball", "ball", "ball", pitcher_id=21, velocity_mph=90),
        *make_pitch_outcomes("ball", "ball", "ball", pitcher_id=22),
    ]
    assert run(pitchers.pitcher_arsenal, pitches=pitches) == [
        (20, "FF", 3, 0.75, 0.333, 95, 1),
        (21, "FF", 3, 1, 0, 90, 0.5),
        (22, "FF", 3, 1, 0, None, None),
    ]


def test_best_pitch_breaks_ties_by_hits_allowed(run):
    pitches = [
        *make_pitch_outcomes("called_strike", "ball", pitch_type="CH"),
        *make_pitch_outcomes("hit_into_play", pitch_type="CH", hit_type="single"),
        *make_pitch_outcomes("swinging_strike", "ball", "ball", pitch_type="SL"),
        *make_pitch_outcomes("ball", "ball", "ball", "ball"),
        *make_pitch_outcomes("called_strike", "called_strike", pitch_type="CU"),
        *make_pitch_outcomes("ball", "ball", "ball", batter_id=11),
    ]
    assert run(pitchers.best_pitch_against_batter, pitches=pitches) == [
        (20, 10, "SL", 3, 0.333, 0.333, 3, "CH", 0),
        (20, 11, "FF", 3, 0, 0, 1, None, None),
    ]


def test_bunt_is_compared_with_other_plays_in_same_base_out_state(run):
    innings = [("sac_bunt", 1), ("single", 3), (None, 0)]
    plays = [
        play
        for inning, (result, runs) in enumerate(innings, 1)
        for play in with_defaults(
            [
                {"result": result, **make_runner_flags("1__")},
                {"outs_before": 2, "runs_scored": runs},
            ],
            inning=inning,
        )
    ]
    incomplete_inning_play = {
        "inning": 4,
        "result": "sac_bunt",
        **make_runner_flags("1__"),
    }
    assert run(
        scoring.sacrifice_bunt_value, at_bats=[*plays, incomplete_inning_play]
    ) == [("1__", 0, 1, 2, 1, 1.5, 1, 0.5, -0.5)]


def test_missing_player_is_reported_per_table_and_foreign_key(run):
    later_date = GAME_DATE + timedelta(3)
    plays = [
        {},
        {"game_date": later_date},
        {"game_id": 2, "batter_id": 20, "pitcher_id": 10, "game_date": None},
    ]
    tables = {
        "at_bats": plays,
        "pitches": [{}],
        "games": [{"game_id": 1}],
        "players": [{"player_id": 20}],
    }
    assert run(audits.check_deferred_links, **tables) == [
        ("at_bats", "batter_id", 10, 2, GAME_DATE, later_date),
        ("at_bats", "game_id", 2, 1, None, None),
        ("at_bats", "pitcher_id", 10, 1, None, None),
        ("pitches", "batter_id", 10, 1, GAME_DATE, GAME_DATE),
    ]


def test_fact_tables_are_reconciled_per_game(run):
    def make_rows(*keys: tuple) -> list[dict]:
        return [
            {"game_id": game_id, "at_bat_number": at_bat_number}
            for game_id, at_bat_number in keys
        ]

    pitches = make_rows((1, 1), (1, 1), (1, None), (2, 1), (3, 1), (4, 1))
    assert run(
        audits.reconcile_fact_tables,
        pitches=pitches,
        at_bats=make_rows((1, 1), (3, 2), (3, 2), (4, 2), (5, 1)),
    ) == [
        (1, 1, 1, 0, 0, 0, "ok"),
        (2, 1, 0, 1, 0, 0, "at_bats_missing"),
        (3, 1, 1, 1, 1, 1, "doubled"),
        (4, 1, 1, 1, 1, 0, "out_of_step"),
    ]


def test_final_scores_are_reconciled_with_latest_plays(run):
    plays = [
        {"runs_scored": 4},
        {"runs_scored": 1, "at_bat_number": 1},
        {"runs_scored": 2, "half_inning": "bot"},
        {"runs_scored": 3, "half_inning": None},
        {"game_id": 2, "runs_scored": None},
        {"game_id": 3},
    ]
    games = with_defaults(
        [
            {"game_id": 1},
            {"game_id": 2},
            {"game_id": 3, "home_score": None},
            {"game_id": 4},
        ],
        home_score=2,
        away_score=1,
    )
    assert run(audits.reconcile_game_scores, at_bats=plays, games=games) == [
        (1, 2, 1, 3, 2, 1, "ok"),
        (2, 2, 1, 1, 0, 0, "mismatch"),
        (3, None, 1, 1, 0, 0, "no_score"),
        (4, 2, 1, 0, 0, 0, "no_plays"),
    ]
