"""Column mappings and baseball codes used by the feed and the warehouse tables."""

# Feed columns retained on load, mapped to their names in the pitches table.
FEED_TO_PITCH_COLUMNS = {
    "game_pk": "game_id",
    "batter": "batter_id",
    "pitcher": "pitcher_id",
    "at_bat_number": "at_bat_number",
    "pitch_number": "pitch_number",
    "pitch_type": "pitch_type",
    "release_speed": "velocity_mph",
    "plate_x": "plate_x",
    "plate_z": "plate_z",
    "zone": "zone",
    "description": "pitch_result",
    "events": "hit_type",
    "launch_angle": "launch_angle",
    "launch_speed": "exit_velocity",
    "inning": "inning",
    "inning_topbot": "half_inning",
    "outs_when_up": "outs_before",
    "on_1b": "runner_on_1b",
    "on_2b": "runner_on_2b",
    "on_3b": "runner_on_3b",
    "home_score": "home_score",
    "away_score": "away_score",
    "home_team": "home_team",
    "away_team": "away_team",
    "game_date": "game_date",
}

# Events that end a plate appearance, mapped to the stored result; any other event maps to OTHER_RESULT.
EVENT_RESULTS = {
    "single": "single",
    "double": "double",
    "triple": "triple",
    "home_run": "home_run",
    "strikeout": "strikeout",
    "walk": "walk",
    "hit_by_pitch": "hbp",
    "field_out": "field_out",
    "grounded_into_double_play": "gdp",
    "force_out": "field_out",
    "sac_fly": "sac_fly",
    "sac_bunt": "sac_bunt",
}
OTHER_RESULT = "other"

# Special cases of OTHER_RESULT: intentional walks, and baserunning outs that end an inning mid-plate appearance.
INTENTIONAL_WALK = "intent_walk"
RUNNER_OUT_PATTERN = "^(caught_stealing|pickoff)"

# Total bases for each hit type.
HIT_BASES = {"single": 1, "double": 2, "triple": 3, "home_run": 4}
HITS = tuple(HIT_BASES)
FREE_PASSES = ("walk", "hbp")
ON_BASE_RESULTS = FREE_PASSES + HITS
SACRIFICES = ("sac_fly", "sac_bunt")

# Weighted on-base average (wOBA) weights, scaled by 100 to keep their sums exact.
WOBA_WEIGHTS = {
    "walk": 72,
    "hbp": 75,
    "single": 90,
    "double": 124,
    "triple": 156,
    "home_run": 195,
}

# Values of pitch_result.
CALLED_STRIKE = "called_strike"
IN_PLAY = "hit_into_play"
WHIFFS = ("swinging_strike", "swinging_strike_blocked")
FOULS = ("foul", "foul_tip")
BALLS = ("ball", "blocked_ball")
STRIKES = (CALLED_STRIKE, *WHIFFS, *FOULS)
SWINGS = (*WHIFFS, *FOULS, IN_PLAY)

# Values of pitch_type.
FASTBALLS = ("FF", "SI")
COMMON_PITCH_TYPES = ("FF", "SI", "SL", "CH", "FC", "CU", "ST")

# Values of zone: nine cells of the strike zone and four quadrants around it.
STRIKE_ZONES = (1, 2, 3, 4, 5, 6, 7, 8, 9)
CHASE_ZONES = (11, 12, 13, 14)
ZONES = STRIKE_ZONES + CHASE_ZONES

BATTING_SLOTS = (1, 2, 3, 4, 5, 6, 7, 8, 9)

# Base state labels, indexed by a bitmask of occupied bases (first = 1, second = 2, third = 4).
BASE_STATES = ("___", "1__", "_2_", "12_", "__3", "1_3", "_23", "123")
INNING_OVER = "end"
