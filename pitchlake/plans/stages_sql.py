"""DuckDB reference queries for ``stages``. Queries that a report depends on live in that report's SQL module."""

from pitchlake.plans.hitters_sql import (
    RISP_RANKING,
    ROLLING_SUMS,
    SITUATIONAL_RATES,
    SITUATION_PREDICATES,
)
from pitchlake.plans.loads_sql import DEFAULT_MONTH
from pitchlake.plans.shared_sql import (
    BASE_STATE,
    TOTAL_BASES,
    IS_CALLED_STRIKE,
    FEED_NUMERIC_TYPES,
    HAS_IDS,
    HIT_RESULTS,
    IS_ON_BASE,
    RESULT_EXPR,
    IS_WHIFF,
    select_batting_metrics,
    cleaned,
    parse_feed_number_sql,
    is_base_occupied_sql,
    select_pitching_metrics,
    aggregate_at_bats_sql,
    strip_whitespace,
    union_all,
)


def _rename_feed_columns_sql(feed: str) -> str:
    return f"""
    SELECT game_pk AS game_id, batter AS batter_id, pitcher AS pitcher_id, at_bat_number, pitch_number, pitch_type,
           release_speed AS velocity_mph, plate_x, plate_z, zone, description AS pitch_result, events AS hit_type,
           launch_angle, launch_speed AS exit_velocity, inning, inning_topbot AS half_inning,
           outs_when_up AS outs_before, on_1b AS runner_on_1b, on_2b AS runner_on_2b, on_3b AS runner_on_3b,
           home_score, away_score, home_team, away_team, game_date
    FROM {feed}"""


def _replace_and_rename_sql(replacements: dict[str, str]) -> str:
    replace_list = ", ".join(f"{expr} AS {name}" for name, expr in replacements.items())
    return _rename_feed_columns_sql(
        f"(SELECT * REPLACE ({replace_list}) FROM pitch_feed)"
    )


FEED_MONTH = f"FROM pitch_feed WHERE {DEFAULT_MONTH}"
SELECTED_FEED_COLUMNS = _rename_feed_columns_sql("pitch_feed")
FLAGGED_RUNNERS = _replace_and_rename_sql(
    {name: is_base_occupied_sql(name) for name in ("on_1b", "on_2b", "on_3b")}
)
NORMALIZED_HALF_INNINGS = _replace_and_rename_sql(
    {"inning_topbot": f"lower({strip_whitespace('inning_topbot')})"}
)
COERCED_NUMBERS = _replace_and_rename_sql(
    {name: parse_feed_number_sql(name) for name in FEED_NUMERIC_TYPES}
)
ROWS_WITH_IDS = _rename_feed_columns_sql(f"pitch_feed WHERE {HAS_IDS}")
CONFORMED_PITCHES = f"(FROM pitches LIMIT 0) UNION ALL BY NAME FROM {cleaned()}"
STORED_AND_FEED_PITCHES = f"FROM pitches UNION ALL BY NAME FROM {cleaned()}"
LAST_VALUES = (
    f"FROM {aggregate_at_bats_sql(cleaned(first_columns='revision,'), integer='INT')}"
)

CLASSIFIED_RESULTS = f"""
SELECT at_bat_id, hit_type, result AS stored_result, {RESULT_EXPR} AS result,
       coalesce(hit_type IN {HIT_RESULTS}, false) AS is_hit
FROM at_bats"""

TABLE_COUNTS = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("teams", "players", "games", "lineups", "at_bats", "pitches")
)

BATTING_VALUES = (
    f"SELECT *, {TOTAL_BASES} AS total_bases, {IS_ON_BASE}::INT AS on_base FROM at_bats"
)

_BATTING_COUNTS = select_batting_metrics(
    "plate_appearances hits home_runs walks strikeouts total_bases times_on_base"
)
BATTING_TOTALS = f"SELECT batter_id, {_BATTING_COUNTS} FROM at_bats GROUP BY ALL"
BATTING_RATES = f"""
SELECT batter_id, {_BATTING_COUNTS}, {select_batting_metrics("batting_avg obp slg ops strikeout_rate walk_rate")}
FROM at_bats GROUP BY ALL"""

SITUATION_FLAGS = f"""
SELECT *, {", ".join(f"coalesce({predicate}, false) AS {name}" for name, predicate in SITUATION_PREDICATES.items())}
FROM at_bats"""

CLUTCH_DELTAS = f"""
SELECT batter_id, overall_avg, risp_avg, round(risp_avg - overall_avg, 3) AS clutch_delta
FROM ({SITUATIONAL_RATES})"""

RISP_RANKS = f"SELECT batter_id, risp_pa, risp_hits, risp_rank FROM {RISP_RANKING}"

PITCH_FLAGS = f"""
SELECT pitch_id, pitch_result, hit_type, ({IS_WHIFF}) IS TRUE AS is_swinging_strike,
       ({IS_CALLED_STRIKE}) IS TRUE AS is_called_strike, (pitch_result IN ('ball', 'blocked_ball')) IS TRUE AS is_ball,
       (pitch_result = 'hit_into_play') IS TRUE AS is_in_play, (hit_type IN {HIT_RESULTS}) IS TRUE AS is_hit,
       (hit_type = 'home_run') IS TRUE AS is_home_run
FROM pitches"""

_MATCHUP_COUNTS = select_pitching_metrics(
    """pitches_thrown swinging_strikes called_strikes balls balls_in_play hits_allowed home_runs_allowed
       avg_velocity avg_exit_velo_allowed avg_launch_angle"""
)
MATCHUP_TOTALS = f"""
SELECT pitcher_id, batter_id, pitch_type, {_MATCHUP_COUNTS} FROM pitches WHERE pitch_type IS NOT NULL GROUP BY ALL"""
MATCHUP_RATES = f"""
SELECT pitcher_id, batter_id, pitch_type, {_MATCHUP_COUNTS},
       {select_pitching_metrics("whiff_rate called_strike_rate total_strike_rate babip_allowed")}
FROM pitches WHERE pitch_type IS NOT NULL GROUP BY ALL"""

FULL_WINDOWS = f"FROM ({ROLLING_SUMS}) WHERE game_seq >= 15"

BASE_OUT_STATES = f"""
SELECT at_bat_id, game_id, at_bat_number, {BASE_STATE} AS base_state, outs_before AS outs
FROM at_bats WHERE outs_before IN (0, 1, 2)"""
