"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favors simplicity over scalability and hardcodes its own codes and thresholds.
It shares nothing with the Spark code, so the tests compare two independent implementations.
"""

from collections.abc import Iterable


def rounded_ratio(numerator: str, denominator: str, places: int = 3) -> str:
    """Return SQL for an integer ratio rounded half away from zero, since DuckDB's own division yields a double."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    scale = 10**places
    return f"(sign({num} * {denom}) * ((2 * {scale} * abs({num}) + abs({denom})) // (2 * abs({denom})))) / {scale}"


def mean(column: str) -> str:
    """Return SQL for the exact mean of a decimal column with scale 2, rounded to one decimal place."""
    return rounded_ratio(f"sum({column}) * 100", f"count({column}) * 100", places=1)


def count_where(condition: str) -> str:
    """Return SQL that counts the rows in a group matching the condition."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def share(condition: str) -> str:
    """Return SQL for the rounded fraction of rows in a group matching the condition."""
    return rounded_ratio(count_where(condition), "count(*)")


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"


def is_numeric(expr: str) -> str:
    """Return SQL that checks whether the trimmed string is a valid decimal number."""
    return rf"regexp_full_match({strip_whitespace(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def parse_numeric(expr: str, data_type: str, places: int = 0) -> str:
    """Return SQL that rounds a numeric string to ``places`` and casts it, yielding null on invalid input or overflow."""
    decimal_expr = f"try_cast({strip_whitespace(expr)} AS DECIMAL(38, 18))"
    return f"CASE WHEN {is_numeric(expr)} THEN try_cast(round({decimal_expr}, {places}) AS {data_type}) END"


HIT_RESULTS = "('single', 'double', 'triple', 'home_run')"
IS_WHIFF = "pitch_result IN ('swinging_strike', 'swinging_strike_blocked')"
IS_CALLED_STRIKE = "pitch_result = 'called_strike'"
IS_WALK_OR_HBP = "result IN ('walk', 'hbp')"
TOTAL_BASES = (
    "coalesce(list_position(['single', 'double', 'triple', 'home_run'], result), 0)"
)
IS_ON_BASE = f"coalesce({TOTAL_BASES} > 0 OR {IS_WALK_OR_HBP}, false)"
WOBA_POINTS = """sum(coalesce(
    MAP {'walk': 72, 'hbp': 75, 'single': 90, 'double': 124, 'triple': 156, 'home_run': 195}[result], 0))"""
WOBA = rounded_ratio(WOBA_POINTS, "100 * count(*)")
BASE_STATE = """coalesce(
    ['_', '1'][runner_on_1b::INT + 1] || ['_', '2'][runner_on_2b::INT + 1] || ['_', '3'][runner_on_3b::INT + 1],
    '___')"""
IS_LATE_CLOSE = "inning >= 7 AND abs(home_score - away_score) <= 2"

_WALKS = count_where("result = 'walk'")
_AT_BATS = f"(count(*) - {_WALKS})"
_BATTING_METRICS = {
    "plate_appearances": "count(*)",
    "hits": count_where("is_hit"),
    "home_runs": count_where("result = 'home_run'"),
    "walks": _WALKS,
    "strikeouts": count_where("result = 'strikeout'"),
    "total_bases": f"sum({TOTAL_BASES})::BIGINT",
    "times_on_base": count_where(IS_ON_BASE),
    "batting_avg": rounded_ratio(count_where("is_hit"), _AT_BATS),
    "obp": share(IS_ON_BASE),
    "slg": rounded_ratio(f"sum({TOTAL_BASES})", _AT_BATS),
    "ops": rounded_ratio(
        f"{count_where(IS_ON_BASE)} * {_AT_BATS} + sum({TOTAL_BASES}) * count(*)",
        f"count(*) * {_AT_BATS}",
    ),
    "strikeout_rate": share("result = 'strikeout'"),
    "walk_rate": share("result = 'walk'"),
    "woba": WOBA,
}

_IN_PLAY = count_where("pitch_result = 'hit_into_play'")
_HITS_ALLOWED = count_where(f"hit_type IN {HIT_RESULTS}")
_PITCHING_METRICS = {
    "pitches_thrown": "count(*)",
    "swinging_strikes": count_where(IS_WHIFF),
    "called_strikes": count_where(IS_CALLED_STRIKE),
    "balls": count_where("pitch_result IN ('ball', 'blocked_ball')"),
    "balls_in_play": _IN_PLAY,
    "hits_allowed": _HITS_ALLOWED,
    "home_runs_allowed": count_where("hit_type = 'home_run'"),
    "whiff_rate": share(IS_WHIFF),
    "called_strike_rate": share(IS_CALLED_STRIKE),
    "total_strike_rate": share(f"{IS_WHIFF} OR {IS_CALLED_STRIKE}"),
    "babip_allowed": rounded_ratio(_HITS_ALLOWED, _IN_PLAY),
    "avg_velocity": mean("velocity_mph"),
    "avg_exit_velo_allowed": mean("exit_velocity"),
    "avg_launch_angle": mean("launch_angle"),
}


def select_batting_metrics(metric_names: str) -> str:
    """Build a select list of batting aggregates over at_bats from whitespace-separated metric names."""
    return ", ".join(
        f"{_BATTING_METRICS[name]} AS {name}" for name in metric_names.split()
    )


def select_pitching_metrics(metric_names: str) -> str:
    """Build a select list of pitching aggregates over pitches from whitespace-separated metric names."""
    return ", ".join(
        f"{_PITCHING_METRICS[name]} AS {name}" for name in metric_names.split()
    )


LATEST_AT_BATS = "(FROM at_bats QUALIFY at_bat_id = max(at_bat_id) OVER (PARTITION BY game_id, at_bat_number))"

# Target type and decimal places for each numeric column that the feed stores as a string.
FEED_NUMERIC_TYPES = {
    "pitch_number": ("INT", 0),
    "release_speed": ("DECIMAL(5, 2)", 2),
    "plate_x": ("DECIMAL(6, 3)", 3),
    "plate_z": ("DECIMAL(6, 3)", 3),
    "launch_angle": ("DECIMAL(6, 2)", 2),
    "launch_speed": ("DECIMAL(6, 2)", 2),
    "inning": ("INT", 0),
    "outs_when_up": ("INT", 0),
}
HAS_IDS = "game_pk IS NOT NULL AND batter IS NOT NULL AND pitcher IS NOT NULL"
RESULT_EXPR = """CASE
    WHEN hit_type IN ('single', 'double', 'triple', 'home_run', 'strikeout', 'walk', 'field_out', 'sac_fly',
                      'sac_bunt') THEN hit_type
    WHEN hit_type = 'hit_by_pitch' THEN 'hbp'
    WHEN hit_type = 'grounded_into_double_play' THEN 'gdp'
    WHEN hit_type = 'force_out' THEN 'field_out'
    ELSE 'other' END"""


def parse_feed_number_sql(column: str) -> str:
    """Return SQL that parses a column listed in ``FEED_NUMERIC_TYPES`` to its target type."""
    return parse_numeric(column, *FEED_NUMERIC_TYPES[column])


def is_base_occupied_sql(runner_column: str) -> str:
    """Return SQL that checks whether a runner id is neither null nor NaN."""
    return f"coalesce(NOT isnan({runner_column}), false)"


def cleaned(feed: str = "pitch_feed", first_columns: str = "") -> str:
    """Build a subquery of cleaned, typed pitches from a relation with the feed schema."""
    return f"""(
    SELECT {first_columns} game_pk AS game_id, batter AS batter_id, pitcher AS pitcher_id, at_bat_number,
           {parse_feed_number_sql("pitch_number")} AS pitch_number, pitch_type,
           {parse_feed_number_sql("release_speed")} AS velocity_mph,
           {parse_feed_number_sql("plate_x")} AS plate_x, {parse_feed_number_sql("plate_z")} AS plate_z,
           zone, description AS pitch_result, events AS hit_type,
           {parse_feed_number_sql("launch_angle")} AS launch_angle, {parse_feed_number_sql("launch_speed")} AS exit_velocity,
           {parse_feed_number_sql("inning")} AS inning, lower({strip_whitespace("inning_topbot")}) AS half_inning,
           {parse_feed_number_sql("outs_when_up")} AS outs_before, {is_base_occupied_sql("on_1b")} AS runner_on_1b,
           {is_base_occupied_sql("on_2b")} AS runner_on_2b, {is_base_occupied_sql("on_3b")} AS runner_on_3b,
           home_score, away_score, home_team, away_team, game_date
    FROM {feed} WHERE {HAS_IDS})"""


def last_non_null_sql(column: str) -> str:
    """Return SQL for a column's last non-null value in a group of cleaned pitches."""
    order_by = f"pitch_number NULLS LAST, revision, {column}"
    return f"(last({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL))"


def aggregate_at_bats_sql(
    pitches: str, also_by: str = "", integer: str = "BIGINT"
) -> str:
    """Build a subquery of unclassified plate appearances from cleaned pitches with a ``revision`` column."""
    return f"""(
    SELECT game_id, at_bat_number::{integer} AS at_bat_number, {last_non_null_sql("batter_id")} AS batter_id,
           {last_non_null_sql("pitcher_id")} AS pitcher_id, {last_non_null_sql("inning")}::{integer} AS inning,
           {last_non_null_sql("half_inning")} AS half_inning, {last_non_null_sql("outs_before")}::{integer} AS outs_before,
           {last_non_null_sql("runner_on_1b")} AS runner_on_1b, {last_non_null_sql("runner_on_2b")} AS runner_on_2b,
           {last_non_null_sql("runner_on_3b")} AS runner_on_3b, {last_non_null_sql("hit_type")} AS hit_type,
           {last_non_null_sql("home_score")}::{integer} AS home_score, {last_non_null_sql("away_score")}::{integer} AS away_score,
           {last_non_null_sql("game_date")} AS game_date
    FROM {pitches} AS pitch WHERE at_bat_number IS NOT NULL
    GROUP BY game_id, at_bat_number {also_by})"""


def derive_at_bats_sql(pitches: str, also_by: str = "") -> str:
    """Build a subquery of classified plate appearances from cleaned pitches with a ``revision`` column."""
    return f"""(
    SELECT *, {RESULT_EXPR} AS result, coalesce(hit_type IN {HIT_RESULTS}, false) AS is_hit,
           0::BIGINT AS runs_scored, false AS is_rbi
    FROM {aggregate_at_bats_sql(pitches, also_by)})"""


def derived(feed: str = "pitch_feed", also_by: str = "") -> str:
    """Build a subquery of classified plate appearances from a relation with the feed schema."""
    return derive_at_bats_sql(cleaned(feed, "revision,"), also_by)


def latest_revisions_sql(date_filter: str = "game_date IS NOT NULL") -> str:
    """Build a subquery of the feed rows in the latest revision of each date matching ``date_filter``."""
    return f"(FROM pitch_feed WHERE {date_filter} QUALIFY revision = max(revision) OVER (PARTITION BY game_date))"


def game_totals_sql(pitches: str, at_bats: str) -> str:
    """Build a query of control totals per date and game from the two fact relations."""
    return f"""
    WITH thrown AS (
        SELECT game_date, game_id, count(*) AS pitch_rows, sum(velocity_mph)::DECIMAL(18, 2) AS velocity_sum
        FROM {pitches} GROUP BY ALL)
    SELECT thrown.*, count(at_bat_number) AS at_bat_rows, {count_where("is_hit")} AS hits
    FROM thrown LEFT JOIN {at_bats} USING (game_date, game_id) GROUP BY ALL"""


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
