"""DuckDB SQL that reproduces the output of the plans in ``loads``."""

from pitchlake.plans.audits_sql import AUDITED_FILES_CTES
from pitchlake.plans.hitters_sql import BATTING_LINE_COLUMNS
from pitchlake.plans.shared_sql import (
    HAS_IDS,
    select_batting_metrics,
    cleaned,
    derived,
    game_totals_sql,
    latest_revisions_sql,
    parse_numeric,
    count_where,
    union_all,
)

DEFAULT_MONTH = "game_date BETWEEN '2023-08-01' AND '2023-08-31'"

CLEAN_PITCHES = f"FROM {cleaned()}"

DERIVED_AT_BATS = f"FROM {derived()}"

DERIVED_RUNS = f"""
WITH scored AS (
    SELECT game_id, at_bat_number, batter_id, result,
           CASE half_inning WHEN 'top' THEN lead(away_score) OVER game - away_score
                            WHEN 'bot' THEN lead(home_score) OVER game - home_score END AS runs_scored
    FROM {derived()} WINDOW game AS (PARTITION BY game_id ORDER BY at_bat_number))
SELECT *, coalesce(runs_scored > 0, false) AND result NOT IN ('gdp', 'other') AS is_rbi FROM scored"""

PITCH_KEYS = f"""
SELECT game_id, at_bat_number, pitch_number,
       CASE WHEN at_bat_number BETWEEN 0 AND 999 AND game_id BETWEEN 0 AND 90000000000000
            THEN game_id * 1000 + at_bat_number END AS at_bat_id,
       CASE WHEN pitch_number BETWEEN 0 AND 99 THEN at_bat_id * 100 + pitch_number END AS pitch_id,
       count(*) AS feed_rows
FROM {cleaned()} GROUP BY 1, 2, 3"""

RAW_FEED = "FROM pitch_feed"

INGESTED_GAMES = game_totals_sql(
    cleaned(latest_revisions_sql(DEFAULT_MONTH)),
    derived(latest_revisions_sql(DEFAULT_MONTH)),
)

CHUNKED_FEED = """
SELECT * EXCLUDE (earliest, latest), earliest + ((game_date - earliest) // 8 * 8)::INT AS chunk_start,
       least(chunk_start + 7, latest) AS chunk_end
FROM (SELECT *, min(game_date) OVER () AS earliest, max(game_date) OVER () AS latest
      FROM pitch_feed WHERE game_date IS NOT NULL)"""

BACKFILLED_CHUNKS = f"""
SELECT chunk_start, chunk_end, count(*) AS feed_rows, {count_where(HAS_IDS)} AS kept_rows,
       count(DISTINCT game_pk) FILTER ({HAS_IDS}) AS games,
       count(DISTINCT (game_pk, at_bat_number)) FILTER ({HAS_IDS} AND at_bat_number IS NOT NULL)
           AS plate_appearances
FROM ({CHUNKED_FEED}) GROUP BY ALL"""

FEED_BATTING_REPORT = f"""
SELECT batter_id, {select_batting_metrics(f"{BATTING_LINE_COLUMNS} strikeout_rate walk_rate")}
FROM {derived()} GROUP BY ALL HAVING plate_appearances >= 20 ORDER BY ops DESC NULLS FIRST"""

_TEXT_FIELDS = """pitch_number pitch_type release_speed plate_x plate_z description events launch_angle
    launch_speed inning inning_topbot outs_when_up home_team away_team""".split()
_NUMBER_FIELDS = {
    **dict.fromkeys(
        ("game_pk", "batter", "pitcher", "on_1b", "on_2b", "on_3b"), "BIGINT"
    ),
    **dict.fromkeys(("at_bat_number", "zone", "home_score", "away_score"), "INT"),
}
_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in (*_TEXT_FIELDS, *_NUMBER_FIELDS)
)
DOWNLOADED_PITCHES = f"""
WITH {AUDITED_FILES_CTES},
texts AS (
    SELECT file_id, try_cast(day AS DATE) AS game_date, {_FIELDS}
    FROM records JOIN audited USING (file_id) WHERE status = 'ok' AND NOT malformed),
typed AS (
    SELECT * REPLACE ({", ".join(f"{parse_numeric(name, sql_type)} AS {name}" for name, sql_type in _NUMBER_FIELDS.items())})
    FROM texts)
FROM {cleaned("typed", "file_id,")}"""

APPENDED_TOTALS = union_all(
    f"""SELECT '{table}' AS table_name, {count_where("stored")} AS rows_before, {count_where("NOT stored")} AS rows_added,
               count(*) AS rows_after, count(*) AS distinct_ids, count(DISTINCT game_id) AS games_after
        FROM (SELECT game_id, true AS stored FROM {table} UNION ALL SELECT game_id, false FROM {new_rows_sql})"""
    for table, new_rows_sql in (("pitches", cleaned()), ("at_bats", derived()))
)

RELOADED_DATES = f"""
WITH stored AS (
    SELECT *, coalesce(game_date IN (SELECT game_date FROM pitch_feed), false) AS replaced FROM pitches),
both_states AS (
    SELECT game_date, replaced, velocity_mph, true AS was, NOT replaced AS stays FROM stored
    UNION ALL SELECT game_date, true, velocity_mph, false, true FROM {cleaned(latest_revisions_sql())})
SELECT game_date, replaced, {count_where("was")} AS rows_before, {count_where("stays")} AS rows_after,
       (sum(velocity_mph) FILTER (stays))::DECIMAL(18, 2) AS velocity_sum
FROM both_states GROUP BY ALL"""
