"""DuckDB reference queries for the output of the jobs in ``streams`` once all input is processed."""

from pitchlake.plans.hitters_sql import BATTING_LINE_COLUMNS, ROLLING_RATES
from pitchlake.plans.shared_sql import (
    HAS_IDS,
    LATEST_AT_BATS,
    RESULT_EXPR,
    select_batting_metrics,
    cleaned,
    derived,
    game_totals_sql,
    last_non_null_sql,
    latest_revisions_sql,
    select_pitching_metrics,
    count_where,
)

STREAMED_GAMES = game_totals_sql(
    cleaned(latest_revisions_sql()),
    derived(latest_revisions_sql(), also_by=", pitch.game_date"),
)

DISTINCT_DELIVERIES = """
SELECT game_pk, revision, count(*) AS deliveries, count(events) AS with_event
FROM (SELECT DISTINCT * EXCLUDE landed_at FROM pitch_feed) GROUP BY ALL"""

ASSEMBLED_PLATE_APPEARANCES = f"""
WITH gathered AS (
    SELECT game_id, at_bat_number::BIGINT AS at_bat_number, {last_non_null_sql("batter_id")} AS batter_id,
           {last_non_null_sql("pitcher_id")} AS pitcher_id, count(DISTINCT pitch_number) AS pitches_seen,
           max(pitch_number) AS last_pitch_number, {last_non_null_sql("hit_type")} AS hit_type,
           last(hit_type IS NOT NULL ORDER BY pitch_number, hit_type NULLS FIRST) AS closed
    FROM {cleaned(first_columns="revision,")} WHERE at_bat_number IS NOT NULL AND pitch_number >= 1 GROUP BY 1, 2)
SELECT * EXCLUDE (hit_type, closed), {RESULT_EXPR} AS result, closed AND pitches_seen = last_pitch_number AS complete
FROM gathered"""

_HAS_UNREGISTERED_PLAYER = " OR ".join(
    f"({column} IS NOT NULL AND {column} NOT IN (SELECT player_id FROM players))"
    for column in ("batter", "pitcher")
)
HOURLY_FEED_HEALTH = f"""
WITH landed AS (SELECT *, make_timestamp(epoch_us(landed_at)) AS utc, {_HAS_UNREGISTERED_PLAYER} AS unregistered FROM pitch_feed)
SELECT to_timestamp(epoch(date_trunc('hour', utc))) AS hour_start, count(*) AS feed_rows,
       {count_where("revision > 1")} AS repulled_rows, {count_where("revision = 1 AND utc::DATE > game_date + 1")} AS late_rows,
       {count_where(f"NOT ({HAS_IDS})")} AS missing_id_rows, {count_where("unregistered")} AS unknown_player_rows
FROM landed GROUP BY ALL"""

SEASON_TOTALS = f"""
SELECT batter_id, year(game_date)::INT AS season_year, {select_batting_metrics(BATTING_LINE_COLUMNS)}
FROM {LATEST_AT_BATS} WHERE game_date IS NOT NULL GROUP BY ALL"""

LATEST_FORM = f"""
SELECT batter_id, game_date AS last_game_date, game_id AS last_game_id, rolling_15g_pa AS pa, rolling_15g_hits AS hits,
       rolling_15g_walks AS walks, rolling_avg,
       CASE WHEN rolling_avg >= 0.3 THEN 'hot' WHEN rolling_avg <= 0.2 THEN 'cold' ELSE 'neutral' END AS label
FROM ({ROLLING_RATES}) WHERE game_seq >= 15 QUALIFY game_seq = max(game_seq) OVER (PARTITION BY batter_id)"""

PITCH_MIX_WINDOWS = f"""
SELECT game_date - back::INT AS window_start, game_date - back::INT + 6 AS window_end, pitch_type,
       {select_pitching_metrics("pitches_thrown whiff_rate avg_velocity")}
FROM pitches, range(7) AS days (back) WHERE game_date IS NOT NULL AND pitch_type IS NOT NULL GROUP BY ALL"""
