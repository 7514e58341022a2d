"""DuckDB reference queries for the table maintenance plans in ``upkeep``."""

from pitchlake.plans.audits_sql import (
    CONSTRAINT_VIOLATIONS,
    FOREIGN_KEYS,
    RECORD_SOURCES,
)
from pitchlake.plans.hitters_sql import (
    BATTING_PERFORMANCE,
    CLUTCH_HITTING,
    ROLLING_TRENDS,
)
from pitchlake.plans.pitchers_sql import PITCHER_BATTER_MATCHUPS
from pitchlake.plans.scoring_sql import RUN_EXPECTANCY
from pitchlake.plans.shared_sql import LATEST_AT_BATS, derived, count_where, union_all


def _load_ctes_sql(table: str) -> str:
    staging_table, key = RECORD_SOURCES[table]
    orphan_conditions = [
        f"({column} IS NOT NULL AND {column} NOT IN (FROM {parent}_keys))"
        for child, column, parent in FOREIGN_KEYS
        if child == table
    ]
    return f"""
    {table}_tested AS (
        SELECT record_no, {key} AS key_value,
               CASE WHEN {key} IS NULL THEN 'null_key'
                    WHEN record_no IN (SELECT record_no FROM broken WHERE table_name = '{table}') THEN 'constraint'
                    WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'orphan' END AS refusal
        FROM {staging_table}),
    {table}_keys AS (SELECT {key} FROM {table} UNION SELECT key_value FROM {table}_tested WHERE refusal IS NULL)"""


_OUTCOMES = union_all(f"""SELECT '{table}' AS table_name, record_no, key_value,
               CASE WHEN refusal IS NOT NULL THEN refusal
                    WHEN record_no < max(record_no) OVER (PARTITION BY key_value, refusal) THEN 'superseded'
                    WHEN key_value IN (SELECT {key} FROM {table}) THEN 'replaced' ELSE 'inserted' END AS outcome
        FROM {table}_tested""" for table, (_, key) in RECORD_SOURCES.items())
RECORD_OUTCOMES = f"WITH broken AS ({CONSTRAINT_VIOLATIONS}), {', '.join(map(_load_ctes_sql, RECORD_SOURCES))} {_OUTCOMES}"

MERGED_PLAYERS = f"""
WITH winner AS (
    SELECT * EXCLUDE record_no FROM player_records
    WHERE player_id IS NOT NULL AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
      AND record_no NOT IN (SELECT record_no FROM ({CONSTRAINT_VIOLATIONS}) WHERE table_name = 'players')
    QUALIFY record_no = max(record_no) OVER (PARTITION BY player_id))
SELECT winner.*, players.team_id AS previous_team_id,
       CASE WHEN players.player_id IS NULL THEN 'inserted'
            WHEN winner IS DISTINCT FROM players THEN 'updated' ELSE 'unchanged' END AS outcome
FROM winner LEFT JOIN players ON players.player_id = winner.player_id
UNION ALL
SELECT *, team_id, 'kept' FROM players ANTI JOIN winner USING (player_id)"""

SERIAL_IDS = union_all(
    f"""SELECT '{table}' AS table_name, record_no,
               coalesce({key}, (SELECT coalesce(max({key}), 0) FROM (FROM {table} UNION ALL BY NAME FROM {staging_table}))
                               + row_number() OVER (PARTITION BY {key} ORDER BY record_no)) AS key_value,
               {key} IS NULL AS assigned
        FROM {staging_table}"""
    for table, (staging_table, key) in RECORD_SOURCES.items()
    if table in ("teams", "lineups")
)

MERGED_AT_BATS = f"""
WITH stored AS {LATEST_AT_BATS}, fed AS {derived()},
identical AS (
    SELECT * EXCLUDE (at_bat_id, runs_scored, is_rbi) FROM stored
    INTERSECT SELECT * EXCLUDE (runs_scored, is_rbi) FROM fed)
SELECT game_id, at_bat_number, at_bat_id AS stored_at_bat_id, fed.batter_id, fed.result, fed.is_hit,
       if(at_bat_id IS NULL, 0, stored.runs_scored) AS runs_scored,
       CASE WHEN at_bat_id IS NULL THEN 'inserted'
            WHEN identical.is_hit IS NULL THEN 'updated' ELSE 'unchanged' END AS outcome
FROM fed LEFT JOIN stored USING (game_id, at_bat_number) LEFT JOIN identical USING (game_id, at_bat_number)
UNION ALL
SELECT game_id, at_bat_number, at_bat_id, batter_id, result, is_hit, runs_scored, 'kept'
FROM stored ANTI JOIN fed USING (game_id, at_bat_number)"""

DUPLICATE_LOADS = union_all(
    f"""SELECT '{table}' AS table_name, {key} AS removed_id, max({key}) OVER (PARTITION BY content) AS kept_id, game_id
        FROM (SELECT {key}, game_id, row(*COLUMNS(* EXCLUDE ({id_columns}))) AS content FROM {table})
        QUALIFY removed_id < kept_id"""
    for table, key, id_columns in (
        ("pitches", "pitch_id", "pitch_id, at_bat_id"),
        ("at_bats", "at_bat_id", "at_bat_id"),
    )
)

FILL_PLACEHOLDER_RUNS = f"""
WITH implied AS (
    SELECT game_id, at_bat_number, result NOT IN ('gdp', 'other') AS earns_rbi,
           CASE half_inning WHEN 'top' THEN lead(play.away_score, 1, games.away_score) OVER game - play.away_score
                            WHEN 'bot' THEN lead(play.home_score, 1, games.home_score) OVER game - play.home_score
           END AS runs
    FROM {LATEST_AT_BATS} AS play LEFT JOIN games USING (game_id)
    WINDOW game AS (PARTITION BY game_id ORDER BY at_bat_number)),
stored AS (SELECT *, game_id IN (SELECT game_id FROM at_bats WHERE runs_scored <> 0) AS scored FROM at_bats)
SELECT at_bat_id, game_id, at_bat_number,
       CASE WHEN scored THEN runs_scored WHEN runs >= 0 THEN runs END AS runs_scored,
       if(scored, is_rbi, coalesce(runs > 0 AND earns_rbi, false)) AS is_rbi
FROM stored JOIN implied USING (game_id, at_bat_number)"""

PITCH_LINKS = f"""
SELECT pitch_id, game_id, pitches.at_bat_number, appearance.at_bat_id, result
FROM pitches LEFT JOIN {LATEST_AT_BATS} AS appearance USING (game_id, at_bat_number)"""

ENRICHED_AT_BATS = """
WITH named AS (
    SELECT *, CASE WHEN coalesce(first_name, last_name) IS NOT NULL THEN concat_ws(' ', first_name, last_name) END
                  AS full_name
    FROM players)
SELECT at_bat_id, game_id, batter_id, pitcher_id, result, batter.full_name AS batter_name, batter.bats,
       pitcher.full_name AS pitcher_name, pitcher.throws, venue, game_type, home.team_name AS home_team_name,
       away.team_name AS away_team_name
FROM at_bats
LEFT JOIN named AS batter ON batter.player_id = batter_id
LEFT JOIN named AS pitcher ON pitcher.player_id = pitcher_id
LEFT JOIN games USING (game_id)
LEFT JOIN teams AS home ON home.team_id = home_team_id
LEFT JOIN teams AS away ON away.team_id = away_team_id"""

FILLED_COLUMNS = union_all(
    f"""SELECT '{table}' AS table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
               row_count, unnest(filled) AS filled_rows
        FROM (SELECT list_value(*COLUMNS(*)) AS filled FROM (SELECT count(COLUMNS(*)) FROM {table})),
             (SELECT list(column_name) AS names FROM (DESCRIBE {table})),
             (SELECT count(*) AS row_count FROM {table})"""
    for table in (*RECORD_SOURCES, "at_bats", "pitches")
)

EXTRACTS = {
    "batting_performance": (BATTING_PERFORMANCE, "plate_appearances", "ops"),
    "clutch_hitting": (CLUTCH_HITTING, "total_pa", "risp_avg"),
    "pitcher_batter_matchups": (
        PITCHER_BATTER_MATCHUPS,
        "pitches_thrown",
        "whiff_rate",
    ),
    "rolling_trends": (ROLLING_TRENDS, "pa", "rolling_avg"),
    "run_expectancy": (RUN_EXPECTANCY, "situations", "avg_runs_expected"),
}


def extract_totals_sql(volume: str, rate: str) -> str:
    """Build the select list for a report's control totals from its volume and rate columns."""
    return f"""count(*) AS row_count, coalesce(sum({volume}), 0)::BIGINT AS volume,
               coalesce(sum({rate}::DECIMAL(18, 3)), 0)::DECIMAL(18, 3) AS rate_sum"""


EXTRACT_TOTALS = union_all(
    f"SELECT '{name}' AS report, {extract_totals_sql(volume, rate)} FROM ({report_sql})"
    for name, (report_sql, volume, rate) in EXTRACTS.items()
)

EXPORTED_TOTALS = union_all(
    f"""SELECT '{table}' AS table_name, game_date, count(*) AS row_count, count(DISTINCT game_id) AS games,
               count(hit_type) AS with_event, {count_where("runner_on_1b")} AS on_first,
               ({velocity_sum_expr})::DECIMAL(18, 2) AS velocity_sum
        FROM {table} GROUP BY game_date"""
    for table, velocity_sum_expr in (
        ("pitches", "sum(velocity_mph)"),
        ("at_bats", "NULL"),
    )
)
