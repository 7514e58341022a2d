"""DuckDB SQL that reproduces the output of the plans in ``refreshes``."""

from pitchlake.plans.audits_sql import AUDITED_FILES_CTES, HAS_VIOLATION
from pitchlake.plans.loads_sql import DEFAULT_MONTH, DOWNLOADED_PITCHES
from pitchlake.plans.shared_sql import (
    cleaned,
    derived,
    derive_at_bats_sql,
    latest_revisions_sql,
    count_where,
    union_all,
)
from pitchlake.plans.upkeep_sql import (
    EXTRACT_TOTALS,
    EXTRACTS,
    FILL_PLACEHOLDER_RUNS,
    RECORD_OUTCOMES,
    extract_totals_sql,
)

_ROLLUP_COLUMNS = """batter_id pitcher_id inning half_inning outs_before runner_on_1b runner_on_2b runner_on_3b hit_type
    home_score away_score game_date result is_hit""".split()


def _substitute_tables(query: str, **tables: str) -> str:
    """Wrap the query in CTEs that shadow the named tables with the given relations."""
    return f"(WITH {', '.join(f'{name} AS (FROM {relation})' for name, relation in tables.items())} FROM ({query}))"


def _build_at_bat_rollup_sql(pitches: str) -> str:
    """Build SQL for at_bats after upserting a pitch rollup; rows outside the rollup have a null outcome."""
    merged_exprs = [
        f"if(rolled.hit_type IS NOT NULL OR at_bat_id IS NULL, rolled.{name}, stored.{name})"
        for name in _ROLLUP_COLUMNS
    ]
    has_changes = " OR ".join(
        f"{expr} IS DISTINCT FROM stored.{name}"
        for name, expr in zip(_ROLLUP_COLUMNS, merged_exprs)
    )
    return f"""(
    SELECT game_id, at_bat_number, at_bat_id, {", ".join(f"{expr} AS {name}" for name, expr in zip(_ROLLUP_COLUMNS, merged_exprs))},
           if(at_bat_id IS NULL, 0, stored.runs_scored) AS runs_scored,
           if(at_bat_id IS NULL, false, stored.is_rbi) AS is_rbi,
           CASE WHEN rolled.result IS NULL THEN NULL WHEN at_bat_id IS NULL THEN 'inserted'
                WHEN {has_changes} THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM at_bats AS stored FULL JOIN {derive_at_bats_sql(f"(SELECT *, 1 AS revision FROM {pitches})")} AS rolled
         USING (game_id, at_bat_number))"""


def _build_merged_dimension_sql(table: str, key: str) -> str:
    """Build SQL for a dimension table after upserting its records. Requires an ``outcomes`` CTE in scope."""
    upserts_sql = f"""(SELECT * EXCLUDE record_no FROM {key.removesuffix("_id")}_records WHERE record_no IN (
        SELECT record_no FROM outcomes WHERE table_name = '{table}' AND outcome IN ('inserted', 'replaced')))"""
    return f"(FROM {upserts_sql} UNION ALL FROM {table} ANTI JOIN {upserts_sql} USING ({key}))"


_MERGED_PARENTS_CTES = f"""outcomes AS MATERIALIZED ({RECORD_OUTCOMES}),
merged_games AS {_build_merged_dimension_sql("games", "game_id")}, merged_players AS {_build_merged_dimension_sql("players", "player_id")}"""

ROLLED_UP_AT_BATS = f"""
SELECT * RENAME (at_bat_id AS stored_at_bat_id) FROM {_build_at_bat_rollup_sql("pitches")} WHERE outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_number ORDER BY at_bat_id DESC) = 1"""

_BATTER_TOTALS = union_all(
    f"""SELECT '{name}' AS report, batter_id, {extract_totals_sql(volume, rate)}
        FROM (FROM ({report_sql}) UNION ALL BY NAME SELECT NULL::BIGINT AS batter_id WHERE false) GROUP BY batter_id"""
    for name, (report_sql, volume, rate) in EXTRACTS.items()
)
REPORT_TOTALS_WITH_DOWNLOADS = f"""
WITH {AUDITED_FILES_CTES},
used AS (
    SELECT file_id FROM feed_files JOIN audited USING (file_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1),
added AS MATERIALIZED (FROM ({DOWNLOADED_PITCHES}) SEMI JOIN used USING (file_id)),
all_pitches AS MATERIALIZED (FROM pitches UNION ALL BY NAME FROM added),
all_at_bats AS MATERIALIZED {_build_at_bat_rollup_sql("all_pitches SEMI JOIN added USING (game_id, at_bat_number)")}
FROM {_substitute_tables(_BATTER_TOTALS, pitches="all_pitches", at_bats="all_at_bats")}"""

DOWNLOADED_COLUMN_PROFILES = f"""
WITH {AUDITED_FILES_CTES},
sound AS (FROM records WHERE NOT malformed AND list_contains(header, 'game_pk')),
cells AS (
    SELECT name, nullif(fields[list_position(header, name)], '') AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS name FROM sound) WHERE name <> '')
SELECT name AS column_name, (SELECT count(*) FROM sound) AS row_count, count(cell) AS filled_rows,
       count(DISTINCT cell) AS distinct_values, coalesce(sum(length(cell)), 0)::BIGINT AS total_length
FROM cells GROUP BY name"""

_RELOADED_PITCHES = """new_pitches SEMI JOIN (FROM new_pitches SEMI JOIN pitch_feed USING (game_date))
    USING (game_id, at_bat_number)"""
REFRESHED_DATES = f"""
WITH {_MERGED_PARENTS_CTES},
fated AS MATERIALIZED (
    SELECT *, CASE WHEN game_date IS NULL OR revision < max(revision) OVER (PARTITION BY game_date) THEN 'ignored'
                   WHEN {HAS_VIOLATION} THEN 'quarantined' ELSE 'loaded' END AS fate
    FROM pitch_feed),
new_pitches AS MATERIALIZED (
    FROM pitches ANTI JOIN pitch_feed USING (game_date)
    UNION ALL BY NAME FROM {cleaned("(FROM fated WHERE fate = 'loaded')")}),
new_at_bats AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY at_bat_id) AS at_bat_id) FROM {_build_at_bat_rollup_sql(_RELOADED_PITCHES)}),
filled AS {_substitute_tables(FILL_PLACEHOLDER_RUNS, at_bats="new_at_bats", games="merged_games")},
everything AS (
    SELECT game_date, fate FROM fated
    UNION ALL BY NAME
    SELECT game_date, EXISTS (FROM new_at_bats AS play WHERE play.game_id = pitch.game_id
                                                         AND play.at_bat_number = pitch.at_bat_number) AS linked
    FROM new_pitches AS pitch
    UNION ALL BY NAME
    SELECT game_date, filled.runs_scored, is_hit,
           play.game_id NOT IN (SELECT game_id FROM merged_games)
           OR batter_id NOT IN (SELECT player_id FROM merged_players)
           OR pitcher_id NOT IN (SELECT player_id FROM merged_players) AS orphan
    FROM new_at_bats AS play JOIN filled USING (at_bat_id))
SELECT game_date, count(fate) AS feed_rows, {count_where("fate = 'ignored'")} AS ignored_rows,
       {count_where("fate = 'quarantined'")} AS quarantined_rows, {count_where("fate = 'loaded'")} AS loaded_rows,
       count(linked) AS pitch_rows, {count_where("linked")} AS linked_pitches, count(is_hit) AS at_bat_rows,
       coalesce(sum(runs_scored), 0)::BIGINT AS runs, {count_where("is_hit")} AS hits, {count_where("orphan")} AS orphan_at_bats
FROM everything GROUP BY game_date"""

_PARENT_REFERENCES = union_all(
    f"SELECT '{table}' AS fact, game_date, '{parent}' AS parent_table, {foreign_key_expr} AS missing_id FROM {table}"
    for table in ("pitches", "at_bats")
    for parent, foreign_key_expr in (
        ("games", "game_id"),
        ("players", "unnest(list_distinct([batter_id, pitcher_id]))"),
    )
)
_PARENT_KEYS = "SELECT ('games', game_id) FROM {0}games UNION ALL SELECT ('players', player_id) FROM {0}players"
RESTORED_PARENTS = f"""
WITH {_MERGED_PARENTS_CTES},
missing AS (
    SELECT parent_table, missing_id, {count_where("fact = 'pitches'")} AS pitch_rows,
           {count_where("fact = 'at_bats'")} AS at_bat_rows, min(game_date) AS first_date
    FROM ({_PARENT_REFERENCES}) WHERE (parent_table, missing_id) NOT IN ({_PARENT_KEYS.format("")}) GROUP BY ALL)
SELECT *, CASE WHEN (parent_table, missing_id) IN ({_PARENT_KEYS.format("merged_")}) THEN 'loaded'
               WHEN parent_table = 'games' AND first_date IS NULL THEN 'rejected' ELSE 'inferred' END AS resolution
FROM missing"""

_DATE_RANGES = ("game_date < '2023-08-01'", DEFAULT_MONTH, "game_date > '2023-08-31'")
_RANGE_ROWS = union_all(
    f"""SELECT {range_number} AS part, '{table}' AS table_name, game_id, hit_type, {velocity_expr} AS speed
        FROM {build_sql(latest_revisions_sql(date_filter))}"""
    for range_number, date_filter in enumerate(_DATE_RANGES, 1)
    for table, build_sql, velocity_expr in (
        ("pitches", cleaned, "velocity_mph"),
        ("at_bats", derived, "NULL"),
    )
)
DATABASE_LOAD_TOTALS = f"""
WITH loads AS (SELECT load_no, unnest(['pitches', 'at_bats']) AS table_name FROM unnest([1, 2, 3, 4]) AS t(load_no))
SELECT load_no, loads.table_name, {count_where("part = load_no - 3")} AS rows_removed,
       {count_where("part IN (load_no, load_no - 3)")} AS rows_added, count(part) AS rows_after,
       count(DISTINCT game_id) AS games_after, count(hit_type) AS with_event, sum(speed)::DECIMAL(18, 2) AS velocity_sum
FROM loads LEFT JOIN ({_RANGE_ROWS}) AS loaded ON loaded.table_name = loads.table_name AND part <= load_no
GROUP BY ALL"""

_BEFORE_LATEST_DATE = (
    "FROM {0} WHERE game_date IS NULL OR game_date < (SELECT max(game_date) FROM {0})"
)
REPORT_TOTALS_BEFORE_AND_AFTER = f"""
WITH earlier_pitches AS ({_BEFORE_LATEST_DATE.format("pitches")}), earlier_at_bats AS ({_BEFORE_LATEST_DATE.format("at_bats")})
SELECT 'before' AS stage, * FROM {_substitute_tables(EXTRACT_TOTALS, pitches="earlier_pitches", at_bats="earlier_at_bats")}
UNION ALL SELECT 'after', * FROM ({EXTRACT_TOTALS})"""
