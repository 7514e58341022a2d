"""DuckDB reference queries for the plans in ``audits``."""

from pitchlake.plans.shared_sql import (
    FEED_NUMERIC_TYPES,
    LATEST_AT_BATS,
    cleaned,
    parse_feed_number_sql,
    is_numeric,
    strip_whitespace,
    count_where,
    union_all,
)

# Maps each dimension to its staging table and primary key.
RECORD_SOURCES = {
    "teams": ("team_records", "team_id"),
    "players": ("player_records", "player_id"),
    "games": ("game_records", "game_id"),
    "lineups": ("lineup_records", "lineup_id"),
}

_CONSTRAINT_RULES = [
    ("teams", "team_name abbreviation season_year", "missing", "{} IS NULL"),
    ("games", "game_date season_year", "missing", "{} IS NULL"),
    ("teams", "league", "not_allowed", "{} NOT IN ('AL', 'NL')"),
    ("teams", "division", "not_allowed", "{} NOT IN ('East', 'West', 'Central')"),
    ("players", "bats", "not_allowed", "{} NOT IN ('L', 'R', 'S')"),
    ("players", "throws", "not_allowed", "{} NOT IN ('L', 'R')"),
    (
        "games",
        "game_type",
        "not_allowed",
        "{} NOT IN ('regular', 'playoff', 'wildcard')",
    ),
    ("lineups", "batting_order", "not_allowed", "{} NOT BETWEEN 1 AND 9"),
    ("teams", "team_name", "too_long", "length({}) > 100"),
    ("teams", "division", "too_long", "length({}) > 7"),
    ("teams", "abbreviation", "too_long", "length({}) > 5"),
    ("teams", "league", "too_long", "length({}) > 2"),
    ("players", "first_name last_name", "too_long", "length({}) > 100"),
    ("players", "position", "too_long", "length({}) > 5"),
    ("players", "bats throws", "too_long", "length({}) > 1"),
    ("games", "venue", "too_long", "length({}) > 100"),
    ("games", "game_type", "too_long", "length({}) > 20"),
    ("lineups", "fielding_position", "too_long", "length({}) > 5"),
]
CONSTRAINT_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, record_no, '{column}' AS column_name, '{problem}' AS problem
        FROM {RECORD_SOURCES[table][0]} WHERE {condition.format(column)}"""
    for table, columns, problem, condition in _CONSTRAINT_RULES
    for column in columns.split()
)

NULL_AND_DUPLICATE_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS records,
               count(DISTINCT row(*COLUMNS(* EXCLUDE record_no))) AS versions,
               min(record_no) AS first_record_no, max(record_no) AS last_record_no
        FROM {staging_table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, (staging_table, key) in RECORD_SOURCES.items()
)

FOREIGN_KEYS = [
    ("players", "team_id", "teams"),
    ("games", "home_team_id", "teams"),
    ("games", "away_team_id", "teams"),
    ("lineups", "team_id", "teams"),
    ("lineups", "game_id", "games"),
    ("lineups", "player_id", "players"),
]
ORPHANED_RECORDS = union_all(
    f"""SELECT '{table}' AS table_name, record_no, '{column}' AS column_name, {column} AS missing_id
        FROM {RECORD_SOURCES[table][0]} AS child
        ANTI JOIN (FROM {parent} UNION ALL BY NAME FROM {RECORD_SOURCES[parent][0]}) AS parent
               ON parent.{RECORD_SOURCES[parent][1]} = child.{column}
        WHERE {column} IS NOT NULL"""
    for table, column, parent in FOREIGN_KEYS
)

MISSING_FACT_PARENTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS fact_rows,
               min(game_date) AS first_date, max(game_date) AS last_date
        FROM {table} WHERE {column} NOT IN (SELECT {RECORD_SOURCES[parent][1]} FROM {parent}) GROUP BY {column}"""
    for table in ("pitches", "at_bats")
    for column, parent in (
        ("game_id", "games"),
        ("batter_id", "players"),
        ("pitcher_id", "players"),
    )
)

FACT_TABLE_AGREEMENT = """
WITH pitched AS (
    SELECT game_id, list_distinct(list(at_bat_number::BIGINT)) AS pitched FROM pitches GROUP BY ALL),
listed AS (
    SELECT game_id, pitched, coalesce(batted, []) AS batted
    FROM pitched LEFT JOIN (SELECT game_id, list(at_bat_number) AS batted FROM at_bats GROUP BY ALL) USING (game_id))
SELECT game_id, len(pitched) AS in_pitches, len(list_distinct(batted)) AS in_at_bats,
       in_pitches - len(list_intersect(pitched, batted)) AS only_in_pitches,
       in_at_bats - len(list_intersect(pitched, batted)) AS only_in_at_bats,
       len(batted) - in_at_bats AS extra_at_bat_rows,
       CASE WHEN in_at_bats = 0 THEN 'at_bats_missing' WHEN extra_at_bat_rows > 0 THEN 'doubled'
            WHEN only_in_pitches > 0 OR only_in_at_bats > 0 THEN 'out_of_step' ELSE 'ok' END AS status
FROM listed"""

GAME_SCORE_AGREEMENT = f"""
WITH counted AS (
    SELECT game_id, games.home_score, games.away_score, count(at_bat_id) AS plate_appearances,
           coalesce(sum(runs_scored) FILTER (half_inning = 'bot'), 0)::BIGINT AS home_runs_counted,
           coalesce(sum(runs_scored) FILTER (half_inning = 'top'), 0)::BIGINT AS away_runs_counted
    FROM games LEFT JOIN {LATEST_AT_BATS} USING (game_id) GROUP BY ALL)
SELECT *, CASE WHEN plate_appearances = 0 THEN 'no_plays'
               WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score'
               WHEN home_score = home_runs_counted AND away_score = away_runs_counted THEN 'ok'
               ELSE 'mismatch' END AS status
FROM counted"""

IRREGULAR_PITCH_SEQUENCES = """
WITH numbered AS (
    SELECT *, CASE WHEN pitch_number >= 1 THEN pitch_number END AS n FROM pitches WHERE at_bat_number IS NOT NULL)
SELECT game_id, at_bat_number, count(*) AS pitch_rows, count(*) - count(n) AS unnumbered,
       coalesce(max(n), 0) AS last_pitch_number, last_pitch_number - count(DISTINCT n) AS missing_pitches,
       count(n) - count(DISTINCT n) AS repeated_pitches,
       coalesce(max(n) FILTER (hit_type IS NOT NULL) = max(n), false) AS closed
FROM numbered GROUP BY 1, 2
HAVING unnumbered > 0 OR missing_pitches > 0 OR repeated_pitches > 0 OR NOT closed"""

AUDITED_FILES_CTES = rf"""
lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, list_filter(regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n'),
                                      lambda part: part <> '') AS parts
          FROM feed_files)),
tokens AS (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS raw FROM lines),
split AS (
    SELECT file_id, line_no, regexp_full_match(raw[-1], '"([^"]|"")*') AS unclosed,
           list_transform(raw, lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
               AS fields
    FROM tokens),
headers AS (SELECT file_id, fields AS header FROM split WHERE line_no = 1),
records AS (
    SELECT file_id, line_no, header, fields, unclosed OR len(fields) <> len(header) AS malformed,
           nullif(fields[list_position(header, 'game_date')], '') AS day
    FROM split JOIN headers USING (file_id) WHERE line_no > 1),
audited AS (
    SELECT file_id,
           CASE WHEN count(line_no) = 0 THEN 'empty'
                WHEN NOT list_has_all(headers.header, ['game_pk', 'batter', 'pitcher', 'at_bat_number', 'pitch_number'])
                    THEN 'missing_columns'
                WHEN bool_or(NOT malformed AND day IS NOT NULL
                             AND (length(day) <> 10 OR day IS DISTINCT FROM try_cast(day AS DATE)::VARCHAR))
                    THEN 'bad_date'
                ELSE 'ok' END AS status,
           coalesce(len(headers.header), 0) AS header_columns, count(line_no) AS records,
           {count_where("malformed")} AS malformed_records
    FROM feed_files LEFT JOIN headers USING (file_id) LEFT JOIN records USING (file_id)
    GROUP BY file_id, headers.header)"""

FEED_FILE_STATUS = f"WITH {AUDITED_FILES_CTES} FROM audited"

_MAX_LENGTHS = {
    "pitch_type": 10,
    "description": 50,
    "events": 50,
    "home_team": 5,
    "away_team": 5,
}
_FEED_VALIDATION_RULES = [
    *(
        (name, "missing", f"{name} IS NULL")
        for name in ("game_pk", "batter", "pitcher")
    ),
    *(
        (name, "too_long", f"length({name}) > {max_length}")
        for name, max_length in _MAX_LENGTHS.items()
    ),
    ("inning_topbot", "too_long", f"length({strip_whitespace('inning_topbot')}) > 3"),
    *(
        (
            name,
            "out_of_range",
            f"{is_numeric(name)} AND {parse_feed_number_sql(name)} IS NULL",
        )
        for name in (
            "release_speed",
            "plate_x",
            "plate_z",
            "launch_angle",
            "launch_speed",
        )
    ),
]
HAS_VIOLATION = " OR ".join(
    f"({condition})" for _, _, condition in _FEED_VALIDATION_RULES
)
FEED_VIOLATIONS = union_all(
    f"""SELECT game_pk, at_bat_number, pitch_number, revision, '{name}' AS column_name, '{problem}' AS problem,
               {name}::VARCHAR AS raw_value
        FROM pitch_feed WHERE {condition}"""
    for name, problem, condition in _FEED_VALIDATION_RULES
)

FEED_NUMBER_PROFILE = union_all(
    f"""SELECT game_date, '{name}' AS column_name, {count_where("raw IS NULL")} AS null_values,
               {count_where("raw IS NOT NULL AND value IS NULL")} AS lost_values, count(value) AS good_values,
               min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value
        FROM (SELECT game_date, {name} AS raw, {parse_feed_number_sql(name)} AS value FROM pitch_feed) GROUP BY game_date"""
    for name in FEED_NUMERIC_TYPES
)

FEED_REVISION_CHANGES = f"""
WITH pulls AS (
    SELECT game_date, revisions[2] AS old_revision, revisions[1] AS new_revision
    FROM (SELECT game_date, list(DISTINCT revision ORDER BY revision DESC) AS revisions FROM pitch_feed GROUP BY ALL)
    WHERE len(revisions) > 1),
versions AS (
    SELECT *, row(pitch_type, velocity_mph, pitch_result, hit_type) AS content
    FROM {cleaned(first_columns="revision,")} JOIN pulls USING (game_date)
    WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL),
contents AS (
    SELECT game_date, game_id, at_bat_number, pitch_number, old_revision, new_revision,
           list(DISTINCT content ORDER BY content) FILTER (revision = old_revision) AS earlier,
           list(DISTINCT content ORDER BY content) FILTER (revision = new_revision) AS later
    FROM versions GROUP BY ALL)
SELECT * EXCLUDE (earlier, later),
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM contents WHERE earlier IS DISTINCT FROM later"""

FEED_COVERAGE_GAPS = f"""
WITH recorded AS (
    SELECT game_id, arg_max(game_date, record_no) AS game_date
    FROM game_records WHERE game_id IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL),
known AS (
    SELECT game_id, coalesce(recorded.game_date, games.game_date) AS game_date,
           game_id IN (SELECT game_pk FROM pitch_feed WHERE game_pk IS NOT NULL) AS delivered
    FROM games FULL JOIN recorded USING (game_id)),
calendar AS (
    SELECT unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE AS game_date
    FROM pitch_feed)
SELECT game_date, count(game_id) AS known_games, {count_where("delivered")} AS delivered_games,
       {count_where("NOT delivered")} AS missing_games,
       coalesce(list(game_id ORDER BY game_id) FILTER (NOT delivered), []) AS missing_game_ids
FROM calendar LEFT JOIN known USING (game_date) GROUP BY ALL"""
