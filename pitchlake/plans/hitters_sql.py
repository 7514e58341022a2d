"""DuckDB SQL equivalents of the reports in ``hitters``."""

from pitchlake.plans.shared_sql import (
    TOTAL_BASES,
    IS_WALK_OR_HBP,
    IS_LATE_CLOSE,
    LATEST_AT_BATS,
    WOBA,
    select_batting_metrics,
    rounded_ratio,
    count_where,
    union_all,
)

SITUATION_PREDICATES = {
    "risp": "(runner_on_2b OR runner_on_3b)",
    "late_close": f"({IS_LATE_CLOSE})",
    "two_out": "(outs_before = 2)",
    "bases_loaded": "(runner_on_1b AND runner_on_2b AND runner_on_3b)",
}
BATTING_LINE_COLUMNS = (
    "plate_appearances hits home_runs walks strikeouts batting_avg obp slg ops"
)

BATTING_PERFORMANCE = f"""
SELECT batter_id, {select_batting_metrics(f"{BATTING_LINE_COLUMNS} strikeout_rate walk_rate")}
FROM at_bats GROUP BY ALL HAVING plate_appearances >= 20 ORDER BY ops DESC NULLS FIRST"""

OFFICIAL_BATTING_LINES = f"""
WITH turns AS (
    SELECT * REPLACE (if(hit_type = 'intent_walk', 'walk', result) AS result) FROM {LATEST_AT_BATS}
    WHERE game_date IS NOT NULL AND NOT coalesce(hit_type ^@ 'caught_stealing' OR hit_type ^@ 'pickoff', false)),
counted AS (
    SELECT batter_id, year(game_date)::INT AS season_year,
           {select_batting_metrics("plate_appearances hits walks total_bases times_on_base")},
           {count_where("coalesce(result, '') NOT IN ('walk', 'hbp', 'sac_fly', 'sac_bunt')")} AS at_bats,
           {count_where("result IS DISTINCT FROM 'sac_bunt'")} AS chances
    FROM turns GROUP BY ALL)
SELECT batter_id, season_year, plate_appearances, at_bats, hits, walks, {rounded_ratio("hits", "at_bats")} AS batting_avg,
       {rounded_ratio("times_on_base", "chances")} AS obp, {rounded_ratio("total_bases", "at_bats")} AS slg,
       {rounded_ratio("times_on_base * at_bats + total_bases * chances", "chances * at_bats")} AS ops
FROM counted WHERE plate_appearances >= 20"""

RESULT_BREAKDOWN = "SELECT result, count(*) AS plate_appearances FROM at_bats GROUP BY ALL ORDER BY 2 DESC"

BATTER_WOBA = f"""
WITH dated AS (SELECT *, year(game_date)::INT AS season_year FROM at_bats WHERE game_date IS NOT NULL)
FROM (SELECT batter_id, season_year, {select_batting_metrics("plate_appearances woba")} FROM dated GROUP BY ALL)
JOIN (SELECT season_year, {WOBA} AS season_woba FROM dated GROUP BY ALL) USING (season_year)
WHERE plate_appearances >= 20"""

PLATOON_SPLITS = f"""
SELECT batter_id, if(pitcher.throws IN ('L', 'R'), pitcher.throws, 'unknown') AS pitcher_hand, batter.bats,
       {select_batting_metrics("plate_appearances hits batting_avg obp slg ops strikeout_rate")}
FROM at_bats
LEFT JOIN players AS pitcher ON pitcher.player_id = pitcher_id
LEFT JOIN players AS batter ON batter.player_id = batter_id
GROUP BY ALL HAVING plate_appearances >= 20"""

_ROLLUP_LEVELS = {
    "team": "league, division, team_id",
    "division": "league, division, NULL",
    "league": "league, NULL, NULL",
    "season": "NULL, NULL, NULL",
}
TEAM_BATTING_ROLLUP = union_all(
    f"""SELECT '{level}' AS level, teams.season_year, {columns},
               {select_batting_metrics("plate_appearances hits home_runs batting_avg obp slg ops")}
        FROM at_bats JOIN games USING (game_id)
        JOIN teams ON team_id = CASE half_inning WHEN 'top' THEN away_team_id WHEN 'bot' THEN home_team_id END
        GROUP BY ALL""" for level, columns in _ROLLUP_LEVELS.items()
)

_SPLIT_COUNTS = ", ".join(
    f"{count_where(predicate)} AS {name}_pa, sum(CASE WHEN {predicate} THEN is_hit::INT END)::BIGINT AS {name}_hits"
    for name, predicate in SITUATION_PREDICATES.items()
)
SITUATIONAL_TOTALS = f"""
SELECT batter_id, count(*) AS total_pa, {count_where("is_hit")} AS total_hits, {count_where(IS_WALK_OR_HBP)} AS total_walks,
       {_SPLIT_COUNTS}
FROM at_bats GROUP BY ALL"""

SITUATIONAL_RATES = f"""
SELECT *, {rounded_ratio("total_hits", "total_pa - total_walks")} AS overall_avg,
       {", ".join(rounded_ratio(f"{name}_hits", f"{name}_pa") + f" AS {name}_avg" for name in SITUATION_PREDICATES)}
FROM ({SITUATIONAL_TOTALS})"""

RISP_RANKING = f"""(
SELECT *, rank() OVER (ORDER BY risp_hits / risp_pa DESC) AS risp_rank
FROM ({SITUATIONAL_RATES}) WHERE total_pa >= 50 AND risp_pa >= 10)"""

CLUTCH_HITTING = f"""
SELECT risp_rank, batter_id, total_pa, overall_avg, {", ".join(f"{name}_pa, {name}_avg" for name in SITUATION_PREDICATES)},
       round(risp_avg - overall_avg, 3) AS clutch_delta
FROM {RISP_RANKING} ORDER BY 1, 2 LIMIT 30"""

SITUATIONAL_SPLITS = union_all(
    f"""SELECT batter_id, '{name}' AS situation, {name}_pa AS split_pa, {name}_hits AS split_hits,
               {name}_avg AS split_avg,
               {rounded_ratio(f"sum({name}_hits) OVER ()", f"sum({name}_pa) OVER ()")} AS all_batters_avg
        FROM ({SITUATIONAL_RATES})"""
    for name in SITUATION_PREDICATES
)

GAME_BATTING_LINES = f"""
SELECT batter_id, game_id, game_date, count(*) AS pa, {select_batting_metrics("hits home_runs")}, {count_where(IS_WALK_OR_HBP)} AS walks,
       {select_batting_metrics("strikeouts")}, sum({TOTAL_BASES})::BIGINT AS total_bases, {rounded_ratio("hits", "pa - walks")} AS game_avg
FROM at_bats WHERE game_date IS NOT NULL GROUP BY 1, 2, 3"""

_ROLLING_MEASURES = dict(
    pa="pa",
    hits="hits",
    hr="home_runs",
    walks="walks",
    k="strikeouts",
    total_bases="total_bases",
)
ROLLING_SUMS = f"""
SELECT *, row_number() OVER recent AS game_seq,
       {", ".join(f"(sum({measure}) OVER recent)::BIGINT AS rolling_15g_{name}" for name, measure in _ROLLING_MEASURES.items())}
FROM ({GAME_BATTING_LINES})
WINDOW recent AS (PARTITION BY batter_id ORDER BY game_date, game_id ROWS 14 PRECEDING)"""

_REACHED = "(rolling_15g_hits + rolling_15g_walks)"
_SWUNG = "(rolling_15g_pa - rolling_15g_walks)"
ROLLING_RATES = f"""
SELECT *, {rounded_ratio("rolling_15g_hits", _SWUNG)} AS rolling_avg, {rounded_ratio(_REACHED, "rolling_15g_pa")} AS rolling_obp,
       {rounded_ratio("rolling_15g_total_bases", _SWUNG)} AS rolling_slg,
       {rounded_ratio(f"{_REACHED} * {_SWUNG} + rolling_15g_total_bases * rolling_15g_pa", f"rolling_15g_pa * {_SWUNG}")}
           AS rolling_ops,
       {rounded_ratio("rolling_15g_k", "rolling_15g_pa")} AS rolling_k_rate
FROM ({ROLLING_SUMS})"""

ROLLING_TRENDS = f"""
SELECT batter_id, game_date, game_seq, pa, hits, game_avg, rolling_avg, rolling_obp, rolling_slg, rolling_ops,
       rolling_k_rate, rolling_15g_hr
FROM ({ROLLING_RATES}) WHERE game_seq >= 15 ORDER BY batter_id, game_seq"""

DETECT_STREAKS = f"""
WITH labelled AS (
    SELECT *, CASE WHEN rolling_avg >= 0.3 THEN 'hot' WHEN rolling_avg <= 0.2 THEN 'cold' END AS label
    FROM ({ROLLING_TRENDS})),
marked AS (
    SELECT *, label IS DISTINCT FROM lag(label) OVER (PARTITION BY batter_id ORDER BY game_seq) AS opens
    FROM labelled),
grouped AS (
    SELECT *, max(if(opens, game_seq, NULL)) OVER (PARTITION BY batter_id ORDER BY game_seq) AS first_game_seq
    FROM marked)
SELECT batter_id, first_game_seq, label, min(game_date) AS first_date, max(game_date) AS last_date,
       count(*) AS games, if(label = 'hot', max(rolling_avg), min(rolling_avg)) AS extreme_avg
FROM grouped WHERE label IS NOT NULL GROUP BY 1, 2, 3"""

HITTING_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batter_id ORDER BY game_date, game_id) AS game_no
    FROM ({GAME_BATTING_LINES})),
running AS (
    SELECT *, game_no - max(if(hits = 0, game_no, 0)) OVER (PARTITION BY batter_id ORDER BY game_no) AS streak
    FROM numbered),
best AS (
    SELECT batter_id, count(*) AS games, max(streak) AS longest_streak,
           first(game_no ORDER BY streak DESC, game_no) FILTER (streak > 0) AS closing_game,
           last(streak ORDER BY game_no) AS current_streak
    FROM running GROUP BY ALL)
SELECT best.batter_id, games, longest_streak, opening.game_date AS longest_from, closing.game_date AS longest_to,
       current_streak
FROM best
LEFT JOIN numbered AS opening
       ON opening.batter_id = best.batter_id AND opening.game_no = closing_game - longest_streak + 1
LEFT JOIN numbered AS closing ON closing.batter_id = best.batter_id AND closing.game_no = closing_game"""

BATTING_SLOTS_SUBQUERY = """(
SELECT game_id, player_id AS batter_id, min(batting_order) AS batting_order
FROM lineups WHERE batting_order BETWEEN 1 AND 9 GROUP BY ALL)"""

LINEUP_SLOT_PERFORMANCE = f"""
SELECT batting_order, {select_batting_metrics(f"{BATTING_LINE_COLUMNS} woba")} FROM at_bats JOIN {BATTING_SLOTS_SUBQUERY} USING (game_id, batter_id) GROUP BY ALL"""

WEAK_LINEUP_SLOTS = f"""
WITH entries AS (
    SELECT game_id, player_id AS batter_id, team_id, batting_order
    FROM lineups WHERE team_id IS NOT NULL AND batting_order BETWEEN 1 AND 9
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY batting_order, lineup_id) = 1),
slotted AS (FROM at_bats JOIN entries USING (game_id, batter_id)),
compared AS (
    SELECT team.*, slot.ops AS slot_ops, round(team.ops - slot.ops, 3) AS ops_gap
    FROM (SELECT team_id, batting_order, {select_batting_metrics("plate_appearances ops")} FROM slotted GROUP BY ALL) AS team
    JOIN (SELECT batting_order, {select_batting_metrics("ops")} FROM slotted GROUP BY ALL) AS slot USING (batting_order)
    WHERE plate_appearances >= 20)
SELECT *, rank() OVER (PARTITION BY team_id ORDER BY ops_gap NULLS LAST) AS weakness_rank FROM compared"""
