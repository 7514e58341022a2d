"""DuckDB SQL equivalents of the reports in ``scoring``."""

from pitchlake.plans.hitters_sql import BATTING_SLOTS_SUBQUERY
from pitchlake.plans.shared_sql import (
    BASE_STATE,
    IS_LATE_CLOSE,
    LATEST_AT_BATS,
    rounded_ratio,
    share,
    count_where,
)

BASE_OUT_TOTALS = f"""
SELECT {BASE_STATE} AS base_state, outs_before AS outs, count(*) AS situations,
       {rounded_ratio("sum(runs_scored)", "count(runs_scored)")} AS avg_runs_expected,
       {share("runs_scored > 0")} AS pct_scored, max(runs_scored)::DOUBLE AS max_runs_scored,
       sum(runs_scored)::BIGINT AS total_runs
FROM at_bats WHERE outs_before IN (0, 1, 2) GROUP BY ALL"""

RUN_EXPECTANCY = f"""
SELECT *, rank() OVER (PARTITION BY outs ORDER BY avg_runs_expected DESC NULLS FIRST) AS rank_within_outs
FROM ({BASE_OUT_TOTALS}) ORDER BY outs, rank_within_outs"""

_PLAYS_CTES = f"""
placed AS (FROM {LATEST_AT_BATS} WHERE inning IS NOT NULL AND half_inning IS NOT NULL),
closing AS (FROM placed QUALIFY at_bat_number = max(at_bat_number) OVER (PARTITION BY game_id)),
kept AS (
    SELECT *, coalesce(runs_scored, 0) AS runs, {BASE_STATE} AS base_state,
           CASE WHEN outs_before IN (0, 1, 2) THEN outs_before END AS outs
    FROM placed ANTI JOIN closing USING (game_id, inning, half_inning)),
plays AS (
    SELECT *, sum(runs) OVER onward AS rest, lead(base_state, 1, 'end') OVER onward AS next_base_state,
           lead(outs, 1, 3) OVER onward AS next_outs
    FROM kept
    WINDOW onward AS (PARTITION BY game_id, inning, half_inning ORDER BY at_bat_number
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY outs IS NOT NULL),
matrix AS (
    SELECT base_state, outs, ({rounded_ratio("sum(rest)", "count(*)")})::DECIMAL(18, 3) AS re FROM plays GROUP BY ALL),
valued AS (
    SELECT plays.*, own.re, runs + if(next_outs = 3, 0, following.re) - own.re AS value
    FROM plays JOIN matrix AS own USING (base_state, outs)
    LEFT JOIN matrix AS following ON following.base_state = next_base_state AND following.outs = next_outs
    WHERE next_outs IS NOT NULL)"""

HALF_INNING_PLAYS = (
    f"WITH {_PLAYS_CTES} SELECT game_id, inning, half_inning, result, runs FROM kept"
)

SINGLE_TRANSITIONS = f"""
WITH {_PLAYS_CTES} SELECT base_state, outs, next_base_state, next_outs, runs FROM plays WHERE next_outs IS NOT NULL"""

RUN_EXPECTANCY_TO_INNING_END = f"""
WITH {_PLAYS_CTES}
SELECT base_state, outs, count(*) AS situations, sum(rest)::BIGINT AS total_runs,
       {rounded_ratio("sum(rest)", "count(*)")} AS avg_runs_expected, max(rest)::BIGINT AS max_runs_scored,
       {share("rest > 0")} AS pct_scored
FROM plays GROUP BY ALL"""

BASE_OUT_TRANSITIONS = f"""
SELECT base_state, outs, next_base_state, next_outs, count(*) AS transitions,
       {rounded_ratio("count(*)", "sum(count(*)) OVER (PARTITION BY base_state, outs)")} AS probability,
       {rounded_ratio("sum(runs)", "count(*)")} AS avg_runs
FROM ({SINGLE_TRANSITIONS}) GROUP BY 1, 2, 3, 4"""

_RUNS_ADDED_COLUMNS = (
    "count(*) AS plate_appearances, sum(value)::DECIMAL(18, 3) AS runs_added"
)
_MEAN_RUN_VALUE = rounded_ratio("sum(value) * 1000", "count(*) * 1000")

RUN_CONTRIBUTION_BY_BATTER = f"""
WITH {_PLAYS_CTES} SELECT batter_id, {_RUNS_ADDED_COLUMNS}, {_MEAN_RUN_VALUE} AS runs_added_per_pa FROM valued GROUP BY ALL"""

RUN_CONTRIBUTION_BY_SLOT = f"""
WITH {_PLAYS_CTES}
SELECT batting_order, {_RUNS_ADDED_COLUMNS}, {_MEAN_RUN_VALUE} AS runs_added_per_pa,
       {rounded_ratio("sum(re) * 1000", "count(*) * 1000")} AS avg_runs_at_stake
FROM valued JOIN {BATTING_SLOTS_SUBQUERY} USING (game_id, batter_id) GROUP BY ALL"""

RUN_VALUE_BY_RESULT = f"""
WITH {_PLAYS_CTES}
SELECT result, {_RUNS_ADDED_COLUMNS}, {_MEAN_RUN_VALUE} AS avg_run_value, {share("value > 0")} AS pct_positive
FROM valued GROUP BY ALL"""

SACRIFICE_BUNT_VALUE = f"""
WITH {_PLAYS_CTES},
kinds AS (
    SELECT base_state, outs, coalesce(result = 'sac_bunt', false) AS bunted, count(*) AS plays,
           {rounded_ratio("sum(rest)", "count(*)")} AS runs, {share("rest > 0")} AS scored
    FROM plays GROUP BY ALL)
SELECT base_state, outs, bunt.plays AS bunts, coalesce(other.plays, 0) AS other_plays,
       bunt.runs AS runs_with_bunt, other.runs AS runs_without, bunt.scored AS scored_with_bunt,
       other.scored AS scored_without, round(bunt.runs - other.runs, 3) AS bunt_gain
FROM (FROM kinds WHERE bunted) AS bunt LEFT JOIN (FROM kinds WHERE NOT bunted) AS other USING (base_state, outs)"""

STEAL_BREAK_EVEN = f"""
WITH {_PLAYS_CTES},
attempts (base_state, target_base, if_safe, if_caught) AS (
    VALUES ('1__', 2, '_2_', '___'), ('1_3', 2, '_23', '__3'), ('_2_', 3, '__3', '___'), ('12_', 3, '1_3', '1__')),
priced AS (
    SELECT now.base_state, now.outs, target_base, now.re AS now, safe.re AS safe,
           if(now.outs = 2, 0, caught.re) AS caught
    FROM matrix AS now JOIN attempts USING (base_state)
    LEFT JOIN matrix AS safe ON safe.base_state = if_safe AND safe.outs = now.outs
    LEFT JOIN matrix AS caught ON caught.base_state = if_caught AND caught.outs = now.outs + 1)
SELECT base_state, outs, target_base, now::DOUBLE AS re_now, safe::DOUBLE AS re_success,
       caught::DOUBLE AS re_caught, {rounded_ratio("(now - caught) * 1000", "(safe - caught) * 1000")} AS break_even
FROM priced"""

INTENTIONAL_WALK_COST = f"""
WITH {_PLAYS_CTES},
walked AS (
    SELECT base_state, outs, {count_where("hit_type = 'intent_walk'")} AS walks_issued,
           (base_state = '123')::INT AS forced_runs,
           CASE WHEN base_state = '___' THEN '1__' WHEN base_state IN ('1__', '_2_') THEN '12_'
                WHEN base_state = '__3' THEN '1_3' ELSE '123' END AS state_after
    FROM plays GROUP BY ALL)
SELECT now.base_state, now.outs, state_after, forced_runs, now.re::DOUBLE AS re_now, later.re::DOUBLE AS re_after,
       (forced_runs + later.re - now.re)::DOUBLE AS cost, walks_issued
FROM walked JOIN matrix AS now USING (base_state, outs)
LEFT JOIN matrix AS later ON later.base_state = state_after AND later.outs = now.outs"""

_WIN_EXPECTANCY_CTES = f"""
used AS (
    SELECT game_id, at_bat_number, batter_id, home_won, {IS_LATE_CLOSE} AS late_close,
           least(inning, 9)::INT AS inning_group, half_inning, outs_before AS outs, {BASE_STATE} AS base_state,
           least(greatest(home_score - away_score, -4), 4)::INT AS home_lead
    FROM {LATEST_AT_BATS}
    JOIN (SELECT game_id, home_score > away_score AS home_won FROM games WHERE home_score <> away_score)
      USING (game_id)
    WHERE inning >= 1 AND half_inning IN ('top', 'bot') AND outs_before IN (0, 1, 2)
      AND home_score IS NOT NULL AND away_score IS NOT NULL),
chances AS (
    SELECT inning_group, half_inning, outs, base_state, home_lead, count(*) AS situations,
           {count_where("home_won")} AS home_wins, {share("home_won")} AS home_win_rate
    FROM used GROUP BY ALL)"""

WIN_EXPECTANCY = f"WITH {_WIN_EXPECTANCY_CTES} FROM chances"

_WIN_PROBABILITY_ADDED_CTES = f"""{_WIN_EXPECTANCY_CTES},
credited AS (
    SELECT *, home_win_rate::DECIMAL(18, 3) AS rate,
           (lead(rate, 1, home_won::INT) OVER (PARTITION BY game_id ORDER BY at_bat_number) - rate)
           * if(half_inning = 'bot', 1, -1) AS credit
    FROM used JOIN chances USING (inning_group, half_inning, outs, base_state, home_lead))"""

WIN_PROBABILITY_ADDED = f"""
WITH {_WIN_PROBABILITY_ADDED_CTES}
SELECT batter_id, count(*) AS plate_appearances, sum(credit)::DECIMAL(18, 3) AS wins_added,
       {count_where("late_close")} AS late_close_pa,
       sum(if(late_close, credit, 0))::DECIMAL(18, 3) AS late_close_wins_added
FROM credited GROUP BY ALL"""
