"""DuckDB SQL equivalents of the reports in ``pitchers``."""

from pitchlake.plans.shared_sql import (
    LATEST_AT_BATS,
    IS_WHIFF,
    select_batting_metrics,
    mean,
    select_pitching_metrics,
    rounded_ratio,
    count_where,
    union_all,
)

_STRIKE_AND_CONTACT_COLUMNS = "whiff_rate called_strike_rate total_strike_rate balls_in_play hits_allowed babip_allowed"

PITCHER_BATTER_MATCHUPS = f"""
SELECT pitcher_id, batter_id, pitch_type, {select_pitching_metrics(f"pitches_thrown avg_velocity {_STRIKE_AND_CONTACT_COLUMNS}")},
       {select_pitching_metrics("home_runs_allowed avg_exit_velo_allowed avg_launch_angle")}
FROM pitches WHERE pitch_type IS NOT NULL GROUP BY ALL HAVING pitches_thrown >= 3 ORDER BY 1, 2, 4 DESC"""

BEST_PITCH_AGAINST_BATTER = f"""
WITH ordered AS (
    SELECT pitcher_id, batter_id,
           list(matchup ORDER BY total_strike_rate DESC, hits_allowed, pitches_thrown DESC, pitch_type) AS types
    FROM ({PITCHER_BATTER_MATCHUPS}) AS matchup GROUP BY 1, 2)
SELECT pitcher_id, batter_id, types[1].pitch_type AS pitch_type, types[1].pitches_thrown AS pitches_thrown,
       types[1].total_strike_rate AS total_strike_rate, types[1].whiff_rate AS whiff_rate,
       len(types) AS types_compared, types[2].pitch_type AS runner_up,
       round(types[1].total_strike_rate - types[2].total_strike_rate, 3) AS margin
FROM ordered"""

ZONE_MATCHUPS = f"""
SELECT pitcher_id, pitch_type, zone,
       {select_pitching_metrics(f"pitches_thrown {_STRIKE_AND_CONTACT_COLUMNS} avg_velocity avg_exit_velo_allowed")}
FROM pitches WHERE pitch_type IS NOT NULL AND zone IS NOT NULL GROUP BY ALL HAVING pitches_thrown >= 3"""

_ZONES = (*range(1, 10), *range(11, 15))
_ZONE_RATES = ", ".join(
    f"""CASE WHEN {count_where(f"zone = {zone}")} >= 3
        THEN {rounded_ratio(count_where(f"zone = {zone} AND {IS_WHIFF}"), count_where(f"zone = {zone}"))} END AS zone_{zone}"""
    for zone in _ZONES
)
BATTER_ZONE_GRID = f"""
SELECT batter_id, count(*) AS pitches_seen, {_ZONE_RATES} FROM pitches WHERE zone IN {_ZONES} GROUP BY ALL"""

PLATE_DISCIPLINE = f"""
WITH seen AS (
    SELECT batter_id, {IS_WHIFF} AS missed, missed OR pitch_result IN ('foul', 'foul_tip', 'hit_into_play') AS swung,
           zone BETWEEN 1 AND 9 AS inside, zone BETWEEN 11 AND 14 AS outside
    FROM pitches WHERE pitch_result IS NOT NULL)
SELECT batter_id, count(*) AS pitches_seen, {count_where("swung")} AS swings,
       {rounded_ratio("swings", "pitches_seen")} AS swing_rate,
       {rounded_ratio(count_where("swung AND inside"), count_where("inside"))} AS zone_swing_rate,
       {rounded_ratio(count_where("swung AND outside"), count_where("outside"))} AS chase_rate,
       {rounded_ratio(count_where("missed"), "swings")} AS whiffs_per_swing,
       {rounded_ratio(count_where("missed AND inside"), count_where("swung AND inside"))} AS whiffs_per_zone_swing,
       {rounded_ratio(count_where("missed AND outside"), count_where("swung AND outside"))} AS whiffs_per_chase
FROM seen GROUP BY 1 HAVING pitches_seen >= 50"""

PLATE_LOCATION_HEAT_MAP = f"""
WITH cells AS (
    SELECT pitch_type, floor(plate_x * 2)::INT AS cell_x, floor(plate_z * 2)::INT AS cell_z,
           {select_pitching_metrics("pitches_thrown swinging_strikes whiff_rate called_strike_rate")}
    FROM pitches WHERE pitch_type IS NOT NULL AND plate_x IS NOT NULL AND plate_z IS NOT NULL GROUP BY ALL)
SELECT pitch_type, cell_x, cell_z, pitches_thrown,
       {rounded_ratio("pitches_thrown", "sum(pitches_thrown) OVER (PARTITION BY pitch_type)")} AS share_of_type,
       whiff_rate, called_strike_rate,
       (SELECT {rounded_ratio("sum(near.swinging_strikes)", "sum(near.pitches_thrown)")} FROM cells AS near
        WHERE near.pitch_type = cell.pitch_type
          AND abs(near.cell_x - cell.cell_x) <= 1 AND abs(near.cell_z - cell.cell_z) <= 1) AS smoothed_whiff_rate
FROM cells AS cell"""

PITCH_TYPE_BREAKDOWN = f"""
SELECT pitch_type, {select_pitching_metrics("pitches_thrown avg_velocity")}
FROM pitches WHERE pitch_type IS NOT NULL GROUP BY ALL ORDER BY 2 DESC"""

_PERCENTILES = ", ".join(
    f"speeds[(measured * {p} + 99) // 100]::DOUBLE AS p{p}" for p in (10, 50, 90, 99)
)
SPEED_PERCENTILES = union_all(
    f"""SELECT pitch_type, '{measure}' AS measure, measured, {_PERCENTILES}
        FROM (SELECT pitch_type, count(*) AS measured, list({measure} ORDER BY {measure}) AS speeds
              FROM pitches WHERE pitch_type IS NOT NULL AND {measure} IS NOT NULL GROUP BY ALL)"""
    for measure in ("velocity_mph", "exit_velocity")
)

_CUMULATIVE_VELOCITY_COUNT = (
    "count(avg_velocity) OVER (PARTITION BY pitch_type ORDER BY avg_velocity)"
)
PITCHER_ARSENAL = f"""
WITH types AS (
    SELECT pitcher_id, pitch_type, {select_pitching_metrics("pitches_thrown")},
           {rounded_ratio("count(*)", "sum(count(*)) OVER (PARTITION BY pitcher_id)")} AS usage_share,
           {select_pitching_metrics("whiff_rate avg_velocity")}
    FROM pitches WHERE pitch_type IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN avg_velocity IS NOT NULL
          THEN {rounded_ratio(_CUMULATIVE_VELOCITY_COUNT, "count(avg_velocity) OVER (PARTITION BY pitch_type)")} END AS velocity_standing
FROM types WHERE pitches_thrown >= 3"""

_LATEST_PITCHES = """(
FROM pitches WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
QUALIFY pitch_id = max(pitch_id) OVER (PARTITION BY game_id, at_bat_number, pitch_number))"""

_IS_PRIOR_BALL = "earlier.pitch_result IN ('ball', 'blocked_ball')"
_IS_PRIOR_STRIKE = """earlier.pitch_result IN (
    'called_strike', 'swinging_strike', 'swinging_strike_blocked', 'foul', 'foul_tip')"""
COUNT_SPLITS = f"""
WITH kept AS {_LATEST_PITCHES},
counted AS (
    SELECT pitch.pitch_id, pitch.pitch_type, pitch.pitch_result,
           least({count_where(_IS_PRIOR_BALL)}, 3)::INT AS balls, least({count_where(_IS_PRIOR_STRIKE)}, 2)::INT AS strikes
    FROM kept AS pitch
    LEFT JOIN kept AS earlier ON earlier.game_id = pitch.game_id AND earlier.at_bat_number = pitch.at_bat_number
                             AND earlier.pitch_number < pitch.pitch_number
    WHERE pitch.pitch_type IS NOT NULL GROUP BY ALL)
SELECT balls, strikes, pitch_type, {select_pitching_metrics("pitches_thrown")},
       {rounded_ratio("count(*)", "sum(count(*)) OVER (PARTITION BY balls, strikes)")} AS usage_share,
       {select_pitching_metrics("whiff_rate")}
FROM counted GROUP BY 1, 2, 3"""

PITCH_SEQUENCE_PAIRS = f"""
WITH kept AS (FROM {_LATEST_PITCHES} WHERE pitch_type IS NOT NULL),
paired AS (
    SELECT previous.pitch_type AS previous_type, pitch.pitch_type, pitch.pitch_result,
           pitch.velocity_mph - previous.velocity_mph AS change
    FROM kept AS pitch
    JOIN kept AS previous ON previous.game_id = pitch.game_id AND previous.at_bat_number = pitch.at_bat_number
                         AND previous.pitch_number::BIGINT + 1 = pitch.pitch_number)
SELECT previous_type, pitch_type, count(*) AS pairs,
       {rounded_ratio("count(*)", "sum(count(*)) OVER (PARTITION BY previous_type)")} AS follow_share,
       {select_pitching_metrics("whiff_rate")}, {mean("change")} AS avg_velocity_change
FROM paired GROUP BY 1, 2"""

PITCHER_VELOCITY_TRENDS = f"""
WITH fastball AS (
    FROM pitches WHERE pitch_type IN ('FF', 'SI') AND velocity_mph IS NOT NULL AND game_date IS NOT NULL),
outing AS (
    SELECT pitcher_id, game_id, game_date, count(*) AS fastballs, {select_pitching_metrics("avg_velocity")}
    FROM fastball GROUP BY ALL),
compared AS (
    SELECT outing.*, count(velocity_mph) AS baseline_fastballs, {mean("velocity_mph")} AS baseline_velocity
    FROM outing LEFT JOIN fastball
      ON fastball.pitcher_id = outing.pitcher_id AND outing.game_date - fastball.game_date BETWEEN 1 AND 15
    GROUP BY ALL)
SELECT *, round(avg_velocity - baseline_velocity, 1) AS velocity_change FROM compared"""

TIMES_THROUGH_ORDER = f"""
WITH faced AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, pitcher_id ORDER BY at_bat_number) AS nth
    FROM {LATEST_AT_BATS})
SELECT pitcher_id, CASE WHEN nth <= 9 THEN 1 WHEN nth <= 18 THEN 2 ELSE 3 END AS time_through,
       count(DISTINCT game_id) AS games,
       {select_batting_metrics("plate_appearances hits home_runs batting_avg obp slg ops strikeout_rate")}
FROM faced GROUP BY ALL"""
