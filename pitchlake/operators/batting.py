"""Batting lines and weighted on-base averages (wOBA), per batter or any other grouping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    expr,
    get,
    grouping_id,
    lit,
    trunc,
    year,
)

from pitchlake.functions.expressions import to_sql_list, alias_expressions, sum_columns
from pitchlake.functions.outcomes import (
    IS_FREE_PASS,
    REACHED_BASE,
    total_bases,
    woba_hundredths,
)
from pitchlake.functions.ratios import ratio, ratio_sum
from pitchlake.operators.plate_appearances import deduplicate_at_bats
from pitchlake.operators.relational import (
    filter_valid_rows,
    order_report,
    filter_min_sample,
)
from pitchlake.operators.skew import look_up
from pitchlake.vocabulary import (
    INTENTIONAL_WALK,
    RUNNER_OUT_PATTERN,
    SACRIFICES,
    WOBA_WEIGHTS,
)

MIN_PLATE_APPEARANCES = 20

COUNTING_STATS = ("plate_appearances", "hits", "home_runs", "walks", "strikeouts")
TOTAL_COLUMNS = (*COUNTING_STATS, "total_bases", "times_on_base")
SLASH_LINE = ("batting_avg", "obp", "slg", "ops")
RATE_COLUMNS = (*SLASH_LINE, "strikeout_rate", "walk_rate")

# Rollup levels from finest to coarsest, each mapped to its grouping column.
_ROLLUP_LEVELS = {
    "team": "team_id",
    "division": "division",
    "league": "league",
    "season": "season_year",
}


def add_batting_values(at_bats: DataFrame) -> DataFrame:
    """Add ``total_bases`` and a 0/1 ``on_base`` indicator to each plate appearance."""
    return at_bats.withColumns(
        {"total_bases": total_bases(), "on_base": expr(f"if({REACHED_BASE}, 1, 0)")}
    )


def aggregate_batting_totals(
    at_bats: DataFrame,
    group_cols: Sequence[str] = ("batter_id",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the counts in ``TOTAL_COLUMNS`` per group, followed by any ``extra_aggs``."""
    count_exprs = alias_expressions(
        plate_appearances="count(*)",
        hits="count_if(is_hit)",
        home_runs="count_if(result = 'home_run')",
        walks="count_if(result = 'walk')",
        strikeouts="count_if(result = 'strikeout')",
        total_bases="sum(total_bases)",
        times_on_base="sum(on_base)",
    )
    return (
        add_batting_values(at_bats).groupBy(*group_cols).agg(*count_exprs, *extra_aggs)
    )


def add_batting_rates(totals: DataFrame) -> DataFrame:
    """Add the rates in ``RATE_COLUMNS``. At-bats exclude only walks; hit-by-pitch and sacrifices still count."""
    at_bats_sql = "plate_appearances - walks"
    obp_operands = ("times_on_base", "plate_appearances")
    slg_operands = ("total_bases", at_bats_sql)
    return totals.withColumns(
        {
            "batting_avg": ratio("hits", at_bats_sql),
            "obp": ratio(*obp_operands),
            "slg": ratio(*slg_operands),
            "ops": ratio_sum(obp_operands, slg_operands),
            "strikeout_rate": ratio("strikeouts", "plate_appearances"),
            "walk_rate": ratio("walks", "plate_appearances"),
        }
    )


def compute_batting_lines(
    at_bats: DataFrame, min_pa: int = MIN_PLATE_APPEARANCES
) -> DataFrame:
    """Return unsorted counts and rates for each batter with at least ``min_pa`` plate appearances."""
    qualified_df = filter_min_sample(
        aggregate_batting_totals(at_bats), "plate_appearances", min_pa
    )
    return add_batting_rates(qualified_df).select(
        "batter_id", *COUNTING_STATS, *RATE_COLUMNS
    )


def batting_performance(
    at_bats: DataFrame, min_pa: int = MIN_PLATE_APPEARANCES
) -> DataFrame:
    """Build the batting report: one line per qualified batter, sorted by OPS descending."""
    return order_report(compute_batting_lines(at_bats, min_pa), ["-ops"])


def official_batting_lines(
    at_bats: DataFrame, min_pa: int = MIN_PLATE_APPEARANCES
) -> DataFrame:
    """Compute each batter's season line under official scoring rules, for comparison with published figures.

    Unlike ``add_batting_rates``, this counts intentional walks as walks, excludes hit-by-pitch and sacrifices
    from at-bats, and drops plate appearances cut short by a runner's out. Games loaded twice are deduplicated.
    """
    is_intentional_walk = f"hit_type = '{INTENTIONAL_WALK}'"
    completed_df = (
        add_season_year(
            deduplicate_at_bats(
                at_bats, ["batter_id", "game_date", "hit_type", "result", "is_hit"]
            )
        )
        .filter(f"(hit_type RLIKE '{RUNNER_OUT_PATTERN}') IS NOT TRUE")
        .withColumn("result", expr(f"if({is_intentional_walk}, 'walk', result)"))
    )
    extra_aggs = alias_expressions(
        at_bats=f"count(*) - count_if({IS_FREE_PASS} OR result IN {to_sql_list(SACRIFICES)})",
        chances="count(*) - count_if(result = 'sac_bunt')",
    )
    totals = aggregate_batting_totals(
        completed_df, ["batter_id", "season_year"], extra_aggs
    )
    obp_operands = ("times_on_base", "chances")
    slg_operands = ("total_bases", "at_bats")
    return filter_min_sample(totals, "plate_appearances", min_pa).select(
        "batter_id",
        "season_year",
        "plate_appearances",
        "at_bats",
        "hits",
        "walks",
        ratio("hits", "at_bats").alias("batting_avg"),
        ratio(*obp_operands).alias("obp"),
        ratio(*slg_operands).alias("slg"),
        ratio_sum(obp_operands, slg_operands).alias("ops"),
    )


def sum_woba_points(weights: Mapping[str, int] = WOBA_WEIGHTS) -> Column:
    """Return the ``woba_points`` aggregate expression: the sum of result weights, in hundredths."""
    return F.sum(woba_hundredths(weights)).alias("woba_points")


def woba_rate() -> Column:
    """Return an expression that computes wOBA from the ``woba_points`` and ``plate_appearances`` columns."""
    return ratio("woba_points", "plate_appearances * 100")


def woba(
    at_bats: DataFrame,
    group_cols: Sequence[str],
    weights: Mapping[str, int] = WOBA_WEIGHTS,
) -> DataFrame:
    """Compute wOBA per group. ``weights`` maps each result to its weight in hundredths."""
    totals = at_bats.groupBy(*group_cols).agg(
        *alias_expressions(plate_appearances="count(*)"), sum_woba_points(weights)
    )
    return totals.withColumn("woba", woba_rate())


def add_season_year(at_bats: DataFrame) -> DataFrame:
    """Derive ``season_year`` from ``game_date`` and drop rows without a date."""
    return filter_valid_rows(
        at_bats.withColumn("season_year", year("game_date")), not_null=["season_year"]
    )


def batter_woba(at_bats: DataFrame, min_pa: int = MIN_PLATE_APPEARANCES) -> DataFrame:
    """Compute each qualified batter's wOBA per season, alongside the season's wOBA across all batters."""
    batter_woba_df = woba(add_season_year(at_bats), ["batter_id", "season_year"])
    # One row per calendar year, so it is small enough to broadcast.
    season_woba_df = (
        batter_woba_df.groupBy("season_year")
        .agg(*sum_columns("plate_appearances", "woba_points"))
        .select("season_year", woba_rate().alias("season_woba"))
    )
    return (
        filter_min_sample(batter_woba_df, "plate_appearances", min_pa)
        .join(broadcast(season_woba_df), "season_year")
        .select("batter_id", "season_year", "plate_appearances", "woba", "season_woba")
    )


def platoon_splits(
    at_bats: DataFrame, players: DataFrame, min_pa: int = MIN_PLATE_APPEARANCES
) -> DataFrame:
    """Compute each batter's line by pitcher handedness: left, right or unknown."""
    pitcher_hands = players.filter("throws IN ('L', 'R')").selectExpr(
        "player_id AS pitcher_id", "throws AS pitcher_hand"
    )
    joined_df = look_up(
        at_bats, pitcher_hands, ["pitcher_id"], spread_by="at_bat_id"
    ).fillna({"pitcher_hand": "unknown"})
    totals = aggregate_batting_totals(joined_df, ["batter_id", "pitcher_hand"])
    return (
        add_batting_rates(filter_min_sample(totals, "plate_appearances", min_pa))
        .join(players.selectExpr("player_id AS batter_id", "bats"), "batter_id", "left")
        .select(
            "batter_id",
            "pitcher_hand",
            "bats",
            "plate_appearances",
            "hits",
            *SLASH_LINE,
            "strikeout_rate",
        )
    )


def team_batting_rollup(
    at_bats: DataFrame, games: DataFrame, teams: DataFrame
) -> DataFrame:
    """Roll up batting lines by team, division, league and season; ``level`` distinguishes subtotals from null keys.

    Plate appearances are pre-aggregated to two rows per game before the joins.
    """
    game_side_totals = aggregate_batting_totals(
        at_bats.filter("half_inning IN ('top', 'bot')"), ["game_id", "half_inning"]
    )
    batting_team = alias_expressions(
        team_id="if(half_inning = 'top', away_team_id, home_team_id)"
    )
    team_totals = (
        game_side_totals.join(games, "game_id")
        .groupBy(*batting_team)
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    hierarchy = list(reversed(_ROLLUP_LEVELS.values()))
    level = get(lit(list(_ROLLUP_LEVELS)), bit_count(grouping_id()))
    totals = (
        team_totals.join(teams, "team_id")
        .groupingSets(
            [hierarchy[: depth + 1] for depth in range(len(hierarchy))], *hierarchy
        )
        .agg(level.alias("level"), *sum_columns(*TOTAL_COLUMNS))
    )
    return add_batting_rates(totals).select(
        "level", *hierarchy, "plate_appearances", "hits", "home_runs", *SLASH_LINE
    )


def result_breakdown(at_bats: DataFrame) -> DataFrame:
    """Count plate appearances per result, most frequent first."""
    counts = at_bats.groupBy("result").agg(
        *alias_expressions(plate_appearances="count(*)")
    )
    return order_report(counts, ["-plate_appearances", "result"])


def estimate_opponents_faced(at_bats: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct pitchers and games per batter, for each month and overall (period ``all``).

    Monthly HyperLogLog sketches are merged for the overall estimate, so the input is scanned once and each
    sketch is bounded at ``2 ** sketch_bits`` registers. The default gives a standard error under 1%.
    """
    sketch_exprs = alias_expressions(
        plate_appearances="count(*)",
        pitchers=f"hll_sketch_agg(pitcher_id, {sketch_bits:d})",
        games=f"hll_sketch_agg(game_id, {sketch_bits:d})",
    )
    estimate_exprs = alias_expressions(
        plate_appearances="sum(plate_appearances)",
        pitchers_faced="hll_sketch_estimate(hll_union_agg(pitchers))",
        games_played="hll_sketch_estimate(hll_union_agg(games))",
    )
    return (
        filter_valid_rows(at_bats, not_null=["game_date"])
        .groupBy("batter_id", trunc("game_date", "month").alias("month"))
        .agg(*sketch_exprs)
        .selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("batter_id", "period")
        .agg(*estimate_exprs)
    )
