"""Situational batting splits and the clutch hitting leaderboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, desc, expr, struct

from pitchlake.functions.expressions import alias_expressions
from pitchlake.functions.outcomes import IS_FREE_PASS
from pitchlake.functions.ratios import rounded_difference, ratio
from pitchlake.functions.states import SITUATIONS
from pitchlake.operators.relational import order_report, filter_min_sample, top_k
from pitchlake.operators.sequences import running_sum, add_running_values
from pitchlake.operators.skew import look_up
from pitchlake.session import materialize


def flag_situations(at_bats: DataFrame) -> DataFrame:
    """Add one boolean column per situation. Situations can overlap, and null conditions are treated as false."""
    return at_bats.withColumns(
        {name: expr(f"{condition} IS TRUE") for name, condition in SITUATIONS.items()}
    )


def aggregate_situational_totals(at_bats: DataFrame) -> DataFrame:
    """Aggregate each batter's overall and per-situation counts in one pass. Hits are null for an empty split."""
    count_exprs = {
        "total_pa": "count(*)",
        "total_hits": "count_if(is_hit)",
        "total_walks": f"count_if({IS_FREE_PASS})",
    }
    for name in SITUATIONS:
        count_exprs |= {
            f"{name}_pa": f"count_if({name})",
            f"{name}_hits": f"sum(if({name}, int(is_hit), NULL))",
        }
    return (
        flag_situations(at_bats)
        .groupBy("batter_id")
        .agg(*alias_expressions(**count_exprs))
    )


def add_situational_rates(totals: DataFrame) -> DataFrame:
    """Add ``overall_avg``, whose denominator excludes walks, and per-situation averages, which include them."""
    split_averages = {
        f"{name}_avg": ratio(f"{name}_hits", f"{name}_pa") for name in SITUATIONS
    }
    return totals.withColumns(
        {"overall_avg": ratio("total_hits", "total_pa - total_walks"), **split_averages}
    )


def add_clutch_delta(rates: DataFrame) -> DataFrame:
    """Add ``clutch_delta``: the average with runners in scoring position (RISP) minus the overall average."""
    return rates.withColumn(
        "clutch_delta", rounded_difference("risp_avg", "overall_avg")
    )


def get_clutch_candidates(
    at_bats: DataFrame, min_pa: int = 50, min_risp_pa: int = 10
) -> DataFrame:
    """Return situational totals for batters with enough plate appearances to be ranked."""
    qualified_batters = filter_min_sample(
        aggregate_situational_totals(at_bats), "total_pa", min_pa
    )
    return filter_min_sample(qualified_batters, "risp_pa", min_risp_pa)


def _add_ranking_average(totals: DataFrame) -> DataFrame:
    """Add the unrounded RISP ``_average``. Null becomes infinity to rank first, matching the reports' null ordering."""
    return totals.selectExpr(
        "*", "coalesce(try_divide(risp_hits, risp_pa), double('inf')) AS _average"
    )


def rank_by_risp(totals: DataFrame) -> DataFrame:
    """Rank every batter by unrounded average with runners in scoring position; ties share a rank.

    A rank is one plus the number of batters with a higher average, so only the distinct averages need sorting.
    """
    with_average = materialize(_add_ranking_average(totals))
    tie_counts = materialize(
        with_average.groupBy("_average").agg(
            *alias_expressions(tied="count(*)", everyone="true")
        )
    )
    cumulative_counts = add_running_values(
        tie_counts, ["everyone"], [desc("_average")], {"reached": running_sum("tied")}
    )
    ranks = cumulative_counts.selectExpr("_average", "reached - tied + 1 AS risp_rank")
    return look_up(with_average, ranks, ["_average"], spread_by="batter_id").drop(
        "_average"
    )


def clutch_hitting(
    at_bats: DataFrame, min_pa: int = 50, min_risp_pa: int = 10, k: int = 30
) -> DataFrame:
    """Return the top ``k`` hitters with runners in scoring position, with all their situational splits.

    Any batter who outranks one of the top ``k`` is also in the top ``k``, so ranks are computed from those rows alone.
    """
    split_columns = (
        f"{name}_{metric}" for name in SITUATIONS for metric in ("pa", "avg")
    )
    output_columns = [
        "batter_id",
        "total_pa",
        "overall_avg",
        *split_columns,
        "clutch_delta",
    ]
    candidates = add_clutch_delta(
        add_situational_rates(get_clutch_candidates(at_bats, min_pa, min_risp_pa))
    )
    leaders = top_k(
        _add_ranking_average(candidates).selectExpr(*output_columns, "_average"),
        ["-_average", "batter_id"],
        k,
    )
    leaderboard = leaders.agg(collect_list(struct("*")).alias("board"))
    exploded = leaderboard.selectExpr(
        "inline(board)", "sort_array(board._average, false) AS averages"
    )
    ranked = exploded.selectExpr(
        "array_position(averages, _average) AS risp_rank", *output_columns
    )
    return order_report(ranked, ["risp_rank", "batter_id"])


def situational_splits(at_bats: DataFrame) -> DataFrame:
    """Return one row per batter and situation, including the average across all batters in that situation."""
    stack_args = ", ".join(f"'{name}', {name}_pa, {name}_hits" for name in SITUATIONS)
    splits = aggregate_situational_totals(at_bats).selectExpr(
        "batter_id",
        f"stack({len(SITUATIONS)}, {stack_args}) AS (situation, split_pa, split_hits)",
    )
    # Small enough to broadcast: one row per situation.
    situation_averages = splits.groupBy("situation").agg(
        ratio("sum(split_hits)", "sum(split_pa)").alias("all_batters_avg")
    )
    return splits.join(broadcast(situation_averages), "situation").select(
        *splits.columns,
        ratio("split_hits", "split_pa").alias("split_avg"),
        "all_batters_avg",
    )
