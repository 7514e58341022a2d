"""Home team win expectancy by situation, and win probability added (WPA) by batter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from pitchlake.functions.expressions import alias_expressions, pack_struct
from pitchlake.functions.ratios import from_thousandths, scaled_ratio
from pitchlake.functions.states import (
    CLOSE_MARGIN,
    LATE_INNING,
    STATE_NUMBER,
    state_columns,
)
from pitchlake.operators.plate_appearances import (
    transform_per_game,
    deduplicate_at_bats,
    add_next_play,
)
from pitchlake.operators.relational import filter_valid_rows
from pitchlake.operators.skew import HotKeys
from pitchlake.session import materialize

LAST_REGULAR_INNING = 9
MAX_LEAD = 4

# SQL expressions for the columns that define a situation; each is null if its inputs are missing or invalid.
SITUATION_EXPRESSIONS = {
    "inning_group": f"if(inning >= 1, int(least(inning, {LAST_REGULAR_INNING})), NULL)",
    "home_bats": "CASE half_inning WHEN 'bot' THEN true WHEN 'top' THEN false END",
    "state": STATE_NUMBER,
    "home_lead": f"int(sign(home_score - away_score) * least(abs(home_score - away_score), {MAX_LEAD}))",
}


def _join_game_outcomes(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``home_won``, keeping only plays with a known situation and winner."""
    outcomes_df = games.filter("home_score != away_score").selectExpr(
        "game_id", "home_score > away_score AS home_won"
    )
    return filter_valid_rows(plays, not_null=list(SITUATION_EXPRESSIONS)).join(
        outcomes_df, "game_id"
    )


def _aggregate_home_win_rates(play_counts_df: DataFrame) -> DataFrame:
    """Aggregate home wins and win rate per situation, weighting each row by its ``plays`` count."""
    totals_df = play_counts_df.groupBy(*SITUATION_EXPRESSIONS).agg(
        *alias_expressions(
            situations="sum(plays)", home_wins="sum(if(home_won, plays, 0))"
        )
    )
    return totals_df.withColumn("thousandths", scaled_ratio("home_wins", "situations"))


def situation_columns() -> list[Column | str]:
    """Return the ``SITUATION_EXPRESSIONS`` columns formatted for reports."""
    base_state, outs = state_columns()
    return [
        "inning_group",
        *alias_expressions(half_inning="if(home_bats, 'bot', 'top')"),
        outs,
        base_state,
        "home_lead",
    ]


def win_expectancy(at_bats: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the home team's win rate by inning, half-inning, base-out state and lead.

    Extra innings are grouped with the ninth, and leads are capped at four runs.
    """
    plays = _join_game_outcomes(
        deduplicate_at_bats(
            at_bats.select("*", *alias_expressions(**SITUATION_EXPRESSIONS)),
            list(SITUATION_EXPRESSIONS),
        ),
        games,
    )
    win_rates_df = _aggregate_home_win_rates(plays.withColumn("plays", lit(1)))
    return win_rates_df.select(
        *situation_columns(),
        "situations",
        "home_wins",
        *alias_expressions(home_win_rate="thousandths / 1000"),
    )


def win_probability_added(at_bats: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each batter's win probability added, overall and in late and close situations.

    Each play is a transition to the next situation or to the end of the game. Both the win rates and WPA are
    derived from per-batter transition counts, so each game's plays are sorted only once.
    """

    def build_transitions(plays: DataFrame, long_games: HotKeys) -> DataFrame:
        return add_next_play(
            _join_game_outcomes(plays, games), list(SITUATION_EXPRESSIONS), long_games
        )

    plays = transform_per_game(
        at_bats.select("*", *alias_expressions(**SITUATION_EXPRESSIONS)),
        [*SITUATION_EXPRESSIONS, "batter_id"],
        build_transitions,
    )
    transitions_df = materialize(
        plays.groupBy("batter_id", *SITUATION_EXPRESSIONS, "next_play", "home_won").agg(
            *alias_expressions(plays="count(*)")
        )
    )
    # Small enough to broadcast: at most 9 innings * 2 halves * 24 states * 9 leads.
    win_rates_df = broadcast(
        _aggregate_home_win_rates(transitions_df).select(
            pack_struct(SITUATION_EXPRESSIONS), "thousandths"
        )
    )
    wpa_df = (
        transitions_df.withColumn("play", pack_struct(SITUATION_EXPRESSIONS))
        .join(win_rates_df.toDF("play", "before"), "play", "left")
        .join(win_rates_df.toDF("next_play", "after"), "next_play", "left")
        .selectExpr(
            "batter_id",
            "plays",
            "(coalesce(after, if(home_won, 1000, 0)) - before) * if(home_bats, plays, -plays) AS credit",
            f"inning_group >= {LATE_INNING} AND abs(home_lead) <= {CLOSE_MARGIN} AS late_close",
        )
    )
    return wpa_df.groupBy("batter_id").agg(
        F.sum("plays").alias("plate_appearances"),
        from_thousandths("sum(credit)").alias("wins_added"),
        *alias_expressions(late_close_pa="sum(if(late_close, plays, 0))"),
        from_thousandths("sum(if(late_close, credit, 0))").alias(
            "late_close_wins_added"
        ),
    )
