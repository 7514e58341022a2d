"""Streaming jobs that incrementally update dashboard tables as the fact tables are loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
)

from pitchlake.functions.expressions import alias_expressions, sum_columns
from pitchlake.functions.outcomes import IS_WHIFF
from pitchlake.functions.ratios import exact_sum, ratio
from pitchlake.operators import batting, trends
from pitchlake.operators.plate_appearances import deduplicate_at_bats
from pitchlake.operators.relational import filter_valid_rows, union_by_name
from pitchlake.schemas import AT_BAT_KEY, AT_BATS, PITCHES
from pitchlake.streaming.runner import StreamJob
from pitchlake.streaming.state import GamePartitionIndex, merge_batch_into

SEASON_TOTAL_COLUMNS = {
    "batter_id": "bigint",
    "season_year": "int",
    **dict.fromkeys(batting.COUNTING_STATS, "bigint"),
    **dict.fromkeys(batting.SLASH_LINE, "double"),
}
FORM_COLUMNS = {
    "batter_id": "bigint",
    "last_game_date": "date",
    "last_game_id": "bigint",
    "pa": "bigint",
    "hits": "bigint",
    "walks": "bigint",
    "rolling_avg": "double",
    "label": "string",
}
PITCH_MIX_COLUMNS = {
    "window_start": "date",
    "window_end": "date",
    "pitch_type": "string",
    "pitches_thrown": "bigint",
    "whiff_rate": "double",
    "avg_velocity": "double",
}

_BATCH = {"batch_id": "bigint"}
_BUCKET = {"bucket": "int"}
_TOTAL_COLUMNS = dict.fromkeys(batting.TOTAL_COLUMNS, "bigint")
_BATTER_SEASON_KEY = ["batter_id", "season_year"]
_BATTING_INPUT_COLUMNS = ["at_bat_id", "batter_id", "game_date", "result", "is_hit"]


def _compute_signed_totals(at_bats_df: DataFrame, sign: int) -> DataFrame:
    totals_df = batting.aggregate_batting_totals(
        batting.add_season_year(at_bats_df), _BATTER_SEASON_KEY
    )
    return totals_df.withColumns(
        {name: col(name) * sign for name in batting.TOTAL_COLUMNS}
    )


def keep_season_totals(job: StreamJob) -> DataFrame:
    """Maintain and return ``season_totals``, the batting stats for each batter and season.

    A date-partitioned ledger records the plate appearances counted by each batch. When one is reloaded with a
    higher id, the old version is subtracted from the totals and the new one is added. Each batch reads only the
    ledger partitions for its games' dates and rewrites only the affected seasons.
    """
    job = job.for_stream("season_totals")
    ledger_columns = {
        name: AT_BATS.columns[name] for name in (*AT_BAT_KEY, *_BATTING_INPUT_COLUMNS)
    }
    ledger = job.private_table(
        "ledger", {**ledger_columns, **_BATCH}, ["game_date", "batch_id"]
    )
    table = job.table(
        "season_totals",
        {**SEASON_TOTAL_COLUMNS, **_TOTAL_COLUMNS, **_BATCH},
        ["season_year"],
    )
    game_index = GamePartitionIndex(job)

    def aggregate_totals(totals_df: DataFrame) -> DataFrame:
        season_df = totals_df.groupBy(*_BATTER_SEASON_KEY).agg(
            *sum_columns(*batting.TOTAL_COLUMNS)
        )
        return batting.add_batting_rates(season_df.filter(col("plate_appearances") > 0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = game_index.note(batch_df)
        existing_df = deduplicate_at_bats(
            ledger.read_partitions(dates).filter(col("batch_id") < batch_id),
            _BATTING_INPUT_COLUMNS,
        )
        updates_df = (
            deduplicate_at_bats(batch_df, _BATTING_INPUT_COLUMNS)
            .join(
                existing_df.select(*AT_BAT_KEY, col("at_bat_id").alias("counted_id")),
                list(AT_BAT_KEY),
                "left",
            )
            .filter(isnull("counted_id") | (col("at_bat_id") > col("counted_id")))
        )
        ledger.replace_partitions(
            ledger.regroup(updates_df.withColumn("batch_id", lit(batch_id)))
        )
        inserted_df = ledger.read_partitions(dates).filter(col("batch_id") == batch_id)
        superseded_df = existing_df.join(inserted_df, list(AT_BAT_KEY), "left_semi")
        merge_batch_into(
            table,
            batch_id,
            union_by_name(
                [
                    _compute_signed_totals(inserted_df, 1),
                    _compute_signed_totals(superseded_df, -1),
                ]
            ),
            aggregate_totals,
        )

    job.run(job.read(AT_BATS.columns).select(*ledger_columns), process_batch)
    return table.read_or_empty().select(*SEASON_TOTAL_COLUMNS)


def keep_rolling_form(
    job: StreamJob, games: int = trends.ROLLING_WINDOW_GAMES
) -> DataFrame:
    """Maintain and return ``batter_form``, each batter's rolling average and streak label over their latest games.

    The input is append-only, so a game that falls outside a batter's latest ``games`` never re-enters the window.
    Only those per-game stats need to be kept as state between batches, and each batch rewrites
    only the buckets containing its batters.
    """
    job = job.for_stream("batter_form")
    table = job.table("batter_form", {**FORM_COLUMNS, **_BUCKET}, ["bucket"])
    key_columns = {
        name: AT_BATS.columns[name] for name in ("batter_id", *trends.GAME_ORDER)
    }
    count_columns = dict.fromkeys(("pa", "hits", "walks"), "bigint")
    state_table = job.private_table(
        "recent_games",
        {**key_columns, **count_columns, **_BATCH, **_BUCKET},
        ["bucket"],
    )
    recency_window = Window.partitionBy("batter_id").orderBy(
        *map(desc, trends.GAME_ORDER)
    )
    bucket = job.bucket_of("batter_id")

    def get_latest_games(game_stats_df: DataFrame) -> DataFrame:
        merged_df = game_stats_df.groupBy("bucket", *key_columns).agg(
            *sum_columns(*count_columns)
        )
        # Spark applies this limit in each task before the shuffle, which mitigates skew on batter_id.
        return merged_df.withColumn("age", row_number().over(recency_window)).filter(
            col("age") <= games
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        game_stats_df = trends.game_batting_lines(batch_df).select(
            *key_columns, *count_columns, bucket
        )
        affected_buckets = merge_batch_into(
            state_table, batch_id, game_stats_df, get_latest_games
        )
        last_game = F.max(struct(*trends.GAME_ORDER))
        form_df = (
            state_table.read_partitions(affected_buckets)
            .groupBy("bucket", "batter_id")
            .agg(
                count("*").alias("games"),
                last_game["game_date"].alias("last_game_date"),
                last_game["game_id"].alias("last_game_id"),
                *sum_columns(*count_columns),
            )
            .filter(col("games") == games)
            .withColumn("rolling_avg", ratio("hits", "pa - walks"))
            .withColumn("label", trends.streak_label().otherwise("neutral"))
        )
        table.replace_partitions(table.regroup(form_df))

    job.run(
        job.read(AT_BATS.columns).select(*key_columns, "result", "is_hit"),
        process_batch,
    )
    return table.read_or_empty().select(*FORM_COLUMNS)


def keep_pitch_mix(job: StreamJob, days: int = 7) -> DataFrame:
    """Maintain and return ``pitch_mix``: count, whiff rate and average velocity per pitch type and sliding window.

    The streaming state has one row per day and pitch type. These daily aggregates, rather than individual
    pitches, are exploded into the windows that cover their day.
    """
    job = job.for_stream("pitch_mix")
    table = job.table("pitch_mix", PITCH_MIX_COLUMNS)
    daily_df = (
        filter_valid_rows(
            job.read(PITCHES.columns), not_null=["game_date", "pitch_type"]
        )
        .groupBy("game_date", "pitch_type")
        .agg(
            *alias_expressions(
                pitches="count(*)",
                whiffs=f"count_if({IS_WHIFF})",
                measured="count(velocity_mph)",
            ),
            exact_sum("velocity_mph").alias("velocity_sum"),
        )
    )

    def process_batch(daily_totals_df: DataFrame, _batch_id: int) -> None:
        windowed_df = (
            daily_totals_df.withColumn(
                "window_start",
                explode(sequence(date_sub("game_date", days - 1), "game_date")),
            )
            .groupBy("window_start", "pitch_type")
            .agg(
                F.sum("pitches").alias("pitches_thrown"),
                ratio("sum(whiffs)", "sum(pitches)").alias("whiff_rate"),
                ratio("sum(velocity_sum)", "sum(measured)", places=1).alias(
                    "avg_velocity"
                ),
            )
        )
        table.write(
            windowed_df.withColumn("window_end", date_add("window_start", days - 1)),
            "replace",
        )

    job.run(daily_df, process_batch, output_mode="complete")
    return table.read_or_empty()
