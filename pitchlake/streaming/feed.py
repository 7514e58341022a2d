"""Structured Streaming jobs over the raw feed files in the landing directory."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from pitchlake.functions.expressions import alias_expressions, pack_struct, sum_columns
from pitchlake.operators.cleaning import clean_pitches
from pitchlake.operators.deliveries import keep_revisions
from pitchlake.operators.feed_quality import HEALTH_COUNTS, feed_health
from pitchlake.operators.plate_appearances import (
    classify_result,
    derive_at_bats,
    last_non_null_entry,
    get_pitch_order_columns,
)
from pitchlake.operators.relational import (
    collect_distinct_dates,
    empty_table,
    filter_valid_rows,
    get_latest_per_key,
    union_by_name,
)
from pitchlake.operators.skew import KeySet
from pitchlake.schemas import AT_BAT_KEY, FEED_COLUMNS, FEED_IDS
from pitchlake.session import materialize, small_splits
from pitchlake.sources.feed import require_feed_columns, build_sentinel_schema
from pitchlake.sources.warehouse import Warehouse, scan_table
from pitchlake.streaming.runner import StreamJob
from pitchlake.streaming.state import GamePartitionIndex
from pitchlake.vocabulary import FEED_TO_PITCH_COLUMNS

PLATE_APPEARANCE_COLUMNS = (
    *AT_BAT_KEY,
    "batter_id",
    "pitcher_id",
    "pitches_seen",
    "last_pitch_number",
    "result",
    "complete",
    "game_date",
)
HEALTH_COLUMNS = {"hour_start": "timestamp", **dict.fromkeys(HEALTH_COUNTS, "bigint")}

_DATED_AT_BAT_KEY = ("game_date", *AT_BAT_KEY)
_ASSEMBLED_COLUMNS = ("batter_id", "pitcher_id", "hit_type", "game_date")


def _get_latest_revisions_in_batch(staged_df: DataFrame, batch_id: int) -> DataFrame:
    """Return each date's latest revision and the ``first_batch`` it appeared in, if this batch has rows for it."""
    revisions_df = staged_df.groupBy("game_date", "revision").agg(
        *alias_expressions(first_batch="min(batch_id)", last_batch="max(batch_id)")
    )
    latest_df = get_latest_per_key(
        revisions_df,
        ["game_date"],
        "revision",
        ["revision", "first_batch", "last_batch"],
    )
    return materialize(latest_df.filter(col("last_batch") == batch_id))


def _add_late_pitches(
    warehouse: Warehouse, pitches_df: DataFrame, dates: list[date]
) -> None:
    """Append late-arriving pitches for the given dates and recompute only the affected plate appearances."""
    warehouse.write_table(pitches_df, "pitches")
    affected_keys = KeySet.of(pitches_df, _DATED_AT_BAT_KEY)
    recomputed_df = derive_at_bats(
        affected_keys.members(warehouse.table("pitches").read_partitions(dates)),
        _DATED_AT_BAT_KEY,
    )
    unchanged_df = affected_keys.others(
        warehouse.table("at_bats").read_partitions(dates)
    )
    warehouse.rewrite(
        union_by_name([unchanged_df, recomputed_df]),
        "at_bats",
        affected_keys.keys,
        warehouse.first_free_id("at_bats"),
    )


def ingest_incremental(job: StreamJob) -> Warehouse:
    """Incrementally load each date's latest revision into the pitches and at_bats tables, and return the warehouse.

    Each batch is first staged by date and revision. A new revision overwrites its date partition, and late rows
    for the current revision are appended. An interrupted batch may already have appended some of them, so a retry
    reloads its dates from staging instead. Other dates are untouched. A file with a missing id or ordering
    column fails the stream before it can overwrite anything.
    """
    job = job.for_stream("ingest")
    selected_columns = {
        name: FEED_COLUMNS[name] for name in (*FEED_TO_PITCH_COLUMNS, "revision")
    }
    staging_table = job.private_table(
        "pulls",
        {**selected_columns, "batch_id": "bigint"},
        ["game_date", "revision", "batch_id"],
    )
    warehouse = Warehouse.for_writing(job.spark, job.target)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_feed_columns(batch_df, "file")
        needs_reload = (col("first_batch") == batch_id) | job.is_repeated(batch_id)
        valid_df = filter_valid_rows(batch_df, not_null=["game_date"]).withColumn(
            "batch_id", lit(batch_id)
        )
        staged_df = staging_table.read_partitions(
            staging_table.replace_partitions(staging_table.regroup(valid_df)).partitions
        )
        latest_revisions_df = _get_latest_revisions_in_batch(staged_df, batch_id)
        if reload_dates := collect_distinct_dates(
            reload_revisions_df := latest_revisions_df.filter(needs_reload)
        ):
            warehouse.replace_dates(
                clean_pitches(keep_revisions(staged_df, reload_revisions_df)),
                "pitches",
                reload_dates,
            )
            pitches_df = warehouse.table("pitches").read_partitions(reload_dates)
            warehouse.replace_dates(
                derive_at_bats(pitches_df, _DATED_AT_BAT_KEY), "at_bats", reload_dates
            )
        if append_dates := collect_distinct_dates(
            append_revisions_df := latest_revisions_df.filter(~needs_reload)
        ):
            late_df = keep_revisions(
                staged_df.filter(col("batch_id") == batch_id), append_revisions_df
            )
            _add_late_pitches(warehouse, clean_pitches(late_df), append_dates)

    feed_df = job.read(build_sentinel_schema()).selectExpr(
        *selected_columns, "_metadata.file_path AS file"
    )
    job.run(feed_df.fillna({"revision": 1}), load_batch)
    return warehouse


def dedupe_deliveries(job: StreamJob) -> DataFrame:
    """Deduplicate feed rows across batches, write them to ``deliveries`` and return the table.

    ``dropDuplicates`` would need unbounded state. A duplicate always has the same date as its original, so
    each batch is compared only with the matching date partitions of the target table. Only row hashes are
    shuffled at first; rows that share a hash are then compared in full.
    """
    job = job.for_stream("deliveries")
    dedupe_columns = [name for name in FEED_COLUMNS if name != "landed_at"]
    deliveries = job.table(
        "deliveries", {**FEED_COLUMNS, "batch_id": "bigint"}, ["game_date", "batch_id"]
    )

    def write_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch_df) if deliveries.exists() else []
        existing_df = deliveries.read_partitions(dates).filter(
            col("batch_id") != batch_id
        )
        batch_df = batch_df.withColumn("batch_id", lit(batch_id))
        hashed_batch_df, hashed_existing_df = (
            df.withColumn("_hash", xxhash64(*dedupe_columns))
            for df in (batch_df, existing_df)
        )
        duplicate_hashes = KeySet.of(
            union_by_name([hashed_batch_df, hashed_existing_df])
            .groupBy("_hash")
            .count()
            .filter("count > 1"),
            ["_hash"],
        )
        candidates_df, unique_df = duplicate_hashes.sift(hashed_batch_df)
        seen_df = duplicate_hashes.members(hashed_existing_df).select(
            pack_struct(dedupe_columns).alias("seen")
        )
        deduped_df = candidates_df.groupBy(*dedupe_columns, "batch_id").agg(
            F.min("landed_at").alias("landed_at")
        )
        unseen_df = deduped_df.join(
            seen_df, pack_struct(dedupe_columns) == col("seen"), "left_anti"
        )
        new_df = union_by_name(
            [
                deliveries.regroup_if_scattered(unique_df, batch_df),
                deliveries.regroup(unseen_df),
            ]
        )
        deliveries.replace_partitions(new_df)

    with small_splits(job.spark):
        job.run(job.read(FEED_COLUMNS), write_new_rows)
    return deliveries.read_or_empty()


def _compute_partial_aggregates(raw_df: DataFrame) -> DataFrame:
    """Compute partial aggregates per plate appearance that ``_merge_partials`` can combine."""
    pitches_df = clean_pitches(raw_df, keep=["revision"]).filter(
        "at_bat_number IS NOT NULL AND pitch_number >= 1"
    )
    return pitches_df.groupBy(
        "game_id", col("at_bat_number").cast("bigint").alias("at_bat_number")
    ).agg(
        *(
            last_non_null_entry(name, get_pitch_order_columns(pitches_df)).alias(
                f"last_{name}"
            )
            for name in _ASSEMBLED_COLUMNS
        ),
        *alias_expressions(pitch_numbers="collect_set(pitch_number)"),
    )


def _merge_partials(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per plate appearance and add derived columns. The merge is idempotent."""
    merged_df = partials_df.groupBy(*AT_BAT_KEY).agg(
        *(F.max(f"last_{name}").alias(f"last_{name}") for name in _ASSEMBLED_COLUMNS),
        *alias_expressions(
            pitch_numbers="array_distinct(flatten(collect_list(pitch_numbers)))"
        ),
    )
    derived_columns = alias_expressions(
        pitches_seen="bigint(size(pitch_numbers))",
        last_pitch_number="array_max(pitch_numbers)",
        complete="pitches_seen = last_pitch_number AND last_hit_type.place <=> last_pitch_number",
    )
    return classify_result(
        merged_df.select(
            "*",
            *(f"last_{name}.{name}" for name in _ASSEMBLED_COLUMNS),
            *derived_columns,
        )
    )


def assemble_plate_appearances(job: StreamJob) -> DataFrame:
    """Upsert into ``plate_appearances`` as pitches arrive, possibly out of order, and return the table.

    A plate appearance is ``complete`` once its last pitch has an event and all earlier pitches have arrived.
    The streaming query is stateless: each row stores the partial aggregates that later pitches are merged into,
    and a batch rewrites only the date partitions of its games.
    """
    job = job.for_stream("plate_appearances")
    columns = dict(
        _merge_partials(
            _compute_partial_aggregates(empty_table(job.spark, FEED_COLUMNS))
        ).dtypes
    )
    table = job.table("plate_appearances", columns, ["game_date"])
    game_index = GamePartitionIndex(job)

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        partials_df = materialize(
            _compute_partial_aggregates(batch_df).select(
                "*", "last_game_date.game_date"
            )
        )
        dates = game_index.note(partials_df)
        table.rewrite(
            table.regroup(
                _merge_partials(
                    union_by_name([table.read_partitions(dates), partials_df])
                )
            ),
            dates,
        )

    table.finish_rewrites()
    job.run(job.read(FEED_COLUMNS), upsert)
    return table.read_or_empty().select(*PLATE_APPEARANCE_COLUMNS)


def watch_feed_health(job: StreamJob, stored: str | None = None) -> DataFrame:
    """Maintain and return ``feed_health``, the hourly counts of late, repulled and unidentified rows.

    The players table is re-read for each batch from the ``stored`` directory, which defaults to the job's target.
    """
    job = job.for_stream("feed_health")
    table = job.table("feed_health", HEALTH_COLUMNS)

    def sum_by_hour(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start").agg(*sum_columns(*HEALTH_COUNTS))

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        players_df = scan_table(job.spark, stored or job.target, "players")
        table.write(
            job.accumulate(batch_id, feed_health(batch_df, players_df), sum_by_hour),
            "replace",
        )

    job.run(
        job.read(FEED_COLUMNS).select(*FEED_IDS, "game_date", "revision", "landed_at"),
        update_counts,
    )
    return table.read_or_empty()
