"""Game-level sampling that preserves referential integrity across tables."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, ceil, count, explode, lit, xxhash64

from pitchlake.operators.relational import union_by_name
from pitchlake.operators.sequences import add_row_numbers
from pitchlake.operators.skew import look_up
from pitchlake.schemas import TABLES, Table


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "game_id")


def sample_games(games: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Sample exactly ``fraction`` of each season's games, rounded up, without replacement.

    Games are ranked by a hash of their id and the seed, so the sample is independent of row order and partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    # Small enough to broadcast: one row per season.
    sample_sizes = games.groupBy("season_year").agg(
        ceil(count("*") * lit(Decimal(str(fraction)))).alias("_quota")
    )
    ranked = add_row_numbers(
        games.withColumn("_lot", _sampling_hash(seed)),
        ["season_year"],
        ["_lot", "game_id"],
        "_place",
    )
    return (
        ranked.join(broadcast(sample_sizes), "season_year")
        .filter("_place <= _quota")
        .selectExpr(*games.columns)
    )


def filter_to_sampled_games(
    detail_tables: Mapping[str, DataFrame], sampled_games: DataFrame, seed: int = 0
) -> dict[str, DataFrame]:
    """Filter each of ``detail_tables`` to the games that ``sample_games`` selected with the same ``seed``.

    Sampled games have low hash values, so most other rows are filtered out at the scan, before the join.
    """
    hash_prefilter = (
        _sampling_hash(seed)
        <= sampled_games.agg(F.max(_sampling_hash(seed))).first()[0]
    )
    return {
        name: look_up(
            df.filter(hash_prefilter),
            sampled_games.select("game_id"),
            ["game_id"],
            TABLES[name].key,
            "left_semi",
        )
        for name, df in detail_tables.items()
    }


def filter_referenced_rows(
    df: DataFrame, table: Table, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep the rows of ``table`` referenced by a foreign key in any of ``child_tables``, keyed by table name."""
    referenced_keys = []
    for name, child_df in child_tables.items():
        foreign_keys = [
            column
            for column, parent in TABLES[name].links.items()
            if parent == table.name
        ]
        if foreign_keys:
            referenced_keys.append(
                child_df.select(explode(array(*foreign_keys)).alias(table.key))
            )
    return df.join(union_by_name(referenced_keys).distinct(), table.key, "left_semi")


def summarize_sample(
    games: DataFrame, lineups: DataFrame, at_bats: DataFrame, pitches: DataFrame
) -> DataFrame:
    """Return the sampled games, numbered within each season, with their row counts in each detail table."""
    detail_tables = {
        "lineup_rows": lineups,
        "at_bat_rows": at_bats,
        "pitch_rows": pitches,
    }
    row_counts = (
        union_by_name(
            df.select("game_id", lit(True).alias(name))
            for name, df in detail_tables.items()
        )
        .groupBy("game_id")
        .agg(*(count(name).alias(name) for name in detail_tables))
    )
    return (
        add_row_numbers(
            games.select("season_year", "game_id"),
            ["season_year"],
            ["game_id"],
            "sample_no",
        )
        .join(row_counts, "game_id", "left")
        .select("season_year", "sample_no", "game_id", *detail_tables)
        .fillna(0, subset=list(detail_tables))
    )
