"""Data quality audits of the raw feed, staged records and warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchlake.jobs.ingest import quarantine_feed
from pitchlake.operators import (
    constraints,
    deliveries,
    feed_files,
    feed_quality,
    reconciliation,
)
from pitchlake.operators.relational import union_with_source_label
from pitchlake.schemas import DIMENSIONS, FACTS, GAMES, PLAYERS, TEAMS, Table
from pitchlake.session import new_scratch_path
from pitchlake.sources.feed import feed_path, scan_feed, scan_feed_files
from pitchlake.sources.warehouse import Warehouse, scan_tables


def _check_dimension_records(
    warehouse: Warehouse, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return union_with_source_label(
        {
            table.name: check(warehouse.read_records(table.name), table)
            for table in DIMENSIONS
        }
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged records that violate a not-null, allowed-value or maximum-length constraint."""
    return _check_dimension_records(
        Warehouse(spark, data_dir), constraints.check_constraints
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staged records."""
    return _check_dimension_records(
        Warehouse(spark, data_dir), constraints.check_primary_keys
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged records that reference a team, game or player that is neither stored nor staged."""
    warehouse = Warehouse(spark, data_dir)
    records = {table.name: warehouse.read_records(table.name) for table in DIMENSIONS}
    parents = {
        table.name: constraints.stored_or_incoming_keys(
            warehouse.read(table.name), records[table.name], table
        )
        for table in (TEAMS, PLAYERS, GAMES)
    }
    children = {table.name: records[table.name] for table in DIMENSIONS if table.links}
    return constraints.check_foreign_keys(children, parents)


def check_deferred_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games and players referenced by the fact tables but missing from the dimension tables."""
    warehouse = Warehouse(spark, data_dir)
    facts = {table.name: warehouse.read(table.name) for table in FACTS}
    parents = {table.name: warehouse.read(table.name) for table in (GAMES, PLAYERS)}
    return constraints.check_deferred_links(facts, parents)


def reconcile_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's pitches with its plate appearances to detect partial or duplicate loads."""
    return reconciliation.reconcile_fact_tables(
        *scan_tables(spark, data_dir, "pitches", "at_bats")
    )


def reconcile_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the runs in each game's plays sum to its final score, a prerequisite for reliable run values."""
    warehouse = Warehouse(spark, data_dir)
    at_bats = warehouse.read("at_bats")
    return reconciliation.reconcile_game_scores(warehouse.read("games"), at_bats)


def audit_pitch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plate appearances whose stored pitches would aggregate incorrectly."""
    return reconciliation.audit_pitch_sequences(
        *scan_tables(spark, data_dir, "pitches")
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloaded files are valid and which are empty, failed or malformed."""
    return feed_files.audit_feed_files(
        feed_files.parse_records(scan_feed_files(spark, data_dir))
    )


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows that are missing an id or exceed a declared limit, and return their violations."""
    return feed_quality.list_faults(
        quarantine_feed(
            spark, feed_path(data_dir), new_scratch_path(spark, "quarantine")
        )
    )


def profile_feed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feed column by date, counting values that are missing or nulled during cleaning."""
    return feed_quality.profile_feed_numbers(scan_feed(spark, data_dir))


def feed_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitches added, removed or changed by the latest feed revision of each date."""
    return deliveries.feed_revision_changes(scan_feed(spark, data_dir))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known games missing from the feed by date, so that they can be backfilled."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.feed_coverage_gaps(
        scan_feed(spark, data_dir),
        warehouse.read("games"),
        warehouse.read_records("games"),
    )
