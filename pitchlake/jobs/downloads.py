"""Jobs that load downloaded feed CSV files into a backup, the fact tables and the dashboard extracts.

The input is a DataFrame with one row per file. Each job writes skipped files to ``skipped_files``,
with the reason in ``status``, and malformed lines to ``malformed_records``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from pitchlake.jobs.maintenance import roll_up
from pitchlake.jobs.publish import require_other_folder, write_extracts
from pitchlake.operators import feed_files
from pitchlake.operators.keys import get_next_available_id
from pitchlake.operators.relational import union_by_name
from pitchlake.operators.skew import KeySet
from pitchlake.schemas import AT_BAT_KEY
from pitchlake.session import run_in_parallel, materialize
from pitchlake.sources.csv_files import write_text_fields
from pitchlake.sources.warehouse import Warehouse, scan_table


def _quarantine_files(
    warehouse: Warehouse, audit: DataFrame, records: DataFrame
) -> DataFrame:
    tables = {
        "skipped_files": audit.filter("status != 'ok'"),
        "malformed_records": feed_files.get_malformed_records(records),
    }
    return run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.write_side_table(tables[name], name),
        tables,
    )[0]


def _extract_valid_pitches(
    warehouse: Warehouse, files: DataFrame, latest_only: bool
) -> DataFrame:
    records = materialize(feed_files.parse_records(files))
    audit = feed_files.audit_feed_files(records).join(
        files.select("file_id", "file_name", "landed_at"), "file_id"
    )
    skipped_files = _quarantine_files(
        warehouse, feed_files.mark_superseded(audit) if latest_only else audit, records
    )
    return feed_files.extract_valid_pitches(records, skipped_files)


def load_downloads(files: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Load all valid files into the pitches table and return the loaded pitches with their ``file_id``."""
    warehouse = Warehouse.for_writing(files.sparkSession, target)
    pitches = _extract_valid_pitches(warehouse, files, latest_only=False)
    warehouse.write_table(pitches, "pitches", mode)
    return pitches


def publish_downloads(
    files: DataFrame, stored: str, target: str
) -> dict[str, DataFrame]:
    """Combine the ``stored`` fact tables with the downloads, write them to ``target``, and publish the reports.

    Valid files are deduplicated by name, keeping the latest arrival. The target is rebuilt from the stored tables,
    so the job is idempotent. Returns the extracts, which are written to the target's ``extracts`` directory.
    """
    spark = files.sparkSession
    require_other_folder(spark, stored, target)
    warehouse = Warehouse.for_writing(spark, target)
    existing = scan_table(spark, stored, "pitches")
    incoming = _extract_valid_pitches(warehouse, files, latest_only=True)
    warehouse.rewrite(
        union_by_name([existing, incoming]),
        "pitches",
        first_free_id=get_next_available_id(existing, "pitch_id"),
    )
    warehouse.count(["pitches"])
    roll_up(
        warehouse,
        KeySet.of(incoming, AT_BAT_KEY).members(warehouse.read("pitches")),
        stored,
    )
    return write_extracts(warehouse, f"{target}/extracts")


def back_up_downloads(files: DataFrame, target: str) -> str:
    """Write the files' valid records to a single CSV backup with the union of their columns, and return its path.

    A file is included if it has a ``game_pk`` column and at least one valid record. Values are kept as raw
    strings, and any existing backup is overwritten.
    """
    records = materialize(feed_files.extract_raw_records(files))
    audit = materialize(feed_files.validate_files_for_backup(files, records))
    valid_files = audit.filter("status = 'ok'")
    column_names = sorted(
        row[0]
        for row in valid_files.select(explode("header")).distinct().collect()
        if row[0]
    )
    _quarantine_files(
        Warehouse(files.sparkSession, target),
        audit.select("file_id", "file_name", "status"),
        records,
    )
    path = f"{target.rstrip('/')}/downloads.csv"
    write_text_fields(
        feed_files.align_fields(records, valid_files, column_names), column_names, path
    )
    return path
