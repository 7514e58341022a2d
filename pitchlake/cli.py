"""Command-line interface. Each command is a function whose parameters after ``spark`` become CLI arguments."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from pitchlake.jobs import (
    backfill,
    dimensions,
    downloads,
    ingest,
    maintenance,
    publish,
    refresh,
)
from pitchlake.plans import (
    audits,
    estimates,
    hitters,
    loads,
    pitchers,
    refreshes,
    scoring,
    stages,
    streams,
    upkeep,
)
from pitchlake.schemas import TABLES
from pitchlake.session import build_session
from pitchlake.sources.catalog import CatalogDatabase
from pitchlake.sources.feed import CHUNK_DAYS, scan_feed_downloads
from pitchlake.sources.jdbc import JdbcDatabase
from pitchlake.sources.parquet import SAVE_MODES
from pitchlake.sources.warehouse import INPUT_FORMATS, Warehouse
from pitchlake.streaming import dashboards, feed
from pitchlake.streaming.runner import STATE_BUCKETS, StreamJob

PASSWORD_ENV_VAR = "PITCHLAKE_DB_PASSWORD"

QUERIES = {
    name: query_func
    for module in (
        hitters,
        pitchers,
        scoring,
        estimates,
        audits,
        loads,
        upkeep,
        refreshes,
        streams,
        stages,
    )
    for name, query_func in vars(module).items()
    if inspect.isfunction(query_func)
    and query_func.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    "ingest": feed.ingest_incremental,
    "dedupe": feed.dedupe_deliveries,
    "plate-appearances": feed.assemble_plate_appearances,
    "health": feed.watch_feed_health,
    "season-totals": dashboards.keep_season_totals,
    "form": dashboards.keep_rolling_form,
    "pitch-mix": dashboards.keep_pitch_mix,
}


def _query(
    spark: SparkSession,
    query: str,
    stored: str,
    target: str | None = None,
    show: int = 20,
) -> None:
    """Run a built-in query and write the result to a target table of the same name, or show its first rows."""
    result = QUERIES[query](spark, stored)
    if target:
        Warehouse(spark, target).write_side_table(result, query)
    else:
        result.show(show, truncate=False)


def _import_tables(
    spark: SparkSession, stored: str, target: str, tables: Sequence[str] = tuple(TABLES)
) -> None:
    """Copy existing tables into a new warehouse, using a layout that supports in-place updates."""
    Warehouse(spark, target).copy_from(Warehouse(spark, stored), tables)


def _backfill(
    spark: SparkSession,
    source: str,
    target: str,
    start: date,
    end: date,
    chunk_days: int = CHUNK_DAYS,
    fmt: str = "parquet",
) -> None:
    """Backfill a date range in chunks, skipping chunks completed by a previous run."""
    backfill.backfill_feed(
        spark, source, target, start, end, chunk_days, fmt=fmt
    ).require_complete()


def _load_downloads(
    spark: SparkSession, source: str, target: str, mode: str = "append"
) -> None:
    """Load a directory of downloaded CSV files into the pitches table, quarantining invalid files."""
    downloads.load_downloads(scan_feed_downloads(spark, source), target, mode)


def _publish_downloads(
    spark: SparkSession, source: str, stored: str, target: str
) -> None:
    """Append a directory of downloaded CSV files to copies of the fact tables and publish the resulting reports."""
    downloads.publish_downloads(scan_feed_downloads(spark, source), stored, target)


def _back_up_downloads(spark: SparkSession, source: str, target: str) -> None:
    """Union a directory of downloaded CSV files into a single backup that preserves all columns."""
    downloads.back_up_downloads(scan_feed_downloads(spark, source), target)


def _connect_database(
    spark: SparkSession, url: str, user: str | None, connections: int = 8
) -> JdbcDatabase:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return JdbcDatabase(
        spark,
        url,
        {name: value for name, value in credentials.items() if value},
        connections,
    )


def _export(
    spark: SparkSession,
    stored: str,
    url: str,
    user: str | None = None,
    mode: str = "append",
    connections: int = 8,
) -> None:
    """Export both fact tables to a relational database and verify them."""
    publish.export_facts(stored, _connect_database(spark, url, user, connections), mode)


def _ingest_database(
    spark: SparkSession,
    source: str,
    url: str,
    start: date,
    end: date,
    user: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Load a date range of the feed into a relational database, replacing existing rows in that range."""
    ingest.ingest_into_database(
        _connect_database(spark, url, user), source, start, end, fmt
    )


def _sql(
    spark: SparkSession,
    statement: str,
    database: str = "default",
    url: str | None = None,
    user: str | None = None,
    show: int = 20,
) -> None:
    """Run SQL against the dashboard report views, using a catalog database or, if a URL is given, a JDBC database."""
    db = (
        _connect_database(spark, url, user)
        if url
        else CatalogDatabase.existing(spark, database)
    )
    publish.ReportViews(db).sql(statement).show(show, truncate=False)


def _stream(
    spark: SparkSession,
    stream: str,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    buckets: int = STATE_BUCKETS,
) -> None:
    """Run a streaming job over Parquet files arriving in the source directory."""
    STREAMS[stream](
        StreamJob(spark, source, target, checkpoint, files_per_batch, interval, buckets)
    )


COMMANDS: dict[str, Callable] = {
    "query": _query,
    "sql": _sql,
    "import-tables": _import_tables,
    "ingest": ingest.ingest_feed,
    "ingest-database": _ingest_database,
    "refresh": refresh.refresh_warehouse,
    "backfill": _backfill,
    "load": ingest.load_feed,
    "reload-dates": ingest.reload_dates,
    "load-downloads": _load_downloads,
    "publish-downloads": _publish_downloads,
    "back-up-downloads": _back_up_downloads,
    "quarantine": ingest.quarantine_feed,
    "load-dimensions": dimensions.load_dimensions,
    "upsert-players": dimensions.upsert_players,
    "upsert-at-bats": maintenance.upsert_at_bats,
    "roll-up": maintenance.roll_up_stored_pitches,
    "restore-links": refresh.restore_deferred_links,
    "remove-double-loads": maintenance.remove_double_loads,
    "fill-runs": maintenance.fill_runs,
    "link-pitches": maintenance.link_pitches,
    "publish": publish.publish_extracts,
    "rebuild": publish.rebuild_tables,
    "export": _export,
    "sample": publish.write_sample,
    "stream": _stream,
}

# argparse options keyed by parameter name, shared by all commands.
_ARGUMENT_OPTIONS = {
    "query": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the names that `list` prints",
    },
    "stream": {"choices": STREAMS},
    "statement": {"help": "such as 'SELECT * FROM clutch_hitting'"},
    "source": {"help": "where the input to load lies"},
    "stored": {"help": "the folder of the tables to read"},
    "target": {"help": "the folder to write tables to"},
    "checkpoint": {"help": "the folder in which the stream remembers its progress"},
    "start": {"type": date.fromisoformat, "help": "the first date, as yyyy-mm-dd"},
    "end": {"type": date.fromisoformat, "help": "the last date, included"},
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "only these dates, as yyyy-mm-dd",
    },
    "fmt": {"choices": INPUT_FORMATS},
    "mode": {"choices": SAVE_MODES},
    "tables": {"nargs": "+"},
    "reports": {"nargs": "+"},
    "chunk_days": {"type": int, "help": "days from a chunk's first date to its last"},
    "show": {"type": int, "help": "how many rows to print"},
    "database": {"help": "the name of the database in Spark's catalog"},
    "url": {"help": "the database's JDBC URL"},
    "user": {
        "help": f"the database user, whose password is read from ${PASSWORD_ENV_VAR}"
    },
    "connections": {"type": int, "help": "how many tasks write at once"},
    "fraction": {"type": float, "help": "the share of each season's games"},
    "seed": {"type": int},
    "files_per_batch": {"type": int},
    "interval": {
        "help": "keep watching, with a batch every so often, such as '5 minutes'"
    },
    "buckets": {
        "type": int,
        "help": "how many partitions a new stream splits its games or batters into",
    },
}
_POSITIONAL_ARGS = ("query", "stream", "statement")


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``list`` and all ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="pitchlake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(func), description=_get_doc_summary(func)
        )
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            arg_options = dict(_ARGUMENT_OPTIONS[parameter.name])
            if parameter.name in _POSITIONAL_ARGS:
                subparser.add_argument(parameter.name, **arg_options)
                continue
            if "nargs" in arg_options:
                arg_options["choices"] = parameter.default
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **arg_options
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        print(
            "\n".join(
                f"{name:30}{_get_doc_summary(query_func)}"
                for name, query_func in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitchlake").setLevel(logging.INFO)
    try:
        COMMANDS[command](build_session(), **options)
    except (AnalysisException, FileExistsError, ValueError) as error:
        raise SystemExit(f"pitchlake {command}: {error}") from error
