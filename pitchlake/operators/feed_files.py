"""Parse and validate downloaded CSV chunks of the feed, using each file's own header.

Spark's CSV reader applies one column order to all files and cannot distinguish a failed download from data.
Instead, each file is a row whose ``body`` is split into lines, which are parsed in parallel across the cluster.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    expr,
    isnotnull,
    lit,
    transform,
)

from pitchlake.functions.expressions import to_sql_list, alias_expressions
from pitchlake.functions.text import (
    csv_fields,
    has_open_quote,
    parse_number_sql,
    parse_iso_date,
    text_lines,
)
from pitchlake.operators.cleaning import clean_pitches
from pitchlake.operators.skew import look_up
from pitchlake.schemas import FEED_COLUMNS, REQUIRED_FEED_COLUMNS
from pitchlake.session import get_full_parallelism
from pitchlake.vocabulary import FEED_TO_PITCH_COLUMNS

_LINES_PER_SLICE = 1_000

# Integer columns that are already numeric in the feed schema; runner ids are doubles there only to allow NaN.
_NUMERIC_COLUMN_TYPES = {
    name: "int" if FEED_COLUMNS[name] == "int" else "bigint"
    for name in FEED_TO_PITCH_COLUMNS
    if FEED_COLUMNS[name] in ("int", "bigint", "double")
}
_TEXT_COLUMNS = [
    name for name in FEED_TO_PITCH_COLUMNS if name not in _NUMERIC_COLUMN_TYPES
]


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Split each file into its parsed ``header`` and the remaining lines, ``records``."""
    return files.withColumn("lines", text_lines("body")).withColumns(
        {
            "header": coalesce(csv_fields("get(lines, 0)"), array()),
            "records": expr("slice(lines, 2, array_size(lines))"),
        }
    )


def _get_header_indexes(column_names: Iterable[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in ``header``, or -1 if it is missing."""
    names_array = lit(list(column_names)).cast("array<string>")
    return transform(
        names_array, lambda name: array_position("header", name).cast("int") - 1
    )


def _explode_records(files: DataFrame, **header_exprs: Column) -> DataFrame:
    """Explode files into one row per data line, with ``fields``, a ``malformed`` flag and the ``header_exprs`` columns."""
    header_exprs["header_columns"] = array_size("header").cast("bigint")
    return (
        _split_header_and_records(files)
        .withColumns(header_exprs)
        .selectExpr(
            "file_id",
            *header_exprs,
            "posexplode_outer(records) AS (lines_before, line)",
        )
        # Repartition by line range so that no single task has to parse all of a large file.
        .repartition(
            get_full_parallelism(files.sparkSession),
            "file_id",
            expr(f"lines_before DIV {_LINES_PER_SLICE}"),
        )
        .withColumn("fields", csv_fields("line"))
        .withColumn(
            "malformed",
            expr("array_size(fields) != header_columns") | has_open_quote("line"),
        )
        .selectExpr(
            "*", "lines_before + 1 AS line_no", "if(malformed, line, NULL) AS raw_line"
        )
    )


def extract_raw_records(files: DataFrame) -> DataFrame:
    """Return one row per record with its raw ``fields``; a file without records yields one row of nulls."""
    return _explode_records(files).select(
        "file_id", "line_no", "malformed", "raw_line", "fields"
    )


def validate_files_for_backup(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's name, ``header`` and ``status``: ``ok``, ``no_game_pk`` or ``no_sound_record``."""
    validity_df = records.groupBy("file_id").agg(
        *alias_expressions(sound="bool_or(NOT malformed)")
    )
    status_sql = """CASE WHEN NOT array_contains(header, 'game_pk') THEN 'no_game_pk'
                     WHEN sound THEN 'ok' ELSE 'no_sound_record' END"""
    headers = _split_header_and_records(files).select("file_id", "file_name", "header")
    return (
        headers.join(validity_df, "file_id")
        .withColumn("status", expr(status_sql))
        .drop("sound")
    )


def align_fields(
    records: DataFrame, headers: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Reorder ``fields`` to match ``column_names`` for well-formed records of files in ``headers``; null if missing."""
    header_indexes = headers.select(
        "file_id", _get_header_indexes(column_names).alias("places")
    )
    joined_df = look_up(
        records.filter("NOT malformed"),
        header_indexes,
        ["file_id"],
        spread_by="line_no",
        how="inner",
    )
    return joined_df.selectExpr(
        "transform(places, place -> get(fields, place)) AS fields"
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse each record into the feed's columns; a file without records yields one row of nulls.

    ``line_no`` is the 1-based record number within a file. ``malformed`` records retain their ``raw_line``.
    Empty fields and columns missing from the file are null.
    """
    records = (
        _explode_records(
            files,
            absent_columns=expr(
                f"array_size(array_except(array{to_sql_list(REQUIRED_FEED_COLUMNS)}, header))"
            ),
            number_places=_get_header_indexes(_NUMERIC_COLUMN_TYPES),
            text_places=_get_header_indexes(_TEXT_COLUMNS),
        )
        .select(
            "*",
            *alias_expressions(
                numbers=f"transform(number_places, place -> {parse_number_sql('get(fields, place)', 'bigint')})",
                texts="transform(text_places, place -> nullif(get(fields, place), ''))",
            ),
        )
        .selectExpr(
            "file_id",
            "header_columns",
            "absent_columns",
            "line_no",
            "malformed",
            "raw_line",
            *(
                f"try_cast(numbers[{index}] AS {_NUMERIC_COLUMN_TYPES[name]}) AS {name}"
                for index, name in enumerate(_NUMERIC_COLUMN_TYPES)
            ),
            *(f"texts[{index}] AS {name}" for index, name in enumerate(_TEXT_COLUMNS)),
        )
    )
    parsed_date = parse_iso_date("game_date")
    return records.withColumns(
        {
            "game_date": parsed_date,
            "bad_date": isnotnull("game_date") & parsed_date.isNull(),
        }
    )


def audit_feed_files(records: DataFrame) -> DataFrame:
    """Return one audit row per file, with ``status`` set to ``ok``, ``empty``, ``missing_columns`` or ``bad_date``."""
    agg_exprs = alias_expressions(
        status="""CASE WHEN count(line_no) = 0 THEN 'empty'
                       WHEN max(absent_columns) > 0 THEN 'missing_columns'
                       WHEN bool_or(bad_date AND NOT malformed) THEN 'bad_date'
                       ELSE 'ok' END""",
        header_columns="max(header_columns)",
        records="count(line_no)",
        malformed_records="count_if(malformed)",
    )
    return records.groupBy("file_id").agg(*agg_exprs)


def mark_superseded(audit_df: DataFrame) -> DataFrame:
    """Mark all but the most recently landed ``ok`` file for each ``file_name`` as ``superseded``."""
    latest_id_exprs = alias_expressions(
        last_id="max(struct(landed_at, file_id)).file_id"
    )
    joined_df = look_up(
        audit_df,
        audit_df.filter("status = 'ok'").groupBy("file_name").agg(*latest_id_exprs),
        ["file_name"],
        "file_id",
    )
    status = expr("if(status = 'ok' AND file_id != last_id, 'superseded', status)")
    return joined_df.withColumn("status", status).select(*audit_df.columns)


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the raw lines of records with an unclosed quote or the wrong number of fields."""
    return records.filter("malformed").select("file_id", "line_no", "raw_line")


def extract_valid_pitches(records: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return cleaned pitches, with their ``file_id``, from the well-formed records of files that passed the audit."""
    skipped_files = audit_df.filter("status != 'ok'").select("file_id")
    valid_records = look_up(
        records.filter("NOT malformed"),
        skipped_files,
        ["file_id"],
        spread_by="line_no",
        how="left_anti",
    )
    return clean_pitches(valid_records, keep=["file_id"])
