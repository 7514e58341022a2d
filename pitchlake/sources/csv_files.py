"""Lossless CSV readers and writers. Each file is parsed using its own header."""

import csv
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    transform,
    when,
)

from pitchlake.functions.text import parse_iso_date, parse_number
from pitchlake.operators.relational import empty_table, union_by_name
from pitchlake.sources.storage import Location, uri_to_literal_path

# Use RFC 4180 quoting and disable whitespace trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_ROWS_PER_FILE = 1_000_000


class CsvLayout(NamedTuple):
    """A group of CSV files that share a header."""

    header: tuple[str, ...]
    files: list[str]


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV with a header, overwriting ``path``. Nulls are written as empty fields, empty strings as ``""``."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(path, compression=compression)


def write_text_fields(df: DataFrame, header: Sequence[str], path: str) -> None:
    """Write the ``fields`` array column like ``write_csv``, allowing any header, even names that differ only in case.

    Nulls and empty strings are both written as ``""``.
    """

    def to_csv_line(fields: Column) -> Column:
        escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
        return format_string('"%s"', array_join(escaped, '","', ""))

    # The lower 33 bits of this id are the row number within the partition.
    is_first_row_in_file = monotonically_increasing_id() % 2**33 % _ROWS_PER_FILE == 0
    lines = concat_ws(
        "\n",
        when(
            is_first_row_in_file, to_csv_line(lit(list(header)).cast("array<string>"))
        ),
        to_csv_line(col("fields")),
    )
    df.select(lines).write.option("maxRecordsPerFile", _ROWS_PER_FILE).mode(
        "overwrite"
    ).text(path)


def find_layouts(spark: SparkSession, path: str) -> list[CsvLayout]:
    """Group the files at ``path`` by header, skipping empty files. Headers are read on the executors."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    numbered_df = lines_df.selectExpr(
        "_metadata.file_path AS file", "value", "monotonically_increasing_id() AS place"
    )
    files_by_header = defaultdict(list)
    for file, header_line in sorted(
        numbered_df.groupBy("file").agg(min_by("value", "place")).collect()
    ):
        files_by_header[
            tuple(next(csv.reader([header_line.removeprefix("\ufeff")])))
        ].append(file)
    return [CsvLayout(*layout) for layout in files_by_header.items()]


def read_fields(
    spark: SparkSession,
    layout: CsvLayout,
    column_types: Mapping[str, str] | None = None,
    **options: object,
) -> DataFrame:
    """Read a layout's files into positional columns ``_0``, ``_1``, etc. Fields not in ``column_types`` are strings."""
    schema = ", ".join(
        f"_{i} {(column_types or {}).get(name, 'string')}"
        for i, name in enumerate(layout.header)
    )
    # Spark reads fields equal to nullValue (the empty string by default) as null, so use a value no field matches.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex, **options)
    return reader.schema(schema).csv(
        [uri_to_literal_path(file) for file in layout.files]
    )


def read_csv_backup(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read ``write_csv`` output losslessly, with undeclared columns as strings. Fail on malformed records."""
    layouts = find_layouts(spark, path)
    dfs = [
        read_fields(spark, layout, column_types, lineSep="\n", mode="FAILFAST").toDF(
            *layout.header
        )
        for layout in layouts
    ]
    return union_by_name(dfs or [empty_table(spark, column_types)])


def _cast_column(name: str, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        return parse_number(f"string({name})", data_type).cast(data_type)
    return (
        parse_iso_date(f"string({name})")
        if data_type == "date"
        else col(name).try_cast(data_type)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    required: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Read CSV files with any headers and union them by name: the declared ``columns``, then the rest as strings.

    Raise if a file is missing a ``required`` column. Other missing columns and values that cannot be cast
    become null. If a header has duplicate names, the first occurrence is used.
    """
    location = Location(spark, path)
    if location.exists() and not location.is_file():
        options["basePath"] = path
    dfs = [empty_table(spark, dict.fromkeys(columns, "string"))]
    for layout in find_layouts(spark, path):
        raw_df = read_fields(spark, layout, **options)
        names = [*layout.header, *raw_df.columns[len(layout.header) :]]
        if missing_columns := [name for name in required if name not in names]:
            raise ValueError(f"{layout.files[0]} lacks {', '.join(missing_columns)}")
        unique_names = (name for name in dict.fromkeys(names) if name)
        dfs.append(
            raw_df.select(
                *(
                    raw_df[names.index(name)].cast("string").alias(name)
                    for name in unique_names
                )
            )
        )
    return union_by_name(dfs).withColumns(
        {name: _cast_column(name, data_type) for name, data_type in columns.items()}
    )
