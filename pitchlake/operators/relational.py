"""DataFrame helpers shared by the loads and reports."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, isnull, max_by
from pyspark.sql.types import StructType

from pitchlake.functions.expressions import alias_expressions, pack_struct
from pitchlake.schemas import Table, to_ddl


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small local relation via Arrow, which unlike a list of tuples needs no Python workers."""
    if not rows:
        return empty_table(spark, columns)
    return spark.createDataFrame(
        pa.table(dict(zip(columns, map(list, zip(*rows))))), to_ddl(columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_chunks(spark: SparkSession, chunks: Sequence[DataFrame]) -> DataFrame:
    """Union separately read chunks of the feed, or return an empty DataFrame if there are none."""
    return union_by_name(chunks) if chunks else spark.createDataFrame([], StructType())


def union_with_source_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        rows.selectExpr(f"'{name}' AS {label_column}", "*")
        for name, rows in dfs.items()
    )


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema. Missing columns get their default; nulls stay null."""
    source_exprs = {
        **dict.fromkeys(table.columns, "NULL"),
        **table.defaults,
        **{name: name for name in rows.columns},
    }
    return rows.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def filter_valid_rows(
    rows: DataFrame,
    not_null: Sequence[str] = (),
    ranges: Mapping[str, tuple] | None = None,
) -> DataFrame:
    """Keep rows whose ``not_null`` columns are non-null and whose values are within the inclusive ``ranges``.

    Unlike ``dropna``, these predicates are pushed down to the Parquet scan.
    """
    for name, bounds in (ranges or {}).items():
        rows = rows.filter(col(name).between(*bounds))
    return (
        rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in not_null))
        if not_null
        else rows
    )


def collect_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, including null. Assumes low cardinality."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def collect_distinct_dates(rows: DataFrame) -> list[date | None]:
    """Collect the distinct ``game_date`` values, including null. Dates are few enough to fit on the driver."""
    return collect_partition_values(rows, "game_date")


def _build_date_predicate(dates: Collection[date | None]) -> Column:
    matches_date = col("game_date").isin([day for day in dates if day is not None])
    return matches_date | isnull("game_date") if None in dates else matches_date


def filter_by_dates(rows: DataFrame, dates: Collection[date | None]) -> DataFrame:
    """Keep rows whose ``game_date`` is in ``dates``, where None matches null dates."""
    return rows.filter(_build_date_predicate(dates))


def exclude_dates(rows: DataFrame, dates: Collection[date | None]) -> DataFrame:
    """Return the rows that ``filter_by_dates`` would drop."""
    return rows.filter(~_build_date_predicate(dates).eqNullSafe(True))


def filter_min_sample(totals: DataFrame, column: str, minimum: int) -> DataFrame:
    """Keep groups that meet the minimum sample size for meaningful rates."""
    return totals.filter(col(column) >= minimum)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of each key's highest ``version``, combining duplicates before the shuffle."""
    return (
        rows.groupBy(*keys)
        .agg(max_by(pack_struct(columns), version).alias("_latest"))
        .selectExpr(*keys, "_latest.*")
    )


def order_report(report: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort with null as the largest value. Prefix a key with ``-`` to sort descending."""
    return report.orderBy(
        *(
            desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)
            for key in sort_keys
        )
    )


def top_k(report: DataFrame, sort_keys: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order_report`` order. Each task emits only its local top ``k``."""
    return order_report(report, sort_keys).limit(k)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count``."""
    return union_with_source_label(
        {
            name: rows.agg(*alias_expressions(row_count="count(*)"))
            for name, rows in tables.items()
        }
    )


class RowCountMismatchError(RuntimeError):
    """Raised when a table's row count differs from the expected count."""


def verify_row_counts(actual: Mapping[str, int], expected: Mapping[str, int]) -> None:
    """Raise ``RowCountMismatchError`` unless every table has the expected number of rows."""
    if actual != expected:
        raise RowCountMismatchError(f"expected {expected} rows but found {actual}")
