"""Skew-tolerant window computations over ordered groups.

A window partitioned by a key sends all of that key's rows to one task. Here hot keys are range-partitioned
instead, and each range continues from the state carried over from earlier ranges. Operations on numbered rows
use blocks of consecutive positions; rows of non-hot keys are already co-located by then and need no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    last,
    lit,
    nth_value,
    row_number,
    struct,
)

from pitchlake.functions.expressions import alias_expressions, pack_struct
from pitchlake.operators.relational import get_latest_per_key
from pitchlake.operators.skew import HotKeys, find_hot_keys, get_hot_key_threshold
from pitchlake.session import materialize, get_shared_dir


class RunningValue(NamedTuple):
    """A window computation over preceding rows, with the logic to carry its state across range partitions."""

    over_rows: Callable[[WindowSpec], Column]
    of_one_range: str
    over_earlier_ranges: Callable[[str], Column]
    continued: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _add_offset(carried: Column, own: Column) -> Column:
    return coalesce(carried, lit(0)) + own


def running_count() -> RunningValue:
    """Define the 1-based row number within a group."""
    return RunningValue(
        lambda window: row_number().over(window).cast("bigint"),
        "count(*)",
        F.sum,
        _add_offset,
    )


def running_sum(expr: str) -> RunningValue:
    """Define the cumulative sum of ``expr`` through the current row. ``expr`` must never be null."""
    return RunningValue(
        lambda window: F.expr(f"sum({expr})").over(_cumulative_window(window)),
        f"sum({expr})",
        F.sum,
        _add_offset,
    )


def first_row(*columns: str) -> RunningValue:
    """Define a struct of ``columns`` from the group's first row."""
    range_aggregate = f"min_by(struct({', '.join(columns)}), _row)"
    first_value = nth_value(pack_struct(columns), 1)
    return RunningValue(
        lambda window: first_value.over(_cumulative_window(window)),
        range_aggregate,
        first,
        coalesce,
    )


def previous_row(*columns: str) -> RunningValue:
    """Define a struct of ``columns`` from the previous row, which is null for the group's first row."""
    range_aggregate = f"max_by(struct({', '.join(columns)}), _row)"
    return RunningValue(
        lag(pack_struct(columns)).over,
        range_aggregate,
        last,
        lambda carried, own: coalesce(own, carried),
    )


def _compute_running_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, RunningValue],
) -> DataFrame:
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries come from sampling, so materialize the result to keep them stable across both uses.
    id_columns = alias_expressions(
        _range="spark_partition_id()", _row="monotonically_increasing_id()"
    )
    partitioned_df = materialize(sorted_df.select("*", *id_columns))
    join_key = pack_struct([*keys, "_range"]).alias("_piece")
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = struct(
        *(
            value.over_earlier_ranges(name).over(preceding_ranges).alias(name)
            for name, value in values.items()
        )
    )
    # Only a range's first key can continue from an earlier range, so this has at most one row per range.
    initial_states = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(
            *alias_expressions(
                **{name: value.of_one_range for name, value in values.items()}
            )
        )
        .select(
            join_key,
            carried.alias("_carried"),
            count("*").over(preceding_ranges).alias("_earlier_ranges"),
        )
        .filter("_earlier_ranges > 0")
    )
    range_window = Window.partitionBy("_range", *keys).orderBy("_row")
    running_columns = (
        value.continued(col(f"_carried.{name}"), value.over_rows(range_window)).alias(
            name
        )
        for name, value in values.items()
    )
    return (
        partitioned_df.select("*", join_key)
        .join(broadcast(initial_states), "_piece", "left")
        .select(*df.columns, *running_columns)
    )


def add_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, RunningValue],
    hot_keys: HotKeys | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the named running ``values`` within each group. ``order_by`` must not produce ties.

    ``then`` is a follow-up transform within the groups. It is applied to hot and non-hot keys separately, so
    non-hot keys are not reshuffled. Pass ``hot_keys``, for all or a subset of the key columns, when they are
    cheaper to detect on the source table of ``df``.
    """
    # Only hot keys need the shared directory, but fail fast rather than on the first run where a key becomes hot.
    get_shared_dir(df.sparkSession)
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {name: value.over_rows(window) for name, value in values.items()}
    return hot_keys.divide(
        df,
        ordinary=lambda subset: then(subset.withColumns(window_columns)),
        large=lambda subset: then(
            _compute_running_by_range(subset, keys, order_by, values)
        ),
    )


def transform_latest_in_order(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    version: str,
    columns: Sequence[str],
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    backwards: bool = False,
) -> DataFrame:
    """Keep the highest ``version`` per key and ``position``, then apply ``transform``, which runs in position order.

    Non-hot groups are shuffled once and deduplicated using the sort that ``transform`` already needs. Hot groups
    are deduplicated before the shuffle, and ``transform`` receives the hot keys so it can split the remaining rows.
    """
    hot_keys = find_hot_keys(df, keys)
    dedup_window = Window.partitionBy(*keys).orderBy(
        desc(position) if backwards else position, desc(version)
    )

    def transform_non_hot(subset: DataFrame) -> DataFrame:
        flagged = subset.withColumn(
            "_copy", lag(position).over(dedup_window) == col(position)
        )
        return transform(
            flagged.filter("_copy IS NOT TRUE").select(*keys, position, *columns),
            HotKeys(hot_keys.columns),
        )

    return hot_keys.divide(
        df,
        transform_non_hot,
        lambda subset: transform(
            get_latest_per_key(subset, [*keys, position], version, columns), hot_keys
        ),
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add 1-based row numbers within each group. ``order_by`` must not produce ties."""
    return add_running_values(df, keys, order_by, {output_column: running_count()})


def add_window_aggregates(
    numbered_df: DataFrame,
    keys: Sequence[str],
    position: str,
    preceding: int,
    following: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add the named aggregates over a sliding frame from ``preceding`` rows before to ``following`` rows after.

    Rows near a block boundary are replicated to the adjacent block, so every frame lies within one block.
    """
    block_size = max(
        get_hot_key_threshold(numbered_df.sparkSession), preceding + 1 + following
    )
    first_block, current_block, last_block = (
        f"greatest({position} + {offset}, 0) DIV {block_size}"
        for offset in (-following, 0, preceding)
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position)
        .rowsBetween(-preceding, following)
    )
    return (
        numbered_df.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS _block"
        )
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(f"_block = {current_block}")
        .drop("_block")
    )


def add_trailing_sums(
    numbered_df: DataFrame,
    keys: Sequence[str],
    position: str,
    window_size: int,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums over the current and ``window_size - 1`` preceding rows. ``sums`` maps output names to measures."""
    aggregates = {name: F.sum(measure) for name, measure in sums.items()}
    return add_window_aggregates(
        numbered_df, keys, position, window_size - 1, 0, aggregates
    )


def find_consecutive_runs(
    numbered_df: DataFrame,
    keys: Sequence[str],
    position: str,
    span_columns: Sequence[str],
) -> DataFrame:
    """Return one row per maximal run of consecutive positions within each group (gaps and islands).

    Each run has the keys, its ``length``, and ``min_<column>`` and ``max_<column>`` for the position and
    each of ``span_columns``. Runs are found within blocks; only those that touch a block boundary, at most
    two per block, are then merged across blocks.
    """
    block_size = get_hot_key_threshold(numbered_df.sparkSession)
    bounds = [
        (bound, column)
        for column in (position, *span_columns)
        for bound in ("min", "max")
    ]
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    partial_runs = (
        numbered_df.selectExpr("*", f"{position} DIV {block_size} AS _block")
        .withColumn("_skipped", col(position) - row_number().over(block_window))
        .groupBy(*keys, "_block", "_skipped")
        .agg(
            *alias_expressions(
                length="count(*)",
                **{
                    f"{bound}_{column}": f"{bound}({column})"
                    for bound, column in bounds
                },
            )
        )
    )
    run_start = f"min_{position}"
    run_end = f"max_{position}"
    touches_boundary = (
        f"{run_start} % {block_size} = 0 OR ({run_end} + 1) % {block_size} = 0"
    )
    merge_window = _cumulative_window(
        Window.partitionBy(*keys, "_alone").orderBy(run_start)
    )
    merged_bounds = {
        f"{bound}_{column}": f"{bound}({bound}_{column})" for bound, column in bounds
    }
    return (
        partial_runs.selectExpr(
            "*", f"if({touches_boundary}, NULL, {run_start}) AS _alone"
        )
        .withColumn("_skipped", col(run_end) - F.sum("length").over(merge_window))
        .groupBy(*keys, "_alone", "_skipped")
        .agg(*alias_expressions(length="sum(length)", **merged_bounds))
        .drop("_alone", "_skipped")
    )
