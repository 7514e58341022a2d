"""Ratios and means computed with exact arithmetic to avoid floating-point rounding errors in the last digit."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _scaled_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    doubled_ratio = f"(({numerator}) * {2 * 10**places}L DIV nullif({denominator}, 0))"
    return f"({doubled_ratio} - {doubled_ratio} DIV 2)"


def scaled_ratio(numerator: str, denominator: str, places: int = 3) -> Column:
    """Return the ratio scaled by ``10 ** places`` as an integer, rounded half away from zero.

    Both operands must be integers or decimals. The result is null if the denominator is zero.
    """
    return expr(_scaled_ratio_sql(numerator, denominator, places))


def ratio(numerator: str, denominator: str, places: int = 3) -> Column:
    """Return the ratio as a double, rounded half away from zero, or null if the denominator is zero."""
    return expr(f"{_scaled_ratio_sql(numerator, denominator, places)} / {10**places}")


def ratio_sum(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """Add two ``(numerator, denominator)`` fractions, rounding only the final result.

    The cross products use decimals because they overflow a bigint at about 50 million rows per group.
    """
    a, b, c, d = (f"CAST({term} AS DECIMAL(16, 0))" for term in (*first, *second))
    return ratio(f"{a} * {d} + {c} * {b}", f"{b} * {d}")


def share(condition: str) -> Column:
    """Return an aggregate for the fraction of rows in a group that satisfy the condition."""
    return ratio(f"count_if({condition})", "count(*)")


def share_within(count_col: str, partition_cols: Sequence[str]) -> Column:
    """Return each row's fraction of its partition's ``count_col`` total. Uses a window, so aggregate first."""
    return ratio(
        count_col, f"sum({count_col}) OVER (PARTITION BY {', '.join(partition_cols)})"
    )


def _decimal_sum_sql(measure: str) -> str:
    return f"sum(CAST({measure} AS DECIMAL(8, 2)))"


def exact_sum(measure: str) -> Column:
    """Sum a measure with two decimal places as a decimal(18,2), which Spark accumulates as a long."""
    return expr(_decimal_sum_sql(measure))


def exact_mean(measure: str) -> Column:
    """Average the non-null values of a measure with two decimal places, rounding to one decimal place."""
    return ratio(_decimal_sum_sql(measure), f"count({measure})", places=1)


def rounded_difference(left: str, right: str, places: int = 3) -> Column:
    """Subtract two rounded rates and round the result to remove floating-point error."""
    return expr(f"round(({left}) - ({right}), {places})")


def from_thousandths(thousandths: str) -> Column:
    """Convert an integer number of thousandths to a decimal(18,3)."""
    return expr(f"CAST(({thousandths}) * 0.001BD AS DECIMAL(18, 3))")
