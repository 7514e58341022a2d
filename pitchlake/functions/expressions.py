"""General expression helpers: aliases, SQL value lists, lookups and validation rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column under its original name, for rolling totals up to a coarser grain."""
    return alias_expressions(**{name: f"sum({name})" for name in names})


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the columns into a struct. Struct equality is null-safe and treats NaNs as equal."""
    return expr(f"struct({', '.join(names)})")


def to_sql_list(values: Iterable[str | int]) -> str:
    """Format numbers or constant codes as a parenthesized SQL list. Never pass strings that come from the data."""
    return f"({', '.join(map(repr, values))})"


def translate(code: str, mapping: Mapping, default: str | int) -> Column:
    """Look up a code in a small mapping, returning ``default`` for unknown and null codes."""
    cases = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())
    return expr(f"CASE {code} {cases} ELSE {default!r} END")


def collect_violations(
    rules: Iterable[tuple[str, str, str]], with_values: bool = False
) -> Column:
    """Return an array of each row's rule violations, which is empty for a valid row.

    Each rule is a ``(column, problem, condition)`` tuple whose condition is true when the rule is violated. Each
    violation is a struct of ``column_name`` and ``problem``, plus ``raw_value`` if ``with_values`` is set.
    """

    def violation_sql(column: str, problem: str, condition: str) -> str:
        value_field = f", string({column}) AS raw_value" if with_values else ""
        return f"if({condition}, struct('{column}' AS column_name, '{problem}' AS problem{value_field}), NULL)"

    return expr(
        f"array_compact(array({', '.join(violation_sql(*rule) for rule in rules)}))"
    )
