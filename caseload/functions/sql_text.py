"""Helpers for safely embedding Python values in Spark SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark expands ${...} before it parses a statement.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | float) -> str:
    """Format a string, integer or finite double as an SQL literal of the same type."""
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def format_literals(values: Iterable[str | float]) -> str:
    """Format values as comma-separated literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of alias to expression into columns for `agg` or `groupBy`."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def stack(rows: Sequence[Sequence[str]], names: Sequence[str]) -> str:
    """Build a `stack` expression that expands each input row into the given rows of expressions."""
    expressions = ", ".join(expression for row in rows for expression in row)
    return f"stack({len(rows)}, {expressions}) AS ({', '.join(names)})"


def over(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build a window clause over the whole partition, or up to the current row if ordered."""
    clauses = [f"PARTITION BY {', '.join(partition_by)}"] if partition_by else []
    if order_by:
        clauses.append(
            f"ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        )
    return f"OVER ({' '.join(clauses)})"
