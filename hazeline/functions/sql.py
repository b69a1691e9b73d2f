"""Helpers for composing Spark SQL expressions.

Expressions are built as SQL strings so that each takes a single JVM call. The ``Column`` API makes several
calls per operator, which adds up to seconds for a table with sixty features.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions for methods that only accept columns, such as ``agg`` and ``groupBy``."""
    return [F.expr(expr) for expr in expressions]


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input DataFrame."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def literal(value: str | float | None) -> str:
    """Render a Python value as a SQL literal. Strings are escaped, which also prevents ``${...}`` substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(expr: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{expr} IN ({values_sql})" if values_sql else "false"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all of the columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns) or "true"


def full_match(expr: str, pattern: str) -> str:
    """Build a full-string regex predicate; unlike ``$``, the end anchor rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{expr} RLIKE {literal(anchored)}"


def snap_to_zero(expr: str) -> str:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return f"IF(abs({expr}) < 1e-9, 0D, {expr})"


def lookup(expr: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a ``CASE`` expression from a small static mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expr} {branches} ELSE {default} END" if mapping else default


def over(partition_cols: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def stack(output_cols: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` expression that expands each input row into ``rows``, with columns named ``output_cols``."""
    row_exprs = [", ".join(row) for row in rows]
    return (
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(output_cols)})"
    )


def explode_with_rollup(expr: str, rollup_key: str | int) -> str:
    """Emit each row twice: once with its own key and once with ``rollup_key``, for aggregating across all keys."""
    return f"explode(array({expr}, {literal(rollup_key)}))"
