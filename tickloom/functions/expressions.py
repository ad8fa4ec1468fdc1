"""SQL quoting helpers and common expression builders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a string literal, escaping ``$`` to prevent Spark's ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in(column: str, values: Iterable[str]) -> str:
    """Check that the column exactly matches one of the given strings."""
    return f"{column} IN ({', '.join(map(literal, values))})"


def position_in(column: str, values: Sequence[str]) -> str:
    """Return the zero-based index of the column's value in ``values``, or null if absent."""
    branches = " ".join(
        f"WHEN {literal(text)} THEN {index}" for index, text in enumerate(values)
    )
    return f"CASE {column} {branches} END"


def all_not_null(*columns: str) -> str:
    """Check that all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def is_finite(column: str) -> str:
    """Check that a value is finite. Spark sorts NaN above infinity, so one comparison suffices."""
    return f"abs({column}) < double('Infinity')"


def canonical_float(column: str) -> str:
    """Normalise zero and NaN to one bit pattern each, because sets compare floats bitwise."""
    return f"nanvl({column} + float(0), float('NaN'))"


def list_length(column: str) -> str:
    """Return the array size including nulls and duplicates, or null for a null or empty array."""
    return f"nullif(array_size({column}), 0)"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Join the names of the true conditions with commas, in order. Null counts as false."""
    names = (
        f"IF({predicate}, {literal(name)}, NULL)"
        for name, predicate in conditions.items()
    )
    return f"concat_ws(',', {', '.join(names)})"


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        f"ORDER BY {order_by}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(clause for clause in clauses if clause)})"
