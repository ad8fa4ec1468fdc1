"""Format DataFrames for tools that can't display array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.expressions import quoted
from tickloom.functions.text import format_plain_list


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert every array column to an unquoted string such as ``{n1,NULL}``."""
    columns = {quoted(name): dtype.startswith("array") for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            f"{format_plain_list(name)} AS {name}" if is_array else name
            for name, is_array in columns.items()
        )
    )
