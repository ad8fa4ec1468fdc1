"""Parse raw CSV records into typed rows, flagging malformed records instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom import schema
from tickloom.functions.expressions import literal
from tickloom.functions.text import unquote_csv_field, from_text, split_csv_record

# Status assigned to a record when a field of the given type fails to parse, in precedence order.
_PARSE_ERROR_STATUSES = (
    (schema.TIME, "bad_time"),
    (schema.NUMBER, "bad_value"),
    (schema.COUNT, "bad_number"),
    (schema.NAMES, "bad_list"),
)


def _evaluate_once(*expressions: str) -> str:
    """Wrap expressions in a generator so that downstream filters don't re-evaluate them."""
    return f"inline(array(struct({', '.join(expressions)})))"


def parse_dump(dump: DataFrame, record_schema: StructType) -> DataFrame:
    """Parse each ``raw_text`` using ``record_schema``, skipping headers. Requires no shuffle.

    Returns the original dump columns, ``status`` and the typed fields. ``status`` is ``ok``,
    ``bad_shape`` for invalid quoting or a wrong field count, or the highest-precedence field
    parse error. The typed fields are null unless the status is ``ok``.
    """
    dtypes = schema.column_types(record_schema)
    dump_columns = schema.DUMP.names
    header = literal(",".join(dtypes))
    records = schema.require_columns(dump, schema.DUMP, "the dump").filter(
        f"raw_text IS DISTINCT FROM {header}"
    )
    split_records = records.selectExpr(
        *dump_columns, _evaluate_once(f"{split_csv_record('raw_text')} AS _fields")
    )

    raw_fields = {name: f"get(_fields, {index})" for index, name in enumerate(dtypes)}
    parse_exprs = (
        f"{from_text(unquote_csv_field(raw_fields[name]), dtype)} AS {name}"
        for name, dtype in dtypes.items()
    )
    error_cases = " ".join(
        f"WHEN {name} IS NULL AND {raw_fields[name]} <> '' THEN '{error_status}'"
        for error_dtype, error_status in _PARSE_ERROR_STATUSES
        for name, dtype in dtypes.items()
        if dtype == error_dtype
    )
    status_expr = f"""CASE WHEN array_size(_fields) IS DISTINCT FROM {len(dtypes)} THEN 'bad_shape'
        {error_cases} ELSE 'ok' END AS status"""
    return (
        split_records.selectExpr("*", _evaluate_once(*parse_exprs))
        .selectExpr("*", status_expr)
        .selectExpr(
            *dump_columns,
            "status",
            *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in dtypes),
        )
    )
