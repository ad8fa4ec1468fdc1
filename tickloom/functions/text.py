"""Parse and format records, timestamps, numbers and arrays in PostgreSQL's CSV dialect.

Regex groups use possessive quantifiers so the JVM can match fields of any length without a
stack overflow.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

# A CSV field: either fully quoted with inner quotes doubled, or containing no quotes.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
# An array element: either quoted with backslash escapes, or containing no special characters.
_ELEMENT = r'"(?:[^"\\]|\\[\s\S])*+"|[^\s{},"\\]++'
_ELEMENT_NEEDS_QUOTES = r'\A(?i:null)?\z|[\s{},"\\]'
_LIST = rf"\{{(?:(?:{_ELEMENT})(?:,(?:{_ELEMENT}))*+)?\}}"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_INTEGER = r"-?\d+"
_FLOAT = r"NaN|-?Infinity|[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

_TYPE_PATTERNS = {TimestampNTZType: _TIME, LongType: _INTEGER, DoubleType: _FLOAT}


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _strip_quotes(text: str) -> str:
    return f"substr({text}, 2, length({text}) - 2)"


def split_csv_record(record: str) -> str:
    """Split a CSV record into fields, preserving quotes. Malformed quoting yields null."""
    has_valid_quoting = _full_match(record, f"(?:{_FIELD})(?:,(?:{_FIELD}))*+")
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {has_valid_quoting} THEN regexp_extract_all({record} || ',', r'({_FIELD}),', 1)
    END"""


def unquote_csv_field(field: str) -> str:
    """Unquote a CSV field. An empty field becomes null and ``""`` becomes an empty string."""
    return f"""CASE
        WHEN startswith({field}, '"') THEN replace({_strip_quotes(field)}, '""', '"')
        WHEN {field} <> '' THEN {field}
    END"""


def format_plain_list(column: str) -> str:
    """Format an array for display, such as ``{n1,NULL}``. Elements are never quoted."""
    return f"concat('{{', array_join({column}, ',', 'NULL'), '}}')"


def format_array_literal(column: str) -> str:
    """Format an array as a PostgreSQL literal, quoting as needed so every element round-trips."""
    escaped = r"""replace(replace(item, '\\', '\\\\'), '"', '\\"')"""
    element = (
        f"""IF(item RLIKE r'{_ELEMENT_NEEDS_QUOTES}', '"' || {escaped} || '"', item)"""
    )
    return format_plain_list(
        f"transform(CAST({column} AS ARRAY<STRING>), item -> {element})"
    )


def _parse_list(text: str) -> str:
    unescaped = rf"regexp_replace({_strip_quotes('item')}, r'\\([\s\S])', '$1')"
    element = f"""CASE
        WHEN startswith(item, '"') THEN {unescaped}
        WHEN NOT {_full_match("item", "(?i:null)")} THEN item
    END"""
    elements = (
        f"transform(regexp_extract_all({text}, r'{_ELEMENT}', 0), item -> {element})"
    )
    return f"IF({_full_match(text, _LIST)}, {elements}, NULL)"


def to_text(column: str, data_type: DataType) -> str:
    """Format timestamps and arrays as strings. Other types can be written unchanged."""
    if isinstance(data_type, ArrayType):
        return format_array_literal(column)
    if isinstance(data_type, TimestampNTZType):
        return f"CAST({column} AS STRING)"
    if isinstance(data_type, TimestampType):
        offset = f"regexp_replace(date_format({column}, 'xxx'), ':00$', '')"
        return f"CAST({column} AS STRING) || {offset}"
    return column


def _cast(text: str, data_type: DataType) -> str:
    source = _parse_list(text) if isinstance(data_type, ArrayType) else text
    return f"try_cast({source} AS {data_type.simpleString()})"


def from_text(text: str, data_type: DataType) -> str:
    """Parse a value strictly, yielding null unless it matches the dialect's format for the type."""
    pattern = _TYPE_PATTERNS.get(type(data_type))
    value = _cast(text, data_type)
    return f"IF({_full_match(text, pattern)}, {value}, NULL)" if pattern else value


def from_text_or_fail(text: str, data_type: DataType) -> str:
    """Parse a value from a trusted source. Invalid input fails the job instead of becoming null."""
    error_expr = f"raise_error('not a valid {data_type.simpleString()}: ' || {text})"
    return f"IF({text} IS NULL, NULL, coalesce({_cast(text, data_type)}, {error_expr}))"
